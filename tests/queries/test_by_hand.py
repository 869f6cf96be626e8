"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest
from bathecast.queries.directory import QUERIES
from tests.support.tables import make_reading_row, write_inputs, make_zip_bytes

_ = None


def august_datetime(day: int, hour: int = 0) -> datetime:
    """Return a datetime in August 2025. The queries fix the current time at 03:30 UTC on the 16th."""
    return datetime(2025, 8, day, hour)


def make_payload_row(
    payload_id: int, site_id: str, timezone: str | None, **hourly: list
) -> dict:
    hourly["time"] = [time.isoformat() for time in hourly["time"]]
    body = json.dumps({"hourly": hourly})
    return {
        "payload_id": payload_id,
        "site_id": site_id,
        "request_kind": "next_day",
        "timezone": timezone,
        "payload": body,
    }


def make_gauge_row(
    site_id: str, gauge: str | None, parameter: str, day: int, value: str
) -> dict:
    series_key = {
        "site_id": site_id,
        "messstation": gauge,
        "gewaesser": "Bach",
        "parameter_name": parameter,
    }
    return series_key | {"datum": f"{day}.8.2025", "tagesmittelwert": value}


def make_lab_file_row(file_id: int, site_id: str, *lines: str) -> dict:
    csv_text = "\n".join(["datum;ecoli;entro", *lines])
    return {
        "file_id": file_id,
        "site_id": site_id,
        "file_name": "messungen_2025.csv",
        "csv_text": csv_text,
    }


def make_prediction_log_row(
    row_seq: int, site_id: str, day: int, prediction: str
) -> dict:
    key = {"row_seq": row_seq, "site_id": site_id, "target_name": "ecoli"}
    return key | {"prediction_date": f"2025-08-{day}", "prediction": prediction}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    model_metadata = {
        "task": "binary_classification",
        "training_row_count": 1,
        "training_max_date": "2025-08-14",
    }
    hours = [
        august_datetime(16, 23),
        august_datetime(17, 9),
        august_datetime(17, 15),
        august_datetime(17, 21),
        august_datetime(18, 1),
    ]
    archive_links = {
        ("sun", "recent"): ["a_00007_akt.zip", "a_00008_akt.zip"],
        ("sun", "root"): ["b_00007_row.zip"],
        ("solar", "root"): ["c_00007_row.zip", "c_00007_meta.zip"],
        ("sun", "historical"): ["d_00007_hist.zip"],
        ("pressure", "historical"): ["e_00007_hist.zip"],
    }
    input_dir = write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        bathing_sites=[
            {
                "site_id": site_id,
                "station_id": "7",
                "main_code": "We_Ba",
                "second_code": "St_Ba",
            }
            for site_id in "abcde"
        ],
        weather_readings=[
            make_reading_row(1, "7", "precipitation", august_datetime(14, 6), r1="1"),
            make_reading_row(2, "7", "precipitation", august_datetime(14, 12), r1="4"),
            make_reading_row(3, "7", "sun", august_datetime(16, 0), sd_so="30"),
            make_reading_row(4, "7", "pressure", datetime(2023, 1, 5), p="-999"),
        ],
        river_readings=[
            make_gauge_row("a", "Wehr", "Temperatur", 14, "18,5"),
            make_gauge_row("a", "Steg", "Temperatur", 14, "11"),
            make_gauge_row("a", "Wehr", "Temperatur", 16, "20"),
            make_gauge_row("a", "Steg", "Trübung, quantitativ", 16, "80"),
            make_gauge_row("b", "Wehr", "Temperatur", 13, "15"),
            make_gauge_row("b", "Wehr", "Temperatur", 15, "16"),
        ],
        lab_files=[
            make_lab_file_row(1, "a", "14.8.2025 6:00;;5", "14.8.2025 6:00;300;7"),
            make_lab_file_row(2, "b", "1.8.2025;1;1", "2.8.2025;1;1"),
            make_lab_file_row(3, "c", "15.8.2025;1;1"),
        ],
        saved_models=[
            *({"site_id": site_id, **model_metadata} for site_id in "abc"),
            {"site_id": "d", "task": "regression"},
        ],
        forecast_payloads=[
            make_payload_row(
                1,
                "a",
                _,
                time=hours,
                temperature_2m=[30, 18, 26, 21, _],
                wind_speed_10m=[9, 4, _, 2, 1],
            ),
            make_payload_row(
                2,
                "b",
                "America/Denver",
                time=hours[:2],
                temperature_2m=[5, 6],
                wind_speed_10m=[7, 8],
                rain=[1, 0],
            ),
        ],
        prediction_log=[
            make_prediction_log_row(1, "a", 16, "yes"),
            make_prediction_log_row(2, "a", 15, "no"),
            make_prediction_log_row(3, "b", 15, "1"),
            make_prediction_log_row(4, "c", 16, "0"),
        ],
        model_registry=[
            {"row_seq": n, "site_id": "a", "model_version": version}
            for n, version in enumerate(["3.0", "v9", "2"])
        ],
        archive_listings=[
            {
                "category": category,
                "folder": folder,
                "html": "".join(f'<a href="{name}">' for name in file_names),
            }
            for (category, folder), file_names in archive_links.items()
        ],
    )
    return lambda query_name, *columns: sorted(
        map(tuple, QUERIES[query_name](spark, input_dir).selectExpr(*columns).collect())
    )


def test_forecast_queries_return_max_values_per_local_day(ask):
    columns = ("site_id", "weather_time_local", "temperature_2m", "wind_speed_10m")
    assert ask("current_weather", *columns) == [
        ("a", august_datetime(17, 21), 26, 2),
        ("b", august_datetime(17, 9), 6, 8),
    ]
    expected_next_day = [
        ("a", august_datetime(17, 9), 21, 4),
        ("a", august_datetime(17, 21), 21, 4),
        ("b", august_datetime(16, 23), 5, 7),
    ]
    assert ask("next_day_weather", *columns) == expected_next_day


def test_day_after_prediction_is_safe_only_without_rain(ask):
    columns = (
        "site_id",
        "prediction",
        "is_current_day",
        "rain_day_after",
        "prediction_day_after",
        "model_version",
    )
    expected = [
        ("a", True, True, False, True, 3),
        ("b", True, False, True, False, _),
        ("c", False, True, _, _, _),
    ]
    assert ask("daily_outlook", *columns) == expected


def test_water_temperature_falls_back_to_latest_hour_with_weather_data(ask):
    expected_current = [("a", august_datetime(n), 20, False) for n in (16, 17)]
    expected_fallback = [("b", august_datetime(n, 12), 15, True) for n in (16, 17)]
    assert ask("water_temperature_outlook", "*") == expected_current + expected_fallback


def test_plot_series_fills_gaps_forward_fills_and_caps_values(ask):
    rows = ask(
        "plot_series",
        "site_id",
        "day(date)",
        "r1_mm_day",
        "sd_so_hours_day",
        "water_temp",
        "turbidity",
    )
    assert rows[:3] == [
        ("a", 14, 5, 0, 18.5, 25),
        ("a", 15, _, 0, 18.5, 25),
        ("a", 16, _, 0.5, 20, 25),
    ]
    assert [row[4:] for row in rows[3:]] == [(15, _)] * 3 + [(_, _)] * 9


def test_stale_models_reports_each_reason(ask):
    expected = [("a", _), ("b", "rows"), ("c", "date"), ("d", "task"), ("e", "missing")]
    assert ask("stale_models", "site_id", "reason") == expected


def test_fetch_plan_includes_only_required_archives(ask):
    assert ask("archive_fetch_plan", "file_name") == [
        ("a_00007_akt.zip",),
        ("c_00007_row.zip",),
        ("d_00007_hist.zip",),
    ]


def test_future_readings_are_counted_per_station(spark, tmp_path):
    station_timestamps = [
        ("7", august_datetime(16, 3)),
        ("7", august_datetime(16, 4)),
        ("7", datetime(2026, 8, 16)),
        ("8", august_datetime(1)),
    ]
    readings = [
        make_reading_row(n, station_id, "sun", timestamp)
        for n, (station_id, timestamp) in enumerate(station_timestamps)
    ]
    assert sorted(
        QUERIES["future_readings"](
            spark, write_inputs(tmp_path, weather_readings=readings)
        ).collect()
    ) == [
        ("7", 3, 2, datetime(2026, 8, 16), 365),
        ("8", 1, 0, august_datetime(1), 0),
    ]


def test_rejected_records_are_counted_by_reason_for_all_seven_inputs(spark, tmp_path):
    valid_reading = make_reading_row(1, "7", "sun", august_datetime(1))
    csv_text = "MESS_DATUM;R1\n2025080100;1\nsoon;1\nlater;1\n2020010100;1"
    archives = [
        ("_00007_", make_zip_bytes({"produkt.txt": csv_text})),
        ("_00007_", b"made-up damage"),
        ("nameless", _),
    ]
    input_dir = write_inputs(
        tmp_path,
        weather_readings=[
            valid_reading | overrides
            for overrides in (
                {},
                {"stations_id": " "},
                {"mess_datum": "soon"},
                {"category": "wind"},
            )
        ],
        weather_archives=[
            {
                "archive_id": n,
                "folder": "historical",
                "file_name": name,
                "zip_bytes": content,
            }
            for n, (name, content) in enumerate(archives)
        ],
        station_files=[
            {"file_id": n, "file_name": "a.csv", "csv_text": content}
            for n, content in enumerate([csv_text, "NOTE\nx"])
        ],
        lab_files=[
            make_lab_file_row(1, "a", "1.8.2025;1;1", *["08/01/25;1;1"] * 3),
            make_lab_file_row(2, "a") | {"file_name": "draft.csv"},
        ],
        river_readings=[
            make_gauge_row("a", gauge, "pH", day, value)
            for gauge, day, value in [
                ("Wehr", 1, "7"),
                ("Wehr", 32, "7"),
                (_, 1, "7"),
                ("Wehr", 2, "n.b."),
            ]
        ],
        forecast_payloads=[
            make_payload_row(1, "a", _, time=[august_datetime(1)]),
            make_payload_row(2, "a", _, time=[]),
        ],
        prediction_log=[
            make_prediction_log_row(1, "a", 16, "yes"),
            make_prediction_log_row(2, "a", 16, "maybe"),
        ],
    )
    assert sorted(QUERIES["rejected_input_summary"](spark, input_dir).collect()) == [
        ("forecast_payloads", "no valid time", 1),
        ("lab_files", "line with an unreadable time", 3),
        ("lab_files", "not a yearly file", 1),
        ("prediction_log", "unreadable prediction", 1),
        ("river_readings", "no series name", 1),
        ("river_readings", "unreadable date", 1),
        ("river_readings", "unreadable value", 1),
        ("station_files", "line with an unreadable time", 2),
        ("station_files", "no time column", 1),
        ("weather_archives", "corrupt archive", 1),
        ("weather_archives", "line before the start of history", 1),
        ("weather_archives", "line with an unreadable hour", 2),
        ("weather_archives", "no station in the name", 1),
        ("weather_readings", "no station", 1),
        ("weather_readings", "unknown category", 1),
        ("weather_readings", "unreadable hour", 1),
    ]
