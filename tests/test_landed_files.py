"""End-to-end tests using files on disk. All contents, including the corrupt ones, are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from bathecast.jobs import audit
from tests.support.rows import column, day
from tests.support.tables import write_table, make_zip_bytes
from tests.test_sources import collect_reasons_by_key, write_files

SITE = {"site_id": "Bad Süd", "station_id": "7", "gauge_prefix": "Wehr"}
EMPTY_FILES = (
    "station_files/7/leer.csv",
    "weather_archives/sun/recent/sd_00007_akt.zip",
    "lab_files/Bad Süd/messungen_2024.csv",
    "river_readings/Bad Süd/leer.csv",
    "forecast_payloads/Bad Süd/backfill/leer.json",
)


def make_rain_csv(start_day: int, *hourly_mm: int) -> str:
    start = datetime(2025, 6, start_day)
    lines = (
        f"{start + timedelta(hours=n):%Y%m%d%H};{hourly_mm[n // 24]}"
        for n in range(24 * len(hourly_mm))
    )
    return "\n".join(["MESS_DATUM;R1", *lines])


def make_river_csv(day_number: int, temperature: int) -> str:
    return f"Messstation;Gewässer;Parameter;Datum;Tagesmittelwert\nWehr;Bach;Temperatur;{day_number}.6.2025;{temperature}\n"


def make_forecast_json(day_number: int, rain_mm: int) -> str:
    return json.dumps(
        {
            "timezone": "Europe/Berlin",
            "hourly": {"time": [f"{day(day_number)}T12:00"], "rain": [rain_mm]},
        }
    )


def test_audit_reports_each_file_exactly_once(tmp_path, warehouse):
    archive_dir = "weather_archives/sun/recent"
    forecast_dir = "forecast_payloads/a/next_day"
    files = {
        "station_files/7/1~regen.csv": (make_rain_csv(1, 0), 24),
        "station_files/8/1~regen.csv": (make_rain_csv(1, 0, 0), 48),
        "station_files/7/regen_rollups.csv": (make_rain_csv(1, 0), "name"),
        "station_files/7/blank.csv": (" \n", "missing_column"),
        "station_files/7/timeless.csv": ("MESS_DATUM;R1\nsoon;1", "no_rows"),
        f"{archive_dir}/good_00007_.zip": (
            make_zip_bytes({"produkt.txt": make_rain_csv(1, 0)}),
            24,
        ),
        f"{archive_dir}/nameless.zip": (b"PK", "name"),
        f"{archive_dir}/cut_00007_.zip": (b"PK", "corrupt"),
        f"{archive_dir}/notes_00007_.zip": (
            make_zip_bytes({"notes.txt": "x"}),
            "no_member",
        ),
        f"{archive_dir}/bare_00007_.zip": (
            make_zip_bytes({"produkt.txt": ""}),
            "no_rows",
        ),
        "lab_files/a/messungen_2025.csv": (
            "datum;ecoli;entro\n1.6.2025;1;1\nnever;1;1",
            1,
        ),
        "lab_files/a/messungen_2023.csv": ("datum;ecoli\n1.6.2025;1", "missing_column"),
        "lab_files/a/draft.csv": ("x", "name"),
        "lab_files/messungen_2025.csv": ("x", "name"),
        f"{forecast_dir}/good.json": (make_forecast_json(1, 0), 1),
        f"{forecast_dir}/blank.json": (" ", "corrupt"),
        f"{forecast_dir}/none.json": ('{"hourly": {"time": []}}', "no_rows"),
        "river_readings/a/good.csv": (make_river_csv(1, 17), 1),
        "river_readings/a/short.csv": (
            make_river_csv(1, 17).replace("Gewässer;", ""),
            "missing_column",
        ),
        "river_readings/a/header.csv": (
            make_river_csv(1, 17).split("\n")[0],
            "no_rows",
        ),
        **dict.fromkeys(EMPTY_FILES, ("", "empty")),
    }

    def write_and_verify_audit(changes: dict) -> None:
        files.update(changes)
        write_files(
            tmp_path / "in", {name: content for name, (content, _) in changes.items()}
        )
        report = audit.audit_files(str(tmp_path / "in"), warehouse).collect()
        actual = [
            (row.path.partition("/in/")[2], row.reason or row.n_rows) for row in report
        ]
        assert sorted(actual) == sorted(
            (name, outcome) for name, (_, outcome) in files.items()
        )
        reject_reasons = {row.path: row.reason for row in report if row.reason}
        assert (
            collect_reasons_by_key(warehouse.rejects("landed_files").read(), "path")
            == reject_reasons
        )

    write_and_verify_audit(files)
    paths_before = set(Path(warehouse.folder).rglob("*"))
    write_and_verify_audit({})
    assert set(Path(warehouse.folder).rglob("*")) == paths_before
    write_and_verify_audit(
        {
            f"{forecast_dir}/blank.json": (make_forecast_json(1, 0), 1),
            "station_files/7/1~regen.csv": ("", "empty"),
        }
    )
