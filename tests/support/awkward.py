"""Generators for small input tables covering edge cases and malformed data.

All data is synthetic, including the corrupt text, JSON and archives.
"""

import itertools
import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from bathecast.catalog import CATEGORY_MEASURES, DOMAIN_FEATURES, FORECAST_VARIABLES
from tests.support.tables import make_reading_row, write_inputs, make_zip_bytes

LAST_HOUR = datetime(2025, 8, 16, 2)
EDGE_CASE_NUMBERS = [
    "-999",
    "-999.5",
    "-3",
    "",
    " ",
    "NaN",
    "inf",
    "7d",
    "0x1p3",
    "4,5",
    "1e999",
    "+.5",
    "\t2.\r",
    "1E1",
    None,
]
MALFORMED_TIMESTAMPS = [
    "2025023012",
    "2025081024",
    "20250810",
    " 2025081012",
    "eor",
    "",
    None,
]
SITE_IDS = ["a", "B", "c", "d", "ä", "late", "dry", "lost"]


def write_tables(folder: Path, seed: int = 0) -> str:
    dice = random.Random(seed)
    generators = {
        "bathing_sites": _generate_sites,
        "weather_readings": _generate_readings,
        "weather_archives": _generate_archives,
        "archive_listings": _generate_listings,
        "station_files": _generate_station_files,
        "lab_files": _generate_lab_files,
        "river_readings": _generate_river_readings,
        "forecast_payloads": _generate_payloads,
        "prediction_log": _generate_prediction_log,
        "model_registry": _generate_model_registry,
        "saved_models": _generate_models,
    }
    tables = {name: list(generate(dice)) for name, generate in generators.items()}
    for rows in tables.values():
        dice.shuffle(rows)
    return write_inputs(folder, **tables)


def _maybe_inject_edge_case(
    dice: random.Random, default, edge_cases: list, probability: float = 0.08
):
    return dice.choice(edge_cases) if dice.random() < probability else default


def _date_range(start: datetime, num_days: int) -> list[datetime]:
    return [start + timedelta(days=n) for n in range(num_days)]


def _get_boundary_dates() -> list[datetime]:
    """Return dates around both history start dates and both spring DST transitions, plus the most recent days."""
    starts = [
        datetime(2022, 12, 31),
        datetime(2023, 12, 30),
        datetime(2024, 3, 9),
        datetime(2024, 3, 30),
    ]
    return [day for start in starts for day in _date_range(start, 4)] + _date_range(
        datetime(2025, 7, 22), 26
    )


def _generate_sites(dice: random.Random) -> Iterator[dict]:
    columns = (
        "station_id",
        "gauge_prefix",
        "main_code",
        "second_code",
        "timezone",
        "break_start",
        "break_end",
    )
    settings = [
        ("7", "Mühl", "Mü_Ba", "We_Ba", "Europe/Berlin", None, None),
        ("7", "MÜHL", "Mü_Ba", None, "America/Vancouver", " 8-16", "8-16\t"),
        ("7", None, None, "We_Ba", "europe/lisbon", "02-29", "04-30"),
        ("44", "", "We_Ba", "Mü_Ba", "Pacific/Kiritimati", "05-01", "10-31"),
        ("44", "We", "Mü_Ba", "We_Ba", "+05:00", "Nov", None),
        ("500", "Mühl", "Mü_Ba", "We_Ba", None, "12-31", "1-1"),
        ("9000", "Mühl", "Mü_Ba", "We_Ba", "Pacific/Pago_Pago", "", "13-01"),
        (None, "Mühl", "Mü_Ba", "We_Ba", "UTC", "08-17", "08-15"),
    ]
    for site_id, values in zip(SITE_IDS, settings):
        yield {"site_id": site_id, **dict(zip(columns, values))}


def _generate_measurement_value(
    dice: random.Random, measure: str, hour: datetime
) -> str | None:
    if measure == "r1":
        value = dice.choice([0, 0.05, 0.1, 0.3]) if hour.day % 3 == 0 else 0
    else:
        value = round(10 + 12 * math.sin(hour.day) + dice.uniform(-3, 3), 1)
    return _maybe_inject_edge_case(dice, f"{value:6}", EDGE_CASE_NUMBERS, 0.05)


def _generate_readings(dice: random.Random) -> Iterator[dict]:
    seq = itertools.count(1)
    recent_days = _date_range(datetime(2025, 7, 28), 18)
    stations = [
        ("7", list(CATEGORY_MEASURES), _get_boundary_dates()),
        ("44", ["precipitation", "air_temperature", "sun"], recent_days),
    ]
    stations += [
        ("500", ["precipitation", "solar"], recent_days[8:12]),
        ("123", ["sun"], _date_range(datetime(2021, 5, 1), 1)),
    ]
    for station_id, categories, days in stations:
        for start, category in itertools.product(
            [day for day in days if dice.random() > 0.1], categories
        ):
            hours = [
                start + timedelta(hours=n) for n in range(24) if dice.random() > 0.04
            ]
            for hour in _maybe_inject_edge_case(
                dice, hours, [[], hours[:9], hours[:20]], 0.15
            ) + dice.sample(hours, 2):
                values = {
                    measure: _generate_measurement_value(dice, measure, hour)
                    for measure in CATEGORY_MEASURES[category]
                }
                row = make_reading_row(
                    next(seq),
                    dice.choice([station_id, f"  {station_id}", f"{station_id}\t"]),
                    category,
                    hour,
                    **values,
                )
                row["qn"] = _maybe_inject_edge_case(dice, "    3", EDGE_CASE_NUMBERS)
                row["mess_datum"] = _maybe_inject_edge_case(
                    dice,
                    row["mess_datum"] + dice.choice(["", ":23"]),
                    MALFORMED_TIMESTAMPS,
                    0.01,
                )
                row["mess_datum_woz"] = _maybe_inject_edge_case(
                    dice,
                    f" {hour:%Y%m%d%H}:11" if category == "solar" else None,
                    ["", None],
                )
                row["landed_at_utc"] += timedelta(
                    days=_maybe_inject_edge_case(dice, 0, [1, 2, 40])
                )
                row["zenit"] = _maybe_inject_edge_case(
                    dice, row.get("zenit"), ["1"], 0.02
                )
                if hour <= LAST_HOUR:
                    yield from [row] * _maybe_inject_edge_case(dice, 1, [2, 3])
    yield make_reading_row(next(seq), None, "sun", LAST_HOUR, sd_so="1")
    yield make_reading_row(next(seq), " ", "sun", LAST_HOUR, sd_so="1")
    yield make_reading_row(next(seq), "007", "sun", datetime(2025, 8, 19), sd_so="1")
    yield make_reading_row(next(seq), "7", "wind / gusts=1%", LAST_HOUR, r1="50")
    yield make_reading_row(next(seq), "88", "", LAST_HOUR, r1="50")
    yield make_reading_row(
        next(seq),
        "500",
        "solar",
        datetime(2025, 8, 11, 5),
        mess_datum_woz="only the solar time",
    )


def _generate_archives(dice: random.Random) -> Iterator[dict]:
    def generate_product_csv(category: str, start: datetime) -> str:
        columns = [
            "stations_id",
            dice.choice(["MESS_DATUM", "Mess_Datum_Beg"]),
            "QN_8",
            *CATEGORY_MEASURES[category],
        ]
        column_order = dice.sample(range(len(columns)), len(columns))
        lines = [
            ";".join(f" {columns[n]}" for n in column_order)
            + ";QN_9;Höhe;R1;MESS_DATUM_ANFANG;eor"
        ]
        for hour in sorted(
            start + timedelta(hours=dice.randrange(40)) for _ in range(30)
        ):
            timestamp = _maybe_inject_edge_case(
                dice, f"{hour:%Y%m%d%H}", MALFORMED_TIMESTAMPS
            )
            values = [
                "1",
                timestamp,
                "3",
                *(
                    _generate_measurement_value(dice, measure, hour)
                    for measure in columns[3:]
                ),
            ]
            trailing_fields = _maybe_inject_edge_case(
                dice, ';9;"ä;ö";0.5;2020010100;eor', ["", ";;;;;;surplus"]
            )
            lines += [
                ";".join((values[n] or "").strip("\r") for n in column_order)
                + trailing_fields,
                *_maybe_inject_edge_case(dice, [], [[" \t"]]),
            ]
        return "\n" + dice.choice(["\n", "\r\n"]).join(lines)

    folder_suffixes = [
        ("recent", "akt.zip"),
        ("historical", "hist.zip"),
        ("root", "row.zip"),
        ("root", "ROW.zip"),
        ("old", "a.zip"),
    ]
    station_tokens = ["_00007_", "_00044_", "_09000_", "_00123_", "-00007-"]
    archives = []
    for station_token, category, (folder, suffix) in itertools.product(
        station_tokens,
        ["precipitation", "solar"],
        folder_suffixes + folder_suffixes[:1],
    ):
        start = dice.choice(
            [datetime(2022, 12, 31), datetime(2025, 8, 13), datetime(2025, 8, 14)]
        )
        members = {
            "produkt_z.txt": "R1\n9",
            "notes.txt": "",
            "daten/PRODUKT_a.TXT": generate_product_csv(category, start),
        }
        archives.append(
            (
                category,
                folder,
                f"stunden_X{station_token}{suffix}",
                make_zip_bytes(members),
            )
        )
    valid_zip = archives[0][3]
    for content in [
        None,
        b"",
        valid_zip[:-30],
        valid_zip[:250] + bytes(20) + valid_zip[270:],
        make_zip_bytes({"werte.txt": "R1\n1"}),
        make_zip_bytes({"produkt.txt": ""}),
    ]:
        archives.append(("sun", "recent", "stunden_X_00007_akt.zip", content))
    for archive_id, (category, folder, file_name, content) in enumerate(archives):
        fields = {
            "category": category,
            "folder": folder,
            "file_name": file_name,
            "zip_bytes": content,
        }
        yield {"archive_id": archive_id, "landed_at_utc": LAST_HOUR, **fields}


def _generate_listings(dice: random.Random) -> Iterator[dict]:
    pages = [
        (
            "sun",
            "recent",
            '<a href="a/b_00007_akt.zip"><A HREF=\'B_00044_AKT_hist.ZIP"><a href=c_00007_akt.zip>',
        ),
        (
            "sun",
            "recent",
            '<a href="b_00007_akt.zip"><a href="x_00123_akt.zip"><a href="b.zip.sha1"><a href=".zip">',
        ),
        ("sun", "root", '<a href="b_00007_row.zip">'),
        (
            "sun",
            "historical",
            '<a href="b_00007_hist.zip"><a href="ü_00044_hist.zip"><a href="b_000044_hist.zip">',
        ),
        ("solar", "recent", "no links"),
        ("solar", "root", '<a href="b_00007_row.zip"><a href="b_00044_ROW.zip">'),
        ("wind", "historical", '<a href="b_00007_hist.zip">'),
        ("wind", "recent", None),
    ]
    for listing_id, (category, folder, html) in enumerate(pages):
        yield {
            "listing_id": listing_id,
            "fetched_at_utc": LAST_HOUR,
            "category": category,
            "folder": folder,
            "url": "",
            "html": html,
        }


def _generate_station_files(dice: random.Random) -> Iterator[dict]:
    files = [
        (
            "7",
            "b.csv",
            "MESS_DATUM; r1 ;R1;TT_TU;r1_y;eor\n2025080100;1;2;-4;3;eor\n\n2025080100;-1\n2025080101;2;;-999\nx;5",
        ),
        (
            "7",
            "a.csv",
            'Datum,MESS_DATUM,"RF,TU",QN_9\r\n2025-08-01T00:30,2025080100,1,3\r\n2024-03-10 02:00,,"2",3\r\n',
        ),
        ("7", "a.csv", 'Datum,"RF,TU",P\n2025-08-01,7,8\n2022-12-31,1,1'),
        ("7", "A.csv", "MESS_DATUM;R1\nnever;1"),
        (
            "7",
            "c.csv",
            "\n \nMESS_DATUM_ANFANG;MESS_DATUM_BEG;TT_TU;P0\n2025080100;2025080105;1;2;3;4",
        ),
        ("44", "Regen_Rollups.csv", "MESS_DATUM;R1\n2025080100;1"),
        ("44", "notes.csv", "STATIONS_ID;NOTIZ\n44;none"),
        ("44", "header.csv", "MESS_DATUM;R1"),
        ("44", "blank.csv", " \r\n"),
        ("44", "null.csv", None),
    ]
    for file_id, (station_id, file_name, csv_text) in enumerate(files):
        yield {
            "file_id": file_id,
            "station_id": station_id,
            "file_name": file_name,
            "csv_text": csv_text,
        }


def _generate_lab_files(dice: random.Random) -> Iterator[dict]:
    def generate_bacteria_count(day: datetime) -> str:
        valid_count = str(int(dice.uniform(50, 700) + 500 * (day.day % 3 == 1)))
        return _maybe_inject_edge_case(
            dice,
            valid_count,
            [
                ">2400",
                "<10",
                '"3,5"',
                '"1.234,5"',
                "n.a.",
                "-5",
                "",
                "500 KBE",
                "500.01",
            ],
            0.2,
        )

    def generate_csv(days: list[datetime]) -> str:
        separator, header = dice.choice(
            [
                (",", "DATUM,entro,ecoli"),
                (";", "\ufeffDatum;ENTRO;Ecoli;a,b"),
                ("\t", " datum \tentro\tecoli"),
            ]
        )
        lines = [header]
        for day in days + dice.sample(days, len(days) // 3):
            timestamp_variants = [
                f"{day:%Y-%m-%d}",
                f"{day:%Y-%m-%d}T06:00",
                f" {day.day}.{day.month}.{day.year} 6:00:00",
                f"{day:%d.%m.%Y} 10:20",
            ]
            timestamp = _maybe_inject_edge_case(
                dice,
                dice.choice(timestamp_variants),
                ["31.06.2025", "2025-8-1", "", f"{day:%Y-%m-%d} 24:00"],
            )
            lines += [
                separator.join(
                    [
                        timestamp,
                        generate_bacteria_count(day),
                        generate_bacteria_count(day),
                    ][: _maybe_inject_edge_case(dice, 3, [1, 2])]
                ),
                *_maybe_inject_edge_case(dice, [], [[""]]),
            ]
        return dice.choice(["\n", "\r\n"]).join(lines)

    files = [
        (
            site_id,
            "messungen_2025.csv",
            generate_csv(dice.sample(_get_boundary_dates(), 25)),
        )
        for site_id in ["a", "a", "B", "c", "d", "lost", "nowhere"]
    ]
    files += [
        (
            "late",
            "messungen_2024.csv",
            "datum;ecoli;entro\n1.6.2024;100;1\n2.6.2024;900;1",
        ),
        ("dry", "messungen_2025.csv", "datum;ecoli;entro;ecoli\n1.6.2025;100;1;900"),
        ("a", "messungen_25.csv", generate_csv(_get_boundary_dates())),
        ("a", "messungen_2025.csv\n", generate_csv(_get_boundary_dates())),
        ("a", "messungen_2023.csv", "datum;ecoli\n1.6.2023;100"),
        ("a", "messungen_2022.csv", None),
    ]
    for file_id, (site_id, file_name, csv_text) in enumerate(files):
        yield {
            "file_id": file_id,
            "site_id": site_id,
            "file_name": file_name,
            "csv_text": csv_text,
        }


def _generate_river_readings(dice: random.Random) -> Iterator[dict]:
    parameters = [
        "Temperatur",
        "Trübung, quantitativ",
        "Elektrische Leitfähigkeit bei 20 °C",
        "Sauerstoff",
        "pH-Wert",
    ]
    edge_case_parameters = [
        None,
        "",
        "Lufttemperatur",
        "Sauerstoff bei Trübung",
        'Abfluß "ö"; \\',
        "Tru\u0308bung",
    ]
    for site_id, days in zip(
        ["a", "B", "c", "d", "ä", "late", "nowhere"],
        itertools.cycle([_get_boundary_dates(), _get_boundary_dates()[:-5]]),
    ):
        for day, gauge, parameter in itertools.product(
            [d for d in days if dice.random() > 0.2], ["Mühle", "WEHR"], parameters
        ):
            row = {
                "site_id": site_id,
                "messstation": _maybe_inject_edge_case(
                    dice, gauge, [None, "", "M", "MÜHLE alt", " Mühle"], 0.04
                ),
                "gewaesser": _maybe_inject_edge_case(
                    dice, "bach", [None, "Bach "], 0.04
                ),
                "parameter_name": _maybe_inject_edge_case(
                    dice, parameter, edge_case_parameters
                ),
                "datum": _maybe_inject_edge_case(
                    dice,
                    f"{day:%d.%m.%Y}",
                    [
                        None,
                        "Summe",
                        f"{day:%Y-%m-%d}",
                        f"{day.day}.{day.month}.{day.year} 2:30",
                    ],
                ),
                "tagesmittelwert": _maybe_inject_edge_case(
                    dice,
                    f"{dice.uniform(1, 40):.1f}".replace(".", ","),
                    ["1.234,5", "8.4", "-2,5", "n.b.", None],
                ),
            }
            yield from [row] * _maybe_inject_edge_case(dice, 1, [0, 0, 2], 0.2)


def _generate_payloads(dice: random.Random) -> Iterator[dict]:
    def generate_response_body(day: datetime) -> str | None:
        times = [
            _maybe_inject_edge_case(
                dice, f"{day:%Y-%m-%d}T{hour:02d}:00", [None, "soon", f"{day:%Y-%m-%d}"]
            )
            for hour in range(24)
        ]
        hourly = {"time": times, "extra": [1]}
        for name in dice.sample(FORECAST_VARIABLES, 9):
            values = [
                _maybe_inject_edge_case(
                    dice,
                    0 if name == "rain" else dice.randrange(300) / 10,
                    [None, 1],
                    0.04,
                )
                for _ in times
            ]
            hourly[name] = _maybe_inject_edge_case(
                dice, values, [None, None, values[:5], [], 3, {"a": 1}], 0.02
            )
        valid_json = json.dumps({"units": {"rain": "mm"}, "hourly": hourly})
        malformed_bodies = [
            None,
            "",
            "null",
            valid_json[:-1],
            valid_json + "}",
            valid_json + " x",
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
        ]
        return _maybe_inject_edge_case(
            dice,
            valid_json,
            [
                *malformed_bodies,
                '{"error": true}',
                '{"hourly": {"time": []}}',
                '{"hourly": []}',
            ],
            0.25,
        )

    days = [
        datetime(2024, 3, 10),
        datetime(2024, 3, 31),
        *_date_range(datetime(2025, 7, 16), 3),
        *_date_range(datetime(2025, 8, 11), 8),
    ]
    forecast_requests = itertools.product(
        ["a", "B", "d", "ä", "nowhere"], days, ["next_day", "next_day", "backfill"]
    )
    for payload_id, (site_id, day, request_kind) in enumerate(forecast_requests):
        payload = {
            "payload_id": payload_id,
            "site_id": site_id,
            "request_kind": request_kind,
            "timezone": dice.choice(
                [None, "America/Vancouver", "Europe/Berlin", "Mars/Olympus"]
            ),
            "source_name": "made-up",
            "created_at_utc": day - timedelta(minutes=dice.randrange(900)),
            "payload": generate_response_body(day),
        }
        yield from [payload] * _maybe_inject_edge_case(dice, 1, [0, 0, 0, 2], 0.5)


def _generate_prediction_log(dice: random.Random) -> Iterator[dict]:
    for row_seq in range(220):
        day = dice.choice(_get_boundary_dates())
        yield {
            "row_seq": row_seq,
            "site_id": dice.choice([*SITE_IDS[:5], "lost", "nowhere"]),
            "target_name": _maybe_inject_edge_case(
                dice, "ecoli", [" ECOLI", "Pos_Neg\t", "entro", " ", None], 0.3
            ),
            "feature_date": _maybe_inject_edge_case(
                dice, f"{day - timedelta(days=1)}", [None, " unknown "]
            ),
            "prediction_date": _maybe_inject_edge_case(
                dice, f"{day}", [None, "2025-02-30", f" {day:%Y-%m-%d}T23:59"], 0.15
            ),
            "prediction": _maybe_inject_edge_case(
                dice,
                "True",
                ["False", " YES", "n", "0.5", "0.49", "-1", "1e2", "NaN", "", None],
                0.5,
            ),
            "model_name": _maybe_inject_edge_case(dice, "old", [None]),
            "created_at_utc": day + timedelta(hours=2, minutes=30),
            "rain_override": dice.choice([None, "False", "False", " TRUE", "yes"]),
        }


def _generate_model_registry(dice: random.Random) -> Iterator[dict]:
    versions = [
        ("a", "9"),
        ("a", "10.9"),
        ("a", " 10"),
        ("a", "v11"),
        ("a", "1e15"),
        ("B", ""),
        ("B", None),
        ("d", "-2.5"),
    ]
    for row_seq, (site_id, version) in enumerate([*versions, ("nowhere", "1e2")]):
        yield {
            "row_seq": row_seq,
            "site_id": site_id,
            "model_version": version,
            "trained_at": f"run {row_seq}",
        }


def _generate_models(dice: random.Random) -> Iterator[dict]:
    def generate_terms() -> list[dict]:
        feature_names = [
            *dice.sample(DOMAIN_FEATURES, 12),
            "dom_rain_24h",
            "DOM_RAIN_48H",
            None,
        ]
        return [
            {
                "feature": name,
                "median": 2.0,
                "mean": 3.0,
                "std": 40.0,
                "coef": dice.uniform(-0.3, 0.3),
            }
            for name in feature_names
        ]

    metadata_columns = (
        "site_id",
        "task",
        "target_name",
        "best_model",
        "ecoli_threshold",
        "training_row_count",
        "training_max_date",
    )
    models = [
        (
            (
                "a",
                "binary_classification",
                "pos_neg",
                "kept",
                None,
                99,
                "2025-08-16 08:00",
            ),
            -0.3,
            -0.4,
            generate_terms(),
        ),
        (
            ("B", " Binary_Classification", " POS_NEG", None, None, 99, "2025-08-16"),
            -0.6,
            None,
            generate_terms(),
        ),
        (
            ("c", "binary_classification", "pos_neg", "broken", None, 99, "16.8.2025"),
            0.1,
            0.0,
            [*generate_terms(), None],
        ),
        (
            ("d", "regression", None, "counts", None, None, None),
            499.9,
            5.0,
            generate_terms(),
        ),
        (("ä", None, "Ecoli", "counts", 3.0, 0, None), 3.0, None, generate_terms()),
        (
            ("late", "regression", "pos_neg", "broken", None, 0, None),
            0.0,
            0.0,
            generate_terms(),
        ),
        (
            ("dry", "binary_classification", "pos_neg", "broken", None, None, None),
            math.nan,
            0.0,
            [],
        ),
        (("nowhere", "", "entro", "broken", None, 0, None), 0.0, 0.0, None),
    ]
    for metadata, intercept, shift, features in models:
        yield {
            **dict(zip(metadata_columns, metadata)),
            "intercept": intercept,
            "shift": shift,
            "features": features,
        }
