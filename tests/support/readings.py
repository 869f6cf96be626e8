"""Generators for synthetic station readings at any scale."""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import DataFrame, SparkSession

from bathecast.catalog import (
    CATEGORIES,
    CATEGORY_MEASURES,
    READING_FIELDS,
    SOLAR_TIME_COLUMN,
)
from tests.support.rows import table


def create_readings_df(spark: SparkSession, num_days: int) -> DataFrame:
    """Create keyed readings for one station, with one row per category and hour over `num_days` days."""
    num_hours = 24 * num_days
    indexed_measures = list(enumerate(CATEGORY_MEASURES.values()))
    expr_template = (
        "if(id div {} = {}, string(pmod(hash(id, '{name}'), 200) / 10), null) as {name}"
    )
    return spark.range(0, num_hours * len(CATEGORIES), 1, 1).selectExpr(
        "'7' as station_id",
        f"array{CATEGORIES}[int(id div {num_hours})] as category",
        f"timestampadd(HOUR, id % {num_hours}, timestamp_ntz'2025-01-01') as ts",
        "id as ingest_seq",
        "'3' as qn",
        *(
            expr_template.format(num_hours, category_index, name=name)
            for category_index, measures in indexed_measures
            for name in measures
        ),
        f"string(null) as {SOLAR_TIME_COLUMN}",
    )


def create_dirty_readings_df(spark: SparkSession) -> DataFrame:
    """Create unordered keyed readings across several partitions, with revisions and deliberately malformed values."""
    raw_values = [
        " 1.5",
        "-2",
        "-999",
        "-998.5",
        "+.25\r\n",
        "\t3.",
        "1E2",
        "1e-999",
        "0",
        "1e999",
        "1e",
        "1 2",
        ".",
    ]
    raw_values += [None, "", "1;2", ";", "NaN", "7d", "1_0", "0x1", "\u0663", "\x0b1"]
    start_times = [
        datetime(1969, 12, 31, 22),
        datetime(2022, 12, 31, 22),
        datetime(2025, 3, 9),
        datetime(2099, 1, 1, 22),
    ]
    rng = Random(0)
    rows = [
        (
            rng.choice(["1", "2", "\u00e4"]),
            rng.choice([*CATEGORIES, "wind"]),
            rng.choice(start_times) + timedelta(hours=rng.randrange(4)),
            ingest_seq,
            *rng.choices(raw_values, k=len(READING_FIELDS)),
        )
        for ingest_seq in (-(2**63), *range(1, 600), 2**63 - 1)
    ]
    fields_ddl = ", ".join(f"{name} string" for name in READING_FIELDS)
    schema = f"station_id string, category string, ts timestamp_ntz, ingest_seq long, {fields_ddl}"
    return table(spark, schema, rows + rows[:50]).repartition(3)
