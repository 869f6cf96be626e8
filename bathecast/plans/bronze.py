"""Select weather archives to fetch and ingest, and define their precedence over stored readings."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import CATEGORIES, HISTORY_START, READING_FIELDS
from bathecast.functions.calendar import to_utc
from bathecast.functions.numbers import clipped
from bathecast.functions.text import first_matching_condition, station_in_file_name
from bathecast.functions.times import hour_stamp, is_full_hour, timestamp_ntz_literal
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.grid import find_missing_hours_in_range
from bathecast.operators.joins import salted_join
from bathecast.plans.readings import READING_KEY, align_categories
from bathecast.sources import archives as archive_files
from bathecast.sources.ledger import ensure_tracking_columns
from bathecast.sources.listings import with_archive_links

# Deduplication order: the version of a reading that sorts last by these columns is kept.
PRECEDENCE = ("origin_rank", "ingest_seq", "revision", "line_no")

# Origins in ascending precedence. Historical archives rank highest because they are quality-checked.
_ORIGINS = ("stored", "recent", "historical")

# History is considered complete if the first reading is at or before this timestamp.
LATEST_COMPLETE_START = HISTORY_START + timedelta(days=31)

# The only reason for skipping an archive that may no longer apply on a later run.
UNMATCHED_STATION_REASON = "station of no site"

# Archive file suffix for categories that have no recent or historical folders.
_ROOT_ARCHIVE_SUFFIX = "_row.zip"


def get_history_status(sites_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return the first stored timestamp and a backfill flag per category for each station linked to a site."""
    stations_df = sites_df.select("station_id").dropna().distinct()
    first_ts_df = readings_df.groupBy("station_id", "category").agg(
        F.min("ts").alias("first_ts")
    )
    needs_backfill = F.col("first_ts").isNull() | (
        F.col("first_ts") > timestamp_ntz_literal(LATEST_COMPLETE_START)
    )
    return (
        stations_df.withColumn("category", F.explode(F.lit(list(CATEGORIES))))
        .join(first_ts_df, ["station_id", "category"], "left")
        .withColumn("needs_backfill", needs_backfill)
    )


def classify_archives(
    archives_df: DataFrame, status_df: DataFrame, id_column: str = "archive_id"
) -> DataFrame:
    """Add the ``station_id`` from each archive's file name, and a ``reason`` if it should be skipped.

    ``status_df`` is the output of :func:`get_history_status`.
    """
    backfill_categories = F.collect_list(
        F.when(F.col("needs_backfill"), F.col("category"))
    ).alias("lacking_history")
    folder = F.col("folder")
    skip_conditions = {
        "no station in the name": F.col("station_id").isNull(),
        UNMATCHED_STATION_REASON: F.col("lacking_history").isNull(),
        "unknown folder": ~folder.isin("recent", "historical", "root"),
        "not a data archive": (folder == "root")
        & ~F.col("file_name").endswith(_ROOT_ARCHIVE_SUFFIX),
        "history not needed": (folder == "historical")
        & ~F.array_contains("lacking_history", F.col("category")),
    }
    stations_df = status_df.groupBy("station_id").agg(backfill_categories)
    joined_df = salted_join(
        with_station_id(archives_df),
        stations_df,
        "station_id",
        salt_by=id_column,
        how="left",
    )
    return joined_df.withColumn(
        "reason", first_matching_condition(skip_conditions)
    ).drop("lacking_history")


def with_station_id(archives_df: DataFrame) -> DataFrame:
    """Add the ``station_id`` parsed from the archive's file name. Station IDs inside the file are ignored."""
    return archives_df.withColumn(
        "station_id", station_in_file_name(F.col("file_name"))
    )


def build_fetch_plan(listings_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Select the archives to fetch from the directory listings.

    A category's root folder is a fallback, used only if its recent folder lists no archives.
    """
    links_df = (
        with_archive_links(listings_df)
        .select("category", "folder", F.explode("files").alias("file_name"))
        .distinct()
    )
    excluded_roots_df = (
        links_df.filter("folder = 'recent'")
        .select("category", F.lit("root").alias("folder"))
        .distinct()
    )
    eligible_df = classify_archives(links_df, status_df, "file_name").filter(
        F.col("reason").isNull()
    )
    return eligible_df.join(
        excluded_roots_df, ["category", "folder"], "left_anti"
    ).select("category", "folder", "file_name", "station_id")


def classify_archives_for_all_stations(archives_df: DataFrame) -> DataFrame:
    """Classify archives like :func:`classify_archives`, but accept any with a station ID in the file name."""
    return with_station_id(archives_df).withColumn(
        "reason", F.when(F.isnull("station_id"), "no station in the name")
    )


def parse_archive_lines(extracted_df: DataFrame) -> DataFrame:
    """Parse the lines of extracted archives, adding the hourly ``ts`` and a ``reason`` for lines to skip."""
    is_before_history = (F.col("folder") == "historical") & (
        F.col("ts") < timestamp_ntz_literal(HISTORY_START)
    )
    skip_conditions = {
        "line with an unreadable hour": F.isnull("ts"),
        "line before the start of history": is_before_history,
    }
    lines_df = with_parsed_columns(
        archive_files.read_lines(extracted_df), ts=hour_stamp(F.col("mess_datum"))
    )
    return lines_df.withColumn("reason", first_matching_condition(skip_conditions))


def get_archive_versions(extracted_df: DataFrame) -> DataFrame:
    """Convert the valid lines of extracted archives to reading versions, using the archive ID as ``ingest_seq``."""
    lines_df = (
        parse_archive_lines(extracted_df)
        .filter(F.isnull("reason"))
        .withColumnRenamed("archive_id", "ingest_seq")
    )
    return _to_versions(
        lines_df,
        F.when(F.col("folder") == "historical", "historical").otherwise("recent"),
    )


def get_stored_versions(readings_df: DataFrame) -> DataFrame:
    """Convert keyed readings to the schema returned by :func:`get_archive_versions`."""
    return _to_versions(readings_df.withColumn("line_no", F.lit(0)), F.lit("stored"))


def _to_versions(lines_df: DataFrame, origin: Column) -> DataFrame:
    origin_rank = F.array_position(F.lit(list(_ORIGINS)), origin).cast("int")
    ranked_df = ensure_tracking_columns(lines_df, "ingest_seq").withColumns(
        {"origin": origin, "origin_rank": origin_rank}
    )
    return ranked_df.select(*READING_KEY, "origin", *PRECEDENCE, *READING_FIELDS)


def get_grid_end(now: datetime) -> datetime:
    """Return the last hour of the weather grid: 23:00 UTC tomorrow."""
    return datetime.combine(to_utc(now).date() + timedelta(days=1), time(23))


def build_clipped_hours(readings_df: DataFrame) -> DataFrame:
    """Return one row per station and observed hour, with quality flags and clipped values for all categories."""
    return align_categories(readings_df, clipped, flags=True).drop("categories")


def build_hourly_grid(readings_df: DataFrame, now: datetime) -> DataFrame:
    """The clipped hours of every station on the whole grid since the start of history, empty ones included.

    The empty hours are worked out day by day, and are never shuffled.
    """
    grid_end = get_grid_end(now)
    is_on_grid = F.col("ts").between(
        timestamp_ntz_literal(HISTORY_START), timestamp_ntz_literal(grid_end)
    ) & is_full_hour(F.col("ts"))
    observed_df = build_clipped_hours(
        readings_df.filter(is_on_grid & F.isnotnull("station_id"))
    )
    missing_df = find_missing_hours_in_range(
        readings_df.filter(F.col("category").isin(*CATEGORIES)),
        ["station_id"],
        HISTORY_START,
        grid_end,
    )
    return observed_df.unionByName(missing_df, allowMissingColumns=True)
