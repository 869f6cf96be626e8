"""Parse weather station CSV files with varying separators, headers and columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import TIMESTAMP_HEADERS, SIGNED_PREFIXES
from bathecast.functions.numbers import number, plausible
from bathecast.functions.text import first_matching_condition
from bathecast.functions.times import hour_stamp, parse_iso_timestamp
from bathecast.operators.columns import with_parsed_columns
from bathecast.sources import csv_text
from bathecast.sources.ledger import ensure_tracking_columns

_ISO_TIME_HEADER_NAME = "DATUM"

# Non-measurement headers: timestamps, identifiers, quality flags, the end-of-row marker and earlier merge artifacts.
_METADATA_HEADER_PATTERN = r"\A(?:DATUM|EOR|STATIONS_ID)\z|\A(?:MESS_DATUM|QN_)|_Y\z"

# Files with this substring in their name contain rain totals derived from the other files.
_DERIVED_FILE_MARKER = "regen_rollups"

_SIGNED_HEADER_PATTERN = rf"\A(?:{'|'.join(SIGNED_PREFIXES).upper()})"


def skipped_files(files: DataFrame) -> DataFrame:
    """Return the files that are excluded from the readings, with the rejection ``reason``."""
    rejected_files = _with_reject_reason(
        ensure_tracking_columns(files, "file_id")
    ).dropna(subset="reason")
    return rejected_files.select(
        "file_id", "station_id", "file_name", "input_key", "reason"
    )


def read_values(files: DataFrame) -> DataFrame:
    """Unpivot lines with a valid timestamp into one row per line and value column.

    Implausible values become null. Duplicate timestamps are preserved.
    """
    lines = read_lines(files).filter(F.col("ts").isNotNull())
    unpivoted_df = lines.select("*", F.inline("value_columns")).withColumn(
        "value", number(F.get("fields", "position"))
    )
    value = plausible(
        F.col("value"), signed=F.col("column_name").rlike(_SIGNED_HEADER_PATTERN)
    )
    return unpivoted_df.select(
        "file_id",
        "file_name",
        "line_no",
        "column_name",
        "station_id",
        "ts",
        value.alias("value"),
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Return each data line of the valid files with its ``fields`` and ``ts``, which is null if unparseable."""
    valid_files = _with_reject_reason(files).filter(F.col("reason").isNull())
    value_names = F.filter(
        F.array_distinct("header"), lambda name: ~name.rlike(_METADATA_HEADER_PATTERN)
    )
    files_with_positions = valid_files.withColumns(
        {
            "iso_time_at": csv_text.find_header_index(_ISO_TIME_HEADER_NAME),
            "hour_stamp_at": csv_text.find_header_index(*TIMESTAMP_HEADERS),
            "value_columns": F.transform(value_names, _with_position),
        }
    )
    timestamp = F.when(
        F.col("iso_time_at").isNotNull(),
        parse_iso_timestamp(F.get("fields", "iso_time_at")),
    ).otherwise(hour_stamp(F.get("fields", "hour_stamp_at")))
    return with_parsed_columns(
        csv_text.explode_data_lines(files_with_positions, "file_id"), ts=timestamp
    )


def _with_position(name: Column) -> Column:
    position = F.array_position("header", name).cast("int") - 1
    return F.struct(name.alias("column_name"), position.alias("position"))


def _with_reject_reason(files: DataFrame) -> DataFrame:
    reject_rules = {
        "derived rain totals": F.col("file_name").rlike(f"(?i){_DERIVED_FILE_MARKER}"),
        "empty file": F.col("header").isNull(),
        "no time column": csv_text.find_header_index(
            _ISO_TIME_HEADER_NAME, *TIMESTAMP_HEADERS
        ).isNull(),
        "no data line": ~csv_text.has_data_line(),
    }
    return csv_text.with_header(files, _detect_separator).withColumn(
        "reason", first_matching_condition(reject_rules)
    )


def _detect_separator(header: Column) -> Column:
    return F.when(header.contains(",") & ~header.contains(";"), ",").otherwise(";")
