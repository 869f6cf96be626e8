"""Parsing for the sites' yearly lab CSV files, whose format varies from year to year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.functions.numbers import germ_count
from bathecast.functions.text import first_matching_condition
from bathecast.functions.times import mixed_time
from bathecast.operators.columns import with_parsed_columns
from bathecast.sources import csv_text
from bathecast.sources.ledger import ensure_tracking_columns

_YEARLY_FILE_PATTERN = r"\Amessungen_[0-9]{4}\.csv\z"

# Required lab file columns, mapped to their parsers.
_REQUIRED_COLUMNS = {"datum": mixed_time, "ecoli": germ_count, "entro": germ_count}


def filter_yearly_files(files: DataFrame) -> DataFrame:
    """Keep only files named ``messungen_<year>.csv``. Other files are drafts or copies."""
    return files.filter(F.col("file_name").rlike(_YEARLY_FILE_PATTERN))


def read_samples(files: DataFrame) -> DataFrame:
    """Return one row per water sample with a valid timestamp. Duplicates are kept; unparseable counts are null."""
    return read_lines(files).filter(F.col("datum").isNotNull())


def read_lines(files: DataFrame) -> DataFrame:
    """Parse every data line of the valid files. ``datum`` is null if the timestamp is unparseable."""
    indices = {
        f"{name}_at": csv_text.find_header_index(name.upper())
        for name in _REQUIRED_COLUMNS
    }
    valid_files = (
        _with_reject_reason(filter_yearly_files(files))
        .filter(F.col("reason").isNull())
        .withColumns(indices)
    )
    parsed_columns = {
        name: parse(F.get("fields", f"{name}_at"))
        for name, parse in _REQUIRED_COLUMNS.items()
    }
    samples = with_parsed_columns(
        csv_text.explode_data_lines(valid_files, "file_id"), **parsed_columns
    )
    return samples.select("file_id", "line_no", "site_id", *_REQUIRED_COLUMNS)


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection ``reason``."""
    rejected = _with_reject_reason(ensure_tracking_columns(files, "file_id")).dropna(
        subset="reason"
    )
    return rejected.select("file_id", "site_id", "file_name", "input_key", "reason")


def _with_reject_reason(files: DataFrame) -> DataFrame:
    reject_rules = {
        "not a yearly file": ~F.col("file_name").rlike(_YEARLY_FILE_PATTERN),
        "empty file": F.col("header").isNull(),
        **{
            f"no column {name}": ~F.array_contains("header", name.upper())
            for name in _REQUIRED_COLUMNS
        },
        "no data line": ~csv_text.has_data_line(),
    }
    return csv_text.with_header(files, _detect_separator).withColumn(
        "reason", first_matching_condition(reject_rules)
    )


def _detect_separator(header: Column) -> Column:
    return (
        F.when(header.contains(";"), ";")
        .when(header.contains("\t"), "\t")
        .otherwise(",")
    )
