"""Column functions for cleaning and classifying text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# ASCII replacements for German characters in series codes.
_ASCII_TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    # Fast path: padding is nearly always spaces, which a plain trim removes much faster.
    only_spaces = ~(text.contains("\t") | text.contains("\r") | text.contains("\n"))
    return F.when(only_spaces, F.trim(text)).otherwise(
        F.btrim(F.trim(text), F.lit(" \t\r\n"))
    )


def normalize_token(text: Column) -> Column:
    """Trim and lowercase a string for comparing names and keywords."""
    return F.lower(trim_whitespace(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def classify_by_keyword(text: Column, keywords: Mapping[str, str]) -> Column:
    """Return the first label whose keyword occurs in the text (case-sensitive)."""
    return first_matching_condition(
        {label: text.contains(keyword) for label, keyword in keywords.items()}
    )


def build_series_code(gauge: Column, river: Column, parameter: Column) -> Column:
    """Build the short code for a river series, such as ``Mü_Ba_SpezLeitfaehigkeit``.

    Any measurement condition suffix (``bei 20 °C``) is dropped.
    """
    parameter_name = F.replace(F.substring_index(parameter, "bei ", 1), F.lit(" "))
    for char, replacement in _ASCII_TRANSLITERATIONS.items():
        parameter_name = F.replace(parameter_name, F.lit(char), F.lit(replacement))
    return F.concat(
        _abbreviate(gauge), F.lit("_"), _abbreviate(river), F.lit("_"), parameter_name
    )


def _abbreviate(name: Column) -> Column:
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 1)))


def station_in_file_name(file_name: Column) -> Column:
    """Extract the station ID (``_ddddd_``) from an archive file name, without leading zeros."""
    return F.regexp_extract(file_name, "_([0-9]{5})_", 1).try_cast("int").cast("string")
