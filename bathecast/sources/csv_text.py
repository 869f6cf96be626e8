"""Parsing for DataFrames that hold one CSV file per row, each with its own separator and header.

Spark's CSV reader maps columns by position across files, silently misaligning files with a different
column order. This module parses each file's header once and attaches it to that file's lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.functions.text import BYTE_ORDER_MARK, trim_whitespace
from bathecast.operators.columns import with_parsed_columns
from bathecast.runtime import spread

_LINES_PER_BLOCK = 2000
_FIRST_NONBLANK_LINE_PATTERN = r"\A(?:[ \t\r]*+\n)*+([^\n]*)"
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def with_header(
    files: DataFrame, get_separator: Callable[[Column], Column]
) -> DataFrame:
    """Add ``separator`` and ``header`` columns parsed from ``csv_text``. The header is null for an empty file.

    ``get_separator`` receives the header line. Names are trimmed, uppercased and stripped of byte order marks.
    """
    first_line = F.replace(
        F.regexp_extract("csv_text", _FIRST_NONBLANK_LINE_PATTERN, 1),
        F.lit(BYTE_ORDER_MARK),
    )
    line = F.col("header_line")
    names = F.transform(
        split_fields(line, get_separator(line)),
        lambda name: F.upper(trim_whitespace(name)),
    )
    columns = {
        "separator": get_separator(line),
        "header": F.when(trim_whitespace(line) != "", names),
    }
    return with_parsed_columns(
        with_parsed_columns(files, header_line=first_line), **columns
    ).drop("header_line")


def has_data_line() -> Column:
    """Return whether ``csv_text`` has a non-blank line after the header."""
    return F.col("csv_text").rlike(r"\A[ \t\r\n]*+[^\n]*+[ \t\r\n]*+(?!\z)")


def find_header_index(*names: str) -> Column:
    """Return the zero-based index of the first of ``names`` found in ``header``, or null if none is found."""
    return (
        F.coalesce(
            *(F.nullif(F.array_position("header", name), F.lit(0)) for name in names)
        ).cast("int")
        - 1
    )


def explode_data_lines(files: DataFrame, *file_key: str) -> DataFrame:
    """Explode each file into one row per data line, with its ``fields`` and a one-based ``line_no``.

    Blank lines are not counted. ``files`` must come from :func:`with_header`. Lines are repartitioned
    in blocks so that even a single large file is parsed in parallel.
    """
    nonblank = F.filter(
        F.split("csv_text", r"\r?\n"), lambda line: line.rlike(r"[^ \t\r]")
    )
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("lines"), F.lit(1)), F.lit(_LINES_PER_BLOCK)
    )
    slices = F.transform(
        block_starts, lambda start: F.slice("lines", start + 1, _LINES_PER_BLOCK)
    )
    blocks = with_parsed_columns(files, lines=nonblank).select(
        "*", F.posexplode(slices).alias("block_no", "block")
    )
    lines = spread(blocks, *file_key, "block_no").select(
        "*", F.posexplode("block").alias("offset", "line")
    )
    line_no = F.col("block_no") * _LINES_PER_BLOCK + F.col("offset") + 1
    return with_parsed_columns(
        lines, fields=split_fields(F.col("line"), F.col("separator"))
    ).select(*files.drop("csv_text").columns, line_no.alias("line_no"), "fields")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a CSV line into fields. Double-quoted fields may contain the separator and escaped (doubled) quotes."""
    pattern = F.format_string(
        f'%1$s((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^%1$s]*)', separator
    )
    fields = F.transform(
        F.regexp_extract_all(F.concat(separator, line), pattern), _unquote
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, separator))


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
