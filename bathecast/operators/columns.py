"""Helpers for selecting, validating and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output columns of pack_string_columns: a delimited string, and a fallback array for when concatenation is lossy.
PACKED_TEXT_COLUMNS = ("_joined_texts", "_listed_texts")


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(rows: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` if ``rows`` is missing any of the named columns."""
    missing_columns = [name for name in names if name not in rows.columns]
    if missing_columns:
        raise ValueError(f"The {table_name} lacks the columns {missing_columns}.")


def resolve_column_names(
    requested: Iterable[str],
    available: Sequence[str],
    aliases: Mapping[str, str],
    *,
    strict: bool = False,
) -> list[str]:
    """Resolve aliases in the requested names and deduplicate them, preserving order.

    Unknown names are dropped, or raise ``ValueError`` if ``strict`` is set.
    """
    names = list(dict.fromkeys(aliases.get(name, name) for name in requested))
    unknown = [name for name in names if name not in available]
    if strict and unknown:
        raise ValueError(f"Unknown series {unknown}; choose from {list(available)}.")
    return [name for name in names if name in available]


def with_parsed_columns(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that downstream filters don't re-evaluate them.

    Catalyst inlines a projected expression into every predicate it pushes down, so a parser would
    run several times per row. Producing the columns with a generator blocks that pushdown.
    """
    fields = F.struct(*(column.alias(name) for name, column in expressions.items()))
    return rows.select("*", F.inline(F.array(fields)))


def pack_string_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Losslessly pack string columns into ``PACKED_TEXT_COLUMNS``; :func:`unpack_string_columns` restores them.

    In a shuffle or sort, each column costs eight bytes even when null. Packing reduces that to one semicolon.
    """
    if not names:
        return rows
    concat_column, array_column = PACKED_TEXT_COLUMNS
    values = (F.coalesce(quoted(name), F.lit("")) for name in names)
    packed_df = rows.withColumns(
        {
            array_column: F.array(*map(quoted, names)),
            concat_column: F.concat_ws(";", *values),
        }
    )
    is_lossy = (
        F.array_contains(array_column, "")
        | F.concat_ws("", array_column).contains(";")
        | ~F.is_valid_utf8(concat_column)
    )
    return packed_df.withColumn(
        array_column, F.when(is_lossy, F.col(array_column))
    ).drop(*names)


def unpack_string_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reverse :func:`pack_string_columns`, appending the restored columns after the others."""
    if not names:
        return rows
    concat_column, array_column = PACKED_TEXT_COLUMNS
    split_df = rows.withColumn(
        concat_column, F.coalesce(array_column, F.split(concat_column, ";"))
    )
    expr_template = f"if({array_column} is null and octet_length(get({concat_column}, {{0}})) = 0, null, get({concat_column}, {{0}}))"
    unpacked_columns = {
        name: F.expr(expr_template.format(position))
        for position, name in enumerate(names)
    }
    return split_df.withColumns(unpacked_columns).drop(*PACKED_TEXT_COLUMNS)


def to_double_array(names: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(f"cast(array({', '.join(map(quoted, names))}) as array<double>)")


def column_name_at(names: Iterable[str], index_column: str) -> Column:
    """Return the column name for an index into the array built by :func:`to_double_array`."""
    return F.expr(
        f"cast(array({', '.join(map(repr, names))}) as array<string>)[{quoted(index_column)}]"
    )


def to_name_value_array(names: Iterable[str]) -> Column:
    """Combine numeric columns into an array of ``(name, value)`` structs, sorted by name."""
    entries = (
        f"named_struct('name', {name!r}, 'value', double({quoted(name)}))"
        for name in sorted(names)
    )
    return F.expr(f"array({', '.join(entries)})")
