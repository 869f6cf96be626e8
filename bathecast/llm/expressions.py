"""Native Spark column expressions shared by the corpus operators. None use Python UDFs."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` column from a single literal, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<long>"
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so a naive scan is quadratic. This implementation scans blocks of
    about sqrt(n) elements, then scans the block totals.
    """

    def scan(items: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            items,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), F.size(items), block_size),
            lambda start: scan(F.slice(items, start + 1, block_size)),
        )

    def apply_prefix(block: Column, prefix: Column) -> Column:
        return F.transform(
            F.slice(block, 2, F.size(block)), lambda value: combine(prefix, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        prefixes = F.slice(
            scan(F.transform(blocks, lambda block: F.element_at(block, -1))),
            1,
            F.size(blocks),
        )
        return F.array_prepend(F.flatten(F.zip_with(blocks, prefixes, apply_prefix)), 0)

    return let(let(values, scan_blocks), merge_blocks)
