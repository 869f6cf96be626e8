"""Join strategies beyond Spark's built-in join types."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bathecast.runtime import checkpoint

_NUM_SALT_BUCKETS = 64

# A hash table of this many short keys takes about 100 MB.
_MOST_BROADCAST_KEYS = 1_000_000

# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 15.
_FILTER_WORDS = 1 << 20


def salted_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed join keys to a lookup table with one row per key.

    Adaptive query execution can't split a skewed join whose other side is an aggregate on the join key,
    so the keys are salted explicitly with a hash of ``salt_by``.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(prevent_broadcast(replicated_df), [*keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, *keys: str, salt_by: str | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose keys exist in ``other_df``.

    The distinct keys are counted to choose a strategy. A small key set is broadcast to avoid shuffling ``df``.
    Otherwise rows are prefiltered with a Bloom filter (if the key types match), then shuffled and matched
    exactly. Pass ``salt_by`` to salt that join if the keys may be skewed.
    """
    keys_df = checkpoint(other_df.select(*keys).distinct())
    if keys_df.count() <= _MOST_BROADCAST_KEYS:
        return df.join(F.broadcast(keys_df), list(keys), "left_semi")
    if df.select(*keys).dtypes == keys_df.dtypes:
        df = _prefilter_by_key_hash(df, keys_df, keys)
    if salt_by is None:
        return df.join(prevent_broadcast(keys_df), list(keys), "left_semi")
    return salted_join(df, keys_df, *keys, salt_by=salt_by, how="left_semi")


def _prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter built from ``keys_df`` without shuffling ``df``.

    The result may contain false positives. Key types must match for equal keys to have equal hashes.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that ``df`` is not broadcast.

    The planner estimates size from the compressed input and ignores the rows that generators add,
    so it underestimates extracted files and date spines by a factor of several hundred.
    """
    return df.hint("merge")


def asof_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the latest right row at or before it, with nulls if there is no match.

    ``right_df`` must have one row per key and time. Both sides are unioned into one ordered series,
    which costs a single sort and avoids generating row pairs.
    """
    value_columns = [name for name in right_df.columns if name not in (*keys, on)]
    packed_df = right_df.select(*keys, on, F.struct(*value_columns).alias("_right"))
    is_left = F.col("_right").isNull()
    asof_window = (
        Window.partitionBy(*keys)
        .orderBy(on, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_df.unionByName(packed_df, allowMissingColumns=True)
        .withColumn("_match", F.last("_right", ignorenulls=True).over(asof_window))
        .filter(is_left)
        .select(*left_df.columns, "_match.*")
    )
