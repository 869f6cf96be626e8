"""Mix sources to target weights without splitting documents, using subset-sum budget fitting.

Each source is repeated for as many full epochs as fit in its token target. To fill the remainder, documents
are counted by exact length, a bounded knapsack chooses how many of each length to take, and a seeded hash
selects which ones. A task only needs a source's length histogram, which is small: documents totalling
n tokens have at most sqrt(2n) distinct lengths.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bathecast.llm.expressions import word_count
from bathecast.llm.tables import alias_columns, pack_record, unpack_record
from bathecast.operators.ranking import with_row_index
from bathecast.runtime import checkpoint

# Salt buckets for ranking documents of the same source and length, a key that duplicate texts can skew.
_LANES = 4096
# Minimum number of budget tokens reserved for the knapsack solver. The rest are allocated proportionally.
_KNAPSACK_TOKENS = 1 << 16


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` to ``documents`` (``doc_id``, ``source``): the number of times each appears in the mix.

    Also adds ``size`` (by default the word count of ``text``) and the source's ``source_size`` and ``target``.
    The budget is ``budget_share`` of the total size, split across sources by ``weights`` (``source``,
    ``weight``). Targets are capped at ``max_copies`` times the source size, and the excess is redistributed
    by weight. A source's selected size equals its rounded target, or is as close as document lengths allow.

    Null is treated as a regular source. Sources without a positive weight get no budget, and duplicate
    weight rows are summed. A null text or size counts as 0, and such documents get one copy per full epoch
    of their source. Documents are never truncated. Results are deterministic, except that rows with the
    same id, source and size are interchangeable. Output columns overwrite input columns of the same name,
    and empty input returns an empty result.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "budget_share must not be negative, and max_copies must be at least 1."
        )
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    salt = F.pmod(sample_hash, F.lit(_LANES))
    records = pack_record(
        documents, group=_null_safe_source_key(), size=size, draw=sample_hash, lane=salt
    )

    salted_counts = checkpoint(records.groupBy("group", "size", "lane").count())
    length_counts = salted_counts.groupBy("group", "size").agg(
        F.sum("count").alias("count")
    )
    histogram = F.sort_array(F.collect_list(F.struct("size", "count")))
    sources = length_counts.groupBy("group").agg(
        *alias_columns(source_size=F.sum(F.expr("size * count")), lengths=histogram)
    )
    sources = _with_token_targets(sources, weights, budget_share, max_copies)

    full_epochs = F.coalesce(
        F.floor(F.try_divide(F.round("target"), "source_size")), F.lit(0)
    )
    remaining_budget = (F.round("target") - full_epochs * F.col("source_size")).cast(
        "long"
    )
    plans = sources.withColumns(
        {
            "passes": full_epochs,
            "wanted": _make_fit_budget_udf(seed)("lengths", remaining_budget),
        }
    )
    plans = plans.select(
        "group",
        "source_size",
        "target",
        "passes",
        F.inline(F.arrays_zip("lengths.size", "wanted")),
    )

    cumulative_window = Window.partitionBy("group", "size").orderBy("lane")
    remaining_quota = (
        F.col("wanted") - F.sum("count").over(cumulative_window) + F.col("count")
    )
    quotas = salted_counts.join(plans, ["group", "size"]).withColumn(
        "wanted", remaining_quota
    )
    rank = F.row_number().over(
        Window.partitionBy("group", "size", "lane").orderBy("draw")
    )
    copies = (F.col("passes") + (rank <= F.col("wanted")).cast("int")).cast("int")
    mixed = records.join(quotas, ["group", "size", "lane"]).withColumn("copies", copies)
    return unpack_record(mixed, "size", "source_size", "target", "copies")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        documents.select("source").distinct().withColumn("is_null", F.isnull("source"))
    )
    indexed = with_row_index(checkpoint(sources), "number", [], ["is_null", "source"])
    weight = F.lit([float(value) for value in cycle])[
        (F.col("number") % len(cycle)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select for each of ``lengths`` (ascending) so that they total ``budget``.

    Most of a large budget is allocated proportionally, which preserves the length distribution. The
    remainder is matched exactly if possible, otherwise to the nearest reachable sum (the lower on a tie).
    """
    selected_counts = np.zeros_like(counts)
    proportional_budget = budget - max(
        _KNAPSACK_TOKENS, 2 * int(lengths.max(initial=0))
    )
    if proportional_budget > 0:
        fraction = proportional_budget / int(lengths @ counts)
        carry = 0.0
        for idx in np.flatnonzero(lengths)[::-1]:
            carry += fraction * counts[idx] * lengths[idx]
            selected_counts[idx] = min(counts[idx], max(0, round(carry / lengths[idx])))
            carry -= selected_counts[idx] * lengths[idx]
    return selected_counts + _solve_knapsack(
        lengths, counts - selected_counts, budget - int(lengths @ selected_counts), seed
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum, recording the item that first reaches each sum for backtracking."""
    limit = budget + min(budget, int(lengths.max(initial=0)))
    items = [
        (idx, n)
        for idx in np.flatnonzero(lengths)
        for n in _binary_split(min(counts[idx], limit // lengths[idx]))
    ]
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for item_idx in np.random.default_rng(abs(seed)).permutation(len(items)):
        if reachable[budget]:
            break
        idx, n = items[item_idx]
        item_size = n * lengths[idx]
        new_sums = item_size + np.flatnonzero(
            reachable[:-item_size] & ~reachable[item_size:]
        )
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        idx, n = items[backpointers[total]]
        selected_counts[idx] += n
        total -= n * lengths[idx]
    return selected_counts


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and the remainder, so that every integer up to ``count`` is the sum of some subset."""
    power = 1
    while count > 0:
        yield min(power, count)
        count, power = count - power, 2 * power


def _make_fit_budget_udf(seed: int) -> Callable[[Column | str, Column], Column]:
    def fit(histograms: pa.Array, budgets: pa.Array) -> pa.Array:
        plans = [
            fit_budget(
                *(field.to_numpy() for field in histogram.values.flatten()),
                budget.as_py(),
                seed
            )
            for histogram, budget in zip(histograms, budgets, strict=True)
        ]
        return pa.array(plans, pa.list_(pa.int64()))

    # Mark the UDF as nondeterministic so that Spark does not duplicate it into inferred filters.
    return F.arrow_udf(fit, "array<long>").asNondeterministic()


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that nulls match when it is used as a join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _with_token_targets(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit weight until uncapped sources absorb the budget."""
    source_weights = weights.groupBy(_null_safe_source_key().alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(sources.join(source_weights, "group", "left"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        aggregates = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_tokens, capped_tokens, uncapped_weight = sources.agg(*aggregates).first()
        next_level = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level
