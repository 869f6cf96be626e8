"""Track the inputs a job has processed, so that each run handles only new and changed inputs.

An input is a file, or a row that represents one. It has four tracking columns: ``input_key`` identifies it,
``delivery`` is its change fingerprint, ``arrival`` gives its arrival order, and ``revision`` counts how often
it was processed before. A job records an intake as its last step, so interrupted work is retried on the next run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.operators.joins import prevent_broadcast, semi_join
from bathecast.runtime import checkpoint
from bathecast.sources.table import Table

TRACKING_COLUMNS = ("input_key", "delivery", "arrival", "revision")

# Maximum number of input keys in an IN filter, which Spark applies before opening any file.
_MOST_NAMED_INPUTS = 20_000

# Compaction interval, which caps the number of writes that make up a ledger.
_VERSIONS_PER_REWRITE = 24


def ensure_tracking_columns(rows: DataFrame, id_column: str) -> DataFrame:
    """Add ``TRACKING_COLUMNS`` if missing, treating the rows as immutable and keyed and ordered by ``id_column``."""
    if "input_key" in rows.columns:
        return rows
    row_id = F.col(id_column)
    return rows.withColumns(
        dict(
            zip(
                TRACKING_COLUMNS,
                (row_id, F.lit(0).cast("long"), row_id, F.lit(0)),
                strict=True,
            )
        )
    )


@dataclass(frozen=True)
class InputSelection:
    """A set of inputs, with one row per input in ``entries``. An empty selection is falsy.

    ``keys`` lists the input keys, or is None if there are too many. ``is_all`` means that every candidate input
    is selected, so no filtering is needed.
    """

    entries: DataFrame
    keys: list[int] | None
    is_all: bool

    @classmethod
    def of(cls, entries: DataFrame, is_all: bool = False, **fields) -> Self:
        """Create a checkpointed selection from unique entries that have tracking columns but no contents."""
        if "offered_arrival" not in entries.columns:
            entries = entries.withColumn("offered_arrival", F.col("arrival"))
        entries = checkpoint(entries)
        keys = [
            row[0]
            for row in entries.select("input_key")
            .coalesce(1)
            .take(_MOST_NAMED_INPUTS + 1)
        ]
        return cls(
            entries, keys if len(keys) <= _MOST_NAMED_INPUTS else None, is_all, **fields
        )

    def __bool__(self) -> bool:
        return self.keys != []

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the selected inputs by their tracking columns. An input may have any number of rows."""
        if self.is_all or self.keys is not None:
            return self._pruned(rows)
        return semi_join(
            self._pruned(rows), self.entries, "input_key", salt_by=rows.columns[0]
        )

    def with_contents(self, rows: DataFrame, id_column: str = "arrival") -> DataFrame:
        """Join the entries to the other columns of ``rows`` on ``input_key``, and copy ``arrival`` to ``id_column``."""
        contents = self._pruned(rows).drop(*self.entries.drop("input_key").columns)
        if self.keys is None:
            # Deduplicate inputs before the shuffle.
            joined_df = contents.dropDuplicates(["input_key"]).join(
                prevent_broadcast(self.entries), "input_key"
            )
        else:
            joined_df = contents.join(F.broadcast(self.entries), "input_key")
        return joined_df.withColumn(id_column, F.col("arrival"))

    def _pruned(self, rows: DataFrame) -> DataFrame:
        if self.is_all:
            return rows
        if self.keys is None:
            min_arrival, max_arrival = self.entries.agg(
                F.min("offered_arrival"), F.max("offered_arrival")
            ).first()
            return rows.filter(F.col("arrival").between(min_arrival, max_arrival))
        return rows.filter(
            f"input_key IN ({', '.join(f'{key}L' for key in self.keys)})"
            if self.keys
            else "false"
        )


@dataclass(frozen=True)
class Intake(InputSelection):
    """New or changed inputs that have not yet been recorded in ``ledger``."""

    ledger: "Ledger"

    def record(self) -> None:
        """Record these inputs in the ledger as processed."""
        if self:
            self.ledger.add(self.entries)

    def parts(self, size: int | None) -> Iterator["Intake"]:
        """Yield the inputs in arrival order, in batches of at most ``size``."""
        if not size or (self.keys is not None and len(self.keys) <= size):
            yield from [self] if self else []
            return
        remaining_df = self.entries
        sort_key = F.array("arrival", "input_key")
        while batch := Intake.of(
            remaining_df.orderBy(sort_key).limit(size), ledger=self.ledger
        ):
            yield batch
            remaining_df = self.entries.filter(
                sort_key > F.lit(batch.entries.agg(F.max(sort_key)).first()[0])
            )


class Ledger:
    """Stores the tracking columns of every input a job has processed. An input's latest revision takes precedence."""

    def __init__(self, table: Table) -> None:
        self.table = table

    def unseen(self, candidates: DataFrame) -> Intake:
        """Return the new and changed inputs among ``candidates``, which have tracking columns but no contents.

        A changed input sorts after its previous revision, even if its timestamp is earlier.
        """
        entries = candidates.dropDuplicates(["input_key"]).withColumn(
            "offered_arrival", F.col("arrival")
        )
        if not self.table.exists():
            return Intake.of(entries, is_all=True, ledger=self)
        processed_df = self._latest_marks().select(
            "input_key", F.struct(*TRACKING_COLUMNS).alias("seen")
        )
        changed_df = entries.join(processed_df, "input_key", "left").filter(
            "NOT delivery <=> seen.delivery"
        )
        updates = {
            "arrival": F.greatest("arrival", "seen.arrival"),
            "revision": F.expr("nvl(seen.revision + 1, 0)"),
        }
        return Intake.of(changed_df.withColumns(updates).drop("seen"), ledger=self)

    def batches(
        self, candidates: DataFrame, size: int | None = None
    ) -> Iterator[Intake]:
        """Yield unprocessed inputs in batches of at most ``size``, recording each when the next is requested.

        The candidates are compared with the ledger only once, regardless of the number of batches.
        """
        for intake in self.unseen(candidates).parts(size):
            yield intake
            intake.record()

    def add(self, entries: DataFrame) -> None:
        """Append entries at a cost proportional to their count, and periodically compact away superseded revisions."""
        self.table.append(entries.select(*TRACKING_COLUMNS))
        version, _ = self.table.changes_since(0)
        if version % _VERSIONS_PER_REWRITE == 0:
            self.table.replace(self._latest_marks())

    def _latest_marks(self) -> DataFrame:
        latest_values = (
            F.max_by(name, "revision").alias(name)
            for name in TRACKING_COLUMNS
            if name != "input_key"
        )
        return self.table.read().groupBy("input_key").agg(*latest_values)
