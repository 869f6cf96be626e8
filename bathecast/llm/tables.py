"""DataFrame helpers shared by the corpus operators, for avoiding column name collisions and joining on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.runtime import checkpoint
from bathecast.sources.filesystem import create_temporary_folder

_NUM_SALTS = 1024
# A broadcast hash table with this many ids takes about 100 MB.
_MAX_BROADCAST_IDS = 2_000_000


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_record(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a ``record`` struct so their names cannot collide with ``working_columns``."""
    return rows.select(F.struct("*").alias("record"), *alias_columns(**working_columns))


def unpack_record(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ``record`` followed by ``result_columns``, which replace fields of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    passthrough_names = [
        name
        for name in rows.schema["record"].dataType.names
        if name.lower() not in replaced_names
    ]
    return rows.select(
        *(F.col("record")[name].alias(name) for name in passthrough_names),
        *result_columns,
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by a hash of ``salt_by``, and each group's aggregates are replicated only to the salts present
    in that group. The keys must not be null.
    """
    salted = _with_salt(rows, salt_by)
    groups = salted.groupBy(*keys).agg(
        *alias_columns(**aggregates), F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, *, salt_by: str
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` table that is unique on ``join_key``, using salting to handle key skew.

    Each ``lookup`` row is replicated only to the salts present for its key, so the replicas never outnumber ``rows``.
    """
    salted = _with_salt(rows, salt_by)
    replicated_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted.join(replicated_lookup, [join_key, "_salt"], "left").drop("_salt")


def prepare_ids_for_join(ids: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint ids for a join, broadcasting small sets to avoid shuffling the text side."""
    distinct_ids = checkpoint(ids.distinct())
    return distinct_ids.hint(
        "broadcast" if distinct_ids.count() <= _MAX_BROADCAST_IDS else "merge"
    )


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write the rows to a temporary Parquet table in the shared folder and read them back.

    Unlike a checkpoint, the result supports column pruning and doesn't inherit the planner's size estimate. Each
    self-join squares that estimate, and after a dozen it has so many digits that planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = f"{create_temporary_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
