"""Skew-tolerant joins and per-group rankings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 8-byte hashes to broadcast when pre-filtering a large table.
MAX_BROADCAST_HASHES = 1_000_000

# Maximum size of the broadcast side of a join, measured as JSON text.
MAX_BROADCAST_BYTES = 10 << 20

# Column holding a row's net change in count: positive if added, negative if removed.
NET_COLUMN = "_net"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions before adaptive coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def tasks_for(rows: DataFrame, rows_per_task: int) -> int:
    """Return a task count, in multiples of the core count, with at most `rows_per_task` rows each."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * (rows.count() // (cores * rows_per_task) + 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def signed(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Union both DataFrames, setting `NET_COLUMN` to -1 for `removed` and 1 for `added` rows."""
    return removed.withColumn(NET_COLUMN, F.lit(-1)).unionByName(
        added.withColumn(NET_COLUMN, F.lit(1))
    )


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the net change in `NET_COLUMN`."""
    deltas = (
        signed(before, after)
        .groupBy(before.columns)
        .agg(F.sum(NET_COLUMN).alias(NET_COLUMN))
    )
    return deltas.filter(F.col(NET_COLUMN) != 0)


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Add a hint to the smaller side of a join: broadcast if small enough, else shuffle hash.

    Both avoid sorting the larger side. Measuring the size evaluates `rows`, so materialize
    expensive inputs first.
    """
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return (
        F.broadcast(rows)
        if size_bytes <= MAX_BROADCAST_BYTES
        else rows.hint("shuffle_hash")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `rows` to a lookup with one row per key, such as their own aggregates.

    Adaptive query execution only splits a skewed key if the join does not share its shuffle. A
    plain join shares it with any adjacent aggregation on the same keys, leaving the hot key in one
    task. The null-safe condition is partitioned differently, so its shuffle is never shared.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def find_existing_values(
    existing: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Return distinct non-null values of `column` in `existing`: at least those in `candidates`.

    If there are few candidates, other values are filtered out during the scan, so checking a small
    batch does not shuffle a large table.
    """
    values = existing.select(column).dropna()
    if candidates.count() <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(candidates.select(F.xxhash64(column).alias("_hash")))
        values = values.join(hashes, F.xxhash64(column) == F.col("_hash"), "left_semi")
    return values.distinct()


def flag_orphan_keys(
    rows: DataFrame, parents: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true when `key` is non-null and missing from `parents`."""
    joined = rows.join(
        parents.select(key, F.lit(False).alias(flag_column)), key, "left"
    )
    return joined.select(
        *rows.columns,
        F.coalesce(flag_column, F.col(key).isNotNull()).alias(flag_column),
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= k)
