"""Running totals, row numbers and lag values within groups of any size.

A window function processes each group in a single task, which fails when one book or member holds a
third of the rows, or when the group is a whole table. This module splits large groups into
contiguous slices. Each slice is scanned by its own task, then combined with a one-row aggregate of
the preceding slices. Slice boundaries only affect load balancing: results are always exact.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from carrel.operators.core.joins import lookup_join, get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Session config: groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS = "spark.carrel.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Using several slices per shuffle partition reduces skew when they are hash-partitioned. The cap
# bounds the boundary array held by every task, and the broadcast summaries, at any data size.
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

# Maximum number of tasks that each reduce their samples to the sketch size before the final merge.
SKETCH_TASKS = 64


@dataclass(frozen=True)
class SliceBoundaries:
    """Group split points: `places` is a sorted array of `count` values of the sort key `place`."""

    place: Column
    places: Column
    count: int
    in_cut_group: Column

    def number_slices(self, df: DataFrame, output_col: str = SLICE_COLUMN) -> DataFrame:
        """Add each row's slice index, which is the number of boundaries that precede it.

        Uses a binary search, unrolled so that it stays within whole-stage codegen.
        """
        df = df.withColumn(output_col, F.lit(0))
        slice_index = F.col(output_col)
        for step in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            is_past = F.get(self.places, slice_index + (step - 1)) < self.place
            df = df.withColumn(
                output_col, F.when(is_past, slice_index + step).otherwise(slice_index)
            )
        return df


def find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int | None = None,
    least_rows: int | None = None,
) -> SliceBoundaries | None:
    """Find boundaries that limit slices to about `slice_rows` rows, or None if none are needed.

    `order_by` lists the sort columns (ascending, nulls first), which must uniquely identify a row
    within its group. By default a slice is a fraction of a shuffle partition, with a minimum of
    about `least_rows` rows.

    Boundaries come from a single-pass bottom-k sketch: rows are sampled at the rate needed for the
    smallest slice size, and only enough lowest-hash samples for the maximum slice count are kept.
    Larger tables are downsampled automatically, so no upfront count is needed. Groups with less
    than one slice's worth of samples are not split.
    """
    max_slices = MAX_SLICES
    if not slice_rows:
        max_slices = min(SLICES_PER_PARTITION * get_shuffle_partitions(df), MAX_SLICES)
        default = str(least_rows or DEFAULT_MIN_SLICE_ROWS)
        slice_rows = max(int(df.sparkSession.conf.get(MIN_SLICE_ROWS, default)), 1)
    stride = max(slice_rows // SAMPLES_PER_SLICE, 1)
    samples_per_slice = slice_rows // stride

    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sort_key = F.struct(group_hash.alias("_group"), *order_by)
    sort_keys_df = df.select(sort_key.alias("place"))
    samples = F.sort_array(F.collect_list("place"))
    boundary_samples = F.filter(
        samples, lambda _, index: (index + 1) % samples_per_slice == 0
    )
    split_groups = sorted(
        sort_keys_df.filter(f"pmod(xxhash64(place), {stride}) = 0")
        .distinct()
        .coalesce(SKETCH_TASKS)
        .orderBy(F.xxhash64("place"))
        .limit(max_slices * samples_per_slice)
        .groupBy("place._group")
        .agg(boundary_samples.alias("cuts"))
        .filter("size(cuts) > 0")
        .selectExpr("_group", "to_json(cuts)")
        .collect()
    )
    if not split_groups:
        return None

    # JSON handles any column type, and a one-row table keeps the boundaries out of the plan text.
    boundaries = [
        bound for _, bounds_json in split_groups for bound in json.loads(bounds_json)
    ]
    json_df = df.sparkSession.sql(
        "VALUES (?) AS found (cuts)", [json.dumps(boundaries)]
    )
    array_df = json_df.select(
        F.from_json("cuts", ArrayType(sort_keys_df.schema["place"].dataType))
    )
    in_split_group = group_hash.isin([hash_value for hash_value, _ in split_groups])
    return SliceBoundaries(sort_key, array_df.scalar(), len(boundaries), in_split_group)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups, with methods that add columns computed over preceding rows."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None
    is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        least_rows: int | None = None,
    ) -> "OrderedGroups":
        """Group `df` by `keys` (empty for the whole table), ordered by the `order_by` columns.

        Finding the slice boundaries scans `df` once. If it is expensive to compute, pass a cheaper
        DataFrame with a similar distribution of the same columns as `like`. `least_rows` is the
        minimum group size worth splitting, unless the session config overrides it.
        """
        boundaries = find_slice_boundaries(
            df if like is None else like, keys, order_by, least_rows=least_rows
        )
        return cls(
            boundaries.number_slices(df) if boundaries else df,
            keys,
            order_by,
            boundaries,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def sorted_rows(self) -> DataFrame:
        """The rows sorted by group and order. Needs no extra shuffle or sort after `in_ranges`."""
        return self.sliced.orderBy(*self._slice_keys, *self.order).drop(SLICE_COLUMN)

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN] if self.cuts else list(self.keys)

    def in_ranges(self) -> "OrderedGroups":
        """Range-partition the slices instead of hash-partitioning them."""
        partitioned = self.sliced.repartitionByRange(*self._slice_keys or self.order)
        return replace(self, sliced=partitioned, is_shuffled=True)

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def count_before(self, output_col: str) -> "OrderedGroups":
        """Add the number of preceding rows in the group, as a bigint."""
        return self.sum_before(**{output_col: F.lit(1)})

    def numbered(self, output_col: str) -> "OrderedGroups":
        """Add the 1-based row number within the group, as a bigint."""
        return self.count_before(output_col).with_columns(
            **{output_col: F.col(output_col) + 1}
        )

    def sum_before(self, **values: Column) -> "OrderedGroups":
        """Add the sum of each value over the group's preceding rows, or 0 if there are none."""
        zero = F.lit(0)
        return self._scan(
            values,
            before=lambda value, window: F.coalesce(
                F.sum(value).over(_preceding_rows(window)), zero
            ),
            summary=F.sum,
            combine=lambda local_sum, carry: local_sum + F.coalesce(carry, zero),
        )

    def min_before(self, **values: Column) -> "OrderedGroups":
        """Add the minimum of each value over the preceding rows, or null if there are none."""
        return self._scan(
            values,
            before=lambda value, window: F.min(value).over(_preceding_rows(window)),
            summary=F.min,
            combine=F.least,
        )

    def previous(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add a struct of `columns` from the previous row; null only on a group's first row."""
        return self._scan(
            {output_col: F.struct(*columns)},
            before=lambda value, window: F.lag(value).over(window),
            summary=lambda value: F.max_by(value, F.struct(*self.order)),
            combine=F.coalesce,
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        before: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Apply `before` within each slice and across slice summaries, then combine the results."""
        df, slice_keys = self.sliced, self._slice_keys
        if self.cuts and not self.is_shuffled:
            # Force a shuffle: an upstream partitioning on the keys alone would satisfy the window.
            df = df.repartition(*slice_keys)
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        df = df.withColumns(
            {name: before(values[name], slice_window) for name in values}
        )
        if not self.cuts:
            return replace(self, sliced=df)

        carry_cols = {name: f"_carried_{name}" for name in values}
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        # Group by a struct to force a shuffle here too: no upstream partitioning can satisfy it.
        summaries = (
            self.sliced.filter(self.cuts.in_cut_group)
            .groupBy(F.struct(*slice_keys).alias("_slice_key"))
            .agg(*[summary(values[name]).alias(carry_cols[name]) for name in values])
            .select("_slice_key.*", *carry_cols.values())
            .withColumns(
                {
                    name: before(F.col(name), group_window)
                    for name in carry_cols.values()
                }
            )
        )
        df = lookup_join(df, F.broadcast(summaries), slice_keys, "left").withColumns(
            {name: combine(F.col(name), F.col(carry_cols[name])) for name in values}
        )
        return replace(self, sliced=df.drop(*carry_cols.values()), is_shuffled=True)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
