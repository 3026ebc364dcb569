"""Table storage layout and the write operations that jobs can apply to a table.

A table is a list of plain Parquet folders. Files are immutable, so tables with row-level updates
are partitioned, either by id range (once they exceed one partition) or by day or year.
A change rewrites only the affected partitions, and new rows are written to new files.
Files within a range are sorted, so a lookup of a few ids decodes only the matching Parquet pages.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators.core.joins import net_changes, signed
from carrel.operators.core.sieve import Sieve
from carrel.sources import files, pages
from carrel.sources.schemas import to_ddl
from carrel.sources.scratch import materialize

# Session config: target row count per id range, or per bucket of a table copy.
PARTITION_ROWS = "spark.carrel.partitionRows"
DEFAULT_PARTITION_ROWS = 2_000_000

# Appended folders are compacted once a partition has this many in the same tier.
MERGED_AT_ONCE = 8

# Lookups split each range into this many subranges and read one id span per subrange with keys.
SPANS_PER_RANGE = 128

# Prefilter rows before joining on keys if they would fill more than this many partitions.
PREFILTER_THRESHOLD = 1.5

# Skip the write shuffle if the file count would be at most this factor times (tasks + ranges).
FILES_IN_PLACE = 4

_RANGE_COLUMN = "range"
_SECONDS_PER_DAY = 86_400


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def get_target_partition_rows(spark: SparkSession) -> int:
    """Return the session's target row count per partition."""
    return int(spark.conf.get(PARTITION_ROWS, str(DEFAULT_PARTITION_ROWS)))


def build_key_prefilter(rows: DataFrame, keys: DataFrame) -> Sieve | None:
    """Build a prefilter from single-column `keys`, or return None if `rows` is too small to benefit."""
    if rows.count() <= PREFILTER_THRESHOLD * get_target_partition_rows(
        rows.sparkSession
    ):
        return None
    (column,) = keys.columns
    return Sieve.of(
        keys.select(F.col(column).try_cast(rows.schema[column].dataType).alias(column))
    )


@dataclass(frozen=True)
class TableFiles:
    """The storage layout of a table. Each entry in `folders` is a folder or a single file.

    In a partitioned table, a folder named after a range covers `range_width` values of
    `range_column`, or one year if no width is set. Other folders may contain any value. `tiers`
    maps each appended folder to the number of times its rows have been compacted.
    """

    schema: str
    folders: Sequence[str] = ()
    range_column: str | None = None
    range_width: int | None = None
    tiers: Mapping[str, int] = field(default_factory=dict)
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        if not self.folders:
            return create_empty_table(spark, self.schema)
        return spark.read.load(list(self.folders), self.file_format, self.schema)

    def only(self, folders: Collection[str]) -> Self:
        """Return the table restricted to the given folders."""
        selected = set(folders)
        tiers = {
            folder: tier for folder, tier in self.tiers.items() if folder in selected
        }
        return replace(
            self, folders=[f for f in self.folders if f in selected], tiers=tiers
        )

    def without(self, folders: Collection[str]) -> Self:
        """Return the table excluding the given folders."""
        return self.only(set(self.folders) - set(folders))

    def in_ranges(self, range_ids: Collection[int]) -> Self:
        """Prune the table to the folders that may contain the given ranges or years."""
        selected = {None, *range_ids}
        return self.only(
            [folder for folder in self.folders if _parse_range_id(folder) in selected]
        )

    def touched_by(self, keys: DataFrame) -> "Touched":
        """Return the partitions affected by single-column `keys`.

        Returns the whole table unless it is already partitioned into multiple ranges of that column.
        """
        if not self._is_cut_by(keys):
            return Touched(self.read(keys.sparkSession), TableFiles(self.schema), keys)
        affected = self.holding_keys(keys)
        return Touched(
            affected.read(keys.sparkSession), self.without(affected.folders), keys
        )

    def near(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching single-column `keys`, using data skipping.

        Unlike `touched_by`, this may return partial partitions, so it must not be used for rewrites.
        Falls back to reading whole partitions if the ids are scattered over too many spans.
        """
        spark = keys.sparkSession
        column = self.range_column
        if not self._is_cut_by(keys):
            return self.read(spark)
        subrange = F.expr(f"{column} div {self.range_width // SPANS_PER_RANGE + 1}")
        grouped_keys = keys.dropna().groupBy(self.range_number(), subrange)
        spans = grouped_keys.agg(F.min(column), F.max(column)).take(pages.MAX_SPANS + 1)
        if len(spans) > pages.MAX_SPANS:
            return self.holding_keys(keys).read(spark)
        pruned = self.in_ranges([range_id for range_id, *_ in spans])
        if not (spans and pruned.folders):
            return create_empty_table(spark, self.schema)
        span_filter = pages.within(column, ((low, high) for *_, low, high in spans))
        # Materialize so the optimizer does not propagate the large filter through downstream joins.
        return materialize(pruned.read(spark).filter(span_filter))

    def highest(self, spark: SparkSession, column: str) -> DataFrame:
        """Read rows that include the maximum of `column`, pruning to the last range if possible."""
        pruned = (
            self.in_ranges(self.ranges[-1:]) if self.range_column == column else self
        )
        return pruned.read(spark)

    def split(self, spark: SparkSession, condition: Column) -> tuple[Self, Self]:
        """Split the partitions (or files) into those that may match `condition` and the rest."""
        rows = self.read(spark)
        if self.range_column:
            matched = self.holding_keys(rows.filter(condition))
            return matched, self.without(matched.folders)
        input_files = sorted(map(_uri_to_path, rows.inputFiles()))
        table_paths = set(self.folders)
        # Files in subfolders may derive partition columns from the subfolder name.
        is_flat = all(
            table_paths & {file, file.rpartition("/")[0]} for file in input_files
        )
        if len(input_files) < 2 or not is_flat:
            return self, self.only([])
        uris = rows.filter(condition).select(F.input_file_name()).distinct().collect()
        by_file = replace(self, folders=input_files)
        matched = [_uri_to_path(uri) for (uri,) in uris]
        return by_file.only(matched), by_file.without(matched)

    def range_number(self) -> Column:
        """Return an expression for each row's range id. Null dates map to year 0."""
        if not self.range_width:
            return F.coalesce(F.year(self.range_column), F.lit(0))
        return F.expr(f"bigint({self.range_column}) div {self.range_width}")

    @property
    def ranges(self) -> list[int]:
        """The sorted range ids of the non-empty partitions."""
        return sorted(set(map(_parse_range_id, self.folders)) - {None})

    def holding_keys(self, rows: DataFrame) -> Self:
        """Prune the table to the partitions that `rows` map to."""
        stored_ids = ", ".join(map(str, self.ranges)) or "NULL"
        range_ids = rows.select(self.range_number().alias(_RANGE_COLUMN)).filter(
            f"{_RANGE_COLUMN} IN ({stored_ids})"
        )
        return self.in_ranges(
            [range_id for (range_id,) in range_ids.distinct().collect()]
        )

    def _is_cut_by(self, keys: DataFrame) -> bool:
        return [self.range_column] == keys.columns and len(self.ranges) > 1


@dataclass(frozen=True)
class Touched:
    """The `stored` rows of the partitions affected by `keys`, and the `rest` of the table."""

    stored: DataFrame
    rest: TableFiles
    keys: DataFrame
    sieve: Sieve | None = None

    @property
    def rows(self) -> DataFrame:
        """The stored rows to process, with any prefilter from `narrowed` applied."""
        return self.sieve.matches(self.stored) if self.sieve else self.stored

    def narrowed(self) -> Self:
        """Return a copy that prefilters large `rows` by key. Writes preserve the excluded rows."""
        return replace(
            self, sieve=self.sieve or build_key_prefilter(self.stored, self.keys)
        )

    def overwrite(self, rows: DataFrame) -> "Change":
        """Return a change that replaces `self.rows` with the given rows."""
        return _Overwrite(self, rows)

    def update(self, rows: DataFrame) -> "Change":
        """Like `overwrite`, but assume only rows matching `keys` changed and diff only those."""
        return _Update(self, rows)

    def replace_keys(self, rows: DataFrame) -> "Change":
        """Return a change that deletes all rows matching `keys` and inserts the given rows."""
        affected = self.narrowed()
        unchanged = affected.rows.join(
            self.keys.distinct(), self.keys.columns, "left_anti"
        )
        return affected.update(unchanged.unionByName(rows))


class Change(ABC):
    """A write operation on a single table."""

    file_extension = "parquet"

    @abstractmethod
    def write(self, before: TableFiles | None, path: str) -> TableFiles:
        """Write any new files to the unused `path` and return the updated table layout."""

    def moves(
        self, spark: SparkSession, before: TableFiles, after: TableFiles
    ) -> DataFrame:
        """Compute the write's `net_changes`, reading only the removed and added folders."""
        removed = before.without(after.folders)
        added = after.without(before.folders)
        return net_changes(removed.read(spark), added.read(spark))


@dataclass(frozen=True)
class Create(Change):
    """Creates an empty table with the given schema."""

    schema: str

    def write(self, before: TableFiles | None, path: str) -> TableFiles:
        return TableFiles(self.schema)


@dataclass(frozen=True)
class Replace(Change):
    """Overwrites the whole table with `rows`, creating it if necessary.

    Existing partitioning is preserved; otherwise `by` sets the partition column. Use `in_place` to
    skip the shuffle when rows are still distributed as they were read. If `changed` identifies the
    modified rows and there are no inserts, only the partitions containing them are rewritten.
    """

    rows: DataFrame
    in_place: bool = False
    by: str | None = None
    changed: DataFrame | None = None

    def write(self, before: TableFiles | None, path: str) -> TableFiles:
        rows = self.rows
        if not (before and before.range_column):
            retained = TableFiles(to_ddl(dict(rows.dtypes)))
            retained = (
                _configure_partitioning(retained, rows.select(self.by))
                if self.by
                else retained
            )
        elif self.changed is None:
            retained = before.only([])
        else:
            affected = before.holding_keys(self.changed)
            retained = before.without(affected.folders)
            rows = rows.filter(before.range_number().isin(affected.ranges))
        return _append_rows(retained, rows, path, self.in_place)


@dataclass(frozen=True)
class Append(Change):
    """Appends `rows` as new files, so write cost scales with the number of new rows.

    To keep streams from accumulating small files, an append also compacts any partition and tier
    with at least `MERGED_AT_ONCE` appended folders, so each row is rewritten O(log n) times. If `by`
    is a date column, new rows are partitioned by it. If it is an id column, the whole table is
    repartitioned once it exceeds the target partition size.
    """

    rows: DataFrame
    by: str | None = None

    def write(self, before: TableFiles, path: str) -> TableFiles:
        spark = self.rows.sparkSession
        if dict(self.rows.dtypes).get(self.by) == "date":
            before = replace(before, range_column=self.by)
        elif self.by and before.folders and not before.range_column:
            stored = before.read(spark)
            if stored.count() > get_target_partition_rows(spark):
                return Replace(stored.unionByName(self.rows), by=self.by).write(
                    before, path
                )

        folder_groups = defaultdict(list)
        for folder, tier in sorted(before.tiers.items(), key=lambda entry: entry[1]):
            folder_groups[_parse_range_id(folder), tier].append(folder)
        full_groups = [
            group
            for group, folders in folder_groups.items()
            if len(folders) >= MERGED_AT_ONCE
        ]
        to_compact = [
            folder for group in full_groups for folder in folder_groups[group]
        ]
        retained = before.without(to_compact)
        next_tier = {range_id: tier + 1 for range_id, tier in full_groups}

        # There are few yearly partitions, so they can be written without a shuffle.
        rows = (
            before.only(to_compact).read(spark).unionByName(self.rows)
            if to_compact
            else self.rows
        )
        after = _append_rows(retained, rows, path, in_place=not retained.range_width)
        tiers = {
            f: next_tier.get(_parse_range_id(f), 0)
            for f in after.without(retained.folders).folders
        }
        return replace(after, tiers={**retained.tiers, **tiers})


@dataclass(frozen=True)
class Amend(Change):
    """Applies `edit`, which must update or delete only the `rows` that match `condition`.

    Only partitions or files with matching rows are rewritten, without a shuffle. If `altered` lists
    the columns that may change, the same applies to table copies keyed by any other column.
    """

    rows: DataFrame
    condition: Column
    edit: Callable[[DataFrame], DataFrame]
    altered: Collection[str] | None = None

    def write(self, before: TableFiles, path: str) -> TableFiles:
        spark = self.rows.sparkSession
        affected, retained = before.split(spark, self.condition)
        if not affected.folders:
            return before
        return _append_rows(
            retained, self.edit(affected.read(spark)), path, in_place=True
        )

    def moves(
        self, spark: SparkSession, before: TableFiles, after: TableFiles
    ) -> DataFrame:
        affected = self.rows.filter(self.condition)
        return signed(affected, self.edit(affected))


@dataclass(frozen=True)
class _Overwrite(Change):
    touched: Touched
    rows: DataFrame

    def write(self, before: TableFiles | None, path: str) -> TableFiles:
        retained = self.touched.rest
        keys = self.touched.keys
        stored = self.touched.stored
        prefilter = self.touched.sieve
        if not retained.range_column:
            retained = _configure_partitioning(
                retained, stored.select(keys.columns).union(keys)
            )
        rows = self.rows
        in_place = bool(prefilter) and _is_range_clustered(retained, stored)
        if in_place:
            with_range = rows.withColumn(_RANGE_COLUMN, retained.range_number())
            rows = with_range.hint("rebalance", _RANGE_COLUMN).drop(_RANGE_COLUMN)
        if prefilter:
            rows = prefilter.others(stored).unionByName(rows)
        after = _append_rows(retained, rows, path, in_place)
        if set(retained.ranges) & set(after.without(retained.folders).ranges):
            raise ValueError(
                "some rows belong in a partition that their keys did not touch"
            )
        return after


class _Update(_Overwrite):
    def moves(
        self, spark: SparkSession, before: TableFiles, after: TableFiles
    ) -> DataFrame:
        keys = self.touched.keys.distinct()
        removed, added = self.touched.rows, after.without(before.folders).read(spark)
        if self.touched.sieve:
            added = self.touched.sieve.matches(added)
        return net_changes(
            *(rows.join(keys, keys.columns, "left_semi") for rows in (removed, added))
        )


def _is_range_clustered(table: TableFiles, rows: DataFrame) -> bool:
    """Check whether the Spark partitions of `rows` each span only a few table partitions."""
    if not table.range_column:
        return False
    task_ranges = rows.select(
        F.spark_partition_id().alias("task"), table.range_number().alias(_RANGE_COLUMN)
    )
    counts = (
        F.count("*"),
        F.approx_count_distinct("task"),
        F.approx_count_distinct(_RANGE_COLUMN),
    )
    num_files, num_tasks, num_ranges = task_ranges.distinct().agg(*counts).first()
    return num_files <= FILES_IN_PLACE * (num_tasks + num_ranges)


def _configure_partitioning(table: TableFiles, keys: DataFrame) -> TableFiles:
    """Choose the partitioning of an empty table from single-column `keys`.

    Dates are partitioned by year and timestamps by day. For ids that need multiple partitions, the
    range width is estimated from the interquartile range to reach the target partition size.
    """
    ((column, dtype),) = keys.dtypes
    if dtype == "date":
        return replace(table, range_column=column)
    if dtype == "timestamp":
        return replace(table, range_column=column, range_width=_SECONDS_PER_DAY)
    target_rows = get_target_partition_rows(keys.sparkSession)
    row_count = keys.count()
    if row_count <= target_rows:
        return table
    q1, q3 = keys.agg(F.percentile_approx(column, [0.25, 0.75], 100)).first()[0] or (
        0,
        0,
    )
    width = round(target_rows * (2 * (q3 - q1) / row_count or 1)) or 1
    return replace(table, range_column=column, range_width=min(width, 1 << 62))


def _append_rows(
    table: TableFiles, rows: DataFrame, path: str, in_place: bool
) -> TableFiles:
    """Write `rows` to the unused `path` and return the table with the new folders added."""
    rows = _conform_to_schema(table, rows)
    if not table.range_column:
        rows.write.parquet(path)
        return replace(table, folders=[*table.folders, path])
    with_range = rows.withColumn(_RANGE_COLUMN, table.range_number())
    clustered = with_range if in_place else with_range.hint("rebalance", _RANGE_COLUMN)
    writer = clustered.write
    if table.range_width:
        writer = pages.writer(
            clustered.sortWithinPartitions(_RANGE_COLUMN, table.range_column)
        )
    writer.parquet(path, partitionBy=_RANGE_COLUMN)
    return replace(
        table, folders=[*table.folders, *files.list_subfolders(rows.sparkSession, path)]
    )


def _parse_range_id(folder: str) -> int | None:
    name, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if name == _RANGE_COLUMN else None


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _conform_to_schema(table: TableFiles, rows: DataFrame) -> DataFrame:
    """Align `rows` with the table schema. Reject wider types, which could not be read back."""
    if to_ddl(dict(rows.dtypes)) == table.schema:
        return rows
    expected = create_empty_table(rows.sparkSession, table.schema)
    aligned = expected.unionByName(rows)
    if aligned.dtypes != expected.dtypes:
        raise TypeError(
            f"rows of {rows.dtypes} do not fit a table of {expected.dtypes}"
        )
    return aligned
