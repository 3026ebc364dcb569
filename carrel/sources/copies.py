"""Create and maintain bucketed table copies, which act as secondary indexes.

A copy is bucketed by key using Spark's own shuffle hash, with one folder per bucket, sorted by key.
A skewed key, meaning one with more rows than the average bucket, is isolated in as many dedicated
buckets as it needs. This bounds bucket size, and changing a row rewrites only its source and
destination buckets.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.operators.core.joins import NET_COLUMN
from carrel.sources import files, pages
from carrel.sources.schemas import CONSTRAINTS, STORED_SCHEMAS, to_ddl, sql_text
from carrel.sources.tables import Amend, Change, TableFiles, get_target_partition_rows

KEY_COLUMN = "lookup_key"
BUCKET_COLUMN = "lookup_bucket"

# Within these bounds, a bucket is about the size of a partition. Spark allows 100,000 buckets.
MIN_BUCKETS = 16
MAX_BUCKETS = 65_536

# Rebucket a copy, or a single key, once its buckets exceed their target row count by this factor.
REBUCKET_FACTOR = 2


@dataclass(frozen=True)
class Layout:
    """The base table and lookup column of a bucketed copy."""

    table: str
    column: str

    @property
    def row_id(self) -> str:
        return CONSTRAINTS[self.table].key

    def key(self, value: Column) -> Column:
        """Normalize a key. Strings are stored in lowercase, as pushdown needs plain comparisons."""
        data_type = STORED_SCHEMAS[self.table][self.column]
        return F.lower(value) if data_type == "string" else value.cast(data_type)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the normalized lookup key column."""
        return df.withColumn(KEY_COLUMN, self.key(F.col(self.column)))


LAYOUTS = {
    "books_by_author": Layout("books", "author"),
    "books_by_title": Layout("books", "title"),
    "loans_by_member": Layout("loans", "member_id"),
    "loans_by_book": Layout("loans", "book_id"),
}


@dataclass(frozen=True)
class CopyFiles(TableFiles):
    """Metadata for a stored copy with `rows` rows. Non-skewed keys share the first `buckets` buckets.

    `busy` lists the hash, first bucket ID and bucket count of each skewed key. Every listed key has
    rows, and the list never exceeds a small multiple of `MAX_BUCKETS`.
    """

    rows: int = 0
    buckets: int = MIN_BUCKETS
    busy: Sequence[Sequence[int]] = ()

    def is_busy(self, key: Column) -> Column:
        """Return a predicate that is true for skewed keys, which have dedicated buckets."""
        return F.xxhash64(key).isin([key_hash for key_hash, _, _ in self.busy])

    def span(self, key: Column) -> tuple[Column, Column]:
        """Return the first bucket ID and the bucket count for a key."""
        shared_bucket = F.pmod(F.hash(key), F.lit(self.buckets))
        if not self.busy:
            return shared_bucket, F.lit(1)
        entries = (
            f"{key_hash}L, array({start}, {size})"
            for key_hash, start, size in self.busy
        )
        dedicated_span = F.when(
            self.is_busy(key), F.expr(f"map({', '.join(entries)})")[F.xxhash64(key)]
        )
        return F.coalesce(dedicated_span[0], shared_bucket), F.coalesce(
            dedicated_span[1], F.lit(1)
        )

    def placed(self, keyed_df: DataFrame, layout: Layout) -> DataFrame:
        """Add the bucket ID column, salting skewed keys by primary key."""
        start, size = self.span(F.col(KEY_COLUMN))
        return keyed_df.withColumn(
            BUCKET_COLUMN, start + F.pmod(F.hash(layout.row_id), size)
        )

    def in_buckets(self, bucket_ids: Collection[int]) -> "CopyFiles":
        """Return the copy restricted to the given buckets."""
        return self.only(
            [
                folder
                for folder in self.folders
                if _parse_bucket_id(folder) in bucket_ids
            ]
        )

    def busy_rows(self, spark: SparkSession) -> DataFrame:
        """Read the rows with skewed keys."""
        return self.without(self.in_buckets(range(self.buckets)).folders).read(spark)

    def ordinary_rows(self, spark: SparkSession, name: str | None = None) -> DataFrame:
        """Read the non-skewed rows as a bucketed table, for shuffle-free joins and grouping by key.

        Spark reads bucketing metadata only from its catalog, so the folders are registered as an
        external table in the current database. The default table name is derived from the folder
        paths, so a given name always refers to the same data.
        """
        non_skewed = self.in_buckets(range(self.buckets))
        if not non_skewed.folders:
            return non_skewed.read(spark)
        name = (
            name
            or f"carrel_copy_{uuid5(NAMESPACE_URL, ' '.join(non_skewed.folders)).hex}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}, {BUCKET_COLUMN} int) USING parquet"
            f" PARTITIONED BY ({BUCKET_COLUMN}) CLUSTERED BY ({KEY_COLUMN}) INTO {self.buckets} BUCKETS"
            f" LOCATION {sql_text(non_skewed.folders[0].rpartition('/')[0])}"
        )
        partitions = (
            f"PARTITION ({BUCKET_COLUMN} = {_parse_bucket_id(folder)}) LOCATION {sql_text(folder)}"
            for folder in non_skewed.folders
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return spark.table(name).drop(BUCKET_COLUMN)

    def keeping_apart(self, bucket_counts: Mapping[int, int]) -> "CopyFiles":
        """Return the copy with new dedicated buckets for each key hash, replacing any it had."""
        skewed_keys = [entry for entry in self.busy if entry[0] not in bucket_counts]
        next_bucket_id = max(
            (start + size for _, start, size in self.busy), default=self.buckets
        )
        for key_hash, size in sorted(bucket_counts.items()):
            skewed_keys.append([key_hash, next_bucket_id, size])
            next_bucket_id += size
        return replace(self, busy=skewed_keys)


@dataclass(frozen=True)
class CreateCopy(Change):
    """A change that writes all `rows` of a table as a bucketed copy with the given layout."""

    layout: Layout
    rows: DataFrame

    def write(self, before: TableFiles | None, path: str) -> CopyFiles:
        keyed_df = self.layout.keyed(self.rows)
        row_count = self.rows.count()
        num_partitions = ceil(
            row_count / get_target_partition_rows(keyed_df.sparkSession)
        )
        num_buckets = min(max(num_partitions, MIN_BUCKETS), MAX_BUCKETS)
        rows_per_bucket = ceil(row_count / num_buckets)
        skewed_keys = (
            keyed_df.groupBy(F.xxhash64(KEY_COLUMN))
            .count()
            .filter(F.col("count") > rows_per_bucket)
            .collect()
        )
        copy = CopyFiles(
            to_ddl(dict(keyed_df.dtypes)), rows=row_count, buckets=num_buckets
        )
        copy = copy.keeping_apart(
            {key_hash: ceil(count / rows_per_bucket) for key_hash, count in skewed_keys}
        )
        return _append_buckets(
            copy, copy.placed(keyed_df, self.layout).repartition(BUCKET_COLUMN), path
        )


@dataclass(frozen=True)
class SyncCopy(Change):
    """A change that syncs a copy with its updated `table` by merging the delta in `table_moves`."""

    layout: Layout
    table: TableFiles
    table_moves: DataFrame

    def write(self, before: CopyFiles, path: str) -> CopyFiles:
        spark = self.table_moves.sparkSession
        delta_df = self.layout.keyed(self.table_moves)
        net_rows_by_bucket = dict(
            before.placed(delta_df, self.layout)
            .groupBy(BUCKET_COLUMN)
            .sum(NET_COLUMN)
            .collect()
        )
        if not net_rows_by_bucket:
            return before
        copy = replace(before, rows=before.rows + sum(net_rows_by_bucket.values()))
        rebucket_threshold = REBUCKET_FACTOR * copy.buckets
        is_oversized = (
            copy.buckets < MAX_BUCKETS
            and copy.rows > rebucket_threshold * get_target_partition_rows(spark)
        )
        if is_oversized or len(copy.busy) > rebucket_threshold:
            return CreateCopy(self.layout, self.table.read(spark)).write(before, path)

        def union_with_delta(subset: CopyFiles) -> DataFrame:
            return subset.read(spark).unionByName(delta_df, allowMissingColumns=True)

        skewed_keys = _find_skewed_keys(
            copy,
            copy.placed(
                union_with_delta(copy.in_buckets(net_rows_by_bucket)), self.layout
            ),
        )
        replaced_ranges = (
            range(start, start + size)
            for key_hash, start, size in copy.busy
            if key_hash in skewed_keys
        )
        affected = copy.in_buckets(set(net_rows_by_bucket).union(*replaced_ranges))
        retained = copy.without(affected.folders).keeping_apart(skewed_keys)

        def apply_delta(df: DataFrame, *partition_columns: str) -> DataFrame:
            # Keep inserted rows, and existing rows whose primary key is not in the delta.
            occurrences = F.count("*").over(
                Window.partitionBy(*partition_columns, self.layout.row_id)
            )
            is_current = F.coalesce(F.col(NET_COLUMN) > 0, occurrences == 1)
            return (
                df.withColumn(NET_COLUMN, is_current)
                .filter(NET_COLUMN)
                .drop(NET_COLUMN)
            )

        def rebucket_and_apply_delta(df: DataFrame) -> DataFrame:
            return apply_delta(
                retained.placed(df, self.layout).repartition(BUCKET_COLUMN),
                BUCKET_COLUMN,
                KEY_COLUMN,
            )

        if skewed_keys or copy.rows <= get_target_partition_rows(spark):
            return _append_buckets(
                retained, rebucket_and_apply_delta(union_with_delta(affected)), path
            )

        # No existing row changes bucket, so for non-skewed keys only the delta is shuffled.
        is_skewed = copy.is_busy(F.col(KEY_COLUMN))
        temp_table = f"carrel_draft_{uuid4().hex}"
        skewed_df = delta_df.filter(is_skewed).unionByName(
            affected.busy_rows(spark), allowMissingColumns=True
        )
        bucketed_delta_df = delta_df.filter(~is_skewed).repartition(
            copy.buckets, KEY_COLUMN
        )
        try:
            combined_df = bucketed_delta_df.unionByName(
                affected.ordinary_rows(spark, temp_table), allowMissingColumns=True
            )
            non_skewed_df = retained.placed(
                apply_delta(combined_df, KEY_COLUMN), self.layout
            )
            return _append_buckets(
                retained,
                non_skewed_df.unionByName(rebucket_and_apply_delta(skewed_df)),
                path,
            )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


@dataclass(frozen=True)
class AmendCopy(Change):
    """A change that applies the base table's `amendment` to a copy without rebucketing."""

    layout: Layout
    amendment: Amend

    @staticmethod
    def suits(layout: Layout, change: Change) -> bool:
        """Return whether the change is an amendment guaranteed not to move rows between buckets."""
        if not isinstance(change, Amend) or change.altered is None:
            return False
        return {layout.column, layout.row_id}.isdisjoint(change.altered)

    def write(self, before: CopyFiles, path: str) -> CopyFiles:
        spark = self.amendment.rows.sparkSession
        matched_df = before.placed(
            before.read(spark).filter(self.amendment.condition), self.layout
        )
        bucket_ids = {
            bucket_id
            for (bucket_id,) in matched_df.select(BUCKET_COLUMN).distinct().collect()
        }
        affected = before.in_buckets(bucket_ids)
        if not affected.folders:
            return before
        existing_df = affected.read(spark)
        retained = before.without(affected.folders)
        updated_df = self.layout.keyed(
            self.amendment.edit(existing_df.drop(KEY_COLUMN))
        )
        retained = replace(
            retained, rows=before.rows - existing_df.count() + updated_df.count()
        )
        return _append_buckets(retained, retained.placed(updated_df, self.layout), path)


def _find_skewed_keys(copy: CopyFiles, df: DataFrame) -> dict[int, int]:
    """Return the required bucket count, by key hash, for keys that are oversized after the delta."""
    rows_per_bucket = max(
        get_target_partition_rows(df.sparkSession), ceil(copy.rows / copy.buckets)
    )
    if copy.rows <= REBUCKET_FACTOR * rows_per_bucket:
        return {}
    net_row_count = F.sum(F.coalesce(NET_COLUMN, F.lit(1))).alias("size")
    is_oversized = F.col("size") > REBUCKET_FACTOR * rows_per_bucket
    if df.groupBy(BUCKET_COLUMN).agg(net_row_count).filter(is_oversized).isEmpty():
        return {}
    key_sizes_df = (
        df.groupBy(BUCKET_COLUMN, F.xxhash64(KEY_COLUMN))
        .agg(net_row_count)
        .filter(is_oversized)
    )
    bucket_counts = {key_hash: num_buckets for key_hash, _, num_buckets in copy.busy}
    return {
        key_hash: ceil(row_count * bucket_counts.get(key_hash, 1) / rows_per_bucket)
        for _, key_hash, row_count in sorted(
            key_sizes_df.collect(), key=lambda row: row.size
        )
    }


def _append_buckets(copy: CopyFiles, df: DataFrame, path: str) -> CopyFiles:
    """Write new buckets and return the copy with them added.

    Spark supports bucketed writes only to tables, so a table is created and then dropped.
    """
    spark = df.sparkSession
    temp_table = f"carrel_draft_{uuid4().hex}"
    writer = pages.writer(df).bucketBy(copy.buckets, KEY_COLUMN).sortBy(KEY_COLUMN)
    writer.saveAsTable(temp_table, "parquet", partitionBy=BUCKET_COLUMN, path=path)
    spark.sql(f"DROP TABLE {temp_table}")

    folders = [*copy.folders, *files.list_subfolders(spark, path)]
    non_empty_buckets = set(map(_parse_bucket_id, folders))
    skewed_keys = [
        [key_hash, start, size]
        for key_hash, start, size in copy.busy
        if not non_empty_buckets.isdisjoint(range(start, start + size))
    ]
    return replace(copy, folders=folders, busy=skewed_keys)


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition(f"{BUCKET_COLUMN}=")[2])
