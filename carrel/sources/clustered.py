"""Key lookups, and joins of loans to members or books, using the bucketed table copies.

Copies are never stale, because each table change is committed together with the changes to its
copies. If a snapshot has no copies, reads fall back to the base tables and return the same rows.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import lookup_join
from carrel.sources import pages
from carrel.sources.copies import KEY_COLUMN, LAYOUTS, CreateCopy
from carrel.sources.library import Library
from carrel.sources.schemas import CONSTRAINTS

# Takes parent rows (members or books) and their loans. Each output row depends on a single parent.
Report = Callable[[DataFrame, DataFrame], DataFrame]


def copies(library: Library, names: Iterable[str]) -> dict[str, CreateCopy]:
    """Return the changes that rebuild the named copies from their base tables."""
    return {
        name: CreateCopy(LAYOUTS[name], library.table(LAYOUTS[name].table))
        for name in names
    }


def whole(library: Library, name: str) -> DataFrame:
    """Read a full table, preferring its bucketed copy so that per-key aggregations shuffle few rows."""
    return library.table(
        name if name in library.published else LAYOUTS[name].table
    ).drop(KEY_COLUMN)


def lookup_by_key(library: Library, name: str, value: str | int | None) -> DataFrame:
    """Return the rows that match a single key, using null-safe equality."""
    layout = LAYOUTS[name]
    key = layout.key(F.lit(value))
    if name in library.published:
        df, _ = _prune_buckets(
            library, name, library.spark.range(0, 1, 1, 1).select(key.alias(KEY_COLUMN))
        )
    else:
        df = layout.keyed(library.table(layout.table))
    return df.filter(F.col(KEY_COLUMN).eqNullSafe(key)).drop(KEY_COLUMN)


def scan_for_keys(library: Library, name: str, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows that match `keys_df`, using the named copy to prune the scan.

    `keys_df` must contain the layout's column. The scan is limited to the matching buckets and key
    range and, if `keys_df` is small, to the Parquet pages that hold its keys.
    """
    layout = LAYOUTS[name]
    if name not in library.published:
        return library.table(layout.table)
    pruned_df, key_filter = _prune_buckets(
        library, name, layout.keyed(keys_df).dropna(subset=[KEY_COLUMN])
    )
    return pruned_df.filter(key_filter).drop(KEY_COLUMN)


def lookup_by_keys(library: Library, name: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join the table to the non-null keys in `keys_df`, keeping the lookup key column."""
    layout = LAYOUTS[name]
    distinct_keys_df = layout.keyed(keys_df).select(KEY_COLUMN).dropna().distinct()
    return lookup_join(
        layout.keyed(scan_for_keys(library, name, keys_df)),
        distinct_keys_df,
        [KEY_COLUMN],
        "left_semi",
    )


def per_owner(
    library: Library, name: str, report: Report, with_loans: Report | None = None
) -> DataFrame:
    """Run a report for each parent (member or book) that the named loans copy is keyed by.

    To avoid shuffling the loans, non-skewed parents are shuffled to match the loan buckets, and the
    few skewed parents are broadcast. Spark cannot broadcast the preserved side of an outer join, so
    an outer-join report should also pass `with_loans`, a variant for parents that have loans.
    Skewed parents always do.
    """
    layout = LAYOUTS[name]
    parents_df = library.table(CONSTRAINTS[layout.table].parents[layout.column])
    if name not in library.published:
        return report(parents_df, library.table(layout.table))

    copy = library.published[name]
    spark = library.spark
    is_skewed = copy.is_busy(F.col(layout.column))
    bucketed_df = (
        copy.ordinary_rows(spark)
        .withColumn(layout.column, F.col(KEY_COLUMN))
        .drop(KEY_COLUMN)
    )
    non_skewed_report_df = report(parents_df.filter(~is_skewed), bucketed_df)
    skewed_parents_df = F.broadcast(parents_df.filter(is_skewed))
    skewed_loans_df = copy.busy_rows(spark).drop(KEY_COLUMN)
    return non_skewed_report_df.unionByName(
        (with_loans or report)(skewed_parents_df, skewed_loans_df)
    )


def _prune_buckets(
    library: Library, name: str, keys_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the rows in the keys' buckets, and a pushdown predicate for Parquet page skipping."""
    copy = library.published[name]
    spans = F.collect_set(F.array(*copy.span(F.col(KEY_COLUMN))))
    spans, min_key, max_key, key_count = keys_df.agg(
        spans, F.min(KEY_COLUMN), F.max(KEY_COLUMN), F.count(KEY_COLUMN)
    ).first()
    bucket_ids = {start + offset for start, size in spans for offset in range(size)}
    pruned_df = copy.in_buckets(bucket_ids).read(library.spark)
    # With more keys than the copy has pages, a per-key predicate would skip almost nothing.
    if 1 < key_count <= min(pages.MAX_SPANS, copy.rows // pages.PAGE_ROWS):
        return pruned_df, pages.within(
            KEY_COLUMN, {(key, key) for (key,) in keys_df.select(KEY_COLUMN).collect()}
        )
    return pruned_df, F.col(KEY_COLUMN).between(min_key, max_key)
