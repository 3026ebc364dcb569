"""Tests that bucketed table copies sync incrementally and serve lookups and joins."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel import Library
from carrel.plans import discover_jobs
from carrel.sources import clustered, copies
from carrel.sources.copies import KEY_COLUMN, LAYOUTS
from carrel.sources.schemas import LOAN_SCHEMA
from carrel.sources.tables import PARTITION_ROWS, Amend, Append
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    book,
    configured,
    get_final_plan,
    rows,
    written_plans,
    written_shuffles,
)

JOBS = discover_jobs()
NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def indexed(spark, awkward, tmp_path_factory) -> Library:
    """Return the `awkward` library after writing its four bucketed copies twice."""
    folder = str(tmp_path_factory.mktemp("indexed"))
    for _ in range(2):
        JOBS["write_clustered"](spark, awkward, folder)
    return Library.open(spark, folder)


def assert_copies_in_sync(library: Library, names=LAYOUTS) -> None:
    for name in names:
        base_df = library.table(LAYOUTS[name].table)
        copy = library.published[name]
        bucketed_df = copy.placed(library.table(name), LAYOUTS[name])
        copy_rows = rows(
            bucketed_df, *base_df.columns, copies.BUCKET_COLUMN, F.input_file_name()
        )
        assert Counter(row[:-2] for row in copy_rows) == collect_multiset(
            base_df
        ) and copy.rows == len(copy_rows)
        assert all(
            f"/{copies.BUCKET_COLUMN}={bucket}/" in file
            for *_, bucket, file in copy_rows
        )


def get_scanned_buckets(df: DataFrame) -> set[str]:
    return {
        file.rpartition("/")[0]
        for file in df.inputFiles()
        if copies.BUCKET_COLUMN in file
    }


def make_loans(spark, ids: range, book_id_expr: str) -> DataFrame:
    exprs = {"transaction_id": "id", "book_id": book_id_expr}
    columns = [
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) {name}"
        for name, dtype in LOAN_SCHEMA.items()
    ]
    return spark.range(ids.start, ids.stop).selectExpr(*columns)


def get_scan_to_join_operators(plan: str) -> list[list[str]]:
    """Return the operators above each loan copy scan, up to and including the nearest join."""
    operators = [(re.match("[ :+-]*", line).end(), line) for line in plan.splitlines()]
    paths = []
    for index, (depth, scan) in enumerate(operators):
        if "FileScan" in scan and re.search("loans_by_|carrel_copy_", scan):
            paths.append([])
            for line_depth, line in reversed(operators[:index]):
                if line_depth < depth and not any(
                    "Join" in operator for operator in paths[-1]
                ):
                    paths[-1].append(line)
                    depth = line_depth
    return paths


def test_copies_are_in_sync_and_lookups_prune_buckets(indexed):
    assert_copies_in_sync(indexed)
    lookups = [
        (
            "books_by_title",
            "The atlas of é",
            indexed.books.filter("title = 'The ATLAS of É'"),
        ),
        ("loans_by_book", 7, indexed.loans.filter("book_id = 7")),
        ("loans_by_book", 11, indexed.loans.filter("book_id = 11")),
        ("loans_by_member", None, indexed.loans.filter("member_id IS NULL")),
    ]
    for name, key, expected_df in lookups:
        actual_df = clustered.lookup_by_key(indexed, name, key)
        copy = indexed.published[name]
        assert collect_multiset(actual_df) == collect_multiset(expected_df) != Counter()
        assert (
            1
            <= len(get_scanned_buckets(actual_df))
            <= 1 + expected_df.count() * copy.buckets // copy.rows
        )
        assert "PushedFilters: []" not in get_final_plan(actual_df)
    assert (
        len(get_scanned_buckets(clustered.lookup_by_key(indexed, "loans_by_book", 7)))
        > 3
    )


@pytest.mark.parametrize(
    "name, copy",
    [("search_books", "books_by_author"), ("member_history", "loans_by_member")],
)
def test_lookup_reports_prune_buckets_and_push_down_filters(
    spark, awkward, indexed, name, copy
):
    report_df = JOBS[name](spark, indexed.folder)
    assert_matches_sql(report_df, name, awkward)
    assert (
        set()
        < get_scanned_buckets(report_df)
        < get_scanned_buckets(indexed.table(copy))
    )
    assert re.search(rf"PushedFilters: \[[^]]*{KEY_COLUMN}", get_final_plan(report_df))


def test_row_update_rewrites_at_most_two_buckets_per_copy(indexed, output):
    def make_row_update(table: str, key: str, row_id: int, **values):
        row_df = indexed.table(table).filter(F.col(key) == row_id)
        row_df = row_df.withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )
        return indexed.touched(table, row_df.select(key)).replace_keys(row_df)

    after = indexed.publish(
        "a test",
        output,
        loans=make_row_update(
            "loans", "transaction_id", 2**45, member_id=2**35, book_id=2**40
        ),
        books=make_row_update("books", "book_id", 7, author="Nobody", title="Nothing"),
    )
    assert_copies_in_sync(after)
    for name in LAYOUTS:
        old_dirs, new_dirs = (
            set(library.locate(name).folders) for library in (indexed, after)
        )
        assert 1 <= len(new_dirs - old_dirs) <= 2 and len(
            old_dirs - new_dirs
        ) <= 2 < len(old_dirs)


@pytest.mark.parametrize("job", ["archive_loans"])
def test_large_copies_sync_without_full_shuffle(spark, small, chain, job):
    names = ["loans_by_member", "loans_by_book"]
    with configured(spark, {PARTITION_ROWS: "1000"}):
        unindexed = Library.open(spark, small)
        before = unindexed.publish("a test", None, **clustered.copies(unindexed, names))
        with written_shuffles("saveAsTable") as shuffled_row_counts:
            after = chain(before.folder, job)
    assert_copies_in_sync(after, names)
    assert (
        len(shuffled_row_counts) == 2
        and max(shuffled_row_counts) < unindexed.loans.count() / 2
    )


def test_table_and_copies_are_published_atomically(spark, indexed, output, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(copies.SyncCopy, "write", interrupt)
    with pytest.raises(KeyboardInterrupt):
        JOBS["lookups_after_changes"](spark, indexed.folder, output)
    assert Library.open(spark, output).published == indexed.published


@pytest.mark.usefixtures("thin_partitions")
def test_bucket_count_scales_with_hot_key_and_table_size(spark, empty, output):
    name = "loans_by_book"
    library = Library.open(spark, empty).publish(
        "a test", output, loans=Append(make_loans(spark, range(300), "id"))
    )
    library = library.advance(None, **clustered.copies(library, [name]))

    def apply_change(change) -> tuple[copies.CopyFiles, int]:
        nonlocal library
        before, library = library, library.advance(None, loans=change)
        assert_copies_in_sync(library, [name])
        file_row_counts = library.table(name).groupBy(F.input_file_name()).count()
        assert max(size for _, size in rows(file_row_counts)) <= 2 * 30
        copy = library.published[name]
        return copy, len(before.published[name].without(copy.folders).folders)

    copy, rewritten_buckets = apply_change(
        Append(make_loans(spark, range(300, 389), "7"))
    )
    assert [size for _, _, size in copy.busy] == [3] and rewritten_buckets == 1
    copy, rewritten_buckets = apply_change(
        Append(make_loans(spark, range(400, 600), "7"))
    )
    assert copy.busy[0][2] >= 10 and rewritten_buckets == 3
    is_hot_key = F.col("book_id") == 7
    copy, _ = apply_change(
        Amend(library.loans, is_hot_key, lambda loans: loans.filter(~is_hot_key))
    )
    assert copy.busy == [] and copy.buckets == copies.MIN_BUCKETS
    copy, _ = apply_change(Append(make_loans(spark, range(1000, 1901), "id")))
    assert copy.buckets == 1200 // 30


def test_ledgers_use_bucketed_joins_without_shuffling_loans(spark, awkward, indexed):
    for table in spark.sql("SHOW TABLES LIKE 'carrel_copy_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    for settings in (
        NO_BROADCAST_CONFIG,
        {"spark.sql.maxMetadataStringLength": "1000"},
    ):
        with configured(spark, settings), written_plans(executed=True) as plans:
            ledgers_df = JOBS["indexed_loan_ledgers"](spark, indexed.folder)
        assert_matches_sql(ledgers_df, "indexed_loan_ledgers", awkward)
        paths = [path for plan in plans for path in get_scan_to_join_operators(plan)]
        assert len(plans) == 2 and len(paths) == 4
        assert all(
            "Join" in path[-1] and "Exchange" not in "".join(path) for path in paths
        )


def test_standard_reports_match_with_and_without_copies(awkward, indexed, chain):
    expected, actual = (
        chain(folder, "run_reports") for folder in (awkward, indexed.folder)
    )
    assert all(
        collect_multiset(actual.table(name)) == collect_multiset(expected.table(name))
        for name in expected.published
    )


def test_keep_indexes_current_resumes_after_interrupt_with_copies_in_sync(
    spark, awkward, output, monkeypatch
):
    original_advance = Library.advance

    def interrupt_after_issuing(library, batch_id, **changes):
        published = original_advance(library, batch_id, **changes)
        if "issue_replies" in changes:
            raise KeyboardInterrupt
        return published

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Library, "advance", interrupt_after_issuing)
        JOBS["keep_indexes_current"](spark, awkward, output)
    journal_df = JOBS["keep_indexes_current"](spark, awkward, output)
    assert_matches_sql(journal_df, "keep_indexes_current", awkward)
    assert_copies_in_sync(Library.open(spark, output))
