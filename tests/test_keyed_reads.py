"""Tests that key lookups on partitioned tables and copies find all matches and scan little else."""

import random

import pytest

from carrel import Library
from carrel.plans.streams import feeds
from carrel.sources import clustered, pages, tables
from carrel.sources.tables import PARTITION_ROWS, Append, Replace
from tests.support import (
    collect_multiset,
    book,
    configured,
    append_feed_file,
    numbered,
    rows,
)

ROWS_PER_PAGE = 100
INT64_BOUNDS = [-(1 << 63), (1 << 63) - 1]


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


def count_scanned_rows(df) -> int:
    """Execute a single-scan DataFrame and return the scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def decoded(monkeypatch) -> list[int]:
    """Use small Parquet pages and record `count_scanned_rows` for each key-range table lookup."""
    counts = []
    original_materialize = tables.materialize

    def count_and_materialize(df):
        counts.append(count_scanned_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(pages, "PAGE_ROWS", ROWS_PER_PAGE)
    monkeypatch.setattr(tables, "materialize", count_and_materialize)
    return counts


@pytest.fixture
def evens(spark, empty, output, decoded) -> Library:
    """Publish a ten-partition `log` table of the even IDs below 400,000 from unsorted input."""
    unsorted_df = spark.range(200_000).selectExpr("id * 7919 % 200000 * 2 AS id")
    with configured(spark, {PARTITION_ROWS: "20000"}):
        return Library.open(spark, empty).publish(
            "a test", output, log=Replace(unsorted_df, by="id")
        )


def test_scattered_ids_scan_at_most_one_page_each(spark, evens, decoded):
    for count in (20, pages.MAX_SPANS):
        keys = range(0, 400_000, 400_000 // count)
        with configured(spark, {"spark.sql.codegen.fallback": "false"}):
            result_df = evens.near("log", ids(spark, keys))
        assert sorted(rows(result_df)) == [(key,) for key in keys]
        assert decoded[-1] <= count * ROWS_PER_PAGE


def test_contiguous_id_range_scans_only_overlapping_pages(spark, evens, decoded):
    assert evens.near("log", spark.range(38_000, 44_000)).count() == 3_000
    assert decoded[-1] <= 3_000 + 2 * ROWS_PER_PAGE


def test_too_many_key_ranges_fall_back_to_partition_pruning(spark, evens, decoded):
    keys_df = spark.range(0, 200_000, 100)
    result_df = evens.near("log", keys_df)
    assert not decoded and result_df.count() < 200_000
    assert collect_multiset(result_df.join(keys_df, "id")) == collect_multiset(keys_df)


def test_lookup_returns_all_rows_for_requested_ids(spark, evens):
    rng = random.Random(3)
    new_ids = [
        *INT64_BOUNDS,
        *[8] * 300,
        *(rng.randrange(-500, 500) for _ in range(300)),
    ]
    library = evens.advance(None, log=Append(ids(spark, new_ids), by="id"))
    for keys in (
        [],
        [None],
        [10**12],
        [8, 8, None, 399_999],
        INT64_BOUNDS,
        rng.sample(new_ids, 90),
    ):
        keys_df = ids(spark, keys)
        actual, expected = (
            collect_multiset(df.join(keys_df, "id", "left_semi"))
            for df in (library.near("log", keys_df), library.table("log"))
        )
        assert actual == expected


def test_registration_token_scan_scales_with_batch_size(
    spark, library_of, output, decoded
):
    def make_member(n: int) -> dict:
        # Synthetic contact details.
        return {
            "seq": n,
            "member_id": n,
            "email": f"{n}@example.test",
            "phone": f"00{n}",
        }

    folder = library_of(
        members=map(make_member, range(30_000)), member_applications=None
    )
    duplicates = [make_member(n) | {"member_id": -n} for n in range(1, 6)]
    append_feed_file(
        folder,
        "member_applications",
        [*duplicates, *map(make_member, range(30_000, 30_005))],
    )
    with configured(spark, {PARTITION_ROWS: "10000"}):
        feeds.stream_register_members(spark, folder, output)
    assert Library.open(spark, output).members.count() == 30_005
    assert 0 < sum(decoded) <= 30 * ROWS_PER_PAGE


@pytest.mark.usefixtures("decoded")
def test_copy_lookup_with_few_keys_prunes_pages(spark, library_of, output):
    edge_cases = ["", "O'Neill \\", "${x}", "Émile", "\uffee", "😀"]
    authors = [*edge_cases, *(f"Author {n}" for n in range(20_000))]
    folder = library_of(
        books=[book(n, author=name) for n, name in enumerate(authors * 2)],
        loans=numbered(
            "transaction_id", ({"member_id": n % 20_000} for n in range(40_000))
        ),
    )
    lookups = {
        "books_by_author": ("author string", [*edge_cases, "Author 7", "Author 19999"]),
        "loans_by_member": ("member_id bigint", range(5, 20_000, 2_500)),
    }
    unindexed = Library.open(spark, folder)
    indexed = unindexed.publish(
        "a test", output, **clustered.copies(unindexed, lookups)
    )
    for name, (schema, keys) in lookups.items():
        keys_df = spark.createDataFrame(
            [(key,) for key in [*keys, keys[0], None]], schema
        )
        result_df = clustered.scan_for_keys(indexed, name, keys_df)
        assert collect_multiset(result_df, *keys_df.columns) == {
            (key,): 2 for key in keys
        }
        # The bound is quadratic because each scanned bucket is searched for every key.
        assert count_scanned_rows(result_df) <= len(keys) ** 2 * ROWS_PER_PAGE
