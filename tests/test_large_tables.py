"""Tests that updating some loans in a table with many partitions shuffles few unchanged rows."""

import pytest

from carrel.sources.tables import PARTITION_ROWS
from tests.support import (
    collect_multiset,
    book,
    configured,
    make_loans_from_lists,
    written_shuffles,
)

LOAN_COUNT = 20_000
TARGET_LOAN_IDS = range(7, LOAN_COUNT, 400)
LARGE_TABLE_CONFIG = {
    PARTITION_ROWS: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def branch(library_of) -> str:
    change = {"op": "update", "new_row": {"status": "Lost"}}
    return library_of(
        books=[book(n, available_copies=1) for n in range(10)],
        loans=make_loans_from_lists(
            dict.fromkeys(range(LOAN_COUNT // 10), range(10)), status="Pending"
        ),
        circulation=[
            {"seq": LOAN_COUNT + n, "kind": "issue", "book_id": n} for n in range(10)
        ],
        loan_updates=[
            {"seq": n, "transaction_id": n, "new_status": "Returned"}
            for n in TARGET_LOAN_IDS
        ],
        loan_changes=[
            {"seq": n, "transaction_id": n} | change for n in TARGET_LOAN_IDS
        ],
    )


def assert_small_shuffle(spark, run_job) -> None:
    expected = run_job()
    with configured(spark, LARGE_TABLE_CONFIG), written_shuffles(
        "parquet"
    ) as shuffled_row_counts:
        actual = run_job()
    assert collect_multiset(actual.loans) == collect_multiset(
        expected.loans
    ) and collect_multiset(actual.books) == collect_multiset(expected.books)
    assert actual.loans.filter("status <> 'Pending'").count() == len(TARGET_LOAN_IDS)
    assert (
        len(actual.locate("loans").ranges) > 3
        and 0 < sum(shuffled_row_counts) < LOAN_COUNT / 4
    )


def test_change_log_merge_shuffles_few_loans(spark, branch, chain):
    assert_small_shuffle(spark, lambda: chain(branch, "lookups_after_changes"))


def test_lending_stream_shuffles_few_loans(spark, branch, chain):
    assert_small_shuffle(spark, lambda: chain(branch, "stream_lending_desk"))
