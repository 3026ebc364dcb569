"""Test that streaming output is independent of micro-batch boundaries, stops and restarts."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from carrel import Library
from carrel.plans import discover_jobs
from carrel.plans.streams import feeds
from carrel.policy import RUN_DATE
from carrel.sources.tables import PARTITION_ROWS, TableFiles
from carrel.streaming import runner
from carrel.streaming.stock import CirculationJob, RestockJob
from tests.support import (
    assert_matches_sql,
    book,
    configured,
    append_feed_file,
    numbered,
    rows,
    count_rows_written,
)

FEED_BY_JOB = {
    "stream_circulation": "circulation",
    "stream_desk_visits": "circulation",
    "stream_hourly_desk_load": "circulation",
    "stream_loan_updates": "loan_updates",
    "stream_monthly_fines": "loan_changes",
    "stream_overdue_balances": "loan_changes",
    "stream_register_members": "member_applications",
    "stream_restock": "loan_changes",
}

# These jobs process requests in FIFO order, so their batches must arrive in `seq` order.
ORDER_SENSITIVE_JOBS = ("stream_circulation", "stream_register_members")


def test_running_stream_updates_live_stock(spark, library_of, output):
    data_dir = library_of(books=[book(1, available_copies=1)], circulation=None)
    append_feed_file(data_dir, "circulation", [])
    query = runner.start(
        CirculationJob(), Library.open(spark, data_dir), output, interval="0 seconds"
    )
    try:
        for seq, (kind, expected_stock) in enumerate(
            [("issue", 0), ("issue", 0), ("return", 1)]
        ):
            append_feed_file(
                data_dir, "circulation", [{"seq": seq, "kind": kind, "book_id": 1}]
            )
            while Library.open(spark, output).table("call_outcomes").count() <= seq:
                query.processAllAvailable()
            assert rows(Library.open(spark, output).table("live_stock")) == [
                (1, expected_stock)
            ]
            assert rows(Library.open(spark, output).books, "available_copies") == [(1,)]
    finally:
        query.stop()


@pytest.mark.usefixtures("thin_partitions")
@pytest.mark.parametrize(
    "name, table",
    [("stream_loan_updates", "loans"), ("stream_hourly_desk_load", "hourly_desk_load")],
)
def test_single_row_batch_reads_and_writes_one_partition(
    spark, library_of, output, monkeypatch, name, table
):
    def make_event(seq: int) -> dict:
        event_time = datetime(2025, 6, 1, tzinfo=UTC) + timedelta(hours=seq)
        return {
            "seq": seq,
            "event_time": event_time,
            "kind": "issue",
            "transaction_id": seq,
        }

    data_dir = library_of(
        loans=numbered("transaction_id", [{}] * 150), **{FEED_BY_JOB[name]: None}
    )
    append_feed_file(
        data_dir, FEED_BY_JOB[name], [make_event(seq) for seq in range(0, 150, 2)]
    )
    discover_jobs()[name](spark, data_dir, output)
    initial_paths = set(Library.open(spark, output).locate(table).folders)

    files_read, original_read = [], TableFiles.read
    monkeypatch.setattr(
        TableFiles,
        "read",
        lambda self, session: files_read.append(self) or original_read(self, session),
    )
    append_feed_file(data_dir, FEED_BY_JOB[name], [make_event(75)])
    discover_jobs()[name](spark, data_dir, output)
    current_files = Library.open(spark, output).locate(table)
    replaced_paths = initial_paths - set(current_files.folders)
    assert len(initial_paths) > 4 and len(replaced_paths) == 1
    assert {
        path for files in files_read if files != current_files for path in files.folders
    } & initial_paths == replaced_paths


@pytest.mark.usefixtures("thin_partitions")
@pytest.mark.parametrize(
    "name, feed, tables",
    [
        ("stream_restock", "loan_changes", ["books"]),
        ("stream_circulation", "circulation", ["books", "members"]),
        ("stream_lending_desk", "circulation", ["books", "members"]),
    ],
)
def test_single_row_batch_reads_one_partition_of_books_and_members(
    spark, library_of, output, monkeypatch, name, feed, tables
):
    data_dir = library_of(
        books=[book(n, available_copies=1) for n in range(150)],
        members=numbered("member_id", [{}] * 150),
        **{feed: None},
    )
    status_change = {
        "old_row": {"status": "Pending"},
        "new_row": {"status": "Returned"},
    }
    event = {"seq": 1, "op": "update", "kind": "issue", "book_id": 75, "member_id": 140}
    append_feed_file(data_dir, feed, [event | status_change])

    paths_read, original_read = set(), TableFiles.read
    monkeypatch.setattr(
        TableFiles,
        "read",
        lambda self, session: paths_read.update(self.folders)
        or original_read(self, session),
    )
    (result,) = rows(discover_jobs()[name](spark, data_dir, output))
    assert result[-1] == (2 if name == "stream_restock" else 0)
    for table in tables:
        assert len(Library.open(spark, output).locate(table).folders) > 4
        assert len([path for path in paths_read if f"/{table}.parquet/" in path]) == 1


def test_registration_writes_scale_with_batch_size(spark, library_of, output):
    def make_member(n: int) -> dict:
        # Synthetic contact details.
        return {
            "seq": n,
            "member_id": n,
            "email": f"{n}@example.test",
            "phone": f"00{n}",
        }

    data_dir = library_of(
        members=map(make_member, range(0, 4000, 2)), member_applications=None
    )
    first_batch, second_batch = (
        [make_member(n) for n in range(start, 4000, 40)] for start in (1, 3)
    )
    duplicate_contacts = [
        make_member(n) | {"seq": 5000 + n, "member_id": -n} for n in (1, 2, 3)
    ]
    snapshots = []
    with configured(spark, {PARTITION_ROWS: "500"}):
        for batch in (
            first_batch,
            second_batch,
            [make_member(4001)],
            duplicate_contacts,
        ):
            append_feed_file(data_dir, "member_applications", batch)
            feeds.stream_register_members(spark, data_dir, output)
            snapshots.append(Library.open(spark, output))

    tables = ("members", "recent_tokens", "member_tokens")
    rows_written = [
        [count_rows_written(*pair, table) for table in tables]
        for pair in pairwise(snapshots)
    ]
    assert rows_written == [[100, 300, 0], [1, 3, 600], [0, 0, 0]]
    assert len(snapshots[0].locate("member_tokens").folders) > 10
    assert snapshots[-1].members.count() == 2201


def test_overdue_balances_update_when_stream_resumes_on_later_date(
    spark, library_of, output
):
    loans = (
        {"member_id": 1, "due_date": RUN_DATE + timedelta(days)} for days in (-1, 1)
    )
    data_dir = library_of(loans=numbered("transaction_id", loans))
    assert rows(feeds.stream_overdue_balances(spark, data_dir, output)) == [(1, 1, 5)]
    updated_df = feeds.stream_overdue_balances(
        spark, data_dir, output, as_of=RUN_DATE + timedelta(2)
    )
    assert rows(updated_df) == [(1, 2, 20)]


def test_late_event_merges_two_visit_sessions(spark, library_of, output):
    def make_event(minute: int) -> dict:
        event_time = datetime(2025, 6, 1, tzinfo=UTC) + timedelta(minutes=minute)
        return {
            "seq": minute,
            "event_time": event_time,
            "kind": "issue",
            "member_id": 1,
        }

    data_dir = library_of(circulation=None)
    for minutes, expected_counts in (([0, 60, 91], [1, 1, 1]), ([30, -30, 60], [4, 1])):
        append_feed_file(
            data_dir, "circulation", [make_event(minute) for minute in minutes]
        )
        visits_df = feeds.stream_desk_visits(spark, data_dir, output).orderBy(
            "first_time"
        )
        assert [count for (count,) in rows(visits_df, "issue_calls")] == expected_counts


def test_hourly_windows_use_utc_regardless_of_session_time_zone(spark, awkward):
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hourly_load_df = feeds.stream_hourly_desk_load(spark, awkward)
    assert_matches_sql(hourly_load_df, "stream_hourly_desk_load", awkward)


def test_resume_fails_without_checkpoint(spark, awkward, output):
    Library.open(spark, awkward).publish(RestockJob().name, output).advance(0)
    with pytest.raises(ValueError, match="no checkpoint"):
        feeds.stream_restock(spark, awkward, output)


def test_resume_fails_after_tables_are_replaced(spark, library_of, output):
    data_dir = library_of(loan_changes=None)
    append_feed_file(data_dir, "loan_changes", [])
    feeds.stream_restock(spark, data_dir, output)
    Library.open(spark, data_dir).publish(RestockJob().name, output)
    append_feed_file(data_dir, "loan_changes", [])
    with pytest.raises(StreamingQueryException, match="lacks batch 0"):
        feeds.stream_restock(spark, data_dir, output)


def test_missing_feed_raises_file_not_found(spark, library_of):
    with pytest.raises(FileNotFoundError):
        feeds.stream_desk_visits(spark, library_of(circulation=None))
