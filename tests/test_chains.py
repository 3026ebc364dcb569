"""Tests that chained jobs apply each feed row exactly once."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from carrel import Library
from carrel.plans import discover_jobs
from tests.support import collect_multiset, book, append_feed_file, rows

JOBS = discover_jobs()


def make_issue_request(
    seq: int, book_id: int = 1, member_id: int | None = None
) -> dict:
    return {"seq": seq, "kind": "issue", "book_id": book_id, "member_id": member_id}


def update(seq: int, loan_id: int | None, status: str | None) -> dict:
    return {"seq": seq, "transaction_id": loan_id, "new_status": status}


@pytest.mark.parametrize(
    "names",
    [
        ("stream_circulation", "recategorize_books", "stream_circulation"),
    ],
)
def test_each_request_decrements_stock_exactly_once(library_of, chain, names):
    folder = library_of(
        books=[book(1, available_copies=5)],
        circulation=[make_issue_request(1), make_issue_request(2)],
    )
    library = chain(folder, *names)
    stock = dict(rows(library.books, "book_id", "available_copies"))
    if names[-1] == "stream_circulation":
        stock |= dict(rows(library.table("live_stock")))
    assert stock == {1: 3}


def make_single_loan_library(library_of, **tables) -> str:
    loans = [{"transaction_id": 1, "book_id": 1, "status": "Pending"}]
    return library_of(
        books=[book(1, available_copies=0)], loans=loans, loan_updates=None, **tables
    )


def simulate_serial_desk(events: list[dict], stock: dict, loans: dict) -> list[tuple]:
    """Return each event's outcome. Mutates `stock` and `loans` (loan ID -> (book ID, status))."""
    outcomes = []
    for event in sorted(events, key=lambda event: (event["seq"], "kind" in event)):
        loan_id = event.get("transaction_id")
        book_id = event.get("book_id")
        stock_delta = 0
        if "kind" in event:
            outcome = "refused"
            if (stock.get(book_id) or 0) > 0 and event["member_id"] is None:
                outcome = "issued"
                loan_id = max(loans) + 1
                stock_delta = -1
                loans[loan_id] = (book_id, "Pending")
        elif loan_id in loans:
            book_id, status = loans[loan_id]
            stock_delta = (
                status not in (None, "Returned") and event["new_status"] == "Returned"
            )
            outcome, loans[loan_id] = ("updated", "returned")[stock_delta], (
                book_id,
                event["new_status"],
            )
        else:
            outcome = "unknown_loan"
        if stock.get(book_id) is not None:
            stock[book_id] += stock_delta
        kind = event.get("kind", "update")
        outcomes.append(
            (kind, event["seq"], loan_id, book_id, outcome, stock.get(book_id))
        )
    return outcomes


@pytest.mark.usefixtures("thin_partitions")
def test_lending_stream_matches_serial_reference_with_uneven_files_and_restart(
    spark, library_of, output, monkeypatch
):
    rng = random.Random(3)
    stock = {1: 2, 2: -1, 3: None, 4: 3}
    loans = {
        n: (rng.choice([1, 2, 3, 9, None]), rng.choice(["Pending", None]))
        for n in range(6)
    }
    member_ids = [None] * 5 + [7]
    requests = [
        make_issue_request(n, rng.randint(1, 5), rng.choice(member_ids))
        for n in range(0, 80, 2)
    ]
    statuses = ["Returned", "Returned", "Returned", "Pending", None]
    updates = [
        update(n, rng.choice([None, *range(14)]), rng.choice(statuses))
        for n in range(60)
    ]
    folder = library_of(
        books=[
            book(book_id, available_copies=copies) for book_id, copies in stock.items()
        ],
        loans=[
            {"transaction_id": n, "book_id": b, "status": s}
            for n, (b, s) in loans.items()
        ],
        circulation=None,
        loan_updates=None,
    )
    for batch in (requests[:15], requests[15:] + requests[:3]):
        append_feed_file(folder, "circulation", batch)
    for batch in (updates[:5], updates[5:20], updates[20:]):
        append_feed_file(folder, "loan_updates", batch)

    original_advance = Library.advance

    def fail_after_publish(library, batch_id, **changes):
        original_advance(library, batch_id, **changes)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Library, "advance", fail_after_publish)
        JOBS["stream_lending_desk"](spark, folder, output, files_per_batch=1)
    outcomes_df = JOBS["stream_lending_desk"](
        spark, folder, output, files_per_batch=1, database="live"
    )

    expected = simulate_serial_desk(requests + updates, stock, loans)
    assert any(
        outcome == "returned" and loan_id > 5
        for _, _, loan_id, _, outcome, _ in expected
    )
    assert collect_multiset(outcomes_df) == Counter(expected)
    assert collect_multiset(
        spark.table("live.books"), "book_id", "available_copies"
    ) == Counter(stock.items())
    stored_loans = collect_multiset(
        spark.table("live.loans"), "transaction_id", "book_id", "status"
    )
    assert stored_loans == Counter(
        (loan_id, *values) for loan_id, values in loans.items()
    )


def assert_matches_serial_desk(
    library_of, chain, stock, requests, updates
) -> list[tuple]:
    folder = library_of(
        books=[
            book(book_id, available_copies=copies) for book_id, copies in stock.items()
        ],
        loans=[{"transaction_id": 0}],
        circulation=requests,
        loan_updates=updates,
    )
    library = chain(folder, "stream_lending_desk")
    loans = {0: (None, None)}
    expected = simulate_serial_desk(requests + updates, stock, loans)
    assert collect_multiset(library.table("desk_outcomes")) == Counter(expected)
    assert dict(rows(library.books, "book_id", "available_copies")) == stock
    stored_loans = collect_multiset(
        library.loans, "transaction_id", "book_id", "status"
    )
    assert stored_loans == Counter(
        (loan_id, *values) for loan_id, values in loans.items()
    )
    return expected
