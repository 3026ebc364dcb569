"""Tests for maintenance job edge cases and idempotency."""

from datetime import date
from decimal import Decimal

import pytest

from carrel import Library
from carrel.plans import discover_jobs
from carrel.plans.maintenance import upkeep
from carrel.sources.schemas import STORED_SCHEMAS
from tests.support import collect_multiset, numbered, rows

IDEMPOTENT_JOBS = [
    "archive_loans",
    "mark_overdue_loans",
    "merge_loan_changes",
    "recategorize_books",
    "recompute_fines",
    "register_members",
    "run_maintenance",
]


def collect_stored_tables(spark, folder) -> dict:
    library = Library.open(spark, folder)
    return {name: collect_multiset(library.table(name)) for name in STORED_SCHEMAS}


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward, tmp_path, name):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    discover_jobs()[name](spark, awkward, first_output)
    discover_jobs()[name](spark, first_output, second_output)
    after_first_run = collect_stored_tables(spark, first_output)
    assert (
        collect_stored_tables(spark, awkward)
        != after_first_run
        == collect_stored_tables(spark, second_output)
    )


def test_rejected_application_does_not_block_later_applications(
    spark, library_of, output
):
    # Synthetic contact details.
    applicants = [
        (2, "a@example.test", "1", True),
        (3, "A@EXAMPLE.TEST", "2", False),
        (4, "c@example.test", "2", True),
        (5, None, None, True),
        (6, None, None, True),
        (6, "d@example.test", "3", False),
        (None, "e@example.test", "4", False),
        (7, "É@example.test", "5", False),
        (8, "1", "a@example.test", True),
    ]
    applications = (
        {"member_id": m, "email": email, "phone": phone}
        for m, email, phone, _ in applicants
    )
    folder = library_of(
        members=[{"member_id": 1, "email": "é@example.test"}],
        member_applications=numbered("seq", applications),
    )
    decisions = upkeep.register_members(spark, folder, output, as_of=date(2026, 1, 2))
    assert rows(decisions.orderBy("seq"), "accepted") == [(a[-1],) for a in applicants]
    membership_dates = dict(
        rows(Library.open(spark, output).members, "member_id", "membership_date")
    )
    assert membership_dates == {1: None} | dict.fromkeys(
        [2, 4, 5, 6, 8], date(2026, 1, 2)
    )


def test_archive_loans_creates_archive_and_skips_ineligible_loans(
    spark, library_of, output
):
    states = [
        ("Returned", date(2022, 2, 27)),
        ("Returned", date(2022, 2, 28)),
        ("Returned", None),
        (None, date(2020, 1, 1)),
        ("returned", date(2020, 1, 1)),
    ]
    loans = numbered(
        "transaction_id", ({"status": s, "return_date": day} for s, day in states)
    )
    folder = library_of(loans=loans, loan_archive=None)
    result = upkeep.archive_loans(spark, folder, output, as_of=date(2024, 2, 29))
    locations = dict(rows(result, "transaction_id", "location"))
    assert locations == {1: "loan_archive"} | dict.fromkeys([2, 3, 4, 5], "loans")


def test_maintenance_archives_loans_with_recomputed_fines(spark, library_of, output):
    loan = {
        "transaction_id": 1,
        "due_date": date(2020, 1, 1),
        "return_date": date(2020, 1, 4),
        "status": "Returned",
    }
    upkeep.run_maintenance(spark, library_of(loans=[loan], loan_archive=[loan]), output)
    after = Library.open(spark, output)
    assert after.loans.isEmpty()
    assert collect_multiset(after.loan_archive, "fine_amount") == {
        (None,): 1,
        (Decimal("15.00"),): 1,
    }
