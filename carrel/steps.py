"""Steps for the write jobs. Each maps a library state to changes keyed by table name.

A standalone job publishes one step; `keep_database_current` publishes several in sequence.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators import desk, loading, maintenance, registration
from carrel.policy import FINE_PER_DAY, ISSUE, LOAN_DAYS, RETENTION_YEARS
from carrel.sources.feeds import (
    DeduplicatedBatch,
    status_history,
    deduplicate_against_log,
)
from carrel.sources.library import Library
from carrel.sources.schemas import (
    APPLIED_REQUESTS,
    APPLIED_UPDATES,
    CONSTRAINTS,
    IMPORT_TABLES,
    STATUS_HISTORY,
    STORED_SCHEMAS,
    UPDATE_WATERMARKS,
)
from carrel.sources.tables import Amend, Append, Change, Create, Replace

Step = dict[str, Change]


def store_afresh(library: Library) -> Step:
    """Rewrite the four tables unchanged so they share no files with the input."""
    return {
        name: Replace(library.table(name), in_place=True) for name in STORED_SCHEMAS
    }


def validate_import(library: Library, table: str) -> loading.LoadResult:
    """Validate a table's import data against its existing rows and parent tables."""
    parents = {
        parent: library.table(parent) for parent in CONSTRAINTS[table].parents.values()
    }
    return loading.load_rows(
        table, library.table(IMPORT_TABLES[table]), library.table(table), parents
    )


def store_import(table: str, result: loading.LoadResult) -> Step:
    """Append the valid rows and quarantine the rest in `rejected_<table>`."""
    return {
        table: Append(result.accepted),
        f"rejected_{table}": Replace(result.rejected),
    }


def load_table(library: Library, table: str) -> Step:
    """Validate and store a table's import data."""
    return store_import(table, validate_import(library, table))


def register_members(library: Library, as_of: date) -> Step:
    """Append accepted applicants to `members` and record `application_decisions`."""
    applications = library.table("member_applications")
    result = registration.register_members(applications, library.members, as_of)
    return {
        "members": Append(result.new_members),
        "application_decisions": Replace(result.decisions),
    }


def issue_books(library: Library, as_of: date, loan_days: int = LOAN_DAYS) -> Step:
    """Create loans for new requests, decrement stock, and record `issue_replies`."""
    requests = _get_new_requests(library)
    latest_loans = library.highest("loans", "transaction_id")
    members = library.near("members", requests.rows.select("member_id"))
    result = desk.issue_books(
        requests.rows, library.books, members, latest_loans, as_of, loan_days
    )
    return {
        "loans": Append(result.new_loans),
        "books": Replace(result.books, changed=result.new_loans),
        "issue_replies": Replace(result.replies),
        **requests.logged,
    }


def apply_status_changes(library: Library) -> Step:
    """Apply new loan updates, restock books, and record `status_feed` and `stock_moves`."""
    updates = _get_new_updates(library)
    loans = library.touched("loans", updates.rows.select("transaction_id")).narrowed()
    restored = _restore_settled_status(library, loans.rows)
    history = status_history(library, updates.rows)
    result = desk.apply_status_changes(updates.rows, restored, library.books, history)
    return {
        "loans": loans.update(result.loans),
        "books": Replace(result.books, changed=result.history),
        "status_feed": Replace(result.feed),
        "stock_moves": Replace(result.stock_moves),
        STATUS_HISTORY: Append(result.history, by="transaction_id"),
        **updates.logged,
    }


def close_desk_period(
    library: Library, as_of: date, loan_days: int = LOAN_DAYS
) -> Step:
    """Process new requests and loan updates together, and record `stock_moves`."""
    requests = _get_new_requests(library)
    updates = _get_new_updates(library)
    # New loans are written to the partition containing the max id, or to later partitions.
    max_id = library.highest("loans", "transaction_id").agg(F.max("transaction_id"))
    loan_ids = updates.rows.select("transaction_id").union(max_id)
    loans = library.touched("loans", loan_ids).narrowed()
    result = desk.close_desk_period(
        requests.rows,
        updates.rows,
        library.books,
        library.near("members", requests.rows.select("member_id")),
        _restore_settled_status(library, loans.rows),
        as_of,
        loan_days,
        status_history(library, updates.rows),
    )
    return {
        "loans": loans.overwrite(result.loans),
        "books": Replace(
            result.books, changed=result.stock_moves.filter("issued <> restocked")
        ),
        "stock_moves": Replace(result.stock_moves),
        STATUS_HISTORY: Append(result.history, by="transaction_id"),
        **requests.logged,
        **updates.logged,
    }


def mark_overdue_loans(library: Library, as_of: date) -> Step:
    """Mark pending loans that are past due as overdue."""
    mark_overdue = partial(maintenance.mark_overdue_loans, as_of=as_of)
    return {
        "loans": Amend(
            library.loans,
            maintenance.is_pending_past_due(as_of),
            mark_overdue,
            ["status"],
        )
    }


def recompute_fines(library: Library, rate: int = FINE_PER_DAY) -> Step:
    """Recompute the fines for late returns."""
    recompute = partial(maintenance.recompute_fines, rate=rate)
    return {
        "loans": Amend(
            library.loans,
            maintenance.has_incorrect_fine(rate),
            recompute,
            ["fine_amount"],
        )
    }


def archive_loans(library: Library, as_of: date, years: int = RETENTION_YEARS) -> Step:
    """Move returned loans past the retention period to the archive, partitioned by return year."""
    expired = maintenance.expired_loans(library.loans, as_of, years)
    purge = partial(maintenance.purge_archived_loans, as_of=as_of, years=years)
    return {
        "loans": Amend(
            library.loans, maintenance.is_expired(as_of, years), purge, altered=[]
        ),
        "loan_archive": Append(expired, by="return_date"),
    }


def _get_new_requests(library: Library) -> DeduplicatedBatch:
    requests = desk.desk_calls(library.table("circulation"), [ISSUE])
    return deduplicate_against_log(library, APPLIED_REQUESTS, requests)


def _get_new_updates(library: Library) -> DeduplicatedBatch:
    """Return updates not yet reflected in stock. Applying them clears the update watermarks."""
    updates = deduplicate_against_log(
        library, APPLIED_UPDATES, library.table("loan_updates")
    )
    reset_watermarks = Create(library.locate(UPDATE_WATERMARKS).schema)
    return DeduplicatedBatch(
        updates.rows, {**updates.logged, UPDATE_WATERMARKS: reset_watermarks}
    )


def _restore_settled_status(library: Library, loans: DataFrame) -> DataFrame:
    """Restore the status each loan had before a stream updated it without restocking."""
    status = F.when(F.col("last_seq").isNull(), F.col("status")).otherwise(
        F.col("settled_status")
    )
    joined = loans.join(library.table(UPDATE_WATERMARKS), "transaction_id", "left")
    return joined.withColumn("status", status).select(loans.columns)
