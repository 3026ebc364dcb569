"""Reports on loans and fines."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carrel.operators import fines, history, loans
from carrel.operators.enquiries import filter_by_kind
from carrel.policy import FINE_PER_DAY, HISTORY_START, RUN_DATE
from carrel.sources import clustered
from carrel.sources.library import Library


def overdue_members(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """List the member and book for each loan that has overdue status and is past due."""
    report = partial(loans.overdue_members, as_of=as_of)
    return clustered.per_owner(Library.open(spark, folder), "loans_by_member", report)


def overdue_loan_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans with overdue status, joined to member and book details."""
    return _run_report_with_dimensions(
        Library.open(spark, folder), loans.overdue_loan_details
    )


def active_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans with pending or overdue status, joined to member and book details."""
    return _run_report_with_dimensions(Library.open(spark, folder), loans.active_loans)


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """List the loans of each member referenced by a history enquiry."""
    library = Library.open(spark, folder)
    history_enquiries = filter_by_kind(library.table("enquiries"), "history")
    candidate_loans = clustered.scan_for_keys(
        library, "loans_by_member", history_enquiries
    )
    return loans.member_history(candidate_loans, library.books, history_enquiries)


def previous_loan_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan with the date of the same member's previous loan."""
    return loans.previous_loan_date(Library.open(spark, folder).loans)


def monthly_fine_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum fines by return month, with a running total."""
    return fines.monthly_fine_running_total(Library.open(spark, folder).loans)


def overdue_notices(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, rate: int = FINE_PER_DAY
) -> DataFrame:
    """Build an overdue notice for each member with unreturned, past-due books."""
    library = Library.open(spark, folder)
    return fines.overdue_notices(
        library.loans, library.members, library.books, as_of, rate
    )


def borrowing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up live and archived loans by year, category and membership type, with subtotals."""
    library = Library.open(spark, folder)
    return history.borrowing_rollup(
        library.loans, library.loan_archive, library.books, library.members
    )


def daily_loans_out(
    spark: SparkSession,
    folder: str,
    first_day: date = HISTORY_START,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Count outstanding and overdue loans per day and category."""
    library = Library.open(spark, folder)
    return history.daily_loans_out(library.loans, library.books, first_day, as_of)


def peak_copies_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each book's peak concurrent loans with its total copies."""
    library = Library.open(spark, folder)
    return history.peak_copies_out(library.books, library.loans)


def distinct_borrowers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct borrower count per category, by month and overall."""
    library = Library.open(spark, folder)
    return history.distinct_borrowers_approx(
        library.loans, library.loan_archive, library.books
    )


def loan_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three loan duration percentiles per membership type and category."""
    library = Library.open(spark, folder)
    return history.loan_length_quantiles(library.loans, library.members, library.books)


def _run_report_with_dimensions(
    library: Library, report: Callable[..., DataFrame]
) -> DataFrame:
    return clustered.per_owner(
        library,
        "loans_by_member",
        lambda members_df, loans_df: report(loans_df, members_df, library.books),
    )
