"""The standard set of reports, published together."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import books, fines, loans, members, peers, recommendations
from carrel.operators.core.joins import union_all
from carrel.operators.enquiries import filter_by_kind
from carrel.policy import MAX_LISTED_CANDIDATES, RUN_DATE
from carrel.sources import clustered
from carrel.sources.library import Library
from carrel.sources.tables import Replace


def run_reports(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Publish the sixteen standard reports from a single snapshot of the tables.

    Each report is written to its own table in `output`. Returns each published table's row count.
    """
    library = Library.open(spark, folder)
    reports = {
        name: Replace(df)
        for name, df in _build_standard_reports(library, as_of).items()
    }
    # Seven reports depend on one of these two aggregates. Spark reuses the cache in their plans.
    loan_counts = [
        books.count_loans_per_book(clustered.whole(library, "loans_by_book")),
        members.count_loans_per_member(clustered.whole(library, "loans_by_member")),
    ]
    try:
        for counts_df in loan_counts:
            counts_df.persist()
        published = library.publish("run_reports", output, **reports)
    finally:
        for counts_df in loan_counts:
            counts_df.unpersist()
    return union_all(
        published.table(name).selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in reports
    ).select("report", F.lit(as_of).alias("as_of"), "row_count")


def _build_standard_reports(library: Library, as_of: date) -> dict[str, DataFrame]:
    books_df = library.books
    members_df = library.members
    loans_df = library.loans
    loans_by_book, loans_by_member = (
        clustered.whole(library, f"loans_by_{key}") for key in ("book", "member")
    )
    run_per_member = partial(clustered.per_owner, library, "loans_by_member")
    peer_enquiries = filter_by_kind(library.table("enquiries"), "peers")
    return {
        "previous_loan_date": loans.previous_loan_date(loans_df),
        "overdue_members": run_per_member(partial(loans.overdue_members, as_of=as_of)),
        "overdue_loan_details": run_per_member(
            lambda member_rows, loan_rows: loans.overdue_loan_details(
                loan_rows, member_rows, books_df
            )
        ),
        "same_category_pairs": peers.same_category_pairs(
            loans_df, members_df, books_df, peer_enquiries
        ),
        "member_book_candidates": recommendations.member_book_candidates(
            members_df, books_df, MAX_LISTED_CANDIDATES
        ),
        "late_returners": members.late_returners(members_df, loans_by_member),
        "member_rank_in_type": members.member_rank_in_type(members_df, loans_by_member),
        "members_above_type_average": members.members_above_type_average(
            members_df, loans_by_member
        ),
        "nth_most_active_members": members.nth_most_active_members(
            members_df, loans_by_member
        ),
        "available_in_top_category": books.available_in_top_category(
            books_df, loans_by_book
        ),
        "book_loan_counts": books.book_loan_counts(books_df, loans_by_book),
        "books_above_average": books.books_above_average(books_df, loans_by_book),
        "books_on_loan": books.books_on_loan(books_df),
        "category_share": books.category_share(books_df, loans_by_book),
        "top_borrowed_books": books.top_borrowed_books(books_df, loans_by_book),
        "monthly_fine_running_total": fines.monthly_fine_running_total(loans_df),
    }
