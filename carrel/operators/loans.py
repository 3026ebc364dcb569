"""Reports with one row per loan.

Loans are filtered first and then joined directly to members and books. This plan shape lets
adaptive query execution broadcast a small table or split a skewed partition.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import is_active
from carrel.operators.core.joins import lookup_join
from carrel.operators.core.ordered import OrderedGroups
from carrel.operators.members import MEMBER_NAME_COLUMNS
from carrel.policy import OVERDUE
from carrel.sources.schemas import LOAN_IMAGE_SCHEMA

OLDEST_FIRST = ("issue_date", "transaction_id")

# Columns for each ledger kind: owner id, owner name, owner group and related entity id.
LEDGER_COLUMNS = {
    "member": ("member_id", "last_name", "membership_type", "book_id"),
    "book": ("book_id", "title", "category", "member_id"),
}


def overdue_members(members: DataFrame, loans: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan with overdue status that was due before `as_of`, with its member."""
    overdue = loans.filter(
        (F.col("status") == OVERDUE) & (F.col("due_date") < F.lit(as_of))
    )
    return overdue.join(members, "member_id").select(
        *MEMBER_NAME_COLUMNS, "book_id", "due_date"
    )


def _join_loan_details(
    loans: DataFrame, members: DataFrame, books: DataFrame
) -> DataFrame:
    book_cols = ("book_id", "title", "category")
    loan_cols = ("issue_date", "due_date", "return_date", "status")
    joined = loans.join(members, "member_id").join(books, "book_id")
    return joined.select("transaction_id", *MEMBER_NAME_COLUMNS, *book_cols, *loan_cols)


def overdue_loan_details(
    loans: DataFrame, members: DataFrame, books: DataFrame
) -> DataFrame:
    """Return loans with overdue status, regardless of dates, joined to their member and book."""
    return _join_loan_details(loans.filter(F.col("status") == OVERDUE), members, books)


def active_loans(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Return loans with pending or overdue status, joined to their member and book."""
    return _join_loan_details(loans.filter(is_active()), members, books)


def member_history(
    loans: DataFrame, books: DataFrame, enquiries: DataFrame
) -> DataFrame:
    """Return loans and titles for each `member_id` in `enquiries`, by member and oldest first."""
    member_ids = enquiries.select("member_id").dropna().distinct()
    return (
        lookup_join(loans, member_ids, ["member_id"], "left_semi")
        .join(books.select("book_id", "title"), "book_id", "left")
        .select(*loans.columns, "title")
        .orderBy("member_id", *OLDEST_FIRST)
    )


def loan_ledger(
    kind: str, owners: DataFrame, loans: DataFrame, how: str = "left"
) -> DataFrame:
    """List loans per member or book, based on `kind`. `how="inner"` omits those without loans."""
    owner_id, name_col, group_col, other_id = LEDGER_COLUMNS[kind]
    return owners.join(loans, owner_id, how).select(
        F.lit(kind).alias("ledger"),
        F.col(owner_id).alias("owner_id"),
        F.col(name_col).alias("owner_name"),
        F.col(group_col).alias("owner_group"),
        "transaction_id",
        F.col(other_id).alias("other_id"),
        *LOAN_IMAGE_SCHEMA,
    )


def previous_loan_date(loans: DataFrame) -> DataFrame:
    """Return each loan with its member's previous issue date, sorted by member and date.

    Null issue dates sort first, and loans with a null `member_id` form a single group.
    """
    loan_dates = loans.select("member_id", "transaction_id", "issue_date")
    by_member = OrderedGroups.of(loan_dates, ["member_id"], OLDEST_FIRST).in_ranges()
    previous_date = F.col("previous.issue_date").alias("previous_transaction_date")
    with_previous = by_member.previous("previous", "issue_date").sorted_rows
    return with_previous.select(*loan_dates.columns, previous_date)


def distinct_member_book_pairs(loans: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null `member_id` and `book_id`."""
    return loans.select("member_id", "book_id").dropna().distinct()
