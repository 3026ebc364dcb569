"""Stock and popularity reports for the catalogue.

Loans are aggregated per book before any join to avoid skew: even the most borrowed book adds only
one row per task to the shuffle.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.periods import month_label, month_start
from carrel.operators.core.joins import lookup_join, top_per_group


def books_on_loan(books: DataFrame) -> DataFrame:
    """Return books with fewer available copies than total copies."""
    on_loan = books.filter(F.col("available_copies") < F.col("total_copies"))
    return on_loan.select("book_id", "title", "total_copies", "available_copies")


def available_books(books: DataFrame) -> DataFrame:
    """Return books with at least one available copy."""
    in_stock = books.filter(F.col("available_copies") > 0)
    return in_stock.select("book_id", "title", "category", "available_copies")


def count_loans_per_book(loans: DataFrame) -> DataFrame:
    """Return `borrow_count` for each `book_id` in `loans`, including null and unknown ids."""
    return loans.groupBy("book_id").agg(F.count("*").alias("borrow_count"))


def with_borrow_count(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Add each book's loan count as `borrow_count`, defaulting to 0."""
    with_counts = books.join(count_loans_per_book(loans), "book_id", "left")
    return with_counts.withColumn("borrow_count", F.coalesce("borrow_count", F.lit(0)))


def book_loan_counts(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return every book with its loan count, highest first."""
    return (
        with_borrow_count(books, loans)
        .select("book_id", "title", F.col("borrow_count").alias("transaction_count"))
        .orderBy(F.desc("transaction_count"), "book_id")
    )


def _most_borrowed(books: DataFrame, loans: DataFrame, k: int) -> DataFrame:
    borrowed = books.join(count_loans_per_book(loans), "book_id")
    return borrowed.orderBy(F.desc("borrow_count"), "book_id").limit(k)


def top_borrowed_books(books: DataFrame, loans: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most borrowed books, excluding unborrowed ones. Ties go to the lower id."""
    return _most_borrowed(books, loans, k).select("book_id", "title", "borrow_count")


def least_borrowed_books(books: DataFrame, loans: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` least borrowed books, unborrowed ones first. Ties go to the lower id."""
    with_counts = with_borrow_count(books.select("book_id", "title"), loans)
    return with_counts.orderBy("borrow_count", "book_id").limit(k)


def books_above_average(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return books whose loan count exceeds the mean over the book ids in `loans`."""
    counts = count_loans_per_book(loans)
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    floored_mean = counts.agg(F.expr("sum(borrow_count) div greatest(count(*), 1)"))
    above_average = counts.filter(F.col("borrow_count") > floored_mean.scalar())
    # A plain join would push a null filter into one use of the counts and so compute them twice.
    return lookup_join(books, above_average, ["book_id"], "left_semi").select(
        "book_id", "title"
    )


def _available_in_category(books: DataFrame, target_category: DataFrame) -> DataFrame:
    in_category = F.col("category") == target_category.select("category").scalar()
    return (
        available_books(books)
        .filter(in_category)
        .select("book_id", "title", "category")
    )


def available_in_top_category(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return available books in the most borrowed category, or no rows if that category is null."""
    top_category = (
        books.join(count_loans_per_book(loans), "book_id")
        .groupBy("category")
        .agg(F.sum("borrow_count").alias("borrow_count"))
        .orderBy(F.desc("borrow_count"), "category")
        .limit(1)
    )
    return _available_in_category(books, top_category)


def available_in_top_book_category(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return available books in the category of the single most borrowed book."""
    return _available_in_category(books, _most_borrowed(books, loans, 1))


def category_share(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each category's loan count and percentage of all loans, highest first.

    Loans without a known book count only in the denominator. With no loans, the percentage is null.
    """
    totals = (
        with_borrow_count(books, loans)
        .groupBy("category")
        .agg(F.sum("borrow_count").alias("part"))
        .withColumn("whole", loans.agg(F.count("*")).scalar())
    )
    # Integer division rounds the percentage half up to two decimals without an inexact quotient.
    basis_points = F.expr("(20000 * part + whole) div nullif(2 * whole, 0)")
    return totals.select(
        "category",
        F.col("part").alias("category_transaction_count"),
        (basis_points * F.lit(Decimal("0.01")))
        .cast("decimal(5,2)")
        .alias("percentage_contribution"),
    ).orderBy(F.desc("category_transaction_count"), "category")


def top_books_per_category(books: DataFrame, loans: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most borrowed books per category and month. Ties go to the lower id."""
    monthly_counts = (
        loans.filter(F.col("issue_date").isNotNull())
        .groupBy("book_id", month_start("issue_date").alias("month"))
        .agg(F.count("*").alias("borrow_count"))
        .join(books.select("book_id", "category", "title"), "book_id")
    )
    top_books = top_per_group(
        monthly_counts, ["month", "category"], [F.desc("borrow_count"), "book_id"], k
    )
    month = month_label("month").alias("month")
    return top_books.select(
        month, "category", "position", "book_id", "title", "borrow_count"
    )
