"""Book catalogue reports."""

from pyspark.sql import DataFrame, SparkSession

from carrel.operators import books, search
from carrel.operators.enquiries import filter_by_kind
from carrel.sources import clustered
from carrel.sources.library import Library


def search_books(
    spark: SparkSession,
    folder: str,
    author: str = "various hands",
    title_fragment: str = "atlas",
) -> DataFrame:
    """Find books by `author` whose title contains `title_fragment`, ignoring case."""
    author_books = clustered.lookup_by_key(
        Library.open(spark, folder), "books_by_author", author
    )
    return search.search_books(author_books, author, title_fragment)


def answer_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of all catalogue search enquiries."""
    library = Library.open(spark, folder)
    return search.answer_searches(
        filter_by_kind(library.table("enquiries"), "search"), library.books
    )


def books_on_loan(spark: SparkSession, folder: str) -> DataFrame:
    """List books with at least one copy on loan."""
    return books.books_on_loan(Library.open(spark, folder).books)


def available_books(spark: SparkSession, folder: str) -> DataFrame:
    """List books with at least one available copy."""
    return books.available_books(Library.open(spark, folder).books)


def book_loan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return loan counts per book in descending order, including books with no loans."""
    return books.book_loan_counts(*_read_books_and_loans(spark, folder))


def top_borrowed_books(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find the k books with the most loans."""
    return books.top_borrowed_books(*_read_books_and_loans(spark, folder), k)


def least_borrowed_books(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find the k books with the fewest loans, as candidates for removal."""
    return books.least_borrowed_books(*_read_books_and_loans(spark, folder), k)


def books_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Find books whose loan count exceeds the average among books borrowed at least once."""
    return books.books_above_average(*_read_books_and_loans(spark, folder))


def available_in_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """List available books in the most borrowed category."""
    return books.available_in_top_category(*_read_books_and_loans(spark, folder))


def available_like_top_book(spark: SparkSession, folder: str) -> DataFrame:
    """List available books in the same category as the most borrowed book."""
    return books.available_in_top_book_category(*_read_books_and_loans(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's percentage of all loans."""
    return books.category_share(*_read_books_and_loans(spark, folder))


def top_books_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Rank the k most borrowed books per category and month."""
    return books.top_books_per_category(*_read_books_and_loans(spark, folder), k)


def _read_books_and_loans(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    library = Library.open(spark, folder)
    return library.books, clustered.whole(library, "loans_by_book")
