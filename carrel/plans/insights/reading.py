"""Book recommendations and graph analytics on borrowing data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.operators import recommendations
from carrel.operators.enquiries import filter_by_kind
from carrel.operators.networks import (
    coborrowing,
    communities,
    flow_rank,
    referrals,
    similarity,
)
from carrel.policy import MAX_LISTED_CANDIDATES, TERM_START
from carrel.sources.library import Library


def member_book_candidates(
    spark: SparkSession, folder: str, n: int | None = MAX_LISTED_CANDIDATES
) -> DataFrame:
    """Return the first n rows of the member-book cross join, or all rows if n is None."""
    library = Library.open(spark, folder)
    return recommendations.member_book_candidates(library.members, library.books, n)


def recommend_unread_books(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Recommend k popular, available, unread books from each member's favourite category."""
    library = Library.open(spark, folder)
    return recommendations.recommend_unread_books(
        library.members, library.books, library.loans, k
    )


def recommend_books_learned(
    spark: SparkSession,
    folder: str,
    before: date = TERM_START,
    k: int = 10,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Recommend k unread books per member using collaborative filtering."""
    loans = Library.open(spark, folder).loans
    return recommendations.recommend_books_learned(loans, before, k, tolerance)


def also_borrowed_books(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top k co-borrowed books for each book, ranked by shared borrower count."""
    return coborrowing.also_borrowed_books(Library.open(spark, folder).loans, k)


def similar_members(
    spark: SparkSession, folder: str, threshold: float = 0.6, min_books: int = 5
) -> DataFrame:
    """Find member pairs whose sets of borrowed books meet the similarity threshold."""
    return similarity.find_similar_members(
        Library.open(spark, folder).loans, threshold, min_books
    )


def referral_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find each member's nearest reading-group leader by hop count in the co-borrowing graph."""
    library = Library.open(spark, folder)
    leaders = filter_by_kind(library.table("enquiries"), "peers")
    return referrals.compute_referral_distance(library.members, library.loans, leaders)


def book_flow_rank(
    spark: SparkSession, folder: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank books by PageRank over the transitions between each member's consecutive loans."""
    library = Library.open(spark, folder)
    return flow_rank.compute_book_pagerank(
        library.books, library.loans, iterations, damping
    )


def reading_communities(
    spark: SparkSession, folder: str, tolerance: float = 1e-4
) -> DataFrame:
    """Detect borrower communities based on the books they have in common."""
    library = Library.open(spark, folder)
    return communities.detect_reading_communities(
        library.loans, library.members, tolerance
    )
