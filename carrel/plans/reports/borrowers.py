"""Member reports."""

from pyspark.sql import DataFrame, SparkSession

from carrel.operators import members, peers
from carrel.operators.enquiries import filter_by_kind
from carrel.sources import clustered
from carrel.sources.library import Library


def late_returners(spark: SparkSession, folder: str) -> DataFrame:
    """List members with at least one late return."""
    return members.late_returners(*_read_members_and_loans(spark, folder))


def never_on_time_members(spark: SparkSession, folder: str) -> DataFrame:
    """List members whose returns were all late."""
    return members.never_on_time_members(*_read_members_and_loans(spark, folder))


def member_fine_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the stored fines for each borrower."""
    library = Library.open(spark, folder)
    return clustered.per_owner(library, "loans_by_member", members.member_fine_totals)


def members_with_fines(spark: SparkSession, folder: str) -> DataFrame:
    """List members whose stored fines total more than zero."""
    library = Library.open(spark, folder)
    return clustered.per_owner(library, "loans_by_member", members.members_with_fines)


def members_above_type_average(spark: SparkSession, folder: str) -> DataFrame:
    """Find members whose fines exceed the average for borrowers of their membership type."""
    return members.members_above_type_average(*_read_members_and_loans(spark, folder))


def member_rank_in_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rank members by loan count within each membership type."""
    return members.member_rank_in_type(*_read_members_and_loans(spark, folder))


def member_activity_tiles(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Split members into n activity quantiles per membership type, most active first."""
    return members.member_activity_tiles(*_read_members_and_loans(spark, folder), n)


def most_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find the members with the most loans, including ties."""
    return members.most_active_members(*_read_members_and_loans(spark, folder))


def nth_most_active_members(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Find the members ranked nth by loan count, including ties."""
    return members.nth_most_active_members(*_read_members_and_loans(spark, folder), n)


def same_category_pairs(
    spark: SparkSession, folder: str, everyone: bool = False
) -> DataFrame:
    """Pair members with others who borrowed from the same category.

    Only finds peers for members with a "peers" enquiry unless `everyone` is set.
    """
    library = Library.open(spark, folder)
    peer_enquiries = (
        None if everyone else filter_by_kind(library.table("enquiries"), "peers")
    )
    return peers.same_category_pairs(
        library.loans, library.members, library.books, peer_enquiries
    )


def same_category_peer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count peers per member and category, and identify the most active."""
    library = Library.open(spark, folder)
    return peers.same_category_peer_counts(
        library.loans, library.members, library.books
    )


def peer_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each member's distinct peer count across all their categories."""
    library = Library.open(spark, folder)
    return peers.estimate_peer_reach(library.loans, library.members, library.books)


def _read_members_and_loans(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    library = Library.open(spark, folder)
    return library.members, clustered.whole(library, "loans_by_member")
