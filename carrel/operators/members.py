"""Member reports on late returns, fines and activity. Loans are aggregated per member before joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.loans import TOTAL_TYPE, is_returned_late
from carrel.operators.core.joins import lookup_join, with_join_hint
from carrel.operators.core.ordered import OrderedGroups
from carrel.sources.scratch import materialize

MEMBER_NAME_COLUMNS = ("member_id", "first_name", "last_name")


def late_returners(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return members with at least one late return."""
    late_member_ids = loans.filter(is_returned_late()).select("member_id").distinct()
    return members.join(late_member_ids, "member_id", "left_semi").select(
        *MEMBER_NAME_COLUMNS
    )


def never_on_time_members(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return members who have returned books and were always late, ignoring undated loans."""
    late_flags = loans.groupBy("member_id").agg(
        F.bool_and(is_returned_late()).alias("always_late")
    )
    return members.join(
        late_flags.filter("always_late"), "member_id", "left_semi"
    ).select(*MEMBER_NAME_COLUMNS)


def member_fine_totals(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Sum the stored fines for each member with a loan. The total is null if all fines are null."""
    total_fine = F.sum("fine_amount").cast(TOTAL_TYPE).alias("total_fine")
    totals = loans.groupBy("member_id").agg(total_fine)
    return members.select(*MEMBER_NAME_COLUMNS, "membership_type").join(
        totals, "member_id"
    )


def members_with_fines(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return members whose stored fines total more than zero."""
    return member_fine_totals(members, loans).filter(F.col("total_fine") > 0)


def members_above_type_average(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return members whose fine total exceeds the mean for borrowers of their membership type."""
    totals = member_fine_totals(members, loans).dropna(
        subset=["membership_type", "total_fine"]
    )
    totals = materialize(totals)
    type_stats = totals.groupBy("membership_type").agg(
        F.sum("total_fine").alias("type_fine"), F.count("*").alias("type_size")
    )
    # Cross-multiply to keep the comparison exact when the mean is a repeating decimal.
    above_mean = F.col("total_fine") * F.col("type_size") > F.col("type_fine")
    totals_with_stats = lookup_join(
        totals, with_join_hint(type_stats), ["membership_type"]
    )
    return totals_with_stats.filter(above_mean).select(
        *MEMBER_NAME_COLUMNS, "total_fine"
    )


def count_loans_per_member(loans: DataFrame) -> DataFrame:
    """Return `borrow_count` for each `member_id` in `loans`, including null and unknown ids."""
    return loans.groupBy("member_id").agg(F.count("*").alias("borrow_count"))


def _with_borrow_count(members: DataFrame, loans: DataFrame) -> DataFrame:
    member_counts = members.join(count_loans_per_member(loans), "member_id", "left")
    return member_counts.withColumn(
        "borrow_count", F.coalesce("borrow_count", F.lit(0))
    )


def member_rank_in_type(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Rank all members by loan count within their membership type. Ties share a rank and leave gaps.

    Membership is skewed toward one type, so the window runs over each type's distinct loan counts
    instead of its members. There are at most about sqrt(2 * number of loans) distinct counts.
    """
    keys = ["membership_type", "borrow_count"]
    member_counts = materialize(
        _with_borrow_count(
            members.select(*MEMBER_NAME_COLUMNS, "membership_type"), loans
        )
    )
    rank_window = Window.partitionBy("membership_type").orderBy(F.desc("borrow_count"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        member_counts.groupBy(*keys)
        .count()
        .select(*keys, rank.alias("rank_within_type"))
    )
    return lookup_join(member_counts, with_join_hint(ranks), keys)


def member_activity_tiles(
    members: DataFrame, loans: DataFrame, n: int = 4
) -> DataFrame:
    """Split each membership type into `n` even tiles by descending loan count, larger tiles first."""
    if n < 1:
        raise ValueError("there must be at least one band")
    member_counts = materialize(
        _with_borrow_count(members.select("member_id", "membership_type"), loans)
    )
    tile_sizes = member_counts.groupBy("membership_type").agg(
        F.expr(f"count(*) div {n:d}").alias("band_size"),
        (F.count("*") % n).alias("larger_bands"),
    )
    ordered_groups = OrderedGroups.of(
        member_counts.withColumn("busiest_first", -F.col("borrow_count")),
        ["membership_type"],
        ["busiest_first", "member_id"],
    )
    tile_index = F.expr("""
        CASE WHEN ahead < larger_bands * (band_size + 1) THEN ahead div (band_size + 1)
             ELSE (ahead - larger_bands) div band_size END
        """)
    indexed_members = lookup_join(
        ordered_groups.count_before("ahead").rows,
        with_join_hint(tile_sizes),
        ["membership_type"],
    )
    return indexed_members.select(
        "member_id",
        "membership_type",
        "borrow_count",
        (tile_index + 1).cast("int").alias("tile"),
    )


def nth_most_active_members(
    members: DataFrame, loans: DataFrame, n: int = 2
) -> DataFrame:
    """Return all members with the `n`th highest distinct loan count.

    Null and unknown member ids count toward the ranking but are excluded from the result.
    """
    if n < 1:
        raise ValueError("places are counted from 1")
    counts = count_loans_per_member(loans).withColumnRenamed(
        "borrow_count", "txn_count"
    )
    top_counts = (
        counts.select("txn_count").distinct().orderBy(F.desc("txn_count")).limit(n)
    )
    threshold = top_counts.agg(F.when(F.count("*") == n, F.min("txn_count")))
    at_threshold = counts.filter(F.col("txn_count") == threshold.scalar())
    return lookup_join(
        members.select(*MEMBER_NAME_COLUMNS), at_threshold, ["member_id"]
    )


def most_active_members(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return all members with the highest loan count."""
    return nth_most_active_members(members, loans, 1)
