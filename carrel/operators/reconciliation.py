"""Reconciliation checks that report inconsistent stored values without correcting them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import calculate_fine_due, is_active, sum_or_zero
from carrel.operators.books import with_borrow_count
from carrel.operators.core.joins import lookup_join
from carrel.policy import FINE_PER_DAY
from carrel.sources.scratch import materialize


def reconcile_stock(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return books where `available_copies` is not `total_copies` minus active loans, or either is null."""
    expected_copies = F.col("total_copies") - F.col("borrow_count")
    comparison = with_borrow_count(books, loans.filter(is_active())).select(
        "book_id",
        "available_copies",
        F.col("borrow_count").alias("active_loans"),
        expected_copies.alias("expected_copies"),
        (F.col("available_copies") - expected_copies).alias("gap"),
    )
    return comparison.filter(~F.col("gap").eqNullSafe(0))


def reconcile_fines(
    loans: DataFrame, members: DataFrame, as_of: date, rate: int = FINE_PER_DAY
) -> DataFrame:
    """Total stored and expected fines by membership type, return status and comparison result."""
    stored_fine = F.col("fine_amount")
    expected_fine = F.col("by_rule")
    match_status = (
        F.when(stored_fine.isNull(), "missing")
        .when(stored_fine < expected_fine, "under")
        .when(stored_fine > expected_fine, "over")
        .otherwise("equal")
    )
    member_totals = (
        loans.withColumn("by_rule", calculate_fine_due(as_of, rate))
        .withColumns(
            {"returned": F.col("return_date").isNotNull(), "verdict": match_status}
        )
        .groupBy("member_id", "returned", "verdict")
        .agg(
            F.count("*").alias("loans"),
            F.sum(stored_fine).alias("stored"),
            F.sum(expected_fine).alias("due"),
        )
    )
    return (
        member_totals.join(members, "member_id", "left")
        .groupBy("membership_type", "returned", "verdict")
        .agg(
            F.sum("loans").alias("loan_count"),
            sum_or_zero("stored").alias("stored_total"),
            sum_or_zero("due").alias("rule_total"),
        )
    )


def audit_archive_ids(loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Find loan ids that were reused for another loan, archived but not purged, or archived twice."""
    is_live = F.col("live")
    archived_loans = archive.withColumn("live", F.lit(False))
    all_loans = loans.withColumn("live", F.lit(True)).unionByName(archived_loans)
    # Duplicate ids are rare, so find them from the id column alone before comparing full rows.
    duplicate_ids = materialize(
        all_loans.groupBy("transaction_id").count().filter(F.col("count") > 1)
    )
    versions = (
        lookup_join(all_loans, duplicate_ids, ["transaction_id"], "left_semi")
        .groupBy(*loans.columns)
        .agg(
            F.count_if(is_live).alias("live_rows"),
            F.count_if(~is_live).alias("archive_rows"),
        )
    )
    counts_by_id = versions.groupBy("transaction_id").agg(
        F.sum("live_rows").alias("live_rows"),
        F.sum("archive_rows").alias("archive_rows"),
        F.count("*").alias("versions"),
    )
    finding = (
        F.when(F.col("versions") > 1, "reused_id")
        .when(F.col("live_rows") > 0, "not_purged")
        .otherwise("archived_twice")
    )
    return counts_by_id.withColumn("finding", finding)
