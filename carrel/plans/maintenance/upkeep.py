"""Maintenance jobs that publish a new version of the stored tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import steps
from carrel.functions.loans import FINE_TYPE, TOTAL_TYPE
from carrel.operators import maintenance, registration
from carrel.operators.core.joins import union_all
from carrel.policy import FINE_PER_DAY, RETENTION_YEARS, RUN_DATE
from carrel.sources.library import Library
from carrel.sources.schemas import STORED_SCHEMAS
from carrel.sources.tables import Replace


def recompute_fines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rate: int = FINE_PER_DAY,
) -> DataFrame:
    """Recompute fines for late returns at the daily rate and return the published loans."""
    library = Library.open(spark, folder)
    return library.publish(
        "recompute_fines", output, **steps.recompute_fines(library, rate)
    ).loans


def mark_overdue_loans(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Mark past-due pending loans as overdue and return the published loans."""
    library = Library.open(spark, folder)
    changes = steps.mark_overdue_loans(library, as_of)
    return library.publish("mark_overdue_loans", output, **changes).loans


def recategorize_books(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Set each book's category to its publication era and return the published books table."""
    library = Library.open(spark, folder)
    recategorized = Replace(
        maintenance.recategorize_books(library.books), in_place=True
    )
    return library.publish("recategorize_books", output, books=recategorized).books


def register_members(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Register applicants whose id, email and phone are not already in use.

    Publishes the new members and `application_decisions`, and returns the decisions.
    """
    library = Library.open(spark, folder)
    changes = steps.register_members(library, as_of)
    return library.publish("register_members", output, **changes).table(
        "application_decisions"
    )


def archive_loans(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = RUN_DATE,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Move loans returned before the retention cutoff to the archive.

    Returns the union of both published tables, with the source table name in `location`.
    """
    library = Library.open(spark, folder)
    changes = steps.archive_loans(library, as_of, years)
    published = library.publish("archive_loans", output, **changes)
    return union_all(
        published.table(name).select(F.lit(name).alias("location"), "*")
        for name in ("loans", "loan_archive")
    )


def purge_archived_loans(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Preview the loans that would remain after archiving. Only `archive_loans` deletes rows."""
    return maintenance.purge_archived_loans(
        Library.open(spark, folder).loans, as_of, years
    )


def run_maintenance(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Recompute fines, register members, archive old loans and recategorize books in one commit.

    All four tables are fully rewritten, so they share no files with the input. Returns a summary
    row per table.
    """
    before = Library.open(spark, folder)
    updated_loans = maintenance.recompute_fines(before.loans)
    applications = before.table("member_applications")
    new_members = registration.register_members(
        applications, before.members, as_of
    ).new_members
    archive = maintenance.archive_loans(updated_loans, before.loan_archive, as_of)
    after = before.publish(
        "run_maintenance",
        output,
        loans=Replace(
            maintenance.purge_archived_loans(updated_loans, as_of), in_place=True
        ),
        loan_archive=Replace(archive, in_place=True, by="return_date"),
        members=Replace(before.members.unionByName(new_members)),
        books=Replace(maintenance.recategorize_books(before.books), in_place=True),
    )
    update_conditions = {
        "loans": maintenance.has_incorrect_fine(),
        "books": ~F.col("category").eqNullSafe(maintenance.publication_era()),
    }
    return union_all(
        _summarize_changes(
            name,
            before.table(name),
            after.table(name),
            update_conditions.get(name, F.lit(False)),
        )
        for name in STORED_SCHEMAS
    )


def _summarize_changes(
    table_name: str, before: DataFrame, after: DataFrame, is_updated: Column
) -> DataFrame:
    fine = (
        F.col("fine_amount")
        if "fine_amount" in after.columns
        else F.lit(None).cast(FINE_TYPE)
    )
    old_df = before.select(F.lit(True).alias("old"), is_updated.alias("updated"))
    new_df = after.select(F.lit(True).alias("new"), fine.alias("fine"))
    return old_df.unionByName(new_df, allowMissingColumns=True).agg(
        F.lit(table_name).alias("table_name"),
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        F.count_if("updated").alias("rows_updated"),
        F.sum("fine").cast(TOTAL_TYPE).alias("fine_total"),
    )
