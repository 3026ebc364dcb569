"""Routine table updates. Each returns the new table state without a shuffle and is safe to rerun."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import calculate_fine_until, is_past_due, is_returned_late
from carrel.policy import (
    ERA_BOUNDS,
    ERAS,
    FINE_PER_DAY,
    OVERDUE,
    PENDING,
    RETENTION_YEARS,
    RETURNED,
)


def recomputed_fine(rate: int = FINE_PER_DAY) -> Column:
    """Return the calculated fine for late returns, and the stored fine for all other loans."""
    calculated_fine = calculate_fine_until(F.col("return_date"), rate)
    return F.when(is_returned_late(), calculated_fine).otherwise(F.col("fine_amount"))


def has_incorrect_fine(rate: int = FINE_PER_DAY) -> Column:
    """Check whether a loan's stored fine differs from its recomputed fine."""
    return ~F.col("fine_amount").eqNullSafe(recomputed_fine(rate))


def recompute_fines(loans: DataFrame, rate: int = FINE_PER_DAY) -> DataFrame:
    """Overwrite the fine of every late return. Fines on outstanding loans are unchanged."""
    return loans.withColumn("fine_amount", recomputed_fine(rate))


def is_pending_past_due(as_of: date) -> Column:
    """Check whether a loan is pending, not yet returned, and was due before `as_of`."""
    return (F.col("status") == PENDING) & is_past_due(as_of)


def mark_overdue_loans(loans: DataFrame, as_of: date) -> DataFrame:
    """Set the status of pending, past-due loans to overdue."""
    return loans.withColumn(
        "status", F.when(is_pending_past_due(as_of), OVERDUE).otherwise(F.col("status"))
    )


def publication_era(bounds: tuple[int, int] = ERA_BOUNDS) -> Column:
    """Return a book's publication era. `bounds` is the inclusive year range of the middle era."""
    year = F.year("publication_year")
    early, middle, late = ERAS
    return (
        F.when(year < bounds[0], early).when(year <= bounds[1], middle).otherwise(late)
    )


def recategorize_books(
    books: DataFrame, bounds: tuple[int, int] = ERA_BOUNDS
) -> DataFrame:
    """Overwrite every category with the book's publication era."""
    return books.withColumn("category", publication_era(bounds))


def is_expired(as_of: date, years: int) -> Column:
    """Check whether a loan is past retention. Never null, so a null status or date is retained."""
    cutoff = F.add_months(F.lit(as_of), -12 * years)
    returned_before_cutoff = F.col("return_date").isNotNull() & (
        F.col("return_date") < cutoff
    )
    return F.col("status").eqNullSafe(RETURNED) & returned_before_cutoff


def expired_loans(
    loans: DataFrame, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Select loans to archive: returned status and a return date over `years` before `as_of`."""
    return loans.filter(is_expired(as_of, years))


def archive_loans(
    loans: DataFrame, archive: DataFrame, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Append expired loans to the archive. Ids can be reused, so rows are not deduplicated."""
    return archive.unionByName(expired_loans(loans, as_of, years))


def purge_archived_loans(
    loans: DataFrame, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Return the loans to retain: the exact complement of `expired_loans`."""
    return loans.filter(~is_expired(as_of, years))
