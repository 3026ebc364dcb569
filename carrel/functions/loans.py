"""Loan business rules, as column expressions over the loan table."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrel.policy import FINE_PER_DAY, OVERDUE, PENDING, RETURNED

FINE_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def is_active() -> Column:
    """Return whether the loan status is pending or overdue."""
    return F.col("status").isin(PENDING, OVERDUE)


def is_returned_late() -> Column:
    """Return whether the book was returned after its due date; null if either date is null."""
    return F.col("return_date") > F.col("due_date")


def is_past_due(as_of: date) -> Column:
    """Return whether the book is unreturned and was due before `as_of`, regardless of status."""
    return F.col("return_date").isNull() & (F.col("due_date") < F.lit(as_of))


def days_late(end_date: Column) -> Column:
    """Return the days from the due date to `end_date`; 0 if not late or the due date is null."""
    return F.greatest(F.datediff(end_date, "due_date"), F.lit(0))


def calculate_fine_until(end_date: Column, rate: int = FINE_PER_DAY) -> Column:
    """Calculate the fine accrued up to `end_date`."""
    return (days_late(end_date).cast("bigint") * rate).cast(FINE_TYPE)


def calculate_fine_due(as_of: date, rate: int = FINE_PER_DAY) -> Column:
    """Calculate the fine up to the return date, or up to `as_of` if unreturned. Never null."""
    return calculate_fine_until(F.coalesce("return_date", F.lit(as_of)), rate)


def is_restock(old_status_col: str, new_status_col: str) -> Column:
    """Return whether the status transition returns a copy to stock.

    A transition from a null status cannot be confirmed as a return, so the result is null.
    """
    return (F.col(old_status_col) != RETURNED) & (F.col(new_status_col) == RETURNED)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
