"""Fine calculation and reports on stored fines."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.loans import (
    FINE_TYPE,
    TOTAL_TYPE,
    calculate_fine_due,
    is_past_due,
    sum_or_zero,
)
from carrel.functions.periods import month_label, month_start
from carrel.policy import FINE_PER_DAY


def calculate_fines(
    loans: DataFrame,
    as_of: date,
    rate: int = FINE_PER_DAY,
    loan_ids: DataFrame | None = None,
) -> DataFrame:
    """Calculate `fine` from loan dates alone, for every loan or for each row of `loan_ids`.

    Rows of `loan_ids` with a null or unmatched `transaction_id` get a fine of 0.00.
    """
    fines = loans.select(
        "transaction_id", calculate_fine_due(as_of, rate).alias("fine")
    )
    if loan_ids is None:
        return fines
    fine = F.coalesce("fine", F.lit(0)).cast(FINE_TYPE).alias("fine")
    return loan_ids.join(fines, "transaction_id", "left").select(
        *loan_ids.columns, fine
    )


def register_fine_function(
    loans: DataFrame,
    as_of: date,
    rate: int = FINE_PER_DAY,
    name: str = "calculate_fine",
) -> None:
    """Register `name(transaction_id)` as a temporary SQL function for the session.

    Spark inlines SQL functions, so calling it on a column results in a single join to the loans.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    calculate_fines(loans, as_of, rate).createOrReplaceTempView(f"{name}_by_loan")
    loans.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(loan_id BIGINT) RETURNS {FINE_TYPE}
        RETURN coalesce((SELECT max(fine) FROM {name}_by_loan WHERE transaction_id = loan_id), 0)
        """)


def monthly_fines(loans: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Sum positive stored fines, multiplied by `weight`, by return month (which may be null)."""
    return (
        loans.filter(F.col("fine_amount") > 0)
        .groupBy(month_start("return_date").alias("month"))
        .agg(
            F.sum(F.col("fine_amount") * weight).cast(TOTAL_TYPE).alias("monthly_fine")
        )
        .withColumn("month", month_label("month"))
    )


def with_running_total(monthly_totals: DataFrame) -> DataFrame:
    """Add a running total of `monthly_fine`, null month first. The window has one row per month."""
    running_total = F.sum("monthly_fine").over(Window.orderBy("month"))
    return monthly_totals.withColumn(
        "running_total", running_total.cast(TOTAL_TYPE)
    ).orderBy("month")


def monthly_fine_running_total(loans: DataFrame) -> DataFrame:
    """Sum fines by return month and add a running total. Fines on open loans come first."""
    return with_running_total(monthly_fines(loans))


def overdue_notices(
    loans: DataFrame,
    members: DataFrame,
    books: DataFrame,
    as_of: date,
    rate: int = FINE_PER_DAY,
) -> DataFrame:
    """Summarize past-due loans per member: accrued fine, replacement value and oldest loan."""
    sort_key = F.struct("due_date", "transaction_id", "title")
    overdue_by_member = (
        loans.filter(is_past_due(as_of))
        .join(books.select("book_id", "title", "price"), "book_id", "left")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("overdue_loans"),
            sum_or_zero(calculate_fine_due(as_of, rate)).alias("accrued_fine"),
            sum_or_zero("price").alias("replacement_value"),
            F.min(sort_key).alias("oldest"),
        )
    )
    return members.join(overdue_by_member, "member_id").select(
        "member_id",
        "email",
        "overdue_loans",
        "accrued_fine",
        "replacement_value",
        F.col("oldest.due_date").alias("oldest_due_date"),
        F.col("oldest.title").alias("oldest_title"),
    )
