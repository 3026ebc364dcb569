"""Streaming jobs that incrementally update fine reports from the loan change log."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import calculate_fine_until, sum_or_zero
from carrel.operators.changes import get_latest_changes
from carrel.operators.fines import (
    monthly_fine_running_total,
    monthly_fines,
    with_running_total,
)
from carrel.policy import FINE_PER_DAY
from carrel.sources.library import Library
from carrel.sources.scratch import materialize
from carrel.sources.tables import Change, Replace
from carrel.streaming.runner import StreamJob

_OPEN_LOAN_COLUMNS = ("transaction_id", "member_id", "due_date")


class MonthlyFinesJob(StreamJob):
    """Maintains `monthly_fines` and its running total, omitting months that net to zero.

    Each change adds the fine in its after image and subtracts the fine in its before image, so the
    stored loans are read only once and changes can be applied in any order.
    """

    feed = "loan_changes"
    once_per_seq = True

    def opening_tables(self, library: Library) -> dict[str, Change]:
        return {"monthly_fines": Replace(monthly_fine_running_total(library.loans))}

    def transform(self, feed: DataFrame) -> DataFrame:
        changes_with_fines = feed.filter(
            "old_row.fine_amount > 0 OR new_row.fine_amount > 0"
        )
        return changes_with_fines.select("seq", "old_row", "new_row")

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        row_images = batch.selectExpr(
            "stack(2, -1, old_row, 1, new_row) AS (sign, image)"
        )
        monthly_totals = (
            monthly_fines(row_images.select("sign", "image.*"), weight=F.col("sign"))
            .unionByName(library.table("monthly_fines", ["month", "monthly_fine"]))
            .groupBy("month")
            .agg(sum_or_zero("monthly_fine").alias("monthly_fine"))
            .filter("monthly_fine <> 0")
        )
        return {"monthly_fines": Replace(with_running_total(monthly_totals))}


@dataclass(frozen=True)
class OverdueBalancesJob(StreamJob):
    """Maintains `overdue_balances`: each member's overdue loan count and accrued fine on `as_of`.

    The state store holds the latest change per loan, and `open_loans` holds the unreturned loans.
    Each batch applies the delta between the two, which avoids re-aggregating a member's other
    loans. Resuming with a later `as_of` recomputes all balances for that date.
    """

    as_of: date
    rate: int = FINE_PER_DAY
    feed = "loan_changes"

    def opening_tables(self, library: Library) -> dict[str, Change]:
        open_loans = library.loans.filter(F.col("return_date").isNull()).select(
            *_OPEN_LOAN_COLUMNS
        )
        balances = _sum_member_balances(self._entries(open_loans))
        return {
            "open_loans": Replace(open_loans),
            "overdue_balances": Replace(balances),
        }

    def refreshed_tables(self, library: Library) -> dict[str, Change]:
        return {
            "overdue_balances": Replace(
                _sum_member_balances(self._entries(library.table("open_loans")))
            )
        }

    def transform(self, feed: DataFrame) -> DataFrame:
        is_closed = F.col("deleted") | F.col("return_date").isNotNull()
        return get_latest_changes(feed).select(
            *_OPEN_LOAN_COLUMNS, is_closed.alias("closed")
        )

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        loans = library.touched("open_loans", batch.select("transaction_id"))
        superseded = loans.rows.join(batch, "transaction_id", "left_semi")
        open_loans = batch.filter(~F.col("closed")).drop("closed")
        entries = self._entries(open_loans).unionByName(
            self._entries(superseded, sign=-1)
        )
        deltas = materialize(_sum_member_balances(entries))
        balances = library.touched("overdue_balances", deltas.select("member_id"))
        new_balances = _sum_member_balances(balances.rows.unionByName(deltas)).filter(
            F.col("overdue_loans") > 0
        )
        return {
            "open_loans": loans.replace_keys(open_loans),
            "overdue_balances": balances.overwrite(new_balances),
        }

    def _entries(self, open_loans: DataFrame, sign: int = 1) -> DataFrame:
        """Return each overdue loan's signed contribution to its member's balance."""
        as_of = F.lit(self.as_of)
        overdue_loans = open_loans.filter(
            F.col("member_id").isNotNull() & (F.col("due_date") < as_of)
        )
        return overdue_loans.select(
            "member_id",
            F.lit(sign).alias("overdue_loans"),
            (calculate_fine_until(as_of, self.rate) * sign).alias("accrued_fine"),
        )


def _sum_member_balances(entries: DataFrame) -> DataFrame:
    return entries.groupBy("member_id").agg(
        F.sum("overdue_loans").alias("overdue_loans"),
        sum_or_zero("accrued_fine").alias("accrued_fine"),
    )
