"""Handle late-arriving loan updates, received after newer updates to the same loan were applied.

A late update must not overwrite the loan, but it does change the loan's status transitions. A null
status inserted between Pending and Returned cancels the return, and Overdue inserted between two
scans of one return turns them into two returns. The update is therefore merged into the loan's
history, where it inherits the old status of the next update, and the stock is adjusted by the
difference.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import is_restock
from carrel.operators.core.joins import lookup_join
from carrel.operators.core.ordered import OrderedGroups
from carrel.policy import RETURN
from carrel.sources.scratch import materialize

# The call kind that reverses an incorrect restock.
RECALL = "recall"

FEED_COLUMNS = ("seq", "transaction_id", "book_id", "old_status", "new_status")

_LOAN_KEY = ["transaction_id"]


@dataclass(frozen=True)
class ClassifiedUpdates:
    """The `timely` updates, the status feed of `late` updates, and the `revised` history rows.

    Revised rows also include `recorded_status`, their old status before the revision.
    """

    timely: DataFrame
    late: DataFrame
    revised: DataFrame

    @property
    def returns(self) -> DataFrame:
        """`RETURN` calls for previously applied updates that now count as returns."""
        return self._calls(
            RETURN,
            _triggers_restock("old_status") & ~_triggers_restock("recorded_status"),
        )

    @property
    def recalls(self) -> DataFrame:
        """`RECALL` calls for previously applied updates that no longer count as returns."""
        return self._calls(
            RECALL,
            _triggers_restock("recorded_status") & ~_triggers_restock("old_status"),
        )

    def history(self, status_feed: DataFrame) -> DataFrame:
        """Return the rows to append to the history, given the status feed of all new updates."""
        revised = self.revised.drop("recorded_status")
        return status_feed.withColumn("revision", F.lit(0)).unionByName(revised)

    def _calls(self, kind: str, condition: Column) -> DataFrame:
        return self.revised.filter(condition).select(
            "seq", F.lit(kind).alias("kind"), "book_id"
        )


def flag_late_updates(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Add `is_late`, which is true when the history has a newer update for the same loan."""
    matching_history = history.join(
        updates.select(*_LOAN_KEY).distinct(), _LOAN_KEY, "left_semi"
    )
    watermarks = matching_history.groupBy(*_LOAN_KEY).agg(
        F.max("seq").alias("last_applied")
    )
    is_late = F.coalesce(F.col("seq") < F.col("last_applied"), F.lit(False))
    return lookup_join(updates, watermarks, _LOAN_KEY, "left").select(
        *updates.columns, is_late.alias("is_late")
    )


def classify_updates(
    updates: DataFrame, loans: DataFrame, history: DataFrame | None
) -> ClassifiedUpdates:
    """Classify new updates as timely or late using the `history` of applied updates, if any.

    The history is a status feed in which the highest `revision` of each `seq` is current. Late
    updates to loans that are no longer in `loans` are ignored.
    """
    if history is not None and not history.isEmpty():
        flagged = materialize(flag_late_updates(updates, history))
        late_updates = flagged.filter("is_late").join(loans, _LOAN_KEY, "left_semi")
        updates = flagged.filter("NOT is_late").drop("is_late")
        if not flagged.filter("is_late").isEmpty():
            return ClassifiedUpdates(
                updates, *_merge_late_updates(materialize(late_updates), history)
            )
    empty_feed = updates.limit(0).selectExpr(
        "seq",
        "transaction_id",
        "0L AS book_id",
        "new_status AS old_status",
        "new_status",
    )
    empty_revisions = empty_feed.selectExpr(
        "*", "0 AS revision", "old_status AS recorded_status"
    )
    return ClassifiedUpdates(updates, empty_feed, empty_revisions)


def _merge_late_updates(
    late_updates: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the late updates' status feed and revisions of the history rows directly after them."""
    entry = F.struct("revision", "book_id", "old_status", "new_status")
    applied_updates = (
        lookup_join(
            history, late_updates.select(*_LOAN_KEY).distinct(), _LOAN_KEY, "left_semi"
        )
        .groupBy(*_LOAN_KEY, "seq")
        .agg(F.max(entry).alias("entry"))
        .select(*_LOAN_KEY, "seq", "entry.*", F.lit(False).alias("is_late"))
        .withColumnRenamed("old_status", "recorded_status")
    )
    combined = applied_updates.unionByName(late_updates, allowMissingColumns=True)
    combined = materialize(combined.withColumn("latest_first", F.bitwise_not("seq")))

    applied_entry = F.when(
        ~F.col("is_late"), F.struct("seq", "book_id", "recorded_status")
    )
    descending = OrderedGroups.of(combined, _LOAN_KEY, ["latest_first"]).min_before(
        following=applied_entry
    )
    ascending = OrderedGroups.of(materialize(descending.rows), _LOAN_KEY, ["seq"])
    follows_late = F.col("previous.is_late")
    old_status = F.when(follows_late, F.col("previous.new_status"))
    merged = materialize(
        ascending.previous("previous", "is_late", "new_status")
        .rows.filter(F.col("is_late") | follows_late)
        .withColumn(
            "old_status", old_status.otherwise(F.col("following.recorded_status"))
        )
        .withColumn("book_id", F.expr("if(is_late, following.book_id, book_id)"))
    )
    next_revision = (F.col("revision") + 1).alias("revision")
    revised = merged.filter("NOT is_late").select(
        *FEED_COLUMNS, next_revision, "recorded_status"
    )
    return merged.filter("is_late").select(*FEED_COLUMNS), revised


def _triggers_restock(old_status_column: str) -> Column:
    return F.coalesce(is_restock(old_status_column, "new_status"), F.lit(False))
