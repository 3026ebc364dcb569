"""Process issue requests and loan updates together, where an update may reference a new loan.

A loan's id depends on earlier grants, grants depend on earlier returns, and a return depends on
which book its loan was for. The first pass processes the events using only updates to stored loans.
If an update then references a new loan, `relending` finds the additional grants and the events are
processed in a second and final pass.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import is_restock
from carrel.operators import desk
from carrel.operators.arrivals import classify_updates
from carrel.operators.relending import find_relendable_requests
from carrel.policy import ISSUE, LOAN_DAYS, RETURN
from carrel.sources.scratch import materialize

UPDATE = "update"

# Event outcomes, in addition to `desk.ISSUED`.
REFUSED = "refused"
UNKNOWN_LOAN = "unknown_loan"
RETURNED = "returned"
UPDATED = "updated"


@dataclass(frozen=True)
class LendingResult:
    """The final state of the `loans` opened or updated and of the `books` the events reference.

    `outcomes` has one row per event, and `history` has the rows to append to the status history.
    """

    loans: DataFrame
    books: DataFrame
    outcomes: DataFrame
    history: DataFrame


def build_lending_events(circulation: DataFrame, updates: DataFrame) -> DataFrame:
    """Union issue requests and loan updates into one table, distinguished by `kind`."""
    updates = updates.drop("event_time").withColumn("kind", F.lit(UPDATE))
    return desk.desk_calls(circulation, [ISSUE]).unionByName(
        updates, allowMissingColumns=True
    )


def process_lending_events(
    requests: DataFrame,
    updates: DataFrame,
    books: DataFrame,
    members: DataFrame,
    loans: DataFrame,
    latest_loans: DataFrame,
    as_of: date,
    loan_days: int = LOAN_DAYS,
    history: DataFrame | None = None,
) -> LendingResult:
    """Process events as if sequentially in `seq` order, with updates first on a tie.

    `loans` must include the stored loans that the updates reference, and `latest_loans` the loan
    with the highest id. Each outcome has the event's loan, book and resulting stock. A late update
    (older than its loan's `history`) corrects the stock but not the loan.
    """
    requests = requests.select(*desk.CALL_COLUMNS)
    updates = updates.select("seq", "transaction_id", "new_status", "new_return_date")
    stored_loans = materialize(
        loans.join(updates.select("transaction_id").distinct(), "transaction_id")
    )
    classified = classify_updates(updates, stored_loans, history)
    feed = materialize(
        desk.loan_status_feed(classified.timely, stored_loans).unionByName(
            classified.late
        )
    )

    def build_ledger(status_feed: DataFrame) -> DataFrame:
        update_events = _feed_to_events(status_feed).union(classified.returns)
        return desk.settle_in_order(
            requests, update_events, classified.recalls, books, members
        )

    def assign_ids(granted: DataFrame) -> DataFrame:
        granted_requests = granted.select(requests.columns)
        return materialize(desk.assign_transaction_ids(latest_loans, granted_requests))

    def find_new_loan_updates(grants: DataFrame) -> DataFrame:
        issue_seqs = grants.selectExpr("transaction_id", "seq AS opened_at")
        return updates.join(issue_seqs, "transaction_id").filter("seq > opened_at")

    ledger = build_ledger(feed)
    granted = ledger.filter(F.col("outcome") == desk.ISSUED)
    grants = assign_ids(granted)
    new_loans = desk.new_loans(grants, as_of, loan_days)
    if not find_new_loan_updates(grants).isEmpty():
        max_stored_id = grants.agg(F.min("transaction_id") - 1).first()[0]
        additional_grants = ledger.filter(F.col("kind") == ISSUE).join(
            find_relendable_requests(ledger, updates, max_stored_id), "seq", "left_semi"
        )
        grants = assign_ids(granted.unionByName(additional_grants))
        new_loans = desk.new_loans(grants, as_of, loan_days)
        new_loan_updates = find_new_loan_updates(grants)
        feed = feed.unionByName(
            materialize(desk.loan_status_feed(new_loan_updates, new_loans))
        )
        ledger = build_ledger(feed)
        new_loans = desk.updated_loans(
            desk.with_last_updates(new_loans, new_loan_updates)
        )

    updated_loans = desk.updated_loans(
        desk.with_last_updates(stored_loans, classified.timely)
    )
    return LendingResult(
        loans=materialize(updated_loans.unionByName(new_loans)),
        books=materialize(
            desk.with_stock_moves(books, ledger, "inner").select(books.columns)
        ),
        outcomes=_build_outcomes(ledger, grants, updates),
        history=classified.history(feed),
    )


def _feed_to_events(feed: DataFrame) -> DataFrame:
    """Convert a status feed to book-level events. Only returns change the stock."""
    kind = F.when(is_restock("old_status", "new_status"), RETURN).otherwise(UPDATE)
    return feed.select("seq", kind.alias("kind"), "book_id")


def _build_outcomes(
    ledger: DataFrame, grants: DataFrame, updates: DataFrame
) -> DataFrame:
    kind = F.col("kind")
    request_outcomes = (
        ledger.filter(kind == ISSUE)
        .join(grants.select("seq", "transaction_id"), "seq", "left")
        .withColumn(
            "outcome", F.nvl2("transaction_id", F.lit(desk.ISSUED), F.lit(REFUSED))
        )
    )
    outcome = (
        F.when(kind == RETURN, RETURNED)
        .when(kind == UPDATE, UPDATED)
        .otherwise(UNKNOWN_LOAN)
    )
    update_outcomes = (
        updates.select("seq", "transaction_id")
        .join(ledger.filter(kind != ISSUE), "seq", "left")
        .withColumns({"outcome": outcome, "kind": F.lit(UPDATE)})
    )
    return request_outcomes.unionByName(update_outcomes).select(
        "kind", "seq", "transaction_id", "book_id", "outcome", "available_after"
    )
