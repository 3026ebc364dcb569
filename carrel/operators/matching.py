"""Match desk returns, which identify only a member and a book, to the loans they close.

The loans for each member and book form a FIFO queue. Its length before each event is loans opened
minus returns, plus the largest excess of returns over loans so far, since those returns hit an
empty queue. The queue position of every loan and matched return can therefore be derived from
running totals, and equal positions are paired. No single task has to scan a hot key's whole queue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators import desk
from carrel.operators.core.ordered import OrderedGroups
from carrel.sources.scratch import materialize

CLOSED = "closed"
OPEN = "open"
UNMATCHED = "unmatched_return"

_MATCH_KEYS = ["member_id", "book_id"]
_ENDPOINT_COLUMNS = ["transaction_id", "issue_seq", "return_seq"]


def match_returns_to_loans(
    circulation: DataFrame, loans: DataFrame, books: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per loan, marked `closed` or `open`, and one per `unmatched_return`.

    A loan is either a stored loan with no return date (identified by `transaction_id`) or a granted
    request (`issue_seq`). Each restocked return (`return_seq`) closes the oldest loan open at that
    point for its member and book. Stored loans come first, ordered by issue date and id. A null
    member or book never matches, and a return never closes a later loan.
    """
    outcome, seq = F.col("outcome"), F.col("seq")
    desk_events = desk.call_outcomes(circulation, books, members).select(
        *_MATCH_KEYS,
        "seq",
        F.when(outcome == desk.ISSUED, seq).alias("issue_seq"),
        F.when(outcome == desk.RESTOCKED, seq).alias("return_seq"),
    )
    open_loans = loans.filter(F.isnull("return_date")).select(
        *_MATCH_KEYS, "issue_date", "transaction_id"
    )
    events = open_loans.unionByName(desk_events, allowMissingColumns=True).dropna(
        "all", subset=_ENDPOINT_COLUMNS
    )
    events = materialize(events)

    has_keys = F.col("member_id").isNotNull() & F.col("book_id").isNotNull()
    pairs = _match_events_fifo(events.filter(has_keys)).union(
        events.filter(~has_keys).select(*_MATCH_KEYS, *_ENDPOINT_COLUMNS)
    )
    has_loan = F.coalesce("transaction_id", "issue_seq").isNotNull()
    match_outcome = (
        F.when(F.isnull("return_seq"), OPEN).when(has_loan, CLOSED).otherwise(UNMATCHED)
    )
    return pairs.withColumn("outcome", match_outcome)


def _match_events_fifo(events: DataFrame) -> DataFrame:
    """Pair loans with returns: one row per queue position, plus one per unmatched return."""
    is_loan = F.isnull("return_seq")
    delta = F.when(is_loan, 1).otherwise(-1)
    running_totals = (
        OrderedGroups.of(events, _MATCH_KEYS, ["seq", "issue_date", "transaction_id"])
        .sum_before(opened=is_loan.cast("int"), balance=delta)
        .min_before(lowest=F.col("balance") + delta)
    )
    queue_length = F.col("balance") - F.least("lowest", F.lit(0))
    position = F.when(is_loan, F.col("opened")).when(
        queue_length > 0, F.col("opened") - queue_length
    )
    unmatched_return_seq = F.when(position.isNull(), F.col("return_seq"))
    return (
        running_totals.rows.groupBy(*_MATCH_KEYS, position, unmatched_return_seq)
        .agg(*[F.max(name).alias(name) for name in _ENDPOINT_COLUMNS])
        .select(*_MATCH_KEYS, *_ENDPOINT_COLUMNS)
    )
