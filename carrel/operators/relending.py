"""Find requests that can be served by a copy issued and returned earlier in the same batch.

A batch is first processed as if none of its new loans were returned. Extra returns never turn a
granted request into a rejected one, so only the rejected requests need to be checked against the
spare copies. Each newly granted request shifts the ids of all later loans, which changes the books
that later updates return.

These dependencies are inherently sequential, so the events (requests and updates) are split into
blocks of bounded size. Each iteration searches in parallel for the first block in which a rejected
request might get a spare copy. All earlier blocks are final. A single task replays that block,
however long its dependency chain. The next iteration resumes after it, carrying over only the spare
copies and the loans that later updates reference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import lookup_join, union_all
from carrel.operators.core.ordered import OrderedGroups, find_slice_boundaries
from carrel.operators.desk import ISSUED, UNAVAILABLE
from carrel.policy import RETURNED
from carrel.sources.scratch import materialize, release

CALLS_PER_BLOCK = 250_000

# Event types for the `role` column, in replay order for events with the same `seq`.
_SPARE, _RETURN, _REQUEST = range(3)

_LOAN_KEY = ["transaction_id"]
_CALL_COLUMNS = ("block", "seq", "role", "book_id", "transaction_id", "copies")


def find_relendable_requests(
    ledger: DataFrame, updates: DataFrame, last_loan_id: int
) -> DataFrame:
    """Return the `seq` of each rejected request that succeeds once returns of new loans are applied.

    `ledger` comes from `settle_in_order`, run without the `updates` to loan ids above `last_loan_id`.
    """
    events = materialize(
        _get_valid_requests(ledger, last_loan_id).unionByName(
            _get_restocking_updates(updates, last_loan_id), allowMissingColumns=True
        )
    )
    boundaries = find_slice_boundaries(events, [], ["seq"], CALLS_PER_BLOCK)
    if boundaries:
        events = materialize(
            boundaries.number_slices(events, "block").sortWithinPartitions("block")
        )
    else:
        events = events.withColumn("block", F.lit(0))

    block = F.col("block")
    is_request = F.col("role") == _REQUEST
    new_grants = [events.select("seq").limit(0)]
    state = events.limit(0)
    current_block = -1
    id_offset = 0
    while True:
        shifted_id = F.col("transaction_id") + F.when(is_request, id_offset).otherwise(
            0
        )
        pending = state.unionByName(
            events.filter(block > current_block).withColumn(
                "transaction_id", shifted_id
            ),
            allowMissingColumns=True,
        )
        spare_copies = materialize(_compute_spare_copies(pending))
        current_block = _find_first_unresolved_block(pending, spare_copies)
        if current_block is None:
            return union_all(new_grants)

        prior_events = (
            _filter_granted_requests(pending)
            .unionByName(spare_copies)
            .filter(block < current_block)
        )
        block_events = pending.filter(block == current_block)
        replayed = materialize(
            _replay_block(
                _get_carryover_state(prior_events, block_events).unionByName(
                    block_events, allowMissingColumns=True
                )
            )
        )
        new_grants.append(replayed.filter(F.col("copies") < 0).select("seq"))
        if not boundaries or current_block == boundaries.count:
            return union_all(new_grants)
        id_offset += new_grants[-1].count()
        resolved = prior_events.unionByName(
            replayed.withColumn("block", F.lit(current_block))
        )
        previous_state = state
        state = materialize(
            _get_carryover_state(resolved, pending.filter(block > current_block))
        )
        release(previous_state, spare_copies)


def _get_valid_requests(ledger: DataFrame, last_loan_id: int) -> DataFrame:
    """Return each valid request with the spare `copies` it needs and its provisional loan id."""
    is_granted = F.col("outcome") == ISSUED
    valid_requests = ledger.filter(
        is_granted | (F.col("outcome") == UNAVAILABLE) & ~F.col("stranger")
    )
    with_grant_counts = OrderedGroups.of(valid_requests, [], ["seq"]).sum_before(
        grants=is_granted.cast("int")
    )
    return with_grant_counts.rows.select(
        "seq",
        F.lit(_REQUEST).alias("role"),
        "book_id",
        (F.col("grants") + last_loan_id + 1).alias("transaction_id"),
        F.when(is_granted, 0)
        .otherwise(1 - F.col("available_after").cast("bigint"))
        .alias("copies"),
    )


def _get_restocking_updates(updates: DataFrame, last_loan_id: int) -> DataFrame:
    """Return the updates that restock a copy if their loan was opened in [`since`, `seq`).

    An update that follows a Returned or null status only takes effect if that previous update came
    before the loan was opened. A null `since` means there is no lower bound.
    """
    new_loan_updates = updates.filter(F.col("transaction_id") > last_loan_id)
    with_previous = OrderedGroups.of(new_loan_updates, _LOAN_KEY, ["seq"]).previous(
        "previous", "seq", "new_status"
    )
    follows_return_or_null = (
        F.coalesce("previous.new_status", F.lit(RETURNED)) == RETURNED
    )
    since_seq = F.when(follows_return_or_null, F.col("previous.seq")).alias("since")
    returns = with_previous.rows.filter(F.col("new_status") == RETURNED)
    return returns.select("seq", F.lit(_RETURN).alias("role"), *_LOAN_KEY, since_seq)


def _filter_granted_requests(events: DataFrame) -> DataFrame:
    return events.filter((F.col("role") == _REQUEST) & (F.col("copies") == 0)).select(
        *_CALL_COLUMNS
    )


def _compute_spare_copies(events: DataFrame) -> DataFrame:
    """Compute the spare copies carried over or returned, assuming no further request is granted."""
    loans = _filter_granted_requests(events).select(
        *_LOAN_KEY, "book_id", F.col("seq").alias("opened")
    )
    returned_copies = (
        events.filter(F.col("role") == _RETURN)
        .select("block", "seq", *_LOAN_KEY, "since")
        .join(loans, _LOAN_KEY)
        .filter("opened < seq AND nvl(opened >= since, true)")
        .withColumns({"role": F.lit(_SPARE), "copies": F.lit(1)})
    )
    return (
        events.filter(F.col("role") == _SPARE)
        .select(*_CALL_COLUMNS)
        .union(returned_copies.select(*_CALL_COLUMNS))
    )


def _find_first_unresolved_block(
    events: DataFrame, spare_copies: DataFrame
) -> int | None:
    """Return the first block with a rejected request that the spare copies might serve, or None."""
    supply = spare_copies.groupBy("book_id").agg(
        F.min("seq").alias("from"), F.sum("copies").alias("most")
    )
    rejected = events.filter((F.col("role") == _REQUEST) & (F.col("copies") > 0))
    candidates = lookup_join(rejected, supply, ["book_id"]).filter(
        "seq >= `from` AND copies <= most"
    )
    return candidates.agg(F.min("block")).first()[0]


def _get_carryover_state(resolved: DataFrame, later_events: DataFrame) -> DataFrame:
    """Return the resolved grants and spare copies that `later_events` need, at most one row per event."""
    referenced_loans = (
        later_events.filter(F.col("role") == _RETURN).select(*_LOAN_KEY).distinct()
    )
    requested_books = (
        later_events.filter(F.col("copies") > 0).select("book_id").distinct()
    )
    min_aggs = [F.min(name).alias(name) for name in ("block", "seq")]
    spare_copies = (
        resolved.filter(F.col("role") == _SPARE)
        .groupBy("role", "book_id")
        .agg(*min_aggs, F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
        .join(requested_books, "book_id", "left_semi")
    )
    loans = _filter_granted_requests(resolved).join(
        referenced_loans, _LOAN_KEY, "left_semi"
    )
    return loans.unionByName(spare_copies, allowMissingColumns=True)


def _replay_block(events: DataFrame) -> DataFrame:
    """Replay one block, returning its grants with their final loan ids and its spare copy deltas."""
    output_columns = _CALL_COLUMNS[1:]

    # Nested so that it is pickled by value and executors do not need to import this package.
    def replay_events(table):
        from collections import Counter

        import pyarrow as pa

        table = table.sort_by([("seq", "ascending"), ("role", "ascending")])
        rows = list(
            zip(*(table[name].to_pylist() for name in (*_CALL_COLUMNS, "since")))
        )
        spare_copies = Counter()
        loans = {}
        id_offset = 0
        output_rows = []
        for block, seq, role, book_id, loan_id, copies, since_seq in rows:
            if role == _SPARE:
                spare_copies[book_id] = copies
            elif role == _RETURN:
                book_id, opened_seq = loans.get(loan_id, (None, None))
                if opened_seq is not None and (
                    since_seq is None or opened_seq >= since_seq
                ):
                    spare_copies[book_id] += 1
                    output_rows.append((seq, _SPARE, book_id, None, 1))
            elif copies <= spare_copies[book_id]:
                loans[loan_id + id_offset] = book_id, seq
                if block == rows[-1][0]:
                    output_rows.append((seq, _REQUEST, book_id, loan_id + id_offset, 0))
                if copies:
                    spare_copies[book_id], id_offset = (
                        spare_copies[book_id] - 1,
                        id_offset + 1,
                    )
                    output_rows.append((seq, _SPARE, book_id, None, -1))
        column_values = zip(*output_rows) if output_rows else [()] * len(output_columns)
        return pa.table(
            [pa.array(column, pa.int64()) for column in column_values],
            list(output_columns),
        )

    return events.groupBy().applyInArrow(
        replay_events, ", ".join(f"{name} bigint" for name in output_columns)
    )
