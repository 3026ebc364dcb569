"""Streaming lending desk job that keeps loans and stock in sync."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators import lending
from carrel.policy import ISSUE, LOAN_DAYS
from carrel.sources.feeds import status_history, deduplicate_against_log
from carrel.sources.library import Library
from carrel.sources.schemas import (
    APPLIED_REQUESTS,
    APPLIED_UPDATES,
    STATUS_HISTORY,
    UPDATE_WATERMARKS,
)
from carrel.sources.scratch import materialize
from carrel.sources.tables import Append, Change, Create, Replace, build_key_prefilter
from carrel.streaming.runner import StreamJob, read_feed

_FEEDS = ("circulation", "loan_updates")
_OUTCOME_SCHEMA = (
    "kind string, seq bigint, transaction_id bigint, book_id bigint, outcome string,"
    " available_after int"
)


@dataclass(frozen=True)
class LendingDeskJob(StreamJob):
    """Processes issue requests and loan updates as they arrive and logs them in `desk_outcomes`.

    Files from the two feeds may cover different `seq` ranges. When one feed is ahead in a batch,
    the other feed's events up to that `seq` are read from its pending files, then deduplicated when
    the stream delivers them. `desk_progress` stores the highest `seq` processed.
    """

    as_of: date
    loan_days: int = LOAN_DAYS

    def opening_tables(self, library: Library) -> dict[str, Change]:
        if not library.table(UPDATE_WATERMARKS).isEmpty():
            raise ValueError(
                "streamed returns await restocking: run apply_status_changes"
            )
        return {
            "desk_outcomes": Create(_OUTCOME_SCHEMA),
            "desk_progress": Create("seq bigint"),
            **library.partitioned(books="book_id", members="member_id"),
        }

    def read(self, library: Library, files_per_batch: int | None) -> DataFrame:
        feeds = (read_feed(library, name, files_per_batch) for name in _FEEDS)
        return lending.build_lending_events(*feeds)

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        last_seq = library.table("desk_progress").agg(F.max("seq")).first()[0]
        max_seq = batch.agg(F.greatest(F.max("seq"), F.lit(last_seq))).first()[0]
        in_range = (
            F.col("seq") <= max_seq
            if last_seq is None
            else F.col("seq").between(last_seq, max_seq)
        )
        all_events = lending.build_lending_events(*map(library.table, _FEEDS))
        events = materialize(batch.unionByName(all_events.filter(in_range)).distinct())

        is_request = F.col("kind") == ISSUE
        requests = deduplicate_against_log(
            library, APPLIED_REQUESTS, events.filter(is_request)
        )
        updates = deduplicate_against_log(
            library, APPLIED_UPDATES, events.filter(~is_request)
        )
        loan_ids = updates.rows.select("transaction_id")
        stored_loans = library.near("loans", loan_ids)
        history = status_history(library, loan_ids)
        if prefilter := build_key_prefilter(stored_loans, loan_ids):
            stored_loans = materialize(prefilter.matches(stored_loans))
        loans_with_history = stored_loans.unionByName(history, allowMissingColumns=True)
        loan_book_ids = loans_with_history.join(
            loan_ids, "transaction_id", "left_semi"
        ).select("book_id")
        result = lending.process_lending_events(
            requests.rows,
            updates.rows,
            library.near("books", loan_book_ids.union(events.select("book_id"))),
            library.near("members", events.select("member_id")),
            stored_loans,
            library.highest("loans", "transaction_id"),
            self.as_of,
            self.loan_days,
            history,
        )
        loans = library.touched("loans", result.loans.select("transaction_id"))
        books = library.touched("books", result.books.select("book_id"))
        return {
            "loans": loans.replace_keys(result.loans),
            "books": books.replace_keys(result.books),
            "desk_outcomes": Append(result.outcomes, by="seq"),
            STATUS_HISTORY: Append(result.history, by="transaction_id"),
            "desk_progress": Replace(
                library.spark.sql("SELECT bigint(?) AS seq", [max_seq])
            ),
            **requests.logged,
            **updates.logged,
        }
