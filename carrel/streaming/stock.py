"""Streaming jobs that maintain stock counts in separate tables, leaving `books` rows unchanged.

Large `books` and `members` tables are partitioned by id at startup, so each batch reads only the
partitions containing its ids, and a small batch reads only the matching Parquet pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import is_restock
from carrel.operators.changes import UPDATE
from carrel.operators.desk import desk_calls, replay_circulation, with_stock_moves
from carrel.sources.feeds import deduplicate_against_log
from carrel.sources.library import Library
from carrel.sources.schemas import APPLIED_REQUESTS
from carrel.sources.scratch import materialize
from carrel.sources.tables import Append, Change, Create
from carrel.streaming.runner import StreamJob


class RestockJob(StreamJob):
    """Maintains `restocked_books`: transitions to Returned per book, added to its initial stock."""

    feed = "loan_changes"
    once_per_seq = True

    def opening_tables(self, library: Library) -> dict[str, Change]:
        restocked = Create("book_id bigint, restocked bigint, available_copies int")
        return {"restocked_books": restocked, **library.partitioned(books="book_id")}

    def transform(self, feed: DataFrame) -> DataFrame:
        is_return = (F.col("op") == UPDATE) & is_restock(
            "old_row.status", "new_row.status"
        )
        return feed.filter(is_return).select("seq", "book_id")

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        previous_totals = library.touched("restocked_books", batch.select("book_id"))
        books = library.near("books", batch.select("book_id"))
        restocked = F.col("count") + F.coalesce("restocked", F.lit(0))
        updated_totals = (
            batch.groupBy("book_id")
            .count()
            .join(previous_totals.rows.drop("available_copies"), "book_id", "left")
            .select("book_id", restocked.alias("restocked"))
            .join(books.select("book_id", "available_copies"), "book_id")
            .withColumn("available_copies", F.expr("int(available_copies + restocked)"))
        )
        return {"restocked_books": previous_totals.replace_keys(updated_totals)}


class CirculationJob(StreamJob):
    """Processes circulation events, logs them in `call_outcomes`, and maintains `live_stock`.

    Each batch is replayed from the previous batch's closing stock, so events for a skewed book id
    are still spread across tasks. Events are applied in `seq` order within a batch, and batches in
    arrival order. Requests already reflected in `books` are skipped.
    """

    feed = "circulation"
    once_per_seq = True

    def opening_tables(self, library: Library) -> dict[str, Change]:
        outcome_schema = "seq bigint, book_id bigint, kind string, outcome string, available_after int"
        stock_schema = "book_id bigint, available_copies int"
        snapshots = library.partitioned(books="book_id", members="member_id")
        return {
            "call_outcomes": Create(outcome_schema),
            "live_stock": Create(stock_schema),
            **snapshots,
        }

    def transform(self, feed: DataFrame) -> DataFrame:
        return desk_calls(feed)

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        events = deduplicate_against_log(library, APPLIED_REQUESTS, batch).rows
        live_stock = library.touched("live_stock", events.select("book_id"))
        books = library.near("books", events.select("book_id"))
        members = library.near("members", events.select("member_id"))
        initial_stock = books.select(live_stock.rows.columns).join(
            live_stock.rows, "book_id", "left_anti"
        )
        stock = live_stock.rows.unionByName(initial_stock)
        outcomes = materialize(replay_circulation(events, stock, members))
        updated_stock = with_stock_moves(stock, outcomes, "inner").select(stock.columns)
        return {
            "call_outcomes": Append(outcomes, by="seq"),
            "live_stock": live_stock.replace_keys(updated_stock),
        }
