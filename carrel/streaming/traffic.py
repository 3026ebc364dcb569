"""Streaming jobs that aggregate circulation desk traffic by event time."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.periods import interval_start
from carrel.policy import ISSUE, RETURN
from carrel.sources.library import Library
from carrel.sources.tables import Change, Create
from carrel.streaming.runner import StreamJob

_CALL_KIND_BY_COLUMN = {"issue_calls": ISSUE, "return_calls": RETURN}
_COUNT_SCHEMA = "issue_calls bigint, return_calls bigint"


def _filter_timestamped_calls(feed: DataFrame, extra_column: str) -> DataFrame:
    """Select issue and return calls with a non-null event time, including `extra_column`."""
    calls = feed.filter(
        F.col("kind").isin(ISSUE, RETURN) & F.col("event_time").isNotNull()
    )
    return calls.select("seq", "event_time", "kind", extra_column)


def _build_call_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("kind") == kind).alias(name)
        for name, kind in _CALL_KIND_BY_COLUMN.items()
    ]


class HourlyDeskLoadJob(StreamJob):
    """Maintain `hourly_desk_load`: calls per UTC hour and category, including late arrivals."""

    feed = "circulation"
    once_per_seq = True

    def opening_tables(self, library: Library) -> dict[str, Change]:
        schema = f"hour_start timestamp, category string, {_COUNT_SCHEMA}"
        return {"hourly_desk_load": Create(schema)}

    def transform(self, feed: DataFrame) -> DataFrame:
        return _filter_timestamped_calls(feed, "book_id")

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        calls = batch.withColumn("hour_start", interval_start("event_time", 60))
        affected_partitions = library.touched(
            "hourly_desk_load", calls.select("hour_start")
        )
        hourly_counts = (
            calls.groupBy("hour_start", "book_id")
            .agg(*_build_call_count_columns())
            .join(library.books, "book_id", "left")
            .select(affected_partitions.rows.columns)
            .unionByName(affected_partitions.rows)
            .groupBy("hour_start", "category")
            .agg(*[F.sum(name).alias(name) for name in _CALL_KIND_BY_COLUMN])
        )
        return {"hourly_desk_load": affected_partitions.overwrite(hourly_counts)}


@dataclass(frozen=True)
class DeskVisitsJob(StreamJob):
    """Maintain `desk_visits`: per-member sessions of calls at most `gap_minutes` apart.

    A late-arriving call may extend a session or merge two. Calls in the same tumbling window of
    `gap_minutes` always share a session and are pre-aggregated, so the size of a member's window
    partition is bounded by the time range rather than the number of calls.
    """

    gap_minutes: int = 30
    feed = "circulation"
    once_per_seq = True

    def opening_tables(self, library: Library) -> dict[str, Change]:
        schema = f"member_id bigint, first_time timestamp, last_time timestamp, {_COUNT_SCHEMA}"
        return {"desk_visits": Create(schema)}

    def transform(self, feed: DataFrame) -> DataFrame:
        return _filter_timestamped_calls(
            feed.filter(F.col("member_id").isNotNull()), "member_id"
        )

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        partial_visits = (
            batch.groupBy(
                "member_id",
                interval_start("event_time", self.gap_minutes).alias("slot"),
            )
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                *_build_call_count_columns(),
            )
            .drop("slot")
        )
        time_bounds = batch.groupBy("member_id").agg(
            (F.min("event_time") - self._gap).alias("since"),
            (F.max("event_time") + self._gap).alias("until"),
        )
        affected_partitions = library.touched(
            "desk_visits", time_bounds.select("member_id")
        )
        in_bounds = F.expr("(last_time >= since AND first_time <= until) IS TRUE")
        existing_visits = affected_partitions.rows.join(
            time_bounds, "member_id", "left"
        )
        merge_candidates, unchanged_visits = (
            existing_visits.filter(condition).drop("since", "until")
            for condition in (in_bounds, ~in_bounds)
        )
        merged_visits = self._merge(partial_visits.unionByName(merge_candidates))
        return {
            "desk_visits": affected_partitions.overwrite(
                unchanged_visits.unionByName(merged_visits)
            )
        }

    @property
    def _gap(self) -> Column:
        return F.lit(timedelta(minutes=self.gap_minutes))

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge each member's call intervals that overlap or fall within the session gap."""
        member_window = Window.partitionBy("member_id").orderBy(
            "first_time", "last_time"
        )
        previous_max_end = F.max("last_time").over(
            member_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "starts_visit", F.col("first_time") > previous_max_end + self._gap
            )
            .withColumn("visit", F.count_if("starts_visit").over(member_window))
            .groupBy("member_id", "visit")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *[F.sum(name).alias(name) for name in _CALL_KIND_BY_COLUMN],
            )
            .drop("visit")
        )
