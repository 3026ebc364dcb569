"""Modelling jobs for circulation and inventory planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.operators.models import demand, risk, segments
from carrel.policy import RUN_DATE, TERM_END, TERM_START
from carrel.sources.library import Library


def late_return_risk(
    spark: SparkSession, folder: str, since: date = TERM_START
) -> DataFrame:
    """Predict each recent loan's probability of a late return, to target early reminders."""
    library = Library.open(spark, folder)
    return risk.predict_late_return_risk(
        library.loans, library.members, library.books, since
    )


def forecast_category_demand(
    spark: SparkSession,
    folder: str,
    first_day: date = TERM_START,
    last_day: date = TERM_END,
) -> DataFrame:
    """Forecast daily loan counts per category over a term."""
    library = Library.open(spark, folder)
    return demand.forecast_category_demand(
        library.loans, library.books, first_day, last_day
    )


def member_segments(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, k: int = 5
) -> DataFrame:
    """Cluster borrowers into `k` segments by loan frequency, punctuality and recency."""
    return segments.segment_members(Library.open(spark, folder).loans, as_of, k)
