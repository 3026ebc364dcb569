"""Streaming jobs that process all available input, stop, and return their output table.

Rerunning a job with the same `output` resumes with newly arrived files. All pending files form one
micro-batch unless `files_per_batch` sets a limit. To run continuously, pass the same streaming job
to `carrel.streaming.runner.start` with a trigger interval.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.policy import LOAN_DAYS, RUN_DATE
from carrel.sources.library import Library
from carrel.sources.schemas import UPDATE_WATERMARKS
from carrel.streaming.desk import LendingDeskJob
from carrel.streaming.fines import MonthlyFinesJob, OverdueBalancesJob
from carrel.streaming.records import LoanUpdatesJob, RegistrationJob
from carrel.streaming.runner import process_available_batches
from carrel.streaming.stock import CirculationJob, RestockJob
from carrel.streaming.traffic import DeskVisitsJob, HourlyDeskLoadJob


def stream_restock(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the change log and maintain stock levels for books with returned loans."""
    published = process_available_batches(
        RestockJob(), Library.open(spark, folder), output, files_per_batch
    )
    return published.table("restocked_books")


def stream_circulation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume desk calls and determine each call's outcome from current stock levels."""
    published = process_available_batches(
        CirculationJob(), Library.open(spark, folder), output, files_per_batch
    )
    return published.table("call_outcomes")


def stream_lending_desk(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = RUN_DATE,
    loan_days: int = LOAN_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Consume requests and loan updates to issue and restock books, logging each outcome.

    If `database` is given, the loans and books can be queried there with SQL as they are updated.
    """
    job = LendingDeskJob(as_of, loan_days)
    library = Library.open(spark, folder)
    return process_available_batches(
        job, library, output, files_per_batch, database
    ).table("desk_outcomes")


def stream_loan_updates(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume loan updates and apply the latest update to each loan."""
    published = process_available_batches(
        LoanUpdatesJob(), Library.open(spark, folder), output, files_per_batch
    )
    watermarks = published.table(UPDATE_WATERMARKS, ["transaction_id", "last_seq"])
    return published.loans.join(watermarks, "transaction_id", "left")


def stream_register_members(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Consume applications and register applicants whose id, email and phone are not in use."""
    published = process_available_batches(
        RegistrationJob(as_of), Library.open(spark, folder), output, files_per_batch
    )
    return published.members


def stream_monthly_fines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the change log and maintain monthly fines and their running total."""
    published = process_available_batches(
        MonthlyFinesJob(), Library.open(spark, folder), output, files_per_batch
    )
    return published.table("monthly_fines")


def stream_overdue_balances(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Consume the change log and maintain each member's balance on past-due loans."""
    published = process_available_batches(
        OverdueBalancesJob(as_of), Library.open(spark, folder), output, files_per_batch
    )
    return published.table("overdue_balances")


def stream_hourly_desk_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume desk calls and maintain call counts per hour and category."""
    published = process_available_batches(
        HourlyDeskLoadJob(), Library.open(spark, folder), output, files_per_batch
    )
    return published.table("hourly_desk_load")


def stream_desk_visits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume desk calls and sessionize them into visits per member."""
    published = process_available_batches(
        DeskVisitsJob(), Library.open(spark, folder), output, files_per_batch
    )
    return published.table("desk_visits")
