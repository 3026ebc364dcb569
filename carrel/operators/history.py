"""Aggregate reports on borrowing over time.

Loans are pre-aggregated to daily counts before any window function runs, so window partition size
is bounded by the number of days, regardless of how many loans a book or category has.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.loans import is_returned_late, sum_or_zero
from carrel.functions.periods import month_label, month_start
from carrel.operators.core.joins import get_shuffle_partitions, tasks_for

# HyperLogLog sketches have 2**13 registers, for a standard error of about 1.1%.
SKETCH_BITS = 13

PERCENTILES = (50, 90, 99)

# Approximate maximum loans per task, for stages that hold nearly one row per loan in memory.
TASK_LOANS = 500_000


def borrowing_rollup(
    loans: DataFrame, archive: DataFrame, books: DataFrame, members: DataFrame
) -> DataFrame:
    """Roll up live and archived loans by year, category and membership type, with subtotals.

    `level` is the number of grouping columns. Loans that were archived twice, or archived but not
    purged, are deduplicated.
    """
    dimensions = ("issue_year", "category", "membership_type")
    history = loans.unionByName(archive)
    num_partitions = max(
        tasks_for(history, TASK_LOANS), get_shuffle_partitions(history)
    )
    member_types = members.select("member_id", "membership_type").repartition(
        num_partitions, "member_id"
    )
    # Partition by issue date as well until aggregation, to avoid skew from high-volume members.
    per_member = (
        history.repartition(num_partitions, *history.columns)
        .distinct()
        .select(
            "member_id",
            "book_id",
            "issue_date",
            "fine_amount",
            is_returned_late().alias("late"),
        )
        .join(books.select("book_id", "category"), "book_id", "left")
        .repartition(num_partitions, "member_id", "issue_date")
        .groupBy("member_id", F.year("issue_date").alias("issue_year"), "category")
        .agg(
            F.count("*").alias("loans"),
            F.count_if("late").alias("late"),
            F.sum("fine_amount").alias("fines"),
        )
        .repartition(num_partitions, "member_id")
        .join(member_types, "member_id", "left")
    )
    # Each member now has one row per year and category. Flagging their first row overall and in
    # each year makes the borrower count additive, which avoids a distinct count per rollup level.
    by_member = Window.partitionBy("member_id").orderBy("issue_year", "category")
    has_member = F.col("member_id").isNotNull()
    is_first = F.col("nth") == 1
    is_first_in_year = is_first | ~F.col("issue_year").eqNullSafe(F.col("year_before"))
    base_aggregates = (
        per_member.withColumn("nth", F.row_number().over(by_member))
        .withColumn("year_before", F.lag("issue_year").over(by_member))
        .groupBy(*dimensions)
        .agg(
            *[F.sum(name).alias(name) for name in ("loans", "late", "fines")],
            F.count_if(has_member).alias("members"),
            F.count_if(has_member & is_first_in_year).alias("new_in_year"),
            F.count_if(has_member & is_first).alias("new_overall"),
        )
    )
    level = len(dimensions) - F.bit_count(F.grouping_id())
    borrowers = (
        F.when(level == 0, F.sum("new_overall"))
        .when(level == 1, F.sum("new_in_year"))
        .otherwise(F.sum("members"))
    )
    measures = {
        "loan_count": F.sum("loans"),
        "borrowers": borrowers,
        "late_returns": F.sum("late"),
        "fine_total": sum_or_zero("fines"),
    }
    totals = base_aggregates.rollup(*dimensions).agg(
        level.alias("level"), *[value.alias(name) for name, value in measures.items()]
    )
    return totals.select("level", *dimensions, *measures)


def _interval_deltas(start: Column, kind: str) -> Column:
    """Build the +1 and -1 deltas for the interval from `start` to `return_date`; none if empty."""
    end = F.col("return_date")

    def make_delta(day: Column, change: int) -> Column:
        return F.struct(
            day.alias("day"), F.lit(kind).alias("kind"), F.lit(change).alias("change")
        )

    return (
        F.when(start.isNull() | (end <= start), F.array())
        .when(end.isNull(), F.array(make_delta(start, 1)))
        .otherwise(F.array(make_delta(start, 1), make_delta(end, -1)))
    )


def daily_loans_out(
    loans: DataFrame, books: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count outstanding loans, and how many of them were overdue, per day and category.

    A loan is outstanding from its issue date through the day before its return. Days with no
    outstanding loans are omitted.
    """
    overdue_start = F.when(
        F.col("due_date") < F.lit(end_date),
        F.greatest("issue_date", F.date_add("due_date", 1)),
    )
    deltas = F.concat(
        _interval_deltas(F.col("issue_date"), "out"),
        _interval_deltas(overdue_start, "overdue"),
    )

    def sum_deltas(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("change")).otherwise(0)).alias(
            kind
        )

    daily_deltas = (
        loans.filter(F.col("issue_date") <= F.lit(end_date))
        .join(books.select("book_id", "category"), "book_id", "left")
        .select("category", F.inline(deltas))
        .filter(F.col("day") <= F.lit(end_date))
        .groupBy("category", F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(sum_deltas("out"), sum_deltas("overdue"))
    )
    by_day = Window.partitionBy("category").orderBy("day")
    next_change_date = F.coalesce(
        F.lead("day").over(by_day), F.lit(end_date + timedelta(days=1))
    )
    running_counts = daily_deltas.select(
        F.sequence("day", F.date_sub(next_change_date, 1)).alias("days"),
        "category",
        F.sum("out").over(by_day).alias("loans_out"),
        F.sum("overdue").over(by_day).alias("loans_overdue"),
    )
    return running_counts.filter(F.col("loans_out") > 0).select(
        F.explode("days").alias("day"), "category", "loans_out", "loans_overdue"
    )


def peak_copies_out(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each book's peak number of concurrent loans and the first day it was reached."""
    daily_deltas = (
        loans.select("book_id", F.inline(_interval_deltas(F.col("issue_date"), "out")))
        .groupBy("book_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    by_book = Window.partitionBy("book_id")
    peaks = (
        daily_deltas.withColumn("out", F.sum("change").over(by_book.orderBy("day")))
        .withColumn("peak", F.max("out").over(by_book))
        .filter(F.col("out") == F.col("peak"))
        .groupBy("book_id", "peak")
        .agg(F.min("day").alias("first_peak_date"))
    )
    return books.join(peaks, "book_id", "left").select(
        "book_id",
        "total_copies",
        F.coalesce("peak", F.lit(0)).alias("peak_out"),
        "first_peak_date",
    )


def distinct_borrowers_approx(
    loans: DataFrame, archive: DataFrame, books: DataFrame
) -> DataFrame:
    """Estimate distinct borrowers per category, for each month and for the period `all`.

    The history is scanned once into monthly HyperLogLog sketches; `all` is their union.
    """
    monthly_sketches = (
        loans.unionByName(archive)
        .dropna(subset=["member_id", "issue_date"])
        .join(books.select("book_id", "category"), "book_id")
        .groupBy("category", month_start("issue_date").alias("month"))
        .agg(F.hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"))
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("borrowers"))
    )


def loan_length_quantiles(
    loans: DataFrame, members: DataFrame, books: DataFrame
) -> DataFrame:
    """Compute the p50, p90 and p99 loan duration by membership type and category.

    Durations are whole days, so a histogram is smaller than a sketch and gives exact results.
    """
    group_cols = ("membership_type", "category")
    histogram = (
        loans.select(
            "member_id",
            "book_id",
            F.datediff("return_date", "issue_date").alias("days"),
        )
        .filter(F.col("days") >= 0)
        .join(members, "member_id")
        .join(books, "book_id")
        .groupBy(*group_cols, "days")
        .count()
    )
    by_group = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(by_group.orderBy("days")),
            "loan_count": F.sum("count").over(by_group),
        }
    )

    def percentile(p: int) -> Column:
        reaches_percentile = F.col("up_to") * 100 >= F.col("loan_count") * p
        return F.min(F.when(reaches_percentile, F.col("days"))).alias(f"p{p}_days")

    return cumulative.groupBy(*group_cols, "loan_count").agg(
        *map(percentile, PERCENTILES)
    )
