"""Daily demand forecasting by book category."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.sources.scratch import materialize

DAYS_PER_YEAR = 365

# Weight of each year relative to the following year. The full history is used.
RECENCY_DECAY = 0.4

# Fraction of the yearly trend that is expected to continue.
TREND_DAMPING = 0.8


def forecast_category_demand(
    loans: DataFrame, books: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast the number of loans per category and day, using loans issued before `first_day`.

    The model multiplies the library's daily rate over the last year (extrapolated with a damped
    trend), the category's share of loans, and seasonal factors for month and weekday. Trend and
    seasonality are pooled across categories because most have too little data to fit separately.
    """
    daily_counts = materialize(
        loans.filter(F.col("issue_date") < F.lit(first_day))
        .groupBy("book_id", F.col("issue_date").alias("day"))
        .count()
        .join(books.filter(F.col("category").isNotNull()), "book_id")
        .groupBy("category", "day")
        .agg(F.sum("count").alias("loans"))
    )
    age_days = F.datediff(F.lit(first_day), "day")
    years_back = F.floor((age_days - 1) / DAYS_PER_YEAR).alias("years_back")
    yearly_stats = (
        daily_counts.groupBy(years_back).agg(F.sum("loans"), F.max(age_days)).collect()
    )
    history_days = max((max_age for _, _, max_age in yearly_stats), default=1)
    yearly_totals = dict.fromkeys(range(-(-history_days // DAYS_PER_YEAR)), 0)
    yearly_totals |= {lag: count for lag, count, _ in yearly_stats}

    weighted_loans = sum(
        count * RECENCY_DECAY**lag for lag, count in yearly_totals.items()
    )
    rate = _forecast_daily_rate(list(yearly_totals.values()), history_days) / (
        weighted_loans or 1
    )
    seasonal_factors = _compute_seasonal_factors(
        daily_counts,
        history_days,
        first_day,
        last_day,
        F.pow(RECENCY_DECAY, years_back),
    )
    return (
        daily_counts.groupBy("category")
        .agg(
            _decimal_sum(F.col("loans") * F.pow(RECENCY_DECAY, years_back)).alias(
                "weighted_loans"
            )
        )
        .withColumn(
            "days",
            seasonal_factors.agg(F.collect_list(F.struct("day", "factor"))).scalar(),
        )
        .select(
            "category", (F.col("weighted_loans") * rate).alias("rate"), F.inline("days")
        )
        .select("category", "day", (F.col("rate") * F.col("factor")).alias("forecast"))
    )


def _forecast_daily_rate(yearly_loans: Sequence[int], history_days: int) -> float:
    """Forecast loans per day from yearly loan counts, ordered most recent first.

    The trend is the weighted year-over-year change, normalized by the higher rate in each pair. It
    stays between -1 and 1 even when a library opens or closes, and is continuous in the counts.
    """
    days = [
        min(history_days - DAYS_PER_YEAR * lag, DAYS_PER_YEAR)
        for lag in range(len(yearly_loans))
    ]
    rates = [count / num_days for count, num_days in zip(yearly_loans, days)]
    change = level = 0.0
    for lag, (later_rate, earlier_rate) in enumerate(pairwise(rates)):
        change += (
            RECENCY_DECAY**lag
            * (later_rate - earlier_rate)
            * days[lag + 1]
            / DAYS_PER_YEAR
        )
        level += RECENCY_DECAY**lag * max(later_rate, earlier_rate)
    return rates[0] * (1 + TREND_DAMPING * change / (level or 1))


def _decimal_sum(values: Column) -> Column:
    """Sum values as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(28,12)"))


def _compute_seasonal_factors(
    daily_counts: DataFrame,
    history_days: int,
    first_day: date,
    last_day: date,
    weight: Column,
) -> DataFrame:
    """Return the seasonal `factor` for each forecast `day`, relative to the historical daily mean.

    The windows run over one row per calendar day. Forecast days have a null weight, which excludes
    them from the means.
    """
    is_past = F.col("day") < F.lit(first_day)
    calendar = (
        daily_counts.sparkSession.range(-history_days, (last_day - first_day).days + 1)
        .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
        .join(
            daily_counts.groupBy("day").agg(F.sum("loans").alias("loans")),
            "day",
            "left",
        )
        .withColumn("weight", F.when(is_past, weight))
        .withColumn("loans", F.coalesce("loans", F.lit(0)) * F.col("weight"))
    )
    weighted_loans = _decimal_sum(F.col("loans"))
    weighted_days = _decimal_sum(F.col("weight"))

    def seasonal_index(period: Column) -> Column:
        period_window = Window.partitionBy(period)
        expected = weighted_days.over(period_window) * F.col("mean_day")
        return F.coalesce(
            F.try_divide(weighted_loans.over(period_window), expected), F.lit(1.0)
        )

    return (
        calendar.withColumn(
            "mean_day",
            calendar.agg(weighted_loans.cast("double") / weighted_days).scalar(),
        )
        .select(
            "day",
            (seasonal_index(F.month("day")) * seasonal_index(F.dayofweek("day"))).alias(
                "factor"
            ),
        )
        .filter(~is_past)
    )
