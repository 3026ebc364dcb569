"""Late-return risk prediction for new loans."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import is_returned_late
from carrel.sources.scratch import materialize

# Each member's history is smoothed with this many pseudo-loans at the library's overall late rate.
PRIOR_LOANS = 6

# Types, categories and months are hashed, so values unseen in training need no special handling.
HASHED_FEATURES = 2_048

_CATEGORICAL_FEATURES = ("membership_type", "category", "due_month")


def predict_late_return_risk(
    loans: DataFrame, members: DataFrame, books: DataFrame, since: date
) -> DataFrame:
    """Predict the `risk`, from 0 to 1, of each loan issued on or after `since` that has a due date.

    Trains a logistic regression on loans issued and due before `since`, labeling unreturned loans
    as late. It uses only features available at issue time: the member's history and membership
    type, the book's category, and the due month.
    """
    late_label = F.coalesce(is_returned_late(), F.lit(True)).cast("int")
    training_loans = loans.filter(
        (F.col("issue_date") < F.lit(since)) & (F.col("due_date") < F.lit(since))
    )
    new_loans = loans.filter(
        (F.col("issue_date") >= F.lit(since)) & F.col("due_date").isNotNull()
    )
    member_history = materialize(
        training_loans.groupBy("member_id").agg(
            F.count("*").alias("loans"), F.sum(late_label).alias("late_loans")
        )
    )
    total_loans, total_late = (
        n or 0 for n in member_history.agg(F.sum("loans"), F.sum("late_loans")).first()
    )
    overall_rate = (total_late + 1) / (total_loans + 2)
    if total_late in (0, total_loans):
        return new_loans.select("transaction_id", F.lit(overall_rate).alias("risk"))

    member_types = members.select("member_id", "membership_type")
    member_features = materialize(
        member_types.join(member_history, "member_id", "full")
    )

    def add_features(df: DataFrame) -> DataFrame:
        return (
            df.join(member_features, "member_id", "left")
            .join(books.select("book_id", "category"), "book_id", "left")
            .withColumn("due_month", F.month("due_date"))
        )

    def late_log_odds(loan_count: Column, late_count: Column) -> Column:
        """Return the smoothed log-odds of lateness, rounded to one decimal so rows can be grouped."""
        smoothed_late = F.coalesce(late_count, F.lit(0)) + PRIOR_LOANS * overall_rate
        smoothed_on_time = F.coalesce(
            loan_count - late_count, F.lit(0)
        ) + PRIOR_LOANS * (1 - overall_rate)
        return (F.rint(10 * F.ln(smoothed_late / smoothed_on_time)) / 10).alias("habit")

    # Exclude each training loan from its own member's history to avoid target leakage.
    leave_one_out_log_odds = late_log_odds(
        F.col("loans") - 1, F.col("late_loans") - late_label
    )
    training_data = materialize(
        add_features(training_loans)
        .groupBy(
            *_CATEGORICAL_FEATURES, leave_one_out_log_odds, late_label.alias("late")
        )
        .count()
    )
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=["habit", *_CATEGORICAL_FEATURES],
        categoricalCols=list(_CATEGORICAL_FEATURES),
        outputCol="features",
    )
    estimator = LogisticRegression(
        labelCol="late", weightCol="count", regParam=0.003, maxIter=30, tol=1e-4
    )
    model = estimator.fit(hasher.transform(training_data))

    unscored = add_features(new_loans).withColumn(
        "habit", late_log_odds(F.col("loans"), F.col("late_loans"))
    )
    scored = model.transform(hasher.transform(unscored))
    return scored.select(
        "transaction_id", vector_to_array(F.col("probability"))[1].alias("risk")
    )
