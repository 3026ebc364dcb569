"""Borrower segmentation by activity, late-return rate and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.loans import is_returned_late
from carrel.sources.scratch import materialize

# K-means converges once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def segment_members(
    loans: DataFrame, as_of: date, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return each borrower's `loan_count`, `late_share`, `idle_days` and `segment` (1 to `k`).

    Segments are k-means clusters over the three features, with the loan count log-transformed and
    each feature standardized to mean 0 and variance 1. They are numbered from most to least active.
    """
    borrowers = materialize(
        loans.dropna(subset=["member_id", "issue_date"])
        .groupBy("member_id")
        .agg(
            F.count("*").alias("loan_count"),
            (F.count_if(is_returned_late()) / F.count("*")).alias("late_share"),
            F.datediff(F.lit(as_of), F.max("issue_date")).alias("idle_days"),
        )
    )
    features = [F.ln("loan_count"), F.col("late_share"), F.col("idle_days")]
    feature_stats = borrowers.agg(
        *[
            F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in features
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return borrowers.withColumn("segment", F.lit(1))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    points = borrowers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
    ).fit(points)

    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")).cast(
        "int"
    )
    return model.transform(points).select(*borrowers.columns, segment.alias("segment"))
