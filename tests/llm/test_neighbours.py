"""Test approximate nearest-neighbour search against brute force."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from carrel.llm import neighbours, queries
from carrel.llm.stable_hashing import HashTables
from tests.support import rows


def recall(
    result_df, vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> float:
    """Assert that neighbour lists are complete, correctly scored and sorted, then return recall@k."""
    neighbours_by_query = defaultdict(list)
    scores = {}
    for query_id, rank, vec_id, score, _ in sorted(rows(result_df)):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
        assert score == scores.setdefault((query_id, vectors[vec_id].tobytes()), score)
        neighbours_by_query[query_id].append((-score, vec_id))
    assert sorted(neighbours_by_query) == query_ids
    hits = 0
    for query_id, entries in neighbours_by_query.items():
        assert len(set(entries)) == k and entries == sorted(entries)
        ranked = sorted(
            (-vectors[query_id] @ v, n) for n, v in vectors.items() if n != query_id
        )
        hits += len({n for _, n in ranked[:k]} & {n for _, n in entries})
    return hits / (k * len(query_ids))


def test_recall_on_sample_data(spark, medium):
    embeddings = rows(
        queries.read_table(spark, medium, "embeddings"), "vec_id", "embedding"
    )
    vectors = {vec_id: np.array(values) for vec_id, values in embeddings}
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        recall(queries.similar_embeddings(spark, medium), vectors, query_ids, 20) >= 0.9
    )


def test_recall_beyond_tuning_sample_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TASK_NUMBERS", 20_000)
    monkeypatch.setattr(neighbours, "MERGED_AT_ONCE", 8)
    rng = np.random.default_rng(7)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=1500)]
    points = (points + rng.normal(0, 0.3, points.shape)) * rng.uniform(
        0.5, 1, (1500, 1)
    )
    points[::3] = points[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(1500), "embedding": list(points)})
    )
    result_df = neighbours.find_nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), k=10, tuning_queries=50
    )
    assert (
        recall(result_df, dict(enumerate(points)), list(range(0, 1500, 10)), 10) >= 0.9
    )


@pytest.mark.parametrize("lengths", [[10], [1.2, 3, 0.01]])
def test_recall_stays_high_and_candidate_count_low_with_outlier_norms(spark, lengths):
    rng = np.random.default_rng(21)
    points = rng.normal(size=(100, 32))[rng.integers(100, size=8000)]
    points += rng.normal(0, 0.15, points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1 : 1 + len(lengths)] *= np.c_[lengths]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(8000), "embedding": list(points)})
    )
    result_df = neighbours.find_nearest_neighbours(
        df, df.filter("vec_id % 80 = 0"), tuning_queries=50
    )
    assert (
        recall(result_df, dict(enumerate(points)), list(range(0, 8000, 80)), 20) >= 0.9
    )
    assert np.mean(rows(result_df, "n_scored")) < 8000 / 10


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [3.0]),
        (4, [1.0, 1.0]),
        (6, [-1.0, 0.0]),
    ]
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]], 10
    )
    df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, (None, [9.0, 9.0])],
        "vec_id bigint, embedding array<float>",
    ).selectExpr("*", "'own' AS id", "'own' AS bucket", "'own' AS query_id")
    result_df = neighbours.find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(rows(result_df.drop("n_scored"))) == [
        (0, 1, 4, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, 6, -1.0),
    ]

    empty_df = neighbours.find_nearest_neighbours(df.limit(0), df.limit(0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_buckets_are_probed_in_descending_hit_rate_order():
    rng = np.random.default_rng(8)
    query_vectors = rng.normal(size=(2000, 12))
    nearby_vectors = query_vectors + rng.normal(0, 0.3, query_vectors.shape)
    index = HashTables(tables=3, hashes=8, width=3.0, probes=16)
    probed = index.probed_buckets(query_vectors)
    assert (probed[..., 0] == index.buckets(query_vectors)).all()
    assert all(len(np.unique(buckets)) == 3 * 16 for buckets in probed)
    hits = (
        (probed == index.buckets(nearby_vectors)[..., None])
        .sum(axis=(0, 1))
        .reshape(4, 4)
        .sum(1)
    )
    assert list(hits) == sorted(hits, reverse=True) and hits[-1] > 0
