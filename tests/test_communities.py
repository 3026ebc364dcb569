"""Tests that incremental aggregates match a full recomputation and need little shuffling."""

from collections import Counter, defaultdict
from itertools import islice

import pytest

from carrel import Library
from carrel.operators.networks import communities
from tests.support import collect_multiset, configured, rows, written_shuffles


def test_incremental_aggregates_match_recomputation_across_join_strategies(
    spark, small, monkeypatch
):
    edges = communities.build_reading_edges(Library.open(spark, small).loans)
    result = next(islice(communities.partitions(edges), 2, None))

    labels = dict(rows(result.books, "book_id", "label"))
    member_votes = defaultdict(Counter)
    volumes = Counter()
    for member_id, book_id, weight in rows(edges, "member_id", "book_id", "weight"):
        member_votes[member_id][labels[book_id]] += weight
        volumes[labels[book_id]] += weight
    expected_scores = {
        member_id: max(
            votes[label] - votes.total() / volumes.total() * volumes[label]
            for label in votes
        )
        for member_id, votes in member_votes.items()
    }
    assert dict(rows(result.readers, "member_id", "merit")) == pytest.approx(
        expected_scores
    )

    monkeypatch.setattr(communities, "BUCKET_TIES", 100)
    monkeypatch.setattr(communities, "MAX_BROADCAST_LABELS", 0)
    monkeypatch.setattr(communities, "tasks_for", lambda *_: 3)
    bucketed = next(islice(communities.partitions(edges), 2, None))
    assert collect_multiset(bucketed.readers) == collect_multiset(
        result.readers
    ) and collect_multiset(bucketed.books) == collect_multiset(result.books)


def test_iteration_with_few_changes_shuffles_few_edges(spark):
    community_exprs = "id DIV 30 AS member_id", "id DIV 900 * 30 + id % 30 AS book_id"
    edges = communities.build_reading_edges(
        spark.range(9_000).selectExpr(*community_exprs)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        iterations = communities.partitions(edges)
        next(islice(iterations, 1, None))
        with written_shuffles("parquet", "saveAsTable") as shuffled_row_counts:
            assert next(iterations).modularity == pytest.approx(0.9)
    assert 0 < sum(shuffled_row_counts) < 900
