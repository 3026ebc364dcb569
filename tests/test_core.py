"""Tests that core operators match serial reference implementations regardless of partitioning."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carrel.operators.core import claims, joins, sieve
from carrel.operators.core.claims import find_rejected_claims
from carrel.operators.core.components import connected_components
from carrel.operators.core.ordered import OrderedGroups, find_slice_boundaries
from tests.support import collect_multiset, get_final_plan, rows, written_plans


def test_lookup_join_is_null_safe(spark):
    facts_df = spark.createDataFrame([(None,), (0,), (1,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (0, "zero")], "key bigint, name string"
    )
    expected = Counter([(None, "none"), (0, "zero"), (1, None)])
    assert (
        collect_multiset(joins.lookup_join(facts_df, lookup_df, ["key"], "left"))
        == expected
    )


@pytest.mark.parametrize(
    "limit, join", [(99, "BroadcastHashJoin"), (9, "ShuffledHashJoin")]
)
def test_join_hint_broadcasts_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    assert join in get_final_plan(
        spark.range(9).join(joins.with_join_hint(spark.range(3)), "id", "left")
    )


@pytest.mark.parametrize("limit, expected", [(4, ["a"]), (3, ["a", "b"])])
def test_existing_values_are_prefiltered_only_for_small_batches(
    spark, monkeypatch, limit, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    stored_df, incoming_df = (
        spark.createDataFrame([("a",), ("a",), (other,), (None,)], "value string")
        for other in "bc"
    )
    existing_df = joins.find_existing_values(stored_df, incoming_df, "value")
    assert sorted(value for (value,) in rows(existing_df)) == expected


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("keys", [["key"], []])
def test_grouped_prefix_scans_match_serial_reference(spark, keys):
    choice = random.Random(3).choice
    days = [None, date(1, 1, 1), date(2024, 1, 1), date(9999, 12, 31)]
    records = [
        (
            choice([None, 1, 1, 1, n]),
            choice(days),
            2**62 + n,
            choice([None, -4, 0, 3, 8]),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(records, "key bigint, day date, id bigint, value int")
    groups = OrderedGroups.of(df, keys, ["day", "id"])
    result = (
        groups.numbered("nth")
        .sum_before(total=F.col("value"))
        .min_before(least=F.col("value"))
        .previous("previous", "id", "value")
    )

    expected, rows_by_group = [], defaultdict(list)
    for key, _, row_id, value in sorted(
        records, key=lambda r: (bool(r[1]), r[1] or 0, r[2])
    ):
        preceding = rows_by_group[key if keys else "all"]
        values = [v for _, v in preceding if v is not None]
        previous = preceding[-1] if preceding else (None, None)
        running_min = min(values, default=None)
        expected.append(
            (row_id, len(preceding) + 1, sum(values), running_min, *previous)
        )
        preceding.append((row_id, value))
    assert groups.cuts is not None
    actual = collect_multiset(
        result.rows, "id", "nth", "total", "least", "previous.id", "previous.value"
    )
    assert actual == Counter(expected)


def test_only_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "id * id AS at"
    )
    boundaries = find_slice_boundaries(df, ["key"], ["at"], slice_rows=2_000)
    slice_sizes = rows(
        boundaries.number_slices(df, "slice").groupBy("key", "slice").count()
    )
    assert max(size for _, _, size in slice_sizes) < 4_000
    slices_per_key = Counter(key for key, _, _ in slice_sizes)
    assert {key for key, num_slices in slices_per_key.items() if num_slices > 1} == {-1}


def test_balanced_groups_are_not_split(spark):
    df = spark.range(90_000).selectExpr("id % 500 AS key", "id AS at")
    assert find_slice_boundaries(df, ["key"], ["at"], slice_rows=2_000) is None


def get_reference_rejections(token_sets: list[set[int]]) -> list[int]:
    claimed, rejected = set(), []
    for turn, tokens in enumerate(token_sets):
        if tokens & claimed:
            rejected.append(turn)
        else:
            claimed |= tokens
    return rejected


def get_spark_rejections(
    spark, token_sets: list[set[int]], block_claims: int
) -> list[int]:
    claim_rows = [
        (turn, token) for turn, tokens in enumerate(token_sets) for token in tokens
    ]
    df = spark.createDataFrame(claim_rows, "turn bigint, token bigint")
    return sorted(turn for (turn,) in rows(find_rejected_claims(df, block_claims)))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    wishes=st.lists(st.sets(st.integers(0, 25), min_size=1, max_size=4), min_size=20)
)
def test_rejected_claims_match_serial_reference(spark, wishes):
    assert get_spark_rejections(
        spark, wishes, block_claims=9
    ) == get_reference_rejections(wishes)


def test_long_conflict_chain_rejects_alternate_claims(spark):
    chain = [{link, link + 1} for link in range(3_000)]
    assert get_spark_rejections(spark, chain, block_claims=2_500) == list(
        range(1, 3_000, 2)
    )


@pytest.mark.parametrize("block_claims", [50, 10_000])
def test_short_conflict_chains_resolve_without_python_udfs(spark, block_claims):
    token_sets = [
        {start + link, start + link + 1}
        for link in range(12)
        for start in range(0, 99, 20)
    ]
    with written_plans() as plans:
        assert get_spark_rejections(
            spark, token_sets, block_claims
        ) == get_reference_rejections(token_sets)
    assert plans and not [plan for plan in plans if "Arrow" in plan]


def test_request_larger_than_block_is_rejected_atomically(spark):
    token_sets = [{0}, set(range(30)), {29}, set(range(1, 29)), {15, 40}, {40}]
    assert get_spark_rejections(spark, token_sets, block_claims=7) == [1, 4]


def test_blockwise_resolution_matches_serial_reference(spark, monkeypatch):
    monkeypatch.setattr(claims, "SLOW_PROGRESS", 0)
    rng = random.Random(8)
    token_sets = [
        set(rng.sample(range(turn, turn + 14), rng.choice([1, 2, 9])))
        for turn in range(60)
    ]
    assert get_spark_rejections(
        spark, token_sets, block_claims=7
    ) == get_reference_rejections(token_sets)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(500)]
    star = [(n, 1_000) for n in range(1_001, 1_400)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (-9, -9)]
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows(components):
        nodes_by_component[component].add(node)
    expected = [{-2, -1}, set(range(501)), set(range(1_000, 1_400))]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("max_words, most_matches", [(1_000, 600), (2, 10_001)])
def test_key_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, max_words, most_matches
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(-5_000, 5_001).selectExpr("nullif(id, 1) AS id")
    keys_df = df.filter("id % 25 = 0")
    key_filter = sieve.Sieve.of(keys_df)
    matched = collect_multiset(key_filter.matches(df))
    unmatched = collect_multiset(key_filter.others(df))
    assert matched + unmatched == collect_multiset(df)
    assert collect_multiset(keys_df) <= matched and matched.total() <= most_matches
