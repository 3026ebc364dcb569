"""Validate graph algorithms against brute force, covering bulk borrowers, popular books and long chains."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from carrel import Library
from carrel.operators.networks import (
    coborrowing,
    communities,
    flow_rank,
    referrals,
    similarity,
)
from carrel.plans.audits import checks
from carrel.plans.insights import reading
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    book,
    configured,
    make_loans_from_lists,
    numbered,
    rows,
    fetch_sql_rows,
    written_shuffles,
)


def members(ids) -> list[dict]:
    return [{"member_id": member_id} for member_id in ids]


@pytest.mark.parametrize(
    "bulk_borrowers, as_bits",
    [(0, False), (3, False), (1, True), (3, True), (65, True), (200, True)],
)
def test_also_borrowed_is_exact_with_bulk_borrowers_and_popular_books(
    spark, library_of, monkeypatch, bulk_borrowers, as_bits
):
    monkeypatch.setattr(coborrowing, "CHUNK_BOOKS", 12)
    monkeypatch.setattr(coborrowing, "MAX_GATHERED", 8)
    monkeypatch.setattr(
        coborrowing, "SPARE_MEETINGS", -math.inf if as_bits else math.inf
    )
    rng = random.Random(bulk_borrowers)
    histories = {m: rng.sample(range(60), rng.randint(1, 4)) for m in range(40)}
    histories |= {
        100 + m: rng.sample(range(120), rng.randint(25, 110))
        for m in range(bulk_borrowers)
    }
    folder = library_of(loans=make_loans_from_lists(histories))
    assert_matches_sql(
        reading.also_borrowed_books(spark, folder), "also_borrowed_books", folder
    )


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similar_members_match_brute_force_jaccard(
    spark, library_of, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "SHARD_MEMBERS", 3)
    rng = random.Random(4)
    histories = {
        m: {0, *rng.sample(range(1, 12), rng.randint(2, 8))} for m in range(120)
    }
    histories |= {200 + m: set(rng.sample(range(400), 300 + 20 * m)) for m in range(4)}
    expected = [
        (
            a,
            b,
            len(histories[a] & histories[b]),
            len(histories[a] & histories[b]) / len(histories[a] | histories[b]),
        )
        for a, b in combinations([m for m in histories if len(histories[m]) >= 5], 2)
        if len(histories[a] & histories[b])
        >= threshold * len(histories[a] | histories[b])
    ]
    result = reading.similar_members(
        spark, library_of(loans=make_loans_from_lists(histories)), float(threshold)
    )
    assert expected and collect_multiset(result) == Counter(expected)


def test_referral_distance_traverses_chain_and_breaks_ties_by_lowest_leader_id(
    spark, library_of, monkeypatch
):
    monkeypatch.setattr(referrals, "MAX_LAYERS", 3)
    chain = {m: [m, m + 1] for m in range(9)}
    enquiries = ({"kind": "peers", "member_id": leader} for leader in (8, 0, 0, 50))
    # The only path to member 20 is through member 50, who is not in the members table, so it is ignored.
    folder = library_of(
        members=members([*chain, 20, 21]),
        loans=make_loans_from_lists(chain | {50: [0, 30], 20: [30, None], 21: [None]}),
        enquiries=numbered("enquiry_id", enquiries),
    )
    expected = [(m, min(m, 8 - m), 0 if m <= 4 else 8) for m in chain]
    result = sorted(rows(reading.referral_distance(spark, folder)))
    assert result == [*expected, (20, None, None), (21, None, None)]


def test_duplicates_are_grouped_transitively_across_long_chain(spark, library_of):
    # Synthetic contacts: each applicant shares an email or a phone with the next, alternating between the two.
    applications = [
        {"email": f"{n // 2}@example.test", "phone": f"{(n + 1) // 2}"}
        for n in range(200)
    ]
    random.Random(1).shuffle(applications)
    folder = library_of(
        members=[{"member_id": 900, "phone": "100"}, {"member_id": 1, "email": "100"}],
        member_applications=numbered("seq", applications),
    )
    groups = checks.duplicate_member_groups(spark, folder)
    assert collect_multiset(groups, "group_source", "group_id", "group_size") == {
        ("member", 900, 201): 201
    }


def compute_reference_pagerank(folder: str, iterations: int) -> dict[int, float]:
    scores = {
        book_id: 1.0
        for (book_id,) in fetch_sql_rows(folder, "SELECT book_id FROM books")
    }
    scores = dict.fromkeys(scores, 1 / len(scores))
    histories = fetch_sql_rows(
        folder,
        """
        SELECT list(book_id ORDER BY issue_date, transaction_id)
        FROM loans SEMI JOIN books USING (book_id)
        WHERE member_id IS NOT NULL AND issue_date IS NOT NULL
        GROUP BY member_id
        """,
    )
    out_edges = defaultdict(list)
    for (history,) in histories:
        for source, target in pairwise(history):
            if source != target:
                out_edges[source].append(target)
    for _ in range(iterations):
        dangling_mass = sum(
            score for source, score in scores.items() if source not in out_edges
        )
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for source, targets in out_edges.items():
            for target in targets:
                contributions[target] += scores[source] / len(targets)
        scores = {
            target: 0.15 / len(scores) + 0.85 * mass
            for target, mass in contributions.items()
        }
    return scores


def test_pagerank_matches_reference_implementation(spark, small):
    scores = dict(rows(reading.book_flow_rank(spark, small)))
    assert scores == pytest.approx(compute_reference_pagerank(small, 20), rel=1e-11)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("iterations", [0, 3])
def test_pagerank_with_sharded_edges_on_edge_case_data(
    spark, awkward, monkeypatch, iterations
):
    monkeypatch.setattr(flow_rank, "MAX_BROADCAST_BOOKS", 0)
    monkeypatch.setattr(flow_rank, "SHARD_LINKS", 2)
    result = reading.book_flow_rank(spark, awkward, iterations)
    expected = compute_reference_pagerank(awkward, iterations)
    assert dict(rows(result)) == pytest.approx(expected, rel=1e-11)


def test_pagerank_shuffle_size_does_not_grow_with_partition_count(
    spark, small, monkeypatch
):
    monkeypatch.setattr(flow_rank, "MAX_BROADCAST_BOOKS", 0)

    def measure_shuffle_size(num_partitions: int) -> int:
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            with written_shuffles("parquet") as shuffle_sizes:
                reading.book_flow_rank(spark, small, iterations=1)
        return shuffle_sizes[-1]

    assert 0 < measure_shuffle_size(64) <= 1.05 * measure_shuffle_size(2)


def test_pagerank_is_uniform_without_loans(spark, library_of):
    result = reading.book_flow_rank(
        spark, library_of(books=[book(0), book(1)]), iterations=2
    )
    assert dict(rows(result)) == pytest.approx({0: 0.5, 1: 0.5})


def test_communities_recover_planted_clusters_despite_shared_book(spark, library_of):
    rng = random.Random(6)
    clusters = [range(100 * cluster, 100 * cluster + 25) for cluster in range(1, 7)]
    histories = {
        member: [0, 0, None, *rng.sample(cluster, 8), rng.choice(rng.choice(clusters))]
        for cluster in clusters
        for member in cluster
    }
    folder = library_of(
        members=members([*histories, 1]),
        loans=make_loans_from_lists(histories | {None: [100], 2: [100, 200]}),
    )
    expected = [(member, cluster[0], 25) for cluster in clusters for member in cluster]
    assert sorted(rows(reading.reading_communities(spark, folder))) == expected


def test_hub_member_does_not_merge_communities(spark, library_of):
    rng = random.Random(7)
    clusters = [range(100 * cluster, 100 * cluster + 25) for cluster in range(1, 7)]
    histories = {
        member: rng.sample(cluster, 8) for cluster in clusters for member in cluster
    }
    hub_history = {9_999: [*histories] * 4}
    folder = library_of(
        members=members(histories | hub_history),
        loans=make_loans_from_lists(histories | hub_history),
    )
    result = dict(
        rows(reading.reading_communities(spark, folder), "member_id", "community_id")
    )
    assert [{result[member] for member in cluster} for cluster in clusters] == [
        {c[0]} for c in clusters
    ]


def test_communities_match_last_iteration_that_improved_modularity(spark, small):
    library = Library.open(spark, small)
    iterations = communities.partitions(
        communities.build_reading_edges(library.loans, library.members)
    )
    for iteration, (current, candidate) in enumerate(pairwise(iterations)):
        if candidate.modularity <= current.modularity * 1.0001:
            break
    assert iteration > 2 and current.modularity > 0.3
    result = reading.reading_communities(spark, small).join(
        current.readers, "member_id"
    )
    pairs = collect_multiset(result, "community_id", "label")
    assert len(pairs) == len(dict(pairs.keys())) == len({label for _, label in pairs})
