"""Validate approximations against exact results and evaluate models on held-out loans."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carrel import Library
from carrel.operators import peers, recommendations
from carrel.operators.models import demand, risk
from carrel.operators.networks import communities
from carrel.plans.insights import predictions, reading
from carrel.plans.reports import lending
from carrel.policy import TERM_END, TERM_START
from tests.support import (
    collect_multiset,
    book,
    make_loans_from_lists,
    numbered,
    rows,
    count_shuffled_rows,
    fetch_sql_rows,
)

both_libraries = pytest.mark.parametrize("tables", ["medium", "awkward"])


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@both_libraries
def test_approx_distinct_borrowers_is_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = fetch_sql_rows(
        folder,
        """
        SELECT category, period, count(DISTINCT member_id)
        FROM (FROM loans UNION ALL FROM loan_archive) JOIN books USING (book_id),
            unnest([strftime(issue_date, '%Y-%m'), 'all']) AS periods (period)
        WHERE member_id IS NOT NULL AND issue_date IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2]
        for row in rows(lending.distinct_borrowers_approx(spark, folder))
    }
    assert estimates.keys() == {row[:2] for row in exact}
    assert all(
        is_close(estimates[category, period], count)
        for category, period, count in exact
    )


@both_libraries
@pytest.mark.parametrize("max_shared_sketches", [0, peers.MAX_BROADCAST_SKETCHES])
def test_peer_reach_estimate_is_within_tolerance(
    spark, request, tables, max_shared_sketches
):
    folder = request.getfixturevalue(tables)
    pairs = fetch_sql_rows(
        folder,
        """
        SELECT member_id, category
        FROM loans JOIN members USING (member_id) JOIN books USING (book_id)
        WHERE category IS NOT NULL
        """,
    )
    member_categories = group_by_key(pairs)
    category_members = group_by_key(pair[::-1] for pair in pairs)
    library = Library.open(spark, folder)
    result = rows(
        peers.estimate_peer_reach(
            library.loans, library.members, library.books, max_shared_sketches
        )
    )
    assert sorted(row[0] for row in result) == sorted(member_categories)
    for member_id, category_count, estimate in result:
        reachable = set().union(
            *(category_members[category] for category in member_categories[member_id])
        )
        assert category_count == len(member_categories[member_id]) and is_close(
            estimate, len(reachable) - 1
        )
    by_category_set = group_by_key(
        (frozenset(member_categories[member_id]), estimate)
        for member_id, _, estimate in result
    )
    assert all(len(estimates) == 1 for estimates in by_category_set.values())


def borrowed(folder: str, comparison_op: str) -> dict[int, set[int]]:
    return group_by_key(
        fetch_sql_rows(
            folder,
            f"""
            SELECT member_id, book_id FROM loans
            WHERE member_id IS NOT NULL AND book_id IS NOT NULL AND issue_date {comparison_op} '{TERM_START}'
            """,
        )
    )


def collect_validated_recommendations(spark, folder: str) -> dict[int, set[int]]:
    """Return recommended books per member, asserting each list is complete, unread and sorted by score."""
    histories = borrowed(folder, "<")
    catalogue = set().union(*histories.values())
    result = rows(reading.recommend_books_learned(spark, folder))
    recs_by_member = group_by_key((row[0], row[1:]) for row in result)
    assert recs_by_member.keys() == {
        member_id for member_id in histories if histories[member_id] != catalogue
    }
    for member_id, entries in recs_by_member.items():
        ranks, books, scores = zip(*sorted(entries))
        unread = catalogue - histories[member_id]
        assert list(ranks) == list(range(1, min(10, len(unread)) + 1))
        assert len(set(books) & unread) == len(books)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        member_id: {entry[1] for entry in entries}
        for member_id, entries in recs_by_member.items()
    }


def test_learned_recommendations_beat_popularity_baseline(spark, medium):
    train = borrowed(medium, "<")
    holdout = borrowed(medium, ">=")
    readers = group_by_key(
        (book_id, member_id) for member_id in train for book_id in train[member_id]
    )
    ranked_books = sorted(
        readers, key=lambda book_id: (-len(readers[book_id]), book_id)
    )
    baseline = {
        m: set([b for b in ranked_books if b not in train[m]][:10]) for m in train
    }

    def count_hits(recs_by_member: dict[int, set[int]]) -> int:
        return sum(
            len(books & holdout.get(member_id, set()))
            for member_id, books in recs_by_member.items()
        )

    assert (
        count_hits(collect_validated_recommendations(spark, medium))
        > 2 * count_hits(baseline)
        > 200
    )


def test_label_propagation_runs_until_modularity_converges(spark, medium, monkeypatch):
    modularities = []
    original_partitions = communities.partitions

    def record_modularity(*args):
        for partition in original_partitions(*args):
            modularities.append(partition.modularity)
            yield partition

    monkeypatch.setattr(communities, "partitions", record_modularity)
    reading.recommend_books_learned(spark, medium)
    assert modularities[-1] - modularities[-2] <= 1e-4 * modularities[-2]


@pytest.mark.usefixtures("thin_slices")
def test_recommendations_are_complete_on_edge_case_data(spark, awkward):
    assert collect_validated_recommendations(spark, awkward)


def test_recommends_fewer_than_k_only_when_unread_books_are_exhausted(
    spark, library_of
):
    histories = {1: range(60), 2: range(57), 3: [0], 4: [59, None], None: [99]}
    folder = library_of(
        loans=make_loans_from_lists(histories, issue_date=date(2024, 1, 1))
    )
    assert collect_validated_recommendations(spark, folder)[2] == {57, 58, 59}


def test_recommendations_handle_very_large_loan_history(spark, library_of):
    histories = {1: range(50_000), 2: range(49_990, 50_020), 3: [0]}
    folder = library_of(
        loans=make_loans_from_lists(histories, issue_date=date(2024, 1, 1))
    )
    assert collect_validated_recommendations(spark, folder)[1] == set(
        range(50_000, 50_010)
    )


def test_recommendations_link_books_far_apart_in_long_histories(spark, library_of):
    # Members 10 to 15 borrow book 1 first and book 9000 last, with 40 much more popular books
    # in between. Member 4 has borrowed only book 1.
    histories = {member: [1, *range(100, 140), 9_000] for member in range(10, 16)}
    histories |= {4: [1]} | dict.fromkeys(range(20, 60), range(100, 140))
    folder = library_of(
        loans=make_loans_from_lists(histories, issue_date=date(2024, 1, 1))
    )
    result = reading.recommend_books_learned(spark, folder, k=1).where("member_id = 4")
    assert rows(result, "book_id") == [(9_000,)]


def test_popular_unread_books_avoids_shuffling_candidates(spark):
    books = spark.range(200).selectExpr(
        "id AS book_id", "500 - id AS readers", "id % 2 AS label"
    )

    def get_validated_candidates(histories: dict[int, range]):
        edge_rows = [
            (member, book_id, 1)
            for member in histories
            for book_id in histories[member]
        ]
        edges = spark.createDataFrame(
            edge_rows, "member_id bigint, book_id bigint, weight bigint"
        )
        candidates = recommendations._get_popular_unread_books(
            edges, books, ["label"], 10
        )
        assert collect_multiset(candidates, "member_id", "book_id") == {
            (member, book_id): 1
            for member, history in histories.items()
            for label in {book_id % 2 for book_id in history}
            for book_id in [
                book_id for book_id in range(label, 200, 2) if book_id not in history
            ][:10]
        }
        return candidates

    get_validated_candidates(
        {n: range(n) for n in (1, 107, 108, 109, 128, 195, 200)} | {0: range(20, 128)}
    )
    assert (
        0
        < count_shuffled_rows(
            get_validated_candidates({n: range(n % 9, 20, 3) for n in range(500)})
        )
        < 2_000
    )


def test_risk_model_auc_and_calibration_on_holdout(spark, medium):
    risks = dict(rows(predictions.late_return_risk(spark, medium)))
    outcomes = fetch_sql_rows(
        medium,
        f"""
        SELECT transaction_id, coalesce(return_date > due_date, true) FROM loans
        WHERE issue_date >= '{TERM_START}' AND due_date <= '{TERM_END}'
        """,
    )
    scores = pd.Series([risks[loan_id] for loan_id, _ in outcomes])
    is_late = np.array([was_late for _, was_late in outcomes])
    auc = (scores.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert auc > 0.7
    assert scores.mean() == pytest.approx(is_late.mean(), abs=0.03)


def test_risk_model_scores_all_new_loans_without_target_leakage(spark, awkward):
    library = Library.open(spark, awkward)
    is_new = F.col("issue_date") >= F.lit(TERM_START)
    masked_loans = library.loans.drop("status", "fine_amount").withColumn(
        "return_date", F.when(~is_new, F.col("return_date"))
    )
    scores, masked_scores = (
        dict(
            rows(
                risk.predict_late_return_risk(
                    loans, library.members, library.books, TERM_START
                )
            )
        )
        for loans in (library.loans, masked_loans)
    )
    eligible_loans = library.loans.where(is_new & F.col("due_date").isNotNull())
    assert scores.keys() == {
        loan_id for (loan_id,) in rows(eligible_loans, "transaction_id")
    }
    assert scores == pytest.approx(masked_scores, abs=1e-6) and all(
        0 < p < 1 for p in scores.values()
    )


def test_risk_defaults_to_half_without_training_data(spark, library_of):
    loan = {"transaction_id": 1, "issue_date": TERM_START, "due_date": TERM_END}
    assert rows(predictions.late_return_risk(spark, library_of(loans=[loan]))) == [
        (1, 0.5)
    ]


def test_forecast_beats_prior_year_daily_mean_baseline(spark, medium):
    counts = fetch_sql_rows(
        medium,
        "SELECT category, issue_date, count(*) FROM loans JOIN books USING (book_id) GROUP BY ALL",
    )
    actual = defaultdict(int)
    baseline = defaultdict(float)
    for category, day, count in counts:
        actual[category, day] = count
        baseline[category] += count / 366 if day and day.year == 2024 else 0
    forecast = rows(predictions.forecast_category_demand(spark, medium))
    forecast_sse = sum(
        (value - actual[category, day]) ** 2 for category, day, value in forecast
    )
    baseline_sse = sum(
        (baseline[category] - actual[category, day]) ** 2
        for category, day, _ in forecast
    )
    assert forecast_sse < 0.75 * baseline_sse


def test_forecast_covers_full_horizon_and_ignores_future_loans(spark, awkward):
    library = Library.open(spark, awkward)
    train_loans = library.loans.where(F.col("issue_date") < F.lit(TERM_START))
    forecast, train_only_forecast = (
        sorted(
            rows(
                demand.forecast_category_demand(
                    loans, library.books, TERM_START, TERM_END
                )
            )
        )
        for loans in (library.loans, train_loans)
    )
    categories = {
        c for (c,) in rows(train_loans.join(library.books, "book_id"), "category")
    } - {None}
    days = [TERM_START + timedelta(n) for n in range(151)]
    assert [row[:2] for row in forecast] == [
        (c, day) for c in sorted(categories) for day in days
    ]
    assert forecast == train_only_forecast and all(
        0 <= value < math.inf for _, _, value in forecast
    )


def test_forecast_extrapolates_short_constant_history(spark, library_of):
    loans = (
        {"book_id": 1, "issue_date": TERM_START - timedelta(1 + n // 3)}
        for n in range(30)
    )
    folder = library_of(
        books=[book(1, category="A")], loans=numbered("transaction_id", loans)
    )
    forecast = rows(predictions.forecast_category_demand(spark, folder), "forecast")
    assert [value for (value,) in forecast] == pytest.approx([3] * 151)


def test_forecast_scales_smoothly_with_growth_and_uses_all_years(spark, library_of):
    def forecast_first_day(*daily_loans_by_year: int) -> float:
        loans = (
            {"book_id": 1, "issue_date": TERM_START - timedelta(1 + days_back)}
            for days_back in range(365 * len(daily_loans_by_year))
            for _ in range(daily_loans_by_year[-1 - days_back // 365])
        )
        folder = library_of(
            books=[book(1, category="A")], loans=numbered("transaction_id", loans)
        )
        return rows(predictions.forecast_category_demand(spark, folder), "forecast")[0][
            0
        ]

    base_forecast = forecast_first_day(10, 20)
    higher_growth_forecast = forecast_first_day(10, 21)
    assert 20 < base_forecast < higher_growth_forecast < 1.1 * base_forecast
    assert (
        forecast_first_day(1, 2, 2, 2, 2)
        > forecast_first_day(2, 2, 2, 2, 2)
        == pytest.approx(2)
    )


@both_libraries
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = sorted(rows(predictions.member_segments(spark, folder)))
    assert [row[:4] for row in result] == fetch_sql_rows(
        folder,
        """
        SELECT member_id, count(*), count(*) FILTER (return_date > due_date) / count(*),
            DATE '2025-07-01' - max(issue_date)
        FROM loans WHERE member_id IS NOT NULL AND issue_date IS NOT NULL
        GROUP BY member_id ORDER BY member_id
        """,
    )
    features = np.array(
        [
            (math.log(count), late_rate, recency)
            for _, count, late_rate, recency, _ in result
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] - 1 for row in result])
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("busy_loans, expected", [(1, [1, 1, 1]), (9, [2, 2, 1])])
def test_identical_borrowers_share_a_segment(spark, library_of, busy_loans, expected):
    loans = make_loans_from_lists(
        {1: [1], 2: [1], 3: [1] * busy_loans}, issue_date=date(2024, 1, 1)
    )
    result = predictions.member_segments(spark, library_of(loans=loans)).orderBy(
        "member_id"
    )
    assert [segment for (segment,) in rows(result, "segment")] == expected


def test_two_dissimilar_borrowers_get_separate_segments(spark, library_of):
    late_return = {"due_date": date(2020, 1, 2), "return_date": date(2020, 1, 3)}
    loans = [
        {"member_id": 1, "issue_date": date(2020, 1, 1)} | late_return,
        {"member_id": 2, "issue_date": date(2025, 7, 2)},
    ]
    result = predictions.member_segments(
        spark, library_of(loans=numbered("transaction_id", loans))
    )
    assert sorted(rows(result, "segment")) == [(1,), (2,)]
