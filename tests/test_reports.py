"""Test reports against hand-computed results, including sort order and large-input code paths."""

from datetime import date
from decimal import Decimal

import pytest

from carrel import Library
from carrel.operators import recommendations, search
from carrel.operators.enquiries import filter_by_kind
from carrel.plans import get_expected_sql, discover_jobs
from carrel.plans.insights import reading
from carrel.plans.reports import borrowers, catalogue, lending
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    book,
    make_loans_from_lists,
    numbered,
    rows,
    fetch_sql_rows,
)

ORDERED_REPORTS = [
    name for name, sql in get_expected_sql().items() if "\nORDER BY" in sql
]


def members(*membership_types: str | None) -> list[dict]:
    return numbered(
        "member_id", ({"membership_type": kind} for kind in membership_types)
    )


@pytest.mark.parametrize("name", sorted(ORDERED_REPORTS))
def test_sorted_reports_match_sql_row_order(spark, awkward, name):
    assert rows(discover_jobs()[name](spark, awkward)) == fetch_sql_rows(
        awkward, get_expected_sql()[name]
    )


def test_unmatched_loans_affect_average_but_are_not_ranked(spark, library_of):
    data_dir = library_of(
        books=[book(1), book(2), book(3)],
        loans=make_loans_from_lists({1: [1, 1, 2, *[None] * 5, *[9] * 4]}),
    )
    assert rows(catalogue.top_borrowed_books(spark, data_dir), "book_id") == [
        (1,),
        (2,),
    ]
    assert rows(catalogue.least_borrowed_books(spark, data_dir, k=2), "book_id") == [
        (3,),
        (2,),
    ]
    assert rows(catalogue.books_above_average(spark, data_dir)) == []


def test_top_category_can_differ_from_top_book_category(spark, library_of):
    books = [
        book(n, category=c, available_copies=1)
        for n, c in enumerate(["A", "B", "B"], 1)
    ]
    data_dir = library_of(
        books=books, loans=make_loans_from_lists({1: [1, 1, 1, 2, 2, 3, 3]})
    )
    assert collect_multiset(
        catalogue.available_in_top_category(spark, data_dir), "book_id"
    ) == {(2,): 1, (3,): 1}
    assert rows(catalogue.available_like_top_book(spark, data_dir), "book_id") == [(1,)]


def test_null_top_category_wins_tie_and_returns_no_rows(spark, library_of):
    books = [book(1, available_copies=1), book(2, category="A", available_copies=1)]
    data_dir = library_of(books=books, loans=make_loans_from_lists({1: [1, 2]}))
    assert rows(catalogue.available_in_top_category(spark, data_dir)) == []


def test_category_share_rounds_half_up(spark, library_of):
    data_dir = library_of(
        books=[book(1, category="A")],
        loans=make_loans_from_lists({1: [1] + [None] * 799}),
    )
    assert rows(catalogue.category_share(spark, data_dir)) == [
        ("A", 1, Decimal("0.13"))
    ]


def test_ngram_join_search_matches_sql(spark, awkward, medium):
    for data_dir in (awkward, medium):
        library = Library.open(spark, data_dir)
        searches_df = filter_by_kind(library.table("enquiries"), "search")
        results_df = search.answer_searches(
            searches_df, library.books, direct_searches=1
        )
        assert_matches_sql(results_df, "answer_searches", data_dir)


def test_never_on_time_excludes_members_with_an_on_time_return(spark, library_of):
    due, late = date(2025, 1, 1), date(2025, 1, 2)
    returns = [(1, late), (1, due), (2, late), (2, None), (3, due)]
    loans = (
        {"member_id": m, "due_date": due, "return_date": day} for m, day in returns
    )
    data_dir = library_of(
        members=members(None, None, None), loans=numbered("transaction_id", loans)
    )
    assert sorted(rows(borrowers.late_returners(spark, data_dir), "member_id")) == [
        (1,),
        (2,),
    ]
    assert rows(borrowers.never_on_time_members(spark, data_dir), "member_id") == [(2,)]


def test_activity_ranking_keeps_ties_and_counts_null_member_ids(spark, library_of):
    books_by_member = {None: [1] * 5, 1: [1] * 3, 2: [1] * 3, 3: [1]}
    data_dir = library_of(
        members=members(*["Staff"] * 4), loans=make_loans_from_lists(books_by_member)
    )

    def get_member_ids_at_rank(n: int) -> list[int]:
        return sorted(
            row[0]
            for row in rows(borrowers.nth_most_active_members(spark, data_dir, n))
        )

    assert [get_member_ids_at_rank(n) for n in (1, 2, 3, 4)] == [[], [1, 2], [3], []]
    ranks = rows(
        borrowers.member_rank_in_type(spark, data_dir), "member_id", "rank_within_type"
    )
    assert dict(ranks) == {1: 1, 2: 1, 3: 3, 4: 4}
    tiles = rows(
        borrowers.member_activity_tiles(spark, data_dir, n=3), "member_id", "tile"
    )
    assert dict(tiles) == {1: 1, 2: 1, 3: 2, 4: 3}


def test_running_totals_include_fines_on_open_loans(spark, library_of):
    fines = [
        (None, 7),
        (date(2025, 1, 31), 5),
        (date(2025, 3, 1), 1),
        (date(2025, 2, 1), -4),
    ]
    loans = ({"return_date": day, "fine_amount": Decimal(fine)} for day, fine in fines)
    data_dir = library_of(loans=numbered("transaction_id", loans))
    expected = [(None, 7, 7), ("2025-01", 5, 12), ("2025-03", 1, 13)]
    assert rows(lending.monthly_fine_running_total(spark, data_dir)) == expected


def test_same_category_pairs_covers_all_members_when_unfiltered(spark, awkward):
    pairs_df = borrowers.same_category_pairs(spark, awkward, everyone=True)
    pair_counts = collect_multiset(pairs_df, "member1_id", "member2_id", "category")
    assert set(pair_counts.values()) == {1}
    assert all(
        (peer, member, category) in pair_counts
        for member, peer, category in pair_counts
    )
    peer_counts_df = borrowers.same_category_peer_counts(spark, awkward)
    assert sum(count for (count,) in rows(peer_counts_df, "peer_count")) == len(
        pair_counts
    )


@pytest.mark.parametrize("n", [None, 0, 5, 100])
def test_candidate_limit_applies_across_members(spark, library_of, n):
    data_dir = library_of(books=[book(8), book(-2)], members=members(None, None, None))
    all_pairs = [(member_id, book_id) for member_id in (1, 2, 3) for book_id in (-2, 8)]
    candidates_df = reading.member_book_candidates(spark, data_dir, n)
    assert rows(candidates_df, "member_id", "book_id") == all_pairs[:n]


@pytest.mark.parametrize("n", [None, 23])
def test_candidates_are_complete_across_tile_boundaries(
    spark, library_of, monkeypatch, n
):
    monkeypatch.setattr(recommendations, "TILE_ROWS", 2)
    data_dir = library_of(books=map(book, range(5)), members=members(*[None] * 7))
    all_pairs = [
        (member_id, book_id) for member_id in range(1, 8) for book_id in range(5)
    ]
    candidates_df = reading.member_book_candidates(spark, data_dir, n)
    assert sorted(rows(candidates_df, "member_id", "book_id")) == all_pairs[:n]
