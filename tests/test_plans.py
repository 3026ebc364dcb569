"""Check physical plans for predicate pushdown, column pruning and skew handling."""

import re
from collections import Counter
from datetime import date
from itertools import islice

import pytest

from carrel import Library
from carrel.operators import history
from carrel.operators.networks.communities import partitions, build_reading_edges
from carrel.operators.networks.referrals import compute_referral_distance
from carrel.operators.networks.similarity import find_similar_members
from carrel.operators.recommendations import recommend_books_learned
from carrel.operators.registration import find_duplicate_member_groups
from carrel.plans import discover_jobs
from tests.support import configured, get_final_plan, written_plans

# Simulate cluster scale: no table is small enough to broadcast, and a hot key is too large for one task.
CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.carrel.minSliceRows": "2000",
}


@pytest.fixture(scope="module")
def skewed(spark, small, tmp_path_factory) -> str:
    """Scale up the small sample's loans and requests, with a third on one hot book, member or loan key."""
    folder = tmp_path_factory.mktemp("skewed")
    source = Library.open(spark, small)
    for name in ("books", "members", "loan_archive"):
        source.table(name).write.parquet(f"{folder}/{name}.parquet")

    def build_skewed_key(column: str, hot_key: int, cardinality: int) -> str:
        uniform_offset = f"pmod(xxhash64(id, '{column}'), {cardinality})"
        return f"{hot_key}L + if(hash(id, '{column}') % 3 = 0, 0, {uniform_offset}) AS {column}"

    key_exprs = build_skewed_key("member_id", 5_000_013, 150), build_skewed_key(
        "book_id", 100_007, 250
    )
    date_expr = "date_add(DATE '2020-01-01', pmod(hash(id), 1900))"
    tables = {
        "loans": [
            *(
                "id AS transaction_id",
                *key_exprs,
                f"{date_expr} AS issue_date",
                f"{date_expr} AS due_date",
            ),
            f"if(id % 2 = 0, date_add({date_expr}, int(id % 997)), NULL) AS return_date",
            "'Overdue' AS status",
        ],
        "circulation": [
            "id AS seq",
            "if(id % 2 = 0, 'issue', 'return') AS kind",
            *key_exprs,
        ],
        "loan_updates": [
            "id AS seq",
            build_skewed_key("transaction_id", 0, 1_000),
            "'Returned' AS new_status",
        ],
        "enquiries": ["id AS enquiry_id", "'history' AS kind", key_exprs[0]],
    }
    for name, columns in tables.items():
        spark.range(0, 45_000, 1, 8).selectExpr(*columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def set_text(spark):
    """Return loans in which every member borrows the same book (the hot key) and two others."""
    book_id_expr = "if(id % 3 = 0, 0, pmod(xxhash64(id), 2000)) AS book_id"
    columns = (
        "xxhash64(id DIV 3) AS member_id",
        book_id_expr,
        "DATE '2024-01-01' AS issue_date",
    )
    return spark.range(0, 9_000, 1, 8).selectExpr(*columns)


def count_joins_by_key(spark, job) -> tuple[Counter, Counter]:
    """Count skew-optimized and regular sort-merge joins per join key across all of a job's plans.

    Anti joins are counted separately as `anti <key>`, because in these jobs they join against
    rows that are already unique per key.
    """
    with configured(spark, CLUSTER_CONFIG), written_plans(executed=True) as plans:
        result = job()
        result.toArrow()
        plans.append(get_final_plan(result))
    matches = re.findall(
        r"SortMergeJoin(\S*) \[(?:coalesce\()?(\w+)(.*LeftAnti)?", "".join(plans)
    )
    joins = [
        (skew_marker, f"anti {key}" if anti else key)
        for skew_marker, key, anti in matches
    ]
    skew_joins = Counter(key for skew_marker, key in joins if skew_marker)
    return skew_joins, Counter(key for _, key in joins) - skew_joins


def get_executed_plan(spark, job_name: str, folder: str) -> str:
    with configured(
        spark, CLUSTER_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        result = discover_jobs()[job_name](spark, folder)
        result.toArrow()
        return get_final_plan(result)


def test_similar_members_use_skew_join_for_hot_book(spark, set_text):
    skew_joins, _ = count_joins_by_key(
        spark, lambda: find_similar_members(set_text, 0.9, min_books=3)
    )
    assert skew_joins["book_id"]


def test_referrals_use_skew_join_for_hot_book(spark, set_text):
    members = set_text.filter("book_id = 0")
    leaders = set_text.filter("book_id = 1")
    skew_joins, regular_joins = count_joins_by_key(
        spark, lambda: compute_referral_distance(members.distinct(), set_text, leaders)
    )
    assert skew_joins["book_id"] and not regular_joins["book_id"]


def test_communities_use_skew_join_for_hot_book(spark, set_text):
    def get_second_iteration_labels():
        return next(islice(partitions(build_reading_edges(set_text)), 1, None)).readers

    skew_joins, regular_joins = count_joins_by_key(spark, get_second_iteration_labels)
    assert skew_joins["book_id"] and not regular_joins["book_id"]


def test_learned_recommendations_use_skew_join_for_hot_book(spark, set_text):
    skew_joins, regular_joins = count_joins_by_key(
        spark,
        lambda: recommend_books_learned(set_text, date(2025, 1, 1), k=1, tolerance=10),
    )
    # The join of books to their community labels has one row per book, so it is not skewed.
    assert skew_joins["book_id"] and regular_joins["book_id"] == 1


def test_duplicate_groups_use_skew_join_for_hot_phone_number(spark):
    members = spark.range(0, 9_000, 1, 8).selectExpr(
        "xxhash64(id) AS member_id",
        "string(id DIV 2) AS email",
        "string(if(id % 3 = 0, 0, id)) AS phone",
    )
    applications = members.withColumnRenamed("member_id", "seq").limit(0)
    skew_joins, regular_joins = count_joins_by_key(
        spark, lambda: find_duplicate_member_groups(members, applications)
    )
    assert (
        skew_joins["token"]
        and skew_joins["component"]
        and not regular_joins["token"] + regular_joins["component"]
    )


@pytest.mark.parametrize(
    "name, key",
    [
        ("member_rank_in_type", "membership_type"),
        ("member_activity_tiles", "membership_type"),
        ("members_above_type_average", "membership_type"),
        ("same_category_peer_counts", "category"),
    ],
)
def test_group_totals_use_broadcast_join(spark, small, name, key):
    assert f"BroadcastHashJoin [coalesce({key}" in get_executed_plan(spark, name, small)


@pytest.mark.parametrize(
    "name", ["book_loan_counts", "member_fine_totals", "reconcile_fines"]
)
def test_loans_are_partially_aggregated_before_first_shuffle(spark, skewed, name):
    stages = get_executed_plan(spark, name, skewed).split("Exchange ")
    loan_scan_stages = [stage for stage in stages if "/loans.parquet" in stage]
    assert loan_scan_stages
    assert all(
        "partial_" in stage.partition("/loans.parquet")[0] for stage in loan_scan_stages
    )


@pytest.mark.parametrize("name", ["previous_loan_date"])
def test_windows_over_hot_keys_are_partitioned_by_slice(spark, skewed, name):
    plan = get_executed_plan(spark, name, skewed)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)
    assert re.search(r"Exchange \w+partitioning\(.*_slice#.*REPARTITION", plan)


@pytest.mark.parametrize("name", ["books_above_average", "nth_most_active_members"])
def test_shared_counts_reuse_exchange(spark, skewed, name):
    assert "ReusedExchange" in get_executed_plan(spark, name, skewed)


def test_rollup_bounds_loans_per_task(spark, skewed, monkeypatch):
    monkeypatch.setattr(history, "TASK_LOANS", 1_000)
    plan = get_executed_plan(spark, "borrowing_rollup", skewed)
    repartitions = re.findall(
        r"hashpartitioning\((\w+).*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert Counter(key for key, _ in repartitions) == {
        "transaction_id": 1,
        "member_id": 3,
    }
    assert all(int(num_partitions) > 45 for _, num_partitions in repartitions)


def test_top_books_apply_window_group_limit_before_shuffle(spark, small):
    plan = get_executed_plan(spark, "top_books_per_category", small)
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("overdue_members", "EqualTo(status,Overdue), LessThan(due_date,2025-07-01)"),
        ("available_books", "GreaterThan(available_copies,0)"),
        ("monthly_fine_running_total", "GreaterThan(fine_amount,0.00)"),
        ("top_borrowed_books", "ReadSchema: struct<book_id:bigint>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(spark, small, name, pushed):
    assert pushed in get_executed_plan(spark, name, small)
