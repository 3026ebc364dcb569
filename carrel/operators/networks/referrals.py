"""Shortest paths from members to reading-group leaders through co-borrowed books."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import union_all
from carrel.operators.loans import distinct_member_book_pairs
from carrel.sources.scratch import materialize

# Union and materialize completed layers at this count to keep the query plan small in deep searches.
MAX_LAYERS = 32


def compute_referral_distance(
    members: DataFrame, loans: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Return each member's nearest `leader_id` and distance in `hops`, breaking ties by lowest id.

    Members are one hop apart if they have borrowed the same book. A multi-source breadth-first
    search from all `leaders` alternates between members and books, which avoids pairing all the
    borrowers of a popular book. Both columns are null for unreachable members.
    """
    member_ids = members.select("member_id")
    edges = materialize(
        distinct_member_book_pairs(loans).join(member_ids, "member_id", "left_semi")
    )
    leader_ids = member_ids.join(
        leaders.select("member_id").distinct(), "member_id", "left_semi"
    )
    member_frontier = materialize(
        leader_ids.withColumn("leader_id", F.col("member_id"))
    )
    book_frontier = edges.select("book_id").limit(0)

    layers = []
    for hops in count():
        layers.append(member_frontier.withColumn("hops", F.lit(hops)))
        if len(layers) == MAX_LAYERS:
            layers = [materialize(union_all(layers))]
        book_frontier = _expand_frontier(
            member_frontier, edges, "member_id", "book_id", behind=book_frontier
        )
        if book_frontier.isEmpty():
            break
        member_frontier = _expand_frontier(
            book_frontier, edges, "book_id", "member_id", behind=member_frontier
        )
    return member_ids.join(union_all(layers), "member_id", "left").select(
        "member_id", "hops", "leader_id"
    )


def _expand_frontier(
    frontier: DataFrame,
    edges: DataFrame,
    source_key: str,
    target_key: str,
    behind: DataFrame,
) -> DataFrame:
    """Return the next frontier of the search.

    Every neighbor is in either the next frontier or the previous one (`behind`), so only the
    previous frontier needs to be excluded.
    """
    neighbors = (
        edges.join(frontier, source_key)
        .groupBy(target_key)
        .agg(F.min("leader_id").alias("leader_id"))
    )
    return materialize(neighbors.join(behind, target_key, "left_anti"))
