"""Members who borrow from the same categories.

One category may be read by most members, so the number of pairs is quadratic in the number of
members. The count functions cover every member without generating pairs; pair generation is
intended for a selected subset of members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import (
    lookup_join,
    get_shuffle_partitions,
    with_join_hint,
    top_per_group,
)
from carrel.sources.scratch import materialize

# Anchors are replicated to every shard, so smaller shards are not worth the overhead.
MIN_SHARD_READERS = 1_000

# Sketches have 2**14 registers, for a standard error of about 0.8%, and take about 8 KB each.
SKETCH_BITS = 14

# Up to this many sketches (about 16 MB) are broadcast instead of joined.
MAX_BROADCAST_SKETCHES = 2_000


def _get_category_readers(
    loans: DataFrame, members: DataFrame, books: DataFrame
) -> DataFrame:
    """Return `first_name` and `loan_count` for each known member and non-null category they read."""
    return (
        loans.join(books.filter(F.col("category").isNotNull()), "book_id")
        .groupBy("member_id", "category")
        .agg(F.count("*").alias("loan_count"))
        .join(members.select("member_id", "first_name"), "member_id")
    )


def same_category_pairs(
    loans: DataFrame,
    members: DataFrame,
    books: DataFrame,
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Return one row per anchor member, other member and category they have in common.

    `anchors` holds `member_id` values and defaults to all members. The join is salted to avoid
    skew: each category's readers are hashed into shards, and its anchors are replicated to each.
    """
    readers = materialize(
        _get_category_readers(loans, members, books).drop("loan_count")
    )
    anchor_readers = readers
    if anchors is not None:
        anchor_readers = readers.join(
            anchors.select("member_id").distinct(), "member_id", "left_semi"
        )
    num_shards = min(
        readers.count() // MIN_SHARD_READERS + 1, get_shuffle_partitions(readers)
    )
    replicated_anchors = anchor_readers.select(
        F.col("member_id").alias("member1_id"),
        F.col("first_name").alias("member1_name"),
        "category",
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard"),
    )
    salted_readers = readers.select(
        F.col("member_id").alias("member2_id"),
        F.col("first_name").alias("member2_name"),
        "category",
        F.pmod(F.hash("member_id"), F.lit(num_shards)).alias("shard"),
    )
    return (
        replicated_anchors.join(salted_readers, ["category", "shard"])
        .filter(F.col("member1_id") != F.col("member2_id"))
        .select("member1_id", "member1_name", "member2_id", "member2_name", "category")
    )


def same_category_peer_counts(
    loans: DataFrame, members: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the peer count and the peer with the most loans for each member and category read."""
    readers = materialize(
        _get_category_readers(loans, members, books).drop("first_name")
    )
    peer_counts = readers.groupBy("category").agg(
        (F.count("*") - 1).alias("peer_count")
    )
    top_readers = (
        top_per_group(readers, ["category"], [F.desc("loan_count"), "member_id"], 2)
        .groupBy("category")
        .agg(
            F.max(F.when(F.col("position") == 1, F.col("member_id"))).alias("busiest"),
            F.max(F.when(F.col("position") == 2, F.col("member_id"))).alias(
                "runner_up"
            ),
        )
    )
    is_top_reader = F.col("member_id") == F.col("busiest")
    top_peer = F.when(is_top_reader, F.col("runner_up")).otherwise(F.col("busiest"))
    return lookup_join(
        readers, with_join_hint(peer_counts.join(top_readers, "category")), ["category"]
    ).select(
        "member_id",
        "category",
        "loan_count",
        "peer_count",
        top_peer.alias("top_peer_id"),
    )


def estimate_peer_reach(
    loans: DataFrame,
    members: DataFrame,
    books: DataFrame,
    max_broadcast_sketches: int = MAX_BROADCAST_SKETCHES,
) -> DataFrame:
    """Estimate how many other members share at least one category with each reader.

    Builds a HyperLogLog sketch of each category's readers. The sketches are merged once per
    distinct set of categories, so members who read the same set get the same estimate.
    """
    member_categories = materialize(
        _get_category_readers(loans, members, books)
        .groupBy("member_id")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    )
    sketches = materialize(
        member_categories.select("member_id", F.explode("categories").alias("category"))
        .groupBy("category")
        .agg(F.hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"))
    )
    # The rows are small but expensive to process, so partitions must not be coalesced by size.
    category_sets = (
        member_categories.select("categories")
        .distinct()
        .repartition(get_shuffle_partitions(member_categories))
    )
    if sketches.count() <= max_broadcast_sketches:
        merged_sketches = _merge_sketches_by_lookup(category_sets, sketches)
    else:
        merged_sketches = _merge_sketches_by_join(category_sets, sketches)
    peer_estimate = F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(0))
    reach = merged_sketches.select(
        F.to_json("categories").alias("taste"), peer_estimate.alias("peers")
    )
    readers = member_categories.select(
        "member_id",
        F.size("categories").cast("bigint").alias("category_count"),
        F.to_json("categories").alias("taste"),
    )
    return lookup_join(readers, reach, ["taste"]).drop("taste")


def _merge_sketches_by_lookup(
    category_sets: DataFrame, sketches: DataFrame
) -> DataFrame:
    sketch_lookup = sketches.agg(
        F.map_from_entries(F.collect_list(F.struct("category", "sketch")))
    )
    sketch_by_category = F.col("sketch_of")
    merged_sketch = F.aggregate(
        F.slice("categories", 2, F.size("categories")),
        sketch_by_category[F.col("categories")[0]],
        lambda acc, category: F.hll_union(acc, sketch_by_category[category]),
    )
    return category_sets.withColumn("sketch_of", sketch_lookup.scalar()).select(
        "categories", merged_sketch.alias("sketch")
    )


def _merge_sketches_by_join(category_sets: DataFrame, sketches: DataFrame) -> DataFrame:
    return (
        category_sets.withColumn("category", F.explode("categories"))
        .join(sketches, "category")
        .groupBy("categories")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
