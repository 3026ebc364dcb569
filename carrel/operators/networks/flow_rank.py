"""PageRank over members' transitions from one borrowed book to the next.

Score distributed uniformly across all books (teleport and dangling mass) is routed through a virtual
node, the pool. Each iteration is then a single join and sum with no global total to collect, so
several iterations run as one query. Edges are cached pre-partitioned, so only the scores move.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import MAX_BROADCAST_BYTES, tasks_for
from carrel.operators.core.ordered import OrderedGroups
from carrel.operators.loans import OLDEST_FIRST
from carrel.sources.scratch import materialize, release

# Up to this many books, at about 40 bytes each, scores are broadcast to avoid a shuffle.
MAX_BROADCAST_BOOKS = MAX_BROADCAST_BYTES // 40

# Above that limit, a node's edges are split into shards of about this size and its score is
# replicated to each shard.
SHARD_LINKS = 50_000

# Each task emits one partial sum per destination node, so fewer tasks mean less shuffled data.
# Tasks therefore hold up to this many edges, regardless of the session's shuffle partitions.
EDGES_PER_TASK = 10_000_000

# Number of iterations between lineage truncations.
ITERATIONS_PER_QUERY = 6

# Book node ids start at 0, so this id cannot collide with them.
POOL_NODE_ID = -1


def compute_book_pagerank(
    books: DataFrame, loans: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each book's PageRank `score` after `iterations` from a uniform start. Scores sum to 1.

    A member's consecutive loans of two different books form an edge from the earlier book to the
    later one. A book with no outgoing edges distributes its score uniformly across all books.
    """
    book_count = books.count()
    if not book_count:
        return books.select("book_id", F.lit(0.0).alias("score"))
    transitions = _count_transitions(books, loans)
    nodes = _build_nodes(books, transitions)
    pool_shards = ceil(book_count / SHARD_LINKS)
    edges = _build_edges(nodes, transitions, book_count, pool_shards, damping)

    propagate = _propagate_by_shards
    partition_keys = ["source", "shard"]
    if book_count <= MAX_BROADCAST_BOOKS:
        propagate = _propagate_by_broadcast
        partition_keys = ["node"]
    edges = edges.repartition(
        tasks_for(edges, EDGES_PER_TASK), *partition_keys
    ).sortWithinPartitions(*partition_keys)
    try:
        edges.persist().count()
        # The pool starts with the entire score; one extra iteration distributes it uniformly.
        initial_scores_sql = f"VALUES ({POOL_NODE_ID}L, {pool_shards}L, 1D) AS start (node, shards, score)"
        checkpoint = scores = books.sparkSession.sql(initial_scores_sql)
        for remaining_iterations in range(iterations, -1, -1):
            scores = propagate(scores, edges)
            if remaining_iterations % ITERATIONS_PER_QUERY == 0:
                scores = materialize(scores)
                release(checkpoint)
                checkpoint = scores
    finally:
        edges.unpersist()
    return nodes.join(scores, "node").select("book_id", "score")


def _count_transitions(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Count members' transitions from `book_id` to `next_book_id`, returned as `weight`."""
    dated_loans = loans.select("member_id", "book_id", *OLDEST_FIRST).dropna()
    matched_loans = dated_loans.join(books, "book_id", "left_semi")
    return materialize(
        OrderedGroups.of(matched_loans, ["member_id"], OLDEST_FIRST, like=dated_loans)
        .previous("previous", "book_id")
        .rows.selectExpr("previous.book_id AS book_id", "book_id AS next_book_id")
        .filter("book_id <> next_book_id")
        .groupBy("book_id", "next_book_id")
        .agg(F.count("*").alias("weight"))
    )


def _build_nodes(books: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each book's `node` id, number of `shards` and `total` outgoing weight (null if none)."""
    outgoing = transitions.groupBy("book_id").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / SHARD_LINKS).alias("shards"),
    )
    nodes = (
        books.select("book_id").join(outgoing, "book_id", "left").fillna(1, ["shards"])
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _build_edges(
    nodes: DataFrame,
    transitions: DataFrame,
    book_count: int,
    pool_shards: int,
    damping: float,
) -> DataFrame:
    """Build edges with the `share` of the `source` score that passes to `node` in one iteration.

    Each edge belongs to one `shard` of its source and stores its destination's number of `shards`.
    """
    from_books = transitions.join(nodes, "book_id").select(
        F.col("node").alias("source"),
        F.pmod(F.xxhash64("next_book_id"), "shards").alias("shard"),
        F.col("next_book_id").alias("book_id"),
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    from_pool = nodes.select(
        F.lit(POOL_NODE_ID).alias("source"),
        F.pmod(F.xxhash64("book_id"), F.lit(pool_shards)).alias("shard"),
        "book_id",
        F.lit(1 / book_count).alias("share"),
    )
    to_books = from_books.unionByName(from_pool).join(nodes, "book_id")
    # The pool receives its fraction of a book's score in the same iteration as the book does, so it
    # redistributes that score in the next iteration, in sync with the book's own edges.
    teleport_probability = F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
    to_pool = (
        to_books.groupBy("source", "shard")
        .agg(F.sum(F.col("share") * teleport_probability).alias("share"))
        .withColumns({"node": F.lit(POOL_NODE_ID), "shards": F.lit(pool_shards)})
    )
    return materialize(to_books.select(to_pool.columns).unionByName(to_pool))


def _propagate_by_broadcast(scores: DataFrame, links: DataFrame) -> DataFrame:
    source_scores = F.broadcast(scores.selectExpr("node AS source", "score"))
    return (
        links.join(source_scores, "source")
        .groupBy("node")
        .agg(F.expr("sum(score * share) AS score"))
    )


def _propagate_by_shards(scores: DataFrame, links: DataFrame) -> DataFrame:
    shard = "explode(sequence(0L, shards - 1)) AS shard"
    source_scores = scores.selectExpr("node AS source", shard, "score")
    contributions = links.join(source_scores.hint("merge"), ["source", "shard"])
    return contributions.groupBy("node", "shards").agg(
        F.expr("sum(score * share) AS score")
    )
