"""Block-partitioned top-k search of integer vectors for a set of queries.

Vectors and queries are hash-partitioned into blocks by id, so a label or vector that makes up a
third of the rows causes no skew. Each task searches one vector block for one query block and emits
only the top k per query. Query blocks run sequentially, so the shuffle files never hold much more
than twice the vector data. Scoring is defined by the calling operator.

The following applies to every operator that uses this search:

- A component x is quantised to floor(scale * x), and shorter vectors are zero-padded.
- Null vectors and vectors with a null or non-finite component are excluded. Zero and empty
  vectors are included and score 0.
- A query never matches its own id, and ties go to the smaller id.
- If the norms of two vectors are so large that their score might overflow a bigint, an error is
  raised to avoid an incorrect ranking.
- See `carrel.llm.corpus` for the handling of null or duplicate ids, extra columns and empty tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import deduplicate_by_key
from carrel.llm.segments import Summary, build_summaries
from carrel.operators.core.joins import get_shuffle_partitions, top_per_group, union_all
from carrel.sources.scratch import materialize, short_lived_shuffles

SCALE = 256

# Exclusive lower and upper bounds on all scores.
LOWEST, HIGHEST = -(1 << 62), 1 << 62

# Approximate maximum components per block. Blocks shrink to use every shuffle partition, but not
# below MIN_BLOCK_ROWS, because the pruning thresholds reset in each block.
BLOCK_COMPONENTS = 2_000_000
MIN_BLOCK_ROWS = 256

# Batch sizes within a task for comparing queries with vectors and for scoring pairs.
QUERY_BATCH_SIZE = 128
VECTOR_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 512

# A query has one `slot` for each of its top-k lists.
_CANDIDATE_SCHEMA = "query_id bigint, slot bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Vectors:
    """A batch of rows in ascending id order, with components, squared norms and segment summaries."""

    rows: pa.Table
    ids: np.ndarray
    components: np.ndarray
    squares: np.ndarray
    levels: list[Summary]

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "Vectors":
        components = np.zeros((len(table), dimensions), np.int64)
        sizes = pc.list_value_length(table["components"]).to_numpy()
        present_mask = np.arange(dimensions) < sizes[:, None]
        components[present_mask] = pc.list_flatten(table["components"]).to_numpy()
        squared_norms = np.square(components, dtype=float).sum(axis=1)
        return cls(
            table,
            table["id"].to_numpy(),
            components,
            squared_norms,
            build_summaries(components),
        )


class TopKAccumulator:
    """Tracks the top `k` vectors in several lists. Vectors must arrive in ascending id order.

    `bars` holds each list's threshold: the minimum score a new vector needs to enter it.
    """

    def __init__(self, k: int, min_scores: np.ndarray) -> None:
        self.k, self.bars = k, min_scores.copy()
        self.lists = self.ids = self.scores = np.empty(0, np.int64)

    def offer(
        self, list_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top-k lists. `list_indices` index the flattened `bars`."""
        meets_threshold = scores >= self.bars.flat[list_indices]
        list_indices, ids, scores = (
            np.concatenate([current, new[meets_threshold]])
            for current, new in (
                (self.lists, list_indices),
                (self.ids, ids),
                (self.scores, scores),
            )
        )
        order = np.lexsort((ids, -scores, list_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            list_indices[order], list_indices[order]
        )
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.lists, self.ids, self.scores = (
            list_indices[top_k],
            ids[top_k],
            scores[top_k],
        )
        # Later vectors have larger ids and lose ties, so requiring a higher score prunes duplicates.
        self.bars.flat[list_indices[kth]] = scores[kth] + 1


SearchFunction = Callable[[Vectors, list[Vectors]], TopKAccumulator]


def quantise_embeddings(
    df: DataFrame, scale: int = SCALE, **extra_columns: Column
) -> DataFrame:
    """Return the `id`, integer `components` and any `extra_columns` for each valid `embedding`."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (
        deduplicate_by_key(df, "vec_id")
        .filter(is_finite)
        .select(
            F.col("vec_id").cast("bigint").alias("id"),
            components.alias("components"),
            *[column.alias(name) for name, column in extra_columns.items()],
        )
    )


def search_blocks(
    vectors: DataFrame, queries: DataFrame, k: int, search_fn: SearchFunction
) -> DataFrame:
    """Return the top `k` per list as `query_id`, `slot`, `vec_id`, `score` and a 1-based `rank`.

    Both inputs must come from `quantise_embeddings` and are read several times. `search_fn` takes
    a query batch and a vector block split into batches in ascending id order. It returns a
    `TopKAccumulator` with one row of `bars` per query.
    """
    if k < 1:
        raise ValueError("a list holds at least one vector")
    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("components")), F.lit(0))
    num_vectors, vector_dim = vectors.agg(*shape_aggs).first()
    num_queries, query_dim = queries.agg(*shape_aggs).first()
    dimensions = max(vector_dim, query_dim, 1)
    rows_per_block = ceil(BLOCK_COMPONENTS / dimensions)
    num_query_blocks = max(ceil(num_queries / rows_per_block), 1)
    parallelism = min(get_shuffle_partitions(vectors), num_vectors // MIN_BLOCK_ROWS)
    num_vector_blocks = max(ceil(num_vectors / rows_per_block), parallelism, 1)

    def search_group(table: pa.Table) -> pa.Table:
        return _search_block(table, dimensions, search_fn)

    def search_query_block(block_index: int) -> DataFrame:
        vector_rows = vectors.selectExpr(
            "*", "false AS asks", f"int(pmod(xxhash64(id), {num_vector_blocks})) block"
        )
        query_rows = queries.filter(
            f"pmod(xxhash64(id), {num_query_blocks}) = {block_index}"
        )
        query_rows = query_rows.selectExpr(
            "*", "true AS asks", f"explode(sequence(0, {num_vector_blocks - 1})) block"
        )
        # Blocks are small but compute-heavy, so their partitions must not be coalesced.
        combined = vector_rows.unionByName(
            query_rows, allowMissingColumns=True
        ).repartitionById(num_vector_blocks, "block")
        candidates = combined.groupBy("block").applyInArrow(
            search_group, _CANDIDATE_SCHEMA
        )
        top_k = top_per_group(
            candidates, ["query_id", "slot"], [F.desc("score"), "vec_id"], k
        )
        return materialize(top_k.withColumnRenamed("position", "rank"))

    with short_lived_shuffles(vectors.sparkSession):
        return union_all(map(search_query_block, range(num_query_blocks)))


def score_candidate_pairs(
    queries: Vectors,
    vectors: Vectors,
    candidate_mask: np.ndarray,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of the pairs in `candidate_mask`."""
    query_idx, vector_idx = np.nonzero(candidate_mask)
    if (
        queries.squares[query_idx] * vectors.squares[vector_idx]
        >= float(HIGHEST // 2) ** 2
    ).any():
        raise OverflowError(
            "these vectors are too long for their scores to fit a bigint"
        )
    scores = np.empty(len(query_idx), np.int64)
    for batch in (
        slice(start, start + PAIR_BATCH_SIZE)
        for start in range(0, len(query_idx), PAIR_BATCH_SIZE)
    ):
        query_components = queries.components.take(query_idx[batch], axis=0)
        scores[batch] = score_fn(
            query_components, vectors.components.take(vector_idx[batch], axis=0)
        )
    return query_idx, vector_idx, scores


def _search_block(
    table: pa.Table, dimensions: int, search_fn: SearchFunction
) -> pa.Table:
    """Search one block. Summaries are larger than their vectors, so are built here, not shuffled."""
    query_rows = table.filter(table["asks"])
    vector_rows = table.filter(pc.invert(table["asks"])).sort_by("id")

    # Start with small batches so that few pairs are scored before pruning thresholds exist.
    vector_batches, start = [], 0
    while start < len(vector_rows):
        batch_size = min(max(start, VECTOR_BATCH_SIZE // 8), VECTOR_BATCH_SIZE)
        vector_batches.append(
            Vectors.of(vector_rows.slice(start, batch_size), dimensions)
        )
        start += batch_size

    results = [np.empty((4, 0), np.int64)]
    for start in range(0, len(query_rows), QUERY_BATCH_SIZE):
        queries = Vectors.of(query_rows.slice(start, QUERY_BATCH_SIZE), dimensions)
        top_k = search_fn(queries, vector_batches)
        query_idx, slots = np.unravel_index(top_k.lists, top_k.bars.shape)
        results.append(
            np.stack([queries.ids[query_idx], slots, top_k.ids, top_k.scores])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "slot", "vec_id", "score"])
