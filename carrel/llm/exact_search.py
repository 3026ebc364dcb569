"""Exact maximum inner product search, using distance bounds to prune most candidates.

Since |q - v|^2 = |q|^2 + |v|^2 - 2 dot(q, v), a vector can enter a query's top k only if it is
within a certain distance of the query. The distance between two segment summaries is a lower bound
on the distance between their vectors, so a pair is pruned if its bound exceeds that limit at any
resolution. Exact distances are computed only for pairs that remain after the finest resolution.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from carrel.llm.segments import BOUND_TOLERANCE, masked_inner_products
from carrel.llm.vector_blocks import (
    LOWEST,
    SCALE,
    TopKAccumulator,
    Vectors,
    score_candidate_pairs,
    quantise_embeddings,
    search_blocks,
)
from carrel.sources.scratch import materialize


def find_top_k_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, *, scale: int = SCALE
) -> DataFrame:
    """Return up to `k` top vectors per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames have `vec_id` and `embedding`. The score is the inner product after quantising
    each component to floor(`scale` * x), with ties broken by the smaller id. Null and non-finite
    vectors are ignored; see `carrel.llm.vector_blocks` for details and other edge cases.
    """
    vectors, queries = (
        materialize(quantise_embeddings(df, scale)) for df in (vectors, queries)
    )
    top_k_df = search_blocks(vectors, queries, k, partial(nearest_in_block, k))
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def nearest_in_block(k: int, queries: Vectors, runs: list[Vectors]) -> TopKAccumulator:
    """Find the top `k` vectors in one block for each query."""
    top_k = TopKAccumulator(k, np.full((len(queries.ids), 1), LOWEST))
    query_sq_norms = _squared_norms(queries.components)
    for vectors in runs:
        candidate_mask = _get_candidate_mask(queries, vectors, top_k.bars)
        query_idx, vector_idx, sq_distances = score_candidate_pairs(
            queries,
            vectors,
            candidate_mask,
            lambda left, right: _squared_norms(left - right),
        )
        scores = (
            query_sq_norms[query_idx]
            + _squared_norms(vectors.components)[vector_idx]
            - sq_distances
        ) // 2
        top_k.offer(query_idx, vectors.ids[vector_idx], scores)
    return top_k


def _get_candidate_mask(
    queries: Vectors, vectors: Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that could meet the query's score threshold at every resolution."""
    sq_norm_sums = queries.squares[:, None] + vectors.squares
    max_sq_distances = sq_norm_sums * (1 + BOUND_TOLERANCE) - 2.0 * thresholds
    candidate_mask = queries.ids[:, None] != vectors.ids
    for query_level, vector_level in zip(queries.levels, vectors.levels):
        lower_bounds = sq_norm_sums - 2 * masked_inner_products(
            query_level.points, vector_level.points, candidate_mask
        )
        candidate_mask &= lower_bounds <= max_sq_distances
    return candidate_mask


def _squared_norms(components: np.ndarray) -> np.ndarray:
    """Compute exact squared norms. Integer overflow cancels out if the final score is in range."""
    return np.einsum("vd,vd->v", components, components)
