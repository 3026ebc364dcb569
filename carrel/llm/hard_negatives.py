"""Hard negative mining: find rows with a different label that score almost as high as a positive.

A negative qualifies if its score falls in a band below a positive's score. Segment summaries give
lower and upper bounds on every score, pruning both easy negatives and rows so close to the anchor
that they are probably mislabelled. The segments are refined progressively, and only pairs that
could still fall in a band are scored.
"""

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.segments import BOUND_TOLERANCE, masked_inner_products
from carrel.llm.vector_blocks import (
    HIGHEST,
    LOWEST,
    SCALE,
    TopKAccumulator,
    Vectors,
    score_candidate_pairs,
    quantise_embeddings,
    search_blocks,
)
from carrel.sources.scratch import materialize


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 3,
    percents: tuple[int, int] = (50, 95),
    scale: int = SCALE,
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with `rank` and both scores.

    Both DataFrames have `vec_id`, `embedding` and `label`. A score is the inner product with the
    anchor after quantising each component to floor(`scale` * x). Each anchor is paired with the top
    `positives` other rows that share its label. Each positive then gets the top `negatives` rows
    with a different label that score within the inclusive `percents` range of its score. Ranks are
    1-based, with ties broken by the smaller id.

    Anchors without a positive produce no rows, nor do positives with a negative score, whose band
    is empty. Rows with a null label or a null or non-finite vector are ignored; see
    `carrel.llm.vector_blocks` for other edge cases.
    """
    vectors, anchors = (
        materialize(
            quantise_embeddings(df, scale, label=F.col("label")).dropna(subset="label")
        )
        for df in (vectors, anchors)
    )

    def search_top_k(queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        return search_blocks(
            vectors, queries_df, k, partial(best_in_bands, k, same_label)
        )

    unbounded_df = anchors.withColumns(
        {"lows": F.lit([LOWEST]), "highs": F.lit([HIGHEST])}
    )
    ranked_matches = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    ).alias("matches")
    positives_df = materialize(
        search_top_k(unbounded_df, positives, True)
        .groupBy("query_id")
        .agg(ranked_matches)
    )

    min_percent, max_percent = percents
    bands_df = positives_df.select(
        F.col("query_id").alias("id"),
        F.transform(
            "matches.score", lambda score: -_floor_percent_of(-score, min_percent)
        ).alias("lows"),
        F.transform(
            "matches.score", lambda score: _floor_percent_of(score, max_percent)
        ).alias("highs"),
    )
    positive = F.get("matches", F.col("slot").cast("int"))
    return (
        search_top_k(anchors.join(bands_df, "id"), negatives, False)
        .join(positives_df, "query_id")
        .select(
            F.col("query_id").alias("anchor_id"),
            positive.vec_id.alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            positive.score.alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )


def best_in_bands(
    k: int, same_label: bool, anchors: Vectors, runs: list[Vectors]
) -> TopKAccumulator:
    """Find the top `k` vectors in one block for each anchor and score band (`lows` to `highs`)."""
    top_k = TopKAccumulator(k, _to_padded_matrix(anchors, "lows", HIGHEST))
    upper_bounds = _to_padded_matrix(anchors, "highs", LOWEST)
    labels = anchors.rows["label"].to_numpy()
    for vectors in runs:
        eligible_mask = (
            labels[:, None] == vectors.rows["label"].to_numpy()
        ) == same_label
        eligible_mask &= anchors.ids[:, None] != vectors.ids
        low, high = _get_candidate_score_range(top_k.bars, upper_bounds)
        candidate_mask = _prune_by_score_range(
            anchors, vectors, low[:, None], high[:, None], eligible_mask
        )
        anchor_idx, vector_idx, scores = score_candidate_pairs(
            anchors, vectors, candidate_mask, _inner_products
        )
        in_range_idx = np.flatnonzero(
            (low[anchor_idx] <= scores) & (scores <= high[anchor_idx])
        )
        pair_idx, band_idx = np.nonzero(
            scores[in_range_idx, None] <= upper_bounds[anchor_idx[in_range_idx]]
        )
        list_idx = anchor_idx[in_range_idx[pair_idx]] * upper_bounds.shape[1] + band_idx
        top_k.offer(
            list_idx,
            vectors.ids[vector_idx[in_range_idx[pair_idx]]],
            scores[in_range_idx[pair_idx]],
        )
    return top_k


def _inner_products(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.einsum("pd,pd->p", own, other)


def _get_candidate_score_range(
    thresholds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's minimum and maximum score that could still enter a top-k list."""
    is_open = thresholds <= upper_bounds
    high = np.where(is_open, upper_bounds, -np.inf).max(axis=1)
    return np.where(is_open, thresholds, np.inf).min(axis=1), np.where(
        high == HIGHEST, np.inf, high
    )


def _prune_by_score_range(
    anchors: Vectors,
    vectors: Vectors,
    low: np.ndarray,
    high: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Restrict `mask` to pairs whose bounds overlap the anchor's range at every resolution."""
    tolerance = np.outer(
        BOUND_TOLERANCE * np.sqrt(anchors.squares), np.sqrt(vectors.squares)
    )
    for anchor_level, vector_level in zip(anchors.levels, vectors.levels):
        centre = masked_inner_products(anchor_level.means, vector_level.means, mask)
        radius = (
            masked_inner_products(
                anchor_level.deviations, vector_level.deviations, mask
            )
            + tolerance
        )
        mask = mask & (centre + radius >= low) & (centre - radius <= high)
    return mask


def _to_padded_matrix(anchors: Vectors, column: str, fill_value: int) -> np.ndarray:
    """Convert a list column to a matrix, padding shorter lists with `fill_value`."""
    lengths = pc.list_value_length(anchors.rows[column]).to_numpy()
    matrix = np.full((len(lengths), lengths.max()), fill_value)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        anchors.rows[column]
    )
    return matrix


def _floor_percent_of(score: Column, percent: int) -> Column:
    """Compute floor(`score` * `percent` / 100) using exact decimal arithmetic."""
    return F.floor(score.cast("decimal(20,0)") * percent / 100).cast("bigint")
