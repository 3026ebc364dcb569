"""Maximum inner product search using multi-probe LSH and exact reranking.

Vectors are scaled into the unit ball and mapped onto the unit sphere with one extra coordinate, so
maximising the inner product with a query is equivalent to minimising distance. Low-norm vectors
would cluster at the pole, so each norm band is scaled and indexed separately (Yan, Li, Dai, Chen
and Cheng, "Norm-ranging LSH for maximum inner product search", 2018).

Each vector is assigned to one bucket per hash table, and a query is scored only against the buckets
it probes. Large buckets are split into tiles of bounded size, all of which are searched.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import deduplicate_by_key
from carrel.llm.spans import let
from carrel.llm.stable_hashing import HashTables
from carrel.operators.core.joins import lookup_join
from carrel.sources.scratch import materialize, release

# Approximate number of values (vector components and bucket ids) per task, and rows per tile side.
TASK_NUMBERS = 5_000_000
TILE_ROWS = 1_500
HASH_BATCH_SIZE = 512
MERGED_AT_ONCE = 256

# Maximum hash functions per table, and bucket width relative to the distance to a far neighbour.
MAX_HASHES = 24
RELATIVE_WIDTH = 3.0

# Norms are binned geometrically by NORM_STEP. A band spans a ratio of at most BAND_RATIO, and ends
# early if the next bin has over IMBALANCE_RATIO times as many vectors as the band. This keeps a few
# high-norm outliers from setting the scale for many vectors.
NORM_STEP = 1.02
BAND_RATIO = 1.25
IMBALANCE_RATIO = 8

_CANDIDATE_SCHEMA = (
    "query_id bigint, task bigint, n_scored bigint,"
    " found array<struct<cost: double, vec_id: bigint>>"
)


@dataclass(frozen=True)
class VectorSpace:
    """The number of `dimensions` and the maximum norm (`radius`) of a set of vectors."""

    dimensions: int
    radius: float

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
        rows = np.zeros((len(embeddings), self.dimensions))
        sizes = pc.list_value_length(embeddings).to_numpy()
        rows[np.arange(self.dimensions) < sizes[:, None]] = pc.list_flatten(
            embeddings
        ).to_numpy()
        return rows

    def vector_points(self, embeddings: pa.Array) -> np.ndarray:
        rows = self.matrix(embeddings) / self.radius
        return np.c_[rows, np.sqrt(np.maximum(1 - np.square(rows).sum(axis=1), 0))]

    def query_points(self, embeddings: pa.Array) -> np.ndarray:
        rows = self.matrix(embeddings)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return np.c_[
            rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros(len(rows))
        ]


@dataclass(frozen=True)
class NormBand:
    """The vector `space` and LSH `tables` for a group of vectors with similar norms."""

    space: VectorSpace
    tables: HashTables = HashTables()

    def buckets(self, embeddings: pa.Array) -> np.ndarray:
        return self.tables.buckets(self.space.vector_points(embeddings))

    def probed_buckets(self, embeddings: pa.Array) -> np.ndarray:
        return self.tables.probed_buckets(self.space.query_points(embeddings))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    tables: int = 12,
    probes: int = 32,
    recall: float = 0.96,
    tuning_queries: int = 200,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding` columns. The output has `query_id`, `rank` (1-based),
    `vec_id`, `score` and `n_scored`, the number of scores computed for the query. The score is the
    double-precision inner product, and ties go to the smaller id. A query never matches its own id.

    Each vector is indexed in `tables` hash tables for its norm band, and a query checks `probes`
    buckets per table. Each band uses the most selective hashing that still reaches `recall` against
    brute force on a sample of at most `tuning_queries` queries. If none does, the band becomes a
    single bucket and is searched exactly. High-norm bands are searched first, and a query skips
    bands whose norms are too small to improve its results. Queries with fewer than `k` results fall
    back to exact search, which returns every eligible vector if there are at most `k`.

    Vectors that are null, empty or all zero, or contain a null or non-finite component, are
    dropped. Vectors with fewer dimensions are zero-padded. See `carrel.llm.corpus` for the handling
    of null or duplicate ids, extra columns and empty tables.
    """
    vectors, queries = materialize(_filter_valid_vectors(vectors)), materialize(
        _filter_valid_vectors(queries)
    )
    spaces = _compute_band_spaces(vectors, queries)
    radii = F.lit([space.radius for space in spaces])
    vectors = vectors.withColumn(
        "band", F.size(F.filter(radii, lambda r: r >= F.col("norm"))) - 1
    )

    def search_exact(query_df: DataFrame) -> DataFrame:
        single_band_inputs = vectors.withColumn("band", F.lit(0)), query_df.withColumn(
            "bands", F.lit([0])
        )
        return _search_bands([NormBand(spaces[0])], k, *single_band_inputs)

    sample = materialize(queries.orderBy(F.xxhash64("id")).limit(tuning_queries))
    ground_truth = search_exact(sample).select(
        "query_id", F.explode("found.vec_id").alias("id")
    )
    labelled_queries = ground_truth.join(
        sample.selectExpr("id AS query_id", "embedding AS query"), "query_id"
    )
    pairs = (
        vectors.join(F.broadcast(labelled_queries), "id")
        .select("band", "query", "embedding")
        .toArrow()
    )
    neighbour_counts = np.bincount(pairs["band"].to_numpy(), minlength=len(spaces))
    tuned_tables = [
        _tune_hash_tables(
            space,
            pairs.filter(pc.equal(pairs["band"], band_id)),
            tables,
            probes,
            recall,
        )
        for band_id, space in enumerate(spaces)
    ]
    # Bands with no ground-truth neighbours reuse the hash tables of the band with the most.
    tuned_tables = [
        index if count else tuned_tables[neighbour_counts.argmax()]
        for index, count in zip(tuned_tables, neighbour_counts)
    ]
    bands = list(map(NormBand, spaces, tuned_tables))

    # Start with the highest-norm bands that together hold half of the ground-truth neighbours.
    n_initial_bands = (
        int(np.searchsorted(neighbour_counts.cumsum(), neighbour_counts.sum() / 2)) + 1
    )
    results = _search_bands(
        bands,
        k,
        vectors,
        queries.withColumn("bands", F.lit(list(range(n_initial_bands)))),
    )
    if n_initial_bands < len(bands):
        kth_score = -F.get("found", k - 1).cost
        candidate_bands = F.filter(
            F.lit(list(range(n_initial_bands, len(bands)))),
            lambda band: F.isnull(kth_score)
            | (radii[band] * F.col("norm") * (1 + 1e-9) >= kth_score),
        )
        second_pass_queries = queries.join(
            results, F.col("id") == F.col("query_id"), "left"
        )
        second_pass_queries = materialize(
            second_pass_queries.select(*queries.columns, candidate_bands.alias("bands"))
        )
        combined = results.union(_search_bands(bands, k, vectors, second_pass_queries))
        results = materialize(
            _merge_candidates(combined.withColumn("task", F.lit(0)), 2, k)
        )

    results = results.filter(F.size("found") == k)
    fallback_queries = queries.join(
        results.select(F.col("query_id").alias("id")), "id", "left_anti"
    )
    if not fallback_queries.isEmpty():
        results = results.unionByName(search_exact(materialize(fallback_queries)))
    return results.select("*", F.posexplode("found").alias("place", "near")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "near.vec_id",
        (0 - F.col("near.cost")).alias("score"),
        "n_scored",
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return (
        deduplicate_by_key(rows, "vec_id")
        .filter(is_finite & F.exists("embedding", lambda x: x != 0))
        .select(
            F.col("vec_id").cast("bigint").alias("id"), "embedding", norm.alias("norm")
        )
    )


def _compute_band_spaces(vectors: DataFrame, queries: DataFrame) -> list[VectorSpace]:
    """Return the vector space of each norm band, in descending order of radius.

    The norm histogram is safe to collect because doubles span only about 70,000 bins.
    """
    dimensions = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    norm_bins = vectors.groupBy(F.round(F.log(NORM_STEP, "norm"))).agg(
        F.max("norm"), F.count("*")
    )
    radii, band_size = [], 0
    for _, max_norm, count in sorted(norm_bins.collect(), reverse=True):
        if count > IMBALANCE_RATIO * band_size or max_norm * BAND_RATIO < radii[-1]:
            radii, band_size = [*radii, max_norm], 0
        band_size += count
    return [VectorSpace(dimensions, radius) for radius in radii or [1.0]]


def _tune_hash_tables(
    space: VectorSpace, pairs: pa.Table, tables: int, probes: int, recall: float
) -> HashTables:
    """Return the most selective hash tables that reach `recall` on the ground-truth pairs."""
    if not len(pairs):
        return HashTables()
    query_points = space.query_points(pairs["query"])
    neighbour_points = space.vector_points(pairs["embedding"])
    distance_quantile = np.quantile(
        np.linalg.norm(query_points - neighbour_points, axis=1), recall
    )
    unique_queries, query_idx = np.unique(query_points, axis=0, return_inverse=True)
    for n_hashes in range(MAX_HASHES, 0, -1):
        index = HashTables(
            tables,
            n_hashes,
            RELATIVE_WIDTH * max(float(distance_quantile), 1e-6),
            probes,
        )
        collisions = (
            index.probed_buckets(unique_queries)[query_idx]
            == index.buckets(neighbour_points)[..., None]
        )
        if collisions.any(axis=(1, 2)).mean() >= recall:
            return index
    return HashTables()


def _search_bands(
    bands: Sequence[NormBand], k: int, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the top `k` candidates per `query_id` as a `found` array of (cost, vec_id).

    `vectors` has a `band` index column, and `queries` has a `bands` array of indices to search.
    Queries that probe only empty buckets are omitted.
    """
    space = bands[0].space
    query_bands = queries.withColumn("band", F.explode("bands"))
    in_searched_band = F.col("band").isin(
        query_bands.agg(F.collect_set("band")).first()[0]
    )
    vector_buckets = _assign_buckets(
        vectors.filter(in_searched_band), [band.buckets for band in bands]
    )
    query_buckets = _assign_buckets(
        query_bands, [band.probed_buckets for band in bands]
    )

    task_rows = ceil(TASK_NUMBERS / (space.dimensions + 16))
    tile_rows = min(TILE_ROWS, ceil(task_rows / 4))
    counts = [
        df.groupBy("bucket").agg(F.count("*").alias(name))
        for name, df in (("entries", vector_buckets), ("visits", query_buckets))
    ]
    bucket_sizes = materialize(counts[0].join(counts[1], "bucket"))
    vector_splits, query_splits = (
        F.ceil(F.col(name) / tile_rows) for name in ("entries", "visits")
    )
    shuffle_rows = bucket_sizes.agg(
        F.sum(F.col("entries") * query_splits + F.col("visits") * vector_splits)
    ).first()[0]
    n_tasks = ceil((shuffle_rows or 1) / task_rows)

    def assign_to_tasks(
        assignments: DataFrame,
        rows: DataFrame,
        n_replicas: Column,
        *tile_coords: Column,
    ) -> DataFrame:
        """Replicate each row once per task that processes any of its tiles."""
        replicated = lookup_join(assignments, bucket_sizes, ["bucket"]).withColumn(
            "copy", F.explode(F.sequence(F.lit(0).cast("bigint"), n_replicas - 1))
        )
        return (
            replicated.select("id", F.xxhash64("bucket", *tile_coords).alias("tile"))
            .groupBy("id", F.pmod("tile", F.lit(n_tasks)).alias("task"))
            .agg(F.collect_list("tile").alias("tiles"))
            .join(rows.select("id", "embedding"), "id")
        )

    id_hash, replica = F.xxhash64("id"), F.col("copy")
    task_vectors = assign_to_tasks(
        vector_buckets,
        vectors.filter(in_searched_band),
        query_splits,
        F.pmod(id_hash, vector_splits),
        replica,
    )
    task_queries = assign_to_tasks(
        query_buckets, queries, vector_splits, replica, F.pmod(id_hash, query_splits)
    )
    combined = task_vectors.withColumn("asks", F.lit(False)).union(
        task_queries.withColumn("asks", F.lit(True))
    )
    candidates = combined.groupBy("task").applyInArrow(
        lambda rows: _rerank(space, k, rows), _CANDIDATE_SCHEMA
    )
    candidates = materialize(_merge_candidates(candidates, n_tasks, k))
    release(vector_buckets, query_buckets, bucket_sizes)
    return candidates


def _assign_buckets(
    rows: DataFrame, band_hashers: Sequence[Callable[[pa.Array], np.ndarray]]
) -> DataFrame:
    """Materialize an (id, bucket) row for each bucket an input row hashes to in its `band`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band in batch["band"].unique().to_pylist():
                band_rows = batch.filter(pc.equal(batch["band"], band))
                for start in range(0, len(band_rows), HASH_BATCH_SIZE):
                    chunk = band_rows.slice(start, HASH_BATCH_SIZE)
                    buckets = band_hashers[band](chunk["embedding"]) ^ band
                    ids = np.repeat(chunk["id"].to_numpy(), buckets[0].size)
                    yield pa.record_batch({"id": ids, "bucket": buckets.ravel()})

    assignments = rows.select("id", "band", "embedding").mapInArrow(
        hash_batches, "id bigint, bucket bigint"
    )
    return materialize(assignments)


def _rerank(space: VectorSpace, k: int, rows: pa.Table) -> pa.Table:
    """Compute exact scores for each tile in a task and keep each query's top `k` across tiles."""
    vector_rows = rows.filter(pc.invert(rows["asks"])).sort_by("id")
    query_rows = rows.filter(rows["asks"])
    vectors = space.matrix(vector_rows["embedding"])
    queries = space.matrix(query_rows["embedding"])
    vec_ids = vector_rows["id"].to_numpy()
    vectors_by_tile = _group_indices_by_tile(vector_rows)

    # Track an upper bound on each query's (k + 1)-th lowest cost. The extra one allows a self-match.
    cost_bounds = np.full(len(query_rows), np.inf)
    n_scored = np.zeros(len(query_rows), np.int64)
    candidates = [(np.empty(0, np.int64), np.empty(0), vec_ids[:0])]
    for tile, tile_query_idx in _group_indices_by_tile(query_rows).items():
        tile_vector_idx = vectors_by_tile.get(tile, tile_query_idx[:0])
        n_scored[tile_query_idx] += len(tile_vector_idx)
        # Unlike matmul, einsum rounds consistently, so identical vectors get identical scores.
        costs = 0 - np.einsum(
            "qd,vd->qv", queries[tile_query_idx], vectors[tile_vector_idx]
        )
        if len(tile_vector_idx) > k:
            cost_bounds[tile_query_idx] = np.minimum(
                cost_bounds[tile_query_idx], np.partition(costs, k, axis=1)[:, k]
            )
        row, column = np.nonzero(costs <= cost_bounds[tile_query_idx, None])
        tile_candidates = (
            tile_query_idx[row],
            costs[row, column],
            vec_ids[tile_vector_idx[column]],
        )
        has_ties = len(row) > (k + 1) * len(tile_query_idx)
        candidates.append(
            _top_k_by_cost(k + 1, *tile_candidates) if has_ties else tile_candidates
        )

    query_idx, cost, vec_id = map(np.concatenate, zip(*candidates))
    keep_mask = (cost <= cost_bounds[query_idx]) & (
        vec_id != query_rows["id"].to_numpy()[query_idx]
    )
    query_idx, cost, vec_id = _top_k_by_cost(
        k, query_idx[keep_mask], cost[keep_mask], vec_id[keep_mask]
    )
    top_k = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(query_rows) + 1)),
        pa.StructArray.from_arrays([cost, vec_id], ["cost", "vec_id"]),
    )
    columns = {
        "query_id": query_rows["id"],
        "task": query_rows["task"],
        "n_scored": n_scored,
        "found": top_k,
    }
    return pa.table(columns)


def _group_indices_by_tile(rows: pa.Table) -> dict[int, np.ndarray]:
    """Map each tile id to the indices of its rows."""
    tiles = rows["tiles"].combine_chunks()
    order = np.argsort(tiles.flatten().to_numpy(), kind="stable")
    tile_ids, starts = np.unique(tiles.flatten().to_numpy()[order], return_index=True)
    row_idx = pc.list_parent_indices(tiles).to_numpy()[order]
    return dict(zip(tile_ids.tolist(), np.split(row_idx, starts[1:])))


def _top_k_by_cost(
    k: int, query_idx: np.ndarray, cost: np.ndarray, vec_id: np.ndarray
) -> list[np.ndarray]:
    """Return the `k` lowest-cost distinct candidates per query, sorted by query, cost and id."""
    order = np.lexsort((vec_id, cost, query_idx))
    is_duplicate = (np.diff(query_idx[order]) == 0) & (np.diff(vec_id[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return [column[order[rank < k]] for column in (query_idx, cost, vec_id)]


def _merge_candidates(found: DataFrame, n_tasks: int, k: int) -> DataFrame:
    """Tree-aggregate per-task candidates into one top-`k` list per query, with bounded fan-in."""

    def take_distinct_top_k(candidates: Column) -> Column:
        return let(
            candidates.vec_id,
            lambda ids: F.transform(
                F.slice(F.array_distinct(ids), 1, k),
                lambda vec_id: F.element_at(
                    candidates, F.array_position(ids, vec_id).cast("int")
                ),
            ),
        )

    merged = let(F.sort_array(F.flatten(F.collect_list("found"))), take_distinct_top_k)
    while n_tasks > 1:
        parent_task = F.floor(F.col("task") / MERGED_AT_ONCE).alias("task")
        found = found.groupBy("query_id", parent_task).agg(
            F.sum("n_scored").alias("n_scored"), merged.alias("found")
        )
        n_tasks = ceil(n_tasks / MERGED_AT_ONCE)
    return found.drop("task")
