"""Pack document pieces into as few training sequences as possible.

The packing plan depends only on the length histogram, whose size scales with the sequence length
rather than the corpus (Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination", 2021). All patterns of up to three lengths that exactly fill a sequence are
enumerated, and non-negative least squares gives a repeat count for each. The counts are rounded,
and the remaining pieces are packed with best-fit decreasing. Each piece is then assigned to a slot
by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel.llm.tokenizing import SEQUENCE_TOKENS
from carrel.sources.scratch import materialize

# There are about capacity^2 / 12 patterns: 350,000 for 2,048 tokens, and 5.6 million at this limit.
MAX_CAPACITY = 8192
FIT_STEPS = 200

# Ranking within a length is salted: the minimum number of salt buckets (lanes), and pieces per bucket.
MIN_LANES = 256
LANE_PIECES = 1_000_000

# A Pattern lists a sequence's (length, piece count) pairs. A Plan gives each one a sequence count.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, preserving its other columns.

    `pieces` has one row per `doc_id` and `piece`, with a `length` from 1 to `capacity`, as produced
    by `tokenize`. Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of
    equal length are ordered by a hash of their ids, so the result is deterministic. Existing
    `sequence_id` and `offset` columns are overwritten. Empty input produces empty output.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_index(plan_sequences(histogram))
    )
    rank_offsets = np.cumsum(histogram) - histogram

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_piece, first_sequence, first_offset, pieces_per_sequence = (
            broadcast_slots.value
        )
        for batch in batches:
            length = batch["length"].to_numpy()
            global_rank = rank_offsets[length] + batch["rank"].to_numpy()
            slot = np.searchsorted(first_piece, global_rank, side="right") - 1
            repeat_idx, position = np.divmod(
                global_rank - first_piece[slot], pieces_per_sequence[slot]
            )
            yield (
                batch.select(["doc_id", "piece"])
                .append_column(
                    "sequence_id", pa.array(first_sequence[slot] + repeat_idx)
                )
                .append_column(
                    "offset", pa.array(first_offset[slot] + position * length)
                )
            )

    ranked = _rank_within_length(
        pieces, max(MIN_LANES, int(histogram.max()) // LANE_PIECES)
    )
    assignments = ranked.mapInArrow(
        assign_slots, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    )
    # Assignments have a row per piece, so never broadcast them. A shuffle hash join avoids a sort.
    return pieces.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id` with `ids`, `doc_ids` and `lengths`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Build a plan that packs exactly `histogram[n]` pieces of each length n.

    The sequence capacity is the last index of the histogram.
    """
    patterns = enumerate_full_patterns(histogram)
    # Round the cumulative sum rather than each count, so the many small counts don't round to zero.
    cumulative_repeats = np.round(np.cumsum(fit_repeats(patterns, histogram))).astype(
        np.int64
    )
    repeats = np.diff(cumulative_repeats, prepend=0)

    plan, remaining = [], histogram.tolist()
    for lengths, target_count in zip(
        patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        pattern = tuple(Counter(filter(None, lengths)).items())
        if count := min(
            target_count,
            *(remaining[length] // n_pieces for length, n_pieces in pattern),
        ):
            plan.append((pattern, count))
            for length, n_pieces in pattern:
                remaining[length] -= n_pieces * count
    return plan + _best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all triples of observed lengths that exactly fill a sequence, one per column.

    A length of 0 marks an unused position.
    """
    capacity = len(histogram) - 1
    is_present = np.r_[True, histogram[1:] > 0]
    lengths = np.flatnonzero(is_present)
    patterns = []
    for longest in lengths[::-1]:
        remaining = capacity - longest
        middle = lengths[
            (lengths <= min(longest, remaining)) & (2 * lengths >= remaining)
        ]
        middle = middle[is_present[remaining - middle]]
        patterns.append(
            np.stack([np.full(len(middle), longest), middle, remaining - middle])
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent, with per-pattern step sizes scaled for stability.
    The few patterns of one or two pieces must absorb the histogram's peaks, so they get the largest
    steps.
    """

    def count_pieces_used(repeats: np.ndarray) -> np.ndarray:
        counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        return np.r_[0, counts[1:]]

    step_weights = np.where(patterns[2] == 0, 100.0, 1.0)
    step_sizes = step_weights / count_pieces_used(step_weights)[patterns].sum(axis=0)
    repeats = lookahead = np.zeros(patterns.shape[1])
    for iteration in range(FIT_STEPS):
        residual = histogram - count_pieces_used(lookahead)
        updated = np.maximum(lookahead + step_sizes * residual[patterns].sum(axis=0), 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _best_fit_decreasing(histogram: list[int]) -> Plan:
    """Run best-fit decreasing bin packing, batching sequences that share a pattern."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect_left(bins, (length,))
            empty_bins = (capacity, (), remaining)
            free_space, pattern, count = (
                bins.pop(best_idx) if best_idx < len(bins) else empty_bins
            )
            n_pieces = min(free_space // length, remaining)
            n_used = min(count, remaining // n_pieces)
            insort(
                bins,
                (
                    free_space - n_pieces * length,
                    (*pattern, (length, n_pieces)),
                    n_used,
                ),
            )
            if pattern and n_used < count:
                insort(bins, (free_space, pattern, count - n_used))
            remaining -= n_pieces * n_used
    return [(pattern, count) for _, pattern, count in bins]


def _build_slot_index(plan: Plan) -> tuple[np.ndarray, ...]:
    """Build lookup arrays for the plan's slots, sorted by piece length.

    Returns each slot's first piece rank, first sequence id, start offset and pieces per sequence.
    """
    slots, sequence_id = [], 0
    for pattern, count in plan:
        offset = 0
        for length, n_pieces in pattern:
            slots.append((length, sequence_id, offset, n_pieces, n_pieces * count))
            offset += length * n_pieces
        sequence_id += count
    _, sequence_ids, offsets, pieces_per_sequence, sizes = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    return np.cumsum(sizes) - sizes, sequence_ids, offsets, pieces_per_sequence


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Compute each piece's 0-based `rank` within its length, salting the window to handle skew."""
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts))
    salted = pieces.select("doc_id", "piece", "length", salt.alias("lane"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "doc_id", "piece", "length", (F.col("before") + local_rank - 1).alias("rank")
    )
