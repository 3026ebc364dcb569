"""Near-duplicate detection using SimHash and meet-in-the-middle candidate generation.

Two fingerprints within Hamming distance r are both within ceil(r / 2) of some midpoint. Each
distinct fingerprint is therefore expanded to all variants within that radius, and fingerprints that
share a variant are compared. Fingerprints are deduplicated first, so each variant's bucket is
bounded by the size of the Hamming ball (65 for r = 2), regardless of the corpus.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from carrel.llm.corpus import as_bytes, deduplicate_by_key, texts
from carrel.operators.core.components import connected_components
from carrel.operators.core.joins import lookup_join, with_join_hint
from carrel.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Beyond this distance a fingerprint would have over 40,000 variants.
MAX_SUPPORTED_DISTANCE = 4


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `doc_id` and 64-bit SimHash `fingerprint` as a signed bigint.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text shorter than
    `shingle_words` forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text, shingle_words)
                for text in as_bytes(batch["text"])
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(fingerprints, "int64")
            )

    return texts(docs).mapInArrow(
        fingerprint_partition, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    labeled with its smallest `doc_id`. Null, empty and blank texts share fingerprint zero, which is
    linked like any other. See `carrel.llm.corpus` for null or duplicate ids, long texts, extra
    columns and empty tables.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    linked = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    component_labels = linked.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    linked_labels = lookup_join(linked, component_labels, ["component"]).select(
        "fingerprint", "linked_id"
    )
    fingerprint_labels = distinct_fingerprints.join(
        linked_labels, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return lookup_join(fingerprints, fingerprint_labels, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, **settings)
    duplicate_ids = materialize(
        groups.filter("doc_id <> component_id").select("doc_id")
    )
    docs = deduplicate_by_key(docs)
    return docs.join(
        with_join_hint(duplicate_ids), docs.doc_id == duplicate_ids.doc_id, "left_anti"
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return enough edges (a, b) to connect every pair of fingerprints within `max_distance`.

    Fingerprints that share a variant are paired only with the one nearest to that variant. At the
    midpoint of a matching pair, the nearest fingerprint is within `max_distance` of both, so the
    pair stays connected through it.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    ]
    flip_mask = F.col("flip")
    variant = F.col("variant")
    variants = distinct_fingerprints.select(
        "fingerprint",
        F.explode(F.lit(np.array(flip_masks, np.uint64).view(np.int64))).alias("flip"),
    ).select(F.col("fingerprint").bitwiseXOR(flip_mask).alias("variant"), flip_mask)
    nearest_mask = F.first(flip_mask).over(
        Window.partitionBy(variant).orderBy(F.bit_count(flip_mask), flip_mask)
    )
    endpoints = variant.bitwiseXOR(flip_mask), variant.bitwiseXOR(F.col("nearest"))
    return (
        variants.withColumn("nearest", nearest_mask)
        .filter("flip <> nearest")
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)
