"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from carrel.llm import near_duplicates, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    generate_text,
    write_tables,
)
from tests.support import rows


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_components_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    originals = [generate_text(rng, 400) for _ in range(4)]
    texts = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randint(0, 6))}"
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "an even tie here"]
    simhashes = dict(enumerate(map(fingerprint, texts)))
    near_pairs = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if hamming_distance(simhashes[a], simhashes[b]) <= 2
    ]
    labels = compute_reference_components(simhashes, near_pairs)
    assert any(
        hamming_distance(simhashes[doc_id], simhashes[label]) > 2
        for doc_id, label in labels.items()
    )

    folder = write_tables(tmp_path, documents=make_document_table(texts))
    actual = collect_by_id(
        queries.simhash_components(spark, folder), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{simhashes[doc_id]:016x}", labels[doc_id]) for doc_id in simhashes
    }
    deduplicated_df = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert collect_by_id(deduplicated_df, "text").keys() == set(labels.values())


@pytest.mark.parametrize("radius", range(5))
def test_edges_are_within_radius_and_connect_all_near_pairs(spark, radius):
    rng = random.Random(radius)
    simhashes = {0, -(2**63)}
    for _ in range(25):
        centre = rng.getrandbits(64)
        masks = (
            sum(1 << bit for bit in rng.sample(range(56, 64), n))
            for n in (0, 1, 2, 3, 4, 5)
        )
        simhashes |= {(centre ^ mask) - 2**63 for mask in masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in simhashes], "fingerprint bigint"
    )
    edges = rows(near_duplicates.find_near_duplicate_edges(fingerprints_df, radius))
    near_pairs = {
        (a, b)
        for a, b in combinations(sorted(simhashes), 2)
        if hamming_distance(a, b) <= radius
    }
    assert len(edges) == len(set(edges)) and set(edges) <= near_pairs
    assert compute_reference_components(
        simhashes, edges
    ) == compute_reference_components(simhashes, near_pairs)


def test_rejects_max_distance_with_too_many_variants(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicates.find_near_duplicate_groups(
            documents(spark, ["a"]), max_distance=5
        )
