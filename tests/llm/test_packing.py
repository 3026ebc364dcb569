"""Test tokenization against the reference tokenizer, and packing by round trip and against the lower bound."""

import json
import os
import random
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers

from carrel.llm import packing, queries
from carrel.llm.tokenizing import encodes_word_by_word, tokenize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_expected_pieces(
    texts: dict, tokenizer_path: str, max_tokens: int
) -> dict[tuple[int, int], bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = {}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            pieces[doc_id, piece] = np.array(
                ids[start : start + max_tokens], "<u4"
            ).tobytes()
    return pieces


def test_sample_packing_is_complete_contiguous_and_near_optimal(spark, small):
    texts = collect_by_id(queries.read_table(spark, small, "documents"), "text")
    expected = compute_expected_pieces(
        texts, get_tokenizer_path("word_bpe_49k.json"), 2048
    )
    actual = (
        queries.packed_pieces(spark, small).orderBy("sequence_id", "offset").collect()
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*key, 2048 * key[1], len(ids) // 4, crc32(ids))
        for key, ids in expected.items()
    )
    sequence_lengths = defaultdict(int)
    for row in actual:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 2048 + 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trip_preserves_all_pieces(spark, name):
    rng = random.Random(6)
    characters = "".join(EDGE_CASE_TEXTS[1:]) + "ÀÿßÉ.,;:!?'  "
    random_texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 80))) for _ in range(200)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_text(rng, 500),
                "a " * 31,
                *["same"] * 90,
            ]
        )
    )
    pieces = tokenize(documents(spark, texts), get_tokenizer_path(name), max_tokens=32)
    actual = []
    for _, ids, doc_ids, lengths in packing.assemble_sequences(
        packing.pack_pieces(pieces, 32)
    ).collect():
        assert len(ids) == 4 * sum(lengths) <= 4 * 32
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        actual += [(doc_id, part.tobytes()) for doc_id, part in zip(doc_ids, parts)]
    expected = compute_expected_pieces(texts, get_tokenizer_path(name), 32)
    assert sorted(actual) == sorted(
        (doc_id, ids) for (doc_id, _), ids in expected.items()
    )


def respell(tokenizer: Tokenizer) -> None:
    steps = [
        normalizers.NFC(),
        normalizers.Lowercase(),
        normalizers.Replace("our", "or"),
    ]
    tokenizer.normalizer = normalizers.Sequence(steps)


@pytest.mark.parametrize(
    "alter, by_words",
    [
        (lambda tokenizer: tokenizer.add_special_tokens(["[MASK]"]), True),
        (lambda tokenizer: tokenizer.add_tokens(["old town"]), False),
        (
            lambda tokenizer: tokenizer.add_tokens(
                [AddedToken("Harbour", normalized=False)]
            ),
            False,
        ),
        (respell, False),
    ],
    ids=["marker", "phrase", "cased word", "normaliser"],
)
def test_encodes_word_by_word_only_when_token_ids_are_unchanged(
    spark, tmp_path, alter, by_words
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    path = f"{tmp_path}/t.json"
    alter(tokenizer)
    tokenizer.save(path)
    assert encodes_word_by_word(json.loads(tokenizer.to_str())) == by_words

    texts = {0: "The Harbour of the old town, a[MASK] harbour [MASK]."}
    actual = collect_by_id(tokenize(documents(spark, texts), path), "ids")
    assert actual == {0: compute_expected_pieces(texts, path, 2048)[0, 0]}


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    counts=st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**10]), min_size=1, max_size=24)
)
def test_packing_plan_matches_length_histogram(counts):
    packed_counts = [0] * (len(counts) + 1)
    for pattern, count in packing.plan_sequences(np.array([0, *counts])):
        assert count > 0 and 0 < sum(
            length * num_pieces for length, num_pieces in pattern
        ) <= len(counts)
        for length, num_pieces in pattern:
            packed_counts[length] += num_pieces * count
    assert packed_counts == [0, *counts]


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    # Best-fit packing pairs the length-4 pieces and needs 350 sequences; 4 + 3 + 3 needs only 300.
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 600, 300
    assert packing.plan_sequences(histogram) == [(((4, 1), (3, 2)), 300)]


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.r_[0, np.random.default_rng(0).integers(50, 500, 12)]
    patterns = packing.enumerate_full_patterns(histogram)
    matrix = np.stack(
        [np.bincount(pattern, minlength=13)[1:] for pattern in patterns.T], axis=1
    )
    repeats = packing.fit_repeats(patterns, histogram)
    gradient = matrix.T @ (matrix @ repeats - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -10
        and np.abs(gradient[repeats > 0]).max() < 10
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), capacity=8
        )
