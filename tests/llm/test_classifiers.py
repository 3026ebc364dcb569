"""Tests for the language and quality classifiers on held-out documents."""

import random
import re
from collections import Counter
from itertools import combinations
from math import exp, sqrt
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carrel.llm import language_id, quality, queries
from carrel.llm.language_id import LanguageIdentifier
from carrel.llm.quality import QualityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_syllables,
    generate_text,
    write_tables,
)


def mask_fold(
    corpus_dir: str, table_name: str, column: str, fold: int, num_folds: int, mask_value
) -> pa.Table:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    records = [
        (
            record | {column: mask_value}
            if crc32(str(record["doc_id"]).encode()) % num_folds == fold
            else record
        )
        for record in table.to_pylist()
    ]
    return pa.Table.from_pylist(records, table.schema)


def test_language_predictions_are_accurate_with_held_out_labels_masked(
    spark, medium, tmp_path
):
    masked_table = mask_fold(medium, "documents", "lang", 2, 4, "xx")
    predictions = queries.predicted_languages(
        spark, write_tables(tmp_path, documents=masked_table)
    )
    true_labels = collect_by_id(queries.read_table(spark, medium, "documents"), "lang")
    actual = collect_by_id(predictions, "held_out", "lang_pred", "score")
    assert all(lang != "xx" and 0 <= score <= 1 for _, lang, score in actual.values())
    correct = [
        lang == true_labels[doc_id]
        for doc_id, (held_out, lang, _) in actual.items()
        if held_out
    ]
    assert sum(correct) >= 0.99 * len(correct) > 200


def test_distinguishes_similar_languages_within_a_family(spark):
    # Synthetic languages with real codes; the first three differ by a single syllable.
    shared = "ta ko mi ren sul va do"
    syllables = {
        "da": f"{shared} øj",
        "no": f"{shared} øy",
        "sv": f"{shared} öj",
        "zz": "жи ра ну",
    }
    rng = random.Random(10)
    langs = [*syllables] * 40
    docs = documents(
        spark, [generate_text(rng, 40, syllables[lang]) for lang in langs], langs
    )
    model = LanguageIdentifier.fit(docs.filter("doc_id < 120"), sample_size=100)
    classifier_counts = [
        (row.members, len(row.machines)) for row in sorted(model.model.collect())
    ]
    assert classifier_counts == [(["da", "no", "sv"], 1 + 3), (["zz"], 1)]
    assert collect_by_id(model.predict(docs.drop("lang")), "lang_pred") == dict(
        enumerate(langs)
    )

    no_letter_predictions = model.predict(documents(spark, [None, "", "12 ² 😀 _"]))
    assert set(collect_by_id(no_letter_predictions, "lang_pred", "score").values()) == {
        ("und", 0)
    }


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0)), ("fr", ("fr", 1))])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, ["du texte", "42"], [lang, "de"])
    actual = collect_by_id(
        LanguageIdentifier.fit(docs).predict(docs), "lang_pred", "score"
    )
    assert actual == {0: expected, 1: ("und", 0)}


def predict_reference(model_rows: list, text: str | None) -> tuple[str, float]:
    """Predict a text's language and score using pure-Python n-gram hashing and pairwise voting."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    normalized = b" %s " % b" ".join(
        re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    ngrams = [
        normalized[start : start + n]
        for n in (2, 3, 4)
        for start in range(len(normalized) - n + 1)
    ]
    bucket_counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams
    )

    def compute_margin(classifier: bytes) -> float:
        weights = memoryview(classifier).cast("f")
        return sum(
            weights[bucket] * sqrt(n / len(ngrams))
            for bucket, n in bucket_counts.items()
        )

    family_margins = [compute_margin(row.machines[0]) for row in model_rows]
    family = model_rows[family_margins.index(max(family_margins))]
    pairwise_margins = {lang: [] for lang in family.members}
    for (first, second), classifier in zip(
        combinations(family.members, 2), family.machines[1:]
    ):
        pairwise_margins[first].append(compute_margin(classifier))
        pairwise_margins[second].append(-compute_margin(classifier))
    lang = max(
        pairwise_margins,
        key=lambda code: (
            sum(margin > 0 for margin in pairwise_margins[code]),
            sum(pairwise_margins[code]),
        ),
    )
    family_normalizer = sum(
        exp(10 * (margin - max(family_margins))) for margin in family_margins
    )
    return lang, 1 / family_normalizer / (
        1 + sum(exp(-10 * margin) for margin in pairwise_margins[lang])
    )


def test_two_hundred_languages_match_reference_in_single_and_multiple_scans(
    spark, monkeypatch
):
    rng = random.Random(18)
    codes = ["da", "de", "en", "nl", "es", "fr", *(f"x{n}" for n in range(194))]
    syllables = [generate_syllables(rng) for _ in codes]
    texts = [
        generate_text(rng, 12, lang_syllables)
        for _ in range(4)
        for lang_syllables in syllables
    ]
    model = LanguageIdentifier.fit(
        documents(spark, texts[:600], codes * 3), sample_size=600
    )
    held_out_texts = [*texts[600:], *EDGE_CASE_TEXTS]
    model_rows = sorted(model.model.collect())
    expected = {
        n: predict_reference(model_rows, text) for n, text in enumerate(held_out_texts)
    }
    assert model.families == 196 and [expected[n][0] for n in range(200)] == codes

    for families_per_scan in (196, 70):
        monkeypatch.setattr(language_id, "FAMILIES_PER_SCAN", families_per_scan)
        actual = collect_by_id(
            model.predict(documents(spark, held_out_texts)), "lang_pred", "score"
        )
        assert actual == {
            n: (lang, pytest.approx(p, abs=1e-4)) for n, (lang, p) in expected.items()
        }


def test_learns_all_languages_when_language_count_exceeds_sample_size(spark):
    letters = list(ascii_lowercase[:20])
    docs = documents(spark, [letter * 9 for letter in letters], letters)
    model = LanguageIdentifier.fit(docs, sample_size=5)
    assert collect_by_id(model.predict(docs), "lang_pred") == dict(enumerate(letters))


@pytest.mark.parametrize("margins, winner", [((1, -4, 2), "sv"), ((1, -1, 1), "da")])
def test_breaks_vote_ties_by_margin_then_language_code(spark, margins, winner):
    def make_classifiers(*weights: int) -> list[bytes]:
        return [
            np.full(1 << language_id.BUCKET_BITS, w, np.float32).tobytes()
            for w in weights
        ]

    # The two families also tie, and each of the three related languages wins one pairwise vote.
    families = [
        (0, ["da", "no", "sv"], make_classifiers(1, *margins)),
        (1, ["zz"], make_classifiers(1)),
    ]
    model_df = spark.createDataFrame(families, ["family", "members", "machines"])
    predictions = LanguageIdentifier(2, model_df).predict(documents(spark, ["a"]))
    assert collect_by_id(predictions, "lang_pred") == {0: winner}


def test_quality_predictions_are_accurate_with_held_out_labels_masked(
    spark, medium, tmp_path
):
    corpus_dir = write_tables(
        tmp_path,
        documents=pq.read_table(f"{medium}/documents.parquet"),
        labels=mask_fold(medium, "labels", "quality", 1, 3, 0),
    )
    actual = collect_by_id(
        queries.quality_scores(spark, corpus_dir), "held_out", "predicted", "score"
    )
    assert all(predicted == (score >= 0.5) for _, predicted, score in actual.values())
    true_labels = collect_by_id(queries.read_table(spark, medium, "labels"), "quality")
    for label in (0, 1):
        correct = [
            actual[n][1] == label
            for n in true_labels
            if actual[n][0] and true_labels[n] == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 10


def test_linear_time_log_odds_match_pairwise_sum():
    rng = np.random.default_rng(11)
    parameters = rng.normal(size=(9, 5))
    values = rng.normal(size=9)
    pairwise_sum = sum(
        parameters[a, 1:] @ parameters[b, 1:] * values[a] * values[b]
        for a, b in combinations(range(9), 2)
    )
    assert quality.log_odds(parameters, values) == pytest.approx(
        parameters[:, 0] @ values + pairwise_sum
    )


def test_quality_scores_match_brute_force_feature_interactions(spark):
    rng = random.Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 30, ("ta ko mi", "su! VA 9")[n % 2]) for n in range(31)),
    ]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    model = QualityModel.fit(docs, labels, passes=1, min_steps=0)
    actual = collect_by_id(model.predict(docs), "score")
    for doc_id, text in enumerate(texts):
        text_bytes = (text or "").encode()
        features, values = quality._extract_features(text_bytes, np.empty(0, int))
        active_features = dict(zip(features.tolist(), values.tolist()))
        bucket_counts = Counter(
            crc32(word) % quality.WORD_BUCKETS for word in text_bytes.lower().split()
        )
        word_offset = quality.NUM_FEATURES - quality.WORD_BUCKETS
        word_features = {
            word_offset + bucket: sqrt(n / bucket_counts.total())
            for bucket, n in bucket_counts.items()
        }
        assert {
            f: x for f, x in active_features.items() if f >= word_offset
        } == pytest.approx(word_features)

        weights, vectors = model.parameters[:, 0], model.parameters[:, 1:]
        log_odds = sum(weights[f] * x for f, x in active_features.items()) + sum(
            vectors[f] @ vectors[g] * x * y
            for (f, x), (g, y) in combinations(active_features.items(), 2)
        )
        assert actual[doc_id] == pytest.approx(1 / (1 + exp(-log_odds)), abs=1e-5)
        # One training pass covers every example, so all of its word features have nonzero weights.
        assert all(weights[f] for f in word_features)


def test_learns_interactions_between_words_and_metadata(spark):
    # Not linearly separable: the label is positive when a text's word matches its section.
    docs = documents(
        spark, [f"{('salt', 'rope')[n % 2]} " * 9 + f"{n:04}" for n in range(400)]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = doc_id div 2 % 2) AS label")
    section = F.expr("doc_id div 2 % 2")
    model = QualityModel.fit(docs, labels.filter("doc_id < 300"), metadata=[section])
    actual = collect_by_id(model.predict(docs.filter("doc_id >= 300")), "score")
    assert all((score > 0.5) == (n % 2 == n // 2 % 2) for n, score in actual.items())


def test_quality_scores_are_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    model = QualityModel.fit(docs, docs.selectExpr("doc_id", "int(NULL) AS label"))
    assert collect_by_id(model.predict(docs), "score") == {0: 0.5, 1: 0.5}
