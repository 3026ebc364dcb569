"""Test that each pipeline stage removes the bad data injected for it and preserves the rest."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from carrel.llm.language_id import BUCKET_BITS, LanguageIdentifier
from carrel.llm.queries import read_table
from tests.llm.support import (
    collect_by_id,
    make_document_table,
    documents,
    generate_syllables,
    generate_text,
    write_tables,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    footer = generate_text(rng, 8)
    benchmark_text = generate_text(rng, 15)
    original = generate_text(rng, 3000)
    texts = {doc_id: generate_text(rng, 50) for doc_id in range(10)}
    texts |= {10: None, 11: "404 ... 500"}
    texts |= {20 + n: f"{generate_text(rng, 50)}\n{footer}" for n in range(3)}
    texts |= {30: original, 31: f"{original} again", 32: texts[0].upper()}
    texts |= {40: f"{generate_text(rng, 20)} {benchmark_text}"}
    folder = write_tables(
        tmp_path,
        documents=make_document_table(texts),
        benchmark=pa.table({"item_id": [1], "text": [benchmark_text]}),
    )

    without_footer = {
        doc_id: texts[doc_id].removesuffix(f"\n{footer}") for doc_id in (20, 21)
    }
    expected_changes = [
        ({10, 11}, {}),
        (set(), without_footer),
        ({31, 32}, {}),
        ({40}, {}),
    ]
    docs = read_table(spark, folder, "documents")
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        texts = {
            n: text
            for n, text in (texts | updated_texts).items()
            if n not in dropped_ids
        }
        docs = stage(spark, docs, folder)
        assert collect_by_id(docs, "text", "n_chars") == {
            n: (text, len(text)) for n, text in texts.items()
        }

    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_by_id(packed_df.filter("piece = 0"), "start") == dict.fromkeys(
        texts, 0
    )
    assert packed_df.filter(
        "length(ids) <> 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_keeps_200_known_languages_and_drops_unknown_language(spark, tmp_path):
    rng = random.Random(19)
    languages = {f"x{n}": generate_syllables(rng) for n in range(200)}
    texts = [
        generate_text(rng, 20, syllables)
        for syllables in [*languages.values(), "жи ра ну"]
    ]
    folder = write_tables(
        tmp_path,
        documents=make_document_table(texts, [*languages, None]),
        benchmark=pa.table({"item_id": [1], "text": [generate_text(rng, 15)]}),
    )
    assert collect_by_id(corpus_pipeline.run(spark, folder), "piece") == dict.fromkeys(
        range(200), 0
    )


@pytest.mark.parametrize("families, kept", [(2, 1), (3, 0)])
def test_language_score_threshold_of_one_half_is_inclusive(
    spark, monkeypatch, families, kept
):
    zero_weights = [np.zeros(1 << BUCKET_BITS, np.float32).tobytes()]
    rows = [(n, [f"x{n}"], zero_weights) for n in range(families)]
    model = spark.createDataFrame(rows, ["family", "members", "machines"])
    monkeypatch.setattr(
        LanguageIdentifier, "fit", lambda _: LanguageIdentifier(families, model)
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, documents(spark, ["a"]), "").count()
        == kept
    )
