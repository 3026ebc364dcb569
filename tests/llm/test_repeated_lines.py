"""Test line deduplication against SQL and Python references, across batch and partition boundaries."""

import random
from collections import defaultdict

import pytest

from carrel.llm import queries
from carrel.llm.repeated_lines import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    collect_by_id,
    make_document_table,
    documents,
    generate_text,
    write_tables,
)
from tests.support import configured


def test_line_deduplication_matches_sql_on_sample_data(spark, medium):
    assert_query_matches_sql(queries.deduplicated_lines, spark, medium, "documents")


@pytest.mark.parametrize("batch_rows", [2, 7, 10_000])
def test_matches_sql_when_keys_span_batches_and_partitions(spark, tmp_path, batch_rows):
    rng = random.Random(4)
    lines = [generate_text(rng, 5) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3
    lines += ["The Busiest Line Of All", " the busiest line of all\r"] * 40
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 20))) for _ in range(60)]
    folder = write_tables(
        tmp_path, documents=make_document_table([*EDGE_CASE_TEXTS, *texts])
    )
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        assert_query_matches_sql(queries.deduplicated_lines, spark, folder, "documents")


def test_deduplicated_texts_match_python_reference(spark):
    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    rng = random.Random(23)
    lines = [generate_text(rng, rng.randint(2, 5)) for _ in range(120)] + [
        "é" * 20,
        "É" * 20,
        "é" * 19,
        "",
    ]
    variants = [*lines, *(f" {line.title()}\r" for line in lines[:30])]
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *("\n".join(rng.choices(variants, k=7)) for _ in range(60)),
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalise(line)]
        return len(normalise(line)) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)

    expected = {
        doc_id: text
        and "\n".join(line for line in text.split("\n") if should_keep(doc_id, line))
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(drop_repeated_lines(documents(spark, texts)), "text") == expected
    )


def test_largest_doc_id_keeps_all_occurrences_of_common_line(spark):
    common = "a footer that three documents share"
    rare = "a line that only two documents share"
    texts = {
        -5: f"{common}\n{common.upper()}\nown\n{rare}\n{common}",
        1: common,
        2**40: f"{common}\n{rare}\n{rare}\n{common}",
        7: None,
    }
    docs = documents(spark, texts)
    assert collect_by_id(build_keep_bitmaps(docs), "flips") == {
        -5: [0, 2, 4, 5],
        1: [0, 1],
    }
    assert collect_by_id(drop_repeated_lines(docs), "text") == texts | {
        -5: f"own\n{rare}",
        1: "",
    }
