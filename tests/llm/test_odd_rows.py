"""Test every operator and stage on nulls, duplicates, long texts, column conflicts and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carrel.llm.credentials import find_credentials
from carrel.llm.decontamination import find_overlaps
from carrel.llm.language_id import LanguageIdentifier
from carrel.llm.language_model import PitmanYor, score_documents
from carrel.llm.near_duplicates import find_near_duplicate_groups
from carrel.llm.packing import pack_pieces
from carrel.llm.personal_data import sanitise
from carrel.llm.quality import QualityModel
from carrel.llm.queries import read_table
from carrel.llm.repeated_lines import drop_repeated_lines
from carrel.llm.tokenizing import tokenize
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text

SHARED_LINE = "a line that several documents have in common"
LONG_TEXT = "\n".join(generate_text(random.Random(seed), 40) for seed in range(1500))
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    "x" * 50_000,
    *[f"{SHARED_LINE}\nwrite to a@example.test"] * 3,
]

# Column names that the operators also use for their intermediate or output columns.
CONFLICTING_COLUMNS = """count row label digest score spans mentions flips fingerprint component_id words start
    length ids piece offset sequence_id learned metadata lang_pred window hash kind""".split()


def quality(spark, docs, folder):
    labels = spark.range(len(TEXTS)).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS label"
    )
    return QualityModel.fit(
        docs, labels, metadata=[F.col("source")], min_steps=20
    ).predict(docs)


OPERATORS = {
    "packing": lambda spark, docs, folder: pack_pieces(tokenize(docs)),
    "personal_data": lambda spark, docs, folder: sanitise(docs),
    "near_duplicates": lambda spark, docs, folder: find_near_duplicate_groups(docs),
    "repeated_lines": lambda spark, docs, folder: drop_repeated_lines(docs),
    "credentials": lambda spark, docs, folder: find_credentials(docs),
    "language_model": lambda spark, docs, folder: score_documents(
        docs, F.col("lang") == "en", prior=PitmanYor(burn_in=1, samples=1)
    ),
    "overlaps": lambda spark, docs, folder: find_overlaps(
        docs, read_table(spark, folder, "benchmark")
    ),
    "languages": lambda spark, docs, folder: LanguageIdentifier.fit(docs).predict(docs),
    "quality": quality,
}
STEPS = OPERATORS | {f"stage {name}": stage for name, stage in corpus_pipeline.STAGES}


@pytest.fixture(scope="module")
def results(spark, small):
    """Run all steps concurrently on clean, dirty and empty input; return futures of (dtypes, rows)."""
    clean_docs = documents(
        spark, TEXTS, [("en", "de", None)[n % 3] for n in range(len(TEXTS))]
    )
    null_id_docs = clean_docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    dirty_docs = clean_docs.union(clean_docs.filter("doc_id % 2 = 0")).union(
        null_id_docs
    )
    dirty_docs = dirty_docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )
    inputs = {
        "plain": clean_docs,
        "untidy": dirty_docs,
        "empty": clean_docs.filter("doc_id < 0"),
    }

    def run_step(step, docs):
        result_df = step(spark, docs.coalesce(1), small)
        return result_df.dtypes, [
            row.asDict(recursive=True) for row in result_df.collect()
        ]

    with ThreadPoolExecutor(6) as pool:
        return {
            (name, case): pool.submit(run_step, step, docs)
            for name, step in STEPS.items()
            for case, docs in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_results_for_null_empty_and_long_texts(results, name):
    _, rows = results[name, "plain"].result()
    assert {row["doc_id"] for row in rows} == set(range(len(TEXTS)))


@pytest.mark.parametrize("name", STEPS)
def test_duplicates_null_ids_and_conflicting_columns_do_not_affect_results(
    results, name
):
    (dtypes, clean_rows), (_, dirty_rows) = (
        results[name, case].result() for case in ("plain", "untidy")
    )

    def normalise_rows(rows: list[dict]) -> list[str]:
        return sorted(repr([row[column] for column, _ in dtypes]) for row in rows)

    assert clean_rows and normalise_rows(dirty_rows) == normalise_rows(clean_rows)


@pytest.mark.parametrize(
    "name", [f"stage {name}" for name, _ in corpus_pipeline.STAGES[:-1]]
)
def test_filtering_stages_preserve_input_columns(results, name):
    dtypes, rows = results[name, "untidy"].result()
    assert [column for column, _ in dtypes] == [
        *DOCUMENT_SCHEMA.names,
        *CONFLICTING_COLUMNS,
    ]
    assert all(
        row[column] == f"own {column}" for row in rows for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows_with_same_output_schema(results, name):
    assert results[name, "empty"].result() == (results[name, "plain"].result()[0], [])
