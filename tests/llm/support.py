"""Test corpus helpers. All texts, addresses and credentials in this directory are synthetic."""

import random
from collections.abc import Iterable, Mapping
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carrel.llm.queries import expected_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "12345 ... !!!",
    "İstanbul ΟΔΟΣ Straße é J̌ K no-break em\u0085next\x1cfile",
    "😀 東京 \x00 <|endoftext|> <|ENDOFTEXT|> it's IT'S İ. a.,b",
]

Texts = Iterable[str | None] | Mapping[int, str | None]


def make_document_table(
    texts: Texts, langs: Iterable[str | None] | None = None
) -> pa.Table:
    """Build an Arrow table of documents from `texts`, numbered from 0 unless ids are given."""
    texts_by_id = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text) if text else None,
        }
        for (doc_id, text), lang in zip(
            texts_by_id.items(), langs or ["en"] * len(texts_by_id)
        )
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, texts: Texts, langs=None) -> DataFrame:
    """Return the result of `make_document_table` as a DataFrame."""
    return spark.createDataFrame(make_document_table(texts, langs))


def write_tables(corpus_dir, **tables: pa.Table) -> str:
    """Write each table to `corpus_dir` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ko mi ren sul va do pe"
) -> str:
    """Generate text from random words of two or three syllables."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 3)))
        for _ in range(num_words)
    )


def generate_syllables(rng: random.Random) -> str:
    """Generate five random syllables that define a synthetic language for `generate_text`."""
    return " ".join("".join(rng.choices(ascii_lowercase, k=3)) for _ in range(5))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by unique `doc_id`."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def assert_query_matches_sql(
    query, spark: SparkSession, corpus_dir: str, *table_names: str
) -> None:
    """Assert that the query returns the same columns and rows as its reference SQL in DuckDB."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        result = connection.execute(expected_sql(query))
        expected_columns = [column[0] for column in result.description]
        expected_rows = result.fetchall()
    actual_df = query(spark, corpus_dir)
    assert actual_df.columns == expected_columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected_rows)
