"""Helpers for building small tables and comparing results."""

import os
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from carrel import Library
from carrel.plans import get_expected_sql
from carrel.sources.schemas import LOAN_IMAGE_SCHEMA, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def _to_arrow_fields(schema: Mapping[str, str]) -> list[tuple[str, pa.DataType]]:
    return [
        (
            name,
            _ARROW_TYPES.get(dtype) or pa.struct(_to_arrow_fields(LOAN_IMAGE_SCHEMA)),
        )
        for name, dtype in schema.items()
    ]


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), pa.schema(_to_arrow_fields(SCHEMAS[name]))
    )


def write_library(folder: Path, **tables: Iterable[dict] | None) -> str:
    """Write each table as Parquet. Omitted tables are empty; those passed as None are skipped."""
    for name in SCHEMAS:
        if (records := tables.get(name, [])) is not None:
            pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def append_feed_file(folder: str, feed: str, records: list[dict]) -> None:
    """Append a file to a feed, with a later modification time than the existing files."""
    feed_dir = Path(folder) / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    temp_path = feed_dir / f".{file_index}"
    pq.write_table(make_arrow_table(feed, records), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(feed_dir / f"{file_index}.parquet")


def book(book_id: int, **values) -> dict:
    """Build a book record with defaults for the required columns."""
    defaults = {"title": f"Title {book_id}", "publication_year": date(2001, 1, 1)}
    return {"book_id": book_id} | defaults | values


def numbered(key: str, records: Iterable[dict]) -> list[dict]:
    """Return the records with `key` defaulting to the 1-based row number."""
    return [{key: number} | record for number, record in enumerate(records, 1)]


def make_loans_from_lists(
    books_by_member: Mapping[int, Iterable[int]], **values
) -> list[dict]:
    """Build one loan record for each book on each member's list."""
    pairs = (
        (member, book_id)
        for member, books in books_by_member.items()
        for book_id in books
    )
    return numbered(
        "transaction_id", ({"member_id": m, "book_id": b} | values for m, b in pairs)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order and counting duplicates."""
    return Counter(rows(df, *columns))


def count_rows_written(before: Library, after: Library, name: str) -> int:
    """Count a table's rows in directories added between two snapshots."""
    return (
        after.locate(name)
        .without(before.locate(name).folders)
        .read(after.spark)
        .count()
    )


def _execute_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a library folder and return its rows."""
    return _execute_sql(folder, query)[1]


def assert_matches_sql(df: DataFrame, job_name: str, folder: str) -> None:
    """Assert that `df` has the same columns and rows as the job's reference SQL on `folder`."""
    columns, sql_rows = _execute_sql(folder, get_expected_sql()[job_name])
    assert df.columns == columns, f"{df.columns} should be {columns}"
    actual = collect_multiset(df)
    expected = Counter(sql_rows)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:5]}; lost: {list(expected - actual)[:5]}"


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if `df` has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


@contextmanager
def written_plans(executed: bool = False):
    """Capture the plan of each Parquet write in the block, running it first if `executed`."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer: DataFrameWriter, *args, **kwargs) -> None:
        df = writer._df.select("*")
        if executed:
            df.toArrow()
        plans.append(get_final_plan(df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan):
        yield plans


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the approximate total row count of its shuffle stages."""
    df = df.select("*")
    df.toArrow()
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\dE.+]+)", plan
    )
    return round(sum(map(float, counts)))


@contextmanager
def written_shuffles(*methods: str):
    """Capture `count_shuffled_rows` for each call to the named writer methods in the block."""
    counts = []

    def with_shuffle_count(write):
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            counts.append(count_shuffled_rows(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    wrappers = {
        name: with_shuffle_count(getattr(DataFrameWriter, name)) for name in methods
    }
    with patch.multiple(DataFrameWriter, **wrappers):
        yield counts


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
