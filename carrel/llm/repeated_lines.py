"""Cross-document deduplication of boilerplate lines, such as menus, footers and licence notices.

Only a 128-bit hash and a position are shuffled for each line. These records are range-partitioned
and sorted by hash, document and position, so a single pass sees each line's first occurrence and
all its duplicates, and a skewed key, such as a line shared by a third of the corpus, is spread over
as many tasks as needed. The result is a run-length encoded bitmap for each affected document.
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from carrel.llm.corpus import as_bytes, deduplicate_by_key, texts
from carrel.llm.spans import index_range, let, array_take
from carrel.operators.core.joins import lookup_join, with_join_hint
from carrel.sources.scratch import materialize, release

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ["high", "low"]
_LINE_COLUMN_TYPES = {
    "high": "bigint",
    "low": "bigint",
    "doc_id": "bigint",
    "line": "bigint",
}
_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _LINE_COLUMN_TYPES.items()
)


def build_keep_bitmaps(
    docs: DataFrame, *, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the `doc_id` and keep bitmap (`flips`) of each document with lines to drop.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    stripped and A-Z lower-cased. If a key has at least `min_length` code points and appears in at
    least `min_documents` documents, only the document with the largest id keeps it, including all
    its occurrences there. A bitmap starts in the keep state, and `flips` lists the 0-based line
    numbers at which it toggles.

    Null or empty text counts as one empty line. See `carrel.llm.corpus` for the handling of null
    or duplicate ids, long texts, extra columns and empty tables.
    """
    line_hashes = materialize(
        texts(docs).mapInArrow(partial(_hash_lines, min_length), _LINE_SCHEMA)
    )
    sort_keys = [*_HASH_COLUMNS, F.desc("doc_id")]
    candidates = materialize(
        line_hashes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "line")
        .mapInArrow(
            partial(_find_duplicate_lines, min_documents),
            f"{_LINE_SCHEMA}, open boolean",
        )
    )

    unresolved = candidates.filter("open")
    key_stats = unresolved.groupBy(*_HASH_COLUMNS).agg(
        F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("documents")
    )
    boundary_duplicates = lookup_join(unresolved, key_stats, _HASH_COLUMNS).filter(
        (F.col("documents") >= min_documents) & (F.col("doc_id") != F.col("keeper"))
    )
    duplicates = candidates.filter("NOT open").unionByName(
        boundary_duplicates.select(candidates.columns)
    )
    flips = let(F.collect_list(F.col("line").cast("int")), _run_bounds)
    bitmaps = materialize(duplicates.groupBy("doc_id").agg(flips.alias("flips")))
    release(line_hashes, candidates)
    return bitmaps


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the lines flagged by `build_keep_bitmaps` from `text`, preserving all columns.

    A document whose lines are all dropped is retained with empty text. Null text stays null.
    """
    bitmaps = build_keep_bitmaps(docs, **options)
    rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    updated_row = F.col("row").withField(
        "text", apply_keep_bitmap(F.col("row.text"), F.col("flips"))
    )
    return (
        rows.join(with_join_hint(bitmaps), "doc_id", "left")
        .withColumn("row", updated_row)
        .select("row.*")
    )


def apply_keep_bitmap(text: Column, flips: Column) -> Column:
    """Filter a text's lines by a keep bitmap and rejoin them. A null bitmap keeps every line."""

    def filter_lines(lines: Column) -> Column:
        bounds = F.array_append(F.array_prepend(flips, 0), F.size(lines))
        return array_take(lines, _expand_run_bounds(bounds))

    filtered_text = F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
    return F.when(flips.isNull(), text).otherwise(filtered_text)


def dropped_line_numbers(flips: Column) -> Column:
    """Return the 0-based line numbers that a bitmap drops. A null bitmap drops none."""
    return F.nvl(_expand_run_bounds(flips), F.array())


def _expand_run_bounds(bounds: Column) -> Column:
    """Expand alternating start and exclusive stop bounds into the integers they cover."""

    def expand_runs(array: Column) -> Column:
        return F.transform(
            array,
            lambda start, i: index_range(
                start, F.when(i % 2 == 0, F.get(array, i + 1))
            ),
        )

    return F.flatten(let(bounds, expand_runs))


def _run_bounds(numbers: Column) -> Column:
    """Return the start and exclusive stop of each run of consecutive numbers."""
    successors = F.transform(numbers, lambda number: number + 1)
    starts = F.array_except(numbers, successors)
    stops = F.array_except(successors, numbers)
    return F.sort_array(F.concat(starts, stops))


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = bytearray()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"])):
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if len(key.decode(errors="replace")) >= min_length:
                    records += xxh3_128_digest(key) + struct.pack(
                        "qq", doc_id, line_number
                    )
        columns = (
            np.frombuffer(records, np.int64).reshape(-1, len(_LINE_COLUMN_TYPES)).T
        )
        yield pa.record_batch(dict(zip(_LINE_COLUMN_TYPES, columns)))


def _find_duplicate_lines(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from a sorted stream, plus unresolved lines flagged as `open`.

    A batch's first and last keys may span other batches, so their leading documents cannot be
    resolved within the batch.
    """
    for batch in batches:
        high, low, doc_id = (
            batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        is_new_key = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        is_new_doc = is_new_key | np.r_[True, doc_id[1:] != doc_id[:-1]]
        key_index = np.cumsum(is_new_key) - 1
        running_doc_count = np.cumsum(is_new_doc)
        doc_rank = running_doc_count - running_doc_count[is_new_key][key_index]
        is_unresolved = ((key_index == 0) | (key_index == key_index[-1])) & (
            doc_rank < min_documents
        )
        is_frequent = np.bincount(key_index, is_new_doc)[key_index] >= min_documents
        should_emit = is_unresolved | (is_frequent & (doc_rank > 0))
        yield batch.append_column("open", pa.array(is_unresolved)).filter(
            pa.array(should_emit)
        )
