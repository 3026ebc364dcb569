"""Input contract for document tables, and helpers for reading their text in tasks.

Documents have an integer `doc_id` and a `text`. For every operator and pipeline stage:

- Rows with a null id cannot be referenced and are dropped.
- Rows are deduplicated by id, keeping the one whose JSON representation sorts first.
- Null text is treated as empty. Text is never truncated.
- Other columns are ignored or passed through unchanged, regardless of their names and values.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import with_join_hint, top_per_group
from carrel.sources.scratch import materialize


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null `key`. If there are no duplicates, only keys are shuffled."""
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    packed_df = df.select(key, F.struct("*").alias("row"))
    return (
        packed_df.groupBy(key)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def texts(docs_df: DataFrame, **extra_cols) -> DataFrame:
    """Deduplicate documents and select bigint `doc_id`, non-null `text` and any `extra_cols`."""
    return deduplicate_by_key(docs_df).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def sample_labelled_docs(
    corpus_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int,
    *,
    per_label: bool = False
) -> DataFrame:
    """Sample up to `sample_size` documents with their `label`, either overall or per label.

    Sampling uses a hash of the text, so it is deterministic and duplicates count once per label.
    """
    digests_df = corpus_df.select("doc_id", F.xxhash64("text").alias("digest"))
    digest_groups = digests_df.join(labels_df, "doc_id").groupBy("label", "digest")
    candidates_df = digest_groups.agg(F.min("doc_id").alias("doc_id"))
    if per_label:
        # Hashes are uniform, so only the lowest few per label need to be shuffled for ranking.
        candidates_df = materialize(candidates_df)
        with_counts_df = candidates_df.join(
            with_join_hint(candidates_df.groupBy("label").count()), "label"
        )
        expected_rank = (F.col("digest") / 2.0**64 + 0.5) * F.col("count")
        prefiltered_df = with_counts_df.filter(expected_rank <= 2 * sample_size + 100)
        sample_df = top_per_group(prefiltered_df, ["label"], ["digest"], sample_size)
    else:
        sample_df = candidates_df.orderBy("digest", "label").limit(sample_size)
    sample_df = materialize(sample_df.select("doc_id", "label", "digest"))
    return corpus_df.join(with_join_hint(sample_df), "doc_id")


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into blocks of about `block_bytes` bytes of text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        boundaries = np.flatnonzero(np.diff(cumulative_bytes // block_bytes)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 bytes, on which `lower`, `split` and `strip` are ASCII-only."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
