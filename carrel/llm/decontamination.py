"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark n-grams are broadcast, and every document window is looked up during
the scan. Only matching windows are passed downstream, where they are compared word for word so
that hash collisions cannot cause false positives.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import deduplicate_by_key, texts
from carrel.llm.spans import index_range, let, array_take
from carrel.operators.core.joins import with_join_hint, union_all
from carrel.sources.scratch import materialize

WINDOW_WORDS = 10

# Number of hashes to broadcast per scan. Larger benchmarks require additional corpus scans.
HASHES_PER_SCAN = 4_000_000

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find each document's overlap with `benchmark_df` (item_id, text) and strip it from the text.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    ASCII letters are lowercased for matching. Returns `doc_id`, `n_words`, `hit_words` (sorted
    0-based positions of the words in matched windows), `item_ids` (sorted ids of the matched items)
    and `text`, with each matched word and its trailing separators removed.

    Null or empty text has no words, in both documents and items. Items that share an id count as
    one, and items with a null id still match but are omitted from `item_ids`. See
    `carrel.llm.corpus` for the handling of null or duplicate document ids, long texts, extra
    columns and empty input.
    """
    corpus_df = texts(docs_df)
    windows_df = _build_item_windows(benchmark_df, window_words)
    matches_df = _find_verified_matches(corpus_df, windows_df)
    matched_ranges = F.collect_list(
        index_range(F.col("start"), F.col("start") + F.col("length"))
    )
    hit_words_df = matches_df.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_ranges))).alias("hit_words")
    )
    item_ids_df = (
        matches_df.select("doc_id", "window")
        .distinct()
        .join(windows_df, "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    overlaps_df = with_join_hint(materialize(hit_words_df.join(item_ids_df, "doc_id")))
    return corpus_df.join(overlaps_df, "doc_id", "left").select(
        "doc_id",
        F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"),
        F.nvl("hit_words", F.array()).alias("hit_words"),
        F.nvl("item_ids", F.array()).alias("item_ids"),
        _remove_words(F.col("text"), F.col("hit_words")).alias("text"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that overlap the benchmark (see `find_overlaps`), preserving all columns."""
    matches_df = _find_verified_matches(
        texts(docs_df), _build_item_windows(benchmark_df, window_words)
    )
    contaminated_df = materialize(matches_df.select("doc_id").distinct())
    docs_df = deduplicate_by_key(docs_df)
    return docs_df.join(
        with_join_hint(contaminated_df),
        docs_df.doc_id == contaminated_df.doc_id,
        "left_anti",
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, _ALPHABET.upper(), _ALPHABET), F.lit(_WORD), 0
    )


def _slice_window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _build_item_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each item's windows: `item_id`, `length`, `hash` and the joined words as `window`."""
    word_count = F.size("words")
    return materialize(
        benchmark_df.select("item_id", _extract_words(F.col("text")).alias("words"))
        .filter(word_count > 0)
        .withColumn("length", F.least(word_count, F.lit(window_words)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), word_count - F.col("length")))
        )
        .select(
            "item_id",
            "length",
            F.xxhash64(_slice_window()).alias("hash"),
            F.array_join(_slice_window(), " ").alias("window"),
        )
        .distinct()
    )


def _find_verified_matches(corpus_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `start`, `length` and `window` for every exact benchmark window match."""
    num_hashes, lengths = windows_df.agg(
        F.count_distinct("hash"), F.collect_set("length")
    ).first()
    doc_windows_df = (
        corpus_df.select("doc_id", _extract_words(F.col("text")).alias("words"))
        .withColumn("length", F.explode(F.lit(sorted(lengths)).cast("array<int>")))
        .withColumn(
            "start",
            F.explode(index_range(F.lit(0), F.size("words") - F.col("length") + 1)),
        )
    )
    num_scans = max(ceil(num_hashes / HASHES_PER_SCAN), 1)

    def find_hash_matches(scan_idx: int) -> DataFrame:
        hashes_df = (
            windows_df.filter(F.pmod("hash", F.lit(num_scans)) == scan_idx)
            .select("hash")
            .distinct()
        )
        candidates_df = doc_windows_df.join(
            F.broadcast(hashes_df),
            F.xxhash64(_slice_window()) == F.col("hash"),
            "left_semi",
        )
        window_text = F.array_join(_slice_window(), " ").alias("window")
        return materialize(
            candidates_df.select("doc_id", "start", "length", window_text)
        )

    return union_all(map(find_hash_matches, range(num_scans))).join(
        windows_df.select("window"), "window", "left_semi"
    )


def _remove_words(text: Column, positions: Column) -> Column:
    def drop_positions(words: Column) -> Column:
        return array_take(
            words, F.array_except(index_range(F.lit(0), F.size(words)), positions)
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    remaining_words = let(
        F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0), drop_positions
    )
    return F.when(positions.isNull(), text).otherwise(
        F.concat_ws("", leading_separators, remaining_words)
    )
