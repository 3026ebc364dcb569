"""Queries that run each operator on a full corpus table and return compact, comparable results.

The corpus folder contains `documents`, `embeddings`, `benchmark` and `labels`, each stored as
`<name>.parquet`. Texts and span lists are reported as digests; call the operators directly for the
full values. Queries that can be expressed in plain SQL have a DuckDB reference statement of the
same name next to this module.
"""

from collections.abc import Callable, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm import credentials, personal_data, repeated_lines
from carrel.llm.corpus import texts
from carrel.llm.decontamination import find_overlaps
from carrel.llm.exact_search import find_top_k_vectors
from carrel.llm.language_id import LanguageIdentifier
from carrel.llm.language_model import score_documents
from carrel.llm.near_duplicates import find_near_duplicate_groups
from carrel.llm.neighbours import find_nearest_neighbours
from carrel.llm.packing import pack_pieces
from carrel.llm.quality import QualityModel
from carrel.llm.tokenizing import tokenize
from carrel.operators.core.joins import with_join_hint


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def expected_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Load the reference SQL for a query that has a `.sql` file."""
    return (
        files(__package__).joinpath(f"{query.__name__}.sql").read_text(encoding="utf-8")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 matches by integer score for each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return find_top_k_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = tokenize(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's emails, IP addresses, card and phone numbers, and disclosing terms.

    A term that discloses an entity is matched in all documents, even those without that entity.
    """
    detections = personal_data.sanitise(
        read_table(spark, folder, "documents"), everywhere=True
    )
    entity_kinds = [detector.kind for detector in personal_data.ENTITY_DETECTORS]
    return _build_span_report(
        detections, entity_kinds, [personal_data.TERM_DETECTOR.kind], by_kind=True
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets and co-occurring weak credential matches."""
    detections = credentials.find_credentials(read_table(spark, folder, "documents"))
    strong_kinds = [detector.kind for _, detector in credentials.STRONG_DETECTORS]
    weak_kinds = [detector.kind for _, detector in credentials.WEAK_DETECTORS]
    return _build_span_report(detections, strong_kinds, weak_kinds, by_kind=False)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    docs = read_table(spark, folder, "documents")
    text, flips = F.col("text"), F.col("flips")
    return (
        texts(docs)
        .join(with_join_hint(repeated_lines.build_keep_bitmaps(docs)), "doc_id", "left")
        .select(
            "doc_id",
            F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
            F.size(repeated_lines.dropped_line_numbers(flips))
            .cast("bigint")
            .alias("n_dropped"),
            F.sha2(repeated_lines.apply_keep_bitmap(text, flips), 256).alias(
                "kept_sha256"
            ),
        )
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a language model trained on 90% of the documents."""
    scores = score_documents(
        read_table(spark, folder, "documents"), ~_in_fold(0, of=10)
    )
    held_out = (~F.col("learned")).alias("held_out")
    return scores.select("doc_id", held_out, *scores.drop("doc_id", "learned").columns)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    overlaps = find_overlaps(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels.

    The only metadata feature is the base-2 order of magnitude of the recorded size.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    size_bucket = F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))
    model = QualityModel.fit(
        docs,
        labels.select("doc_id", F.col("quality").alias("label")),
        metadata=[size_bucket],
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _build_span_report(
    detections: DataFrame,
    base_kinds: Sequence[str],
    extra_kinds: Sequence[str],
    by_kind: bool,
) -> DataFrame:
    """Report counts and a digest of the `base_kinds` spans, plus all spans as kind:start:end."""

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit([*base_kinds, *extra_kinds]), span.kind)
        sort_keys = (kind_rank, span.start) if by_kind else (span.start, kind_rank)
        return F.struct(
            *sort_keys, F.concat_ws(":", span.kind, span.start, span.end).alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry)).label, ","
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
