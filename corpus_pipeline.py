"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
Every stage drops rows with a null `doc_id`, deduplicates by `doc_id` and reads texts without
truncation. Extra columns do not affect the results, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.corpus import deduplicate_by_key
from carrel.llm.decontamination import drop_contaminated
from carrel.llm.language_id import LanguageIdentifier, has_letter
from carrel.llm.near_duplicates import drop_near_duplicates
from carrel.llm.packing import pack_pieces
from carrel.llm.queries import read_table
from carrel.llm.repeated_lines import drop_repeated_lines
from carrel.llm.tokenizing import tokenize
from carrel.operators.core.joins import with_join_hint
from carrel.sources.scratch import materialize, release, short_lived_shuffles

# Reject documents whose top predicted language scores below this threshold.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text matches none of the corpus's labelled languages.

    Null texts and texts without letters are dropped. A null `lang` only excludes a document from
    training; if all labels are null, every text with a letter is kept. Scores equal to the
    threshold pass.
    """
    model = LanguageIdentifier.fit(docs)
    docs = deduplicate_by_key(docs)
    if not model.families:
        return docs.filter(has_letter(F.col("text")))
    low_confidence_docs = model.predict(docs).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    rejected_ids = materialize(low_confidence_docs.select("doc_id"))
    return docs.join(
        with_join_hint(rejected_ids), docs.doc_id == rejected_ids.doc_id, "left_anti"
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the one with the largest id.

    Documents are kept even if they become empty. `n_chars` is recomputed and is null for null text.
    """
    deduplicated_docs = drop_repeated_lines(docs)
    return deduplicated_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its packed position.

    A null or empty text produces one single-token piece. Use
    `carrel.llm.packing.assemble_sequences` to concatenate the pieces.
    """
    return pack_pieces(tokenize(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs
