"""Exact Jaccard similarity join on the sets of books that members have borrowed.

Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). With every set sorted by ascending borrow count, the first book that two similar sets share
must come early enough in both to allow the required overlap. Members are therefore joined only on
their rarer books, so very popular books do not inflate the candidate pairs. A bitmap fingerprint
filter prunes most false positives in that join, and the rest are verified against the full sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.books import count_loans_per_book
from carrel.operators.core.joins import lookup_join
from carrel.operators.core.ordered import OrderedGroups
from carrel.operators.loans import distinct_member_book_pairs
from carrel.sources.scratch import materialize

# Number of 64-bit words in a member's bitmap fingerprint. Each book hashes to one bit.
FINGERPRINT_WORDS = 2

# Target number of members per shard when salting the join on book_id.
SHARD_MEMBERS = 256

_FINGERPRINT_COLUMNS = [f"word{n}" for n in range(FINGERPRINT_WORDS)]


def find_similar_members(
    loans: DataFrame, threshold: float = 0.6, min_books: int = 5
) -> DataFrame:
    """Return all member pairs whose book sets have a Jaccard similarity of at least `threshold`.

    Members with fewer than `min_books` distinct books are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    member_books = materialize(
        distinct_member_book_pairs(loans).join(
            materialize(count_loans_per_book(loans)), "book_id"
        )
    )

    overlap = F.col("shared_books")
    size_sum = F.col("sizes")
    other_member_books = member_books.select(
        F.col("member_id").alias("other_member_id"), "book_id"
    )
    return (
        materialize(_generate_candidate_pairs(member_books, min_jaccard, min_books))
        .join(member_books, "member_id")
        .join(other_member_books, ["other_member_id", "book_id"])
        .groupBy("member_id", "other_member_id", "sizes")
        .agg(F.count("*").alias("shared_books"))
        .filter(_meets_jaccard_threshold(overlap, size_sum, min_jaccard))
        .select(
            F.least("member_id", "other_member_id").alias("member1_id"),
            F.greatest("member_id", "other_member_id").alias("member2_id"),
            overlap,
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets reach `min_jaccard`, given their overlap and the sum of their sizes."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= size_sum * min_jaccard.numerator
    )


def _generate_candidate_pairs(
    member_books: DataFrame, min_jaccard: Fraction, min_books: int
) -> DataFrame:
    """Return all similar pairs plus a few false positives, with their summed set sizes as `sizes`."""
    word_index = F.pmod(F.hash("book_id"), F.lit(FINGERPRINT_WORDS))
    bit_mask = F.expr("shiftleft(1L, cast(pmod(xxhash64(book_id), 64) AS int))")
    fingerprint = [
        F.bit_or(F.when(word_index == n, bit_mask).otherwise(0))
        for n in range(FINGERPRINT_WORDS)
    ]
    member_fingerprints = materialize(
        member_books.groupBy("member_id")
        .agg(F.count("*"), *fingerprint)
        .toDF("member_id", "size", *_FINGERPRINT_COLUMNS)
        .filter(F.col("size") >= min_books)
    )
    rarest_first = OrderedGroups.of(
        member_books, ["member_id"], ["borrow_count", "book_id"]
    )
    entries = (
        lookup_join(
            rarest_first.count_before("rarer").rows, member_fingerprints, ["member_id"]
        )
        .withColumn("room", F.col("size") - F.col("rarer"))
        .filter(F.col("borrow_count") > 1)
    )
    # A set's probe prefix is long enough to find any match with a smaller set. Its index prefix
    # is shorter, because it only has to match sets that are at least as large.
    suffix_length, size = F.col("room"), F.col("size")
    entry_columns = ("member_id", "size", "room", *_FINGERPRINT_COLUMNS)
    in_probe_prefix = (
        suffix_length * min_jaccard.denominator >= size * min_jaccard.numerator
    )
    probe_prefixes = materialize(
        entries.filter(in_probe_prefix).select("book_id", *entry_columns)
    )
    index_prefixes = probe_prefixes.filter(
        _meets_jaccard_threshold(suffix_length, 2 * size, min_jaccard)
    )
    shard_counts = index_prefixes.groupBy("book_id").agg(
        F.ceil(F.count("*") / SHARD_MEMBERS).alias("shards")
    )
    index_side = lookup_join(index_prefixes, shard_counts, ["book_id"]).select(
        "book_id",
        F.pmod(F.xxhash64("member_id"), "shards").alias("shard"),
        *entry_columns,
    )
    probe_side = lookup_join(probe_prefixes, shard_counts, ["book_id"]).select(
        "book_id",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        *[F.col(name).alias(f"other_{name}") for name in entry_columns],
    )

    size_sum = size + F.col("other_size")
    # The Hamming distance between fingerprints is a lower bound on the number of unshared books.
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _FINGERPRINT_COLUMNS
    )
    return (
        index_side.join(probe_side, ["book_id", "shard"])
        .filter(
            _meets_jaccard_threshold(
                size_sum - hamming_distance, 2 * size_sum, min_jaccard
            )
        )
        .filter(
            _meets_jaccard_threshold(
                F.least("room", "other_room"), size_sum, min_jaccard
            )
        )
        .filter(
            F.struct("size", "member_id") < F.struct("other_size", "other_member_id")
        )
        .select("member_id", "other_member_id", size_sum.alias("sizes"))
        .distinct()
    )
