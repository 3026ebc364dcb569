"""Co-occurrence counts for books borrowed by the same members.

To avoid a self-join on loans, reading lists are shuffled as arrays to each book they contain, and
co-occurrences are counted within the partition. Three techniques bound the work per task while
keeping results exact: long lists are chunked, books on very many lists use partial aggregation,
and long lists that would dominate the workload are encoded in per-book bitmaps, one bit per list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import (
    lookup_join,
    get_shuffle_partitions,
    top_per_group,
    union_all,
)
from carrel.operators.core.ordered import OrderedGroups
from carrel.sources.scratch import materialize

# Target number of books per chunk. A member who needs more than one chunk is a bulk borrower.
CHUNK_BOOKS = 512

# Maximum number of ids collected into a single array for one book.
MAX_GATHERED = 100_000

# Bulk borrowers' lists are shuffled normally unless they generate more book pairs than all other
# lists combined, plus this margin. Up to that threshold, shuffling is cheaper than using bitmaps.
SPARE_MEETINGS = 10_000_000

_PAIR_COLUMNS = ("book_id", "other_book_id")


def also_borrowed_books(loans: DataFrame, k: int = 5) -> DataFrame:
    """Return each book's top `k` other books by shared borrowers, breaking ties by lowest id."""
    chunks = _chunk_reading_lists(loans.select("member_id", "book_id").dropna())
    is_bulk = F.col("chunks") > 1
    estimated_pairs = F.pow(F.size("books"), 2) * F.col("chunks")
    pair_totals = dict(chunks.groupBy(is_bulk).agg(F.sum(estimated_pairs)).collect())
    if pair_totals.get(True, 0) <= pair_totals.get(False, 0) + SPARE_MEETINGS:
        top_pairs = _get_top_coborrowed_books(_build_baskets(chunks), k)
    else:
        top_pairs = _get_top_pairs_with_bitmaps(
            _build_baskets(chunks.filter(~is_bulk)),
            _build_borrower_bitmaps(chunks.filter(is_bulk)),
            k,
        )
    return top_pairs.select("book_id", "position", "other_book_id", "shared_borrowers")


def _get_top_coborrowed_books(baskets: DataFrame, k: int) -> DataFrame:
    """Return each book's top `k` co-occurring books, with the count as `shared_borrowers`.

    Each row of `baskets` represents the cross product of two bounded arrays, `books` and
    `other_books`.
    """
    return _select_top_pairs(_count_cooccurrences(baskets, k), k)


def _select_top_pairs(pair_counts: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pair_counts, ["book_id"], [F.desc("shared_borrowers"), "other_book_id"], k
    )


def _count_cooccurrences(
    baskets: DataFrame, k: int, in_full: DataFrame | None = None
) -> DataFrame:
    """Count `shared_borrowers` for at least the top `k` pairs of each book.

    All pairs are counted for the books in `in_full`.
    """
    book_lists = baskets.select(F.explode("books").alias("book_id"), "other_books")
    id_counts = book_lists.groupBy("book_id").agg(
        F.sum(F.size("other_books")).alias("ids")
    )
    skewed_books = materialize(id_counts.filter(F.col("ids") > MAX_GATHERED))

    merged_lists = (
        lookup_join(book_lists, skewed_books, ["book_id"], "left_anti")
        .repartition(get_shuffle_partitions(baskets), "book_id")
        .groupBy("book_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list("other_books"))).alias("other_books")
        )
    )
    if in_full is None:
        in_full = skewed_books.limit(0)
    keep_all_flags = in_full.select("book_id", F.lit(True).alias("in_full"))
    colocated_pairs = _prune_candidate_pairs(
        merged_lists.join(keep_all_flags, "book_id", "left"), k
    )
    skewed_pairs = _explode_pairs(
        lookup_join(book_lists, skewed_books, ["book_id"], "left_semi")
    )
    # Aggregate separately because only the skewed pairs need another shuffle.
    return union_all(
        pairs.filter(F.col("book_id") != F.col("other_book_id"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_borrowers"))
        for pairs in (colocated_pairs, skewed_pairs)
    )


def _explode_pairs(book_lists: DataFrame) -> DataFrame:
    return book_lists.select("book_id", F.explode("other_books").alias("other_book_id"))


def _prune_candidate_pairs(merged_lists: DataFrame, k: int) -> DataFrame:
    """Explode each book's full, sorted co-occurrence array, keeping only top-`k` candidates.

    Most pairs occur once and therefore tie, so only the lowest ids among them can qualify.
    """
    next_ids = "slice(ids, 2, size(ids))"
    previous_ids = "array_prepend(ids, NULL)"
    lowest_ids = F.expr(f"if(in_full, ids, slice(array_distinct(ids), 1, {k + 1}))")
    return (
        merged_lists.withColumnRenamed("other_books", "ids")
        .withColumn("cutoff", F.array_max(lowest_ids))
        .selectExpr(
            "book_id", "cutoff", f"inline(arrays_zip(ids, {next_ids}, {previous_ids}))"
        )
        .toDF("book_id", "cutoff", "other_book_id", "next_id", "id_before")
        .filter("other_book_id <= cutoff OR other_book_id IN (next_id, id_before)")
    )


def _chunk_reading_lists(member_books: DataFrame) -> DataFrame:
    """Split each member's distinct `books` by hash into at most `chunks` rows.

    An approximate count is sufficient because the number of chunks does not affect the result.
    """
    num_chunks = F.ceil(
        F.approx_count_distinct("book_id", rsd=0.2) / CHUNK_BOOKS
    ).alias("chunks")
    bulk_members = materialize(
        member_books.groupBy("member_id").agg(num_chunks).filter(F.col("chunks") > 1)
    )
    return materialize(
        lookup_join(member_books, bulk_members, ["member_id"], "left")
        .fillna(1, ["chunks"])
        .groupBy(
            "member_id",
            "chunks",
            F.pmod(F.xxhash64("book_id"), "chunks").alias("chunk"),
        )
        .agg(F.collect_set("book_id").alias("books"))
    )


def _build_baskets(chunks: DataFrame) -> DataFrame:
    """Pair each chunk with itself and with every other chunk of the same reading list."""
    bulk_chunks = chunks.filter(F.col("chunks") > 1)
    other_chunks = bulk_chunks.selectExpr(
        "member_id", "chunk AS other_chunk", "books AS other_books"
    )
    cross_chunk_baskets = (
        bulk_chunks.withColumn(
            "other_chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        )
        .filter(F.col("other_chunk") != F.col("chunk"))
        .repartition(get_shuffle_partitions(chunks), "member_id", "other_chunk")
        .join(other_chunks, ["member_id", "other_chunk"])
        .select("books", "other_books")
    )
    return chunks.selectExpr("books", "books AS other_books").unionByName(
        cross_chunk_baskets
    )


def _build_borrower_bitmaps(bulk_chunks: DataFrame) -> DataFrame:
    """Return the bulk borrower bitmap (`mark`) and count (`bulk_readers`) for each book in the chunks.

    A bitmap has one bit per bulk borrower, stored as a sorted array of non-zero (word, bits) entries.
    """
    members = materialize(bulk_chunks.select("member_id").distinct())
    indexed_members = (
        OrderedGroups.of(members, [], ["member_id"]).count_before("number").rows
    )
    return materialize(
        bulk_chunks.join(indexed_members, "member_id")
        .selectExpr(
            "explode(books) AS book_id",
            "number div 64 AS word",
            "int(number % 64) AS bit",
        )
        .groupBy("book_id", "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .groupBy("book_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("mark"),
            F.sum(F.bit_count("bits")).alias("bulk_readers"),
        )
    )


def _count_shared_bits() -> Column:
    counts_by_word = F.map_zip_with(
        F.map_from_entries("mark"),
        F.map_from_entries("other_mark"),
        lambda _, left, right: F.coalesce(
            F.bit_count(left.bitwiseAND(right)), F.lit(0)
        ),
    )
    return F.coalesce(
        F.aggregate(F.map_values(counts_by_word), F.lit(0), lambda acc, x: acc + x),
        F.lit(0),
    )


def _get_top_pairs_with_bitmaps(
    baskets: DataFrame, marks: DataFrame, k: int
) -> DataFrame:
    """Return each book's top `k` pairs from regular `baskets` and bulk borrower bitmaps (`marks`).

    The intersection of two books' bitmaps gives their shared bulk borrowers. A top pair either
    ranks in the top `k` by bitmap alone or shares a regular borrower. In the latter case, the lookup
    is skipped if the pair could not reach rank `k` even with all of the book's bulk borrowers.
    """
    other_bitmaps = marks.selectExpr("book_id AS other_book_id", "mark AS other_mark")

    def add_bulk_counts(pair_counts: DataFrame) -> DataFrame:
        total = (F.col("shared_borrowers") + _count_shared_bits()).alias(
            "shared_borrowers"
        )
        return pair_counts.join(other_bitmaps, "other_book_id", "left").select(
            *_PAIR_COLUMNS, total
        )

    regular_counts = materialize(_count_cooccurrences(baskets, k, in_full=marks))
    top_regular_pairs = materialize(_select_top_pairs(regular_counts, k))
    thresholds = top_regular_pairs.filter(F.col("position") == k).selectExpr(
        "book_id", "shared_borrowers AS bar"
    )
    regular_candidates = regular_counts.join(
        marks.join(thresholds, "book_id", "left"), "book_id"
    ).filter("shared_borrowers + bulk_readers >= coalesce(bar, 0)")
    bitmap_candidates = (
        lookup_join(marks, _get_bitmap_candidates(marks, k), ["mark"])
        .selectExpr("book_id", "mark", "explode(shortlist) AS other_book_id")
        .withColumn("shared_borrowers", F.lit(0))
        .filter(F.col("book_id") != F.col("other_book_id"))
    )
    rescored_pairs = add_bulk_counts(
        bitmap_candidates.unionByName(
            regular_candidates.select(bitmap_candidates.columns)
        )
    )
    grouped_pairs = (
        top_regular_pairs.drop("position")
        .unionByName(rescored_pairs)
        .groupBy(*_PAIR_COLUMNS)
    )
    return _select_top_pairs(
        grouped_pairs.agg(F.max("shared_borrowers").alias("shared_borrowers")), k
    )


def _get_bitmap_candidates(marks: DataFrame, k: int) -> DataFrame:
    """Return up to `k + 1` candidates per bitmap, covering the top `k` by overlap for all its books.

    Books with the same bitmap differ only by id, so the lowest `k + 1` ids can represent them all.
    """
    representatives = materialize(top_per_group(marks, ["mark"], ["book_id"], k + 1))
    member_books = (
        representatives.select("book_id", F.inline("mark"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("bits", "bit") == 1)
        .selectExpr("word * 64 + bit AS member_id", "book_id")
    )
    top_pairs = _get_top_coborrowed_books(
        _build_baskets(_chunk_reading_lists(member_books)), k
    )
    return (
        representatives.filter(F.col("position") == 1)
        .join(top_pairs.select(*_PAIR_COLUMNS), "book_id", "left")
        .groupBy("mark")
        .agg(
            F.array_append(F.collect_list("other_book_id"), F.min("book_id")).alias(
                "shortlist"
            )
        )
    )
