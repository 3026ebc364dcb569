"""Rule-based and collaborative filtering book recommendations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.books import available_books, with_borrow_count
from carrel.operators.core.joins import (
    lookup_join,
    get_shuffle_partitions,
    with_join_hint,
    top_per_group,
)
from carrel.operators.core.ordered import OrderedGroups
from carrel.operators.members import MEMBER_NAME_COLUMNS
from carrel.operators.networks.communities import (
    build_reading_edges,
    propagate_until_converged,
)
from carrel.sources.scratch import materialize

# Side length of the square tiles used to build the member-book matrix.
TILE_ROWS = 1_024

# Added to a community's reader count to down-weight communities with few readers.
READER_SMOOTHING = 20

# Weight of a book's share of all readers in its score, independent of member preferences.
POPULARITY_WEIGHT = 0.1

# Number of top-ranked books tracked in a member's read bitmask, which must fit in one bigint.
HEAD_BOOKS = 64


def member_book_candidates(
    members: DataFrame, books: DataFrame, n: int | None
) -> DataFrame:
    """Return the first `n` member-book pairs in id order, or the full cross join if `n` is None.

    Both sides are grouped into blocks, and each required pair of blocks is exploded into a tile.
    The full cross join is not shuffled again, so its rows come tile by tile, not in id order.
    """
    members = members.select(*MEMBER_NAME_COLUMNS)
    books = books.select("book_id", "title", "category")
    if n is not None and n <= TILE_ROWS:
        first_books = (
            books.orderBy("book_id").limit(n).agg(F.collect_list(F.struct("*")))
        )
        tile = (
            members.orderBy("member_id")
            .limit(n)
            .withColumn("books", first_books.scalar())
        )
        return (
            tile.select(*MEMBER_NAME_COLUMNS, F.inline("books"))
            .orderBy("member_id", "book_id")
            .limit(n)
        )

    def build_blocks(df: DataFrame, side: str) -> DataFrame:
        numbered = OrderedGroups.of(df, [], [f"{side}_id"]).count_before("number").rows
        block_rows = F.sort_array(F.collect_list(F.struct(*df.columns))).alias(
            f"{side}s"
        )
        return numbered.groupBy(F.expr(f"number div {TILE_ROWS} AS {side}_block")).agg(
            block_rows
        )

    book_blocks = build_blocks(books, "book")
    num_books = book_blocks.agg(F.sum(F.size("books"))).first()[0] or 1
    tile_offset = (F.col("member_block") * num_books + F.col("book_block")) * TILE_ROWS
    pair_index = (
        tile_offset + F.col("down").cast("bigint") * num_books + F.col("across")
    )
    pairs = (
        build_blocks(members, "member")
        .withColumn(
            "book_block",
            F.explode(F.sequence(F.lit(0), F.lit((num_books - 1) // TILE_ROWS))),
        )
        .filter(F.lit(True) if n is None else tile_offset < n)
        .join(book_blocks, "book_block")
        .repartition(get_shuffle_partitions(books), "member_block", "book_block")
        .select("*", F.posexplode("members").alias("down", "member"))
        .select("*", F.posexplode("books").alias("across", "book"))
    )
    if n is not None:
        pairs = pairs.filter(pair_index < n).orderBy(pair_index)
    return pairs.select("member.*", "book.*")


def _get_top_unread_ranks(
    readers: DataFrame,
    read_ranks: DataFrame,
    k: int,
    keys: Sequence[str] = ("member_id",),
) -> DataFrame:
    """Return the `k` lowest 1-based ranks missing from `read_ranks` for each key in `readers`.

    Each such rank is at most `k` past rank 0 or a rank already read, which avoids a cross join with
    the full ranking. `read_ranks` must include `loan_count`, an upper bound on its row count per
    key, so that ranks above `loan_count + k` can be pruned.
    """
    top_read_ranks = read_ranks.filter(F.col("rank") <= F.col("loan_count") + k)
    unread_ranks = (
        top_read_ranks.select(*keys, "rank")
        .unionByName(readers.select(*keys, F.lit(0).alias("rank")))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .groupBy(*keys, (F.col("rank") + F.col("offset")).alias("rank"))
        .agg(F.min("offset").alias("offset"))
        .filter(F.col("offset") > 0)
    )
    return top_per_group(unread_ranks.drop("offset"), keys, ["rank"], k)


def recommend_unread_books(
    members: DataFrame, books: DataFrame, loans: DataFrame, k: int = 3
) -> DataFrame:
    """Recommend the `k` most borrowed available, unread books in each member's favourite category.

    Ties are broken by ascending category name and ascending book id.
    """
    categorized_books = books.filter(F.col("category").isNotNull())
    candidates = materialize(
        with_borrow_count(available_books(categorized_books).drop("title"), loans)
    )
    by_popularity = OrderedGroups.of(
        candidates.withColumn("most_first", -F.col("borrow_count")),
        ["category"],
        ["most_first", "book_id"],
    )
    ranking = materialize(
        by_popularity.numbered("rank").rows.select(
            "category", "rank", "book_id", "borrow_count"
        )
    )
    top_categories = materialize(
        loans.join(categorized_books, "book_id")
        .groupBy("member_id", "category")
        .agg((-F.count("*")).alias("most_first"))
        .groupBy("member_id")
        .agg(F.min(F.struct("most_first", "category")).alias("best"))
        .join(members, "member_id", "left_semi")
        .select(
            "member_id",
            "best.category",
            (-F.col("best.most_first")).alias("loan_count"),
        )
    )
    read_ranks = loans.join(ranking, "book_id").join(
        top_categories, ["member_id", "category"]
    )
    return (
        lookup_join(
            _get_top_unread_ranks(top_categories, read_ranks, k),
            top_categories,
            ["member_id"],
        )
        .join(ranking, ["category", "rank"])
        .select("member_id", "position", "category", "book_id", "borrow_count")
    )


def recommend_books_learned(
    loans: DataFrame, before: date, k: int = 10, tolerance: float = 1e-4
) -> DataFrame:
    """Recommend `k` unread books per member, trained on all loans issued earlier than `before`.

    Books are clustered into communities by label propagation, until the relative modularity gain
    is at most `tolerance`. A book's `score` is the member's affinity for its community times its
    share of the community's readers, plus a small global popularity term. All loans are used and no
    book pairs are generated, so the cost is linear in the number of loans. Within a community the
    score follows popularity, so the overall top `k` are among the top unread books of each ranking.
    """
    edges = build_reading_edges(loans.filter(F.col("issue_date") < F.lit(before)))
    # Merged communities would be too coarse to distinguish member preferences.
    book_labels = propagate_until_converged(
        edges, tolerance, merging=False
    ).books.select("book_id", "label")
    popularity = edges.groupBy("book_id").agg(F.count("*").alias("readers"))
    books = materialize(popularity.join(book_labels, "book_id"))

    community_sizes = books.groupBy("label").agg(
        (F.sum("readers") + READER_SMOOTHING).alias("size")
    )
    community_candidates = lookup_join(
        _get_popular_unread_books(edges, books, ["label"], k),
        community_sizes,
        ["label"],
    )
    affinity = F.col("loan_count") / F.col("size")
    popularity_factor = (
        POPULARITY_WEIGHT / edges.agg(F.count_distinct("member_id")).scalar()
    )
    candidates = (
        community_candidates.unionByName(
            _get_popular_unread_books(edges, books, [], k), allowMissingColumns=True
        )
        .withColumn(
            "score",
            F.col("readers") * (F.coalesce(affinity, F.lit(0)) + popularity_factor),
        )
        .select("member_id", "book_id", "score")
    )
    # A book appears at most twice per member: from its community's ranking and the global one.
    sort_order = [F.desc("score"), "book_id"]
    top_candidates = top_per_group(candidates, ["member_id"], sort_order, 2 * k)
    deduplicated = top_candidates.groupBy("member_id", "book_id").agg(
        F.max("score").alias("score")
    )
    recommendations = top_per_group(deduplicated, ["member_id"], sort_order, k)
    return recommendations.select("member_id", "position", "book_id", "score")


def _get_popular_unread_books(
    edges: DataFrame, books: DataFrame, group_keys: list[str], k: int
) -> DataFrame:
    """Return each member's `k` most popular unread books in every group they have read from.

    Rows include the book's `readers` and the member's total edge weight in the group as `loan_count`.
    Uses the top `HEAD_BOOKS` books, falling back to the full ranking if fewer than `k` are unread.
    """
    keys = ["member_id", *group_keys]
    by_popularity = OrderedGroups.of(
        books.select(
            "book_id", "readers", *group_keys, (-F.col("readers")).alias("most_first")
        ),
        group_keys,
        ["most_first", "book_id"],
    )
    ranking = materialize(by_popularity.numbered("rank").rows.drop("most_first"))
    in_head = F.col("rank") <= HEAD_BOOKS
    read_mask = F.bit_or(
        F.when(in_head, F.expr("shiftleft(1L, int(rank - 1))")).otherwise(0)
    )
    by_reader = edges.join(ranking, "book_id").groupBy(*keys)
    readers = materialize(
        by_reader.agg(F.sum("weight").alias("loan_count"), read_mask.alias("read"))
    )
    has_enough_unread = F.bit_count("read") + k <= HEAD_BOOKS

    head_array = F.sort_array(
        F.collect_list(F.struct("rank", "book_id", "readers"))
    ).alias("head")
    heads = ranking.filter(in_head).groupBy(*group_keys).agg(head_array)
    head_readers = readers.filter(has_enough_unread)
    head_readers = (
        lookup_join(head_readers, heads, group_keys)
        if group_keys
        else head_readers.withColumn("head", heads.scalar())
    )
    # Shift this book's bit into the sign position, discarding the bits of books ranked after it.
    shifted_mask = F.expr("shiftleft(read, int(64 - rank))")
    columns = [*keys, "loan_count", "book_id", "readers"]
    head_results = (
        head_readers.select(*readers.columns, F.inline("head"))
        .filter((shifted_mask >= 0) & (F.col("rank") - F.bit_count(shifted_mask) <= k))
        .select(columns)
    )

    fallback_readers = readers.filter(~has_enough_unread)
    if fallback_readers.isEmpty():
        return head_results
    fallback_edges = edges.join(
        with_join_hint(fallback_readers.select("member_id").distinct()), "member_id"
    )
    unread_ranks = _get_top_unread_ranks(
        fallback_readers,
        fallback_edges.join(ranking, "book_id").join(fallback_readers, keys),
        k,
        keys,
    )
    return head_results.union(
        lookup_join(unread_ranks, fallback_readers, keys)
        .join(ranking, [*group_keys, "rank"])
        .select(columns)
    )
