"""Catalogue search by full author name and title substring.

Matching ignores case but not accents or whitespace. Title fragments are literal, with no wildcards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import lookup_join
from carrel.sources.scratch import materialize

# Up to this many distinct searches per author are checked directly against all the author's books.
MAX_DIRECT_SEARCHES = 64

# Maximum length of the n-gram join key used for authors with more searches than that.
MAX_NGRAM_LENGTH = 8

_SEARCH_COLUMNS = ["author", "fragment"]


def search_books(books: DataFrame, author: str, title_fragment: str) -> DataFrame:
    """Return the books by `author` whose title contains `title_fragment`."""
    return books.filter(
        (F.lower("author") == F.lower(F.lit(author)))
        & F.lower("title").contains(F.lower(F.lit(title_fragment)))
    )


def answer_searches(
    searches: DataFrame, books: DataFrame, direct_searches: int = MAX_DIRECT_SEARCHES
) -> DataFrame:
    """Return one row per search and matching book, with null book columns for unmatched searches.

    `searches` has `enquiry_id`, `author` and `title_fragment`. Duplicate searches are evaluated once.
    """
    normalized = searches.select(
        "enquiry_id",
        F.lower("author").alias("author"),
        F.lower("title_fragment").alias("fragment"),
    )
    distinct_searches = normalized.select(*_SEARCH_COLUMNS).dropna().distinct()
    matches = materialize(_match_searches(distinct_searches, books, direct_searches))
    # Avoid a single outer join, which could not split a skewed search's matches across tasks.
    unmatched = lookup_join(
        normalized,
        matches.select(*_SEARCH_COLUMNS).distinct(),
        _SEARCH_COLUMNS,
        "left_anti",
    )
    results = normalized.join(matches, _SEARCH_COLUMNS).unionByName(
        unmatched, allowMissingColumns=True
    )
    return results.select("enquiry_id", "book_id", "title", "available_copies")


def find_matching_books(searches: DataFrame, books: DataFrame) -> DataFrame:
    """Return the id, title and lowercase author of each distinct book that matches any search."""
    normalized = searches.select(F.lower("author"), F.lower("title_fragment")).toDF(
        *_SEARCH_COLUMNS
    )
    matches = _match_searches(
        normalized.dropna().distinct(), books, MAX_DIRECT_SEARCHES
    )
    return matches.select("book_id", "title", "author").distinct()


def _match_searches(
    searches: DataFrame, books: DataFrame, direct_searches: int
) -> DataFrame:
    """Match distinct searches to books, using n-gram blocking to avoid comparing every pair.

    The join key is the author and the fragment's leading n-gram, which any matching title must
    contain. Titles are exploded into n-grams of only the lengths their author's searches need. For
    most authors that length is 0 and the n-gram is empty. Candidates are then checked against the
    full fragment.
    """
    prefix_length = F.least(F.length("fragment"), F.lit(MAX_NGRAM_LENGTH))
    lengths_by_author = searches.groupBy("author").agg(
        F.when(F.count("*") > direct_searches, F.collect_set(prefix_length))
        .otherwise(F.array(F.lit(0)))
        .alias("widths")
    )
    search_ngrams = lookup_join(searches, lengths_by_author, ["author"]).select(
        "author", "fragment", F.left("fragment", F.array_max("widths")).alias("gram")
    )

    titles = books.select(
        "book_id",
        "title",
        "available_copies",
        F.lower("author").alias("author"),
        F.lower("title").alias("text"),
    )
    ngram_length = F.col("width")
    last_start = F.when(ngram_length == 0, 1).otherwise(
        F.length("text") - ngram_length + 1
    )
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.substr("text", start, ngram_length),
    )
    title_ngrams = (
        lookup_join(titles, lengths_by_author, ["author"])
        .withColumn("width", F.explode("widths"))
        .filter(ngram_length <= F.length("text"))
        .withColumn("gram", F.explode(F.array_distinct(ngrams)))
    )
    return (
        title_ngrams.join(search_ngrams, ["author", "gram"])
        .filter(F.contains("text", "fragment"))
        .select("author", "fragment", "book_id", "title", "available_copies")
    )
