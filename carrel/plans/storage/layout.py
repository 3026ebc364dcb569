"""Table scans and read-optimized clustered layouts."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import changes, search
from carrel.operators.core.joins import union_all
from carrel.operators.enquiries import filter_by_kind
from carrel.operators.loans import LEDGER_COLUMNS, loan_ledger
from carrel.sources import clustered
from carrel.sources.copies import KEY_COLUMN, LAYOUTS
from carrel.sources.library import Library
from carrel.sources.schemas import LOAN_SCHEMA
from carrel.sources.scratch import materialize
from carrel.sources.tables import Replace

# Default scan projection when no table is given: the loan columns the desk uses for follow-up.
DESK_COLUMNS = ("transaction_id", "book_id", "due_date", "fine_amount", "status")

# Loan columns included in lookup results.
LOOKUP_COLUMNS = ("due_date", "return_date", "fine_amount", "status")


def scan_table(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    columns: Sequence[str] | None = None,
    return_year: int | None = None,
) -> DataFrame:
    """Read a table from `folder`, optionally selecting columns. Unknown names raise an error.

    `return_year` filters to loans returned in that year and prunes the other archive partitions.
    """
    if table is None:
        table, columns = "loans", columns or DESK_COLUMNS
    library = Library.open(spark, folder)
    df = library.table(table, columns)
    if return_year is None:
        return df
    stored_table = library.locate(table)
    if stored_table.range_column == "return_date":
        stored_table = stored_table.in_ranges([return_year])
    return (
        stored_table.read(spark)
        .filter(F.year("return_date") == return_year)
        .select(df.columns)
    )


def write_clustered(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish clustered copies for fast lookups: books by author and title, loans by member and book.

    Subsequent jobs keep the copies in sync. Returns the row count and row id range for each key
    value, read from the published copies.
    """
    library = Library.open(spark, folder)
    published = library.publish(
        "write_clustered", output, **clustered.copies(library, LAYOUTS)
    )
    return union_all(
        published.table(name)
        .groupBy(F.lit(name).alias("layout"), F.col(KEY_COLUMN).alias("key_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(layout.row_id).alias("min_id"),
            F.max(layout.row_id).alias("max_id"),
        )
        .withColumn("key_value", F.col("key_value").cast("string"))
        for name, layout in LAYOUTS.items()
    )


def lookups_after_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into the loans and their clustered copies, then query the copies.

    Missing copies are written first. Returns each copy's rows for the enquiries: books matching a
    search, all books with those titles, the matched books' loans, and the loans of members
    referenced by a history enquiry.
    """
    before = _publish_missing_copies(
        Library.open(spark, folder), "lookups_after_changes", output, LAYOUTS
    )
    change_log = before.table("loan_changes")
    affected_loans = before.touched(
        "loans", change_log.select("transaction_id")
    ).narrowed()
    after = before.advance(
        None,
        loans=affected_loans.update(
            changes.merge_loan_changes(affected_loans.rows, change_log)
        ),
    )

    enquiries = after.table("enquiries")
    searches = filter_by_kind(enquiries, "search")
    candidate_books = clustered.scan_for_keys(after, "books_by_author", searches)
    matched_books = materialize(search.find_matching_books(searches, candidate_books))
    lookup_keys = {
        "books_by_title": matched_books,
        "loans_by_book": matched_books,
        "loans_by_member": filter_by_kind(enquiries, "history"),
    }
    results = {
        name: clustered.lookup_by_keys(after, name, keys)
        for name, keys in lookup_keys.items()
    }
    results["books_by_author"] = LAYOUTS["books_by_author"].keyed(matched_books)
    return union_all(_to_lookup_rows(name, df) for name, df in results.items())


def indexed_loan_ledgers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish `member_ledger` and `book_ledger` by joining members and books to clustered loans.

    The two clustered loan copies are written first if missing; after that, loans are not shuffled.
    A member or book with no loans gets one row with null loan columns. Returns the union of both
    ledgers.
    """
    source = Library.open(spark, folder)
    layout_names = {kind: f"loans_by_{kind}" for kind in LEDGER_COLUMNS}
    library = _publish_missing_copies(
        source, "indexed_loan_ledgers", output, layout_names.values()
    )
    ledgers = {}
    for kind, layout_name in layout_names.items():
        build_ledger = partial(loan_ledger, kind)
        ledger_df = clustered.per_owner(
            library,
            layout_name,
            build_ledger,
            with_loans=partial(build_ledger, how="inner"),
        )
        ledgers[f"{kind}_ledger"] = Replace(ledger_df)
    return union_all(map(library.advance(None, **ledgers).table, ledgers))


def _publish_missing_copies(
    library: Library, job: str, output: str | None, layout_names: Iterable[str]
) -> Library:
    missing = (name for name in layout_names if name not in library.published)
    return library.publish(job, output, **clustered.copies(library, missing))


def _to_lookup_rows(layout_name: str, df: DataFrame) -> DataFrame:
    missing_columns = {
        c: F.lit(None).cast(LOAN_SCHEMA[c])
        for c in LOOKUP_COLUMNS
        if c not in df.columns
    }
    return df.withColumns(missing_columns).select(
        F.lit(layout_name).alias("layout"),
        F.col(KEY_COLUMN).cast("string").alias("key_value"),
        F.col(LAYOUTS[layout_name].row_id).alias("row_id"),
        *LOOKUP_COLUMNS,
    )
