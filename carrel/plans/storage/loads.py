"""Jobs that load exports and change logs into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import steps
from carrel.functions.loans import TOTAL_TYPE
from carrel.operators import changes, loading
from carrel.operators.core.joins import union_all
from carrel.sources.catalog import create_library, get_default_database
from carrel.sources.library import Library
from carrel.sources.schemas import IMPORT_TABLES, STORED_SCHEMAS, to_ddl
from carrel.sources.tables import Replace, create_empty_table


def setup_library(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build a new library from a full export, enforcing all constraints, and create its database.

    Invalid rows are written to `rejected_<table>` with a reason. The database name defaults to one
    derived from the output folder. Returns a summary of the four tables, queried from the database.
    """
    source = Library.open(spark, Library.open(spark, folder).origin)
    tables = {
        name: create_empty_table(spark, to_ddl(schema))
        for name, schema in STORED_SCHEMAS.items()
    }
    for name, import_table in IMPORT_TABLES.items():
        load_result = loading.load_rows(
            name, source.table(import_table), tables[name], parents=tables
        )
        tables |= {name: load_result.accepted, f"rejected_{name}": load_result.rejected}
    writes = {name: Replace(df) for name, df in tables.items()}
    library = source.publish("setup_library", output, **writes)

    database = database or get_default_database(library)
    create_library(library, database)
    return union_all(
        _summarize_table(library, database, name) for name in STORED_SCHEMAS
    )


def _summarize_table(library: Library, database: str, name: str) -> DataFrame:
    df = library.spark.table(f"{database}.{name}")
    decimal_columns = [
        column for column, dtype in df.dtypes if dtype.startswith("decimal")
    ]
    rejected_count = F.lit(0)
    if name in IMPORT_TABLES:
        rejected_count = library.table(f"rejected_{name}").agg(F.count("*")).scalar()
    totals = df.agg(
        F.count("*").alias("stored_rows"),
        (F.sum(decimal_columns[0]) if decimal_columns else F.lit(None))
        .cast(TOTAL_TYPE)
        .alias("amount_total"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        "stored_rows",
        rejected_count.cast("bigint").alias("rejected_rows"),
        "amount_total",
    )


def load_books(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append valid rows from the book export to `books` and quarantine the rest."""
    return _load_table(Library.open(spark, folder), "books", output)


def load_members(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append valid rows from the member export to `members` and quarantine the rest."""
    return _load_table(Library.open(spark, folder), "members", output)


def load_loans(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append valid rows from the loan export to `loans` and quarantine the rest."""
    return _load_table(Library.open(spark, folder), "loans", output)


def load_loan_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the loan export in batches, accepting or rejecting each batch atomically."""
    library = Library.open(spark, folder)
    load_result = loading.load_loan_batches(
        library.table("loan_imports"), library.loans, library.members, library.books
    )
    library.publish(
        "load_loan_batches", output, **steps.store_import("loans", load_result)
    )
    return load_result.batches


def _load_table(library: Library, name: str, output: str | None) -> DataFrame:
    load_result = steps.validate_import(library, name)
    library.publish(f"load_{name}", output, **steps.store_import(name, load_result))
    return load_result.receipt


def merge_loan_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into `loans` and return the published table."""
    library = Library.open(spark, folder)
    change_log = library.table("loan_changes")
    affected_loans = library.touched(
        "loans", change_log.select("transaction_id")
    ).narrowed()
    merged = affected_loans.update(
        changes.merge_loan_changes(affected_loans.rows, change_log)
    )
    return library.publish("merge_loan_changes", output, loans=merged).loans


def loan_version_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Publish `loan_versions`: every version of each loan with its validity range (SCD Type 2).

    Returns that table or, if `after_seq` is given, a snapshot of the loans just after that change.
    """
    library = Library.open(spark, folder)
    versions = changes.loan_versions(library.loans, library.table("loan_changes"))
    published = library.publish(
        "loan_version_history", output, loan_versions=Replace(versions)
    )
    history = published.table("loan_versions")
    return (
        history
        if after_seq is None
        else changes.get_loans_as_of_seq(history, after_seq)
    )
