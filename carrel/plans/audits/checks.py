"""Data quality checks on the exports and stored tables. An empty result means no violations."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import constraints, reconciliation, registration
from carrel.operators.core.joins import union_all
from carrel.policy import FINE_PER_DAY, RUN_DATE
from carrel.sources.library import Library
from carrel.sources.schemas import CONSTRAINTS, IMPORT_TABLES


def _audit_exports(
    library: Library,
    check: Callable[[DataFrame, str], DataFrame],
    tables: Iterable[str],
) -> DataFrame:
    return union_all(
        check(library.table(IMPORT_TABLES[table]), table).select(
            F.lit(IMPORT_TABLES[table]).alias("table_name"), "*"
        )
        for table in tables
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate primary keys in each export."""
    return _audit_exports(
        Library.open(spark, folder), constraints.check_primary_key, IMPORT_TABLES
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find exported rows with a duplicate ISBN or email, ignoring case."""
    tables = [table for table in IMPORT_TABLES if CONSTRAINTS[table].unique]
    return _audit_exports(Library.open(spark, folder), constraints.check_unique, tables)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find exported books with a null title or publication date."""
    return constraints.check_not_null(
        Library.open(spark, folder).table("book_imports"), "books"
    )


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find exported values that exceed their column's maximum length or numeric range."""
    return _audit_exports(
        Library.open(spark, folder), constraints.check_column_bounds, IMPORT_TABLES
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find references to unknown members and books in live, archived and exported loans."""
    library = Library.open(spark, folder)
    tables = {
        name: library.table(name) for name in ("loans", "loan_archive", "loan_imports")
    }
    return constraints.check_foreign_keys(tables, library.members, library.books)


def check_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored tables by counting the rows that violate each constraint."""
    library = Library.open(spark, folder)
    return constraints.count_violations(
        {name: library.table(name) for name in CONSTRAINTS}
    )


def reconcile_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Find books whose available copies do not equal total copies minus active loans."""
    library = Library.open(spark, folder)
    return reconciliation.reconcile_stock(library.books, library.loans)


def reconcile_fines(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, rate: int = FINE_PER_DAY
) -> DataFrame:
    """Total the stored fines below, equal to and above the expected amount, by membership type."""
    library = Library.open(spark, folder)
    return reconciliation.reconcile_fines(library.loans, library.members, as_of, rate)


def audit_archive_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each duplicate loan id across the live and archived loans by cause."""
    library = Library.open(spark, folder)
    return reconciliation.audit_archive_ids(library.loans, library.loan_archive)


def duplicate_member_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group members and applicants linked by shared emails or phones."""
    library = Library.open(spark, folder)
    applications = library.table("member_applications")
    return registration.find_duplicate_member_groups(library.members, applications)
