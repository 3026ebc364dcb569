"""Tests for data loading and constraint checks. The malformed values are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrel import Library
from carrel.functions.parsing import parse_amount, parse_date
from carrel.operators import constraints
from carrel.plans.storage import loads
from carrel.sources.schemas import CONSTRAINTS, IMPORT_TABLES, STORED_SCHEMAS
from tests.support import collect_multiset, book, numbered, rows


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(rows(df.select("text", parser(F.col("text")))))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024",
        "2024-02-09\n",
        "2024-02-09 10:15",
        None,
    ]
    assert parse_texts(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_amount_rounds_to_cents_and_rejects_invalid_values(spark):
    valid = {
        "-2.675": "-2.68",
        "0.005": "0.01",
        "007": "7",
        "9999.994" + "9" * 50: "9999.99",
    }
    invalid = [
        "9999.995",
        "-10000",
        "9" * 50,
        "1e3",
        " 5",
        "5\n",
        "+5",
        "5.",
        "NaN",
        "",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert parse_texts(spark, parse_amount, [*valid, *invalid]) == expected


def test_duplicate_checks_ignore_rows_rejected_by_earlier_checks(spark, library_of):
    def make_import_row(book_id: int, isbn: str | None, **values) -> dict:
        return book(book_id, isbn=isbn, publication_year="2001-01-01") | values

    cases = [
        (make_import_row(2, "b", title=None), "missing_value"),
        (make_import_row(2, "A"), "duplicate_isbn"),
        (make_import_row(2, "c"), "duplicate_key"),
        (make_import_row(3, "C"), "loaded"),
        (make_import_row(1, "d"), "duplicate_key"),
        (make_import_row(4, None, title="𝔸" * 25), "loaded"),
        (make_import_row(5, None), "loaded"),
        (make_import_row(6, "b", title="𝔸" * 26), "too_long"),
        (make_import_row(6, "b", title="𝔸" * 26, price="x"), "bad_amount"),
        (make_import_row(6, "b", price="x", publication_year=""), "bad_date"),
    ]
    import_rows = numbered("row_no", (row for row, _ in cases))
    outcomes_df = loads.load_books(
        spark, library_of(books=[book(1, isbn="a")], book_imports=import_rows)
    )
    assert rows(outcomes_df.orderBy("row_no"), "outcome") == [
        (outcome,) for _, outcome in cases
    ]


@pytest.mark.parametrize("table", list(IMPORT_TABLES))
def test_load_appends_valid_rows_and_quarantines_rejected_rows(
    spark, awkward, output, table
):
    key = CONSTRAINTS[table].key
    load = getattr(loads, f"load_{table}")
    outcomes = rows(load(spark, awkward, output), "row_no", key, "outcome")
    before = Library.open(spark, awkward)
    after = Library.open(spark, output)

    assert after.table(table).dtypes == list(STORED_SCHEMAS[table].items())
    assert not collect_multiset(before.table(table)) - collect_multiset(
        after.table(table)
    )
    added = collect_multiset(after.table(table), key) - collect_multiset(
        before.table(table), key
    )
    assert added and added == Counter(
        (k,) for _, k, outcome in outcomes if outcome == "loaded"
    )

    reasons = {
        row_no: outcome for row_no, _, outcome in outcomes if outcome != "loaded"
    }
    import_rows = rows(before.table(IMPORT_TABLES[table]))
    expected = Counter(
        (*row, reasons[row[0]]) for row in import_rows if row[0] in reasons
    )
    assert collect_multiset(after.table(f"rejected_{table}")) == expected


def test_rejected_batch_loads_no_rows_and_reserves_no_keys(spark, library_of, output):
    batches = {
        1: ([10, 11], "loaded"),
        2: ([11, 12], "duplicate_key"),
        3: ([12, 13], "loaded"),
        4: ([14, None], "invalid"),
        5: ([14], "loaded"),
        6: ([15, 15], "duplicate_key"),
        7: ([1, 16], "duplicate_key"),
    }
    import_rows = (
        {"batch_id": b, "transaction_id": n}
        for b, (ids, _) in batches.items()
        for n in ids
    )
    folder = library_of(
        loans=[{"transaction_id": 1}], loan_imports=numbered("row_no", import_rows)
    )
    expected = [
        (batch_id, len(ids), outcome) for batch_id, (ids, outcome) in batches.items()
    ]
    assert sorted(rows(loads.load_loan_batches(spark, folder, output))) == expected
    after = Library.open(spark, output)
    assert sorted(n for (n,) in rows(after.loans, "transaction_id")) == [
        1,
        10,
        11,
        12,
        13,
        14,
    ]
    assert collect_multiset(after.table("rejected_loans"), "batch_id") == {
        (2,): 2,
        (4,): 2,
        (6,): 2,
        (7,): 2,
    }


def test_setup_library_is_idempotent_and_satisfies_constraints(spark, awkward, output):
    first_result = collect_multiset(
        loads.setup_library(spark, awkward, output, database="town")
    )
    assert (
        collect_multiset(loads.setup_library(spark, awkward, output, database="town"))
        == first_result
    )

    tables = {name: spark.table(f"town.{name}") for name in STORED_SCHEMAS}
    assert all(
        tables[name].dtypes == list(schema.items())
        for name, schema in STORED_SCHEMAS.items()
    )
    books, members, loans, _ = tables.values()
    violations = [constraints.check_foreign_keys({"loans": loans}, members, books)]
    for name, rules in CONSTRAINTS.items():
        checks = [
            constraints.check_primary_key,
            constraints.check_not_null,
            constraints.check_column_bounds,
            *([constraints.check_unique] if rules.unique else []),
        ]
        violations += [check(tables[name], name, rules.key) for check in checks]
    assert all(df.isEmpty() for df in violations)


def test_stored_fine_above_import_limit_is_reported(spark, library_of):
    loans = numbered(
        "transaction_id", ({"fine_amount": Decimal(n)} for n in (9_995, 10_000))
    )
    loans_df = Library.open(spark, library_of(loans=loans)).loans
    violations_df = constraints.check_column_bounds(loans_df, "loans", "transaction_id")
    assert rows(violations_df) == [(2, "fine_amount", "out_of_range", "10000.00", 8)]
