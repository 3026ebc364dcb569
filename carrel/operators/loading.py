"""Parse a branch export into typed rows and validate them against a table's constraints.

Parquet does not enforce constraints, so they are checked on load. Values are never trimmed or
repaired: a row is either accepted as is, or rejected unchanged with the first applicable reason.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.parsing import parse_amount, parse_date
from carrel.operators.core.claims import find_rejected_claims
from carrel.operators.core.joins import (
    flag_orphan_keys,
    lookup_join,
    find_existing_values,
)
from carrel.sources.schemas import CONSTRAINTS, Constraints
from carrel.sources.scratch import materialize

LOADED = "loaded"
INVALID = "invalid"
DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class LoadResult:
    """Every row of an export, unchanged, with its `outcome`."""

    rows: DataFrame
    rules: Constraints

    @property
    def accepted(self) -> DataFrame:
        """The rows to append, converted to the table's schema."""
        loaded = self.rows.filter(F.col("outcome") == LOADED)
        return loaded.withColumns(_parse_typed_columns(self.rules)).select(
            *self.rules.columns
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows, unchanged, with their `outcome`."""
        return self.rows.filter(F.col("outcome") != LOADED)

    @property
    def receipt(self) -> DataFrame:
        """Each row's number, key and outcome, plus its parsed dates and amounts if loaded."""
        is_loaded = F.col("outcome") == LOADED
        parsed_cols = [
            F.when(is_loaded, value).alias(name)
            for name, value in _parse_typed_columns(self.rules).items()
        ]
        return self.rows.select("row_no", self.rules.key, "outcome", *parsed_cols)


@dataclass(frozen=True)
class BatchLoadResult(LoadResult):
    """A load validated per batch. `batches` has each batch's `row_count` and `outcome`."""

    batches: DataFrame


def load_rows(
    table: str,
    export: DataFrame,
    existing: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
) -> LoadResult:
    """Validate each row of an export for `table`, which already contains the `existing` rows.

    `parents` maps names to the tables referenced by its foreign keys. Otherwise valid rows are
    deduplicated by primary key and then by unique column, keeping the lowest `row_no` each time.
    """
    constraints = CONSTRAINTS[table]
    validated = materialize(_validate_rows(export, constraints, parents or {}))
    unique_checks = {DUPLICATE_KEY: F.col(constraints.key).alias("value")}
    if constraints.unique:
        unique_checks[f"duplicate_{constraints.unique}"] = F.lower(
            constraints.unique
        ).alias("value")
    for reason, value in unique_checks.items():
        existing_values = find_existing_values(
            existing.select(value), export.select(value), "value"
        )
        validated = _reject_duplicates(validated, value, existing_values, reason)

    errors = validated.select("row_no", F.col("fault").alias("outcome")).dropna()
    outcomes = export.join(errors, "row_no", "left").fillna(LOADED, ["outcome"])
    return LoadResult(materialize(outcomes), constraints)


def load_loan_batches(
    export: DataFrame, loans: DataFrame, members: DataFrame, books: DataFrame
) -> BatchLoadResult:
    """Validate a loan export as a sequence of atomic batch inserts, in `batch_id` order.

    One invalid row or duplicate id rejects its whole batch. Rejected batches never block later ones.
    """
    constraints = CONSTRAINTS["loans"]
    validated = _validate_rows(
        export, constraints, {"members": members, "books": books}
    )
    ids = validated.groupBy("batch_id", constraints.key).agg(
        F.count("*").alias("copies"), F.count("fault").alias("faults")
    )
    ids = materialize(flag_orphan_keys(ids, loans, constraints.key, "free"))
    has_duplicates = F.bool_or((F.col("copies") > 1) | ~F.col("free"))
    batch_error = F.when(F.sum("faults") > 0, INVALID).when(
        has_duplicates, DUPLICATE_KEY
    )
    batches = materialize(
        ids.groupBy("batch_id").agg(
            F.sum("copies").alias("row_count"), batch_error.alias("fault")
        )
    )

    valid_ids = ids.join(
        batches.filter(F.col("fault").isNull()), "batch_id", "left_semi"
    )
    rejected = find_rejected_claims(
        valid_ids.select("batch_id", constraints.key).toDF("turn", "token")
    )
    conflict_outcome = F.when(F.col("turn").isNull(), LOADED).otherwise(DUPLICATE_KEY)
    batches = batches.join(rejected, F.col("batch_id") == F.col("turn"), "left").select(
        "batch_id", "row_count", F.coalesce("fault", conflict_outcome).alias("outcome")
    )
    return BatchLoadResult(
        lookup_join(export, batches.drop("row_count"), ["batch_id"]),
        constraints,
        batches,
    )


def _parse_typed_columns(constraints: Constraints) -> dict[str, Column]:
    """Parse the table's date and amount columns from strings. Unparseable values become null."""
    dates = {name: parse_date(F.col(name)) for name in constraints.dates}
    amounts = {
        name: parse_amount(F.col(name)).cast(constraints.columns[name])
        for name in constraints.amounts
    }
    return {**dates, **amounts}


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _validate_rows(
    export: DataFrame, constraints: Constraints, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the row-level checks, setting `fault` to each row's first error, or null if it is valid.

    Only the identifying columns are kept, so that downstream joins shuffle narrow rows.
    """
    parsed_cols = _parse_typed_columns(constraints)

    def has_parse_error(names: list[str]) -> Column:
        return _any_of(
            F.col(name).isNotNull() & parsed_cols[name].isNull() for name in names
        )

    has_missing_value = _any_of(
        F.col(name).isNull() for name in (constraints.key, *constraints.required)
    )
    is_too_long = _any_of(
        F.length(name) > limit for name, limit in constraints.max_lengths.items()
    )
    error = (
        F.when(has_missing_value, "missing_value")
        .when(has_parse_error(constraints.dates), "bad_date")
        .when(has_parse_error(constraints.amounts), "bad_amount")
        .when(is_too_long, "too_long")
    )
    id_cols = [
        "row_no",
        "batch_id",
        constraints.key,
        *([constraints.unique] if constraints.unique else []),
    ]
    df = export.select(*id_cols, *constraints.parents, error.alias("fault"))
    for column, parent in constraints.parents.items():
        foreign_key_error = F.when(
            F.col("unknown"), f"unknown_{column.removesuffix('_id')}"
        )
        df = flag_orphan_keys(df, parents[parent], column, "unknown")
        df = df.withColumn("fault", F.coalesce("fault", foreign_key_error)).drop(
            "unknown", column
        )
    return df


def _reject_duplicates(
    df: DataFrame, value: Column, existing_values: DataFrame, reason: str
) -> DataFrame:
    """Reject valid rows whose non-null `value` is in `existing_values` or in an earlier valid row.

    The first row for each value is found by aggregation and joined back on `row_no`, so a heavily
    repeated value never becomes a skewed join key.
    """
    is_candidate = F.col("fault").isNull() & value.isNotNull()
    first_rows = (
        df.filter(is_candidate).groupBy(value).agg(F.min("row_no").alias("winner"))
    )
    accepted = first_rows.join(existing_values, "value", "left_anti").select("winner")
    is_duplicate = is_candidate & F.col("winner").isNull()
    return (
        df.join(accepted, F.col("row_no") == F.col("winner"), "left")
        .withColumn("fault", F.when(is_duplicate, reason).otherwise(F.col("fault")))
        .drop("winner")
    )
