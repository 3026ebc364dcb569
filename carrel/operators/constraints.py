"""Full-table validation of the declared constraints. Checks return no rows for a valid table.

`table` names the stored table whose constraints apply. `rows` may be that table itself or an export
to be loaded into it. `row_id` is the column used to identify a violating row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.parsing import is_number, parse_amount
from carrel.operators.core.joins import lookup_join, union_all
from carrel.sources.schemas import CONSTRAINTS


def check_primary_key(rows: DataFrame, table: str, row_id: str = "row_no") -> DataFrame:
    """Return one row per null or duplicate primary key value."""
    key = CONSTRAINTS[table].key
    is_null = F.col("key_value").isNull()
    violations = (
        rows.groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("row_count"), F.min(row_id).alias(f"first_{row_id}"))
        .filter(is_null | (F.col("row_count") > 1))
    )
    rule = F.when(is_null, "null_key").otherwise("repeated_key")
    return violations.select(rule.alias("rule"), F.lit(key).alias("column_name"), "*")


def check_unique(rows: DataFrame, table: str, row_id: str = "row_no") -> DataFrame:
    """Return rows with a duplicate isbn or email (ignoring case), with its count as `holders`."""
    column = CONSTRAINTS[table].unique
    if column is None:
        raise ValueError(f"{table} has no unique column besides its key")
    values = rows.filter(F.col(column).isNotNull()).select(
        row_id,
        F.lit(column).alias("column_name"),
        F.col(column).alias("value"),
        F.lower(column).alias("folded"),
    )
    duplicates = (
        values.groupBy("folded")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup_join(values, duplicates, ["folded"]).drop("folded")


def check_not_null(rows: DataFrame, table: str, row_id: str = "row_no") -> DataFrame:
    """Return one row per null in a required column. `check_primary_key` reports null keys."""
    constraints = CONSTRAINTS[table]
    null_columns = F.array(
        *[F.when(F.col(name).isNull(), name) for name in constraints.required]
    )
    exploded = rows.withColumn(
        "column_name", F.explode(null_columns.cast("array<string>"))
    )
    output_columns = dict.fromkeys([row_id, "column_name", constraints.key])
    return exploded.filter(F.col("column_name").isNotNull()).select(*output_columns)


def check_foreign_keys(
    loan_tables: Mapping[str, DataFrame], members: DataFrame, books: DataFrame
) -> DataFrame:
    """Count orphan rows per loan table, foreign key column and missing id."""
    parents = {"members": members, "books": books}
    foreign_keys = CONSTRAINTS["loans"].parents
    references = union_all(
        df.select(F.lit(name).alias("table_name"), *foreign_keys)
        for name, df in loan_tables.items()
    )
    return union_all(
        references.filter(F.col(column).isNotNull())
        .groupBy("table_name", column)
        .agg(F.count("*").alias("row_count"))
        .join(parents[parent], column, "left_anti")
        .select(
            "table_name",
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
            "row_count",
        )
        for column, parent in foreign_keys.items()
    )


def check_column_bounds(
    rows: DataFrame, table: str, row_id: str = "row_no"
) -> DataFrame:
    """Return one row per string over its maximum length or amount out of range, in a single scan."""
    constraints = CONSTRAINTS[table]
    as_string = {
        name: F.col(name).cast("string")
        for name in (*constraints.max_lengths, *constraints.amounts)
    }

    def build_violation(name: str, rule: str, is_violated: Column) -> Column:
        fields = F.lit(name).alias("column_name"), F.lit(rule).alias("rule")
        return F.when(is_violated, F.struct(*fields, as_string[name].alias("value")))

    too_long = [
        build_violation(name, "too_long", F.length(name) > max_length)
        for name, max_length in constraints.max_lengths.items()
    ]
    out_of_range = [
        build_violation(
            name,
            "out_of_range",
            is_number(as_string[name]) & parse_amount(as_string[name]).isNull(),
        )
        for name in constraints.amounts
    ]
    return (
        rows.select(row_id, F.inline(F.array(*too_long, *out_of_range)))
        .filter(F.col("rule").isNotNull())
        .withColumn("value_length", F.length("value"))
    )


def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violating rows per column and rule in the stored `books`, `members` and `loans`."""

    def count_by_rule(violations: DataFrame, **labels: str) -> DataFrame:
        row_count = (
            F.sum("row_count") if "row_count" in violations.columns else F.count("*")
        )
        labelled = violations.withColumns(
            {name: F.lit(label) for name, label in labels.items()}
        )
        return labelled.groupBy("table_name", "column_name", "rule").agg(
            row_count.alias("row_count")
        )

    orphans = check_foreign_keys(
        {"loans": tables["loans"]}, tables["members"], tables["books"]
    )
    counts = [count_by_rule(orphans, rule="unknown_id")]
    for name, constraints in CONSTRAINTS.items():
        check_args = (tables[name], name, constraints.key)
        counts += [
            count_by_rule(check_primary_key(*check_args), table_name=name),
            count_by_rule(
                check_not_null(*check_args), table_name=name, rule="missing_value"
            ),
            count_by_rule(check_column_bounds(*check_args), table_name=name),
        ]
        if constraints.unique:
            counts.append(
                count_by_rule(
                    check_unique(*check_args), table_name=name, rule="repeated_value"
                )
            )
    return union_all(counts)
