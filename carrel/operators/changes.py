"""Apply a change data capture (CDC) log of inserts, updates and deletes to the loans table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.ordered import OrderedGroups
from carrel.sources.scratch import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_VERSION_COLUMNS = ("version", "from_seq", "to_seq")


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return deletes, and upserts that have an after-image, as loan rows with a `deleted` flag."""
    is_delete = F.col("op") == DELETE
    is_upsert = F.col("op").isin(INSERT, UPDATE) & F.col("new_row").isNotNull()
    return changes.filter(is_delete | is_upsert).select(
        "transaction_id",
        "seq",
        is_delete.alias("deleted"),
        "member_id",
        "book_id",
        "new_row.*",
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each loan's latest valid change by `seq`, as a loan row with `seq` and `deleted`.

    Unknown operations, and inserts and updates without an after-image, are ignored.
    """
    valid_changes = _filter_valid_changes(changes)
    change = F.struct(*valid_changes.drop("transaction_id").columns)
    return (
        valid_changes.groupBy("transaction_id")
        .agg(F.max_by(change, "seq").alias("change"))
        .select("transaction_id", "change.*")
    )


def merge_loan_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change log into the loans. Updates are upserts, so the merge is idempotent."""
    latest_changes = get_latest_changes(changes)
    unchanged = loans.join(latest_changes, "transaction_id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~F.col("deleted")).select(loans.columns)
    )


def loan_versions(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 loan history, with a 1-based `version` valid from `from_seq` to `to_seq`.

    `from_seq` is null for the first version of an existing loan, and `to_seq` is null for a current
    version. No-op changes create no version, and a delete only closes one. A frequently changed
    loan is split across tasks like any other hot key.
    """
    key = ["transaction_id"]
    value_columns = loans.drop("transaction_id").columns
    state = F.struct(*value_columns)
    change_events = _filter_valid_changes(changes).select(
        *key, "seq", F.when(~F.col("deleted"), state).alias("state")
    )
    snapshot = loans.select(
        *key, F.lit(None).cast("bigint").alias("seq"), state.alias("state")
    )
    changed_keys = change_events.select(*key).distinct()

    events = materialize(
        snapshot.join(changed_keys, key, "left_semi").unionByName(
            change_events.distinct()
        )
    )
    ascending = OrderedGroups.of(events, key, ["seq"]).previous("before", "state")
    state_changed = ~F.col("state").eqNullSafe(F.col("before.state"))
    transitions = materialize(
        ascending.rows.filter(state_changed).select(
            *events.columns,
            F.isnull("seq").alias("is_stored"),
            F.bitwise_not("seq").alias("latest_first"),
        )
    )
    descending = OrderedGroups.of(transitions, key, ["is_stored", "latest_first"])
    intervals = descending.previous("following", "seq").rows.filter(
        F.col("state").isNotNull()
    )
    changed = (
        OrderedGroups.of(intervals, key, ["seq"], like=transitions)
        .numbered("version")
        .rows
    )

    unchanged = snapshot.join(changed_keys, key, "left_anti").withColumn(
        "version", F.lit(1)
    )
    return changed.unionByName(unchanged, allowMissingColumns=True).select(
        *key,
        F.col("version").cast("int"),
        F.col("seq").alias("from_seq"),
        F.col("following.seq").alias("to_seq"),
        "state.*",
    )


def get_loans_as_of_seq(versions: DataFrame, seq: int) -> DataFrame:
    """Return a snapshot of the loans after all changes up to and including `seq`."""
    has_started = F.isnull("from_seq") | (F.col("from_seq") <= seq)
    not_ended = F.isnull("to_seq") | (F.col("to_seq") > seq)
    return versions.filter(has_started & not_ended).drop(*_VERSION_COLUMNS)
