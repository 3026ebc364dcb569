"""Track which feed rows have already been applied.

Issuing and restocking must happen exactly once, but a feed retains its old rows while new ones
arrive in any order. Each snapshot therefore logs every `seq` applied to its loans and books. Batch
and streaming jobs share these logs and commit them atomically with the resulting table changes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carrel.operators.core.joins import lookup_join
from carrel.sources.library import Library
from carrel.sources.schemas import STATUS_HISTORY
from carrel.sources.tables import Append, Change


@dataclass(frozen=True)
class DeduplicatedBatch:
    """The unprocessed `rows` of a batch, and the change that records them in the log (`logged`)."""

    rows: DataFrame
    logged: dict[str, Change]


def deduplicate_against_log(
    library: Library, log_table: str, df: DataFrame
) -> DeduplicatedBatch:
    """Drop rows whose `seq` is already logged, reading only the relevant ranges of the log."""
    new_df = lookup_join(
        df, library.near(log_table, df.select("seq")), ["seq"], "left_anti"
    )
    return DeduplicatedBatch(
        new_df, {log_table: Append(new_df.select("seq").distinct(), by="seq")}
    )


def status_history(library: Library, updates_df: DataFrame) -> DataFrame:
    """Return the status history of the loans in `updates_df`. Other loans may be included."""
    return library.near(STATUS_HISTORY, updates_df.select("transaction_id"))
