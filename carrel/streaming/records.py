"""Streaming jobs that incrementally update the loan and member tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.arrivals import flag_late_updates
from carrel.operators.desk import last_updates, updated_loans, with_last_updates
from carrel.operators.registration import build_identity_tokens, register_members
from carrel.sources.feeds import status_history, deduplicate_against_log
from carrel.sources.library import Library
from carrel.sources.schemas import APPLIED_UPDATES, UPDATE_WATERMARKS
from carrel.sources.scratch import materialize
from carrel.sources.tables import (
    Append,
    Change,
    Create,
    Replace,
    get_target_partition_rows,
)
from carrel.streaming.runner import StreamJob


class LoanUpdatesJob(StreamJob):
    """Applies status updates to `loans`, rewriting only the partitions affected by each batch.

    The state store holds the update with the highest `seq` per loan. Late updates never overwrite
    it or an update applied by an earlier job. Books are not restocked. Instead, `loan_update_marks`
    records each loan's `last_seq` and original status so that `apply_status_changes` can count the
    returns later.
    """

    feed = "loan_updates"

    def transform(self, feed: DataFrame) -> DataFrame:
        return last_updates(feed).select("transaction_id", "last.*")

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        new_updates = deduplicate_against_log(library, APPLIED_UPDATES, batch).rows
        updates = flag_late_updates(new_updates, status_history(library, batch)).filter(
            "NOT is_late"
        )
        loans = library.touched("loans", updates.select("transaction_id"))
        joined = materialize(with_last_updates(loans.rows, updates))
        matched = joined.filter(F.col("last").isNotNull())

        watermarks = library.touched(
            UPDATE_WATERMARKS, matched.select("transaction_id")
        )
        is_first_update = F.col("last_seq").isNull()
        settled_status = F.when(is_first_update, F.col("status")).otherwise(
            F.col("settled_status")
        )
        new_watermarks = matched.join(watermarks.rows, "transaction_id", "left").select(
            "transaction_id",
            F.col("last.seq").alias("last_seq"),
            settled_status.alias("settled_status"),
        )
        return {
            "loans": loans.update(updated_loans(joined)),
            UPDATE_WATERMARKS: watermarks.replace_keys(new_watermarks),
        }


@dataclass(frozen=True)
class RegistrationJob(StreamJob):
    """Appends applicants to `members` if their id, email and phone are not already in use.

    Identity tokens in use are stored in `member_tokens`, sorted by hash so that a small batch reads
    only the relevant Parquet pages. Tokens are append-only and never updated. To avoid writing a
    small file to each range, new tokens are buffered in `recent_tokens` until they reach the target
    partition size.
    """

    as_of: date
    feed = "member_applications"

    def opening_tables(self, library: Library) -> dict[str, Change]:
        return {
            "member_tokens": Replace(
                _hash_identity_tokens(library.members), by="token_hash"
            ),
            "recent_tokens": Create("token string, token_hash bigint"),
        }

    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        stored_tokens = library.near(
            "member_tokens", _hash_identity_tokens(batch).select("token_hash")
        )
        recent_tokens = library.table("recent_tokens")
        result = register_members(
            batch, library.members, self.as_of, held=stored_tokens.union(recent_tokens)
        )
        new_members = materialize(result.new_members)
        changes = {
            "members": Append(new_members),
            "recent_tokens": Append(_hash_identity_tokens(new_members)),
        }
        if recent_tokens.count() >= get_target_partition_rows(library.spark):
            changes["member_tokens"] = Append(recent_tokens, by="token_hash")
            changes["recent_tokens"] = Replace(_hash_identity_tokens(new_members))
        return changes


def _hash_identity_tokens(people: DataFrame) -> DataFrame:
    return build_identity_tokens(people).withColumn("token_hash", F.xxhash64("token"))
