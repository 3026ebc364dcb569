"""Member registration and duplicate detection by shared contact details.

Emails and phones are compared case-insensitively and are not trimmed. Nulls never match; all other
equal values do, including empty strings.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.claims import find_rejected_claims
from carrel.operators.core.components import connected_components
from carrel.operators.core.joins import lookup_join, find_existing_values
from carrel.sources.scratch import materialize

CONTACT_COLUMNS = ("email", "phone")
IDENTITY_COLUMNS = ("member_id", *CONTACT_COLUMNS)


@dataclass(frozen=True)
class RegistrationResult:
    """The members to append, and whether each application was `accepted`."""

    new_members: DataFrame
    decisions: DataFrame


def _build_tokens(
    records: DataFrame, columns: tuple[str, ...], *passthrough_columns: str
) -> DataFrame:
    """Return one `token` per non-null value, prefixed by column name to prevent cross-column matches."""
    prefixed_values = [
        F.concat(F.lit(f"{name}:"), F.lower(F.col(name).cast("string")))
        for name in columns
    ]
    tokens = records.select(
        *passthrough_columns, F.explode(F.array(*prefixed_values)).alias("token")
    )
    return tokens.filter(F.col("token").isNotNull())


def build_identity_tokens(records: DataFrame) -> DataFrame:
    """Return a `token` for each id, email and phone in member or application records."""
    return _build_tokens(records, IDENTITY_COLUMNS)


def register_members(
    applications: DataFrame,
    members: DataFrame,
    as_of: date,
    held: DataFrame | None = None,
) -> RegistrationResult:
    """Accept applications whose id, email and phone are unused, as if processed in `seq` order.

    Applications without an id are rejected, and rejected applications do not block later ones.
    Pass `held` to avoid scanning `members`; it must contain every existing member token (see
    `build_identity_tokens`) that could conflict with the applications.
    """
    has_id = F.col("member_id").isNotNull()
    claims = _build_tokens(
        applications.filter(has_id), IDENTITY_COLUMNS, "seq"
    ).withColumnRenamed("seq", "turn")
    existing_tokens = find_existing_values(
        build_identity_tokens(members) if held is None else held, claims, "token"
    )
    conflicts = materialize(
        lookup_join(claims, existing_tokens, ["token"], "left_semi")
        .select("turn")
        .distinct()
    )
    rejected = conflicts.unionByName(
        find_rejected_claims(claims.join(conflicts, "turn", "left_anti"))
    )

    decisions = applications.join(
        rejected, F.col("seq") == F.col("turn"), "left"
    ).withColumn("accepted", has_id & F.col("turn").isNull())
    accepted = decisions.filter("accepted").withColumn("membership_date", F.lit(as_of))
    return RegistrationResult(
        new_members=accepted.select(members.columns),
        decisions=decisions.select("seq", "member_id", "accepted"),
    )


def find_duplicate_member_groups(
    members: DataFrame, applications: DataFrame
) -> DataFrame:
    """Group members and applications that are transitively linked by shared emails or phones.

    A group is identified by its lowest member id, or by its first application if it has no members.
    Groups are connected components with the shared values as nodes, so even a very common phone
    number is a single node, and only a record that shares both its email and phone forms an edge.
    """
    records = members.select(
        F.col("member_id").alias("member"), *CONTACT_COLUMNS
    ).unionByName(
        applications.select(F.col("seq").alias("application"), *CONTACT_COLUMNS),
        allowMissingColumns=True,
    )
    contact_tokens = _build_tokens(records, CONTACT_COLUMNS, "member", "application")
    shared_tokens = materialize(
        contact_tokens.groupBy("token")
        .count()
        .filter(F.col("count") > 1)
        .select("token", F.monotonically_increasing_id().alias("node"))
    )
    record_edges = materialize(
        contact_tokens.join(shared_tokens, "token")
        .groupBy("member", "application")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
    )
    components = connected_components(record_edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    record_components = materialize(
        record_edges.join(components, "a", "left").select(
            "member", "application", F.coalesce("component", "a").alias("component")
        )
    )
    groups = record_components.groupBy("component").agg(
        *_build_record_key(
            F.min("member"), F.min("application"), "group_source", "group_id"
        ),
        F.count("*").alias("group_size"),
    )
    record_key = _build_record_key(
        F.col("member"), F.col("application"), "source", "record_id"
    )
    return lookup_join(
        record_components.select(*record_key, "component"), groups, ["component"]
    ).drop("component")


def _build_record_key(
    member_id: Column, application_seq: Column, source_alias: str, id_alias: str
) -> list[Column]:
    """Build source and id columns from the member id, falling back to the application's `seq`."""
    source = F.when(member_id.isNotNull(), "member").otherwise("application")
    return [
        source.alias(source_alias),
        F.coalesce(member_id, application_seq).alias(id_alias),
    ]
