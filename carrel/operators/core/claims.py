"""First-come, first-served conflict resolution, in which rejected claimants do not block others.

Claimants are processed in `turn` order. Each acquires all its tokens if none is taken, and none
otherwise. Keeping the first claimant per token is not enough: if B conflicts with an earlier A and
a later C, rejecting B lets C be accepted, and such conflict chains can be arbitrarily long.

Uncontested tokens are filtered out first. Each pass then accepts claimants that are first on all
their tokens and rejects those that conflict with them, which shortens every chain. Only if long
chains remain are the claims range-partitioned by turn into bounded blocks, each processed
sequentially by a Python task. Such a pass resolves at least the first block and the head of every
chain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel.operators.core.joins import lookup_join, union_all
from carrel.operators.core.ordered import find_slice_boundaries
from carrel.sources.scratch import materialize, release

CLAIMS_PER_BLOCK = 250_000

# Rounds to run in a single task, without shuffling, when the claims fit in one block.
ROUNDS_PER_PASS = 8

# Chains are considered long when a pass leaves more than this fraction of the claims contested.
SLOW_PROGRESS = 0.9

# Ordered so that a claimant spanning several blocks gets the maximum of its per-block verdicts.
_ACCEPTED, _WAITING, _REFUSED = range(3)


def find_rejected_claims(
    claims: DataFrame, block_claims: int = CLAIMS_PER_BLOCK
) -> DataFrame:
    """Return the distinct `turn` values of rejected claimants.

    `claims` has one row per bigint `turn` and non-null `token`, and is read twice.
    """
    rejected_dfs = [claims.select("turn").limit(0)]
    previous_count = None
    remaining = claims.select("turn", "token")
    while True:
        contested = remaining.groupBy("token").count().filter(F.col("count") > 1)
        claims = materialize(lookup_join(remaining, contested, ["token"], "left_semi"))
        release(remaining)
        claim_count = claims.count()
        if previous_count and claim_count > SLOW_PROGRESS * previous_count:
            verdicts = materialize(_resolve_blocks(claims, block_claims))
        else:
            verdicts = materialize(
                _run_resolution_rounds(claims)
                if claim_count <= block_claims
                else _accept_first_claimants(claims)
            )
        accepted, pending, rejected = (
            verdicts.filter(F.col("verdict") == verdict).select("turn")
            for verdict in (_ACCEPTED, _WAITING, _REFUSED)
        )
        rejected_dfs.append(rejected)
        if pending.isEmpty():
            return union_all(rejected_dfs)

        taken_tokens = claims.join(accepted, "turn", "left_semi").select("token")
        pending_claims = claims.join(pending, "turn", "left_semi")
        conflicting = materialize(
            pending_claims.join(taken_tokens, "token", "left_semi")
            .select("turn")
            .distinct()
        )
        rejected_dfs.append(conflicting)
        remaining = materialize(
            lookup_join(pending_claims, conflicting, ["turn"], "left_anti")
        )
        previous_count = claim_count
        release(claims)


def _accept_first_claimants(claims: DataFrame) -> DataFrame:
    """Return a `verdict` per `turn`: accepted if it is first on all its tokens, else waiting."""
    first_turns = claims.groupBy("token").agg(F.min("turn").alias("first_turn"))
    verdict = F.when(F.col("turn") == F.col("first_turn"), _ACCEPTED).otherwise(
        _WAITING
    )
    return (
        lookup_join(claims, first_turns, ["token"])
        .groupBy("turn")
        .agg(F.max(verdict).alias("verdict"))
    )


def _run_resolution_rounds(block: DataFrame) -> DataFrame:
    """Run several accept/reject rounds on one bounded block and return a `verdict` per `turn`.

    A claimant is accepted (`sure`) if no eligible claimant precedes it on any token. It remains
    eligible (`hopeful`) as long as no accepted claimant does.
    """

    def flag_unblocked(
        df: DataFrame, blocker_column: str, output_column: str
    ) -> DataFrame:
        first_blocker = (
            f"min(if({blocker_column}, turn, NULL)) OVER (PARTITION BY token) AS rival"
        )
        is_unblocked = F.bool_and(F.expr("nvl(rival >= turn, true)")).over(
            Window.partitionBy("turn")
        )
        return df.selectExpr("turn", "token", blocker_column, first_blocker).withColumn(
            output_column, is_unblocked
        )

    df = block.coalesce(1).withColumn("hopeful", F.lit(True))
    for _ in range(ROUNDS_PER_PASS):
        df = flag_unblocked(flag_unblocked(df, "hopeful", "sure"), "sure", "hopeful")
    verdict = F.when(df.sure, _ACCEPTED).when(df.hopeful, _WAITING).otherwise(_REFUSED)
    return df.select("turn", verdict.alias("verdict")).distinct()


def _resolve_blocks(claims: DataFrame, block_claims: int) -> DataFrame:
    """Resolve each block independently and return a `verdict` per `turn`."""
    boundaries = find_slice_boundaries(claims, [], ["turn", "token"], block_claims)
    if boundaries:
        blocks = boundaries.number_slices(claims, "block")
        first_block_per_token = blocks.groupBy("token").agg(
            F.min("block").alias("first_block")
        )
        blocks = lookup_join(blocks, first_block_per_token, ["token"])
    else:
        blocks = claims.withColumns({"block": F.lit(0), "first_block": F.lit(0)})

    # Nested so that it is pickled by value and executors need not import this package.
    def resolve_block(block):
        from itertools import groupby

        import pyarrow as pa

        block = block.sort_by("turn")
        block_id = block["block"][0].as_py()
        turns, tokens, first_blocks = (
            block[name].to_pylist() for name in ("turn", "token", "first_block")
        )
        taken_tokens, verdicts = set(), {}
        unresolved_tokens = {
            token
            for token, first_block in zip(tokens, first_blocks)
            if first_block < block_id
        }
        for turn, turn_claims in groupby(
            zip(turns, tokens), key=lambda claim: claim[0]
        ):
            requested = {token for _, token in turn_claims}
            if not requested.isdisjoint(taken_tokens):
                verdicts[turn] = _REFUSED
                continue
            verdicts[turn] = (
                _ACCEPTED if requested.isdisjoint(unresolved_tokens) else _WAITING
            )
            # A block's first claimant may start in the previous block and have been rejected there.
            starts_in_block = block_id == 0 or turn != turns[0]
            (
                taken_tokens
                if starts_in_block and verdicts[turn] == _ACCEPTED
                else unresolved_tokens
            ).update(requested)
        return pa.table({"turn": list(verdicts), "verdict": list(verdicts.values())})

    return (
        blocks.groupBy("block")
        .applyInArrow(resolve_block, "turn bigint, verdict bigint")
        .groupBy("turn")
        .agg(F.max("verdict").alias("verdict"))
    )
