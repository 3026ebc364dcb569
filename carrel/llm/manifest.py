"""A Merkle manifest: one root digest per corpus, against which any document can be verified.

Each document group, such as a language, has a tree with leaves ordered by id, and a top-level tree
combines the groups' subroots. To avoid holding a whole tree in one task, trees are split into tiles
of a few levels and hashed bottom-up, tier by tier. A top-down pass then gives each tile its
ancestors, so it can build Merkle proofs for all its leaves. Hash states are not serializable, so
stored tiles contain only digests, and tasks rebuild the states with `carrel.llm.midstates`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import deduplicate_by_key
from carrel.llm.midstates import ParentNode, Path, Subtree, fold
from carrel.operators.core.joins import lookup_join, with_join_hint
from carrel.operators.core.ordered import OrderedGroups
from carrel.sources.scratch import materialize, release

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
TILE_LEVELS = 3

_NODE_KEY = ["tree", "position"]
_ANCESTORS_SQL_TYPE = "array<struct<children: binary, slot: int>>"
_ANCESTORS_ARROW_TYPE = pa.list_(
    pa.struct({"children": pa.binary(), "slot": pa.int32()})
)
_PROOF_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leaf": pa.string(),
        "subroot": pa.string(),
        "root": pa.string(),
        "slots": pa.list_(pa.int32()),
        "siblings": pa.list_(pa.string()),
        "folded_root": pa.string(),
    }
)
_PROOF_SQL_SCHEMA = (
    "doc_id bigint, leaf string, subroot string, root string, slots array<int>,"
    " siblings array<string>, folded_root string"
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*[F.nvl(field, F.lit("-")) for field in length_prefixed]), 256
    )


@dataclass(frozen=True)
class Manifest:
    """A corpus's leaf digests (`leaves`) and the ancestor path of each leaf tile (`above`).

    Both are plain tables and should be stored with `root`, which is None for an empty corpus.
    """

    root: str | None
    leaves: DataFrame
    above: DataFrame
    fields: Sequence[str] = FIELDS
    fan_out: int = FAN_OUT

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        fields: Sequence[str] = FIELDS,
        group: str = "lang",
        fan_out: int = FAN_OUT,
    ) -> "Manifest":
        """Hash each document's `fields` and build a Merkle tree with `fan_out` children per node.

        The last parent in a level may have fewer children, and is hashed even if it has only one.
        The root of a single-leaf tree is that leaf. Groups are sorted bytewise, nulls first. Null
        and empty fields hash differently, and identical texts are distinguished by id. See
        `carrel.llm.corpus` for null or duplicate ids, long texts, extra columns and empty tables.
        """
        if fan_out < 2:
            raise ValueError("a parent has room for at least two children")
        hashed = materialize(
            deduplicate_by_key(docs).select(
                F.col("doc_id").cast("bigint").alias("doc_id"),
                F.col(group).alias("group"),
                leaf_digest(fields).alias("digest"),
            )
        )
        group_sizes = materialize(hashed.groupBy("group").count())
        num_groups, max_group_size = group_sizes.agg(
            F.count("*"), F.max("count")
        ).first()
        trees = OrderedGroups.of(group_sizes, [], ["group"]).count_before("tree").rows
        trees = trees.select(
            "group", "tree", _tree_height(F.col("count"), fan_out).alias("height")
        )
        ordered_by_id = OrderedGroups.of(
            hashed, ["group"], ["doc_id"], least_rows=fan_out**TILE_LEVELS
        )
        indexed = ordered_by_id.count_before("position").rows
        leaves = materialize(
            lookup_join(indexed, with_join_hint(trees), ["group"]).drop("group")
        )
        release(hashed, group_sizes)

        group_tiers = _build_tiers(leaves, max_group_size or 0, fan_out)
        subroots = group_tiers[-1].select(
            F.lit(0).cast("bigint").alias("tree"),
            F.col("tree").alias("position"),
            _tree_height(F.lit(num_groups), fan_out).alias("height"),
            "digest",
        )
        top_tiers = _build_tiers(subroots, num_groups, fan_out)

        root_ancestors = top_tiers[-1].select(
            *_NODE_KEY, F.array().cast(_ANCESTORS_SQL_TYPE).alias("above")
        )
        subroot_ancestors = _propagate_ancestors(top_tiers, root_ancestors, fan_out)
        subroot_ancestors = subroot_ancestors.selectExpr(
            "position AS tree", "0L AS position", "above"
        )
        ancestors = materialize(
            _propagate_ancestors(group_tiers[1:], subroot_ancestors, fan_out)
        )
        root_row = top_tiers[-1].select("digest").first()
        release(*group_tiers, *top_tiers)
        return cls(root_row and root_row.digest, leaves, ancestors, fields, fan_out)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each document independently, assuming all others match the manifest.

        The output columns are `doc_id`; the recorded `leaf`, `subroot` and `root`; the Merkle proof
        (`slots` and concatenated `siblings` per level, from the leaf up); `folded_root`, the root
        recomputed from the input document; and `verified`, whether the two roots match.

        A document missing from `docs` has a null `folded_root`, and one missing from the manifest
        has only its id; both fail verification. A duplicate id is verified only if all of its rows
        match. Rows with a null id are dropped.
        """
        input_digests = (
            docs.filter(F.col("doc_id").isNotNull())
            .select(
                F.col("doc_id").cast("bigint").alias("doc_id"), leaf_digest(self.fields)
            )
            .toDF("doc_id", "given")
            .groupBy("doc_id")
            .agg(F.min("given").alias("lowest"), F.max("given").alias("highest"))
        )
        joined = self.leaves.join(input_digests, "doc_id", "full").select(
            *self.leaves.columns,
            F.coalesce(F.nullif("lowest", "digest"), "highest").alias("given"),
        )
        joined = materialize(joined)
        entry = F.struct("position", "doc_id", "digest", "given")
        tiles = _group_into_tiles(
            joined.dropna(subset="digest"), entry, 0, self.fan_out
        ).join(self.above, _NODE_KEY)
        fan_out = self.fan_out

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_verify_tile(tile, fan_out) for tile in _iter_records(batches))

        proofs = tiles.mapInArrow(verify_partition, _PROOF_SQL_SCHEMA)
        unrecorded = joined.filter(F.isnull("digest")).select("doc_id")
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        results = proofs.unionByName(unrecorded, allowMissingColumns=True)
        return results.withColumn("verified", is_verified)


def _tree_height(num_leaves: Column, fan_out: int) -> Column:
    """Return the number of parent levels in a tree with `num_leaves` leaves."""
    widths = [fan_out**level for level in range(63) if fan_out**level < 1 << 63]
    return F.size(F.filter(F.lit(widths), lambda width: width < num_leaves))


def _group_into_tiles(
    nodes: DataFrame, entry: Column, tier: int, fan_out: int
) -> DataFrame:
    """Group nodes into sorted `entries` by the `position` of the tile root, `levels` above them."""
    levels = F.least(
        F.greatest(F.col("height") - tier * TILE_LEVELS, F.lit(0)), F.lit(TILE_LEVELS)
    )
    return (
        nodes.groupBy(
            "tree", "height", F.expr(f"position div {fan_out**TILE_LEVELS} AS tile")
        )
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumnRenamed("tile", "position")
        .withColumn("levels", levels)
    )


def _build_tiers(nodes: DataFrame, max_leaves: int, fan_out: int) -> list[DataFrame]:
    """Build tiers of tiles bottom-up, each tile with its `digest`, until one tile per tree remains.

    Shorter trees pass through the remaining tiers as zero-level tiles.
    """

    def hash_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_roots = [
                _build_subtree(tile, fan_out).top for tile in _iter_records([batch])
            ]
            yield batch.append_column("digest", pa.array(tile_roots, pa.string()))

    tiers = []
    while not tiers or fan_out ** (TILE_LEVELS * len(tiers)) < max_leaves:
        tiles = _group_into_tiles(
            nodes, F.struct("position", "digest"), len(tiers), fan_out
        )
        nodes = materialize(
            tiles.mapInArrow(hash_tiles, tiles.withColumn("digest", F.lit("")).schema)
        )
        tiers.append(nodes)
    return tiers


def _propagate_ancestors(
    tiers: Sequence[DataFrame], ancestors: DataFrame, fan_out: int
) -> DataFrame:
    """Propagate ancestor paths from the last tier's tile roots down to the first tier's nodes."""
    tile_width = fan_out**TILE_LEVELS

    def emit_child_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_records(batches):
            subtree = _build_subtree(tile, fan_out)
            positions = [entry["position"] for entry in tile["entries"]]
            paths = [
                [{"children": parent.children, "slot": slot} for parent, slot in steps]
                + tile["above"]
                for steps in (
                    subtree.path(position % tile_width) for position in positions
                )
            ]
            tree_ids = [tile["tree"]] * len(positions)
            yield pa.record_batch(
                {
                    "tree": tree_ids,
                    "position": positions,
                    "above": pa.array(paths, _ANCESTORS_ARROW_TYPE),
                }
            )

    for tiles in reversed(tiers):
        ancestors = tiles.join(ancestors, _NODE_KEY).mapInArrow(
            emit_child_paths,
            f"tree bigint, position bigint, above {_ANCESTORS_SQL_TYPE}",
        )
    return ancestors


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, as converting a whole batch of tiles to Python is memory-heavy."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _build_subtree(tile: dict, fan_out: int) -> Subtree:
    digests = "".join(entry["digest"] for entry in tile["entries"])
    return Subtree(digests.encode(), fan_out, tile["levels"])


def _verify_tile(tile: dict, fan_out: int) -> pa.RecordBatch:
    """Build each leaf's proof and recompute the root from its input digest and parent midstates."""
    subtree = _build_subtree(tile, fan_out)
    ancestors: Path = [
        (ParentNode(step["children"]), step["slot"]) for step in tile["above"]
    ]
    proofs = []
    for leaf_index, entry in enumerate(tile["entries"]):
        path = subtree.path(leaf_index) + ancestors
        digests = [entry["digest"], *(parent.digest for parent, _ in path)]
        proofs.append(
            {
                "doc_id": entry["doc_id"],
                "leaf": digests[0],
                "subroot": digests[tile["height"]],
                "root": digests[-1],
                "slots": [slot for _, slot in path],
                "siblings": [parent.siblings(slot) for parent, slot in path],
                "folded_root": entry["given"] and fold(path, entry["given"].encode()),
            }
        )
    return pa.RecordBatch.from_pylist(proofs, _PROOF_ARROW_SCHEMA)
