"""Community detection for members who borrow largely the same books.

Members and books each have a community label. The two sides alternately pick the label with the
highest bipartite modularity gain (Barber and Clark, "Detecting network communities by propagating
labels under constraints", 2009). Labels are penalized by size, so a popular book does not collapse
all members into one community. Single-node moves leave communities fragmented, so whole communities
are merged between sweeps when that also increases modularity. Member pairs are never generated.

Each node keeps weighted votes for its neighbors' labels, with the same partitioning in every
iteration. After the initial count, only the edges of nodes whose label changed are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.core.joins import lookup_join, tasks_for, union_all
from carrel.sources.scratch import materialize, materialize_in_buckets, release

# Maximum magnitude of the deterministic hash offset that breaks ties between equal label scores.
TIE_BREAK = 1e-9

# Approximate maximum number of edges per bucket of votes. Nodes with a higher degree are not
# bucketed, so that their edges are distributed across tasks.
BUCKET_TIES = 2_000_000

# Row limit for broadcasting label volumes, merges and changes. Each row holds only a few numbers.
MAX_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class CommunityAssignment:
    """The community `label` of each node in `readers` and `books`, and the resulting `modularity`.

    The backing `tables` can be released once the next assignment has been computed.
    """

    modularity: float
    readers: DataFrame
    books: DataFrame
    tables: tuple[DataFrame, ...] = ()


def detect_reading_communities(
    loans: DataFrame, members: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Assign a community to every member who has borrowed a book.

    `community_id` is the community's lowest member id and `community_size` is its member count.
    Merging and relabeling repeat until an iteration's relative modularity gain is at most
    `tolerance`. The result is deterministic.
    """
    readers = propagate_until_converged(
        build_reading_edges(loans, members), tolerance
    ).readers
    communities = readers.groupBy("label").agg(
        F.min("member_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(readers, communities, ["label"]).drop("label", "degree", "merit")


def propagate_until_converged(
    ties: DataFrame, tolerance: float, merging: bool = True
) -> CommunityAssignment:
    """Return the first assignment after which the relative modularity gain is at most `tolerance`."""
    for current, next_assignment in pairwise(partitions(ties, merging)):
        if next_assignment.modularity - current.modularity <= tolerance * abs(
            current.modularity
        ):
            release(*next_assignment.tables)
            return current
        release(*current.tables)


def partitions(ties: DataFrame, merging: bool = True) -> Iterator[CommunityAssignment]:
    """Yield each iteration's assignment indefinitely. Without `merging`, communities stay small."""
    total_weight = float(ties.agg(F.sum("weight")).first()[0] or 1)
    readers = _split_skewed_nodes(ties, "member")
    books = _split_skewed_nodes(ties, "book")

    # Initialize each book's label from its highest-affinity member. Edges are normalized by member
    # degree; otherwise an account that borrows everything would give all books the same label.
    affinity = F.col("weight") / F.sqrt("member_degree")
    for group in books:
        group.choose(group.ties.withColumnRenamed("member_id", "label"), affinity)
    merges = None
    while True:
        _update_labels(readers, books, merges, total_weight)
        labels = [_union_labels(side).drop("previous") for side in (readers, books)]
        modularity = (labels[0].agg(F.sum("merit")).first()[0] or 0) / total_weight
        yield CommunityAssignment(
            modularity, *labels, tuple(group.labels for group in readers + books)
        )
        if merging:
            merges = _find_community_merges(readers, books, total_weight)
            for group in readers:
                group.labels = _apply_label_merges(group.labels, "label", merges)
        _update_labels(books, readers, merges, total_weight)


def build_reading_edges(
    loans: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Build member-book edges with a `weight` and the weighted degree of both endpoints.

    If `members` is provided, other borrowers are excluded.
    """
    # Repeat loans increase the edge weight logarithmically.
    weight = (F.floor(F.log2(F.count("*") + 0.5)) + 1).alias("weight")
    edges = (
        loans.dropna(subset=["member_id", "book_id"])
        .groupBy("member_id", "book_id")
        .agg(weight)
    )
    if members is not None:
        edges = edges.join(members, "member_id", "left_semi")
    edges = edges_with_degrees = materialize(edges)
    for side in ("member", "book"):
        degrees = edges.groupBy(f"{side}_id").agg(
            F.sum("weight").alias(f"{side}_degree")
        )
        edges_with_degrees = edges_with_degrees.join(materialize(degrees), f"{side}_id")
    return materialize(edges_with_degrees)


@dataclass
class _NodeGroup:
    """A subset of nodes from one side of the graph, with their edges (`ties`) and `degree`.

    `node` names the id column. `votes` holds each node's total edge `weight` per label, and
    `labels` holds its current `label` and the `previous` one. Both are stored in `buckets` by node,
    except for skewed nodes.
    """

    node: str
    ties: DataFrame
    buckets: int | None
    votes: DataFrame | None = None
    labels: DataFrame | None = None

    def count(
        self, changed: DataFrame, neighbor_key: str, merges: DataFrame | None
    ) -> None:
        """Apply `merges` to the votes and move those of `changed` neighbors to their new labels."""
        previous_votes = self.votes
        node_columns = [self.node, "degree"]
        vote_deltas = "stack(2, label, weight, previous, -weight) AS (label, weight)"
        votes = self._gathered(
            self.ties.join(changed, neighbor_key)
            .selectExpr(*node_columns, vote_deltas)
            .dropna()
        )
        if previous_votes is not None:
            votes = votes.unionByName(
                _apply_label_merges(previous_votes, "label", merges)
            )
        vote_totals = votes.groupBy(*node_columns, "label").agg(
            F.sum("weight").alias("weight")
        )
        self.votes = self._stored(vote_totals.filter(F.col("weight") > 0))
        if previous_votes is not None:
            release(previous_votes)

    def choose(
        self, candidates: DataFrame, score: Column, in_place: bool = False
    ) -> None:
        """Assign each node the candidate label with the highest `score`.

        Set `in_place` to skip the repartition when `candidates` is partitioned like the votes.
        """
        tie_break = F.xxhash64("label") * (TIE_BREAK / 2**63)
        nodes = (candidates if in_place else self._gathered(candidates)).groupBy(
            self.node, "degree"
        )
        best_label = F.max_by("label", score + tie_break).alias("label")
        new_labels = nodes.agg(best_label, F.max(score).alias("merit"))
        if self.labels is None:
            new_labels = new_labels.withColumn(
                "previous", F.when(F.lit(False), F.col("label"))
            )
        else:
            previous_labels = self.labels.selectExpr(self.node, "label AS previous")
            new_labels = new_labels.join(
                previous_labels.hint("shuffle_hash"), self.node
            )
        self.labels = self._stored(new_labels)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, self.node) if self.buckets else rows

    def _stored(self, rows: DataFrame) -> DataFrame:
        if not self.buckets:
            return materialize(rows)
        return materialize_in_buckets(rows, self.node, self.buckets)


def _split_skewed_nodes(ties: DataFrame, side: str) -> list[_NodeGroup]:
    """Split one side of the graph into regular nodes and, if there are any, skewed nodes."""
    ties = ties.withColumnRenamed(f"{side}_degree", "degree")
    is_skewed = F.col("degree") > BUCKET_TIES
    regular = _NodeGroup(
        f"{side}_id", ties.filter(~is_skewed), tasks_for(ties, BUCKET_TIES)
    )
    skewed = _NodeGroup(f"{side}_id", ties.filter(is_skewed), None)
    return [regular] if skewed.ties.isEmpty() else [regular, skewed]


def _union_labels(side: list[_NodeGroup]) -> DataFrame:
    return union_all(group.labels for group in side)


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    return F.broadcast(rows) if count <= MAX_BROADCAST_LABELS else rows


def _join_label_totals(
    rows: DataFrame, totals: DataFrame, key: str, count: int
) -> DataFrame:
    """Join per-label `totals` to `rows`, broadcasting if the estimated label `count` is small."""
    if count <= MAX_BROADCAST_LABELS:
        return rows.join(F.broadcast(totals), key)
    return lookup_join(rows, totals, [key])


def _apply_label_merges(
    rows: DataFrame, column: str, merges: DataFrame | None
) -> DataFrame:
    """Replace each label in `column` with the label it was merged into, if any."""
    if merges is None:
        return rows
    joined = rows.join(merges.toDF(column, "joined"), column, "left")
    return joined.withColumn(column, F.coalesce("joined", column)).select(rows.columns)


def _update_labels(
    active_side: list[_NodeGroup],
    fixed_side: list[_NodeGroup],
    merges: DataFrame | None,
    total: float,
) -> None:
    """Assign each node in `active_side` the label with the highest modularity gain."""
    changed = _apply_label_merges(_union_labels(fixed_side), "previous", merges)
    is_changed = F.col("label") != F.col("previous")
    label_count, change_count = changed.agg(
        F.approx_count_distinct("label"), F.count_if(is_changed)
    ).first()
    if active_side[0].votes is not None:
        changed = _broadcast_if_small(changed.filter(is_changed), change_count)

    volumes = (
        _union_labels(fixed_side).groupBy("label").agg(F.sum("degree").alias("volume"))
    )
    gain = F.col("weight") - F.col("degree") / total * F.col("volume")
    for group in active_side:
        group.count(changed.drop("degree"), fixed_side[0].node, merges)
        candidates = _join_label_totals(group.votes, volumes, "label", label_count)
        group.choose(candidates, gain, in_place=label_count <= MAX_BROADCAST_LABELS)


def _find_community_merges(
    readers: list[_NodeGroup], books: list[_NodeGroup], total: float
) -> DataFrame:
    """Map each `label` to its merge target (`partner`): the highest-gain community, if larger."""
    member_degrees = _union_labels(readers).selectExpr(
        "label", "degree AS borrowed", "0L AS lent"
    )
    book_degrees = _union_labels(books).selectExpr("label", "0L", "degree")
    volumes = materialize(
        member_degrees.union(book_degrees).groupBy("label").sum("borrowed", "lent")
    )
    label_count = volumes.count()

    def get_cross_community_edges(group: _NodeGroup) -> DataFrame:
        node_labels = group.labels.selectExpr(group.node, "label AS own").hint(
            "shuffle_hash"
        )
        pair = "least(own, label) AS label", "greatest(own, label) AS partner"
        return (
            group.votes.join(node_labels, group.node)
            .filter("own <> label")
            .selectExpr(*pair, "weight")
        )

    pairs = union_all(map(get_cross_community_edges, readers)).groupBy(
        "label", "partner"
    )
    community_edges = pairs.agg(F.sum("weight").alias("weight"))
    for columns in (
        ("label", "borrowed", "lent"),
        ("partner", "its_borrowed", "its_lent"),
    ):
        community_edges = _join_label_totals(
            community_edges, volumes.toDF(*columns), columns[0], label_count
        )

    # The gain is symmetric, so compute it once per pair and emit it in both directions.
    expected_weight = (
        F.expr("double(borrowed) * its_lent + double(lent) * its_borrowed") / total
    )
    is_partner_larger = F.expr(
        "(its_borrowed + its_lent, partner) > (borrowed + lent, label)"
    )
    both_directions = (
        "stack(2, label, partner, up, partner, label, NOT up) AS (label, partner, up)"
    )
    proposed_merges = materialize(
        community_edges.withColumns(
            {"gain": F.col("weight") - expected_weight, "up": is_partner_larger}
        )
        .filter(F.col("gain") > 0)
        .selectExpr("gain", both_directions)
        .groupBy("label")
        .agg(F.max(F.struct("gain", "partner", "up")).alias("best"))
        .filter("best.up")
        .select("label", "best.partner")
    )
    # Drop proposals whose target is itself a merge source, to prevent chained merges.
    merges = proposed_merges.join(
        proposed_merges.select(F.col("label").alias("partner")), "partner", "left_anti"
    )
    merges = materialize(merges.select("label", "partner"))
    release(volumes, proposed_merges)
    return _broadcast_if_small(merges, merges.count())
