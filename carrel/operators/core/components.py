"""Connected components by randomised contraction.

In each iteration, every node points to the member of its neighbourhood with the lowest hash and
follows these pointers for two hops. Edges that become self-loops are dropped. The graph shrinks by
a constant factor per iteration regardless of its shape, so even a long chain needs only a
logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). No step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that has an edge to another node.

    Each component is labelled with one of its nodes. `edges` has the bigint columns `a` and `b`.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        pointers = _choose_parent_pointers(edges, seed=len(mappings))
        mapping = _relabel_nodes(pointers, "to", pointers)
        mappings.append(mapping)
        previous_edges = edges
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
        release(previous_edges)

    components = edges.toDF("node", "to")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "to", components)
    return components.withColumnRenamed("to", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    pairs = edges.filter("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize(pairs.distinct())


def _choose_parent_pointers(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a parent `to`: the lowest-hash node among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS offer",
    )
    parent = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return materialize(candidates.groupBy("node").agg(parent.alias("to")))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in `column` using `mapping`, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF(column, "destination"), column, "left")
    return joined.withColumn(column, F.coalesce("destination", column)).select(
        df.columns
    )
