"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

Each iteration follows two minimum-hash hops from every vertex, labels the vertex with whichever of the two has the
lower hash, and relabels the edges to match. A star graph contracts in one iteration. Reseeding the hash each time
removes a constant fraction of the vertices of any graph, so even a long chain needs only O(log n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.joins import lookup_join
from delaylens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` of the edges (``a``, ``b``) to ``component``, an arbitrary representative of its component.

    Vertices that have only self-loops are excluded.
    """
    edges = _simplify_edges(edges)
    label_mappings = []
    while not edges.isEmpty():
        label_mappings.append(_compute_vertex_labels(edges, seed=len(label_mappings)))
        edges = _relabel_edges(edges, label_mappings[-1])

    components = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    for label_mapping in reversed(label_mappings):
        component_by_label = components.select(
            F.col("vertex").alias("name"), "component"
        )
        components = lookup_join(label_mapping, component_by_label, "name").select(
            "vertex", F.coalesce("component", "name").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _compute_vertex_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(vertex: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), vertex).alias("rank"), F.col(vertex).alias("name")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
    one_hop = materialize(
        adjacency.groupBy("vertex").agg(
            F.min(rank_by_hash("neighbour"))["name"].alias("neighbour")
        )
    )
    two_hop = lookup_join(
        one_hop, one_hop.toDF("neighbour", "beyond"), "neighbour", "inner"
    )
    return materialize(
        two_hop.select(
            "vertex",
            F.least(rank_by_hash("neighbour"), rank_by_hash("beyond"))["name"].alias(
                "name"
            ),
        )
    )


def _relabel_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        labels = label_mapping.select(
            F.col("vertex").alias(endpoint), F.col("name").alias(f"new_{endpoint}")
        )
        relabelled = lookup_join(
            relabelled, labels, endpoint, "inner", sampled_from=edges
        )
    return _simplify_edges(
        relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
