"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.llm.corpus import materialize
from kickcast.operators.joins import join_group_aggregates


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given an edge list with two id columns, map each ``node`` to the minimum id in its component as ``parent``.

    Component roots have no output row. Neighbourhoods are only ever aggregated to their minimum, so nodes
    may have any degree, and the number of iterations is polylogarithmic in the length of the longest path.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("parent")
    ).where("node != parent")
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return join_group_aggregates(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_group_aggregates(edges, _min_parent_per_node(edges), ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg((F.max("has_parent") * F.count("*")).alias("uses"))
        .where("uses > 1")
        .isEmpty()
    )
