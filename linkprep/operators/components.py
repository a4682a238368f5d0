"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkprep.session import drop_scratch, materialize, scratch_path


def _linked_to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    ``upwards`` moves the larger neighbours, else the smaller ones and the node.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    linked = both.join(least.withColumn("least", F.least("a", "least")), "a")
    if upwards:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of its component for every node of ``edges`` (a, b).

    Each round links larger neighbours, then smaller ones, to the least node
    around, which shortens chains by a constant factor: the number of rounds
    grows with the logarithm of the longest chain.  Edges always point from
    the larger to the smaller node; in the end every node points to the least
    of its component.  A round's edges replace the table of the one before.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    path, state = "", None
    while True:
        new = scratch_path(spark, "components")
        edges.write.parquet(new)
        if path:
            drop_scratch(spark, path)
        path, edges = new, spark.read.parquet(new)
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        edges = _linked_to_least(_linked_to_least(edges, upwards=True), upwards=False)
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def components_of_groups(members: DataFrame) -> DataFrame:
    """The least head of its component for every node of ``members`` (node, head).

    A node belongs to one or more groups, each named by its ``head``.  Only groups that
    share a node need linking, by their heads.  They are far fewer than the nodes, as
    most nodes belong to one group or to groups with the same head.
    """
    least = F.min("head").over(Window.partitionBy("node"))  # a node's own groups
    placed = materialize(members.select("node", "head", least.alias("least")), "group-members")
    linked = connected_components(placed.filter("head != least").select(F.col("head").alias("a"), F.col("least").alias("b")))
    nodes = placed.filter("head = least").select("node", "least").distinct()
    found = nodes.join(linked.withColumnRenamed("node", "least"), "least", "left")
    return found.select("node", F.coalesce("component", "least").alias("component"))
