"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """Each node of the edges (src, dst) with the smallest node of its component, as node and label.

    Every round merges each node into its smallest neighbour and keeps only the
    edges between different merged nodes, so the graph shrinks fast and a
    node with many neighbours is done after one round.  Rounds end in the
    checkpoint folder: a lost executor costs one round.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = ends.select("node", F.col("node").alias("label"))
    while not edges.isEmpty():
        merged = (edges.select(F.inline(F.array(F.struct(F.col("src").alias("label"), F.col("dst").alias("near")),
                                                F.struct(F.col("dst").alias("label"), F.col("src").alias("near")))))
                  .groupBy("label").agg(F.min("near").alias("near"))
                  .select("label", F.least("label", "near").alias("into")).checkpoint())
        labels = labels.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label")).checkpoint()
        left = merged.select(F.col("label").alias("src"), F.col("into").alias("a"))
        right = merged.select(F.col("label").alias("dst"), F.col("into").alias("b"))
        edges = (edges.join(left, "src").join(right, "dst").where("a != b")
                 .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct().checkpoint())
    return labels
