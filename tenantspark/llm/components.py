"""Connected components by contraction: nodes join their smallest neighbour until no edge is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantspark.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """node and root for every node of ``edges`` (x, y); nodes are connected if their roots are equal.

    Only edges between different components pass from one round to the next, and
    each round's table is written, so plans stay short. Loops and repeated edges do no harm.
    """
    edges = stored(edges.select("x", "y").where("x <> y").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        parents = stored(both.groupBy("x").agg(F.min("y").alias("least")).select(
            F.col("x").alias("child"), F.least("x", "least").alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("child").alias("node"), F.col("parent").alias("root"))
        else:
            labels = stored(labels.join(parents, F.col("root") == F.col("child"), "left").select(
                "node", F.coalesce("parent", "root").alias("root")), "labels")
        ends = parents.select(F.col("child").alias("other"), F.col("parent").alias("other_parent"))
        edges = stored(edges.join(parents, F.col("x") == F.col("child")).join(ends, F.col("y") == F.col("other"))
                       .where("parent <> other_parent").select(
                           F.least("parent", "other_parent").alias("x"), F.greatest("parent", "other_parent").alias("y"))
                       .distinct(), "edges")
    return labels if labels is not None else edges.select(F.col("x").alias("node"), F.col("y").alias("root"))
