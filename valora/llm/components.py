"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give all nodes of a component one label: ``node``, ``label``.

    ``edges`` has two columns of longs; loops and repeated edges do no harm. In each round every
    node joins its smallest neighbour and the edges are redrawn between the joined nodes, until none
    is left; the joins are then followed backwards. The graph at least halves in each round and
    never leaves Spark.
    """
    a, b = edges.columns
    left = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "edges")
    joins = []
    while not joins or left.head(1):
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                        .withColumn("label", F.least("node", "label")), "joined")
        joins.append(joined)
        at_a, at_b = (joined.select(F.col("node").alias(x), F.col("label").alias(f"to_{x}")) for x in "ab")
        left = stored(left.join(at_a, "a").join(at_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                      .where("a <> b").distinct(), "edges")
    labels = joins.pop()
    for joined in reversed(joins):
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = joined.join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    return stored(labels, "labels")
