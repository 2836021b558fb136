"""Connected components, in a number of rounds that grows with the logarithm of the paths.

Every round links each node's larger neighbours to its smallest one (large
star) and then its smaller neighbours likewise (small star), until each
component is a star around its smallest node. Minima combine before the
shuffle and adaptive execution splits the joins of nodes with very many links.
Each round is cut from its lineage by a checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``edges`` has one row per link, in either direction; repeats are allowed, and
    links with a null end are ignored. Returns ``node`` and ``label``.
    """
    checkpoint_dir(edges.sparkSession)
    loops = edges.filter(F.col(a) == F.col(b)).select(F.col(a).alias("node"), F.col(a).alias("label"))
    links = edges.filter(F.col(a) != F.col(b)) \
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        ends = links.union(links.select("low", "high")).toDF("node", "near")
        least = ends.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = ends.filter("near > node").join(least, "node") \
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        links = small.select(F.col("low").alias("high"), F.col("least").alias("low")).filter("high != low") \
            .union(least.select("high", "least")).distinct().checkpoint()
    return links.union(links.select("low", "low")).union(loops).toDF("node", "label") \
        .groupBy("node").agg(F.min("label").alias("label"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``right`` id of its component.

    ``edges`` has one row per link (repeats allowed). Returns
    ``(left_labels, right_labels)`` with columns ``(left, label)`` and
    ``(right, label)``; nodes without edges are not in the result.
    """
    links = edges.select(left, right).filter(F.col(left).isNotNull() & F.col(right).isNotNull())
    first = links.groupBy(left).agg(F.min(right).alias("_first"))
    right_labels = connected_components(links.join(first, left), right, "_first").withColumnRenamed("node", right)
    left_labels = first.withColumnRenamed("_first", right).join(right_labels, right).select(left, "label")
    return left_labels, right_labels
