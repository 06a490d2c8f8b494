"""Operators on graphs held as two tables: nodes, and links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, cut_lineage_measured


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """The share of time a random reader spends at each node: with probability ``damping``
    they follow one of its links, otherwise, or where there is none, they go on anywhere.

    ``nodes`` has one column, a unique id; ``links`` has ``source`` and ``target``, each pair
    once.  Returns the id, ``n_in`` (links to the node) and ``rank``; ranks sum to 1.

    Every round sends each node's rank along its links, an aggregate combined map-side, so a
    node to which a large part of all links lead is no hot key.  A round shrinks the distance
    to the solution at least by ``damping``, so what the last round changed in all bounds the
    error of each rank; rounds go on until that bound is below ``tolerance`` times the smallest
    rank.  Ranks are checkpointed after every round, in ``spark.checkpoint.dir``, and joined by
    merging, as a broadcast in every round would pile up in the driver."""
    (node,) = nodes.columns
    n_out = links.groupBy(F.col("source").alias(node)).agg(F.count("*").alias("n_out"))
    n_in = links.groupBy(F.col("target").alias(node)).agg(F.count("*").alias("n_in"))
    degrees = nodes.join(n_out, node, "left").join(n_in, node, "left").fillna(0, ["n_in"])
    degrees, seen = cut_lineage_measured(degrees, n=F.count("*"), stuck=F.count_if(F.col("n_out").isNull()))
    n = max(seen["n"], 1)
    ranks, stuck = degrees.withColumn("rank", F.lit(1.0 / n)), seen["stuck"] / n
    links = cut_lineage(links.select(F.col("source").alias(node), "target"))
    while True:
        shares = ranks.where("n_out is not null").select(node, (F.col("rank") / F.col("n_out")).alias("sent"))
        received = links.join(shares.hint("merge"), node).groupBy(F.col("target").alias(node)).agg(F.sum("sent").alias("received"))
        rank = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + stuck / n)
        moved = ranks.withColumnRenamed("rank", "before").join(received.hint("merge"), node, "left").withColumn("rank", rank)
        moved, seen = cut_lineage_measured(
            moved.drop("received"),
            change=F.sum(F.abs(F.col("rank") - F.col("before"))),
            stuck=F.sum(F.when(F.col("n_out").isNull(), F.col("rank"))),
            least=F.min("rank"),
        )
        ranks, stuck = moved.drop("before"), seen["stuck"] or 0.0
        if (seen["change"] or 0.0) * damping / (1 - damping) <= tolerance * (seen["least"] or 1.0):
            return ranks.select(node, "n_in", "rank")
