"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wahlstrom import session


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (``a``, ``b``).

    Each round first ties a node's larger neighbours to its smallest one, then its smaller ones.
    Rounds end when no link changes, after about the logarithm of the longest path; each is
    checkpointed. Only the minimum per node is grouped, so a node with very many links is combined
    map-side. NULLs and links of a node with itself are ignored.
    """
    session.checkpoint_dir(links.sparkSession)
    links = (
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    )
    before = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        tied = larger.where("node != to").distinct()
        least = tied.groupBy("node").agg(F.min("to").alias("least"))
        moved = tied.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = moved.union(least.select("node", "least")).distinct().checkpoint()
        # Links only ever move to smaller nodes, so equal sums mean that none moved.
        now = links.agg(F.count("*"), F.sum(F.col("node").cast("decimal(38,0)")), F.sum(F.col("to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)
