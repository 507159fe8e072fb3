"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each link seen from its node `a`, with the smallest of the node and its neighbours as `root`."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a").withColumn("root", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """For every node of `links` (columns `a` and `b`): `node`, and as `root` the smallest node that it is connected to.

    Each round ties a node's larger neighbours to its smallest one, then does the same with the smaller neighbours, so
    that paths shrink by half or more. Every round is written to the shared storage and ends when no link changes. Nodes
    with very many links are summed up before the shuffle, and their join can be split. Links to oneself and repeated
    links do no harm; an empty table gives an empty result.
    """
    size_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (now := size_of(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        near = _nearest(large.where("a <> b"))
        small = near.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(near.select("a", F.col("root").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
