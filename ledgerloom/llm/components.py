"""Connected components of a table of links, and stored steps of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import table_root


def stored(df: DataFrame) -> DataFrame:
    """The table, written to the session's checkpoint folder and read from there, so that lost executors don't repeat its work."""
    context = df.sparkSession.sparkContext
    table_root(df.sparkSession)  # sets a folder in a local session without one
    if not context.getCheckpointDir():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir"))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node that links reach, from links with columns a and b.

    Each round hangs every node's larger neighbours, then every node itself,
    on its smallest neighbour, which halves long chains. The rounds end when
    all links point at a smallest node. Minima are taken before rows are
    shuffled, so a node with very many links is no burden.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.union(low.where("low < a")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        hung = up.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        following = stored(hung.select("x.*").where("a <> b").distinct())
        settled = following.agg(F.count("*"), F.sum(F.hash("a", "b"))).first() == links.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        links = following
        if settled:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
