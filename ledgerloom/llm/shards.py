"""Contiguous shards of nearly equal bytes.

Rows are laid out by the hash of their group, which cuts the corpus into many
small partitions. The bytes of each partition are added up, their running total
over the whole corpus is cut at equal targets, and every partition goes to the
shard whose stretch it lies in. A group (by default, equal texts) lies in one
partition and so in one shard. Partitions that hold far more than a share of
bytes, because of one large group, are dealt out first, each to the emptiest
shard; the running total then fills what is left.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.llm.words import documents

PARTITIONS, PER_SHARD = 1 << 16, 256  # what the driver sees of the corpus: at most one row for each partition, of so many in all and for each shard
HEAVY, UNUSUAL = 0.01, 8  # partitions with more than this share of a shard's bytes, and so many times the mean, are dealt out first
SLICE_ROWS = 200_000  # rows of a shard that are numbered in one task


def level(filled: np.ndarray, amount: float) -> np.ndarray:
    """How much each vessel takes so that pouring ``amount`` leaves the lowest ones level."""
    low = np.sort(filled)
    heights = (amount + np.cumsum(low)) / np.arange(1, len(low) + 1)
    return np.maximum(0, heights[np.flatnonzero(heights > low)[-1]] - filled) if amount else np.zeros(len(filled))


def cut(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each partition, given the partitions' bytes in order."""
    shards, filled = np.zeros(len(sizes), int), [(0.0, i) for i in range(n_shards)]
    heavy = np.flatnonzero(sizes > max(HEAVY * sizes.sum() / n_shards, UNUSUAL * sizes.mean()))
    for i in heavy[np.argsort(-sizes[heavy], kind="stable")]:
        size, shard = heapq.heappop(filled)
        shards[i] = shard
        heapq.heappush(filled, (size + sizes[i], shard))
    light = np.setdiff1d(np.arange(len(sizes)), heavy)
    ends = np.cumsum(level(np.array([size for size, _ in sorted(filled, key=lambda x: x[1])]), float(sizes[light].sum())))
    middles = np.cumsum(sizes[light]) - sizes[light] / 2
    shards[light] = np.minimum(np.searchsorted(ends, middles, side="right"), n_shards - 1)
    return shards


def assign_shards(docs: DataFrame, size: Column, group: Column, order: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Rows with equal ``group`` share a shard. ``size`` is a row's bytes; a null
    counts as 0. ``order`` names the column that orders the rows of a slice.
    ``docs`` is read three times and must give the same rows each time. An
    empty table stays empty.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("_part", F.pmod(F.xxhash64(group), F.lit(max(PARTITIONS, PER_SHARD * n_shards))).cast("int"))
    totals = rows.groupBy("_part").agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("double").alias("size"), F.count("*").alias("n")).toPandas().sort_values("_part")
    shards = cut(totals["size"].to_numpy(), n_shards) if len(totals) else np.zeros(0, int)
    per_shard = np.bincount(shards, totals["n"], n_shards)
    slices = max(1, math.ceil(per_shard.max() / SLICE_ROWS))
    lookup = spark.createDataFrame(pd.DataFrame({"_part": totals["_part"].to_numpy("int32"), "shard": shards.astype("int32")}), "_part int, shard int")
    placed = rows.join(F.broadcast(lookup), "_part").drop("_part").withColumn("_slice", F.pmod(F.xxhash64(F.col(order)), F.lit(slices)).cast("int"))

    if slices == 1:
        starts = pd.DataFrame({"shard": range(n_shards), "_slice": 0, "_start": 0})
    else:
        starts = placed.groupBy("shard", "_slice").count().toPandas().sort_values(["shard", "_slice"])
        starts["_start"] = starts.groupby("shard")["count"].cumsum() - starts["count"]
    starts = spark.createDataFrame(starts[["shard", "_slice", "_start"]], "shard int, _slice int, _start long")
    place = F.row_number().over(W.partitionBy("shard", "_slice").orderBy(order))
    return placed.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_slice"]).withColumn(
        "slot", F.col("_start") + F.col("_place") - 1).drop("_slice", "_place", "_start")


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and its line end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards(spark: SparkSession, base_dir: str, n_shards: int = 16) -> DataFrame:
    """Every document's shard and place, with shards of nearly equal bytes and equal texts together."""
    own = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, base_dir).select("doc_id", text_bytes().alias("size"), F.crc32(own).alias("text_crc32"), F.xxhash64(own).alias("text_hash"))
    return assign_shards(rows, F.col("size"), F.col("text_hash"), "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add shard and slot to documents, equal texts together; shards have nearly equal bytes. Columns of these names are replaced."""
    own = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("doc")
    rows = docs.select(own, "doc_id", text_bytes().alias("size"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return assign_shards(rows, F.col("size"), F.col("text_hash"), "doc_id", n_shards).select("doc.*", "shard", "slot")
