"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but at most a number of
epochs of its own words; what it can't take goes to the others. A source is
then read as many whole times as fit, and a seeded choice of its documents once
more. The choice follows a fixed order of hashes: everything before a cut is
taken, and around the cut documents are picked to meet the target closely.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.waterfill import water_fill
from ledgerloom.llm.words import documents, word_count

STEP_BITS = 10  # the order of hashes is added up in 1024 steps for each source
NEAR_CUT = 1000  # at least so many documents around the cut are picked one by one
MOST_NEAR = 100_000  # steps around the cut with more documents are cut into 1024 steps each


def repeating(sources: Iterable[str | None], pattern: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights that repeat a pattern over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda x: (x is None, x or ""))
    return {source: pattern[i % len(pattern)] for i, source in enumerate(ordered)}


def around(steps: pd.DataFrame, width: int, more: float) -> tuple[int, int, float, int]:
    """The steps around the one in which a source's words reach ``more``: the first, the one after the last, the words to pick in them, and their documents."""
    words, rows = (np.bincount(steps["step"], steps[x], width).cumsum() for x in ("size", "n"))
    before = lambda sums, i: sums[i - 1] if i else 0
    low = high = int(np.searchsorted(words, more, side="right")) if more > 0 else 0
    while more > 0 and (low > 0 or high < width) and before(rows, high) - before(rows, low) < NEAR_CUT:
        low, high = max(0, low - 1), min(width, high + 1)
    return low, high, more - before(words, low), int(before(rows, high) - before(rows, low))


def of_source(table: pd.DataFrame, name: str | None) -> pd.DataFrame:
    return table[table["source"].isna() if name is None else table["source"] == name]


def plan(steps: pd.DataFrame, weights: dict[str | None, float] | None, share: float, epochs: float) -> pd.DataFrame:
    """Per source: its size, target, whole repetitions, the step before which all documents count once
    more, the step from which none do, and the words to pick between the two. ``shift`` makes a hash a step."""
    sizes = steps.groupby("source", dropna=False)["size"].sum()
    names = [None if pd.isna(x) else x for x in sizes.index]
    weights = weights or repeating(names)
    targets = water_fill(share * sizes.sum(), np.array([weights.get(x, 0) for x in names]), epochs * sizes.to_numpy())
    out = []
    for name, size, target in zip(names, sizes, targets, strict=True):
        whole = int(target / size + 1e-9) if size else 0
        cut = around(of_source(steps, name), 1 << STEP_BITS, max(0.0, target - whole * size))
        out.append((name, int(size), float(target), whole, *cut, 64 - STEP_BITS))
    return pd.DataFrame(out, columns=["source", "source_size", "target", "whole", "low", "high", "pick", "near", "shift"])


def fill(sizes: np.ndarray, left: float) -> tuple[float, list[int]]:
    """Take each size that still fits, in order, then one more if that comes nearer; how far it missed, and the places."""
    taken, rest = [], []
    for i, size in enumerate(sizes):
        if size <= left:
            taken.append(i)
            left -= size
        else:
            rest.append(i)
    last = min(rest, key=lambda i: sizes[i], default=None)
    if last is not None and sizes[last] < 2 * left:
        return sizes[last] - left, [*taken, last]
    return left, taken


def pick(near: pd.DataFrame) -> pd.DataFrame:
    """Of one source's documents around the cut, those that meet the target best, starting at one of 20 places of their order."""
    near = near.sort_values("hash")
    starts = [np.roll(np.arange(len(near)), -i) for i in range(min(20, len(near)))]
    filled = [(*fill(near["size"].to_numpy()[order], near["pick"].iloc[0]), order) for order in starts]
    _, taken, order = min(filled, key=lambda x: x[0])
    return near.iloc[order[taken]][["hash"]]


def mix(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", weights: dict[str | None, float] | None = None,
        share: float = 1.5, epochs: float = 2, seed: int = 0) -> DataFrame:
    """Add source_size, target (both of the row's source) and ``repeats``: how often the mix reads the row.

    ``weights`` by source default to 3, 1, 2, repeating; ``share`` is the
    mix's size against all sources; ``epochs`` limits a source. Sizes are not
    null. Rows with equal ``key`` are chosen together. The same rows and seed
    give the same mix in any order and partitioning. Columns that already have
    the names of the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "repeats")
    spark = docs.sparkSession
    rows = docs.withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key)))

    def add_up(part: DataFrame, step: Column) -> pd.DataFrame:
        return part.groupBy(F.col(source).alias("source"), step.cast("int").alias("step")).agg(F.sum(size).alias("size"), F.count("*").alias("n")).toPandas()

    def placed(cuts: pd.DataFrame) -> DataFrame:
        names = "_source string, source_size long, target double, _whole int, _low long, _high long, _pick double, _near long, _shift int"
        table = spark.createDataFrame(cuts.astype({"source": object}).replace({np.nan: None}) if len(cuts) else [], names)
        return rows.join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source"))).withColumn("_step", F.expr("shiftrightunsigned(_hash, _shift)"))

    steps = add_up(rows, F.shiftrightunsigned("_hash", 64 - STEP_BITS))
    cuts = plan(steps, weights, share, epochs)
    # The more documents a source has, the finer its steps around the cut.
    while True:
        wide = cuts[(cuts["near"] > MOST_NEAR) & (cuts["shift"] > STEP_BITS)]
        if wide.empty:
            break
        finer = add_up(placed(wide).where("_step >= _low and _step < _high"), F.expr(f"shiftrightunsigned(_hash, _shift - {STEP_BITS}) - shiftleft(_low, {STEP_BITS})"))
        for i, cut in wide.iterrows():
            first = int(cut["low"]) << STEP_BITS
            low, high, left, near = around(of_source(finer, cut["source"]), (int(cut["high"]) << STEP_BITS) - first, cut["pick"])
            for name, value in (("low", first + low), ("high", first + high), ("pick", left), ("near", near), ("shift", cut["shift"] - STEP_BITS)):
                cuts.at[i, name] = value
    out = placed(cuts).drop("_source")

    near = out.where("_step >= _low and _step < _high").groupBy(F.col(source).alias("source"), F.col("_hash").alias("hash")).agg(
        F.sum(size).alias("size"), F.first("_pick").alias("pick"))
    picked = near.groupBy("source").applyInPandas(pick, "hash long").select(F.col("hash").alias("_picked"))
    # At most MOST_NEAR rows for each source, unless more rows than that share a key.
    out = out.join(F.broadcast(picked), F.col("_hash") == F.col("_picked"), "left")
    once_more = (F.col("_step") < F.col("_low")) | (F.col("_picked").isNotNull())
    return out.withColumn("repeats", F.col("_whole") + once_more.cast("int")).drop("_hash", "_step", "_whole", "_low", "_high", "_pick", "_near", "_shift", "_picked")


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of one and a half corpus sizes takes of every document, sources weighted 3, 1, 2 in turn and read twice at most."""
    rows = documents(spark, base_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(rows).select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix reads it, with its own columns."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(rows).where("repeats > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("doc.*")
