"""Importance resampling: draw the documents that look like a target, by hashed word and pair features.

Every word and every pair of neighbouring words is a feature, and the CRC-32 of
its text puts it into a bucket. A bucket gains weight by how much more often the
target fills it than the corpus does. A document's weight is the mean gain of
its features; with seeded Gumbel noise added, the highest scores are a draw
without replacement in proportion to the weights.

Frequent words are looked up instead of hashed: a small table holds their CRC
states and the buckets of frequent pairs. All other features are hashed
themselves. Both ways give the same buckets, so the table only saves time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bytewords import Words, byte_table, column_slices, crc_states, joined_crcs, split_words
from ledgerloom.llm.components import stored
from ledgerloom.llm.words import documents

BUCKETS = 10_000
SLICE_BYTES = 1 << 21  # of text hashed at a time; needs about 50 times as much memory
HEAD_TEXTS = 5_000  # texts, more or less, in which frequent words and pairs are looked for
HEAD_WORDS, HEAD_PAIRS = 1 << 14, 1 << 16
WORDS = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


@dataclass
class Head:
    """Frequent words with the CRC-32 of each alone and with a space after it, and the buckets of frequent pairs by their words' places."""

    words: pa.Array
    alone: np.ndarray
    spaced: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


def crcs(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    alone = crc_states(names)
    space = pa.array([" "])
    return alone, joined_crcs(alone, np.repeat(crc_states(space), len(alone)), space, np.zeros(len(alone), np.int64))


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words, and pairs with a space between, and their counts."""
    for batch in batches:
        for _, texts in column_slices(batch["text"], SLICE_BYTES):
            words = split_words(texts, WORDS)
            first = np.flatnonzero(words.pieces[1:] == words.pieces[:-1])
            codes, n = np.unique(words.ids[first] * len(words.names) + words.ids[first + 1], return_counts=True)
            one, two = (words.names.take(pa.array(x)) for x in np.divmod(codes, max(1, len(words.names))))
            pairs = pc.binary_join_element_wise(one, two, pa.scalar(" ", one.type))
            yield pa.RecordBatch.from_pydict({"feature": pa.concat_arrays([words.names, pairs]).cast(pa.string()), "n": np.r_[np.bincount(words.ids, minlength=len(words.names)), n]})


def frequent_features(texts: DataFrame) -> Head:
    """Words and pairs that are frequent in a sample of the texts."""
    share = min(1.0, HEAD_TEXTS / max(1, texts.count()))
    counts = texts.sample(share, seed=1).mapInArrow(count_features, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    is_pair = F.contains("feature", F.lit(" "))
    words, pairs = ([r["feature"] for r in counts.where(x).orderBy(F.desc("n"), "feature").limit(most).select("feature").collect()] for x, most in (
        (~is_pair, HEAD_WORDS), (is_pair, HEAD_PAIRS)))
    names = pa.array(words, pa.large_string())
    places = {x: i for i, x in enumerate(words)}
    known = {places[a] * len(words) + places[b]: x for x in pairs for a, b in [x.split(" ")] if a in places and b in places}
    keys = np.array(sorted(known), np.int64)
    buckets = crc_states(pa.array([known[int(k)] for k in keys], pa.large_string())) % np.uint32(BUCKETS)
    return Head(names, *crcs(names), keys, buckets.astype(np.int64))


def feature_buckets(words: Words, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word; the places of words that another follows in the same text; the buckets of these pairs."""
    known = pc.fill_null(pc.index_in(words.names, value_set=head.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    tail = np.flatnonzero(known < 0)
    alone, spaced = (np.zeros(len(known), np.uint32) for _ in range(2))
    for out, stored_states, own in zip((alone, spaced), (head.alone, head.spaced), crcs(words.names.take(pa.array(tail))), strict=True):
        out[known >= 0] = stored_states[known[known >= 0]]
        out[tail] = own
    first = np.flatnonzero(words.pieces[1:] == words.pieces[:-1])
    one, two = words.ids[first], words.ids[first + 1]
    keys = np.where((known[one] >= 0) & (known[two] >= 0), known[one] * len(head.words) + known[two], -1)
    at = np.minimum(np.searchsorted(head.pairs, keys), max(0, len(head.pairs) - 1))
    hit = head.pairs[at] == keys if len(head.pairs) else np.zeros(len(keys), bool)
    pairs = np.zeros(len(keys), np.int64)
    pairs[hit] = head.buckets[at[hit]] if len(head.pairs) else 0
    rest = np.flatnonzero(~hit)
    pairs[rest] = joined_crcs(spaced[one[rest]], alone[two[rest]], words.names, two[rest]) % np.uint32(BUCKETS)
    return (alone % np.uint32(BUCKETS)).astype(np.int64)[words.ids], first, pairs


def bucket_counts(texts: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts each bucket holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in column_slices(batch["text"], SLICE_BYTES):
                single, _, pairs = feature_buckets(split_words(part, WORDS), head)
                sums += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"bucket": filled.astype(np.int32), "n": sums[filled]})

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much larger the bucket's share of the target is than of the corpus, every bucket counted once more."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigher(head: Head, gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, sums = (np.zeros(len(batch), np.int64) for _ in range(2))
            for at, part in column_slices(batch["text"], SLICE_BYTES):
                words = split_words(part, WORDS)
                single, first, pairs = feature_buckets(words, head)
                own = gain[single]
                own[first] += gain[pairs]
                total = np.r_[0, np.cumsum(own)]
                n_words[at : at + len(part)] = np.diff(words.starts)
                sums[at : at + len(part)] = total[words.starts[1:]] - total[words.starts[:-1]]
            n = np.maximum(0, 2 * n_words - 1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n, "weight": sums // np.maximum(1, n)})
    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; only drawn ones have a rank.

    ``docs`` has doc_id and text, ``target`` has text. Drawn are ``percent`` of
    the documents with ``min_words`` or more. Null texts have no words; a text
    without words weighs 0. A null doc_id draws its noise as an empty one. Of
    equal scores the smaller doc_id comes first. The same documents and seed
    give the same draw in any order and partitioning.
    """
    docs = docs.select("doc_id", "text")
    head = frequent_features(docs.select("text"))
    gain = gains(bucket_counts(docs, head), bucket_counts(target, head))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(weigher(head, gain), f"doc_id {kind}, n_words long, n_features long, weight long")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    rows = stored(rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))))

    able = F.col("n_words") >= min_words
    # A score is a whole number between some -45,000 and 65,000, so this table stays small.
    by_score = rows.where(able).groupBy("score").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_score = by_score.select("score", before.alias("_before"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("_drawn")).where("_before < _drawn")
    # The noise spreads even documents of one weight over thousands of scores.
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight", "n_features")) + F.col("_before")
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    high = rows.where(able).join(F.broadcast(by_score), "score").select(*columns, place.alias("_place"), "_drawn")
    high = high.select(*columns, F.when(F.col("_place") <= F.col("_drawn"), F.col("_place")).cast("long").alias("rank"))
    low = rows.join(F.broadcast(by_score.select("score", F.lit(True).alias("_high"))), "score", "left").where(~able | F.col("_high").isNull())
    return high.union(low.select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the corpus drawn by likeness to the benchmark's texts."""
    target = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return resample(documents(spark, base_dir), target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
