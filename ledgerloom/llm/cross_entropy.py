"""Choosing documents by cross-entropy difference.

Two n-gram models with the same vocabulary, order and smoothing are counted:
one of the target documents, one of all documents. A document's score is the
difference of its losses per word; the lower it is, the more the document reads
like the target. Every word and every pair of neighbours has its own exact
count, so the models grow with the corpus.

No task holds a whole model. Documents are dealt into chunks of text and the
models into as many parts. Each chunk sends its different words and pairs with
their counts to the parts they belong to, and gets the sums over all chunks
back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.hashes import PLACE, mixed, slices, word_hashes
from ledgerloom.llm.words import documents, with_ids

CHUNK_BYTES = 1 << 24  # of text that is counted and scored at a time; needs about 10 times as much memory
PAIR_SHARE = 0.5  # of a word's probability that its predecessor decides
MODELS = ("target", "every")


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight side by side, which compress well.

    The high bytes that are 0 in all numbers are left out; the first byte says how many remain.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for x in column:
        data = np.frombuffer(x.as_buffer(), np.uint8)
        planes = data[1:].reshape(data[0], -1)
        out = np.zeros((planes.shape[1], 8), np.uint8)
        out[:, : len(planes)] = planes.T
        yield out.view(np.int64).ravel()


def hashed_texts(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of column text: the keys of its words (even), those of their pairs with the word before (odd),
    which words begin a text and so have no pair, where each text's words begin, and which texts are in the target."""
    chosen, at = rows["is_target"].to_numpy().astype(bool), 0
    for column in rows["text"].chunks:
        for _, part in slices(column):
            words, starts = word_hashes(part)
            first = np.zeros(len(words), bool)
            first[starts[:-1][starts[:-1] < starts[-1]]] = True
            pairs = mixed(np.r_[words[:1], words[:-1]] * PLACE[0] + words * PLACE[1]) | np.uint64(1)
            words = words & ~np.uint64(1)
            yield words, np.where(first, words, pairs), first, starts, chosen[at : at + len(part)]
            at += len(part)


def different(keys: Iterable[np.ndarray]) -> np.ndarray:
    """The sorted different keys."""
    out = np.concatenate([np.zeros(0, np.uint64), *keys])
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]][: len(out)]]


def count_chunk(rows: pa.Table, parts: int) -> pa.Table:
    """The different keys of a chunk and their counts in both models, a row for each part of the models."""
    found = {name: [] for name in MODELS}
    for words, pairs, first, starts, chosen in hashed_texts(rows):
        inside = np.repeat(chosen, np.diff(starts))
        for name, keep in (("target", inside), ("every", np.ones(len(words), bool))):
            keys, n = np.unique(np.r_[words[keep], pairs[keep & ~first]], return_counts=True)
            found[name].append((keys, n.astype(np.uint32)))
    keys = different(x for x, _ in found["every"])
    cuts = np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
    split = lambda values: pa.array([packed(x) for x in np.split(values, cuts)], pa.binary())
    out = {"chunk": pa.array([rows["chunk"][0].as_py()] * parts, pa.int64()), "part": pa.array(range(parts), pa.int64()), "keys": split(keys)}
    for name in MODELS:
        sums = np.zeros(len(keys), np.int64)
        for x, n in found.pop(name):
            sums[np.searchsorted(keys, x)] += n
        out[name] = split(sums)
    return pa.table(out)


def add_chunks(rows: pa.Table) -> pa.Table:
    """For each chunk the counts of its keys over all chunks, in one part of the models; with the part's different words and its words in both models."""
    keys = different(x.view(np.uint64) for x in unpacked(rows["keys"]))
    places = [np.searchsorted(keys, x.view(np.uint64)) for x in unpacked(rows["keys"])]
    words = keys % np.uint64(2) == 0
    out = {"chunk": rows["chunk"], "part": rows["part"], "vocabulary": pa.array([int(words.sum())] * len(rows), pa.int64())}
    for name in MODELS:
        sums = np.zeros(len(keys), np.int64)
        for at, counts in zip(places, unpacked(rows[name]), strict=True):
            sums[at] += counts
        out |= {name: pa.array([packed(sums[at]) for at in places], pa.binary()), f"{name}_words": pa.array([int(sums[words].sum())] * len(rows), pa.int64())}
    return pa.table(out)


def own_counts(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key stands in its own text, for keys with the number of their text."""
    codes = texts * (int(keys.max(initial=0)) + 1) + keys
    _, at, n = np.unique(codes, return_inverse=True, return_counts=True)
    return n[at]


def score_chunk(rows: pa.Table, sums: pa.Table) -> pa.Table:
    # Hashing is cheap, so texts are hashed again rather than kept.
    keys = different(different(x[:2]) for x in hashed_texts(rows))
    sums = sums.sort_by("part")
    counts = np.zeros((2, len(keys)), np.int64)
    for row, name in zip(counts, MODELS):
        at = 0
        for x in unpacked(sums[name]):
            row[at : at + len(x)] = x
            at += len(x)
    n_words = np.array([[sum(sums[f"{name}_words"].to_pylist())] for name in MODELS])
    vocabulary = sum(sums["vocabulary"].to_pylist())
    sizes, losses = [np.zeros(0, np.int64)], [np.zeros((2, 0))]
    for words, pairs, first, starts, chosen in hashed_texts(rows):
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        # Sorted keys are found much faster than keys in the order of the text.
        here, at = np.unique(np.r_[words, pairs], return_inverse=True)
        near = counts[:, np.searchsorted(keys, here)]
        at, pair_at = at[: len(words)], at[len(words) :]
        # A text is in the background, and maybe in the target; neither may know it.
        inside = np.stack([chosen[text], np.ones(len(text), bool)])
        single = near[:, at] - inside * own_counts(text, at)
        alone = (single + 1) / (n_words - inside * np.diff(starts)[text] + vocabulary)
        before = np.c_[single[:, :1], single[:, :-1]]
        after = np.where(first, 0, (near[:, pair_at] - inside * own_counts(text, pair_at)) / np.maximum(1, before))
        total = np.cumsum(np.c_[np.zeros(2), -np.log(PAIR_SHARE * after + (1 - PAIR_SHARE) * alone)], axis=1)
        sizes.append(np.diff(starts))
        losses.append((total[:, starts[1:]] - total[:, starts[:-1]]) / np.maximum(1, sizes[-1]))
    n, (target, every) = np.concatenate(sizes), np.concatenate(losses, axis=1)
    return pa.table({"doc_id": rows["doc_id"], "n_words": n} | {name: pa.array(x, mask=n == 0) for name, x in (
        ("target_loss", target), ("background_loss", every), ("score", target - every))})


def score_documents(docs: DataFrame, is_target: str = "is_target") -> DataFrame:
    """doc_id, n_words, target_loss, background_loss (nats per word) and score, their difference.

    ``docs`` has doc_id, text and a boolean that marks the target (null: no).
    Each text is left out of both models before it is scored, so the score says
    what the rest of the target has in common with it.
    A text without words has null losses and score.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // CHUNK_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(is_target), F.lit(False)).alias("is_target"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("long").alias("chunk"))
    counts = rows.groupBy("chunk").applyInArrow(lambda x: count_chunk(x, parts), "chunk long, part long, keys binary, target binary, every binary")
    sums = counts.groupBy("part").applyInArrow(add_chunks, "chunk long, part long, vocabulary long, target binary, target_words long, every binary, every_words long")
    return rows.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(
        score_chunk, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def score_against_good(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document scored by how much more it reads like the documents labelled good than like the corpus."""
    good = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    return score_documents(with_ids(documents(spark, base_dir).select("doc_id", "text"), good, "doc_id", "left"))
