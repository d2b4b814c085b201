"""Similarity join of documents by the Jaccard similarity of their word n-grams.

The incidence matrix has a row for each different set of n-grams and a column
for each n-gram; its product with itself counts what two sets share. Only
blocks of rows that can hold a link are multiplied:

* Sizes bound a link. With similarity t or more, sets of sizes a <= b have
  b <= a / t, and differ in at most d = (1 - t) / t * a n-grams.
* So the columns are dealt into more than d groups: linked rows then agree
  wholly in at least one group that isn't empty. Rows that agree in a group
  are chained, and chained rows form a block.
* A block's product is built up over slices of its columns. Pairs whose counts
  stay below the bound for their sizes are dropped. A block leaves one link
  for each row, to the first row it is connected with, and the number of its
  links, never all pairs. Large blocks are cut into pairs of smaller ones.

The join is exact: no link between different sets is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.llm.components import components, stored
from ledgerloom.llm.hashes import mixed, shingles, slices, word_hashes
from ledgerloom.llm.words import documents, with_ids

BLOCK_ROWS = 1000  # rows of a block that one task multiplies at a time
BLOCK_ENTRIES = 2_000_000  # and their n-grams: 16 MB
COLUMNS = 4096  # columns of the incidence matrix that are multiplied at a time
GROWTH = 1.6  # sets whose sizes differ by less than this share their groups of columns


class Bounds:
    """What the sizes of two sets say about their similarity, which is at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 31:
            edges.append(max(edges[-1] + 1, int(edges[-1] * GROWTH)))
        self.edges = np.array(edges)

    def differing(self, size: int) -> int:
        """The most n-grams in which a set of this size and a linked one, not smaller, differ."""
        return size * (100 - self.percent) // self.percent

    def linked(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which pairs share enough, given how many n-grams they share and the rows' sizes."""
        return shared.astype(float) * (100 + self.percent) >= self.percent * (sizes[:, None] + sizes[None, :])

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Keys of the fullest groups of columns of a row; two linked rows share a key or are equal.

        ``grams`` is sorted. The groups are ranges of hashes; their number
        depends on the class of sizes that the smaller row of a pair is in, so
        a row that can have a partner in the class below has keys for both.
        Linked rows differ in at most d groups. One more than d of the fullest
        groups (with all as full as the last) are enough: of the row that
        stops at fuller groups, one agrees, and the other row has it too.
        """
        size, out = len(grams), []
        own = int(np.searchsorted(self.edges, size, side="right")) - 1
        for at in (own, own - 1):
            if at < own and (at < 0 or 100 * (self.edges[own] - 1) < self.percent * size):
                break
            most = self.differing(int(self.edges[at + 1]) - 1)
            if not most:
                continue
            groups = 2 + most + most * 3 // 10
            group = ((grams >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            keys = mixed(np.add.reduceat(grams, starts) + group[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at))
            d = min(most, self.differing(size))
            if len(starts) > d:
                full = np.diff(np.r_[starts, size])
                out.append(keys[full >= np.partition(full, -d - 1)[-d - 1]])
            else:
                # The row fills too few groups to be sure of one. Two such rows share one of their first n-grams.
                first = size - -(-self.percent * size // 100) + 1
                out += [keys, mixed(grams[:first] + np.uint64(1))]
        return np.concatenate(out) if out else grams[:0]


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted, distinct n-grams of each text."""
    for _, part in slices(texts):
        words, starts = word_hashes(part)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield np.unique(shingles(words[a:b], n))


def rows_and_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, the hash of the set (null if empty) and its keys; a task gives a set's keys once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, seen = Bounds(percent), set()
        for batch in batches:
            sizes, ids, keys = [], [], []
            for grams in gram_sets(batch.column(1), n):
                sizes.append(len(grams))
                ids.append(int(mixed(grams.sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None)
                keys.append(grams[:0] if ids[-1] in seen or not len(grams) else bounds.keys(grams))
                seen.add(ids[-1])
            offsets = np.r_[0, np.cumsum([len(x) for x in keys])].astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                ["doc_id", "n_shingles", "set_id", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, set_id long, keys array<long>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The product of a block of the incidence matrix with itself: how many n-grams each two rows share."""
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    new = np.r_[True, grams[1:] != grams[:-1]]
    several = np.repeat(entries := np.diff(np.r_[np.flatnonzero(new), len(grams)]), entries) > 1
    rows, columns = rows[several], (np.cumsum(new & several) - 1)[several]  # a column with one entry adds nothing
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, [first, first + COLUMNS])
        part = np.zeros((len(sets), int(columns[b - 1]) - first + 1), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        counts += part @ part.T
    return counts


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that links reach."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        if first[i] < 0:
            reached = linked[i].copy()
            reached[i] = True
            edge = reached.copy()
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            first[reached] = i
    return first


def multiply(batches: Iterator[pa.RecordBatch], bounds: Bounds) -> Iterator[pa.RecordBatch]:
    """Multiply the blocks of a task, whose rows follow each other: block, side, set_id, copies, grams.

    Side 0 marks a part by itself. A block with sides -1 and 1 is a pair of
    parts, of which only the links between the parts count. Gives a and b, a
    set and the first one of its block that links reach, and n_links, the
    documents linked with a in this block.
    """
    def links(rows: list[tuple[int, int, int, np.ndarray]]) -> list[tuple[int, int, int]]:
        sides = np.array([x[0] for x in rows])
        if len(rows) < 2:
            return []
        sizes = np.array([len(x[3]) for x in rows])
        linked = bounds.linked(shared_counts([x[3] for x in rows]), sizes)
        np.fill_diagonal(linked, False)
        if sides.any():
            linked &= sides[:, None] != sides[None, :]
        n_links = linked @ np.array([x[2] for x in rows])
        return [(x[1], rows[i][1], int(n)) for x, i, n in zip(rows, first_connected(linked), n_links, strict=True) if n]

    def batch_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["a", "b", "n_links"])

    block, rows, found = None, [], []
    for batch in batches:
        grams = batch.column(4)
        values, offsets = np.asarray(grams.values).view(np.uint64), np.asarray(grams.offsets)
        for i, (at, *row) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)):
            if at != block:
                found += links(rows)
                block, rows = at, []
            rows.append((*row, values[offsets[i] : offsets[i + 1]].copy()))
        if len(found) > 10_000:
            yield batch_of(found)
            found = []
    yield batch_of(found + links(rows))


def chained_sets(keys: DataFrame) -> DataFrame:
    """Links a and b of every set with the smallest one that shares a key; the many keys are shuffled only once."""
    low = F.min("set_id").over(Window.partitionBy("key"))
    return keys.select(F.col("set_id").alias("a"), low.alias("b")).where("a > b")


def similar_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every row of ``docs`` (doc_id and text).

    Documents are linked when 100 * shared n-grams >= percent * all n-grams of
    the two. component_id is the smallest doc_id that links reach, n_links the
    number of documents directly linked. Texts without words have no links.
    doc_id identifies a document and isn't null; rows that repeat one are
    copies of each other.
    """
    rows = stored(rows_and_keys(docs, n, percent))
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))

    chains = chained_sets(rows.select("set_id", F.explode("keys").alias("key")))
    chained = stored(components(chains).select(F.col("node").alias("set_id"), F.col("component").alias("block")).join(sets, "set_id"))

    # A large chain is cut into parts; each pair of parts is a block, and so is each part by itself.
    parts = chained.groupBy("block").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_ENTRIES)).cast("int").alias("parts"))
    placed = chained.join(parts, "block").withColumn("part", F.pmod(F.hash("set_id"), "parts"))
    texts = with_ids(docs.select(F.col("doc_id").cast("long").alias("first_id"), "text"), placed.select("first_id", "set_id", "copies", "block", "part", "parts"), "first_id")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(gram_sets(batch.column(5), n))
            offsets = np.r_[0, np.cumsum([len(x) for x in sets])].astype(np.int32)
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.ListArray.from_arrays(offsets, flat)], ["set_id", "copies", "block", "part", "parts", "grams"])

    filled = texts.select("set_id", "copies", "block", "part", "parts", "text").mapInArrow(
        grams, "set_id long, copies long, block long, part int, parts int, grams array<long>").dropDuplicates(["set_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    blocks = filled.select("*", other).select(
        F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        F.signum(F.col("part") - F.col("other")).cast("int").alias("side"), "set_id", "copies", "grams")
    links = stored(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(lambda x: multiply(x, Bounds(percent)), "a long, b long, n_links long"))

    joined = components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("others"))
    classes = sets.join(joined, "set_id", "left").join(counts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(first, "component").select("set_id", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return rows.drop("keys").join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near copies: four-word shingles, similarity of at least 0.85."""
    return similar_documents(documents(spark, base_dir).select("doc_id", "text"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies of an earlier one: of each class, the smallest doc_id stays.

    Where ids repeat or are null, rows are told apart by a number of their own, and one row of each class stays.
    """
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows != n_ids:
        numbered = stored(docs.select(F.struct("*").alias("doc"), "text", F.monotonically_increasing_id().alias("doc_id")))
        return keep_one_of_each(numbered, n, percent).select("doc.*")
    classes = similar_documents(docs.select("doc_id", "text"), n, percent)
    extra = classes.where("component_id < doc_id").select("doc_id").distinct()
    return with_ids(docs, extra, "doc_id", "left_anti")
