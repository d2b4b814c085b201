"""Phrase collocations: runs of words that stand together far more often than chance would have it.

A phrase is scored by its weakest cut: how often both sides meet against how
often each occurs alone. No side is rarer than the whole, so a phrase can't
score above n / f, where n counts the language's words and f the occurrences of
its first or of its last word. These bounds order the search: phrases grow first
from the words with the highest bounds. Once a language's last wanted score lies
above the bound of every word left, no phrase with one of those words can enter
or tie, and the language is settled. If not, the next wave takes in more words,
at last all. Every count is exact and covers all texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bytewords import Words, byte_table, column_slices, split_words
from ledgerloom.llm.components import stored
from ledgerloom.llm.hashes import PLACE, mixed
from ledgerloom.llm.words import documents

LONGEST = 5  # words in a phrase
WAVES = (1 / 8, 1)  # shares of a language's words that its frontier may cover
SLICE_BYTES = 1 << 22  # of text counted at a time; needs about 50 times as much memory
BITS = 1 << 26  # of a filter: 8 MB. More phrases than that make it let more through, which costs time but no exactness
PIECES = byte_table(" \t", ".,;:!?\n\x0b\x0c\r")


def code_filter(codes: DataFrame) -> np.ndarray:
    """A bit for each code in column ``code``; other codes may share it."""
    bits = codes.select((F.col("code").bitwiseAND(BITS - 1) + 1).alias("bit")).select("bit", F.bitmap_bucket_number("bit").alias("bucket"))
    rows = bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = np.zeros(BITS // 8, np.uint8)
    for row in rows:  # 2,048 at most
        out[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def passes(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = codes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


@dataclass
class Links:
    """The words of some texts of one language, which neighbours a phrase may hold, and which words it may grow from."""

    words: Words
    codes: np.ndarray  # of the different words, as xxhash64(lang, word) has them
    joined: np.ndarray
    known: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of pairs that touch a word to grow from, and their codes."""
        at = np.flatnonzero(self.joined & (self.known[1:] | self.known[:-1]))
        one, two = self.codes[self.words.ids[at]], self.codes[self.words.ids[at + 1]]
        return at, mixed(one * PLACE[0] + two * PLACE[1])


def linked(texts: pa.LargeStringArray, lang: str, common: np.ndarray | None = None, ends: np.ndarray | None = None) -> Links:
    """``common`` lets the words through that phrases may hold, ``ends`` those that they grow from; without them all do."""
    words = split_words(texts, PIECES)
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    codes = np.array([xxhash.xxh64_intdigest(x, seed) for x in words.names.cast(pa.large_binary()).to_pylist()], np.uint64)
    held, known = (np.ones(len(words.ids), bool) if x is None else passes(codes, x)[words.ids] for x in (common, ends))
    return Links(words, codes, (words.pieces[1:] == words.pieces[:-1]) & held[1:] & held[:-1], known)


def tally(links: Links, at: np.ndarray, length: int) -> pa.RecordBatch:
    """The different phrases of ``length`` words that begin at ``at``, how often each does, and the lowest and highest codes of the words before and after it, 0 for none."""
    ids, names, pieces = links.words.ids, links.words.names, links.words.pieces
    keys = ids[at]
    for i in range(1, length):
        if int(keys.max()) >= (1 << 62) // len(names):
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(names) + ids[at + i]
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    found = {"phrase": pc.binary_join_element_wise(*(names.take(pa.array(ids[at[order[first]] + i])) for i in range(length)), pa.scalar(" ", names.type)).cast(pa.string()),
             "n": np.diff(first, append=len(at))}
    codes, same = links.codes.view(np.int64), pieces[1:] == pieces[:-1]
    for name, around, places in (("before", np.r_[0, np.where(same, codes[ids[:-1]], 0)], at), ("after", np.r_[np.where(same, codes[ids[1:]], 0), 0], at + length - 1)):
        near = around[places][order] if length < LONGEST else np.zeros(len(at), np.int64)  # no longer phrase counts
        found |= {f"{name}_low": np.minimum.reduceat(near, first), f"{name}_high": np.maximum.reduceat(near, first)}
    return pa.RecordBatch.from_pydict(found)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.LargeStringArray]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for _, texts in column_slices(batch["text"].filter(pc.equal(batch["lang"], lang)), SLICE_BYTES):
                yield lang, texts


def frequent_pairs(docs: DataFrame, common: np.ndarray, ends: np.ndarray, least: int) -> DataFrame:
    """The codes of the pairs found ``least`` times that touch a word to grow from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in by_language(batches):
            codes, n = np.unique(linked(texts, lang, common, ends).pairs()[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": codes.view(np.int64), "n": n})
    return docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def count_phrases(docs: DataFrame, lengths: Sequence[int], least: int, common: np.ndarray | None = None, ends: np.ndarray | None = None,
                  pairs: np.ndarray | None = None) -> DataFrame:
    """lang, phrase, n, and whether the same word always stands before or after it, of the phrases found ``least`` times.

    They hold no pair that ``pairs`` stops, and one of their ends passes ``ends``; both of the longest.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in by_language(batches):
            links = linked(texts, lang, common, ends)
            if pairs is not None:
                at, codes = links.pairs()
                links.joined[at] = passes(codes, pairs)
            known, sums = links.known, np.r_[0, np.cumsum(links.joined)]
            for length in lengths:
                if len(known) < length:
                    break
                first, last = known[: len(known) - length + 1], known[length - 1 :]
                inside = sums[length - 1 :] - sums[: len(first)] == length - 1
                at = np.flatnonzero(inside & (first & last if length == LONGEST else first | last))
                if len(at):
                    found = tally(links, at, length)
                    yield found.append_column("lang", pa.repeat(lang, len(found)))

    near = [f"{x}_{y}" for x in ("before", "after") for y in ("low", "high")]
    sums = docs.mapInArrow(count, ", ".join(["phrase string", "n long", *(f"{x} long" for x in near), "lang string"])).groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"), *((F.min if x.endswith("low") else F.max)(x).alias(x) for x in near)).where(F.col("n") >= least)
    always = F.expr("(before_low = before_high and before_low != 0) or (after_low = after_high and after_low != 0)")
    return sums.select("lang", "phrase", "n", always.alias("absorbed"))


def frontiers(words: DataFrame, share: float) -> DataFrame:
    """Per language the highest count ``reach`` of the words that the search grows from, and ``next``, the lowest above it, null after the last."""
    by_count = words.groupBy("lang", "total", "n").agg(F.sum("n").alias("mass"))
    ordered = Window.partitionBy("lang").orderBy("n")
    steps = by_count.select("lang", "total", "n", F.lead("n").over(ordered).alias("next"), F.sum("mass").over(ordered).alias("mass"))
    step = F.struct("n", "next")
    best = F.coalesce(F.max(F.when(F.col("mass") <= share * F.col("total"), step)) if share < 1 else F.max(step), F.min(step))
    return steps.groupBy("lang").agg(best.alias("at")).select("lang", F.col("at.n").alias("reach"), F.col("at.next").alias("next"))


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases that begin and end with one of ``words``, each with its lowest-scoring cut."""
    ends = words.select("lang", "phrase")
    inner = phrases.where("not absorbed").withColumn("cuts", F.regexp_count("phrase", F.lit(" ")))
    for i in (1, -1):
        inner = inner.withColumn("_end", F.substring_index("phrase", " ", i)).join(ends.withColumnRenamed("phrase", "_end"), ["lang", "_end"], "left_semi").drop("_end")
    cuts = inner.select("lang", "phrase", F.col("n").alias("a"), "cuts", F.explode(F.sequence(F.lit(1), "cuts")).alias("k"))
    cuts = cuts.withColumns({"_left": F.expr("substring_index(phrase, ' ', k)"), "_right": F.expr("substring_index(phrase, ' ', k - cuts - 1)")})
    sides = phrases.select("lang", "phrase", "n").union(words.select("lang", "phrase", "n"))
    cuts = cuts.join(sides.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l")), ["lang", "_left"])
    cuts = cuts.join(sides.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r")), ["lang", "_right"])
    cuts = cuts.join(words.groupBy("lang").agg(F.first("total").alias("total")), "lang")
    wide = "cast({} as decimal(19, 0))"
    score = F.expr(f"({wide.format('1000 * a')} * {wide.format('total')}) div ({wide.format('l')} * {wide.format('r')})")
    worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    return worst.select("lang", "phrase", "cut.*")


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 100) -> DataFrame:
    """Per language the ``top`` phrases of 2 to 5 words found at least ``least`` times: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang (null: ``und``) and text (null: empty). A-Z count as
    lower case; ``.,;:!?`` and line ends separate phrases. ``a``, ``l`` and
    ``r`` count the phrase and both sides of its lowest-scoring cut. A phrase
    that a longer one always surrounds is left out. Ties: higher ``a``, then
    the phrase in byte order. A language without such phrases has no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_phrases(docs, (1,), 1).drop("absorbed"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least).join(totals, "lang").withColumn("code", F.xxhash64("lang", "phrase"))
    common = code_filter(words)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    out = None
    for share in WAVES:
        limits = stored(frontiers(words, share))
        frontier = words.join(limits, "lang").where("n <= reach")
        ends = code_filter(frontier)
        pairs = code_filter(frequent_pairs(docs, common, ends, least))
        phrases = stored(count_phrases(docs, range(2, LONGEST + 1), least, common, ends, pairs))
        found = scored(phrases, frontier).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        found = stored(found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
        last = found.where(F.col("rank") == top).select("lang", "score")
        bound = F.expr("1000 * total div next")
        left = limits.where("next is not null").join(totals, "lang").join(last, "lang", "left").where(F.col("score").isNull() | (F.col("score") <= bound)).select("lang")
        left = stored(left)
        settled = found.join(left, "lang", "left_anti")
        out = settled if out is None else out.union(settled)
        if left.isEmpty():
            break
        words, docs = words.join(left, "lang", "left_semi"), docs.join(left, "lang", "left_semi")
    return out


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the corpus."""
    return mine_phrases(documents(spark, base_dir))
