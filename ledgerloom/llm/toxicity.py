"""Toxic texts by compression distance.

Two zstandard dictionaries are built from labelled documents: one of windows
that toxic documents share, one of windows that ordinary documents share. A
window (a word between blanks) is compressed with both; the two lengths tell
which kind of text it resembles, also where only its stem is known. Further
labelled documents calibrate what a pair of lengths says, and the most telling
window gives a document its probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import fold
from ledgerloom.llm.words import documents, with_ids

LABELLED = 40_000  # labelled documents that a model is fitted on, at most about so many
REMEMBERED = 400_000  # windows whose lengths a worker remembers


def windows(text: str | None) -> set[bytes]:
    return {b" " + word + b" " for word in fold(text)} if text else set()


class Distance(dict[bytes, int]):
    """Compressed lengths of windows under the two dictionaries.

    By window, a number for the pair of lengths: that with the toxic
    dictionary, and how much longer the other is, within limits. To be
    broadcast: indexing the dictionaries takes seconds, so a worker does it
    once and keeps them, with the lengths it knows, from task to task.
    """

    def __init__(self, ordinary: list[bytes], toxic: list[bytes]):
        super().__init__()
        self.content = ordinary, toxic

    @cached_property
    def by(self) -> list[zstandard.ZstdCompressor]:
        return [self.compressor(x) for x in self.content]

    @staticmethod
    def compressor(content: list[bytes]) -> zstandard.ZstdCompressor:
        # A window is short: search for the longest match in the whole dictionary, and write no header.
        log = max(17, sum(map(len, content)).bit_length())
        how = zstandard.ZstdCompressionParameters.from_level(
            1, window_log=log, min_match=4, search_log=10, hash_log=log, chain_log=log, target_length=999, strategy=zstandard.STRATEGY_BTLAZY2,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, write_checksum=False)
        made = zstandard.ZstdCompressionDict(b"".join(content) or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=made, compression_params=how)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        ordinary, toxic = (len(x.compress(window * 4)) for x in self.by)  # once alone would be stored as it is
        self[window] = pair = 16 * min(toxic, 30) + max(-6, min(6, ordinary - toxic))
        return pair

    def pairs(self, text: str | None) -> set[int]:
        return set(map(self.__getitem__, windows(text)))


def labelled_windows(rows: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Of labelled rows (text, toxic), all windows for the ordinary and the toxic dictionary, the most frequent last."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update(windows(text))
            yield pd.DataFrame([(x, seen[0][x], seen[1][x]) for x in seen[0].keys() | seen[1].keys()], columns=["window", "ordinary", "toxic"])

    totals = rows.groupBy("toxic").count().collect()
    n = {row["toxic"]: row["count"] for row in totals}
    counts = rows.mapInPandas(each, "window binary, ordinary long, toxic long").groupBy("window").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    # Well above what chance would give, and at least five times as frequent as in ordinary documents.
    sure = (F.col("toxic") - 2 * F.sqrt("toxic")) / n.get(1, 1) > 5 * (F.col("ordinary") + 0.5) / n.get(0, 1)
    # Both lists in one result, so that the texts are read once.
    entry = lambda toxic, n: F.struct(F.lit(toxic).alias("toxic"), F.col(n).alias("n"), "window")
    chosen = counts.select(F.inline(F.array_compact(F.array(F.when(F.col("ordinary") > 1, entry(False, "ordinary")), F.when(sure, entry(True, "toxic"))))))
    found = ([], [])
    for toxic, window in chosen.orderBy("n", F.desc("window")).select("toxic", "window").collect():
        found[toxic].append(bytes(window))
    return found


def calibrate(toxic: list[int], pairs: list[list[int]]) -> tuple[dict[int, tuple[float, float]], float]:
    """What each pair of lengths says, from documents with their labels and pairs: its rank, and the share of toxic
    documents among those whose highest-ranked pair it is. Also the share among all, 0 without documents. Rare pairs stay near that share."""
    prior = (sum(toxic) + 0.5) / (len(toxic) + 1) if toxic else 0.0
    share = lambda seen, weight: {x: (seen[x, 1] + weight * prior) / (seen[x, 0] + seen[x, 1] + weight) for x, _ in seen}
    rank = share(Counter((x, y) for y, own in zip(toxic, pairs, strict=True) for x in own), 10)
    top = share(Counter((max(own, key=rank.get), y) for y, own in zip(toxic, pairs, strict=True) if own), 2)
    return {x: (rank[x], top.get(x, prior)) for x in rank}, prior


def fit(labelled: DataFrame) -> tuple[Broadcast[Distance], dict[int, tuple[float, float]], float]:
    """The two dictionaries, broadcast, and their calibration.

    ``labelled`` has doc_id, text and toxic (0 or 1), at most some ten
    thousand rows. Two thirds of them make the dictionaries, the others
    calibrate them.
    """
    fitting = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)) > 0
    distance = labelled.sparkSession.sparkContext.broadcast(Distance(*labelled_windows(labelled.where(fitting).select("text", "toxic"))))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "pairs": [sorted(distance.value.pairs(text)) for text in batch["text"]]})

    seen = labelled.where(~fitting).select("text", "toxic").mapInPandas(measure, "toxic int, pairs array<int>").collect()
    return distance, *calibrate([x.toxic for x in seen], [x.pairs for x in seen])


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic, learned from ``labelled`` (see ``fit``).

    A text without words gets the share of toxic documents.
    """
    distance, says, prior = fit(labelled)
    nothing = (0.0, prior)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([max((says.get(x, nothing) for x in distance.value.pairs(text)), default=nothing)[1] for text in texts], dtype=float)

    return docs.withColumn("score", score(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """Rows that no model learns from: one in four by the checksum of the id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, learned from the labels that aren't held out."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, LABELLED / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return score_toxicity(docs, with_ids(docs, sample, "doc_id")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
