"""Benchmark passages in documents.

Texts are compared by words: A-Z in lower case, with digits and all characters
beyond ASCII; everything else separates words. Every run of ten words of a
benchmark item is a pattern (a shorter item is one pattern). An Aho-Corasick
automaton holds all patterns and reads each document once; what it finds is
mapped back to places in the original text. A large benchmark takes several
automata, one after another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # of texts whose A-Z are in lower case
#: By byte: what it reads as. The bytes of characters beyond ASCII stay.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LOWER = str.maketrans({chr(b): chr(b | 32) for b in range(65, 91)})

#: Bytes of benchmark texts that one automaton takes; in a worker it needs about 100 times as much.
BENCHMARK_BYTES = 5_000_000
#: Characters of documents that a task holds while it searches for one part of a large benchmark after another.
TEXTS_AT_A_TIME = 1 << 26


def fold(text: str) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


def joined(words: list[bytes]) -> str:
    """Words between single spaces, one character for each byte."""
    return f" {b' '.join(words).decode('latin-1')} "


class Patterns:
    """The word runs of benchmark items. Workers get the texts and build the automaton themselves."""

    def __init__(self, items: list[tuple[str | None, str]], run: int):
        self.items, self.run = items, run

    def __getstate__(self) -> dict:
        return {"items": self.items, "run": self.run}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in self.items:
            words = fold(text)
            for i in range(max(1, len(words) - self.run + 1) if words else 0):
                owners[tuple(words[i : i + self.run])] |= {item} - {None}
        automaton = ahocorasick.Automaton()
        for words, names in owners.items():
            automaton.add_word(joined(list(words)), (len(words), names))
        automaton.make_automaton()
        return automaton if owners else None

    def release(self) -> None:
        """Free the automaton; it is built again when needed."""
        vars(self).pop("automaton", None)

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int, set[str]]]]:
        """The number of words, and for each match its first word, the word after it and the items it is from."""
        words = fold(text) if text else []
        found = list(self.automaton.iter(joined(words))) if words and self.automaton else []
        if not found:
            return len(words), []
        # Each match ends at the space after its last word.
        after = np.cumsum([len(word) + 1 for word in words])
        last = np.searchsorted(after, [end for end, _ in found]).tolist()
        return len(words), [(at - n + 1, at + 1, names) for at, (_, (n, names)) in zip(last, found, strict=True)]


def passages(text: str | None, n_words: int, matches: list[tuple[int, int, set[str]]]) -> tuple[int, int, list[str], list[int], list[int]]:
    """Words, words hit, items found, and the starts and ends of the passages in the text."""
    if not matches:
        return n_words, 0, [], [], []
    hit = np.zeros(n_words + 2, bool)
    for first, end, _ in matches:
        hit[first + 1 : end + 1] = True  # word i is at i + 1
    places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    starts, ends = edges[::2], edges[1::2]
    return (n_words, int(hit.sum()), sorted(set().union(*(names for *_, names in matches))),
            [places[i][0] for i in starts], [places[i - 1][1] for i in ends])


def pieces(text: str, run: int, size: int) -> Iterator[str]:
    """A text of up to ``size`` bytes as it is; a longer one in pieces that together have the same word runs."""
    words = fold(text) if len(text) * 4 > size else []
    length = sum(map(len, words)) + len(words)
    if length <= size:
        yield text
        return
    step = max(1, len(words) * size // length)
    for i in range(0, max(1, len(words) - run + 1), step):
        yield b" ".join(words[i : i + step + run - 1]).decode("utf-8", "surrogatepass")


def in_parts(items: list[tuple[str | None, str]], run: int) -> list[Patterns]:
    """The items, with as many automata as their size needs."""
    parts, size = [[]], 0
    for item, text in items:
        for piece in pieces(text, run, max(1, BENCHMARK_BYTES // 4)):
            n = len(piece.encode("utf-8", "surrogatepass"))
            if parts[-1] and size + n > BENCHMARK_BYTES:
                parts.append([])
                size = 0
            parts[-1].append((item, piece))
            size += n
    return [Patterns(part, run) for part in parts]


def gathered(batches: Iterator[pd.Series], size: int) -> Iterator[list[pd.Series]]:
    """Batches of texts, together until they have ``size`` characters."""
    some, n = [], 0
    for texts in batches:
        some.append(texts)
        n += int(texts.str.len().sum()) if size else 0
        if n >= size:
            yield some
            some, n = [], 0
    if some:
        yield some


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", run: int = 10) -> DataFrame:
    """Add ``found``: n_words, n_hit (words inside benchmark passages), items (their ids, as sorted strings),
    and the starts and ends of the passages as character offsets.

    ``benchmark`` has item_id and text. Null texts have no words. An item
    without an id still marks words but isn't listed. A large benchmark is
    searched in parts, one automaton at a time, and a document's matches of all
    parts count together.
    """
    items = [(row[0], row[1]) for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(in_parts(items, run))

    @F.pandas_udf("n_words long, n_hit long, items array<string>, starts array<int>, ends array<int>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts = shared.value
        for some in gathered(batches, TEXTS_AT_A_TIME if len(parts) > 1 else 0):
            found = [[(0, [])] * len(texts) for texts in some]
            for patterns in parts:
                for texts, own in zip(some, found, strict=True):
                    for i, x in enumerate(texts):
                        n_words, matches = patterns.find(x)
                        own[i] = n_words, own[i][1] + matches
                if len(parts) > 1:
                    patterns.release()
            for texts, own in zip(some, found, strict=True):
                yield pd.DataFrame([passages(x, *y) for x, y in zip(texts, own, strict=True)], columns=["n_words", "n_hit", "items", "starts", "ends"])

    return docs.withColumn("found", search(F.col(text)))


def benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the words and the benchmark items that passages of ten words give away."""
    found = find_passages(documents(spark, base_dir).select("doc_id", "text"), benchmark_items(spark, base_dir)).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "starts", "ends")


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    rows = find_passages(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")), benchmark)
    return rows.where("found.n_hit = 0").select("doc.*")
