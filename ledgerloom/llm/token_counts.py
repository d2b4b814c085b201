"""Token counts of whole texts under a sentencepiece vocabulary.

A text splits into pre-tokens (a word with the blanks before it) that no
vocabulary entry spans, so its count is the sum of theirs. The counts of
frequent words are broadcast as one hash table; a vocabulary has entries for
them, so it names them without a look at the corpus. Each worker encodes other
pre-tokens as it meets them and remembers them from task to task. The texts are
read once, nothing is shuffled, and counts don't depend on what the tables hold.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import documents

SPACE = "▁"  # how the vocabulary writes a space
REMEMBERED = 400_000  # further pre-tokens that a worker remembers: about 50 MB


def pretokens(text: str) -> list[str]:
    """Cut a text where no vocabulary entry can span: before spaces and before line feeds.

    A piece reads as follows: a word alone had one space before it (or began
    the text), one that starts with a line feed had none, and one that starts
    with a space has all its spaces.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or " \n" in text or text[:1] == " " or text[-1:] == " ":
        return re.findall(" +[^ ]*", " " + text)
    return text.replace("\n", " \n").split(" ") if text else []


class Lengths(dict):
    """Tokens by pre-token; encodes the missing ones."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, piece: str) -> int:
        # The encoder puts a space first by itself.
        if piece[:1] == "\n":
            n = len(self.encoder.encode(piece)) - 1
        else:
            n = len(self.encoder.encode(piece.removeprefix(" "))) or 1
        if len(self) >= len(self.frequent) + REMEMBERED:
            self.clear()
            self.update(self.frequent)
        self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pretokens(text))) if text else 0


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's content; ValueError if pre-tokens can't be counted alone under it."""
    with open(path, "rb") as file:
        model = file.read()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    spanning = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.S)
    if any(spanning.search(encoder.id_to_piece(i)) for i in range(encoder.get_piece_size())):
        raise ValueError(f"{path} has entries that span words")
    if encoder.decode(encoder.encode("\ufb01  x")) != "\ufb01  x":
        raise ValueError(f"{path} rewrites texts before it encodes them")
    return model


def frequent_words(model: bytes) -> dict[str, int]:
    """Tokens of the words that the vocabulary has an entry for, as it has one for each frequent word."""
    lengths = Lengths(model, {})
    entries = map(lengths.encoder.id_to_piece, range(lengths.encoder.get_piece_size()))
    return {word: lengths[word] for word in (x[1:] for x in entries if x[:1] == SPACE) if word and SPACE not in word}


_kept: dict[bytes, Lengths] = {}


def worker_lengths(model: bytes, frequent: dict[str, int]) -> Lengths:
    """This worker's table for a vocabulary, which it keeps from task to task; a new vocabulary replaces it."""
    if model not in _kept:
        _kept.clear()
        _kept[model] = Lengths(model, frequent)
    return _kept[model]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text, without begin, end or special tokens; 0 for null.

    ``vocabulary`` is the path of a sentencepiece model on the machine that
    starts the job.
    """
    spark = docs.sparkSession
    model = read_vocabulary(vocabulary)
    shared = spark.sparkContext.broadcast((model, frequent_words(model)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = worker_lengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.count(x) for x in texts], dtype="int64")

    return docs.withColumn("n_tokens", tokens(F.col(text)))


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit.

    ``vocabulary`` defaults to piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, base_dir).select("doc_id", "text"), path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
