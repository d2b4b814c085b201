"""What the operators share: the corpus table and its words.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Other Unicode blanks belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = r"[ \x09-\x0D]"

#: Ids per broadcast lookup: 8 million longs take about 130 MB on an executor.
BROADCAST_IDS = 8_000_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def word_list(text: Column) -> Column:
    """The words of a text in order; an empty list for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_CLASS + "+"), "")


def word_count(text: Column) -> Column:
    """The number of words, without building them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def with_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "inner", limit: int = BROADCAST_IDS) -> DataFrame:
    """Join ``df``, whose rows are wide, with the narrow table ``ids`` on ``key``.

    ``ids`` is counted first. Up to ``limit`` rows it is broadcast, so that the
    texts stay where they are; a longer one is joined by a shuffle.
    """
    return df.join(F.broadcast(ids) if ids.count() <= limit else ids, key, how)
