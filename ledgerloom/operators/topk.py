"""Top-k per group that stays balanced when a group is huge.

A plain ``row_number()`` over ``partitionBy(group)`` sorts each whole group in
one task.  Here the group is first split into ``buckets`` hash sub-groups;
each keeps only its own top k, and the final ranking runs over at most
``buckets * k`` rows per group.  The result is exact: every row of the true
top k is in the top k of its own sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", split_by: str | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken
    by ``order`` itself for the ranks to be unique)."""
    g = list(group_cols)
    if split_by is not None and buckets > 1:
        df = df.withColumn("_tk_bucket", F.pmod(F.xxhash64(F.col(split_by)), F.lit(buckets)))
        w1 = Window.partitionBy(*g, "_tk_bucket").orderBy(*order)
        df = df.withColumn("_tk_rn", F.row_number().over(w1)).where(F.col("_tk_rn") <= k)
        df = df.drop("_tk_bucket", "_tk_rn")
    w = Window.partitionBy(*g).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
