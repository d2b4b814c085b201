"""Write a table as arrival files ordered by a column, oldest first."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table


def write_arrivals(spark, base_dir: str, table: str, order_col: str, out_dir: str, files: int = 6,
                   fallback_col: str | None = None) -> str:
    """Rows with no arrival time are taken to arrive on time (at ``fallback_col``)."""
    df = read_table(spark, base_dir, table)
    order = F.coalesce(F.col(order_col), F.col(fallback_col).cast("timestamp_ntz")) if fallback_col else F.col(order_col)
    df = df.withColumn("_arrival", order)
    df = df.repartitionByRange(files, "_arrival").sortWithinPartitions("_arrival").drop("_arrival")
    df.write.mode("overwrite").parquet(out_dir)
    parts = sorted(f for f in os.listdir(out_dir) if f.startswith("part-"))
    t0 = time.time() - 10 * len(parts)
    for i, f in enumerate(parts):
        os.utime(os.path.join(out_dir, f), (t0 + 10 * i, t0 + 10 * i))
    return out_dir
