"""Month-end panel operators: streaks, look-back counts, month offsets,
population entries and exclusions.

Every operator works on a panel with one row per (key, month end).  The
history walks that a row-by-row loop would do are expressed as window
functions over the key, ordered by the integer month index, so a whole
panel is processed with a single shuffle by key and no self-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import lit_date, month_index


TASK_ROWS = 250_000  # panel rows that one task sorts


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def deal_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, so that ``rows`` rows make tasks of about ``TASK_ROWS``.

    Tables dealt by the same key and ``rows`` lie alike: stacked and grouped by
    that key, or by it and more columns, they aren't shuffled again.
    """
    parts = -(-rows // TASK_ROWS)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts), *keys) if parts > 1 else df.repartition(*keys)


def distinct_panel(df: DataFrame, key: str = "account", month: str = "run_date", rows: int | None = None) -> DataFrame:
    """Collapse exact repeated panel rows to one per (key, month).

    The panel is hash-partitioned by ``key`` first, so the de-duplication and
    every later window over ``key`` share one shuffle.  Rows equal in
    (key, month) are copies in these tables, so keeping any one is exact.

    The rows are counted to set the number of partitions.  Panels compress so
    well that partitions chosen by their shuffled size need many times that
    size in memory once several windows sort them.  Where other tables share
    the panel's tasks, ``rows`` is the count of all (see ``deal_by``).
    """
    return deal_by(df, [key], df.count() if rows is None else rows).dropDuplicates([key, month])


def with_month_index(df: DataFrame, month: str = "run_date", name: str = "_mi") -> DataFrame:
    return df.withColumn(name, month_index(month))


def month_streak(df: DataFrame, key: str, month: str, flag: Column, cap: int | None,
                 name: str = "streak") -> DataFrame:
    """Consecutive month ends up to each row in which ``flag`` holds.

    0 when the row itself does not qualify; a month end with no row breaks
    the run (gaps-and-islands: among qualifying rows, month index minus the
    running count of qualifying rows is constant inside a run).  Capped at
    ``cap``.  ``df`` must have one row per (key, month).
    """
    mi = month_index(month)
    q = F.coalesce(flag, F.lit(False))
    w = Window.partitionBy(key).orderBy(mi).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_q", q).withColumn("_mi", mi)
    out = out.withColumn("_island", F.when(F.col("_q"), F.col("_mi") - F.sum(F.col("_q").cast("int")).over(w)))
    w_run = Window.partitionBy(key, "_island")
    run_start = F.min("_mi").over(w_run)
    streak = F.when(F.col("_q"), F.col("_mi") - run_start + 1).otherwise(F.lit(0))
    if cap is not None:
        streak = F.least(streak, F.lit(cap))
    return out.withColumn(name, streak.cast("int")).drop("_q", "_island", "_mi")


def lookback_count(df: DataFrame, key: str, month: str, flag: Column, n: int,
                   name: str = "months_flagged", present_name: str | None = None) -> DataFrame:
    """Month ends among the ``n`` ending at each row (inclusive) where the key
    has a row with ``flag`` true; missing months and null flags count 0."""
    w = Window.partitionBy(key).orderBy(month_index(month)).rangeBetween(-(n - 1), 0)
    out = df.withColumn(name, F.sum(F.coalesce(flag, F.lit(False)).cast("int")).over(w).cast("int"))
    if present_name:
        out = out.withColumn(present_name, F.count(F.lit(1)).over(w).cast("int"))
    return out


def nonincreasing_streak(df: DataFrame, key: str, month: str, amount: str, cap: int,
                         name: str = "streak") -> DataFrame:
    """Months in a row in which ``amount`` did not rise from the month before.

    A step at month m holds when m-1 is present and amount(m-1) >= amount(m)
    (null fails).  Result = consecutive holding steps ending at the row, plus
    one for the base month, capped at ``cap``.
    """
    mi = month_index(month)
    w = Window.partitionBy(key).orderBy(mi)
    prev_mi = F.lag(mi).over(w)
    prev_amt = F.lag(_c(amount)).over(w)
    holds = (prev_mi == mi - 1) & (prev_amt >= _c(amount))
    out = df.withColumn("_holds", F.coalesce(holds, F.lit(False)))
    out = month_streak(out, key, month, F.col("_holds"), None, "_steps")
    return out.withColumn(name, F.least(F.col("_steps") + 1, F.lit(cap)).cast("int")).drop("_holds", "_steps")


def month_offset_value(df: DataFrame, key: str, month: str, value: Column | str, k: int, name: str) -> DataFrame:
    """Value of ``value`` at the key's row exactly ``k`` calendar months
    earlier (k > 0) or later (k < 0); null when that month has no row."""
    mi = month_index(month)
    w = Window.partitionBy(key).orderBy(mi).rangeBetween(-k, -k)
    return df.withColumn(name, F.first(_c(value)).over(w))


def next_month_row(df: DataFrame, key: str, month: str, cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach the key's row one calendar month later (``next_present`` plus
    ``prefix + col`` for each col).  ``lead`` plus a contiguity test replaces
    a self-join, so no extra shuffle is needed."""
    mi = month_index(month)
    w = Window.partitionBy(key).orderBy(mi)
    present = F.coalesce(F.lead(mi).over(w) == mi + 1, F.lit(False))
    out = df.withColumn(prefix + "present", present)
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col(prefix + "present"), F.lead(F.col(c)).over(w)))
    return out


def month_offset_join(left: DataFrame, right: DataFrame, key: str, left_month: str, right_month: str,
                      k: int, how: str = "inner") -> DataFrame:
    """Join ``right`` rows dated ``k`` calendar months after the left row.

    Both sides get their own month-index key, so the join is a hash equi-join
    on (key, month index) rather than a theta join.
    """
    l = left.withColumn("_jmi", month_index(left_month) + k)
    r = right.withColumn("_jmi", month_index(right_month))
    return l.join(r, on=[key, "_jmi"], how=how).drop("_jmi")


def snapshot_at(df: DataFrame, date_col: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows of the latest snapshot of ``df`` (optionally the latest on or
    before ``as_of``).  The date is a scalar subquery, so the filter reaches the
    Parquet scan and only that snapshot's row groups are read."""
    if as_of is not None:
        df = df.where(F.col(date_col) <= lit_date(as_of))
    return df.where(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def population_entry(panel: DataFrame, key: str, month: str, in_population: Column) -> DataFrame:
    """Rows in the population whose key had no in-population row at the
    previous calendar month end (a missing row counts as outside)."""
    mi = month_index(month)
    w = Window.partitionBy(key).orderBy(mi)
    # Only rows of the population decide, so the others never reach the window.
    out = panel.where(in_population).withColumn("_prev_in", F.coalesce(F.lag(mi).over(w) == mi - 1, F.lit(False)))
    return out.where(~F.col("_prev_in")).drop("_prev_in")


def ever_coded_keys(df: DataFrame, key: str, code_col: str, codes: Sequence[int],
                    month: str, since: dt.date | str) -> DataFrame:
    """Distinct keys that carried any of ``codes`` on or after ``since``."""
    return (df.where(F.col(code_col).isin(list(codes)) & (F.col(month) >= lit_date(since)))
            .select(key).distinct())


def exclude_ever_coded(df: DataFrame, panel: DataFrame, key: str, code_col: str, codes: Sequence[int],
                       month: str, since: dt.date | str) -> DataFrame:
    """Drop from ``df`` every key that ever had one of ``codes`` since ``since``
    in ``panel`` (anti join; a left join plus ``IS NULL`` is not rewritten
    into an anti join by the optimizer)."""
    bad = ever_coded_keys(panel, key, code_col, codes, month, since)
    return df.join(bad, on=key, how="left_anti")
