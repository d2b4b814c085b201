"""Event operators: latest record per key, as-of lookups, last-touch
attribution, fragment stitching, repeat-event buckets and version chains.

As-of style questions ("the latest call before this payment") are answered
by sorting both event kinds together inside a key and carrying the last
value forward with ``last(..., ignorenulls)``, which costs one shuffle and
never pairs every call with every payment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import month_start


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ties: str = "break") -> DataFrame:
    """Newest row per key by ``order`` (descending columns first).

    ``ties='break'`` keeps exactly one row (``order`` should end with a unique
    column); ``ties='keep'`` keeps every row tied for first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.row_number() if ties == "break" else F.rank()
    return df.withColumn("_lpk", fn.over(w)).where(F.col("_lpk") == 1).drop("_lpk")


def _carry_across_chunks(both: DataFrame, keys: Sequence[str], right_rows: Column, local: str,
                         forward: bool) -> DataFrame:
    """Finish a carry computed inside (keys, ``_chunk``) windows: rows whose
    chunk had nothing to carry take the value at the end of the nearest
    earlier chunk (``forward``) or at the start of the nearest later one.
    The chunk table has one row per key and chunk, so a key with very many
    rows is spread over many tasks by chunk instead of sorting in one."""
    pick = F.max if forward else F.min
    edges = both.groupBy(*keys, "_chunk").agg(
        pick(F.when(right_rows & F.col("_rv").isNotNull(), F.struct("_ts", "_rv")))["_rv"].alias("_edge"))
    frame = (Window.unboundedPreceding, -1) if forward else (1, Window.unboundedFollowing)
    w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*frame)
    agg = F.last("_edge", ignorenulls=True) if forward else F.first("_edge", ignorenulls=True)
    cols = [*keys, "_chunk"]
    carry = edges.select(*[F.col(c).alias(f"_c_{c}") for c in cols], agg.over(w).alias("_carry"))
    cond = None
    for c in cols:
        e = both[c].eqNullSafe(carry[f"_c_{c}"])
        cond = e if cond is None else cond & e
    j = both.join(carry, cond, "left")
    return j.withColumn(local, F.coalesce(F.col(local), F.col("_carry"))) \
        .drop("_carry", *[f"_c_{c}" for c in cols])


def as_of_last(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
               right_value: str, out: str, right_first_on_tie: bool = True, chunk: str | None = None) -> DataFrame:
    """For each ``left`` row, the ``right_value`` of the latest ``right`` row
    of the same keys with ``right_ts`` <= ``left_ts`` (< when
    ``right_first_on_tie`` is False).

    Both inputs are stacked into one stream per key and the last right value
    is carried forward; rows never multiply.  Where one key can have more rows
    than a task sorts, set ``chunk`` (a date_trunc unit): the stream is cut per
    key into time chunks, the carry runs inside each chunk, and values cross
    chunk borders through a one-row-per-chunk table.  ``right``
    should be reduced to one row per (keys, right_ts) beforehand when only
    the latest value matters.
    """
    lcols = left.columns
    tie_r, tie_l = (0, 1) if right_first_on_tie else (1, 0)
    l = left.select(*[F.col(c) for c in lcols], F.col(left_ts).cast("timestamp_ntz").alias("_ts"),
                    F.lit(tie_l).alias("_kind"), F.lit(None).cast(right.schema[right_value].dataType).alias("_rv"))
    r = right.select(*[F.col(k) for k in keys],
                     *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in keys],
                     F.col(right_ts).cast("timestamp_ntz").alias("_ts"), F.lit(tie_r).alias("_kind"),
                     F.col(right_value).alias("_rv"))
    r = r.select(*l.columns)
    both = l.unionByName(r)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
        both = both.withColumn(out, F.last("_rv", ignorenulls=True).over(w))
        return both.where(F.col("_kind") == tie_l).select(*lcols, out)
    both = both.withColumn("_chunk", F.date_trunc(chunk, F.col("_ts")))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_local", F.last("_rv", ignorenulls=True).over(w))
    both = _carry_across_chunks(both, keys, F.col("_kind") == tie_r, "_local", forward=True)
    return both.where(F.col("_kind") == tie_l).select(*lcols, F.col("_local").alias(out))


def rank_within(df: DataFrame, keys: Sequence[str], order: Column | str, name: str) -> DataFrame:
    """SQL ``rank()``: ties share a rank and the next rank skips."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(_c(order))).cast("int"))


def last_touch_credits(touches: DataFrame, payments: DataFrame, key: str, touch_ts: str, period: str,
                       pay_ts: str, pay_id: Sequence[str]) -> DataFrame:
    """Credit each payment to the latest touch of the same key and period
    whose ``touch_ts`` <= ``pay_ts``; all touches tied at that instant are
    credited.  ``payments`` must carry ``period`` (the period the payment is
    matched in) and its own id columns ``pay_id``.

    Returns (key, touch_ts, *pay_id).  A payment with no earlier touch in its
    period gives no row.
    """
    t = touches.select(key, period, touch_ts).distinct()
    p = payments.select(key, period, pay_ts, *pay_id)
    hit = as_of_last(p, t, [key, period], pay_ts, touch_ts, touch_ts, "_credit_ts")
    hit = hit.where(F.col("_credit_ts").isNotNull())
    return hit.select(key, F.col("_credit_ts").alias(touch_ts), *pay_id)


def stitch_fragments(df: DataFrame, keys: Sequence[str], seq: str, text: str, first_seq: int = 1) -> DataFrame:
    """Join text fragments into whole notes per ``keys``.

    Exact repeated fragment rows count once.  The note is the right-trimmed
    fragments in ascending ``seq`` joined with no separator, and only when
    the seq values are exactly first_seq..max with no gap and no seq carries
    two different texts; any null fragment makes the note null.  Adds
    ``fragments`` (distinct seq count) and ``complete``.
    """
    g = df.groupBy(*keys).agg(F.collect_set(F.struct(F.col(seq).alias("s"), F.col(text).alias("t"))).alias("_fr"))
    parts = F.array_sort(F.col("_fr"))
    seqs = F.array_distinct(F.transform(F.col("_fr"), lambda x: x["s"]))
    n_seq = F.size(seqs)
    ok = ((F.array_min(seqs) == first_seq) & (F.array_max(seqs) == n_seq + first_seq - 1)
          & (F.size(F.col("_fr")) == n_seq)
          & ~F.exists(F.col("_fr"), lambda x: x["t"].isNull()))
    note = F.when(ok, F.array_join(F.transform(parts, lambda x: F.rtrim(x["t"])), ""))
    return g.select(*keys, n_seq.cast("int").alias("fragments"), note.isNotNull().alias("complete"),
                    note.alias("note"))


def repeat_event_bucket(events: DataFrame, history: DataFrame, keys: Sequence[str], day: str, event_id: str,
                        edges: Sequence[int] = (30, 60, 90, 180)) -> DataFrame:
    """For each event, the smallest edge containing the day gap to an
    earlier history event (1 or more days before) of the same keys and a
    different id; 0 when none is within the largest edge.

    Only the nearest earlier qualifying day matters.  History is reduced to
    one row per (keys, day) with its smallest and largest id; a day with two
    or more ids qualifies for every event, a single-id day for every event
    but its own.  Each single-id day also carries the latest earlier
    single-id day with another id, so when the nearest single-id day is the
    event's own the one before it is at hand.  Events and history days are
    then stacked into one day-ordered stream per key and each event reads
    the latest earlier values carried forward: linear in the rows, with no
    pairing of events and history.  Returns events with ``repeat_bucket``.
    """
    keys = list(keys)
    max_edge = max(edges)
    known = None
    for k in keys:
        c = F.col(k).isNotNull()
        known = c if known is None else known & c
    h = history.where(known).groupBy(*keys, F.col(day).alias("_d")).agg(
        F.min(event_id).alias("_lo"), F.max(event_id).alias("_hi"))
    single = h.where(F.col("_lo") == F.col("_hi"))
    w = Window.partitionBy(*keys).orderBy("_d")
    run_start = ~F.col("_lo").eqNullSafe(F.lag("_lo").over(w))
    single = single.withColumn("_pd", F.when(run_start, F.lag("_d").over(w)))
    single = single.withColumn("_prev_other", F.last("_pd", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    multi = h.where(F.col("_lo") != F.col("_hi"))
    id_type = events.schema[event_id].dataType
    day_type = h.schema["_d"].dataType
    single_type = "struct<d:{0},id:{1},prev:{0}>".format(day_type.simpleString(), id_type.simpleString())
    hist_rows = (single.select(*keys, "_d", F.lit(1).alias("_kind"), F.lit(None).cast(id_type).alias("_eid"),
                               F.lit(None).cast(day_type).alias("_multi"),
                               F.struct(F.col("_d").alias("d"), F.col("_lo").alias("id"),
                                        F.col("_prev_other").alias("prev")).alias("_single"))
                 .unionByName(multi.select(*keys, "_d", F.lit(1).alias("_kind"),
                                           F.lit(None).cast(id_type).alias("_eid"), F.col("_d").alias("_multi"),
                                           F.lit(None).cast(single_type).alias("_single"))))
    e = events.select(*keys, F.col(day).alias("_d"), F.col(event_id).alias("_eid")).distinct()
    ev_rows = e.select(*keys, "_d", F.lit(0).alias("_kind"), "_eid", F.lit(None).cast(day_type).alias("_multi"),
                       F.lit(None).cast(single_type).alias("_single"))
    # Events sort before history rows of their own day: only earlier days count.
    ws = Window.partitionBy(*keys).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = ev_rows.unionByName(hist_rows)
    both = both.withColumn("_m", F.last("_multi", ignorenulls=True).over(ws)) \
        .withColumn("_s", F.last("_single", ignorenulls=True).over(ws))
    s_day = F.when(F.col("_s.id") != F.col("_eid"), F.col("_s.d")).otherwise(F.col("_s.prev"))
    nearest = both.where(F.col("_kind") == 0).select(
        *keys, F.col("_d").alias(day), F.col("_eid").alias(event_id),
        F.datediff(F.col("_d"), F.greatest(F.col("_m"), s_day)).alias("_gap"))
    bucket = None
    for edge in sorted(edges):
        bucket = F.when(F.col("_gap") <= edge, F.lit(edge)) if bucket is None else bucket.when(
            F.col("_gap") <= edge, F.lit(edge))
    bucket = bucket.otherwise(F.lit(0))
    out = events.join(nearest, on=[*keys, day, event_id], how="left")
    return out.withColumn("repeat_bucket", F.coalesce(bucket, F.lit(0)).cast("int")).drop("_gap")


def last_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, start: str) -> DataFrame:
    """The last row per key by ``order``, with ``start``: the first column of
    ``order`` in the row that began the unbroken run of equal ``value`` ending
    there.  Null equals null.  Rows need no regular distance in time."""
    w = Window.partitionBy(*keys).orderBy(*order)
    begins = F.lag(F.struct(value)).over(w).isNull() | ~F.lag(value).over(w).eqNullSafe(F.col(value))
    out = df.withColumn("_begin", F.when(begins, F.col(order[0]))).withColumn("_later", F.lead(F.lit(True)).over(w))
    out = out.withColumn(start, F.last("_begin", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return out.where(F.col("_later").isNull()).drop("_begin", "_later")


def late_month_shift(df: DataFrame, key: str, date: str, days: int = 7) -> DataFrame:
    """Flag dates in the last ``days`` of a month and move them to the next
    month when the key already has an earlier date on or after the month's
    first day minus ``days``.  ``df`` has one row per (key, date)."""
    w = Window.partitionBy(key).orderBy(date)
    prev = F.lag(F.col(date)).over(w)
    me = F.last_day(F.col(date))
    late = F.col(date) > F.date_sub(me, days)
    shifted = late & F.coalesce(prev >= F.date_sub(month_start(date), days), F.lit(False))
    return (df.withColumn("late", late).withColumn("shifted", shifted)
            .withColumn("effective_month", F.when(F.col("shifted"), F.last_day(F.add_months(me, 1))).otherwise(me)))


def version_changes(df: DataFrame, keys: Sequence[str], begin: str, end: str, value: str) -> DataFrame:
    """Pairs (r, q) where q ended exactly when r begins and the value changed.

    Equi-join on (keys, q.end = r.begin); the join key is a date, so even a
    long history only pairs versions that touch.
    """
    r = df.select(*keys, F.col(begin).alias("_b"), F.col(value).alias("new_value"))
    q = df.select(*keys, F.col(end).alias("_b"), F.col(value).alias("old_value"))
    j = r.join(q, on=[*keys, "_b"], how="inner").where(F.col("old_value") != F.col("new_value"))
    return j.withColumnRenamed("_b", begin)


def slot_pivot(df: DataFrame, key: str, slot: Column, value: str, slots: Sequence[int], prefix: str) -> DataFrame:
    """One row per key with the max ``value`` per slot side by side
    (conditional aggregation, the pivot of a fixed slot list)."""
    aggs = [F.max(F.when(slot == s, F.col(value))).alias(f"{prefix}{i + 1}") for i, s in enumerate(slots)]
    return df.groupBy(key).agg(*aggs)


def next_on_or_after(left: DataFrame, right: DataFrame, keys: Sequence[str], left_date: str, right_date: str,
                     out: str, chunk: str | None = None, parts: int | None = None) -> DataFrame:
    """For each ``left`` row, the earliest ``right_date`` of the same keys on
    or after ``left_date`` (null if none); one stacked stream per key, no
    pairing.  With ``chunk`` (a date_trunc unit) the stream is cut per key
    into time chunks as in ``as_of_last``.  ``parts`` is the number of tasks
    that sort whole streams; by default Spark chooses it by their compressed
    size."""
    lcols = left.columns
    l = left.select(*lcols, F.col(left_date).alias("_d"), F.lit(0).alias("_kind"),
                    F.lit(None).cast(right.schema[right_date].dataType).alias("_rv"))
    r = right.select(*keys, F.col(right_date).alias("_d"), F.lit(1).alias("_kind"), F.col(right_date).alias("_rv"))
    for c in lcols:
        if c not in keys:
            r = r.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    both = l.unionByName(r.select(*l.columns))
    if chunk is None:
        if parts is not None:
            both = both.repartition(parts, *keys)
        w = Window.partitionBy(*keys).orderBy("_d", "_kind").rowsBetween(0, Window.unboundedFollowing)
        both = both.withColumn(out, F.first("_rv", ignorenulls=True).over(w))
        return both.where(F.col("_kind") == 0).select(*lcols, out)
    both = both.withColumn("_ts", F.col("_d")).withColumn("_chunk", F.date_trunc(chunk, F.col("_d")))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_d", "_kind").rowsBetween(0, Window.unboundedFollowing)
    both = both.withColumn("_local", F.first("_rv", ignorenulls=True).over(w))
    both = _carry_across_chunks(both, keys, F.col("_kind") == 1, "_local", forward=False)
    return both.where(F.col("_kind") == 0).select(*lcols, F.col("_local").alias(out))
