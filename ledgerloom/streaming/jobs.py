"""Structured Streaming jobs over arriving call, payment and complaint files.

Each job reads an arrival folder as a file stream (declared schema, a bounded
number of files per micro-batch), removes exact repeats with watermarked
de-duplication, keeps running aggregates in Spark's state store, and upserts
every micro-batch's changed keys into a partitioned result table through
``foreachBatch``.  Updates carry the full current value of each key, so a
micro-batch replayed after a restart rewrites the same rows: the checkpoint
plus the keyed upsert give exactly-once results.  Watermarks bound the state:
events later than the allowed lateness are ignored, later arrivals inside it
still update their key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.events import next_on_or_after
from ledgerloom.plans.common import PROMISE_CODES, REVERSAL_CODES, payment_amount
from ledgerloom.plans.complaints import bucket_rows
from ledgerloom.sources.sinks import merge, upsert
from ledgerloom.sources.stored import StoredTable, read_stored
from ledgerloom.sources.tables import SCHEMAS

TASK_ROWS = 250_000  # promises and payments that one task sorts


def read_arrivals(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``source_dir``
    (oldest file first) with the table's declared schema."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _event_time(df: DataFrame, col: str) -> DataFrame:
    # Watermarks need a zone-aware timestamp; the session clock is UTC, so the
    # instant is the same wall-clock value.
    return df.withColumn("_et", F.col(col).cast("timestamp"))


def _dedup(df: DataFrame, cols: Sequence[str], lateness: str) -> DataFrame:
    return df.withWatermark("_et", lateness).dropDuplicatesWithinWatermark(list(cols))


def run_upserts(df: DataFrame, target: str, checkpoint: str, keys: Sequence[str], partition_col: str,
                output_mode: str = "update") -> None:
    """Run a streaming aggregate until the available input is processed,
    upserting each micro-batch's rows into ``target`` by ``keys``."""
    table = StoredTable(df.sparkSession, target, partition_col)

    def step(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch more than once; keep it so the stateful
        # part of the plan runs once per micro-batch.
        batch.persist()
        try:
            upsert(table, batch, list(keys), level=False, tidy=True)
        finally:
            batch.unpersist()

    q = (df.writeStream.outputMode(output_mode).foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def call_counts(calls: DataFrame, lateness_days: int = 21) -> DataFrame:
    """Per call date and type: distinct calls, attempts, contacts, right-party
    contacts and unmatched calls; events up to ``lateness_days`` late count."""
    cols = calls.columns
    s = _dedup(_event_time(calls, "call_start"), cols, f"{lateness_days} days")
    agg = s.groupBy(F.window("_et", "1 day"), "call_date", "call_type").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("attempt").cast("long").alias("attempts"),
        F.sum("contact").cast("long").alias("contacts"), F.sum("right_party_contact").cast("long").alias("rpcs"),
        F.count(F.when(F.col("account") == 0, 1)).alias("unmatched"))
    return agg.drop("window")


def payment_totals(tx: DataFrame, lateness_days: int = 45) -> DataFrame:
    """Per account and report month: paid, reversed, late fees and distinct
    rows.  The event time is the report month's end, so the allowed
    lateness is widened by a month to admit rows ``lateness_days`` late."""
    cols = tx.columns
    s = tx.withColumn("report_month", F.last_day("report_date"))
    s = _dedup(_event_time(s, "report_month"), cols + ["report_month"], f"{lateness_days + 31} days")
    rev = F.col("tran_code").isin(*REVERSAL_CODES)
    agg = s.groupBy("account", "report_month", "_et").agg(
        F.sum(F.when(~rev, payment_amount()).otherwise(F.lit(0))).cast("decimal(28,2)").alias("paid"),
        F.sum(F.when(rev, payment_amount()).otherwise(F.lit(0))).cast("decimal(28,2)").alias("reversed"),
        F.coalesce(F.sum("late_chg_activity"), F.lit(0)).cast("decimal(28,2)").alias("late_fees"),
        F.count(F.lit(1)).alias("rows"))
    return agg.drop("_et")


def agent_effort(calls: DataFrame, lateness_days: int = 21) -> DataFrame:
    """Per agent and hour: distinct calls, dials, contacts, right-party
    contacts and talk seconds."""
    cols = calls.columns
    s = _dedup(_event_time(calls.where(F.col("agent_id").isNotNull()), "call_start"), cols, f"{lateness_days} days")
    agg = s.groupBy("agent_id", F.window("_et", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("attempt").cast("long").alias("dials"),
        F.sum("contact").cast("long").alias("contacts"), F.sum("right_party_contact").cast("long").alias("rpcs"),
        F.sum(F.coalesce(F.col("duration_sec"), F.lit(0))).cast("long").alias("talk_seconds"))
    return agg.select("agent_id", F.col("w.start").cast("timestamp_ntz").alias("hour"), "calls", "dials", "contacts",
                      "rpcs", "talk_seconds")


def _paths(target: str) -> tuple[str, str]:
    return os.path.join(target, "result"), os.path.join(target, "_checkpoint")


def run_call_counts(spark: SparkSession, source_dir: str, target: str, files_per_trigger: int = 1) -> DataFrame:
    out, ck = _paths(target)
    run_upserts(call_counts(read_arrivals(spark, source_dir, "call_log", files_per_trigger)), out, ck, ["call_date", "call_type"],
                "call_date")
    return read_stored(spark, out).select("call_date", "call_type", "calls", "attempts", "contacts", "rpcs",
                                          "unmatched")


def run_payment_totals(spark: SparkSession, source_dir: str, target: str, files_per_trigger: int = 1) -> DataFrame:
    out, ck = _paths(target)
    run_upserts(payment_totals(read_arrivals(spark, source_dir, "loan_transactions", files_per_trigger)), out, ck,
                ["account", "report_month"], "report_month")
    return read_stored(spark, out).select("account", "report_month", "paid", "reversed", "late_fees", "rows")


def run_agent_effort(spark: SparkSession, source_dir: str, target: str, files_per_trigger: int = 1) -> DataFrame:
    out, ck = _paths(target)
    s = agent_effort(read_arrivals(spark, source_dir, "call_log", files_per_trigger)).withColumn("_day", F.to_date("hour"))
    run_upserts(s, out, ck, ["agent_id", "hour"], "_day")
    return read_stored(spark, out).select("agent_id", F.col("hour").cast("timestamp_ntz"), "calls", "dials",
                                          "contacts", "rpcs", "talk_seconds")


def _account_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("account"), F.lit(buckets)).cast("int")


def run_repeat_complaints(spark: SparkSession, source_dir: str, target: str, buckets: int = 16,
                          files_per_trigger: int = 1) -> DataFrame:
    """Repeat-complaint buckets kept current as complaint forms arrive.

    Every micro-batch is merged into a complaint history table (hash-bucketed
    by account, kept across restarts); the buckets of the accounts it
    touched are then recomputed from their whole history and upserted, so a
    history row arriving after the complaint it precedes still updates it.
    """
    hist_path = os.path.join(target, "history")
    out, ck = _paths(target)
    history, result = StoredTable(spark, hist_path, "_bucket"), StoredTable(spark, out, "_bucket")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().withColumn("_bucket", _account_bucket(buckets)).persist()
        try:
            merge(history, new, level=False, tidy=True)
            touched = new.select("account").distinct()
            hist = history.touched(new).join(touched, "account", "left_semi")
            res = bucket_rows(hist.drop("_bucket")).withColumn("_bucket", _account_bucket(buckets)).persist()
            upsert(result, res, ["form_id", "received_ts", "account"], level=False, tidy=True)
            res.unpersist()
        finally:
            new.unpersist()

    q = (read_arrivals(spark, source_dir, "complaints", files_per_trigger).writeStream.foreachBatch(step)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_stored(spark, out).select("form_id", F.col("received_ts").cast("timestamp_ntz"), "account",
                                          "repeat_bucket")


def _append_stream(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, partition_col: str,
                   prepare: Callable[[DataFrame], DataFrame]) -> None:
    table = StoredTable(spark, path, partition_col)

    def step(batch: DataFrame, batch_id: int) -> None:
        merge(table, prepare(batch), level=False, tidy=True)

    q = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()


def broken_promises(promises: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Promises with no qualifying payment posted from the call date to
    ``days`` days after it.  Each promise reads the account's earliest
    payment on or after its call date from one date-ordered stream per
    account, so promises and payments are never paired.  A payment that is
    there twice changes nothing.

    The rows are counted to set the number of tasks: they compress so well
    that tasks chosen by compressed size sort many millions of them."""
    p = payments.select("account", "report_date")
    parts = -(-(promises.count() + p.count()) // TASK_ROWS)
    parts = max(promises.sparkSession.sparkContext.defaultParallelism, parts) if parts > 1 else None
    nxt = next_on_or_after(promises, p, ["account"], "call_date", "report_date", "_next_payment", parts=parts)
    broken = F.col("_next_payment").isNull() | (F.col("_next_payment") > F.date_add("call_date", days))
    return nxt.where(broken).drop("_next_payment")


def run_promise_followup(spark: SparkSession, calls_dir: str, payments_dir: str, target: str,
                         promise_codes: Sequence[str] = PROMISE_CODES, days: int = 7,
                         files_per_trigger: int = 1) -> DataFrame:
    """Maintain promise and payment tables from their two streams, then list
    the promises not followed by a payment within ``days`` days."""
    prom_path, pay_path = os.path.join(target, "promises"), os.path.join(target, "payments")
    codes = [c.lower() for c in promise_codes]

    def promises(b: DataFrame) -> DataFrame:
        b = b.where((F.col("account") != 0) & (F.col("right_party_contact") == 1)
                    & F.lower(F.rtrim("call_description")).isin(codes))
        return b.select("account", "call_start", "call_date", "agent_id")

    def payments(b: DataFrame) -> DataFrame:
        b = b.where(~F.col("tran_code").isin(*REVERSAL_CODES) & (F.col("activity_total") > 0))
        return b.select("account", "report_date")

    _append_stream(spark, read_arrivals(spark, calls_dir, "call_log", files_per_trigger), prom_path,
                   os.path.join(target, "_ck_calls"), "call_date", promises)
    _append_stream(spark, read_arrivals(spark, payments_dir, "loan_transactions", files_per_trigger), pay_path,
                   os.path.join(target, "_ck_payments"), "report_date", payments)
    prom, pay = read_stored(spark, prom_path), read_stored(spark, pay_path)
    if prom is None:
        return spark.createDataFrame([], "account bigint, call_start timestamp_ntz, call_date date, agent_id string")
    if pay is None:
        pay = spark.createDataFrame([], "account bigint, report_date date")
    out = broken_promises(prom, pay, days)
    return out.select("account", F.col("call_start").cast("timestamp_ntz"), F.col("call_date").cast("date"),
                      "agent_id")


STREAM_CALL_COUNTS_SQL = """
select call_date, call_type, count(*) as calls, sum(attempt) as attempts, sum(contact) as contacts,
  sum(right_party_contact) as rpcs, count(*) filter (where account = 0) as unmatched
from (select distinct * from call_log) group by all
"""

STREAM_PAYMENT_TOTALS_SQL = """
select account, last_day(report_date) as report_month,
  coalesce(sum(case when tran_code not in ('PF','SPO','FC','RCA','SDI')
                    then coalesce(int_activity,0) + coalesce(prin_activity,0) else 0 end), 0) as paid,
  coalesce(sum(case when tran_code in ('PF','SPO','FC','RCA','SDI')
                    then coalesce(int_activity,0) + coalesce(prin_activity,0) else 0 end), 0) as reversed,
  coalesce(sum(late_chg_activity), 0) as late_fees, count(*) as rows
from (select distinct * from loan_transactions) group by all
"""

STREAM_AGENT_EFFORT_SQL = """
select agent_id, date_trunc('hour', call_start) as hour, count(*) as calls, sum(attempt) as dials,
  sum(contact) as contacts, sum(right_party_contact) as rpcs, sum(coalesce(duration_sec, 0)) as talk_seconds
from (select distinct * from call_log) where agent_id is not null group by all
"""

STREAM_PROMISE_FOLLOWUP_SQL = """
with p as (select distinct account, call_start, call_date, agent_id from call_log
           where account <> 0 and right_party_contact = 1
             and lower(rtrim(call_description)) in ('promise_to_pay', 'promise_pay_ach', 'phonepay with ipa and promise'))
select * from p where not exists (
  select 1 from loan_transactions t where t.account = p.account and t.tran_code not in ('PF','SPO','FC','RCA','SDI')
    and t.activity_total > 0 and t.report_date between p.call_date and p.call_date + 7)
"""
