"""Curated tables: validated, de-duplicated, partitioned loads that can be
re-run or restarted safely.

Each load splits its input into good rows and quarantined rows (with the
first failed rule as the reason), then merges the good rows into the
partitions they touch: the stored rows of those partitions and the new ones,
equal rows once.  Replaying a batch, loading batches in another order, or
re-running after a stop therefore converges on the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.plans.common import REVERSAL_CODES
from ledgerloom.sources.sinks import merge, path_exists, target_path
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import SCHEMAS, Tables



def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds (null = good row)."""
    expr = None
    for name, bad in rules:
        cond = F.coalesce(bad, F.lit(True))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _write_quarantine(spark: SparkSession, bad: DataFrame, path: str) -> None:
    """Add rejected rows to those of earlier batches; a batch that is loaded again adds nothing."""
    new = bad.distinct()
    if path_exists(spark, path):
        new = new.subtract(spark.read.schema(new.schema).parquet(path))
    new.write.mode("append").parquet(path)


def call_log_rules() -> list[tuple[str, Column]]:
    not_flag = F.lit(False)
    for f in ("attempt", "contact", "offered", "right_party_contact"):
        not_flag = not_flag | ~F.coalesce(F.col(f).isin(0, 1), F.lit(False))
    return [
        ("call_start missing", F.col("call_start").isNull()),
        ("call_date differs from call_start", F.col("call_date") != F.to_date("call_start")),
        ("flag not 0 or 1", not_flag),
        ("right party without contact", (F.col("right_party_contact") == 1) & (F.col("contact") == 0)),
    ]


def ingest_call_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Validate one batch of raw call rows and merge it into the curated
    call table at ``target`` (partitioned by call_date); bad rows go to
    ``target + '_quarantine'`` with their reason."""
    checked = batch.withColumn("reject_reason", first_failure(call_log_rules()))
    bad = checked.where(F.col("reject_reason").isNotNull())
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    good = good.withColumn("is_unmatched", F.col("account") == 0)
    _write_quarantine(spark, bad, target + "_quarantine")
    merge(StoredTable(spark, target, "call_date"), good)


def ingest_call_log(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Curate the call log: declared schema, validation with quarantine,
    exact repeats collapsed, partitioned by call date."""
    path = target_path(spark, "call_log_curated", target, source=base_dir)
    ingest_call_batch(spark, Tables(spark, base_dir).call_log, path)
    cols = SCHEMAS["call_log"].fieldNames() + ["is_unmatched"]
    return StoredTable(spark, path, "call_date").read().select(*cols)


def transaction_rules() -> list[tuple[str, Column]]:
    parts = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("int_activity", "prin_activity", "late_chg_activity"))
    return [
        ("posted before transaction date", F.col("report_date") < F.col("tran_date")),
        ("tran_code missing", F.col("tran_code").isNull() | (F.trim(F.col("tran_code")) == "")),
        ("total differs from parts", ~F.col("activity_total").eqNullSafe(parts)),
    ]


def ingest_transaction_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Validate a batch of posted transactions and merge the good rows into
    their report-month partitions, late arrivals included."""
    checked = batch.withColumn("reject_reason", first_failure(transaction_rules()))
    bad = checked.where(F.col("reject_reason").isNotNull())
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    good = (good.withColumn("report_month", F.last_day("report_date"))
            .withColumn("is_reversal", F.col("tran_code").isin(*REVERSAL_CODES)))
    _write_quarantine(spark, bad, target + "_quarantine")
    merge(StoredTable(spark, target, "report_month"), good)


def ingest_loan_transactions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Curate posted payment activity into report-month partitions."""
    path = target_path(spark, "loan_transactions_curated", target, source=base_dir)
    ingest_transaction_batch(spark, Tables(spark, base_dir).loan_transactions, path)
    cols = SCHEMAS["loan_transactions"].fieldNames() + ["report_month", "is_reversal"]
    return StoredTable(spark, path, "report_month").read().select(*cols)


def month_contents(rows: DataFrame) -> DataFrame:
    """Rows per month and a checksum of them."""
    content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
    return rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))


def panel_load_log(spark: SparkSession, target: str) -> DataFrame:
    """The months that the panel at ``target`` holds, with their rows and whether they have
    less than half as many as the loaded month before, whichever load brought it."""
    log = StoredTable(spark, target + "_log", "run_date").read()
    before = F.lag("rows").over(Window.orderBy("run_date"))  # one row per month
    return log.withColumn("previous_rows", before).withColumn("sharp_drop", F.coalesce(F.col("rows") < F.col("previous_rows") / 2, F.lit(False)))


def load_months(spark: SparkSession, raw: DataFrame, target: str, months_per_job: int = 12, reload: bool = False) -> None:
    """Load month-end snapshots into the panel table at ``target``, replacing only the months loaded.

    Rows not dated at a month end are kept in ``target + '_rejected'``, those of
    earlier loads too. Months that the load log has with the same content are
    skipped unless ``reload``, so a stopped load resumes at the first unloaded
    month. Months are stored in groups of ``months_per_job`` in date order.
    """
    month_end = F.coalesce(F.col("run_date") == F.last_day("run_date"), F.lit(False))
    _write_quarantine(spark, raw.where(~month_end).withColumn("reject_reason", F.lit("run_date not a month end")), target + "_rejected")
    good = raw.where(month_end).distinct()
    panel, log = StoredTable(spark, target, "run_date"), StoredTable(spark, target + "_log", "run_date")
    # One row per month, not data.
    new = {r["run_date"]: r for r in month_contents(good).collect()}
    known = log.read()
    done = set() if reload or known is None else {(r["run_date"], r["content"]) for r in known.select("run_date", "content").collect()}
    todo = sorted(m for m, r in new.items() if (m, r["content"]) not in done)
    for i in range(0, len(todo), months_per_job):
        months = todo[i:i + months_per_job]
        panel.replace(good.where(F.col("run_date").isin(months)))
        log.replace(spark.createDataFrame([new[m] for m in months], "run_date date, rows long, content string"), level=False)
    if panel.version() is None:
        panel.replace(good)


def load_month_panel(spark: SparkSession, base_dir: str, target: str | None = None, months_per_job: int = 12, reload: bool = False) -> DataFrame:
    """The month-end panel after loading every month of the feed."""
    path = target_path(spark, "loan_month_panel", target, source=base_dir)
    load_months(spark, Tables(spark, base_dir).loan_month, path, months_per_job, reload)
    return StoredTable(spark, path, "run_date").read().select(*SCHEMAS["loan_month"].fieldNames())


INGEST_CALL_LOG_SQL = """
select distinct *, account = 0 as is_unmatched from call_log
where call_start is not null and call_date = call_start::date
  and attempt in (0, 1) and contact in (0, 1) and offered in (0, 1) and right_party_contact in (0, 1)
  and not (right_party_contact = 1 and contact = 0)
"""

INGEST_LOAN_TRANSACTIONS_SQL = """
select distinct *, last_day(report_date) as report_month, tran_code in ('PF','SPO','FC','RCA','SDI') as is_reversal
from loan_transactions
where not (report_date < tran_date) and tran_code is not null and trim(tran_code) <> ''
  and activity_total is not distinct from
      (coalesce(int_activity, 0) + coalesce(prin_activity, 0) + coalesce(late_chg_activity, 0))
"""

LOAD_MONTH_PANEL_SQL = """
select distinct * from loan_month where run_date = last_day(run_date)
"""
