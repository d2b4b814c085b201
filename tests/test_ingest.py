import os
import tempfile

import pytest

from ledgerloom.sources.sinks import merge, target_path
from ledgerloom.sources.stored import StoredTable, read_stored
from pyspark.sql import functions as F

from ledgerloom.plans import ingest as I
from ledgerloom.sources.tables import read_table
from tests.oracle import assert_same


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="ingest-"), name)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ingest_call_log_rerun_and_count_law(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    target = _tmp("calls")
    out = I.ingest_call_log(spark, base, target)
    assert_same(out, I.INGEST_CALL_LOG_SQL, base)
    curated = out.count()
    again = I.ingest_call_log(spark, base, target)
    assert_same(again, I.INGEST_CALL_LOG_SQL, base)
    raw = read_table(spark, base, "call_log")
    bad = spark.read.parquet(target + "_quarantine").count()
    good_rows = raw.count() - bad
    assert good_rows >= curated == again.count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_transactions_arrival_order_does_not_matter(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    raw = read_table(spark, base, "loan_transactions")
    cut = raw.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    early = raw.where(F.coalesce(F.col("loaded_at") <= cut, F.lit(False)))
    late = raw.where(~F.coalesce(F.col("loaded_at") <= cut, F.lit(False)))
    a, b = _tmp("tx"), _tmp("tx")
    I.ingest_transaction_batch(spark, early, a)
    I.ingest_transaction_batch(spark, late, a)
    I.ingest_transaction_batch(spark, late, b)
    I.ingest_transaction_batch(spark, early, b)
    I.ingest_transaction_batch(spark, early, b)
    cols = raw.columns + ["report_month", "is_reversal"]
    for p in (a, b):
        assert_same(read_stored(spark, p).select(*cols), I.INGEST_LOAN_TRANSACTIONS_SQL, base)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_load_month_panel_resume_and_reload(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    target = _tmp("panel")
    out = I.load_month_panel(spark, base, target, months_per_job=5)
    assert_same(out, I.LOAD_MONTH_PANEL_SQL, base)
    months = out.select("run_date").distinct().count()
    again = I.load_month_panel(spark, base, target, months_per_job=7, reload=True)
    assert_same(again, I.LOAD_MONTH_PANEL_SQL, base)
    log = I.panel_load_log(spark, target)
    assert log.count() == months


def test_quarantined_rows_survive_a_later_batch(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    first, second = (spark.createDataFrame([(i, "why")], "id int, reject_reason string") for i in (1, 2))
    for batch in (first, second, first):
        I._write_quarantine(spark, batch, path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_tables_of_equally_named_folders_stay_apart(spark):
    assert target_path(spark, "t", source="/a/feed") != target_path(spark, "t", source="/b/feed")
    assert target_path(spark, "t", source="/a/feed/") == target_path(spark, "t", source="/a/feed")


def test_one_dominant_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).select(F.lit("2023-01-02").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        merge(StoredTable(spark, f"{tmp_path}/t", "day"), rows)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    stored = read_stored(spark, f"{tmp_path}/t")
    assert stored.count() == 200_000
    assert len(stored.inputFiles()) > 1
