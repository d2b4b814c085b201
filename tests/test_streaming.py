import os
import tempfile

import pytest
from ledgerloom.streaming import jobs as J
from tests.oracle import assert_same
from tests.streams import write_arrivals


def _dir():
    return tempfile.mkdtemp(prefix="stream-")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_call_counts_and_restart(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    src = write_arrivals(spark, base, "call_log", "loaded_at", os.path.join(_dir(), "src"), fallback_col="call_start")
    target = os.path.join(_dir(), "out")
    assert_same(J.run_call_counts(spark, src, target), J.STREAM_CALL_COUNTS_SQL, base)
    # A restart over the same checkpoint neither loses nor double-counts.
    assert_same(J.run_call_counts(spark, src, target), J.STREAM_CALL_COUNTS_SQL, base)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_payment_totals(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    src = write_arrivals(spark, base, "loan_transactions", "loaded_at", os.path.join(_dir(), "src"),
                         fallback_col="report_date")
    assert_same(J.run_payment_totals(spark, src, os.path.join(_dir(), "out")), J.STREAM_PAYMENT_TOTALS_SQL, base)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_agent_effort(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    src = write_arrivals(spark, base, "call_log", "loaded_at", os.path.join(_dir(), "src"), fallback_col="call_start")
    assert_same(J.run_agent_effort(spark, src, os.path.join(_dir(), "out")), J.STREAM_AGENT_EFFORT_SQL, base)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_promise_followup(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    calls = write_arrivals(spark, base, "call_log", "loaded_at", os.path.join(_dir(), "calls"), fallback_col="call_start")
    pays = write_arrivals(spark, base, "loan_transactions", "loaded_at", os.path.join(_dir(), "pays"),
                          fallback_col="report_date")
    out = J.run_promise_followup(spark, calls, pays, os.path.join(_dir(), "out"))
    assert_same(out, J.STREAM_PROMISE_FOLLOWUP_SQL, base)


def test_promise_followup_deals_long_tables_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(J, "TASK_ROWS", 10, raising=False)
    # Made-up accounts: every third has no payment, others pay i days after the call, and each payment is there twice.
    promises = spark.sql("select id as account, timestamp_ntz'2025-01-01 09:00:00' as call_start, date'2025-01-01' as call_date, 'a' as agent_id from range(200)")
    payments = spark.sql("select id as account, date_add(date'2025-01-01', cast(id % 20 as int)) as report_date from range(200) where id % 3 > 0")
    got = J.broken_promises(promises, payments.union(payments))
    assert sorted(r.account for r in got.collect()) == [i for i in range(200) if i % 3 == 0 or i % 20 > 7]
    assert got.rdd.getNumPartitions() >= 200 // 10
