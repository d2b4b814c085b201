"""Training tables for models of cures and defaults that hold only what was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import month_end_of_index, month_index
from ledgerloom.operators.panel import deal_by, distinct_panel, month_offset_value
from ledgerloom.plans.common import OPEN_CODES, money, payment_amount
from ledgerloom.sources.tables import Tables

EVENT_DAYS = 90  # calls and payments that count, ending with the month end
COMPLAINT_DAYS = 365


def months_that_see(events: DataFrame, day: Column, known: Column, days: int) -> DataFrame:
    """Each event once for every month end, ``run_date``, that has it among its last ``days`` days and by which it was ``known``."""
    first, last = month_index(F.greatest(day, known)), month_index(F.date_add(day, days)) - 1
    seen = events.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    return seen.withColumn("run_date", F.explode(F.sequence("_first", "_last"))).withColumn("run_date", month_end_of_index("run_date")).drop("_first", "_last")


def sums_by_day(events: DataFrame, day: str, rows: int, **amounts: Column) -> DataFrame:
    """Sums of the distinct ``events`` by account, ``day`` and the month end ``known`` of their arrival.

    Whole rows are needed to tell repeats, so they are shuffled once, by account
    and day: both steps run there, and the days of a busy account are spread.
    """
    known = F.last_day(F.coalesce(F.to_date("loaded_at"), F.col(day)))
    once = deal_by(events, ["account", day], rows).distinct()
    return once.groupBy("account", F.col(day).alias("day"), known.alias("known")).agg(*(F.sum(x).alias(name) for name, x in amounts.items()))


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per open loan and month end: its state, worst delinquency of a year, calls, payments and complaints known by then, and its state a month later.

    Events are added up by day, and the sums go to the tasks that hold their
    account's months. Only there are they dealt to the few month ends that can
    see them, so features need no range join and the panel is shuffled once.
    A late-loaded event counts only from the month end after its arrival.
    """
    t = Tables(spark, base_dir)
    rows = sum(x.count() for x in (t.loan_month, t.call_log, t.loan_transactions))
    panel = distinct_panel(t.loan_month.select("account", "run_date", "close_code", "principal_balance", "mba_payments_due"), rows=rows)
    year = Window.partitionBy("account").orderBy(month_index("run_date")).rangeBetween(-11, 0)
    panel = panel.withColumn("worst_due_12", F.max("mba_payments_due").over(year))
    panel = month_offset_value(panel, "account", "run_date", F.struct("mba_payments_due", "close_code"), -1, "_next")
    panel = panel.where(F.col("close_code").isin(*OPEN_CODES)).select(
        "account", "run_date", F.lit(True).alias("_open"), "principal_balance", "mba_payments_due", "worst_due_12",
        F.col("_next.mba_payments_due").alias("next_due"), F.col("_next.close_code").alias("next_close_code"))

    dial, talk = (F.coalesce(F.col(x) == 1, F.lit(False)) for x in ("attempt", "right_party_contact"))
    calls = sums_by_day(t.call_log.where(dial | talk), "call_date", rows, dials_90=dial.cast("long"), talks_90=talk.cast("long"))
    paid = sums_by_day(t.loan_transactions, "report_date", rows, paid_90=payment_amount())
    days = deal_by(calls.unionByName(paid, allowMissingColumns=True), ["account"], rows)
    events = months_that_see(days, F.col("day"), F.col("known"), EVENT_DAYS).drop("day", "known")

    received = F.to_date("received_ts")
    forms = months_that_see(t.complaints.select("account", "form_id", "received_ts").distinct(), received, received, COMPLAINT_DAYS)
    forms = forms.select("account", "run_date", "form_id").distinct().groupBy("account", "run_date").agg(F.count("*").alias("complaints_365"))

    # All three lie by account, so rows of a month meet without another shuffle, which a join on account and month would need.
    known = events.unionByName(deal_by(forms, ["account"], rows), allowMissingColumns=True).where(F.col("account").isNotNull())
    every = panel.unionByName(known, allowMissingColumns=True).groupBy("account", "run_date")
    state, sums = panel.columns[2:], ["dials_90", "talks_90", "paid_90", "complaints_365"]
    found = every.agg(*(F.first(x, ignorenulls=True).alias(x) for x in state), *(F.sum(x).alias(x) for x in sums))
    return found.where("_open").fillna(0, sums).select(
        "account", "run_date", "principal_balance", "mba_payments_due", "worst_due_12", "dials_90", "talks_90", money("paid_90"), "complaints_365", "next_due", "next_close_code")


POINT_IN_TIME_FEATURES_SQL = """
with m as (select distinct account, run_date, close_code, principal_balance, mba_payments_due from loan_month),
o as (select * from m where close_code in (1, 6, 9)),
c as (select o.account, o.run_date, count(*) filter (where attempt = 1) as dials, count(*) filter (where right_party_contact = 1) as talks
      from o join (select distinct * from call_log) l on l.account = o.account and l.call_date between o.run_date - 89 and o.run_date
        and coalesce(l.loaded_at::date, l.call_date) <= o.run_date group by all),
p as (select o.account, o.run_date, sum(coalesce(int_activity, 0) + coalesce(prin_activity, 0)) as paid
      from o join (select distinct * from loan_transactions) l on l.account = o.account and l.report_date between o.run_date - 89 and o.run_date
        and coalesce(l.loaded_at::date, l.report_date) <= o.run_date group by all),
f as (select o.account, o.run_date, count(distinct form_id) as forms
      from o join complaints l on l.account = o.account and l.received_ts::date between o.run_date - 364 and o.run_date group by all)
select o.account, o.run_date, o.principal_balance, o.mba_payments_due,
  (select max(w.mba_payments_due) from m w where w.account = o.account and w.run_date > last_day(o.run_date - interval 12 month) and w.run_date <= o.run_date) as worst_due_12,
  coalesce(c.dials, 0) as dials_90, coalesce(c.talks, 0) as talks_90, coalesce(p.paid, 0) as paid_90, coalesce(f.forms, 0) as complaints_365,
  n.mba_payments_due as next_due, n.close_code as next_close_code
from o left join c using (account, run_date) left join p using (account, run_date) left join f using (account, run_date)
left join m n on n.account = o.account and n.run_date = last_day(o.run_date + 1)
"""
