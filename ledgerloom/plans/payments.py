"""Posted payment activity: monthly roll-ups, late-in-month shifts and
monthly payment slots side by side."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import add_month_ends, lit_date, month_diff, month_index
from ledgerloom.operators.events import late_month_shift, slot_pivot
from ledgerloom.operators.panel import snapshot_at
from ledgerloom.plans.common import money, ACTIVE_CODES, FUNNEL_PAYMENT_CODES, RECOVERY_CODES, REVERSAL_CODES
from ledgerloom.sources.tables import Tables


def event_month_rollup(events: DataFrame, key: str, date: str, codes: Sequence[str]) -> DataFrame:
    """Transactions with one of ``codes`` that moved principal or interest,
    summed per key and month end of ``date`` (rows as loaded)."""
    i, p = F.col("int_activity"), F.col("prin_activity")
    moved = (F.coalesce(i, F.lit(0)) != 0) | (F.coalesce(p, F.lit(0)) != 0)
    e = events.where(F.col("tran_code").isin(*codes) & moved)
    return e.groupBy(key, F.last_day(date).alias("month_end")).agg(
        F.sum(i).alias("interest"), F.sum(p).alias("principal"),
        F.sum(F.coalesce(p, F.lit(0)) + F.coalesce(i, F.lit(0))).alias("total"), F.count(F.lit(1)).alias("txn_count"))


def monthly_activity_rollup(spark: SparkSession, base_dir: str, codes: Sequence[str] = RECOVERY_CODES) -> DataFrame:
    """Interest, principal, total and count of payment-code activity per
    account and month end."""
    out = event_month_rollup(Tables(spark, base_dir).loan_transactions, "account", "tran_date", codes)
    return out.select("account", "month_end", money("interest"), money("principal"), money("total"), "txn_count")


def late_month_payment_shift(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Per account and payment date: late in the month, shifted to next month
    when the account already paid since the month start minus ``days``."""
    tx = Tables(spark, base_dir).loan_transactions
    pays = (tx.where(F.col("tran_code").isin(*FUNNEL_PAYMENT_CODES) & (F.col("int_activity") > 0))
            .select("account", "report_date").distinct())
    out = late_month_shift(pays, "account", "report_date", days)
    return out.select("account", "report_date", "late", "shifted", "effective_month")


LEGAL_STATES = ("Bankruptcy", "Foreclosure", "REO")


def forbearance_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans one to three payments behind at the latest daily snapshot that paid
    in each of the three months before it; a payment late in a month can count
    for the next."""
    t = Tables(spark, base_dir)
    loans = snapshot_at(t.loan_daily, "run_date").where(
        F.col("close_code").isin(*ACTIVE_CODES) & F.col("mba_payments_due").between(1, 3) & ~F.col("overall_mba").isin(*LEGAL_STATES))
    back = month_diff("effective_month", t.loan_daily.agg(F.max("run_date")).scalar())
    slots = slot_pivot(late_month_payment_shift(spark, base_dir), "account", back, "report_date", [3, 2, 1], "pay_")
    return loans.select("account", "mba_payments_due", "overall_mba", "principal_balance").distinct().join(
        slots.dropna(subset=["pay_1", "pay_2", "pay_3"]), "account")


def payment_slot_pivot(spark: SparkSession, base_dir: str, start_month: dt.date = dt.date(2023, 9, 1)) -> DataFrame:
    """Latest payment date in each of three months from ``start_month``, per
    account, side by side, and whether all three months have one."""
    tx = Tables(spark, base_dir).loan_transactions
    first = F.trunc(lit_date(start_month), "MM")
    last = add_month_ends(first, 2)
    pays = tx.where(~F.col("tran_code").isin(*REVERSAL_CODES) & (F.col("int_activity") > 0)
                    & (F.col("report_date") >= first) & (F.col("report_date") <= last))
    slot = month_index("report_date") - month_index(first)
    out = slot_pivot(pays, "account", slot, "report_date", [0, 1, 2], "pay_")
    return out.withColumn("all_three", F.col("pay_1").isNotNull() & F.col("pay_2").isNotNull()
                          & F.col("pay_3").isNotNull())


MONTHLY_ACTIVITY_ROLLUP_SQL = """
select account, last_day(tran_date) as month_end, sum(int_activity) as interest, sum(prin_activity) as principal,
  sum(coalesce(prin_activity, 0) + coalesce(int_activity, 0)) as total, count(*) as txn_count
from loan_transactions
where tran_code in ('AP','PA','PR','PT','RP','SR','SRA','SWA','SWP','CWA','CWP','GP','RRN','PF','SPO','FC','RCA','SDI')
  and (coalesce(int_activity, 0) <> 0 or coalesce(prin_activity, 0) <> 0)
group by all
"""

LATE_MONTH_PAYMENT_SHIFT_SQL = """
with p as (select distinct account, report_date from loan_transactions
           where tran_code in ('AP','GP','PA','PR','PT','RP','RRN','SR','SRA','SRL','SWA','SWP','CWA','CWP')
             and int_activity > 0)
select a.account, a.report_date, a.report_date > last_day(a.report_date) - 7 as late,
  a.report_date > last_day(a.report_date) - 7 and exists (select 1 from p b where b.account = a.account
     and b.report_date < a.report_date and b.report_date >= date_trunc('month', a.report_date)::date - 7) as shifted,
  case when a.report_date > last_day(a.report_date) - 7 and exists (select 1 from p b where b.account = a.account
     and b.report_date < a.report_date and b.report_date >= date_trunc('month', a.report_date)::date - 7)
    then last_day(last_day(a.report_date) + 1) else last_day(a.report_date) end as effective_month
from p a
"""

PAYMENT_SLOT_PIVOT_SQL = """
with p as (select account, report_date from loan_transactions
           where tran_code not in ('PF','SPO','FC','RCA','SDI') and int_activity > 0
             and report_date between date '2023-09-01' and date '2023-11-30')
select account, max(report_date) filter (where month(report_date) = 9) as pay_1,
  max(report_date) filter (where month(report_date) = 10) as pay_2,
  max(report_date) filter (where month(report_date) = 11) as pay_3,
  count(distinct month(report_date)) = 3 as all_three
from p group by account
"""

FORBEARANCE_CANDIDATES_SQL = f"""
with p as ({LATE_MONTH_PAYMENT_SHIFT_SQL}), s as (select max(run_date) as s from loan_daily),
q as (select account, max(report_date) filter (where effective_month = last_day(s - interval 3 month)) as pay_1,
        max(report_date) filter (where effective_month = last_day(s - interval 2 month)) as pay_2,
        max(report_date) filter (where effective_month = last_day(s - interval 1 month)) as pay_3 from p, s group by account)
select distinct d.account, d.mba_payments_due, d.overall_mba, d.principal_balance, pay_1, pay_2, pay_3
from loan_daily d join s on d.run_date = s.s join q on q.account = d.account
where close_code in (1, 6) and mba_payments_due between 1 and 3 and overall_mba not in ('Bankruptcy', 'Foreclosure', 'REO')
  and pay_1 is not null and pay_2 is not null and pay_3 is not null
"""
