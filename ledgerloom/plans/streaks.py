"""Payment-streak reports over the month-end panel.

``current_streak`` counts consecutive clean month ends; ``roll_rate_report``
turns it into next-month roll counts per streak length.  All month walks are
window functions over the account (one shuffle), with the panel pruned to the
months the report can see, so the scan pushes a run_date range into Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import add_month_ends, lit_date, month_diff, month_index
from ledgerloom.operators.panel import (distinct_panel, lookback_count, month_offset_value, month_streak,
                                        next_month_row, nonincreasing_streak, snapshot_at)
from ledgerloom.plans.common import OPEN_CODES, is_current, performing_deals
from ledgerloom.sources.sinks import target_path
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import Tables


def clean_month_streak(panel: DataFrame, open_codes: Sequence[int] = OPEN_CODES, cap: int | None = 12,
                       name: str = "streak") -> DataFrame:
    """Streak of open-and-current month ends on a distinct panel."""
    flag = F.col("close_code").isin(*open_codes) & is_current()
    return month_streak(panel, "account", "run_date", flag, cap, name)


def current_streak(spark: SparkSession, base_dir: str, cap: int = 12,
                   open_codes: Sequence[int] = OPEN_CODES) -> DataFrame:
    """Per account and month end: consecutive open and current month ends up
    to it (0 if this one is not), a missing month breaking the run, capped."""
    panel = distinct_panel(Tables(spark, base_dir).loan_month.select(
        "account", "run_date", "close_code", "mba_payments_due"))
    return clean_month_streak(panel, open_codes, cap).select("account", "run_date", "streak")


def streak_roll_rate(spark: SparkSession, base_dir: str, cap: int = 12,
                     open_codes: Sequence[int] = OPEN_CODES) -> DataFrame:
    """Per month end and streak length >= 1: accounts, how many have a row a
    month later, and how many of those are current then."""
    panel = distinct_panel(Tables(spark, base_dir).loan_month.select(
        "account", "run_date", "close_code", "mba_payments_due"))
    s = clean_month_streak(panel, open_codes, cap)
    s = next_month_row(s, "account", "run_date", ["mba_payments_due"])
    s = s.where(F.col("streak") >= 1)
    agg = s.groupBy("run_date", "streak").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("next_present"), 1)).alias("next_present"),
        F.count(F.when(F.col("next_present") & is_current("next_mba_payments_due"), 1)).alias("rolled_current"))
    rate = F.when(F.col("next_present") > 0, F.col("rolled_current") / F.col("next_present"))
    return agg.withColumn("rate", rate.cast("double"))


def roll_rate_report(spark: SparkSession, base_dir: str, report_month: dt.date = dt.date(2023, 12, 31),
                     months: int = 8, deal_levels: Sequence[str] = ("NORTHWIND_S1", "NORTHWIND_PRIME"),
                     excluded_investors: Sequence[int] = (), cap: int = 12,
                     open_codes: Sequence[int] = OPEN_CODES) -> DataFrame:
    """Monthly roll-rate report for the ``months`` report months ending at
    ``report_month``: per month and consecutive-current streak, accounts at
    the start, how many are current a month later, and (latest month only)
    how many are current in the latest daily snapshot."""
    t = Tables(spark, base_dir)
    r = lit_date(report_month)
    first_report = add_month_ends(r, -(months - 1))
    # A capped streak at the earliest report month looks back cap-1 months;
    # the roll needs one month after the last.  Nothing else is read.
    lo = F.trunc(add_month_ends(r, -(months - 1) - (cap - 1)), "MM")
    hi = add_month_ends(r, 1)
    lm = t.loan_month.select("account", "run_date", "investor_code", "close_code", "mba_payments_due")
    lm = lm.where((F.col("run_date") >= lo) & (F.col("run_date") <= hi))
    panel = distinct_panel(lm)
    s = clean_month_streak(panel, open_codes, cap, "consecutive_current")
    s = next_month_row(s, "account", "run_date", ["mba_payments_due"])
    return _roll_counts(t, s.where((F.col("run_date") >= first_report) & (F.col("run_date") <= r)), r, deal_levels, excluded_investors)


def roll_rate_report_36(spark: SparkSession, base_dir: str, deal_levels: Sequence[str] = ("NORTHWIND_S1", "NORTHWIND_PRIME"),
                        open_codes: Sequence[int] = OPEN_CODES) -> DataFrame:
    """The roll-rate report with the long look-back: every month end of the
    panel, and streaks counted back over the whole panel without a cap."""
    t = Tables(spark, base_dir)
    lm = t.loan_month.select("account", "run_date", "investor_code", "close_code", "mba_payments_due")
    s = next_month_row(clean_month_streak(distinct_panel(lm), open_codes, None, "consecutive_current"), "account", "run_date", ["mba_payments_due"])
    return _roll_counts(t, s, t.loan_month.agg(F.max("run_date")).scalar(), deal_levels, ())


def _roll_counts(t: Tables, s: DataFrame, r: Column, deal_levels: Sequence[str], excluded_investors: Sequence[int]) -> DataFrame:
    """Accounts per month and streak, how many are current a month later, and for month ``r`` in the latest daily snapshot."""
    base = s.where(F.col("consecutive_current") >= 1)
    deals = performing_deals(t.deal_names.where(F.col("deal_level_name").isin(*deal_levels)))
    if excluded_investors:
        deals = deals.where(~F.col("investor_code").isin(*excluded_investors))
    base = base.join(deals, "investor_code", "left_semi")
    daily = snapshot_at(t.loan_daily.select("account", "run_date", "mba_payments_due"), "run_date")
    daily_current = daily.where(is_current()).select("account").distinct().withColumn("_daily_cur", F.lit(True))
    base = base.join(daily_current, "account", "left")
    curr = (F.col("run_date") == r) & F.coalesce(F.col("_daily_cur"), F.lit(False))
    return (base.groupBy("run_date", "consecutive_current").agg(
        F.count(F.lit(1)).alias("beg_count"),
        F.count(F.when(F.col("next_present") & is_current("next_mba_payments_due"), 1)).alias("roll_count"),
        F.count(F.when(curr, 1)).alias("curr_month_roll_count")))


def publish_roll_rate_report(spark: SparkSession, base_dir: str, target: str | None = None,
                             report_month: dt.date = dt.date(2023, 12, 31), **params) -> DataFrame:
    """Store the roll-rate report of ``report_month`` in a table of its own,
    partitioned by run_date, and return its rows.  A re-run replaces that
    report as a whole; reports of other months stay."""
    path = target_path(spark, "roll_rate_report", target, source=base_dir) + f"/report_month={report_month}"
    table = StoredTable(spark, path, "run_date")
    table.replace(roll_rate_report(spark, base_dir, report_month=report_month, **params), level=False, whole=True)
    return table.read()


def delinquent_month_count(spark: SparkSession, base_dir: str, n: int = 12) -> DataFrame:
    """Per account and month end: delinquent month ends among the last ``n``
    (inclusive) and month ends present in that window."""
    panel = distinct_panel(Tables(spark, base_dir).loan_month.select("account", "run_date", "mba_payments_due"))
    out = lookback_count(panel, "account", "run_date", F.col("mba_payments_due") >= 1, n,
                         "delinquent_months", "months_present")
    return out.select("account", "run_date", "delinquent_months", "months_present")


def nonincreasing_due_streak(spark: SparkSession, base_dir: str,
                             report_month: dt.date = dt.date(2023, 12, 31), cap: int = 12) -> DataFrame:
    """Per account present at ``report_month``: months in a row up to it in
    which the amount due did not rise, capped (campaign eligibility input)."""
    r = lit_date(report_month)
    lm = Tables(spark, base_dir).loan_month.select("account", "run_date", "mba_payments_due")
    lm = lm.where((F.col("run_date") >= F.trunc(add_month_ends(r, -cap), "MM")) & (F.col("run_date") <= r))
    out = nonincreasing_streak(distinct_panel(lm), "account", "run_date", "mba_payments_due", cap)
    return out.where(F.col("run_date") == r).select("account", "streak")


def balance_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account-month with the balance and amount due one calendar month
    earlier and the balance twelve months earlier."""
    panel = distinct_panel(Tables(spark, base_dir).loan_month.select(
        "account", "run_date", "principal_balance", "mba_payments_due"))
    out = month_offset_value(panel, "account", "run_date", "principal_balance", 1, "prev_balance")
    out = month_offset_value(out, "account", "run_date", "mba_payments_due", 1, "prev_due")
    out = month_offset_value(out, "account", "run_date", "principal_balance", 12, "year_ago_balance")
    return out.select(
        "account", "run_date", "principal_balance", "prev_balance", "year_ago_balance",
        (F.col("principal_balance") - F.col("prev_balance")).cast("decimal(19,2)").alias("balance_change"),
        (F.col("mba_payments_due") - F.col("prev_due")).cast("int").alias("due_change"))


def months_on_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month boundaries and days from servicing start to each month end."""
    lm = Tables(spark, base_dir).loan_month.select("account", "run_date", "serv_begin_date")
    panel = lm.dropDuplicates(["account", "run_date"])
    mob = month_diff("serv_begin_date", "run_date")
    return panel.select("account", "run_date", mob.cast("int").alias("months_on_book"),
                        F.datediff("run_date", "serv_begin_date").alias("days_on_book"),
                        (mob > 2).alias("seasoned"))



CURRENT_STREAK_SQL = """
with recursive m as (select distinct account, run_date, close_code, mba_payments_due from loan_month),
q as (select account, year(run_date)*12+month(run_date) as mi from m
      where close_code in (1,6,9) and mba_payments_due < 1),
s(account, mi, n) as (
  select account, mi, 1 from q
   where not exists (select 1 from q p where p.account = q.account and p.mi = q.mi - 1)
  union all
  select q.account, q.mi, s.n + 1 from s join q on q.account = s.account and q.mi = s.mi + 1)
select m.account, m.run_date, cast(least(coalesce(s.n, 0), 12) as int) as streak
from m left join s on s.account = m.account and s.mi = year(m.run_date)*12+month(m.run_date)
"""

STREAK_ROLL_RATE_SQL = """
with recursive m as (select distinct account, run_date, close_code, mba_payments_due from loan_month),
q as (select account, year(run_date)*12+month(run_date) as mi from m
      where close_code in (1,6,9) and mba_payments_due < 1),
s(account, mi, n) as (
  select account, mi, 1 from q
   where not exists (select 1 from q p where p.account = q.account and p.mi = q.mi - 1)
  union all
  select q.account, q.mi, s.n + 1 from s join q on q.account = s.account and q.mi = s.mi + 1),
st as (select m.account, m.run_date, least(s.n, 12) as streak
       from m join s on s.account = m.account and s.mi = year(m.run_date)*12+month(m.run_date)),
j as (select st.*, nx.account is not null as present, coalesce(nx.mba_payments_due < 1, false) as cur
      from st left join m nx on nx.account = st.account
       and year(nx.run_date)*12+month(nx.run_date) = year(st.run_date)*12+month(st.run_date)+1)
select run_date, cast(streak as int) as streak, count(*) as accounts,
       count(*) filter (where present) as next_present,
       count(*) filter (where present and cur) as rolled_current,
       case when count(*) filter (where present) > 0 then
         (count(*) filter (where present and cur))::double / count(*) filter (where present) end as rate
from j group by all
"""

ROLL_RATE_REPORT_SQL = """
with recursive m as (select distinct account, run_date, investor_code, close_code, mba_payments_due
                     from loan_month),
q as (select account, year(run_date)*12+month(run_date) as mi from m
      where close_code in (1,6,9) and mba_payments_due < 1),
s(account, mi, n) as (
  select account, mi, 1 from q
   where not exists (select 1 from q p where p.account = q.account and p.mi = q.mi - 1)
  union all
  select q.account, q.mi, s.n + 1 from s join q on q.account = s.account and q.mi = s.mi + 1),
base as (
  select m.account, m.run_date, least(s.n, 12) as cc
  from m join s on s.account = m.account and s.mi = year(m.run_date)*12+month(m.run_date)
  join deal_names d on d.investor_number = m.investor_code
  where m.run_date between last_day(date '2023-12-31' - interval 7 month) and date '2023-12-31'
    and d.category not in ('DEFICIENCY', 'CHARGE-OFF')
    and d.deal_level_name in ('NORTHWIND_S1', 'NORTHWIND_PRIME')),
latest as (select distinct account from loan_daily
           where run_date = (select max(run_date) from loan_daily) and mba_payments_due < 1)
select b.run_date, cast(b.cc as int) as consecutive_current, count(*) as beg_count,
  count(*) filter (where nx.mba_payments_due < 1) as roll_count,
  count(*) filter (where b.run_date = date '2023-12-31' and l.account is not null) as curr_month_roll_count
from base b
left join m nx on nx.account = b.account
  and year(nx.run_date)*12+month(nx.run_date) = year(b.run_date)*12+month(b.run_date)+1
left join latest l on l.account = b.account
group by all
"""

DELINQUENT_MONTH_COUNT_SQL = """
with m as (select distinct account, run_date, mba_payments_due, year(run_date)*12+month(run_date) as mi
           from loan_month)
select a.account, a.run_date,
  cast(count(*) filter (where b.mba_payments_due >= 1) as int) as delinquent_months,
  cast(count(*) as int) as months_present
from m a join m b on a.account = b.account and b.mi between a.mi - 11 and a.mi
group by a.account, a.run_date
"""

BALANCE_MONTH_CHANGE_SQL = """
with m as (select distinct account, run_date, principal_balance, mba_payments_due,
                  year(run_date)*12+month(run_date) as mi from loan_month)
select a.account, a.run_date, a.principal_balance, p.principal_balance as prev_balance,
  y.principal_balance as year_ago_balance,
  a.principal_balance - p.principal_balance as balance_change,
  cast(a.mba_payments_due - p.mba_payments_due as int) as due_change
from m a
left join m p on p.account = a.account and p.mi = a.mi - 1
left join m y on y.account = a.account and y.mi = a.mi - 12
"""

NONINCREASING_DUE_STREAK_SQL = """
with recursive m as (select distinct account, run_date, mba_payments_due,
                            year(run_date)*12+month(run_date) as mi from loan_month),
h as (select a.account, a.mi from m a join m p on p.account = a.account and p.mi = a.mi - 1
      where p.mba_payments_due >= a.mba_payments_due),
s(account, mi, n) as (
  select account, mi, 1 from h
   where not exists (select 1 from h x where x.account = h.account and x.mi = h.mi - 1)
  union all
  select h.account, h.mi, s.n + 1 from s join h on h.account = s.account and h.mi = s.mi + 1)
select m.account, cast(least(coalesce(s.n, 0) + 1, 12) as int) as streak
from m left join s on s.account = m.account and s.mi = m.mi
where m.run_date = date '2023-12-31'
"""

MONTHS_ON_BOOK_SQL = """
select distinct account, run_date,
  cast((year(run_date)*12+month(run_date)) - (year(serv_begin_date)*12+month(serv_begin_date)) as int)
    as months_on_book,
  cast(run_date - serv_begin_date as int) as days_on_book,
  (year(run_date)*12+month(run_date)) - (year(serv_begin_date)*12+month(serv_begin_date)) > 2 as seasoned
from loan_month
"""

ROLL_RATE_REPORT_36_SQL = """
with m as (select distinct account, run_date, investor_code, close_code, mba_payments_due, year(run_date)*12+month(run_date) as mi from loan_month),
q as (select *, mi - row_number() over (partition by account order by mi) as run from m where close_code in (1, 6, 9) and mba_payments_due < 1),
s as (select *, row_number() over (partition by account, run order by mi) as cc from q),
latest as (select distinct account from loan_daily where run_date = (select max(run_date) from loan_daily) and mba_payments_due < 1)
select s.run_date, cast(s.cc as int) as consecutive_current, count(*) as beg_count, count(*) filter (where n.mba_payments_due < 1) as roll_count,
  count(*) filter (where s.run_date = (select max(run_date) from m) and l.account is not null) as curr_month_roll_count
from s join deal_names d on d.investor_number = s.investor_code left join m n on n.account = s.account and n.mi = s.mi + 1
left join latest l on l.account = s.account
where d.category not in ('DEFICIENCY', 'CHARGE-OFF') and d.deal_level_name in ('NORTHWIND_S1', 'NORTHWIND_PRIME') group by all
"""
