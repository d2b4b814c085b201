"""Refinance screening: proposed product, rate and points by ordered
overwrite rules, amount financed, implied payment and savings.

Everything is a per-row column expression over the latest daily snapshot
joined to the account master, so the whole screen is one scan, one join and
(for the sorted report) one range-partitioned sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import lit_date, month_diff
from ledgerloom.functions.finance import amortized_payment as payment_expr
from ledgerloom.functions.rules import overwrite_rules
from ledgerloom.functions.text import eq_blind, fold
from ledgerloom.operators.panel import distinct_panel, lookback_count, month_streak, snapshot_at
from ledgerloom.plans.common import ACTIVE_CODES, is_current, performing_deals
from ledgerloom.sources.tables import Tables


@dataclass(frozen=True)
class MarketRates:
    """Offered rates and points (percent) by product."""
    rate_30: float = 6.875
    points_30: float = 0.7
    rate_15: float = 6.125
    points_15: float = 0.6
    rate_arm: float = 6.5
    points_arm: float = 0.5


PLACEHOLDER = 1.11  # value a proposed rate or points keeps when no rule applies


def interest_type() -> Column:
    """Fixed when there is no ARM contract or the rate is frozen ('M'); else ARM."""
    fixed = (F.col("arm_contract_number").isNull() | (F.col("arm_contract_number") == 0)
             | F.coalesce(eq_blind("rate_freeze_code", "M"), F.lit(False)))
    return F.when(fixed, F.lit("Fixed")).otherwise(F.lit("ARM"))


def proposed_term() -> Column:
    years = F.floor(F.col("term") / 12)
    return F.when(years.between(1, 20), F.lit(15)).when(years >= 21, F.lit(30)).cast("int")


def fill_rate_and_points(df: DataFrame, rates: MarketRates = MarketRates()) -> DataFrame:
    """Ordered overwrite of proposed_rate and proposed_points (decimal(6,3)),
    starting from the placeholder; later rules see earlier results."""
    arm = fold("interest_type") == "arm"
    fixed = fold("interest_type") == "fixed"
    t = F.col("proposed_term")
    rate_rules = [(arm, rates.rate_arm), (fixed & (t == 30), rates.rate_30), (fixed & (t == 15), rates.rate_15)]
    point_rules = [(arm, rates.points_arm), (fixed & (t == 30), rates.points_30), (fixed & (t == 15), rates.points_15)]
    start = F.lit(PLACEHOLDER)
    return (df.withColumn("proposed_rate", overwrite_rules(start, [(c, F.lit(v)) for c, v in rate_rules],
                                                           "decimal(6,3)"))
            .withColumn("proposed_points", overwrite_rules(start, [(c, F.lit(v)) for c, v in point_rules],
                                                           "decimal(6,3)")))


def with_refi_terms(df: DataFrame, rates: MarketRates = MarketRates()) -> DataFrame:
    """Add original/proposed term, product, rate, points, closing costs,
    amount financed and implied payment."""
    out = (df.withColumn("original_term", F.floor(F.col("term") / 12).cast("int"))
           .withColumn("proposed_term", proposed_term())
           .withColumn("interest_type", interest_type()))
    out = fill_rate_and_points(out, rates)
    bal = F.col("principal_balance")
    out = out.withColumn("closing_costs", (bal * F.lit(0.015).cast("decimal(4,3)")).cast("int"))
    out = out.withColumn("refi_total", (bal.cast("long") + F.col("closing_costs").cast("long")
                                        + (bal * F.col("proposed_points") / 100).cast("long")))
    months = F.col("proposed_term") * 12
    return out.withColumn("implied_payment", payment_expr("refi_total", "proposed_rate", months))


def _latest_first_liens(t: Tables, as_of=None) -> DataFrame:
    d = snapshot_at(t.loan_daily, "run_date", as_of)
    g = t.loan_general.select("account", "maturity_date", "term", "prop_state", "arm_contract_number",
                              "rate_freeze_code")
    return d.where(F.col("lien_position") == 1).join(g, "account", "inner")


def refi_candidates_report(spark: SparkSession, base_dir: str, scoring_date: dt.date | None = None,
                           states: Sequence[str] = ("CA", "NY"), rates: MarketRates = MarketRates()) -> DataFrame:
    """First-lien performing loans on the scoring date (default the latest
    daily snapshot) screened for refinance, largest balance first."""
    t = Tables(spark, base_dir)
    d = _latest_first_liens(t, scoring_date)
    d = d.where(F.col("close_code").isin(*ACTIVE_CODES)
                & ~F.col("overall_mba").isin("REO", "Foreclosure", "Bankruptcy")
                & (F.col("fico") >= 650) & (F.col("maturity_date") > F.col("run_date"))
                & F.upper(F.trim(F.col("prop_state"))).isin([s.upper() for s in states]))
    d = d.join(performing_deals(t.deal_names), "investor_code", "left_semi")
    d = with_refi_terms(d, rates).where(F.col("proposed_term").isNotNull())
    out = d.select("account", "principal_balance", "closing_costs", "original_term", "proposed_term",
                   "interest_type", "proposed_rate", "proposed_points", "refi_total", "implied_payment",
                   (F.col("implied_payment") - F.col("pi_constant")).cast("decimal(18,2)").alias("payment_change"),
                   "fico", "prop_state")
    return out.orderBy(F.desc("principal_balance"), F.asc("account"))


def refi_offer_list(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """Refinance candidates whose payment would fall and who are current, with
    months current in a row and months 90 or more days late, largest balance first.

    History ends at the month end before the scoring date; earlier rows count
    only while the loan was active."""
    t = Tables(spark, base_dir)
    last = t.loan_daily.agg(F.last_day(F.add_months(F.max("run_date"), -1))).scalar()
    rows = t.loan_month.select("account", "run_date", "close_code", "mba_payments_due")
    rows = rows.where((F.col("run_date") <= last) & (F.col("run_date") > F.last_day(F.add_months(last, -months))))
    rows = distinct_panel(rows.where((F.col("run_date") == last) | F.col("close_code").isin(*ACTIVE_CODES)))
    rows = month_streak(rows, "account", "run_date", is_current(), months, "consecutive_current")
    rows = lookback_count(rows, "account", "run_date", F.col("mba_payments_due") >= 3, months, "months_90_late")
    history = rows.where((F.col("run_date") == last) & (F.col("consecutive_current") >= 1)).select("account", "consecutive_current", "months_90_late")
    out = refi_candidates_report(spark, base_dir).where("payment_change < 0").join(history, "account")
    return out.select("account", "principal_balance", "proposed_term", "interest_type", "proposed_rate", "refi_total", "implied_payment",
                      "payment_change", "fico", "consecutive_current", "months_90_late").orderBy(F.desc("principal_balance"), "account")


def refi_candidates_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refinance candidates per state: loans and balance, and those whose payment would fall."""
    saves, balance = F.col("payment_change") < 0, F.col("principal_balance")
    total = lambda x, name: F.sum(F.coalesce(x, F.lit(0))).cast("decimal(28,2)").alias(name)
    return refi_candidates_report(spark, base_dir).groupBy(F.upper(F.trim("prop_state")).alias("prop_state")).agg(
        F.count("*").alias("candidates"), total(balance, "balance"), F.count_if(saves).alias("saving_loans"), total(F.when(saves, balance), "saving_balance"))


def refi_payment_screen(spark: SparkSession, base_dir: str, rates: MarketRates = MarketRates()) -> DataFrame:
    """All first-lien active loans whose refinanced payment would be lower."""
    t = Tables(spark, base_dir)
    d = _latest_first_liens(t).where(F.col("close_code").isin(*ACTIVE_CODES) & F.col("term").isNotNull()
                                     & F.col("maturity_date").isNotNull())
    d = with_refi_terms(d, rates).where(F.col("proposed_term").isNotNull())
    d = d.withColumn("savings", (F.col("pi_constant") - F.col("implied_payment")).cast("decimal(18,2)"))
    return d.where(F.col("savings") > 0).select(
        "account", "principal_balance", "pi_constant", "proposed_term", "interest_type", "proposed_rate",
        "refi_total", "implied_payment", "savings")


def proposed_rate_fill(spark: SparkSession, base_dir: str, rates: MarketRates = MarketRates()) -> DataFrame:
    """Proposed rate and points per first-lien loan in the latest snapshot."""
    d = _latest_first_liens(Tables(spark, base_dir))
    d = d.withColumn("proposed_term", proposed_term()).withColumn("interest_type", interest_type())
    return fill_rate_and_points(d, rates).select("account", "interest_type", "proposed_term", "proposed_rate",
                                                 "proposed_points")


def amortized_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level payment from balance, note rate and months to maturity, and its
    difference from the scheduled payment, for the latest snapshot."""
    t = Tables(spark, base_dir)
    d = snapshot_at(t.loan_daily, "run_date").join(t.loan_general.select("account", "maturity_date"), "account")
    n = month_diff("run_date", "maturity_date")
    n = F.when(n >= 1, n)
    d = d.withColumn("remaining_months", n.cast("int"))
    d = d.withColumn("payment", payment_expr("principal_balance", "note_rate", "remaining_months"))
    return d.select("account", "remaining_months", "payment",
                    (F.col("payment") - F.col("pi_constant")).cast("decimal(18,2)").alias("diff"))


_REFI_COLS = """
  cast(floor(g.term / 12) as int) as original_term,
  case when floor(g.term / 12) between 1 and 20 then 15 when floor(g.term / 12) >= 21 then 30 end as proposed_term,
  case when g.arm_contract_number is null or g.arm_contract_number = 0 or lower(rtrim(g.rate_freeze_code)) = 'm'
       then 'Fixed' else 'ARM' end as interest_type"""

_REFI_CALC = """
r as (select b.*,
  case when interest_type = 'ARM' then 6.5 when proposed_term = 30 then 6.875 when proposed_term = 15 then 6.125
       else 1.11 end::decimal(6,3) as proposed_rate,
  case when interest_type = 'ARM' then 0.5 when proposed_term = 30 then 0.7 when proposed_term = 15 then 0.6
       else 1.11 end::decimal(6,3) as proposed_points,
  trunc(principal_balance * 0.015)::int as closing_costs from b where proposed_term is not null),
f as (select r.*, trunc(principal_balance)::bigint + closing_costs + trunc(principal_balance * proposed_points / 100)::bigint
        as refi_total from r),
p as (select f.*, round(refi_total * (proposed_rate / 1200.0) / (1 - pow(1 + proposed_rate / 1200.0,
        -12.0 * proposed_term)), 2)::decimal(18,2) as implied_payment from f)"""

REFI_CANDIDATES_REPORT_SQL = """
with b as (select d.*, g.prop_state, g.maturity_date, """ + _REFI_COLS + """
  from loan_daily d join loan_general g on g.account = d.account
  join deal_names n on n.investor_number = d.investor_code
  where d.run_date = (select max(run_date) from loan_daily) and d.close_code in (1, 6) and d.lien_position = 1
    and n.category not in ('DEFICIENCY', 'CHARGE-OFF') and d.overall_mba not in ('REO', 'Foreclosure', 'Bankruptcy')
    and d.fico >= 650 and g.maturity_date > d.run_date and upper(trim(g.prop_state)) in ('CA', 'NY')),""" + _REFI_CALC + """
select account, principal_balance, closing_costs, original_term, proposed_term, interest_type, proposed_rate,
  proposed_points, refi_total, implied_payment, implied_payment - pi_constant as payment_change, fico, prop_state
from p
"""

REFI_PAYMENT_SCREEN_SQL = """
with b as (select d.*, """ + _REFI_COLS + """
  from loan_daily d join loan_general g on g.account = d.account
  where d.run_date = (select max(run_date) from loan_daily) and d.close_code in (1, 6) and d.lien_position = 1
    and g.term is not null and g.maturity_date is not null),""" + _REFI_CALC + """
select account, principal_balance, pi_constant, proposed_term, interest_type, proposed_rate, refi_total,
  implied_payment, pi_constant - implied_payment as savings
from p where pi_constant - implied_payment > 0
"""

PROPOSED_RATE_FILL_SQL = """
with b as (select d.account, """ + _REFI_COLS + """
  from loan_daily d join loan_general g on g.account = d.account
  where d.run_date = (select max(run_date) from loan_daily) and d.lien_position = 1)
select account, interest_type, proposed_term,
  case when interest_type = 'ARM' then 6.5 when proposed_term = 30 then 6.875 when proposed_term = 15 then 6.125
       else 1.11 end::decimal(6,3) as proposed_rate,
  case when interest_type = 'ARM' then 0.5 when proposed_term = 30 then 0.7 when proposed_term = 15 then 0.6
       else 1.11 end::decimal(6,3) as proposed_points
from b
"""

AMORTIZED_PAYMENT_SQL = """
with b as (select d.account, d.principal_balance, d.note_rate, d.pi_constant,
             case when (year(g.maturity_date)*12+month(g.maturity_date)) - (year(d.run_date)*12+month(d.run_date)) >= 1
                  then (year(g.maturity_date)*12+month(g.maturity_date)) - (year(d.run_date)*12+month(d.run_date))
             end as n
           from loan_daily d join loan_general g on g.account = d.account
           where d.run_date = (select max(run_date) from loan_daily)),
p as (select account, cast(n as int) as remaining_months, pi_constant,
        round(case when note_rate = 0 then principal_balance::double / n
              else principal_balance::double * (note_rate / 1200.0) / (1 - pow(1 + note_rate / 1200.0, -n)) end, 2)
          ::decimal(18,2) as payment from b)
select account, remaining_months, payment, payment - pi_constant as diff from p
"""

REFI_OFFER_LIST_SQL = f"""
with c as ({REFI_CANDIDATES_REPORT_SQL}),
h as (select date_trunc('month', max(run_date))::date - 1 as last from loan_daily),
m as (select distinct account, close_code, mba_payments_due as due, datediff('month', run_date, last) as back
      from loan_month, h where run_date <= last and datediff('month', run_date, last) < 12 and (run_date = last or close_code in (1, 6))),
a as (select account, bool_or(back = 0) as present, count(*) filter (where due >= 3) as late,
        list(back order by back) filter (where due < 1) as ok from m group by account)
select c.account, principal_balance, proposed_term, interest_type, proposed_rate, refi_total, implied_payment, payment_change, fico,
  cast(len(list_filter(ok, lambda x, i: x = i - 1)) as int) as consecutive_current, cast(late as int) as months_90_late
from c join a on a.account = c.account where present and payment_change < 0 and ok[1] = 0
"""

REFI_CANDIDATES_BY_STATE_SQL = f"""
select upper(trim(prop_state)) as prop_state, count(*) as candidates, coalesce(sum(principal_balance), 0) as balance,
  count(*) filter (where payment_change < 0) as saving_loans, coalesce(sum(principal_balance) filter (where payment_change < 0), 0) as saving_balance
from ({REFI_CANDIDATES_REPORT_SQL}) group by all
"""
