"""What investors ask of the month-end panel: what each loan did, what the loans still owe, whether balances agree with posted activity, and how fast loans leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import add_month_ends, month_diff
from ledgerloom.operators.panel import distinct_panel, month_offset_value, snapshot_at
from ledgerloom.plans.common import CLOSED_CATEGORIES, FUNNEL_PAYMENT_CODES, OPEN_CODES, charge_off_codes, deal_attributes, money
from ledgerloom.sources.sinks import target_path
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import Tables

PAID_OFF_CODE = 4


def account_month_differences(loan_month: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts with a row at a month end and one month end earlier: opening and closing
    balance, principal posted in the month, and by how much the three disagree."""
    panel = distinct_panel(loan_month.select("account", "run_date", "investor_code", "principal_balance"))
    panel = month_offset_value(panel, "account", "run_date", "principal_balance", 1, "opening").where(F.col("opening").isNotNull())
    posted = transactions.distinct().groupBy("account", F.last_day("report_date").alias("run_date")).agg(F.sum("prin_activity").alias("posted"))
    both = panel.join(posted, ["account", "run_date"], "left").withColumn("posted", F.coalesce("posted", F.lit(0)))
    return both.select("account", "run_date", "investor_code", money("opening"), money("posted"), money("principal_balance").alias("closing"),
                       (F.col("principal_balance") - (F.col("opening") - F.col("posted"))).cast("decimal(28,2)").alias("difference"))


def principal_reconciliation(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Per month end and investor: does the balance move by the principal posted that month?

    Account-months that disagree are written to ``target + '_unmatched'``,
    partitioned by run_date; each run replaces that table.
    """
    t = Tables(spark, base_dir)
    path = target_path(spark, "principal_reconciliation", target, source=base_dir)
    months = account_month_differences(t.loan_month, t.loan_transactions).persist()
    unmatched = F.col("difference") != 0
    try:
        StoredTable(spark, path + "_unmatched", "run_date").replace(months.where(unmatched), whole=True)
        report = months.groupBy("run_date", "investor_code").agg(
            F.count("*").alias("loans"), *(F.sum(x).cast("decimal(28,2)").alias(name) for x, name in (
                ("opening", "opening_balance"), ("posted", "principal_posted"), ("closing", "closing_balance"), ("difference", "difference"))),
            F.count_if(unmatched).alias("unmatched_loans"))
        table = StoredTable(spark, path, "run_date")
        table.replace(report, level=False, whole=True)
    finally:
        months.unpersist()
    return table.read()


def annual(monthly: str) -> Column:
    """The yearly share that leaves if this share leaves every month."""
    return 1 - F.pow(1 - F.col(monthly), F.lit(12))


def prepay_default_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month end and deal level: the share of the pool's balance that was paid off or charged off since the month end before.

    Successive month ends are those that the panel has, so a month that was
    never loaded joins the one after it. Each account reads its own next row.
    """
    t = Tables(spark, base_dir)
    panel = distinct_panel(t.loan_month.select("account", "run_date", "investor_code", "close_code", "principal_balance"))
    ends = t.loan_month.select("run_date").distinct()
    ends = ends.withColumn("_next", F.lead("run_date").over(Window.orderBy("run_date")))  # one row per month
    w = Window.partitionBy("account").orderBy("run_date")
    panel = panel.withColumn("_later", F.lead(F.struct("run_date", "close_code", "investor_code")).over(w)).where(F.col("close_code").isin(*OPEN_CODES))
    deals = deal_attributes(t.deal_names.where(~F.col("category").isin(*CLOSED_CATEGORIES)), "deal_level_name")
    pool = panel.join(F.broadcast(ends.where("_next is not null")), "run_date").join(deals, "investor_code")
    there = F.col("_later.run_date") == F.col("_next")
    pool = pool.withColumn("_investor", F.when(there, F.col("_later.investor_code")))
    pool = pool.join(charge_off_codes(t.deal_names).select(F.col("investor_code").alias("_investor"), F.lit(True).alias("_charged_off")), "_investor", "left")
    paid = F.coalesce(there & (F.col("_later.close_code") == PAID_OFF_CODE), F.lit(False))
    lost = ~paid & F.col("_charged_off").isNotNull()
    out = pool.groupBy(F.col("_next").alias("run_date"), "deal_level_name").agg(
        F.count("*").alias("loans"), F.sum("principal_balance").cast("decimal(28,2)").alias("balance"),
        *(F.sum(F.when(hit, F.col("principal_balance")).otherwise(0)).cast("decimal(28,2)").alias(name) for hit, name in (
            (paid, "paid_off_balance"), (lost, "charged_off_balance"))))
    share = lambda x: F.when(F.col("balance") != 0, F.col(x).cast("double") / F.col("balance").cast("double"))
    out = out.withColumns({"smm": share("paid_off_balance"), "mdr": share("charged_off_balance")})
    return out.select("run_date", "deal_level_name", "loans", "balance", "paid_off_balance", "charged_off_balance",
                      "smm", annual("smm").alias("cpr"), "mdr", annual("mdr").alias("cdr"))



def contractual_cashflows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest and principal that each deal's open loans owe in every month until they mature, if all pay as agreed.

    A level-payment schedule is proportional to its balance, so loans of one
    deal with the same rate and months left are added up before their months
    are written out: the schedules grow with the kinds of loans, not with loans.
    """
    t = Tables(spark, base_dir)
    deals = deal_attributes(t.deal_names.where(~F.col("category").isin(*CLOSED_CATEGORIES)), "deal_level_name")
    loans = snapshot_at(t.loan_month.select("account", "run_date", "investor_code", "close_code", "principal_balance", "note_rate"), "run_date").distinct()
    loans = loans.where(F.col("close_code").isin(*OPEN_CODES) & (F.col("principal_balance") > 0) & F.col("note_rate").isNotNull())
    loans = loans.join(t.loan_general.select("account", "maturity_date").distinct(), "account").withColumn("n", month_diff("run_date", "maturity_date"))
    kinds = loans.where("n >= 1").join(deals, "investor_code").groupBy("deal_level_name", "run_date", "note_rate", "n").agg(
        F.count("*").alias("loans"), F.sum("principal_balance").cast("double").alias("balance"))

    rate = F.col("note_rate").cast("double") / 1200
    growth = F.log1p(rate)
    # The share of the balance that is still owed with so many payments to come.
    owed = lambda left: F.when(rate == 0, left / F.col("n")).otherwise(F.expm1(-growth * left) / F.expm1(-growth * F.col("n")))
    months = kinds.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n")))).withColumn("pay_month", add_month_ends("run_date", F.col("k")))
    left = F.col("n") - F.col("k")
    months = months.withColumns({"opening": F.col("balance") * owed(left + 1), "closing": F.col("balance") * owed(left)})
    return months.groupBy("deal_level_name", "pay_month").agg(
        F.sum("loans").alias("loans"), F.sum("opening").alias("opening_balance"), F.sum(rate * F.col("opening")).alias("interest"),
        F.sum(F.col("opening") - F.col("closing")).alias("principal"))


def pay_character(due: str = "mba_payments_due") -> Column:
    """A month of a pay string: payments due, 9 for nine or more, X if unknown."""
    return F.when(F.col(due).isNull(), F.lit("X")).otherwise(F.least(F.col(due), F.lit(9)).cast("string"))


def loan_tape(t: Tables, months: int = 12) -> DataFrame:
    """A line for each account in the latest month of the panel, with its pay string over ``months`` months, oldest first."""
    latest = t.loan_month.agg(F.max("run_date")).scalar()
    back = month_diff("run_date", latest)
    panel = t.loan_month.where(F.col("run_date") > add_month_ends(latest, F.lit(-months)))
    # Rows of one account and month are copies, so a maximum per month is exact and is taken before the shuffle.
    line = F.struct("investor_code", "close_code", "overall_mba", "principal_balance")
    accounts = panel.groupBy("account").agg(F.max(F.when(back == 0, line)).alias("_line"), F.concat(*(
        F.coalesce(F.max(F.when(back == i, pay_character())), F.lit("-")) for i in reversed(range(months)))).alias("pay_string"))
    paid = t.loan_transactions.where(F.col("tran_code").isin(*FUNNEL_PAYMENT_CODES) & (F.col("int_activity") > 0) & (F.col("report_date") <= latest))
    out = accounts.where(F.col("_line").isNotNull()).select("account", "_line.*", "pay_string")
    out = out.join(deal_attributes(t.deal_names, "client_name"), "investor_code", "left").join(
        t.loan_general.select("account", F.upper(F.rtrim("prop_state")).alias("prop_state"), "maturity_date"), "account", "left").join(
        paid.groupBy("account").agg(F.max("report_date").alias("last_payment")), "account", "left")
    return out.select("investor_code", "account", "client_name", "close_code", "overall_mba", "principal_balance", "prop_state", "maturity_date", "pay_string", "last_payment")


def investor_loan_tape(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the latest month's loan tape, in a part for each investor, and return it.

    Each month has a table of its own: a rerun replaces that month's tape as a
    whole, and those of other months stay.
    """
    t = Tables(spark, base_dir)
    month = t.loan_month.agg(F.max("run_date")).first()[0]
    table = StoredTable(spark, target_path(spark, "investor_loan_tape", target, source=base_dir) + f"/month={month}", "investor_code")
    table.replace(loan_tape(t), whole=True)
    return table.read()


CONTRACTUAL_CASHFLOWS_SQL = """
with l as (select distinct account, run_date, investor_code, principal_balance::double as b, note_rate::double / 1200 as r from loan_month
           where run_date = (select max(run_date) from loan_month) and close_code in (1, 6, 9) and principal_balance > 0 and note_rate is not null),
x as (select d.deal_level_name, l.*, datediff('month', l.run_date, g.maturity_date) as n from l join loan_general g using (account)
      join deal_names d on d.investor_number = l.investor_code and d.category not in ('DEFICIENCY', 'CHARGE-OFF') where g.maturity_date is not null),
p as (select *, unnest(range(1, n + 1)) as k, case when r = 0 then b / n else b * r / (1 - pow(1 + r, -n)) end as pay from x where n >= 1),
o as (select *, case when r = 0 then b - (k - 1) * pay else b * pow(1 + r, k - 1) - pay * (pow(1 + r, k - 1) - 1) / r end as owed from p)
select deal_level_name, last_day(date_trunc('month', run_date)::date + to_months(cast(k as int))) as pay_month, count(*) as loans,
  sum(owed) as opening_balance, sum(owed * r) as interest, sum(pay - owed * r) as principal
from o group by all
"""

INVESTOR_LOAN_TAPE_SQL = """
with r as (select max(run_date) as d from loan_month),
m as (select distinct account, run_date, investor_code, close_code, overall_mba, principal_balance, mba_payments_due from loan_month),
k as (select i, last_day(d - to_months(i)) as run_date from r, range(0, 12) t(i))
select m.investor_code, m.account, n.client_name, m.close_code, m.overall_mba, m.principal_balance, upper(rtrim(g.prop_state)) as prop_state, g.maturity_date,
  (select string_agg(case when h.account is null then '-' when h.mba_payments_due is null then 'X' when h.mba_payments_due > 9 then '9'
     else h.mba_payments_due::varchar end, '' order by k.i desc) from k left join m h on h.run_date = k.run_date and h.account = m.account) as pay_string,
  (select max(report_date) from loan_transactions t where t.account = m.account and t.report_date <= r.d and t.int_activity > 0
     and tran_code in ('AP','GP','PA','PR','PT','RP','RRN','SR','SRA','SRL','SWA','SWP','CWA','CWP')) as last_payment
from m join r on m.run_date = r.d left join deal_names n on n.investor_number = m.investor_code left join loan_general g on g.account = m.account
"""

PRINCIPAL_RECONCILIATION_SQL = """
with m as (select distinct account, run_date, investor_code, principal_balance from loan_month),
p as (select account, last_day(report_date) as run_date, sum(coalesce(prin_activity, 0)) as posted
      from (select distinct * from loan_transactions) group by all),
d as (select m.run_date, m.investor_code, o.principal_balance as opening, coalesce(p.posted, 0) as posted, m.principal_balance as closing
      from m join m o on o.account = m.account and o.run_date = last_day(m.run_date - interval 1 month)
      left join p on p.account = m.account and p.run_date = m.run_date)
select run_date, investor_code, count(*) as loans, sum(opening) as opening_balance, sum(posted) as principal_posted,
  sum(closing) as closing_balance, sum(closing - opening + posted) as difference,
  count(*) filter (where closing - opening + posted <> 0) as unmatched_loans
from d group by all
"""

PREPAY_DEFAULT_SPEEDS_SQL = """
with m as (select distinct account, run_date, investor_code, close_code, principal_balance from loan_month),
e as (select a.run_date as p, min(b.run_date) as m from (select distinct run_date from m) a
      join (select distinct run_date from m) b on b.run_date > a.run_date group by all),
x as (select e.m as run_date, d.deal_level_name, a.principal_balance as bal, b.close_code = 4 as paid,
        coalesce(b.close_code <> 4 and c.category = 'CHARGE-OFF', false) as lost
      from m a join e on e.p = a.run_date join deal_names d on d.investor_number = a.investor_code
      left join m b on b.account = a.account and b.run_date = e.m left join deal_names c on c.investor_number = b.investor_code
      where a.close_code in (1, 6, 9) and d.category not in ('DEFICIENCY', 'CHARGE-OFF')),
s as (select run_date, deal_level_name, count(*) as loans, sum(bal) as balance, coalesce(sum(bal) filter (where paid), 0) as paid_off_balance,
        coalesce(sum(bal) filter (where lost), 0) as charged_off_balance from x group by all)
select *, case when balance <> 0 then paid_off_balance::double / balance::double end as smm,
  case when balance <> 0 then 1 - pow(1 - paid_off_balance::double / balance::double, 12) end as cpr,
  case when balance <> 0 then charged_off_balance::double / balance::double end as mdr,
  case when balance <> 0 then 1 - pow(1 - charged_off_balance::double / balance::double, 12) end as cdr
from s
"""
