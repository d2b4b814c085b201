"""Workouts of troubled loans: foreclosure sales that an agreement may stop, and whether repayment plans are kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import lit_date
from ledgerloom.functions.text import eq_blind
from ledgerloom.operators.panel import snapshot_at
from ledgerloom.plans.common import money, payment_amount
from ledgerloom.sources.tables import Tables

NOTICE_DAYS = 60  # a sale this near needs a decision now


def open_applications(lossmit_apps: DataFrame, as_of: Column) -> DataFrame:
    """account and application_id of the loss-mitigation applications whose last status up to ``as_of`` is active."""
    last = lossmit_apps.where(F.col("status_date") <= as_of).groupBy("application_id").agg(
        F.max(F.struct("status_date", "deal_id", "active_flag", "account")).alias("_last"))
    return last.where(F.col("_last.active_flag") == "Y").select("_last.account", "application_id")


def active_plans(repayment_plans: DataFrame) -> DataFrame:
    return repayment_plans.where(eq_blind("plan_status", "Active")).select("account", "plan_id", "begin_date")


def scheduled_sales(property_sales: DataFrame) -> DataFrame:
    return property_sales.where(eq_blind("sale_status", "Scheduled"))


def foreclosure_sale_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled foreclosure sales of the next 60 days on loans with an active
    repayment plan or an open loss-mitigation application.

    The few pending sales pick the accounts, so the histories of all other
    accounts are dropped before anything is grouped by account.
    """
    t = Tables(spark, base_dir)
    as_of = t.loan_daily.agg(F.max("run_date")).scalar()
    days = F.datediff("sale_date", as_of)
    sales = scheduled_sales(t.property_sales).where((days >= 0) & (days < NOTICE_DAYS)).select(
        "sale_id", "account", "sale_date", days.alias("days_left")).distinct()
    accounts = sales.select("account").distinct()
    plans = active_plans(t.repayment_plans).join(accounts, "account", "left_semi").groupBy("account").agg(F.max("plan_id").alias("plan_id"))
    applications = open_applications(t.lossmit_apps, as_of).join(accounts, "account", "left_semi").groupBy("account").agg(
        F.max("application_id").alias("application_id"))
    balances = snapshot_at(t.loan_daily.select("account", "run_date", "principal_balance"), "run_date").drop("run_date").distinct()
    out = sales.join(plans, "account", "left").join(applications, "account", "left").where("plan_id is not null or application_id is not null")
    return out.join(balances, "account", "left").select(
        "sale_id", "account", "sale_date", "days_left", "plan_id", "application_id", "principal_balance")


def received_by(needed: DataFrame, transactions: DataFrame) -> DataFrame:
    """``needed`` (account and day) with ``received``: all money the account has paid up to and on that day.

    Payments are added up per day first, so an account has at most one row a
    day however many payments it makes.
    """
    paid = transactions.distinct().groupBy("account", F.col("report_date").alias("day")).agg(F.sum(payment_amount()).alias("paid"))
    days = needed.select("account", "day", F.lit(True).alias("_needed"), F.lit(0).cast("decimal(28,2)").alias("paid")).distinct()
    both = days.unionByName(paid.join(needed.select("account").distinct(), "account", "left_semi").select(
        "account", "day", F.lit(False).alias("_needed"), money("paid")))
    w = Window.partitionBy("account").orderBy("day")  # rows of the same day count together
    return both.withColumn("received", F.sum("paid").over(w)).where("_needed").select("account", "day", "received")


def repayment_plan_performance(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Per repayment plan: the installments due up to ``as_of``, the money received for them, how many were missed, and the first of those.

    An installment is missed if the money received since the plan began doesn't
    cover all installments due by then. Installments without a date or an
    amount don't count.
    """
    t = Tables(spark, base_dir)
    plans = t.repayment_plans.distinct()
    due = plans.select("plan_id", "account", "begin_date", F.inline("installments")).where(
        (F.col("due_date") <= lit_date(as_of)) & F.col("amount").isNotNull())
    due = due.groupBy("plan_id", "account", "begin_date", F.col("due_date").alias("day")).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    due = due.withColumn("owed", F.sum("amount").over(Window.partitionBy("plan_id").orderBy("day")))

    # What an account paid before a plan began isn't for the plan.
    before = F.date_sub("begin_date", 1)
    needed = due.select("account", F.explode(F.array("day", before)).alias("day")).distinct()
    totals = received_by(needed, t.loan_transactions)
    start = totals.select("account", F.date_add("day", 1).alias("begin_date"), F.col("received").alias("_before"))
    due = due.join(totals, ["account", "day"]).join(start, ["account", "begin_date"])
    due = due.withColumn("paid", F.when(F.col("day") >= F.col("begin_date"), F.col("received") - F.col("_before")).otherwise(0))
    missed = F.col("paid") < F.col("owed")
    kept = due.groupBy("plan_id").agg(
        F.sum("n").alias("installments_due"), F.sum("amount").alias("amount_due"), F.max_by("paid", "day").alias("amount_paid"),
        F.sum(F.when(missed, F.col("n"))).alias("missed"), F.min(F.when(missed, F.col("day"))).alias("first_missed"))
    none = {"installments_due": 0, "amount_due": 0, "amount_paid": 0, "missed": 0}
    return plans.select("plan_id", "account", "plan_status").join(kept, "plan_id", "left").fillna(none).select(
        "plan_id", "account", "plan_status", F.col("installments_due").cast("int").alias("installments_due"), money("amount_due"), money("amount_paid"),
        F.col("missed").cast("int").alias("missed"), "first_missed")


FORECLOSURE_SALE_CONFLICTS_SQL = """
with s as (select max(run_date) as d from loan_daily),
p as (select distinct sale_id, account, sale_date from property_sales, s
      where lower(rtrim(sale_status)) = 'scheduled' and sale_date between d and d + 59),
a as (select * from lossmit_apps, s where status_date <= d
      qualify row_number() over (partition by application_id order by status_date desc, deal_id desc) = 1),
r as (select p.*, cast(p.sale_date - s.d as int) as days_left,
        (select max(plan_id) from repayment_plans x where x.account = p.account and lower(rtrim(x.plan_status)) = 'active') as plan_id,
        (select max(application_id) from a where a.account = p.account and a.active_flag = 'Y') as application_id,
        (select max(principal_balance) from loan_daily l where l.account = p.account and l.run_date = s.d) as principal_balance
      from p, s)
select * from r where plan_id is not null or application_id is not null
"""

REPAYMENT_PLAN_PERFORMANCE_SQL = """
with p as (select distinct * from repayment_plans),
t as (select distinct * from loan_transactions),
i as (select plan_id, account, begin_date, x.due_date, x.amount from (select plan_id, account, begin_date, unnest(installments) as x from p)
      where x.due_date <= date '2023-12-31' and x.amount is not null),
m as (select i.*, (select coalesce(sum(coalesce(int_activity, 0) + coalesce(prin_activity, 0)), 0) from t
                   where t.account = i.account and t.report_date between i.begin_date and i.due_date) as paid,
        (select sum(j.amount) from i j where j.plan_id = i.plan_id and j.due_date <= i.due_date) as owed from i)
select p.plan_id, p.account, p.plan_status, cast(count(m.amount) as int) as installments_due, coalesce(sum(m.amount), 0) as amount_due,
  coalesce(arg_max(m.paid, m.due_date), 0) as amount_paid, cast(count(*) filter (where m.paid < m.owed) as int) as missed,
  min(m.due_date) filter (where m.paid < m.owed) as first_missed
from p left join m on m.plan_id = p.plan_id group by p.plan_id, p.account, p.plan_status
"""
