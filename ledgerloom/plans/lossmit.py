"""Loss-mitigation pipeline: current status per application and the latest
denial reason per account.

"Latest" is a grouped max over an ordering struct (status date, then deal
id, ...), which Spark combines map-side, so an application or account with a
long status history never has to be sorted whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import lit_date
from ledgerloom.functions.text import eq_blind
from ledgerloom.operators.events import last_runs
from ledgerloom.operators.panel import snapshot_at
from ledgerloom.plans.common import deal_attributes
from ledgerloom.sources.tables import Tables


def lossmit_current_status(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2023, 12, 29)) -> DataFrame:
    """Latest status row per application on or before ``as_of`` (ties: the
    largest deal id) and days the application has been open."""
    a = Tables(spark, base_dir).lossmit_apps.where(F.col("status_date") <= lit_date(as_of))
    cols = ["account", "package_status", "package_result", "active_flag", "app_start_date"]
    best = a.groupBy("application_id").agg(F.max(F.struct("status_date", "deal_id", *cols)).alias("_m"))
    return best.select("application_id", "_m.account", "_m.package_status", "_m.package_result", "_m.status_date",
                       "_m.active_flag", "_m.app_start_date",
                       F.datediff(lit_date(as_of), F.col("_m.app_start_date")).alias("days_open"))


AGE_BANDS = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, 1 << 30)}


def lossmit_pipeline_aging(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2023, 12, 29)) -> DataFrame:
    """Applications per status and active flag at ``as_of``, by how long they
    have had that status without a break."""
    a = Tables(spark, base_dir).lossmit_apps.where(F.col("status_date") <= lit_date(as_of))
    a = a.select("application_id", "deal_id", "status_date", "package_status", "active_flag").distinct()
    last = last_runs(a, ["application_id"], ["status_date", "deal_id"], "package_status", "_since")
    days = F.datediff(lit_date(as_of), "_since")
    return last.groupBy("package_status", "active_flag").agg(
        F.count("*").alias("applications"), *(F.count_if(days.between(*band)).alias(name) for name, band in AGE_BANDS.items()),
        F.max(days).alias("longest_days"))


def denial_reason_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: its latest application and the reason on that
    application's latest sent denial ('Unknown' when there is none or
    its reason is null)."""
    a = Tables(spark, base_dir).lossmit_apps
    latest_app = a.groupBy("account").agg(F.max("application_id").alias("application_id"))
    denied = a.where(F.coalesce(eq_blind("package_result", "Denied"), F.lit(False))
                     & F.col("denial_sent_date").isNotNull())
    best = denied.groupBy("account", "application_id").agg(
        F.max(F.struct("deal_id", "denial_id", "denial_reason")).alias("_d"))
    j = latest_app.join(best, ["account", "application_id"], "left")
    return j.select("account", "application_id", F.col("_d").isNotNull().alias("denied"),
                    F.coalesce(F.col("_d.denial_reason"), F.lit("Unknown")).alias("denial_reason"))


def latest_daily_snapshot(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily panel's latest snapshot (on or before ``as_of``) with deal
    category, level and client attached (null for unknown codes)."""
    t = Tables(spark, base_dir)
    d = snapshot_at(t.loan_daily, "run_date", as_of)
    d = d.join(deal_attributes(t.deal_names, "category", "deal_level_name", "client_name"), "investor_code", "left")
    return d.select("account", "run_date", "investor_code", "close_code", "overall_mba", "principal_balance",
                    "mba_payments_due", "uncoll_late_fee", "category", "deal_level_name", "client_name")


LOSSMIT_CURRENT_STATUS_SQL = """
select application_id, account, package_status, package_result, status_date, active_flag, app_start_date,
  cast(date '2023-12-29' - app_start_date as int) as days_open
from (select *, row_number() over (partition by application_id order by status_date desc, deal_id desc) as rn
      from (select distinct * from lossmit_apps where status_date <= date '2023-12-29'))
where rn = 1
"""

DENIAL_REASON_LATEST_SQL = """
with la as (select account, max(application_id) as application_id from lossmit_apps group by account),
d as (select a.account, a.application_id, a.denial_reason,
        row_number() over (partition by a.account order by a.deal_id desc, a.denial_id desc) as rn
      from lossmit_apps a join la using (account, application_id)
      where lower(rtrim(a.package_result)) = 'denied' and a.denial_sent_date is not null)
select la.account, la.application_id, d.account is not null as denied,
  coalesce(d.denial_reason, 'Unknown') as denial_reason
from la left join d on d.account = la.account and d.rn = 1
"""

LATEST_DAILY_SNAPSHOT_SQL = """
select d.account, d.run_date, d.investor_code, d.close_code, d.overall_mba, d.principal_balance,
  d.mba_payments_due, d.uncoll_late_fee, n.category, n.deal_level_name, n.client_name
from loan_daily d left join deal_names n on n.investor_number = d.investor_code
where d.run_date = (select max(run_date) from loan_daily)
"""

LOSSMIT_PIPELINE_AGING_SQL = """
with a as (select *, row_number() over (partition by application_id order by status_date desc, deal_id desc) as back
           from (select distinct * from lossmit_apps where status_date <= date '2023-12-29')),
l as (select * from a where back = 1),
s as (select l.application_id, l.package_status, l.active_flag, date '2023-12-29' - (
        select min(r.status_date) from a r where r.application_id = l.application_id and r.back < coalesce(
          (select min(x.back) from a x where x.application_id = l.application_id and x.package_status is distinct from l.package_status), 1000000)) as days
      from l)
select package_status, active_flag, count(*) as applications, count(*) filter (where days <= 30) as days_0_30,
  count(*) filter (where days between 31 and 60) as days_31_60, count(*) filter (where days between 61 and 90) as days_61_90,
  count(*) filter (where days > 90) as days_over_90, cast(max(days) as int) as longest_days
from s group by all
"""
