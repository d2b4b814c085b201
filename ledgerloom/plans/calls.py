"""Call-centre effort: per-account month effort, reach by department,
approximate distinct callers, and calls and panels aligned on business days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import calendar_covering, month_business_ends
from ledgerloom.operators.events import as_of_last
from ledgerloom.sources.tables import Tables


def agent_directory(employees: DataFrame) -> DataFrame:
    """One row per network id (the call log's agent id); if an id is listed
    twice the most recently numbered employee wins."""
    return employees.groupBy(F.col("network_id").alias("agent_id")).agg(
        F.max_by("full_name", "employee_id").alias("employee_name"),
        F.max_by("department", "employee_id").alias("department"))


def call_month_effort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and call month: dials, dialed flag, outbound right-party
    contacts, reached flag, inbound calls and call rows (all rows as loaded).
    Partial aggregation runs map-side, so the unmatched account 0 and other
    hot accounts are combined before the shuffle."""
    c = Tables(spark, base_dir).call_log
    agg = c.groupBy("account", F.last_day("call_date").alias("call_month")).agg(
        F.sum("attempt").cast("long").alias("dials"),
        F.count(F.when((F.col("right_party_contact") == 1) & (F.col("call_type") == "OUTBOUND"), 1))
        .alias("outbound_rpc"),
        F.sum("offered").cast("long").alias("inbound"), F.count(F.lit(1)).alias("calls"))
    return agg.select("account", "call_month", "dials",
                      F.when(F.col("dials") > 0, 1).otherwise(0).cast("int").alias("dialed"), "outbound_rpc",
                      F.when(F.col("outbound_rpc") > 0, 1).otherwise(0).cast("int").alias("reached"),
                      "inbound", "calls")


CHUNK_DAYS = 28  # of an account's calls that are read together, with the days before them that matter


def call_frequency_violations(spark: SparkSession, base_dir: str, days: int = 7, most: int = 7) -> DataFrame:
    """Dials beyond the ``most`` allowed in ``days`` days, or made within ``days`` days after a conversation with the borrower.

    The days are the dial's own and those before it. An account's calls are cut
    into chunks of time that also hold the days before their first, so a number
    dialed very often is spread over many tasks.
    """
    calls = Tables(spark, base_dir).call_log.where((F.col("account") != 0) & ((F.col("attempt") == 1) | (F.col("right_party_contact") == 1))).distinct()
    day = F.unix_date("call_date")
    chunk = lambda x: F.floor(x / CHUNK_DAYS)
    calls = calls.select("account", "call_start", "agent_id", day.alias("_day"), (F.col("attempt") == 1).alias("_dial"), (F.col("right_party_contact") == 1).alias("_talk"))
    calls = calls.withColumn("_chunk", F.explode(F.sequence(chunk(F.col("_day")), chunk(F.col("_day") + days - 1))))

    key = Window.partitionBy("account", "_chunk")
    dials = F.count_if("_dial")
    so_far, too_old = dials.over(key.orderBy("call_start").rangeBetween(Window.unboundedPreceding, 0)), dials.over(key.orderBy("_day").rangeBetween(Window.unboundedPreceding, -days))
    talk = F.expr("""max(if(_talk, call_start, null)) over (partition by account, _chunk order by call_start
                     range between unbounded preceding and interval '0.000001' second preceding)""")
    calls = calls.withColumns({"_so_far": so_far, "last_talk": talk}).withColumn("dials_7", F.col("_so_far") - too_old)
    recent = F.unix_date(F.to_date("last_talk")) > F.col("_day") - days
    calls = calls.where(F.col("_dial") & (F.col("_chunk") == chunk(F.col("_day")))).withColumn("last_talk", F.when(recent, F.col("last_talk")))
    return calls.where((F.col("dials_7") > most) | F.col("last_talk").isNotNull()).select("account", "call_start", "agent_id", "dials_7", "last_talk")


CALL_FREQUENCY_VIOLATIONS_SQL = """
with c as (select distinct * from call_log where account <> 0),
d as (select c.account, c.call_start, c.agent_id,
        (select count(*) from c x where x.account = c.account and x.attempt = 1 and x.call_date between c.call_date - 6 and c.call_date and x.call_start <= c.call_start) as dials_7,
        (select max(x.call_start) from c x where x.account = c.account and x.right_party_contact = 1 and x.call_date between c.call_date - 6 and c.call_date
           and x.call_start < c.call_start) as last_talk
      from c where c.attempt = 1)
select * from d where dials_7 > 7 or last_talk is not null
"""


def distinct_reached_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts reached by a right-party contact per call month and
    agent department ('Unknown' for unknown agents or departments)."""
    t = Tables(spark, base_dir)
    c = t.call_log.where((F.col("right_party_contact") == 1) & (F.col("account") != 0))
    c = c.join(agent_directory(t.employees), "agent_id", "left")
    dept = F.coalesce(F.col("department"), F.lit("Unknown"))
    return c.groupBy(F.last_day("call_date").alias("call_month"), dept.alias("department")).agg(
        F.countDistinct("account").alias("accounts"), F.count(F.lit(1)).alias("calls"))


def approx_distinct_callers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts called per day and per month
    (HyperLogLog++ sketches merged map-side; about 1% standard error) with
    exact call counts.  Each call feeds both a day and a month bucket in one
    aggregation, so the call log is scanned once."""
    c = Tables(spark, base_dir).call_log.where(F.col("account") != 0).select("account", "call_date")
    periods = F.array(F.struct(F.lit("day").alias("period_type"), F.col("call_date").alias("period_start")),
                      F.struct(F.lit("month").alias("period_type"), F.trunc("call_date", "MM").alias("period_start")))
    e = c.select("account", F.explode(periods).alias("p")).select("account", "p.*")
    return e.groupBy("period_type", "period_start").agg(
        F.approx_count_distinct("account", rsd).alias("distinct_accounts"), F.count(F.lit(1)).alias("calls"))


def _dialable(prefix: str = "") -> F.Column:
    flags = [F.col(prefix + c) == "Y" for c in ("uncontrollable_reason", "high_risk_flag", "bad_phone_number")]
    any_y = F.coalesce(flags[0], F.lit(False)) | F.coalesce(flags[1], F.lit(False)) | F.coalesce(flags[2], F.lit(False))
    return F.when(any_y, F.lit("Nondialable")).otherwise(F.lit("Dialable"))


def align_month_end_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month-end panel row joined to the daily-panel row of its month's
    last business day (holiday-aware calendar, broadcast: its size is the
    number of days spanned, not the number of rows)."""
    t = Tables(spark, base_dir)
    lm = t.loan_month.select("account", "run_date", "principal_balance").dropDuplicates(["account", "run_date"])
    cal = month_business_ends(calendar_covering(t.loan_month, "run_date"))
    lm = lm.join(F.broadcast(cal), F.last_day("run_date") == F.col("month_end"), "inner")
    d = t.loan_daily.select("account", F.col("run_date").alias("last_business_day"),
                            F.col("principal_balance").alias("daily_balance"), "uncontrollable_reason",
                            "high_risk_flag", "bad_phone_number")
    d = d.join(F.broadcast(cal.select("last_business_day")), "last_business_day", "left_semi")
    j = lm.join(d, ["account", "last_business_day"], "inner")
    return j.select("account", "run_date", F.col("last_business_day").alias("business_date"), "principal_balance",
                    "daily_balance", _dialable().alias("dialable"))


def call_prior_day_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct matched call joined to the account's daily-panel state on
    the business day before the call date."""
    t = Tables(spark, base_dir)
    calls = t.call_log.where(F.col("account") != 0).distinct()
    cal = calendar_covering(t.call_log, "call_date").select(F.col("cal_date").alias("call_date"),
                                                           F.col("prior_business_day").alias("prior_day"))
    calls = calls.join(F.broadcast(cal), "call_date", "inner")
    d = t.loan_daily.select("account", F.col("run_date").alias("prior_day"), "mba_payments_due", "uncoll_late_fee",
                            "close_code")
    j = calls.join(d, ["account", "prior_day"], "inner")
    return j.select("account", "call_start", "agent_id", "call_description", "prior_day", "mba_payments_due",
                    "uncoll_late_fee", "close_code")


def days_since_last_rpc(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each daily-panel row: latest right-party-contact date from the
    call log on or before the run date, days since it, days since the
    exception feed's own last-RPC date, and whether the two agree.

    An as-of lookup: calls are first reduced to distinct (account, day), then
    stacked with the panel rows per account and the last call day carried
    forward; nothing is paired row by row.
    """
    t = Tables(spark, base_dir)
    d = t.loan_daily.select("account", "run_date", "last_rpc_date")
    rpc = (t.call_log.where(F.col("right_party_contact") == 1).select("account", "call_date").distinct())
    j = as_of_last(d, rpc, ["account"], "run_date", "call_date", "call_date", "last_rpc_call")
    dfc = F.datediff("run_date", "last_rpc_call")
    dff = F.datediff("run_date", "last_rpc_date")
    return j.select("account", "run_date", "last_rpc_call", dfc.alias("days_from_calls"),
                    dff.alias("days_from_feed"), F.coalesce(dfc == dff, F.lit(False)).alias("agree"))


CALL_MONTH_EFFORT_SQL = """
select account, last_day(call_date) as call_month, sum(attempt) as dials,
  case when sum(attempt) > 0 then 1 else 0 end as dialed,
  count(*) filter (where right_party_contact = 1 and call_type = 'OUTBOUND') as outbound_rpc,
  case when count(*) filter (where right_party_contact = 1 and call_type = 'OUTBOUND') > 0 then 1 else 0 end
    as reached,
  sum(offered) as inbound, count(*) as calls
from call_log group by all
"""

DISTINCT_REACHED_ACCOUNTS_SQL = """
with e as (select network_id, arg_max(department, employee_id) as department from employees group by network_id)
select last_day(c.call_date) as call_month, coalesce(e.department, 'Unknown') as department,
  count(distinct c.account) as accounts, count(*) as calls
from call_log c left join e on e.network_id = c.agent_id
where c.right_party_contact = 1 and c.account <> 0 group by all
"""

ALIGN_MONTH_END_DAILY_SQL = """
with days as (select d::date as d from generate_series(date '2020-11-01', date '2024-03-31', interval 1 day) t(d)),
bd as (select d from days where dayofweek(d) not in (0, 6)
       and d not in (date '2023-10-09', date '2023-11-10', date '2023-11-23', date '2023-12-25')),
lbd as (select last_day(d) as me, max(d) as b from bd group by 1),
m as (select distinct account, run_date, principal_balance from loan_month)
select m.account, m.run_date, l.b as business_date, m.principal_balance, d.principal_balance as daily_balance,
  case when d.uncontrollable_reason = 'Y' or d.high_risk_flag = 'Y' or d.bad_phone_number = 'Y'
       then 'Nondialable' else 'Dialable' end as dialable
from m join lbd l on l.me = last_day(m.run_date)
join loan_daily d on d.account = m.account and d.run_date = l.b
"""

CALL_PRIOR_DAY_STATE_SQL = """
with days as (select d::date as d from generate_series(date '2020-11-01', date '2024-03-31', interval 1 day) t(d)),
bd as (select d from days where dayofweek(d) not in (0, 6)
       and d not in (date '2023-10-09', date '2023-11-10', date '2023-11-23', date '2023-12-25')),
c as (select distinct * from call_log where account <> 0),
p as (select c.*, (select max(d) from bd where bd.d < c.call_date) as prior_day from c)
select p.account, p.call_start, p.agent_id, p.call_description, p.prior_day, d.mba_payments_due, d.uncoll_late_fee,
  d.close_code
from p join loan_daily d on d.account = p.account and d.run_date = p.prior_day
"""

DAYS_SINCE_LAST_RPC_SQL = """
select d.account, d.run_date, c.last as last_rpc_call, cast(d.run_date - c.last as int) as days_from_calls,
  cast(d.run_date - d.last_rpc_date as int) as days_from_feed,
  coalesce(d.run_date - c.last = d.run_date - d.last_rpc_date, false) as agree
from loan_daily d
left join lateral (select max(call_date) as last from call_log l
                   where l.account = d.account and l.right_party_contact = 1 and l.call_date <= d.run_date) c on true
"""
