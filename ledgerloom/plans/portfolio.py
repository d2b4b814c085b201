"""Portfolio views of the month-end panel: delinquency mix, deal groups,
roll matrices and projections, boarding vintages, panel quality and the
largest loans.

All of these aggregate the distinct panel; where a per-account history is
needed (cohort, transitions) it comes from a window over the account on the
same hash partitioning that removed the repeated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import lit_date, month_diff, month_end_of_index, month_index
from ledgerloom.operators.panel import (distinct_panel, ever_coded_keys, month_streak, next_month_row,
                                        population_entry, snapshot_at)
from ledgerloom.operators.topk import top_k_per_group
from ledgerloom.plans.common import (ACTIVE_CODES, BAD_INVESTOR_CODES, OPEN_CODES, charge_off_codes,
                                     deal_attributes, dq_bucket, is_current, lien_label, loan_type)
from ledgerloom.sources.tables import Tables


def _open_panel(t: Tables, *cols: str) -> DataFrame:
    lm = t.loan_month.select("account", "run_date", "close_code", *cols)
    return lm.where(F.col("close_code").isin(*OPEN_CODES)).dropDuplicates(["account", "run_date"])


def delinquency_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month end and delinquency bucket: loans, balance and their shares
    of the month's open loans."""
    p = _open_panel(Tables(spark, base_dir), "mba_payments_due", "principal_balance")
    agg = p.groupBy("run_date", dq_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal_balance").alias("balance"))
    w = Window.partitionBy("run_date")
    return agg.select(
        "run_date", "bucket", "loans", "balance",
        F.try_divide(F.col("loans").cast("double"), F.sum("loans").over(w).cast("double")).alias("loan_share"),
        F.try_divide(F.col("balance").cast("double"), F.sum("balance").over(w).cast("double")).alias("balance_share"))


def balance_by_deal_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end balance, loans, delinquent loans and late fees by investor
    category, deal level and deal group (unknown codes form a null group)."""
    t = Tables(spark, base_dir)
    p = _open_panel(t, "investor_code", "principal_balance", "mba_payments_due", "uncoll_late_fee")
    d = deal_attributes(t.deal_names, "category", "deal_level_name", "deal_group")
    return p.join(d, "investor_code", "left").groupBy("run_date", "category", "deal_level_name", "deal_group").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal_balance").alias("balance"),
        F.count(F.when(F.col("mba_payments_due") >= 1, 1)).alias("delinquent"),
        F.sum("uncoll_late_fee").alias("late_fees"))


def _states(t: Tables) -> DataFrame:
    """Distinct panel with a month state: open bucket, paid_off or closed."""
    p = distinct_panel(t.loan_month.select("account", "run_date", "close_code", "mba_payments_due",
                                           "principal_balance"))
    state = (F.when(F.col("close_code").isin(*OPEN_CODES), dq_bucket())
             .when(F.col("close_code") == 4, F.lit("paid_off")).otherwise(F.lit("closed")))
    return p.withColumn("state", state)


def _transitions(t: Tables) -> DataFrame:
    s = _states(t)
    s = next_month_row(s, "account", "run_date", ["state"])
    s = s.where(F.col("close_code").isin(*OPEN_CODES))
    # Only months whose next month end exists in the panel have an outcome.
    months = t.loan_month.select((month_index("run_date") - 1).alias("_mi")).distinct()
    s = s.withColumn("_mi", month_index("run_date")).join(F.broadcast(months), "_mi", "left_semi").drop("_mi")
    return s.select("account", "run_date", "principal_balance", F.col("state").alias("from_state"),
                    F.when(F.col("next_present"), F.col("next_state")).otherwise(F.lit("missing")).alias("to_state"))


def delinquency_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month roll matrix of open loans between delinquency states."""
    tr = _transitions(Tables(spark, base_dir))
    agg = tr.groupBy("run_date", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal_balance").alias("balance"))
    w = Window.partitionBy("run_date", "from_state")
    return agg.withColumn("roll_share", F.col("loans").cast("double") / F.sum("loans").over(w).cast("double"))


_PROJ_STATES = ["current", "30", "60", "90+", "exit"]


def roll_forward_projection(spark: SparkSession, base_dir: str, steps: int = 12, pooled_pairs: int = 6) -> DataFrame:
    """Project the open-loan delinquency mix ``steps`` months ahead with the
    transition shares pooled over the last ``pooled_pairs`` month pairs.

    The 4x5 matrix and the start vector are aggregated in Spark into one row;
    the matrix-vector iteration runs there with higher-order array functions,
    so nothing is brought to the driver.
    """
    t = Tables(spark, base_dir)
    tr = _transitions(t).where((F.col("from_state") != "unknown") & (F.col("to_state") != "unknown"))
    tr = tr.withColumn("to_state", F.when(F.col("to_state").isin("paid_off", "closed", "missing"), F.lit("exit"))
                       .otherwise(F.col("to_state")))
    last_months = tr.select(month_index("run_date").alias("_mi")).distinct().orderBy(F.desc("_mi")).limit(pooled_pairs)
    tr = tr.withColumn("_mi", month_index("run_date")).join(F.broadcast(last_months), "_mi", "left_semi")
    idx = F.array_position(F.array(*[F.lit(s) for s in _PROJ_STATES]), F.col("to_state")).cast("int") - 1
    fidx = F.array_position(F.array(*[F.lit(s) for s in _PROJ_STATES]), F.col("from_state")).cast("int") - 1
    cells = tr.groupBy(fidx.alias("i"), idx.alias("j")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    cells = cells.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("i")))
    matrix = cells.agg(F.collect_list(F.struct("i", "j", "p")).alias("cells"))
    states = _states(t)
    latest = snapshot_at(states.where(F.col("close_code").isin(*OPEN_CODES) & (F.col("state") != "unknown")),
                         "run_date")
    start = latest.groupBy(F.array_position(F.array(*[F.lit(s) for s in _PROJ_STATES]),
                                            F.col("state")).cast("int").alias("k")).agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    vec = start.agg(F.collect_list(F.struct("k", "n"))).scalar()
    one = matrix.select("cells", vec.alias("start"))
    n = len(_PROJ_STATES)
    one = one.selectExpr(
        f"transform(sequence(0, {n - 1}), j -> transform(sequence(0, {n - 1}), i -> "
        f"case when i = {n - 1} then cast(j = {n - 1} as double) else "
        "coalesce(aggregate(filter(cells, c -> c.i = i and c.j = j), cast(0 as double), (a, c) -> a + c.p), 0d) end))"
        " as pt",
        f"transform(sequence(1, {n}), k -> coalesce(aggregate(filter(start, s -> s.k = k), cast(0 as double), "
        "(a, s) -> a + s.n), 0d)) as v0")
    # pt[j][i] = P(i -> j); each step v'[j] = sum_i v[i] * P(i -> j).
    one = one.selectExpr(
        f"aggregate(sequence(1, {steps}), array(v0), (acc, h) -> concat(acc, array("
        f"transform(pt, col -> aggregate(sequence(0, {n - 1}), 0d, "
        "(s, i) -> s + element_at(element_at(acc, -1), i + 1) * element_at(col, i + 1)))))) as path")
    rows = one.select(F.posexplode("path").alias("step", "vec")).where(F.col("step") >= 1)
    rows = rows.select("step", F.posexplode("vec").alias("k", "projected_loans"))
    names = F.array(*[F.lit(s) for s in _PROJ_STATES])
    return rows.select(F.col("step").cast("int"), F.element_at(names, F.col("k") + 1).alias("state"),
                       F.col("projected_loans").cast("double"))


def boarding_vintage_delinquency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delinquency (2+ payments due) by boarding cohort and months on book."""
    p = distinct_panel(Tables(spark, base_dir).loan_month.select(
        "account", "run_date", "close_code", "mba_payments_due", "principal_balance"))
    p = p.withColumn("cohort", F.last_day(F.min("run_date").over(Window.partitionBy("account"))))
    p = p.where(F.col("close_code").isin(*OPEN_CODES))
    agg = p.groupBy("cohort", month_diff("cohort", "run_date").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("mba_payments_due") >= 2, 1)).alias("delinquent"),
        F.sum("principal_balance").alias("balance"))
    return agg.select("cohort", "age", "loans", "delinquent",
                      (F.col("delinquent") / F.col("loans")).cast("double").alias("rate"), "balance")


def top_balance_loans(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Largest open loans by balance at the latest month end, per lien
    position (two-phase top-k, so one big lien group is not sorted whole)."""
    lm = Tables(spark, base_dir).loan_month.select("account", "run_date", "close_code", "lien_position",
                                                   "principal_balance")
    latest = snapshot_at(lm, "run_date").where(F.col("close_code").isin(*OPEN_CODES))
    latest = latest.dropDuplicates(["account"])
    ranked = top_k_per_group(latest, ["lien_position"], [F.desc("principal_balance"), F.asc("account")], k,
                             split_by="account")
    return ranked.select("lien_position", F.col("rank").cast("int"), "account", "principal_balance")


def state_case_blind_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans per property state, states folded to upper case without
    trailing blanks ('ca', 'CA' and 'CA ' are one state)."""
    g = Tables(spark, base_dir).loan_general
    return g.groupBy(F.upper(F.rtrim("prop_state")).alias("state")).agg(
        F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("lien_position") == 1, 1)).alias("liens_1"))


def panel_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run_date: rows, repeated rows, accounts, missing values, accounts
    missing inside their span, and rows not dated at a month end.

    Gap accounts come from interval counting: each pair of consecutive
    run_dates (a, b) of an account covers the run_dates strictly between, so
    gaps(d) = #pairs with a < d minus #pairs with b <= d, two running sums
    over the (small) axis of run_dates; no range join is needed.
    """
    lm = Tables(spark, base_dir).loan_month
    raw = lm.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("run_date") != F.last_day("run_date"), 1)).alias("non_month_end"))
    d = lm.repartition("account").dropDuplicates()
    clean = d.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.countDistinct("account").alias("accounts"),
        F.count(F.when(F.col("mba_payments_due").isNull(), 1)).alias("null_due"),
        F.count(F.when(F.col("fico").isNull(), 1)).alias("null_fico"),
        F.count(F.when(F.col("serv_begin_date").isNull(), 1)).alias("null_serv_begin"))
    dates = d.select("account", "run_date").dropDuplicates(["account", "run_date"])
    w = Window.partitionBy("account").orderBy("run_date")
    pairs = dates.withColumn("b", F.lead("run_date").over(w)).where(F.col("b").isNotNull())
    starts = pairs.groupBy(F.col("run_date").alias("a")).agg(F.count(F.lit(1)).alias("n_a"))
    ends = pairs.groupBy(F.col("b")).agg(F.count(F.lit(1)).alias("n_b"))
    axis = raw.select("run_date")
    ax = axis.join(starts, axis.run_date == starts.a, "left").join(ends, axis.run_date == ends.b, "left")
    ax = ax.select("run_date", F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"))
    # The axis has one row per run_date (a few hundred at most): one ordered partition is fine.
    before = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    ax = ax.select("run_date", (F.coalesce(F.sum("n_a").over(before), F.lit(0))
                                - F.sum("n_b").over(upto)).alias("gap_accounts"))
    out = raw.join(clean, "run_date", "left").join(ax, "run_date", "left")
    return out.select("run_date", "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "accounts", "null_due", "null_fico", "null_serv_begin",
                      F.col("gap_accounts").cast("long"), "non_month_end")


def approx_balance_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile balance per month end and deal level
    (Greenwald-Khanna sketch merged map-side; rank error <= 1/accuracy)."""
    t = Tables(spark, base_dir)
    p = _open_panel(t, "investor_code", "principal_balance")
    p = p.join(deal_attributes(t.deal_names, "deal_level_name"), "investor_code", "inner")
    q = F.percentile_approx("principal_balance", [0.5, 0.9, 0.99], accuracy)
    agg = p.groupBy("run_date", "deal_level_name").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
    return agg.select("run_date", "deal_level_name", "loans",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def history_band(due: str = "mba_payments_due", streak: str = "streak"):
    """Payment-history band from payments due and the clean streak."""
    d, s = F.col(due), F.col(streak)
    return (F.when(d >= 3, F.lit("90+ Days DQ")).when(d == 2, F.lit("60 Days DQ")).when(d == 1, F.lit("30 Days DQ"))
            .when(s.between(1, 2), F.lit("Current")).when(s.between(3, 5), F.lit("3+ Months Clean"))
            .when(s.between(6, 11), F.lit("6+ Months Clean")).when(s.between(12, 23), F.lit("12+ Months Clean"))
            .when(s.between(24, 35), F.lit("24+ Months Clean")).when(s == 36, F.lit("36 Months Clean")))


def banded_panel(t: Tables, cap: int = 36, *extra: str) -> DataFrame:
    """Distinct panel rows of active loans with a 36-month clean streak and
    their payment-history band."""
    p = distinct_panel(t.loan_month.select("account", "run_date", "close_code", "mba_payments_due",
                                           "lien_position", "principal_balance", *extra))
    p = month_streak(p, "account", "run_date", F.col("close_code").isin(*ACTIVE_CODES) & is_current(), cap)
    p = p.where(F.col("close_code").isin(*ACTIVE_CODES))
    return p.withColumn("band", history_band()).withColumn("lien", lien_label())


def pay_history_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active loans per month end, payment-history band and lien."""
    p = banded_panel(Tables(spark, base_dir))
    return p.groupBy("run_date", "band", "lien").agg(F.count(F.lit(1)).alias("loan_count"),
                                                      F.sum("principal_balance").alias("balance"))


def exclude_ever_coded(spark: SparkSession, base_dir: str, codes: Sequence[int] = BAD_INVESTOR_CODES,
                       since: dt.date = dt.date(2021, 1, 31)) -> DataFrame:
    """Accounts never carrying any of ``codes`` since ``since``, with their
    first and last month end."""
    lm = Tables(spark, base_dir).loan_month.select("account", "run_date", "investor_code")
    bad = ever_coded_keys(lm, "account", "investor_code", codes, "run_date", since)
    spans = lm.groupBy("account").agg(F.min("run_date").alias("first_run_date"),
                                      F.max("run_date").alias("last_run_date"))
    return spans.join(bad, "account", "left_anti")


def charge_off_source(begin: str, at: str):
    days = F.datediff(F.col(at), F.col(begin))
    return (F.when(F.col(begin).isNull(), F.lit("no data")).when(days <= 30, F.lit("acquired"))
            .otherwise(F.lit("organic")))


def charged_off_panel(t: Tables, *cols: str) -> DataFrame:
    """The month-end rows of active charged-off loans, filtered before repeats are removed."""
    p = t.loan_month.select("account", "run_date", "investor_code", "close_code", *cols)
    p = p.where(F.col("close_code").isin(*ACTIVE_CODES)).join(charge_off_codes(t.deal_names), "investor_code", "left_semi")
    return distinct_panel(p)


def charge_off_entry_rows(t: Tables) -> DataFrame:
    """Rows where an account enters the charged-off population."""
    return population_entry(charged_off_panel(t, "principal_balance", "lien_position", "serv_begin_date"),
                            "account", "run_date", F.lit(True))


def charge_off_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries into the charged-off population with balance, lien, loan type
    and source (acquired already charged off, or charged off in servicing)."""
    e = charge_off_entry_rows(Tables(spark, base_dir))
    return e.select("account", "run_date", "principal_balance", "lien_position", loan_type().alias("loan_type"),
                    charge_off_source("serv_begin_date", "run_date").alias("source"))


def delinquent_without_calls(spark: SparkSession, base_dir: str,
                             month_end_date: dt.date = dt.date(2023, 11, 30)) -> DataFrame:
    """Delinquent open accounts at a month end with no dial attempt that month."""
    t = Tables(spark, base_dir)
    m = lit_date(month_end_date)
    p = t.loan_month.where((F.col("run_date") == m) & F.col("close_code").isin(*OPEN_CODES)
                           & (F.col("mba_payments_due") >= 1))
    p = p.select("account", "mba_payments_due", "principal_balance").dropDuplicates(["account"])
    calls = t.call_log.where((F.col("attempt") == 1) & (F.col("call_date") >= F.trunc(m, "MM"))
                             & (F.col("call_date") <= m)).select("account")
    return p.join(calls, "account", "left_anti")


def complaint_flag_join(spark: SparkSession, base_dir: str,
                        month_end_date: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Open loans at a month end flagged for any complaint, an open complaint
    and a loss-mitigation application (existence flags from pre-aggregated
    per-account sides, so a busy account never multiplies rows)."""
    t = Tables(spark, base_dir)
    m = lit_date(month_end_date)
    loans = (t.loan_month.where((F.col("run_date") == m) & F.col("close_code").isin(*OPEN_CODES))
             .select("account").distinct())
    c = t.complaints.where(F.to_date("received_ts") <= m)
    cflags = c.groupBy("account").agg(F.lit(True).alias("has_complaint"), F.max(
        F.col("completed_ts").isNull() | (F.to_date("completed_ts") > m)).alias("open_complaint"))
    lossmit = t.lossmit_apps.where(F.col("status_date") <= m).select("account").distinct() \
        .withColumn("has_lossmit", F.lit(True))
    out = loans.join(cflags, "account", "left").join(lossmit, "account", "left")
    return out.select("account", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                   for c in ("has_complaint", "open_complaint", "has_lossmit")])


DELINQUENCY_MIX_SQL = """
with p as (select distinct account, run_date, mba_payments_due, principal_balance from loan_month
           where close_code in (1,6,9)),
b as (select run_date, case when mba_payments_due is null then 'unknown' when mba_payments_due <= 0 then 'current'
        when mba_payments_due = 1 then '30' when mba_payments_due = 2 then '60' else '90+' end as bucket,
        count(*) as loans, sum(principal_balance) as balance from p group by all)
select run_date, bucket, loans, balance,
  loans / sum(loans) over (partition by run_date) as loan_share,
  balance::double / sum(balance) over (partition by run_date)::double as balance_share
from b
"""

BALANCE_BY_DEAL_GROUP_SQL = """
select p.run_date, d.category, d.deal_level_name, d.deal_group, count(*) as loans,
  sum(principal_balance) as balance, count(*) filter (where mba_payments_due >= 1) as delinquent,
  sum(uncoll_late_fee) as late_fees
from (select distinct * from loan_month where close_code in (1,6,9)) p
left join deal_names d on d.investor_number = p.investor_code
group by all
"""

TOP_BALANCE_LOANS_SQL = """
with p as (select distinct account, lien_position, principal_balance from loan_month
           where run_date = (select max(run_date) from loan_month) and close_code in (1,6,9)),
r as (select *, row_number() over (partition by lien_position order by principal_balance desc, account) as rk
      from p)
select lien_position, cast(rk as int) as rank, account, principal_balance from r where rk <= 100
"""

STATE_CASE_BLIND_MATCH_SQL = """
select upper(rtrim(prop_state)) as state, count(*) as loans, count(*) filter (where lien_position = 1) as liens_1
from loan_general group by all
"""

EXCLUDE_EVER_CODED_SQL = """
select account, min(run_date) as first_run_date, max(run_date) as last_run_date from loan_month
where account not in (select account from loan_month where run_date >= date '2021-01-31'
                      and investor_code in (951, 952))
group by account
"""

CHARGE_OFF_ENTRIES_SQL = """
with p as (select distinct m.*, d.category = 'CHARGE-OFF' and m.close_code in (1,6) as inpop,
                  year(m.run_date)*12+month(m.run_date) as mi
           from loan_month m left join deal_names d on d.investor_number = m.investor_code)
select a.account, a.run_date, a.principal_balance, a.lien_position,
  case when a.lien_position in (1,2) then 'Secured' when a.lien_position >= 3 then 'Unsecured' end as loan_type,
  case when a.serv_begin_date is null then 'no data' when a.run_date - a.serv_begin_date <= 30 then 'acquired'
       else 'organic' end as source
from p a where a.inpop and not exists (select 1 from p b where b.account = a.account and b.mi = a.mi - 1 and b.inpop)
"""

DELINQUENT_WITHOUT_CALLS_SQL = """
select distinct account, mba_payments_due, principal_balance from loan_month m
where run_date = date '2023-11-30' and close_code in (1,6,9) and mba_payments_due >= 1
  and not exists (select 1 from call_log c where c.account = m.account and c.attempt = 1
                  and c.call_date between date '2023-11-01' and date '2023-11-30')
"""

COMPLAINT_FLAG_JOIN_SQL = """
select l.account,
  exists (select 1 from complaints c where c.account = l.account and c.received_ts::date <= date '2023-12-31')
    as has_complaint,
  exists (select 1 from complaints c where c.account = l.account and c.received_ts::date <= date '2023-12-31'
          and (c.completed_ts is null or c.completed_ts::date > date '2023-12-31')) as open_complaint,
  exists (select 1 from lossmit_apps a where a.account = l.account and a.status_date <= date '2023-12-31')
    as has_lossmit
from (select distinct account from loan_month where run_date = date '2023-12-31' and close_code in (1,6,9)) l
"""

BOARDING_VINTAGE_DELINQUENCY_SQL = """
with p as (select distinct account, run_date, close_code, mba_payments_due, principal_balance from loan_month),
c as (select account, last_day(min(run_date)) as cohort from p group by account)
select c.cohort, cast((year(p.run_date)*12+month(p.run_date)) - (year(c.cohort)*12+month(c.cohort)) as int) as age,
  count(*) as loans, count(*) filter (where mba_payments_due >= 2) as delinquent,
  (count(*) filter (where mba_payments_due >= 2))::double / count(*) as rate, sum(principal_balance) as balance
from p join c using (account) where p.close_code in (1,6,9) group by all
"""

PANEL_QUALITY_REPORT_SQL = """
with d as (select distinct * from loan_month),
dates as (select distinct run_date from loan_month),
span as (select account, min(run_date) as lo, max(run_date) as hi from d group by account),
gaps as (select x.run_date, count(*) as n from dates x join span s on s.lo < x.run_date and x.run_date < s.hi
         where not exists (select 1 from d where d.account = s.account and d.run_date = x.run_date)
         group by x.run_date),
raw as (select run_date, count(*) as rows, count(*) filter (where run_date <> last_day(run_date)) as nme
        from loan_month group by run_date),
cl as (select run_date, count(*) as n, count(distinct account) as accounts,
         count(*) filter (where mba_payments_due is null) as null_due,
         count(*) filter (where fico is null) as null_fico,
         count(*) filter (where serv_begin_date is null) as null_serv_begin from d group by run_date)
select raw.run_date, raw.rows, raw.rows - cl.n as repeated_rows, cl.accounts, cl.null_due, cl.null_fico,
  cl.null_serv_begin, coalesce(gaps.n, 0) as gap_accounts, raw.nme as non_month_end
from raw join cl using (run_date) left join gaps using (run_date)
"""

PAY_HISTORY_BANDS_SQL = """
with recursive m as (select distinct account, run_date, close_code, mba_payments_due, lien_position,
                            principal_balance, year(run_date)*12+month(run_date) as mi from loan_month),
q as (select account, mi from m where close_code in (1,6) and mba_payments_due < 1),
s(account, mi, n) as (
  select account, mi, 1 from q where not exists (select 1 from q p where p.account = q.account and p.mi = q.mi - 1)
  union all select q.account, q.mi, s.n + 1 from s join q on q.account = s.account and q.mi = s.mi + 1),
b as (select m.*, least(coalesce(s.n, 0), 36) as st from m left join s on s.account = m.account and s.mi = m.mi
      where m.close_code in (1,6))
select run_date,
  case when mba_payments_due >= 3 then '90+ Days DQ' when mba_payments_due = 2 then '60 Days DQ'
       when mba_payments_due = 1 then '30 Days DQ' when st between 1 and 2 then 'Current'
       when st between 3 and 5 then '3+ Months Clean' when st between 6 and 11 then '6+ Months Clean'
       when st between 12 and 23 then '12+ Months Clean' when st between 24 and 35 then '24+ Months Clean'
       when st = 36 then '36 Months Clean' end as band,
  case when lien_position = 1 then '1st Liens' when lien_position >= 2 then '2nd Liens' end as lien,
  count(*) as loan_count, sum(principal_balance) as balance
from b group by all
"""

DELINQUENCY_TRANSITION_MATRIX_SQL = """
with p as (select distinct account, run_date, close_code, mba_payments_due, principal_balance,
             year(run_date)*12+month(run_date) as mi,
             case when close_code in (1,6,9) then
                 case when mba_payments_due is null then 'unknown' when mba_payments_due <= 0 then 'current'
                      when mba_payments_due = 1 then '30' when mba_payments_due = 2 then '60' else '90+' end
                  when close_code = 4 then 'paid_off' else 'closed' end as state from loan_month),
months as (select distinct year(run_date)*12+month(run_date) as mi from loan_month),
t as (select a.run_date, a.state as from_state, coalesce(b.state, 'missing') as to_state, a.principal_balance
      from p a left join p b on b.account = a.account and b.mi = a.mi + 1
      where a.close_code in (1,6,9) and a.mi + 1 in (select mi from months)),
g as (select run_date, from_state, to_state, count(*) as loans, sum(principal_balance) as balance from t group by all)
select *, loans / sum(loans) over (partition by run_date, from_state) as roll_share from g
"""
