"""Charged-off loan recovery: snapshot by age, vintage curves, cumulative
recovery rates and liquidation certificates.

The charge-off population is the panel rows whose investor code belongs to a
CHARGE-OFF deal and whose close code is active.  Entries, run starts and the
previous month's balance are window functions over the account; payments
are reduced per (account, month) before they meet the cohorts, so each join
is an equi-join on (account, month index).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import add_month_ends, lit_date, month_diff, month_index
from ledgerloom.operators.events import latest_per_key
from ledgerloom.operators.panel import distinct_panel, exclude_ever_coded, month_offset_value, month_streak
from ledgerloom.plans.common import BAD_INVESTOR_CODES, RECOVERY_CODES, loan_type, payment_amount
from ledgerloom.plans.portfolio import charge_off_entry_rows, charge_off_source, charged_off_panel
from ledgerloom.sources.tables import Tables

# Liquidation types that are bookkeeping entries rather than a sale or payoff.
NON_SALE_LIQUIDATIONS = ("Loss Correction", "Loss Corrections", "Charge Off")
BAD_CODES_SINCE = dt.date(2021, 1, 31)


def charged_off_at(t: Tables, report_month, exclude_bad: bool) -> DataFrame:
    """Charged-off accounts at ``report_month`` with the start of their
    current unbroken charged-off run (``charge_off_date``) and months since."""
    r = lit_date(report_month)
    p = charged_off_panel(t, "principal_balance", "lien_position", "serv_begin_date")
    p = p.where(F.col("run_date") <= r)
    p = month_streak(p, "account", "run_date", F.lit(True), None, "_run")
    pop = p.where(F.col("run_date") == r)
    if exclude_bad:
        pop = exclude_ever_coded(pop, t.loan_month, "account", "investor_code", BAD_INVESTOR_CODES, "run_date",
                                 BAD_CODES_SINCE)
    pop = pop.withColumn("charge_off_date", add_month_ends(r, -(F.col("_run") - 1)))
    return pop.withColumn("months_since", month_diff("charge_off_date", F.col("run_date")).cast("int"))


def _month_recoveries(t: Tables, report_month, distinct_rows: bool) -> DataFrame:
    r = lit_date(report_month)
    tx = t.loan_transactions.where((F.col("tran_date") >= F.trunc(r, "MM")) & (F.col("tran_date") <= r))
    if distinct_rows:
        tx = tx.distinct()
    return tx.groupBy("account").agg(F.sum(payment_amount()).alias("_paid"))


def recovery_snapshot_report(spark: SparkSession, base_dir: str,
                             report_month: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Charged-off balance and last-month recoveries at ``report_month`` by
    months since charge-off, loan type (lien) and charge-off source."""
    t = Tables(spark, base_dir)
    pop = charged_off_at(t, report_month, exclude_bad=True)
    pop = pop.withColumn("loan_type", loan_type()).withColumn(
        "source", charge_off_source("serv_begin_date", "charge_off_date"))
    j = pop.join(_month_recoveries(t, report_month, False), "account", "left")
    return j.groupBy("months_since", "loan_type", "source").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("principal_balance").cast("decimal(28,2)").alias("balance"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(28,2)").alias("payments"))


def charge_off_age_balance(spark: SparkSession, base_dir: str,
                           report_month: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Charged-off balance and last-month recoveries by months since charge-off."""
    t = Tables(spark, base_dir)
    pop = charged_off_at(t, report_month, exclude_bad=False)
    j = pop.join(_month_recoveries(t, report_month, True), "account", "left")
    return j.groupBy("months_since").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("principal_balance").cast("decimal(28,2)").alias("balance"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(28,2)").alias("recoveries"))


def latest_liquidations(liquidations: DataFrame, start=None, end=None,
                        excluded: Sequence[str] = NON_SALE_LIQUIDATIONS) -> DataFrame:
    """Newest certificate (largest record_id) per account among sale-type
    liquidations, optionally dated in [start, end]."""
    l = liquidations.where(~F.col("liq_type").isin(*excluded))
    if start is not None:
        l = l.where(F.col("liq_date").between(lit_date(start), lit_date(end)))
    # record_id is unique, so the grouped max picks one row without a sort.
    best = l.groupBy("account").agg(F.max(F.struct("record_id", "liq_date", "liq_type", "prin_bal")).alias("_m"))
    return best.select("account", "_m.*")


def latest_liquidation(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2021, 1, 1),
                       end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Newest sale-type liquidation certificate per account in [start, end]."""
    l = latest_liquidations(Tables(spark, base_dir).liquidations, start, end)
    return l.select("account", "record_id", "liq_date", F.last_day("liq_date").alias("liq_month"), "liq_type",
                    "prin_bal")


def vintage_months(t: Tables, codes: Sequence[str] = RECOVERY_CODES, once: bool = False) -> DataFrame:
    """Each charge-off entry with every later panel row of its account: labels
    and balance at entry, and the month's amounts.  With ``once``, equal
    transaction rows count once."""
    entries = charge_off_entry_rows(t).select(
        "account", F.col("run_date").alias("cohort"), F.col("principal_balance").alias("entry_balance"),
        charge_off_source("serv_begin_date", "run_date").alias("source"), loan_type().alias("loan_type"))
    entries = exclude_ever_coded(entries, t.loan_month, "account", "investor_code", BAD_INVESTOR_CODES, "run_date",
                                 BAD_CODES_SINCE)
    p = t.loan_month.select("account", "run_date", "principal_balance").join(entries.select("account"), "account", "left_semi")
    rows = month_offset_value(distinct_panel(p), "account", "run_date", "principal_balance", 1, "balance_prior") \
        .select("account", "run_date", "balance_prior")
    members = entries.join(rows, "account", "inner").where(F.col("run_date") >= F.col("cohort"))
    members = members.withColumn("_mi", month_index("run_date"))
    i, pr = F.col("int_activity"), F.col("prin_activity")
    tx = t.loan_transactions.where(F.col("tran_code").isin(*codes)
                                   & ((F.coalesce(i, F.lit(0)) != 0) | (F.coalesce(pr, F.lit(0)) != 0)))
    tx = tx.distinct() if once else tx
    daily = tx.groupBy("account", "tran_date").agg(F.sum(i).alias("_int"), F.sum(pr).alias("_prin"),
                                                   F.sum(payment_amount()).alias("_tot"))
    daily = daily.withColumn("_mi", month_index("tran_date"))
    paid = members.select("account", "cohort", "run_date", "_mi").join(daily, ["account", "_mi"], "inner") \
        .where(F.col("tran_date") >= F.col("cohort")) \
        .groupBy("account", "cohort", "run_date").agg(F.sum("_int").alias("interest_paid"),
                                                      F.sum("_prin").alias("principal_paid"),
                                                      F.sum("_tot").alias("total_paid"))
    liq = latest_liquidations(t.liquidations).select("account", F.last_day("liq_date").alias("run_date"),
                                                      F.col("prin_bal").alias("liquidation_balance"))
    m = members.join(paid, ["account", "cohort", "run_date"], "left").join(liq, ["account", "run_date"], "left")
    return m.withColumn("months_since", month_diff("cohort", "run_date").cast("int"))


VINTAGE_AMOUNTS = ("entry_balance", "balance_prior", "interest_paid", "principal_paid", "total_paid", "liquidation_balance")


def recovery_vintage_report(spark: SparkSession, base_dir: str, codes: Sequence[str] = RECOVERY_CODES) -> DataFrame:
    """Recovery vintage curves per charge-off cohort month and months since
    charge-off: members, entry balance, prior-month balance, payments and
    liquidation balance.  Each entry is a member that follows the account's
    later panel rows, so a re-entering account counts once per entry."""
    return vintage_months(Tables(spark, base_dir), codes).groupBy("cohort", "months_since").agg(
        F.count(F.lit(1)).alias("members"), *(F.sum(x).cast("decimal(28,2)").alias(x) for x in VINTAGE_AMOUNTS))


def recovery_vintage_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vintage curves split by where the loan was charged off, before it was
    acquired or in servicing, and by loan type, both as of the entry."""
    m = vintage_months(Tables(spark, base_dir), once=True).withColumn("loan_type", F.coalesce("loan_type", F.lit("error")))
    return m.groupBy("cohort", "months_since", "source", "loan_type").agg(
        F.count("*").alias("members"), *(F.sum(F.coalesce(x, F.lit(0))).cast("decimal(28,2)").alias(x) for x in VINTAGE_AMOUNTS))


def cumulative_recovery_curve(spark: SparkSession, base_dir: str,
                              horizon: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Cumulative recovered share of entry balance per charge-off cohort and
    months since charge-off, up to the ``horizon`` month.

    Collections are summed per (cohort, month offset) first; the running sum
    then runs over the small (cohort, offset) grid, so no per-entry window is
    needed."""
    t = Tables(spark, base_dir)
    h = lit_date(horizon)
    entries = charge_off_entry_rows(t).select("account", F.col("run_date").alias("cohort"),
                                              F.col("principal_balance").alias("entry_balance"))
    entries = entries.where(F.col("cohort") <= h)
    monthly = t.loan_transactions.distinct().where(F.col("tran_date") <= h).groupBy(
        "account", month_index("tran_date").alias("_mi")).agg(F.sum(payment_amount()).alias("_paid"))
    e = entries.withColumn("_cmi", month_index("cohort"))
    coll = e.join(monthly, "account", "inner").where(F.col("_mi") >= F.col("_cmi")) \
        .groupBy("cohort", (F.col("_mi") - F.col("_cmi")).alias("months_since")).agg(F.sum("_paid").alias("_c"))
    grid = entries.groupBy("cohort").agg(F.count(F.lit(1)).alias("entries"),
                                         F.sum("entry_balance").alias("entry_balance"))
    grid = grid.withColumn("months_since", F.explode(F.sequence(F.lit(0), month_diff("cohort", h))))
    g = grid.join(coll, ["cohort", "months_since"], "left")
    w = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("cumulative_collected",
                     F.coalesce(F.sum("_c").over(w), F.lit(0)).cast("decimal(28,2)"))
    rate = F.when(F.col("entry_balance") != 0,
                  F.col("cumulative_collected").cast("double") / F.col("entry_balance").cast("double"))
    return g.select("cohort", F.col("months_since").cast("int"), "entries",
                    F.col("entry_balance").cast("decimal(28,2)"), "cumulative_collected",
                    rate.alias("recovery_rate"))


_CO_PANEL = """
p as (select distinct m.account, m.run_date, m.investor_code, m.close_code, m.principal_balance, m.lien_position,
        m.serv_begin_date, year(m.run_date)*12+month(m.run_date) as mi,
        coalesce(d.category = 'CHARGE-OFF', false) and m.close_code in (1, 6) as inpop
      from loan_month m left join deal_names d on d.investor_number = m.investor_code)"""

_RUN_AT_R = """,
q as (select account, mi from p where inpop),
s(account, mi, n) as (
  select account, mi, 1 from q where not exists (select 1 from q x where x.account = q.account and x.mi = q.mi - 1)
  union all select q.account, q.mi, s.n + 1 from s join q on q.account = s.account and q.mi = s.mi + 1),
pop as (select p.*, s.n - 1 as months_since,
          last_day(date '2023-12-31' - to_months(cast(s.n - 1 as int))) as charge_off_date
        from p join s on s.account = p.account and s.mi = p.mi where p.run_date = date '2023-12-31' and p.inpop)"""

RECOVERY_SNAPSHOT_REPORT_SQL = "with recursive " + _CO_PANEL + _RUN_AT_R + """,
pay as (select account, sum(coalesce(int_activity,0) + coalesce(prin_activity,0)) as paid from loan_transactions
        where tran_date between date '2023-12-01' and date '2023-12-31' group by account),
x as (select * from pop where account not in (select account from loan_month where investor_code in (951, 952)
                                              and run_date >= date '2021-01-31'))
select cast(months_since as int) as months_since,
  case when lien_position in (1, 2) then 'Secured' when lien_position >= 3 then 'Unsecured' end as loan_type,
  case when serv_begin_date is null then 'no data' when charge_off_date - serv_begin_date <= 30 then 'acquired'
       else 'organic' end as source,
  count(*) as loan_count, sum(principal_balance) as balance, coalesce(sum(pay.paid), 0) as payments
from x left join pay using (account) group by all
"""

CHARGE_OFF_AGE_BALANCE_SQL = "with recursive " + _CO_PANEL + _RUN_AT_R + """,
pay as (select account, sum(coalesce(int_activity,0) + coalesce(prin_activity,0)) as paid
        from (select distinct * from loan_transactions)
        where tran_date between date '2023-12-01' and date '2023-12-31' group by account)
select cast(months_since as int) as months_since, count(*) as loan_count, sum(principal_balance) as balance,
  coalesce(sum(pay.paid), 0) as recoveries
from pop left join pay using (account) group by all
"""

LATEST_LIQUIDATION_SQL = """
select l.account, l.record_id, l.liq_date, last_day(l.liq_date) as liq_month, l.liq_type, l.prin_bal
from liquidations l
where l.record_id = (select max(record_id) from liquidations x where x.account = l.account
                     and x.liq_date between date '2021-01-01' and date '2023-12-31'
                     and x.liq_type not in ('Loss Correction', 'Loss Corrections', 'Charge Off'))
"""

RECOVERY_VINTAGE_REPORT_SQL = "with " + _CO_PANEL + """,
e as (select a.account, a.run_date as cohort, a.mi as cmi, a.principal_balance as entry_balance from p a
      where a.inpop and not exists (select 1 from p b where b.account = a.account and b.mi = a.mi - 1 and b.inpop)
        and a.account not in (select account from loan_month where investor_code in (951, 952)
                              and run_date >= date '2021-01-31')),
mem as (select e.account, e.cohort, e.entry_balance, h.run_date, h.mi, pr.principal_balance as balance_prior
        from e join p h on h.account = e.account and h.run_date >= e.cohort
        left join p pr on pr.account = h.account and pr.mi = h.mi - 1),
tx as (select account, tran_date, year(tran_date)*12+month(tran_date) as mi, int_activity, prin_activity
       from loan_transactions
       where tran_code in ('AP','PA','PR','PT','RP','SR','SRA','SWA','SWP','CWA','CWP','GP','RRN','PF','SPO','FC',
                           'RCA','SDI')
         and (coalesce(int_activity, 0) <> 0 or coalesce(prin_activity, 0) <> 0)),
pay as (select m.account, m.cohort, m.run_date, sum(t.int_activity) as i, sum(t.prin_activity) as pr,
          sum(coalesce(t.int_activity, 0) + coalesce(t.prin_activity, 0)) as tot
        from mem m join tx t on t.account = m.account and t.mi = m.mi and t.tran_date >= m.cohort group by all),
liq as (select account, last_day(liq_date) as run_date, prin_bal from liquidations l
        where record_id = (select max(record_id) from liquidations x where x.account = l.account
                           and x.liq_type not in ('Loss Correction', 'Loss Corrections', 'Charge Off')))
select m.cohort, cast(m.mi - (year(m.cohort)*12+month(m.cohort)) as int) as months_since, count(*) as members,
  sum(m.entry_balance) as entry_balance, sum(m.balance_prior) as balance_prior, sum(pay.i) as interest_paid,
  sum(pay.pr) as principal_paid, sum(pay.tot) as total_paid, sum(liq.prin_bal) as liquidation_balance
from mem m left join pay on pay.account = m.account and pay.cohort = m.cohort and pay.run_date = m.run_date
left join liq on liq.account = m.account and liq.run_date = m.run_date
group by all
"""

CUMULATIVE_RECOVERY_CURVE_SQL = "with " + _CO_PANEL + """,
e as (select a.account, a.run_date as cohort, a.mi as cmi, a.principal_balance as entry_balance from p a
      where a.inpop and not exists (select 1 from p b where b.account = a.account and b.mi = a.mi - 1 and b.inpop)),
k as (select e.*, g.k from e, generate_series(0, 200) g(k) where e.cmi + g.k <= 2023*12+12),
t as (select distinct * from loan_transactions where tran_date <= date '2023-12-31'),
c as (select k.account, k.cohort, k.k, k.entry_balance,
        (select coalesce(sum(coalesce(int_activity,0) + coalesce(prin_activity,0)), 0) from t
         where t.account = k.account and year(t.tran_date)*12+month(t.tran_date) between k.cmi and k.cmi + k.k)
          as cum from k)
select cohort, cast(k as int) as months_since, count(*) as entries, sum(entry_balance) as entry_balance,
  sum(cum) as cumulative_collected,
  case when sum(entry_balance) <> 0 then sum(cum)::double / sum(entry_balance)::double end as recovery_rate
from c group by all
"""

RECOVERY_VINTAGE_BY_SOURCE_SQL = "with " + _CO_PANEL + """,
e as (select a.account, a.run_date as cohort, a.mi as cmi, a.principal_balance as entry_balance,
        case when a.serv_begin_date is null then 'no data' when a.run_date - a.serv_begin_date <= 30 then 'acquired' else 'organic' end as source,
        case when a.lien_position in (1, 2) then 'Secured' when a.lien_position >= 3 then 'Unsecured' else 'error' end as loan_type
      from p a where a.inpop and not exists (select 1 from p b where b.account = a.account and b.mi = a.mi - 1 and b.inpop)
        and a.account not in (select account from loan_month where investor_code in (951, 952) and run_date >= date '2021-01-31')),
tx as (select * from (select distinct * from loan_transactions) where tran_code in ('AP','PA','PR','PT','RP','SR','SRA','SWA','SWP','CWA','CWP',
         'GP','RRN','PF','SPO','FC','RCA','SDI')),
m as (select e.*, h.run_date, h.mi - e.cmi as months_since,
        (select sum(principal_balance) from p x where x.account = e.account and x.mi = h.mi - 1) as balance_prior,
        (select sum(int_activity) from tx where tx.account = e.account and last_day(tran_date) = h.run_date and tran_date >= e.cohort) as i,
        (select sum(prin_activity) from tx where tx.account = e.account and last_day(tran_date) = h.run_date and tran_date >= e.cohort) as pr,
        (select arg_max(case when last_day(liq_date) = h.run_date then coalesce(prin_bal, 0) else 0 end, record_id) from liquidations l where l.account = e.account
           and liq_type not in ('Loss Correction', 'Loss Corrections', 'Charge Off')) as liq
      from e join p h on h.account = e.account and h.run_date >= e.cohort)
select cohort, cast(months_since as int) as months_since, source, loan_type, count(*) as members, sum(coalesce(entry_balance, 0)) as entry_balance,
  sum(coalesce(balance_prior, 0)) as balance_prior, sum(coalesce(i, 0)) as interest_paid, sum(coalesce(pr, 0)) as principal_paid,
  sum(coalesce(i, 0) + coalesce(pr, 0)) as total_paid, sum(coalesce(liq, 0)) as liquidation_balance
from m group by all
"""
