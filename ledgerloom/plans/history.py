"""One dated history per account: what was said, posted, complained about and decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.events import as_of_last
from ledgerloom.plans.complaints import UPSERT_COMPLAINTS_SQL, current_complaints
from ledgerloom.plans.user_fields import CAMPAIGN_FIELD
from ledgerloom.sources.sinks import target_path
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import Tables


def account_events(t: Tables) -> DataFrame:
    """One row per distinct source row: account, event_date, event_type, detail, amount.

    Rows are made distinct before they are cut down to these columns, so two
    calls of one day with the same outcome stay two events.
    """
    def events(kind: str, rows: DataFrame, day: str, detail: str, amount: Column | None = None) -> DataFrame:
        return rows.select("account", F.to_date(day).alias("event_date"), F.lit(kind).alias("event_type"), F.col(detail).alias("detail"),
                           (F.lit(None) if amount is None else amount).cast("decimal(18,2)").alias("amount"))

    return (events("call", t.call_log.where("account != 0").distinct(), "call_date", "call_description")
            .union(events("posting", t.loan_transactions.distinct(), "report_date", "tran_code", F.col("activity_total")))
            .union(events("complaint", current_complaints(t.complaints), "received_ts", "primary_reason"))
            .union(events("lossmit", t.lossmit_apps.distinct(), "status_date", "package_status"))
            .union(events("liquidation", t.liquidations.distinct(), "liq_date", "liq_type", F.col("prin_bal")))
            .union(events("campaign", t.user_fields.where(F.col("field_code") == CAMPAIGN_FIELD).distinct(), "begin_date", "field_value")))


def with_delinquency_before(events: DataFrame, loan_month: DataFrame, chunk: str | None = None) -> DataFrame:
    """Add due_before: payments due in the account's latest month-end row before the event, null if that row has none."""
    known = loan_month.select("account", "run_date", F.struct("mba_payments_due").alias("_state")).dropDuplicates(["account", "run_date"])
    out = as_of_last(events, known, ["account"], "event_date", "run_date", "_state", "_state", right_first_on_tie=False, chunk=chunk)
    return out.withColumn("due_before", F.col("_state.mba_payments_due")).drop("_state")


def account_event_log(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the history of all accounts, partitioned by event month, and return it.

    The log is replaced as a whole, since a revised complaint may move to
    another month; a run that stops leaves the log of the run before.
    """
    t = Tables(spark, base_dir)
    log = with_delinquency_before(account_events(t), t.loan_month)
    table = StoredTable(spark, target_path(spark, "account_event_log", target, source=base_dir), "event_month")
    table.replace(log.withColumn("event_month", F.last_day("event_date")), whole=True)
    return table.read().drop("event_month")


ACCOUNT_EVENT_LOG_SQL = f"""
with e as (
  select account, call_date as event_date, 'call' as event_type, call_description as detail, null::decimal(18,2) as amount
  from (select distinct * from call_log where account <> 0)
  union all select account, report_date, 'posting', tran_code, activity_total from (select distinct * from loan_transactions)
  union all select account, received_ts::date, 'complaint', primary_reason, null from ({UPSERT_COMPLAINTS_SQL})
  union all select account, status_date, 'lossmit', package_status, null from (select distinct * from lossmit_apps)
  union all select account, liq_date, 'liquidation', liq_type, prin_bal from (select distinct * from liquidations)
  union all select account, begin_date, 'campaign', field_value, null from (select distinct * from user_fields where field_code = 'CMPN')),
m as (select distinct account, run_date + 1 as known, mba_payments_due from loan_month)
select e.*, m.mba_payments_due as due_before from e asof left join m on m.account = e.account and e.event_date >= m.known
"""
