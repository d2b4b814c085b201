"""Servicing notes: stitching fragments into whole notes, keyword hits, and
the call-notes report of reached accounts that did not pay.

A note is every fragment of one (account, date, time); the fragments are
gathered with one aggregation per note and joined in sequence order with
native array functions, replacing a cursor that built one note per query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import lit_date
from ledgerloom.operators.events import stitch_fragments
from ledgerloom.operators.panel import snapshot_at
from ledgerloom.plans.common import money, OPEN_CODES, performing_deals
from ledgerloom.sources.tables import Tables

NOTE_KEYS = ["account", "tran_date", "tran_time"]
# Words that flag hardship or a payment promise in a servicing note (folded to lower case).
NOTE_KEYWORDS = ("hardship", "job loss", "unemployment", "promised", "pagará")


def stitch_notes(messages: DataFrame) -> DataFrame:
    return stitch_fragments(messages, NOTE_KEYS, "seq", "message")


def stitch_note_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (account, date, time) with the stitched note where its
    fragments are complete."""
    return stitch_notes(Tables(spark, base_dir).activity_messages).select(
        *NOTE_KEYS, "fragments", "complete", "note")


def note_keyword_hits(spark: SparkSession, base_dir: str, keywords: Sequence[str] = NOTE_KEYWORDS) -> DataFrame:
    """Per account and keyword: complete notes whose case-folded text
    contains the keyword, with the first and last note date."""
    notes = stitch_notes(Tables(spark, base_dir).activity_messages).where(F.col("complete"))
    kw = F.array(*[F.lit(k.lower()) for k in keywords])
    low = F.lower(F.col("note"))
    hits = notes.select("account", "tran_date",
                        F.explode(F.filter(kw, lambda k: F.contains(low, k))).alias("keyword"))
    return hits.groupBy("account", "keyword").agg(F.count(F.lit(1)).alias("notes"),
                                                  F.min("tran_date").alias("first_date"),
                                                  F.max("tran_date").alias("last_date"))


def call_bucket(attempts: Column, contacts: Column, rpcs: Column, offered: Column) -> Column:
    """Outcome of an account's calls over a window (null sums = no calls)."""
    return (F.when(attempts.isNull(), F.lit("no call"))
            .when((contacts == 0) & (attempts >= 1), F.lit("outbound dial_no contact"))
            .when((contacts >= 1) & (attempts >= 1) & (rpcs >= 1), F.lit("outbound dial_contact_rpc"))
            .when((contacts >= 1) & (attempts >= 1) & (rpcs == 0), F.lit("outbound dial_contact_norpc"))
            .when((offered >= 0) & (attempts == 0), F.lit("made no outbound dial_recieved inbound"))
            .otherwise(F.lit("None")))


def payment_bucket(total_paid: Column, scheduled: Column) -> Column:
    """Payments in a window against the scheduled monthly payment. Only
    accounts without a payment made none; a missing schedule asks for nothing."""
    return (F.when(total_paid.isNull(), F.lit("made no payment"))
            .when(total_paid < scheduled, F.lit("made partial Payment <1 payment"))
            .when(total_paid < F.round(scheduled * 2, 2), F.lit("made 1+ payment"))
            .otherwise(F.lit("made 2+ payment")))


def contact_and_payment(t: Tables, accounts: DataFrame, start, end) -> DataFrame:
    """Attach window call sums, paid total and both bucket labels to
    ``accounts`` (account, pi_constant)."""
    s, e = lit_date(start), lit_date(end)
    calls = t.call_log.where(F.col("call_date").between(s, e) & (F.col("account") != 0))
    calls = calls.groupBy("account").agg(
        F.sum("attempt").cast("long").alias("attempts"), F.sum("contact").cast("long").alias("contacts"),
        F.sum("right_party_contact").cast("long").alias("rpcs"), F.sum("offered").cast("long").alias("offered"))
    pays = t.loan_transactions.where(F.col("report_date").between(s, e)
                                     & (F.coalesce(F.col("int_activity"), F.lit(0)) > 0))
    pays = pays.groupBy("account").agg(F.round(F.sum("activity_total"), 2).alias("total_paid"))
    j = accounts.join(calls, "account", "left").join(pays, "account", "left")
    return (j.withColumn("call_bucket", call_bucket(F.col("attempts"), F.col("contacts"), F.col("rpcs"),
                                                    F.col("offered")))
            .withColumn("payment_bucket", payment_bucket(F.col("total_paid"), F.round("pi_constant", 2))))


def contact_payment_buckets(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2023, 11, 1),
                            end: dt.date = dt.date(2023, 11, 30)) -> DataFrame:
    """Every account in the daily panel on ``end`` labelled by call outcome
    and by payments against its scheduled amount over [start, end]."""
    t = Tables(spark, base_dir)
    acc = t.loan_daily.where(F.col("run_date") == lit_date(end)).select("account", "pi_constant") \
        .dropDuplicates(["account"])
    j = contact_and_payment(t, acc, start, end)
    return j.select("account", "attempts", "contacts", "rpcs", "offered", "call_bucket", money("total_paid"), "pi_constant",
                    "payment_bucket")


def call_notes_report(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2023, 11, 1),
                      end: dt.date = dt.date(2023, 11, 30)) -> DataFrame:
    """Delinquent (30-59 days) first-lien performing accounts reached by a
    right-party call in [start, end] that made no payment, with each of
    their notes in the window stitched into full text."""
    t = Tables(spark, base_dir)
    daily = snapshot_at(t.loan_daily, "run_date", end)
    daily = daily.where(F.col("close_code").isin(*OPEN_CODES) & (F.col("overall_mba") == "30 - 59 DAYS")
                        & (F.col("lien_position") == 1))
    daily = daily.join(performing_deals(t.deal_names), "investor_code", "left_semi")
    acc = daily.select("account", "pi_constant").dropDuplicates(["account"])
    j = contact_and_payment(t, acc, start, end)
    keep = j.where((F.col("payment_bucket") == "made no payment")
                   & (F.col("call_bucket") == "outbound dial_contact_rpc")).select("account")
    msgs = t.activity_messages.where(F.col("tran_date").between(lit_date(start), lit_date(end)))
    msgs = msgs.join(keep, "account", "left_semi")
    return stitch_notes(msgs).select(*NOTE_KEYS, "note")


_STITCH_SQL = """
with f as (select distinct account, tran_date, tran_time, seq, message from activity_messages),
g as (select account, tran_date, tran_time, count(distinct seq) as n, min(seq) as lo, max(seq) as hi, count(*) as rows,
        bool_or(message is null) as has_null,
        string_agg(rtrim(message), '' order by seq) as joined
      from f group by all)
select account, tran_date, tran_time, cast(n as int) as fragments,
  (lo = 1 and hi = n and rows = n and not has_null) as complete,
  case when lo = 1 and hi = n and rows = n and not has_null then joined end as note
from g
"""

STITCH_NOTE_FRAGMENTS_SQL = _STITCH_SQL

NOTE_KEYWORD_HITS_SQL = f"""
with n as ({_STITCH_SQL}),
k as (select unnest(['hardship', 'job loss', 'unemployment', 'promised', 'pagará']) as keyword)
select n.account, k.keyword, count(*) as notes, min(n.tran_date) as first_date, max(n.tran_date) as last_date
from n join k on contains(lower(n.note), k.keyword) where n.complete group by all
"""

_BUCKETS_SQL = """
calls as (select account, sum(attempt) as attempts, sum(contact) as contacts, sum(right_party_contact) as rpcs,
            sum(offered) as offered from call_log
          where call_date between date '2023-11-01' and date '2023-11-30' and account <> 0 group by account),
pays as (select account, round(sum(activity_total), 2) as total_paid from loan_transactions
         where report_date between date '2023-11-01' and date '2023-11-30' and coalesce(int_activity, 0) > 0
         group by account),
lab as (select a.account, c.attempts, c.contacts, c.rpcs, c.offered,
          case when c.account is null then 'no call'
               when c.contacts = 0 and c.attempts >= 1 then 'outbound dial_no contact'
               when c.contacts >= 1 and c.attempts >= 1 and c.rpcs >= 1 then 'outbound dial_contact_rpc'
               when c.contacts >= 1 and c.attempts >= 1 and c.rpcs = 0 then 'outbound dial_contact_norpc'
               when c.offered >= 0 and c.attempts = 0 then 'made no outbound dial_recieved inbound'
               else 'None' end as call_bucket,
          p.total_paid, a.pi_constant,
          case when p.total_paid is null then 'made no payment'
               when p.total_paid < round(a.pi_constant, 2) then 'made partial Payment <1 payment'
               when p.total_paid < round(a.pi_constant * 2, 2) then 'made 1+ payment'
               else 'made 2+ payment' end as payment_bucket
        from acc a left join calls c using (account) left join pays p using (account))
"""

CONTACT_PAYMENT_BUCKETS_SQL = """
with acc as (select distinct account, pi_constant from loan_daily where run_date = date '2023-11-30'),
""" + _BUCKETS_SQL + "select * from lab"

CALL_NOTES_REPORT_SQL = """
with acc as (select distinct d.account, d.pi_constant from loan_daily d
             join deal_names n on n.investor_number = d.investor_code
             where d.run_date = (select max(run_date) from loan_daily where run_date <= date '2023-11-30')
               and d.close_code in (1, 6, 9) and n.category not in ('DEFICIENCY', 'CHARGE-OFF')
               and d.overall_mba = '30 - 59 DAYS' and d.lien_position = 1),
""" + _BUCKETS_SQL + """,
keep as (select account from lab where payment_bucket = 'made no payment'
         and call_bucket = 'outbound dial_contact_rpc'),
f as (select distinct account, tran_date, tran_time, seq, message from activity_messages
      where tran_date between date '2023-11-01' and date '2023-11-30' and account in (select account from keep)),
g as (select account, tran_date, tran_time, count(distinct seq) as n, min(seq) as lo, max(seq) as hi, count(*) as rows,
        bool_or(message is null) as has_null, string_agg(rtrim(message), '' order by seq) as joined
      from f group by all)
select account, tran_date, tran_time,
  case when lo = 1 and hi = n and rows = n and not has_null then joined end as note from g
"""
