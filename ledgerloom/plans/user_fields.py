"""User-defined fields: campaign codes and ACH bank versions.

Campaign codes carry a four-character prefix and an expiration text in
``MM/dd/yy``; the ACH field is a version chain with begin and end dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import text_date, text_date_status
from ledgerloom.operators.events import version_changes
from ledgerloom.sources.sinks import target_path
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import Tables

CAMPAIGN_FIELD = "CMPN"
ACH_FIELD = "ACHB"
NO_DATE = "1901-01-01"  # stands for "no usable date" when comparing campaign dates
# Campaign classes and the case-blind keywords that put a campaign name in them.
CAMPAIGN_CLASSES: list[tuple[str, tuple[str, ...]]] = [
    ("Streamline", ("stream", "stl")),
    ("Forbearance", ("forb", "ext")),
    ("Mod", ("mod",)),
    ("Refi", ("refi",)),
    ("Retention", ("retention",)),
]


def campaign_name():
    """Campaign name: the field value after its four-character prefix, right-trimmed."""
    return F.rtrim(F.substring(F.col("field_value"), 5, 1 << 30))


def campaign_expiration_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every campaign-code row with its expiration text parsed (two-digit
    years 00-49 are 20xx) and a status: ok, missing, zero or invalid."""
    u = Tables(spark, base_dir).user_fields.where(F.col("field_code") == CAMPAIGN_FIELD)
    return u.select("account", "begin_date", campaign_name().alias("campaign_name"), "expiration_text",
                    text_date("expiration_text").alias("expiration_date"),
                    text_date_status("expiration_text").alias("status"))


def last_campaign_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account the campaign class(es) it was last in, by latest
    expiration date; ties kept; 'N/A' when no class has a usable date."""
    u = Tables(spark, base_dir).user_fields
    t = F.trim(F.col("expiration_text"))
    u = u.where((F.col("field_code") == CAMPAIGN_FIELD) & F.col("expiration_text").isNotNull() & (t != "")
                & (t != "00/00/00"))
    name = F.lower(campaign_name())
    day = F.coalesce(text_date("expiration_text"), F.lit(NO_DATE).cast("date"))
    def has_any(kws):
        cond = F.lit(False)
        for k in kws:
            cond = cond | name.contains(k)
        return cond

    classes = F.array(*[F.when(has_any(kws), F.lit(c)) for c, kws in CAMPAIGN_CLASSES])
    rows = u.select("account", day.alias("d"), F.array_compact(classes).alias("cls"))
    per_class = rows.select("account", "d", F.explode_outer("cls").alias("last_class")) \
        .groupBy("account", "last_class").agg(F.max("d").alias("last_date"))
    best = per_class.where(F.col("last_class").isNotNull()).groupBy("account").agg(F.max("last_date").alias("_best"))
    accounts = rows.select("account").distinct().join(best, "account", "left")
    accounts = accounts.withColumn("_best", F.coalesce("_best", F.lit(NO_DATE).cast("date")))
    hit = per_class.join(accounts, "account").where(
        (F.col("last_date") == F.col("_best")) & (F.col("_best") != F.lit(NO_DATE).cast("date"))
        & F.col("last_class").isNotNull()).select("account", "last_class", "last_date")
    none = accounts.where(F.col("_best") == F.lit(NO_DATE).cast("date")).select(
        "account", F.lit("N/A").alias("last_class"), F.lit(None).cast("date").alias("last_date"))
    return hit.unionByName(none)


def scd2_value_changes(spark: SparkSession, base_dir: str, field_code: str = ACH_FIELD) -> DataFrame:
    """Versions whose value differs from the version that ended the day this
    one begins."""
    u = Tables(spark, base_dir).user_fields.where(F.col("field_code") == field_code).distinct()
    ch = version_changes(u, ["account", "field_code"], "begin_date", "end_date", "field_value")
    return ch.select("account", "begin_date", "old_value", "new_value")


def clean_history(versions: DataFrame) -> DataFrame:
    """Mark the versions that make up the clean history.

    Per (account, field_code) and begin date only the greatest version by value,
    then expiration text, is returned. ``is_kept`` is false where it equals the
    version before; kept ones carry ``valid_to``, the begin date of the next kept
    one, and ``is_current`` on the last. Values stay as they came, so the result
    can be cleaned again together with later arrivals.
    """
    keys = ["account", "field_code"]
    one = versions.repartition(*keys).groupBy(*keys, "begin_date").agg(F.max(F.struct("field_value", "expiration_text")).alias("_v"))
    one = one.select(*keys, "begin_date", "_v.*")
    w = Window.partitionBy(*keys).orderBy("begin_date")
    text = F.struct(F.rtrim("field_value").alias("value"), "expiration_text")
    one = one.withColumn("is_kept", F.row_number().over(w).eqNullSafe(1) | ~F.lag(text).over(w).eqNullSafe(text))
    following = F.min(F.when(F.col("is_kept"), F.col("begin_date"))).over(w.rowsBetween(1, Window.unboundedFollowing))
    one = one.withColumn("valid_to", F.when(F.col("is_kept"), following))
    return one.withColumn("is_current", F.col("is_kept") & F.col("valid_to").isNull())


def merge_versions(spark: SparkSession, versions: DataFrame, target: str, buckets: int = 64) -> DataFrame:
    """Merge a batch of versions into the table at ``target`` and return the clean history.

    The table keeps every version that may count again once others arrive, so
    any split and order of batches gives the same history. Accounts are dealt
    into ``buckets``; only those that the batch touches are read and written.
    """
    table = StoredTable(spark, target, "bucket")
    cols = ["account", "field_code", "field_value", "expiration_text", "begin_date"]
    bucket = F.pmod(F.xxhash64("account"), F.lit(buckets)).cast("int")
    new = versions.select(*cols, bucket.alias("bucket"))
    stored = table.touched(new)
    both = new if stored is None else new.unionByName(stored.select(*cols, "bucket"))
    table.replace(clean_history(both.drop("bucket")).withColumn("bucket", bucket))
    return table.read().where("is_kept").select(*cols[:2], F.rtrim("field_value").alias("field_value"), *cols[3:], "valid_to", "is_current")


def merge_user_fields_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The clean version history of user fields after merging the feed into it."""
    path = target_path(spark, "user_fields_history", target, source=base_dir)
    return merge_versions(spark, Tables(spark, base_dir).user_fields, path)


_TEXT_DATE_SQL = """case when regexp_full_match(trim(expiration_text), '[0-9]{2}/[0-9]{2}/[0-9]{2}') then
  try_strptime(substr(trim(expiration_text), 1, 6) ||
    case when cast(substr(trim(expiration_text), 7, 2) as int) < 50 then '20' else '19' end ||
    substr(trim(expiration_text), 7, 2), '%m/%d/%Y')::date end"""

CAMPAIGN_EXPIRATION_DATES_SQL = f"""
select account, begin_date, rtrim(substr(field_value, 5)) as campaign_name, expiration_text,
  {_TEXT_DATE_SQL} as expiration_date,
  case when expiration_text is null or trim(expiration_text) = '' then 'missing'
       when trim(expiration_text) = '00/00/00' then 'zero'
       when {_TEXT_DATE_SQL} is null then 'invalid' else 'ok' end as status
from user_fields where field_code = 'CMPN'
"""

LAST_CAMPAIGN_CATEGORY_SQL = f"""
with r as (select account, lower(rtrim(substr(field_value, 5))) as name,
             coalesce({_TEXT_DATE_SQL}, date '1901-01-01') as d
           from user_fields where field_code = 'CMPN' and expiration_text is not null
             and trim(expiration_text) <> '' and trim(expiration_text) <> '00/00/00'),
c as (select account, 'Streamline' as cls, d from r where contains(name, 'stream') or contains(name, 'stl')
      union all select account, 'Forbearance', d from r where contains(name, 'forb') or contains(name, 'ext')
      union all select account, 'Mod', d from r where contains(name, 'mod')
      union all select account, 'Refi', d from r where contains(name, 'refi')
      union all select account, 'Retention', d from r where contains(name, 'retention')),
pc as (select account, cls, max(d) as last_date from c group by all),
a as (select r.account, coalesce(max(pc.last_date), date '1901-01-01') as best from r
      left join pc on pc.account = r.account group by r.account)
select pc.account, pc.cls as last_class, pc.last_date from pc join a on a.account = pc.account
where pc.last_date = a.best and a.best <> date '1901-01-01'
union all
select account, 'N/A', null from a where best = date '1901-01-01'
"""

SCD2_VALUE_CHANGES_SQL = """
with u as (select distinct * from user_fields where field_code = 'ACHB')
select r.account, r.begin_date, q.field_value as old_value, r.field_value as new_value
from u r join u q on q.account = r.account and q.field_code = r.field_code and q.end_date = r.begin_date
where q.field_value <> r.field_value
"""

MERGE_USER_FIELDS_HISTORY_SQL = """
with r as (select * from (select *, row_number() over (partition by account, field_code, begin_date
        order by field_value desc nulls last, expiration_text desc nulls last) as rn from user_fields) where rn = 1),
l as (select account, field_code, rtrim(field_value) as field_value, expiration_text, begin_date,
        lag(rtrim(field_value)) over w as pv, lag(expiration_text) over w as pe, lag(begin_date) over w as pb
      from r window w as (partition by account, field_code order by begin_date)),
k as (select * from l where not (pb is not null and pv is not distinct from field_value
                                 and pe is not distinct from expiration_text))
select account, field_code, field_value, expiration_text, begin_date,
  lead(begin_date) over (partition by account, field_code order by begin_date) as valid_to,
  lead(begin_date) over (partition by account, field_code order by begin_date) is null as is_current
from k
"""
