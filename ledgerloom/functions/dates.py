"""Date arithmetic for month-end panels and a business-day calendar.

Month arithmetic counts *month boundaries crossed* (2023-01-31 to
2023-02-01 is one month), which is what servicing reports mean by "months
since".  Spark's ``months_between`` / ``datediff(MONTH)`` count elapsed
months instead, so every month offset here goes through an integer month
index ``year * 12 + month - 1``.  Joining panels on that index turns a
month-offset condition into a plain equi-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# Holidays observed by the servicing calendar in the fourth quarter of 2023
# (Columbus Day, Veterans Day observed, Thanksgiving, Christmas).
DEFAULT_HOLIDAYS: tuple[str, ...] = ("2023-10-09", "2023-11-10", "2023-11-23", "2023-12-25")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lit_date(value: dt.date | str | Column) -> Column:
    """A date parameter as a literal column (never ``current_date()``)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def month_index(col: Column | str) -> Column:
    """Integer month number ``year * 12 + month - 1`` of a date."""
    c = _c(col)
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def month_end_of_index(idx: Column | str) -> Column:
    """Last day of the month with the given month index."""
    i = _c(idx)
    return F.last_day(F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (end minus start)."""
    return month_index(end) - month_index(start)


def month_end(col: Column | str) -> Column:
    return F.last_day(_c(col))


def add_month_ends(col: Column | str, n: int | Column) -> Column:
    """Month end ``n`` months after the month of ``col``; always a month end,
    so 2016-02-29 minus one month is 2016-01-31, not 2016-01-29."""
    return F.last_day(F.add_months(F.trunc(_c(col), "MM"), n))


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col), "MM")


def day_end_stamp(col: Column | str) -> Column:
    """Posting timestamp of a day: the date at 23:59:00."""
    return F.to_timestamp_ntz(F.concat(F.date_format(_c(col), "yyyy-MM-dd"), F.lit(" 23:59:00")))


def is_weekday(col: Column | str) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return ~F.dayofweek(_c(col)).isin(1, 7)


def business_calendar(spark: SparkSession, start: dt.date | str | Column, end: dt.date | str | Column,
                      holidays: Iterable[str] = DEFAULT_HOLIDAYS) -> DataFrame:
    """One row per calendar day in [start, end].

    Columns: ``cal_date``, ``is_business_day`` (weekday and not a holiday),
    ``prior_business_day`` (latest business day strictly before),
    ``month_end``, ``last_business_day`` (of the day's month; null when the
    month has none inside the range).  Size is bounded by the number of days
    in the span, never by the data, so it is safe to broadcast.
    """
    hol = [h if isinstance(h, str) else h.isoformat() for h in holidays]
    days = spark.range(1).select(
        F.explode(F.sequence(lit_date(start), lit_date(end), F.expr("interval 1 day"))).alias("cal_date"))
    return _calendar_columns(days, hol)


def calendar_covering(df: DataFrame, date_col: str, holidays: Iterable[str] = DEFAULT_HOLIDAYS,
                      pad_days: int = 40) -> DataFrame:
    """Business calendar spanning the dates of ``df[date_col]`` plus padding.

    The span is computed lazily by a min/max aggregate, so nothing reaches
    the driver; the padding makes ``prior_business_day`` and
    ``last_business_day`` defined at the edges.
    """
    hol = [h if isinstance(h, str) else h.isoformat() for h in holidays]
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        F.date_sub(F.trunc("lo", "MM"), pad_days),
        F.date_add(F.last_day("hi"), pad_days),
        F.expr("interval 1 day"))).alias("cal_date"))
    return _calendar_columns(days, hol)


def _calendar_columns(days: DataFrame, holidays: list[str]) -> DataFrame:
    hol = F.array(*[F.lit(h).cast("date") for h in holidays]) if holidays else F.array().cast("array<date>")
    cal = days.withColumn("is_business_day", is_weekday("cal_date") & ~F.array_contains(hol, F.col("cal_date")))
    bd = F.when(F.col("is_business_day"), F.col("cal_date"))
    # The calendar is a few thousand rows at most: one ordered partition is fine.
    w_before = Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, -1)
    cal = cal.withColumn("prior_business_day", F.max(bd).over(w_before))
    cal = cal.withColumn("month_end", F.last_day("cal_date"))
    w_month = Window.partitionBy("month_end")
    return cal.withColumn("last_business_day", F.max(bd).over(w_month))


def month_business_ends(calendar: DataFrame) -> DataFrame:
    """Per month end, the last business day of that month."""
    return (calendar.where(F.col("last_business_day").isNotNull())
            .select("month_end", "last_business_day").dropDuplicates(["month_end"]))


def text_date(col: Column | str) -> Column:
    """Parse ``MM/dd/yy`` text; 00-49 are 20xx and 50-99 are 19xx.

    Blank, ``00/00/00`` and anything that is not a real calendar date give
    null (``try_to_date`` never raises).
    """
    t = F.trim(_c(col))
    yy = F.substring(t, 7, 2)
    century = F.when(yy.try_cast("int") < 50, F.lit("20")).otherwise(F.lit("19"))
    full = F.concat(F.substring(t, 1, 6), century, yy)
    ok = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$")
    return F.when(ok, F.try_to_date(full, "MM/dd/yyyy"))


def text_date_status(col: Column | str) -> Column:
    """Why a ``MM/dd/yy`` text does or does not give a date."""
    t = F.trim(_c(col))
    return (F.when(_c(col).isNull() | (t == ""), F.lit("missing"))
            .when(t == "00/00/00", F.lit("zero"))
            .when(text_date(col).isNull(), F.lit("invalid"))
            .otherwise(F.lit("ok")))
