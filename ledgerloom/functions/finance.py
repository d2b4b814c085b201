"""Loan arithmetic expressed as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def amortized_payment(principal: Column | str, annual_rate_pct: Column | str, months: Column | str) -> Column:
    """Level monthly payment ``P * r / (1 - (1 + r)^-n)`` with ``r`` the
    monthly rate (annual percent / 1200); ``P / n`` when the rate is zero.
    Rounded half up to cents, as decimal(18,2).  Null when ``n`` < 1."""
    p = _c(principal).cast("double")
    r = _c(annual_rate_pct).cast("double") / 1200.0
    n = _c(months).cast("double")
    pay = F.when(n < 1, F.lit(None)).when(r == 0, p / n).otherwise(p * r / (1 - F.pow(1 + r, -n)))
    return F.round(pay, 2).cast("decimal(18,2)")
