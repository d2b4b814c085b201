"""Code lists and population filters shared by the servicing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# close_code values of an open account (1, 6, 9) and of an active one (1, 6).
OPEN_CODES = (1, 6, 9)
ACTIVE_CODES = (1, 6)
# Investor categories that mark a loan as no longer serviced as a performing loan.
CLOSED_CATEGORIES = ("DEFICIENCY", "CHARGE-OFF")
# Reversal transaction codes (negative amounts undo an earlier posting).
REVERSAL_CODES = ("PF", "SPO", "FC", "RCA", "SDI")
# Call outcomes that record a promise to pay.
PROMISE_CODES = ("PROMISE_TO_PAY", "PROMISE_PAY_ACH", "Phonepay with IPA and Promise")
# Transaction codes that count as recoveries on charged-off loans (payments plus reversals).
RECOVERY_CODES = ("AP", "PA", "PR", "PT", "RP", "SR", "SRA", "SWA", "SWP", "CWA", "CWP", "GP", "RRN",
                  "PF", "SPO", "FC", "RCA", "SDI")
# Transaction codes that count as a borrower payment in the contact funnel.
FUNNEL_PAYMENT_CODES = ("AP", "GP", "PA", "PR", "PT", "RP", "RRN", "SR", "SRA", "SRL", "SWA", "SWP",
                        "CWA", "CWP")
# Investor codes whose loans are left out of recovery reporting.
BAD_INVESTOR_CODES = (951, 952)


def is_current(due: str | Column = "mba_payments_due") -> Column:
    """Current means fewer than one payment due; a null count is not current."""
    c = F.col(due) if isinstance(due, str) else due
    return F.coalesce(c < 1, F.lit(False))


def deal_attributes(deal_names: DataFrame, *cols: str) -> DataFrame:
    """Deal dimension keyed by ``investor_code``, restricted to ``cols``."""
    return deal_names.select(F.col("investor_number").alias("investor_code"), *cols)


def performing_deals(deal_names: DataFrame) -> DataFrame:
    """Investor codes whose category is not DEFICIENCY or CHARGE-OFF."""
    return (deal_names.where(~F.col("category").isin(*CLOSED_CATEGORIES))
            .select(F.col("investor_number").alias("investor_code")))


def charge_off_codes(deal_names: DataFrame) -> DataFrame:
    return (deal_names.where(F.col("category") == "CHARGE-OFF")
            .select(F.col("investor_number").alias("investor_code")))


def payment_amount(df: DataFrame | None = None) -> Column:
    """Principal plus interest of a transaction row, nulls as 0."""
    return F.coalesce(F.col("int_activity"), F.lit(0)) + F.coalesce(F.col("prin_activity"), F.lit(0))


def dq_bucket(due: str = "mba_payments_due") -> Column:
    c = F.col(due)
    return (F.when(c.isNull(), F.lit("unknown")).when(c <= 0, F.lit("current")).when(c == 1, F.lit("30"))
            .when(c == 2, F.lit("60")).otherwise(F.lit("90+")))


def money(name: str, digits: int = 28) -> Column:
    """An amount column in cents with a fixed number of digits; sums widen it otherwise."""
    return F.col(name).cast(f"decimal({digits},2)").alias(name)


def lien_label(col: str = "lien_position") -> Column:
    return F.when(F.col(col) == 1, F.lit("1st Liens")).when(F.col(col) >= 2, F.lit("2nd Liens"))


def loan_type(col: str = "lien_position") -> Column:
    return F.when(F.col(col).between(1, 2), F.lit("Secured")).when(F.col(col) >= 3, F.lit("Unsecured"))
