import os
import tempfile

import pytest

from ledgerloom.plans import lossmit as L
from ledgerloom.plans import refi as RF
from ledgerloom.plans import user_fields as U
from tests.oracle import assert_same

CASES = [
    (RF.refi_candidates_report, RF.REFI_CANDIDATES_REPORT_SQL),
    (RF.refi_payment_screen, RF.REFI_PAYMENT_SCREEN_SQL),
    (RF.proposed_rate_fill, RF.PROPOSED_RATE_FILL_SQL),
    (RF.amortized_payment, RF.AMORTIZED_PAYMENT_SQL),
    (L.lossmit_current_status, L.LOSSMIT_CURRENT_STATUS_SQL),
    (L.denial_reason_latest, L.DENIAL_REASON_LATEST_SQL),
    (L.latest_daily_snapshot, L.LATEST_DAILY_SNAPSHOT_SQL),
    (U.campaign_expiration_dates, U.CAMPAIGN_EXPIRATION_DATES_SQL),
    (U.last_campaign_category, U.LAST_CAMPAIGN_CATEGORY_SQL),
    (U.scd2_value_changes, U.SCD2_VALUE_CHANGES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, sf, fn, sql):
    base = os.path.join(data_root, sf)
    assert_same(fn(spark, base), sql, base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_user_field_history_merge_is_idempotent(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    target = os.path.join(tempfile.mkdtemp(prefix="uf-"), "history")
    assert_same(U.merge_user_fields_history(spark, base, target), U.MERGE_USER_FIELDS_HISTORY_SQL, base)
    assert_same(U.merge_user_fields_history(spark, base, target), U.MERGE_USER_FIELDS_HISTORY_SQL, base)


def test_refi_report_sorted_by_balance(spark, data_root):
    rows = RF.refi_candidates_report(spark, os.path.join(data_root, "sf0.01")).collect()
    bal = [r["principal_balance"] for r in rows]
    assert bal == sorted(bal, reverse=True)


def test_text_dates(spark):
    from pyspark.sql import functions as F
    from ledgerloom.functions.dates import text_date, text_date_status
    # Made-up expiration texts covering the century split, blanks and bad dates.
    vals = ["12/31/49", "01/01/50", "00/00/00", "", "  ", None, "02/30/23", "1/5/23", " 07/04/24 "]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [(r[0], r[1]) for r in df.select(text_date("t").cast("string"), text_date_status("t")).collect()]
    assert got == [("2049-12-31", "ok"), ("1950-01-01", "ok"), (None, "zero"), (None, "missing"),
                   (None, "missing"), (None, "missing"), (None, "invalid"), (None, "invalid"),
                   ("2024-07-04", "ok")]
