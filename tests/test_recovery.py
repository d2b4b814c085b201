import os

import pytest

from ledgerloom.plans import recovery as R
from tests.oracle import assert_same

CASES = [
    (R.recovery_snapshot_report, R.RECOVERY_SNAPSHOT_REPORT_SQL),
    (R.charge_off_age_balance, R.CHARGE_OFF_AGE_BALANCE_SQL),
    (R.latest_liquidation, R.LATEST_LIQUIDATION_SQL),
    (R.recovery_vintage_report, R.RECOVERY_VINTAGE_REPORT_SQL),
    (R.cumulative_recovery_curve, R.CUMULATIVE_RECOVERY_CURVE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, sf, fn, sql):
    base = os.path.join(data_root, sf)
    assert_same(fn(spark, base), sql, base)
