import os

import pytest

from ledgerloom.operators import panel
from ledgerloom.plans import streaks
from tests.oracle import assert_same

CASES = [
    (streaks.current_streak, streaks.CURRENT_STREAK_SQL),
    (streaks.streak_roll_rate, streaks.STREAK_ROLL_RATE_SQL),
    (streaks.roll_rate_report, streaks.ROLL_RATE_REPORT_SQL),
    (streaks.delinquent_month_count, streaks.DELINQUENT_MONTH_COUNT_SQL),
    (streaks.balance_month_change, streaks.BALANCE_MONTH_CHANGE_SQL),
    (streaks.nonincreasing_due_streak, streaks.NONINCREASING_DUE_STREAK_SQL),
    (streaks.months_on_book, streaks.MONTHS_ON_BOOK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, sf, fn, sql):
    base = os.path.join(data_root, sf)
    assert_same(fn(spark, base), sql, base)


def test_longer_panels_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(panel, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr("id % 500 as account", "date'2025-01-31' as run_date")
    got = panel.distinct_panel(rows)
    assert got.count() == 500 and got.rdd.getNumPartitions() == 20
