import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import models as M
from ledgerloom.plans.recovery import cumulative_recovery_curve
from tests.oracle import duck


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_cure_model_holdout_auc(spark, data_root, sf):
    auc = M.cure_holdout_auc(spark, os.path.join(data_root, sf))
    assert auc >= 0.70, auc


def test_cure_scores_cover_delinquent_open_loans(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = M.cure_propensity_scores(spark, base).collect()
    exp = duck(base).sql("""select count(distinct account) from loan_month
        where run_date = (select max(run_date) from loan_month) and close_code in (1, 6, 9)
          and mba_payments_due >= 1""").fetchall()[0][0]
    assert len(got) == exp == len({r["account"] for r in got})
    assert all(0.0 <= r["score"] <= 1.0 for r in got)


def test_promise_model_beats_chance(spark, data_root):
    auc = M.promise_holdout_auc(spark, os.path.join(data_root, "sf0.1"))
    assert auc > 0.55, auc


def test_recovery_forecast_beats_flat_curve_on_held_out_months(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    curve = cumulative_recovery_curve(spark, base).cache()
    cut = "2023-06-30"
    fc = M.recovery_forecast(curve, horizon_months=36, observed_until=cut)
    actual = curve.select("cohort", "months_since", F.col("cumulative_collected").cast("double").alias("act"))
    j = fc.join(actual, ["cohort", "months_since"]).where(F.col("is_forecast"))
    seen = fc.where(~F.col("is_forecast")).groupBy("cohort").agg(F.max("cumulative_collected").alias("flat"))
    j = j.join(seen, "cohort")
    err = j.agg(F.sum(F.abs(F.col("cumulative_collected") - F.col("act"))).alias("model"),
                F.sum(F.abs(F.col("flat") - F.col("act"))).alias("flat")).first()
    assert err["model"] < err["flat"], err
    full = M.charge_off_recovery_forecast(spark, base).collect()
    assert all(r["cumulative_collected"] is not None for r in full)
