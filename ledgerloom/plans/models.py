"""Learned servicing models: cure propensity of delinquent loans, which
promise calls are kept, and a recovery forecast for charge-off cohorts.

Features are built with the same window operators as the reports (one
shuffle by account, only data dated on or before each row's own date), and
the models are Spark ML pipelines, so training and scoring are distributed
like every other step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.dates import add_month_ends, calendar_covering, lit_date, month_diff, month_index
from ledgerloom.functions.text import fold
from ledgerloom.operators.events import next_on_or_after
from ledgerloom.operators.panel import distinct_panel, lookback_count, month_streak, next_month_row
from ledgerloom.plans.calls import agent_directory
from ledgerloom.plans.common import OPEN_CODES, REVERSAL_CODES, is_current, payment_amount
from ledgerloom.plans.recovery import cumulative_recovery_curve
from ledgerloom.sources.tables import Tables

CURE_FEATURES = ["due", "prev_due", "due_change", "delinquent_months", "months_present", "clean_streak",
                 "months_on_book", "fico", "note_rate", "log_balance", "payment_ratio", "late_fee", "lien_position",
                 "attempts", "contacts", "rpcs", "promises", "paid_ratio", "payments"]


def _gbt(features: list[str], seed: int = 7) -> Pipeline:
    va = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, stepSize=0.2, seed=seed)
    return Pipeline(stages=[va, gbt])


def _score(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("score", vector_to_array("probability")[1].cast("double"))


def cure_features(t: Tables) -> DataFrame:
    """One row per (account, month end) with history, call and payment
    features known at that month end, plus the next month's outcome."""
    p = distinct_panel(t.loan_month.select("account", "run_date", "close_code", "mba_payments_due",
                                           "principal_balance", "pi_constant", "uncoll_late_fee", "fico", "note_rate",
                                           "lien_position", "serv_begin_date"))
    mi = month_index("run_date")
    w = Window.partitionBy("account").orderBy(mi)
    p = p.withColumn("prev_due", F.when(F.lag(mi).over(w) == mi - 1, F.lag("mba_payments_due").over(w)))
    p = lookback_count(p, "account", "run_date", F.col("mba_payments_due") >= 1, 12, "delinquent_months",
                       "months_present")
    p = month_streak(p, "account", "run_date", F.col("close_code").isin(*OPEN_CODES) & is_current(), 36,
                     "clean_streak")
    p = next_month_row(p, "account", "run_date", ["mba_payments_due"])
    calls = t.call_log.where(F.col("account") != 0).groupBy("account", F.last_day("call_date").alias("run_date")).agg(
        F.sum("attempt").alias("attempts"), F.sum("contact").alias("contacts"),
        F.sum("right_party_contact").alias("rpcs"),
        F.count(F.when(fold("call_description").contains("promise"), 1)).alias("promises"))
    pays = t.loan_transactions.where(~F.col("tran_code").isin(*REVERSAL_CODES)).groupBy(
        "account", F.last_day("report_date").alias("run_date")).agg(
        F.sum(payment_amount()).alias("_paid"), F.count(F.lit(1)).alias("payments"))
    p = p.join(calls, ["account", "run_date"], "left").join(pays, ["account", "run_date"], "left")
    bal = F.col("principal_balance").cast("double")
    pi = F.col("pi_constant").cast("double")
    return p.select(
        "account", "run_date", "close_code", "next_present",
        F.when(F.col("next_present"), is_current("next_mba_payments_due").cast("double")).alias("label"),
        F.coalesce(F.col("mba_payments_due"), F.lit(-1)).cast("double").alias("due"),
        F.coalesce(F.col("prev_due"), F.lit(-1)).cast("double").alias("prev_due"),
        F.coalesce(F.col("mba_payments_due") - F.col("prev_due"), F.lit(0)).cast("double").alias("due_change"),
        F.col("delinquent_months").cast("double"), F.col("months_present").cast("double"),
        F.col("clean_streak").cast("double"),
        F.coalesce(month_diff("serv_begin_date", "run_date"), F.lit(-1)).cast("double").alias("months_on_book"),
        F.coalesce(F.col("fico"), F.lit(-1)).cast("double").alias("fico"),
        F.coalesce(F.col("note_rate").cast("double"), F.lit(-1.0)).alias("note_rate"),
        F.log1p(F.greatest(bal, F.lit(0.0))).alias("log_balance"),
        F.coalesce(F.try_divide(pi, bal), F.lit(0.0)).alias("payment_ratio"),
        F.coalesce(F.col("uncoll_late_fee").cast("double"), F.lit(0.0)).alias("late_fee"),
        F.coalesce(F.col("lien_position"), F.lit(0)).cast("double").alias("lien_position"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("attempts", "contacts", "rpcs",
                                                                           "promises", "payments")],
        F.coalesce(F.try_divide(F.col("_paid").cast("double"), pi), F.lit(0.0)).alias("paid_ratio"),
        "mba_payments_due")


def _delinquent_open(df: DataFrame) -> DataFrame:
    return df.where(F.col("close_code").isin(*OPEN_CODES) & (F.col("mba_payments_due") >= 1))


def train_cure_model(features: DataFrame, train_until):
    """Fit on delinquent open rows up to ``train_until`` whose next month is known."""
    train = _delinquent_open(features).where(F.col("next_present") & (F.col("run_date") <= lit_date(train_until)))
    return _gbt(CURE_FEATURES).fit(train)


def cure_propensity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each delinquent open loan at the latest month end is
    current a month later, from a model trained on every earlier month
    pair."""
    t = Tables(spark, base_dir)
    feats = _delinquent_open(cure_features(t)).cache()
    f = feats.withColumn("_last", t.loan_month.agg(F.max("run_date")).scalar())
    train = f.where(F.col("next_present") & (F.col("run_date") <= add_month_ends("_last", -1)))
    model = _gbt(CURE_FEATURES).fit(train)
    score_rows = f.where(F.col("run_date") == F.col("_last"))
    return _score(model, score_rows).select("account", "score")


def cure_holdout_auc(spark: SparkSession, base_dir: str, train_until: dt.date = dt.date(2023, 10, 31),
                     eval_month: dt.date = dt.date(2023, 11, 30)) -> float:
    """Area under the ROC curve of the cure model on a held-out month pair."""
    feats = cure_features(Tables(spark, base_dir)).cache()
    model = train_cure_model(feats, train_until)
    test = _delinquent_open(feats).where(F.col("next_present") & (F.col("run_date") == lit_date(eval_month)))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return ev.evaluate(model.transform(test))


PROMISE_FEATURES = ["hour", "weekday", "outbound", "inbound", "is_promise", "is_phonepay", "is_hardship",
                    "is_refusal", "duration", "dept_collections", "dept_early", "dept_late", "dept_lossmit",
                    "due", "late_fee", "log_balance", "calls_before"]


def promise_features(t: Tables) -> DataFrame:
    """Right-party calls with call, agent and delinquency features, and
    whether a payment followed within seven days (``label``)."""
    calls = t.call_log.where((F.col("account") != 0) & (F.col("right_party_contact") == 1)).distinct()
    cal = calendar_covering(t.call_log, "call_date").select(F.col("cal_date").alias("call_date"),
                                                           F.col("prior_business_day").alias("_prior"))
    calls = calls.join(F.broadcast(cal), "call_date", "left")
    calls = calls.join(agent_directory(t.employees), "agent_id", "left")
    daily = t.loan_daily.select("account", F.col("run_date").alias("_prior"), "mba_payments_due",
                                "uncoll_late_fee", "principal_balance")
    calls = calls.join(daily, ["account", "_prior"], "left")
    # Calls earlier in the account's month: the call's place within its day
    # plus the calls of earlier days (a one-row-per-day table), so a busy
    # account is split by day instead of sorted whole in one task.
    w_day = Window.partitionBy("account", "call_date").orderBy("call_start")
    calls = calls.withColumn("_in_day", F.row_number().over(w_day) - 1)
    per_day = calls.groupBy("account", "call_date").agg(F.count(F.lit(1)).alias("_n"))
    w_month = Window.partitionBy("account", F.last_day("call_date")).orderBy("call_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("account", "call_date", F.coalesce(F.sum("_n").over(w_month), F.lit(0)).alias("_earlier"))
    calls = calls.join(per_day, ["account", "call_date"], "left")
    calls = calls.withColumn("calls_before", (F.col("_in_day") + F.col("_earlier")).cast("int")) \
        .drop("_in_day", "_earlier")
    pays = t.loan_transactions.where(~F.col("tran_code").isin(*REVERSAL_CODES) & (F.col("activity_total") > 0)) \
        .select("account", "report_date").distinct()
    calls = next_on_or_after(calls, pays, ["account"], "call_date", "report_date", "next_payment")
    label = F.coalesce(F.col("next_payment") <= F.date_add("call_date", 7), F.lit(False)).cast("double")
    d = fold("call_description")
    dept = F.coalesce(F.col("department"), F.lit(""))
    return calls.select(
        "account", "call_start", "call_date", "agent_id", label.alias("label"),
        F.hour("call_start").cast("double").alias("hour"), F.dayofweek("call_start").cast("double").alias("weekday"),
        (F.col("call_type") == "OUTBOUND").cast("double").alias("outbound"),
        (F.col("call_type") == "INBOUND").cast("double").alias("inbound"),
        d.contains("promise").cast("double").alias("is_promise"), d.contains("phonepay").cast("double").alias(
            "is_phonepay"), d.contains("hardship").cast("double").alias("is_hardship"),
        d.contains("refused").cast("double").alias("is_refusal"),
        F.coalesce(F.col("duration_sec"), F.lit(0)).cast("double").alias("duration"),
        (dept == "Collections").cast("double").alias("dept_collections"),
        (dept == "Early Stage").cast("double").alias("dept_early"),
        (dept == "Late Stage").cast("double").alias("dept_late"),
        (dept == "Loss Mitigation").cast("double").alias("dept_lossmit"),
        F.coalesce(F.col("mba_payments_due"), F.lit(-1)).cast("double").alias("due"),
        F.coalesce(F.col("uncoll_late_fee").cast("double"), F.lit(-1.0)).alias("late_fee"),
        F.coalesce(F.log1p(F.col("principal_balance").cast("double")), F.lit(-1.0)).alias("log_balance"),
        F.col("calls_before").cast("double"))


def _promise_split(feats: DataFrame, holdout_days: int):
    """Train on calls before the last ``holdout_days`` days of known
    outcomes; test on the rest (calls whose 7-day window is complete)."""
    f = feats.withColumn("_last", feats.agg(F.max("call_date")).scalar())
    known = f.where(F.col("call_date") <= F.date_sub("_last", 7))
    cut = F.date_sub("_last", 7 + holdout_days)
    return known.where(F.col("call_date") <= cut), known.where(F.col("call_date") > cut)


def promise_kept_model(spark: SparkSession, base_dir: str, holdout_days: int = 60) -> DataFrame:
    """Score held-out right-party calls for the chance a payment follows
    within seven days, with the observed outcome alongside."""
    feats = promise_features(Tables(spark, base_dir)).cache()
    train, test = _promise_split(feats, holdout_days)
    model = _gbt(PROMISE_FEATURES).fit(train)
    return _score(model, test).select("account", "call_start", "call_date", "agent_id",
                                      F.col("label").cast("int").alias("kept"), "score")


def promise_holdout_auc(spark: SparkSession, base_dir: str, holdout_days: int = 60) -> float:
    scored = promise_kept_model(spark, base_dir, holdout_days)
    ev = BinaryClassificationEvaluator(labelCol="kept", rawPredictionCol="score", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("kept", F.col("kept").cast("double")))


def recovery_forecast(curve: DataFrame, horizon_months: int = 36, observed_until=None) -> DataFrame:
    """Extend cumulative recovery curves: a cohort's unobserved months get
    the pooled monthly recovery rate of that age (collections over entry
    balance, summed across cohorts that observed the age) times its entry
    balance.  The rate table has one row per age, the grid one row per
    (cohort, age up to the horizon, or to the last one observed if that is later)."""
    w = Window.partitionBy("cohort").orderBy("months_since")
    c = curve.withColumn("collected", F.col("cumulative_collected")
                         - F.coalesce(F.lag("cumulative_collected").over(w), F.lit(0)))
    if observed_until is not None:
        lim = month_diff(F.col("cohort"), lit_date(observed_until))
        c = c.where(F.col("months_since") <= lim)
    rates = c.groupBy("months_since").agg(
        (F.sum(F.col("collected").cast("double")) / F.sum(F.col("entry_balance").cast("double"))).alias("rate"))
    cohorts = c.groupBy("cohort").agg(F.first("entries").alias("entries"),
                                      F.first("entry_balance").alias("entry_balance"),
                                      F.max("months_since").alias("_seen"))
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(horizon_months), "_seen"))))
    g = grid.join(c.select("cohort", "months_since", "collected"), ["cohort", "months_since"], "left")
    g = g.join(F.broadcast(rates), "months_since", "left")
    forecast = F.col("months_since") > F.col("_seen")
    amount = F.when(forecast, F.coalesce(F.col("rate"), F.lit(0.0)) * F.col("entry_balance").cast("double")) \
        .otherwise(F.col("collected").cast("double"))
    g = g.withColumn("collected", amount).withColumn("is_forecast", forecast)
    w2 = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("cumulative_collected", F.sum("collected").over(w2))
    return g.select("cohort", F.col("months_since").cast("int"), "entries", "entry_balance",
                    F.round("collected", 2).alias("collected"), F.round("cumulative_collected", 2)
                    .alias("cumulative_collected"),
                    F.try_divide(F.col("cumulative_collected"), F.col("entry_balance").cast("double"))
                    .alias("recovery_rate"), "is_forecast")


def charge_off_recovery_forecast(spark: SparkSession, base_dir: str, horizon_months: int = 36) -> DataFrame:
    """Observed and forecast recoveries per charge-off cohort out to
    ``horizon_months`` months since charge-off."""
    return recovery_forecast(cumulative_recovery_curve(spark, base_dir), horizon_months)
