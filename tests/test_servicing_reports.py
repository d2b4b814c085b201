"""Servicing reports against independent SQL over the same tables, and on a few rows with known answers."""

import datetime as dt
import os

import pytest

from ledgerloom.plans import  history, investors, lossmit, payments, recovery, refi, streaks
from ledgerloom.sources.stored import StoredTable, read_stored
from tests.tables import day, write_tables


# Made-up rows from here on.
DEALS = [dict(investor_number=1, category="ACTIVE", deal_level_name="A", client_name="Client A"), dict(investor_number=2, category="CHARGE-OFF", deal_level_name="C", client_name="Client C")]


def months(account, first, dues, **more):
    """A panel row for each month end from ``first``; None leaves the month out, 'null' the number."""
    out = []
    for i, due in enumerate(dues):
        month = day(first).month + i
        run_date = dt.date(day(first).year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)
        if due is not None:
            out.append(dict(dict(account=account, run_date=run_date, investor_code=1, close_code=1, principal_balance=100, mba_payments_due=None if due == "null" else due), **more))
    return out


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_look_alike_events_stay_apart_and_reruns_add_none(spark, tmp_path):
    call = dict(account=1, call_date=day("2023-03-01"), call_description="NO_ANSWER", attempt=1, contact=0, offered=0, right_party_contact=0)
    first, second = (dict(call, call_start=dt.datetime(2023, 3, 1, h)) for h in (9, 10))
    form = dict(form_id="f", account=1, primary_reason="Fees", received_ts=dt.datetime(2023, 3, 31, 9))
    base = write_tables(
        spark, tmp_path / "in", call_log=[first, first, second, dict(first, account=0)], loan_month=months(1, "2023-01-31", [2, "null", 5]) + months(1, "2023-01-31", [2]),
        complaints=[form, dict(form, completed_ts=dt.datetime(2023, 4, 9))], liquidations=[dict(record_id=1, account=1, liq_date=day("2023-02-28"), liq_type="Charge Off", prin_bal=7)],
        user_fields=[dict(account=2, field_code="CMPN", begin_date=day("2023-01-01")), dict(account=2, field_code="ACHB", begin_date=day("2023-01-01"))])
    for _ in range(2):
        got = sorted(map(tuple, history.account_event_log(spark, base, str(tmp_path / "log")).collect()), key=str)
    none = (1, day("2023-03-01"), "call", "NO_ANSWER", None, None)
    assert got == sorted([none, none, (1, day("2023-03-31"), "complaint", "Fees", None, None), (1, day("2023-02-28"), "liquidation", "Charge Off", 7, 2),
                          (2, day("2023-01-01"), "campaign", None, None, None)], key=str)
    assert sorted(StoredTable(spark, str(tmp_path / "log"), "event_month").version()["folders"]) == ["2023-01-31", "2023-02-28", "2023-03-31"]


def test_balances_that_postings_do_not_explain(spark, tmp_path):
    panel = [dict(r, principal_balance=b) for r, b in zip(months(1, "2023-01-31", [0, 0, None, 0]), (100, 90, 50))] + months(2, "2023-01-31", [0, 0])
    paid = dict(account=1, report_date=day("2023-02-10"), tran_date=day("2023-02-10"), tran_code="AP", prin_activity=12)
    rest = [paid, paid, dict(paid, tran_code="SPO", prin_activity=-2), dict(paid, prin_activity=None), dict(paid, report_date=day("2023-03-01")), dict(paid, account=2, prin_activity=5)]
    base = write_tables(spark, tmp_path / "in", loan_month=panel + panel[:1], loan_transactions=rest)
    got = investors.principal_reconciliation(spark, base, str(tmp_path / "out")).collect()
    assert [tuple(r)[2:] for r in got] == [(2, 200, 15, 190, 5, 1)] and got[0]["run_date"] == day("2023-02-28")
    side = read_stored(spark, str(tmp_path / "out_unmatched")).collect()
    assert [(r["account"], r["difference"]) for r in side] == [(2, 5)]


def test_speeds_between_the_months_that_exist(spark, tmp_path):
    panel = months(1, "2023-01-31", [0, None, 0]) + months(2, "2023-01-31", [0]) + months(3, "2023-01-31", [0]) + months(4, "2023-01-31", [0])
    panel += months(2, "2023-03-31", [0], close_code=4, investor_code=2) + months(3, "2023-03-31", [0], investor_code=2, close_code=7) + months(5, "2023-01-31", [0], principal_balance=0, investor_code=3)
    base = write_tables(spark, tmp_path, loan_month=panel, deal_names=DEALS + [dict(investor_number=3, category="REO", deal_level_name="R")])
    got = by(investors.prepay_default_speeds(spark, base), "deal_level_name")
    a = got["A"]
    assert set(got) == {"A", "R"} and (a["run_date"], a["loans"], a["balance"], a["paid_off_balance"], a["charged_off_balance"], a["smm"]) == (day("2023-03-31"), 4, 400, 100, 100, 0.25)
    assert abs(a["cpr"] - (1 - 0.75**12)) < 1e-12 and got["R"]["smm"] is None and got["R"]["cdr"] is None


def test_status_runs_include_nulls_and_ignore_gaps(spark, tmp_path):
    def app(number, *steps):
        return [dict(account=1, application_id=number, deal_id=number * 100 + i, status_date=day(d), package_status=s, active_flag="Y") for i, (d, s) in enumerate(steps)]
    rows = app(1, ("2023-06-01", "Review"), ("2023-09-01", None), ("2023-11-30", None)) + app(2, ("2023-12-01", "Review"), ("2023-12-01", "Open"), ("2023-12-20", "Review"))
    rows += app(3, ("2023-11-01", "Review"), ("2023-11-28", "Review"), ("2024-01-02", "Closed")) + app(4, ("2024-01-01", "Open"))
    got = by(lossmit.lossmit_pipeline_aging(spark, write_tables(spark, tmp_path, lossmit_apps=rows + rows[:2])), "package_status")
    assert {k: tuple(r)[2:] for k, r in got.items()} == {None: (1, 0, 0, 0, 1, 119), "Review": (2, 1, 1, 0, 0, 58)}


def test_forbearance_needs_three_paid_months(spark, tmp_path):
    pay = lambda account, *days: [dict(account=account, report_date=day(d), tran_date=day(d), tran_code="AP", int_activity=1) for d in days]
    loan = lambda account, **more: dict(dict(account=account, run_date=day("2023-12-29"), close_code=1, overall_mba="60 - 89 DAYS", mba_payments_due=2, principal_balance=10), **more)
    three = ("2023-09-10", "2023-10-05", "2023-11-03")
    base = write_tables(
        spark, tmp_path, loan_daily=[loan(1), loan(2), loan(3), loan(4, overall_mba="REO"), loan(5, mba_payments_due=0), loan(6, overall_mba=None), loan(1, run_date=day("2023-12-28"), close_code=9)],
        loan_transactions=pay(1, *three) + pay(2, "2023-09-05", "2023-09-28", "2023-11-03") + pay(3, *three[:2]) + [x for i in (4, 5, 6) for x in pay(i, *three)] + pay(1, *three, "2023-11-20"))
    got = {r["account"]: tuple(r)[4:] for r in payments.forbearance_candidates(spark, base).collect()}
    assert got == {1: (day("2023-09-10"), day("2023-10-05"), day("2023-11-20")), 2: (day("2023-09-05"), day("2023-09-28"), day("2023-11-03"))}


def test_streaks_have_no_upper_limit(spark, tmp_path):
    deals = [dict(investor_number=1, category="ACTIVE", deal_level_name="NORTHWIND_S1")]
    panel = months(1, "2021-01-31", [0] * 11) + months(2, "2021-01-31", [0, None, 0, 1])
    daily = [dict(account=1, run_date=day("2021-12-01"), mba_payments_due=0)]
    got = by(streaks.roll_rate_report_36(spark, write_tables(spark, tmp_path, loan_month=panel, deal_names=deals, loan_daily=daily)), "run_date", "consecutive_current")
    assert tuple(got[day("2021-11-30"), 11])[2:] == (1, 0, 1) and tuple(got[day("2021-01-31"), 1])[2:] == (2, 1, 0) and tuple(got[day("2021-03-31"), 1])[2:] == (1, 0, 0)


def test_refinance_offers_need_a_clean_last_month(spark, tmp_path):
    loan = lambda account, **more: dict(dict(account=account, run_date=day("2023-12-29"), investor_code=1, close_code=1, overall_mba="CURRENT", lien_position=1, principal_balance=account * 1000, fico=700, pi_constant=9999), **more)
    general = lambda account, **more: dict(dict(account=account, close_date=day("2010-01-01"), maturity_date=day("2040-01-01"), term=360, prop_state=" ca", lien_position=1), **more)
    base = write_tables(
        spark, tmp_path, deal_names=DEALS, loan_daily=[loan(i) for i in range(1, 7)] + [loan(7, pi_constant=0)], loan_general=[general(i) for i in range(1, 6)] + [general(6, prop_state="NY"), general(7)],
        loan_month=months(1, "2022-10-31", [3, 3, 3, 0, 0, None] + [0] * 8) + months(2, "2023-11-30", [1]) + months(3, "2023-10-31", [0]) + months(4, "2023-10-31", [0, 0], close_code=9)
        + months(5, "2023-10-31", ["null", 0]) + months(7, "2023-11-30", [0]))
    got = [(r["account"], r["consecutive_current"], r["months_90_late"]) for r in refi.refi_offer_list(spark, base).collect()]
    assert got == [(5, 1, 0), (4, 1, 0), (1, 8, 1)]
    states = by(refi.refi_candidates_by_state(spark, base), "prop_state")
    assert {k: tuple(r)[1:] for k, r in states.items()} == {"CA": (6, 22000, 5, 15000), "NY": (1, 6000, 1, 6000)}


def test_vintages_split_by_the_label_at_entry(spark, tmp_path):
    panel = months(1, "2023-01-31", [0, 0], investor_code=2, lien_position=1, serv_begin_date=day("2023-01-05")) + months(1, "2023-03-31", [0], lien_position=3)
    panel += months(2, "2023-01-31", [0], investor_code=2, serv_begin_date=None)
    paid = dict(account=1, report_date=day("2023-02-10"), tran_date=day("2023-02-10"), tran_code="AP", prin_activity=12)
    got = by(recovery.recovery_vintage_by_source(spark, write_tables(spark, tmp_path, loan_month=panel, deal_names=DEALS, loan_transactions=[paid, paid])), "months_since", "source", "loan_type")
    assert {k: tuple(r)[4:] for k, r in got.items()} == {
        (0, "acquired", "Secured"): (1, 100, 0, 0, 0, 0, 0), (1, "acquired", "Secured"): (1, 100, 100, 0, 12, 12, 0),
        (2, "acquired", "Secured"): (1, 100, 100, 0, 0, 0, 0), (0, "no data", "error"): (1, 100, 0, 0, 0, 0, 0)}
