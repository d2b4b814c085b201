"""Workouts, call limits, loan tapes, cash flows and features against SQL, and on a few rows with known answers."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerloom.plans import calls, features, investors, workouts
from tests.tables import day, write_tables


# Made-up rows from here on.
def at(text):
    return dt.datetime.fromisoformat(text)


def call(account, start, attempt=1, rpc=0, **more):
    return dict(dict(account=account, call_start=at(start), call_date=day(start[:10]), attempt=attempt, contact=0, offered=0, right_party_contact=rpc), **more)


def pay(account, date, amount, **more):
    return dict(dict(account=account, report_date=day(date), tran_date=day(date), tran_code="AP", int_activity=amount), **more)


def loan(account, date="2023-12-31", **more):
    return dict(dict(account=account, run_date=day(date), investor_code=1, close_code=1, principal_balance=100, mba_payments_due=2, lien_position=1), **more)


DEAL = dict(investor_number=1, category="ACTIVE", deal_level_name="A", client_name="Client A")


def test_dials_count_over_seven_days_even_where_chunks_of_time_meet(spark, tmp_path):
    # 1970-01-29 begins a new chunk of 28 days.
    dials = [call(1, f"1970-01-{d}T09:00", agent_id=str(d)) for d in range(24, 31)]
    same = [call(1, "1970-01-30T10:00", agent_id=x) for x in ("a", None)]
    talks = [call(2, "1970-01-26T09:00", 0, 1), call(2, "1970-02-01T09:00"), call(2, "1970-02-02T09:00"), call(3, "1970-01-01T09:00", 1, 1), call(3, "1970-01-01T09:00", agent_id="b")]
    base = write_tables(spark, tmp_path, call_log=dials + dials[:3] + same + talks + [call(0, "1970-01-01T09:00", 1, 1), call(0, "1970-01-01T10:00")])
    got = sorted((r["account"], str(r["call_start"]), r["agent_id"] or "", r["dials_7"], r["last_talk"]) for r in calls.call_frequency_violations(spark, base).collect())
    assert got == [(1, "1970-01-30 10:00:00", "", 9, None), (1, "1970-01-30 10:00:00", "a", 9, None), (2, "1970-02-01 09:00:00", "", 1, at("1970-01-26T09:00"))]


def test_schedules_pay_each_balance_off(spark, tmp_path):
    rows = [loan(1, note_rate=0), loan(2, note_rate=12, principal_balance=200), loan(2, note_rate=12, principal_balance=200), loan(3, note_rate=6, principal_balance=0), loan(4, note_rate=6), loan(5)]
    ends = {1: "2024-02-01", 2: "2024-03-31", 3: "2024-03-31", 4: "2023-12-31", 5: "2024-03-31"}
    base = write_tables(spark, tmp_path, deal_names=[DEAL], loan_month=rows, loan_general=[dict(account=a, maturity_date=day(d)) for a, d in ends.items()])
    got = sorted(map(tuple, investors.contractual_cashflows(spark, base).collect()))
    payment = 200 * 0.01 / (1 - 1.01**-3)
    assert [r[:3] for r in got] == [("A", day("2024-01-31"), 2), ("A", day("2024-02-29"), 2), ("A", day("2024-03-31"), 1)]
    assert got[0][3:] == pytest.approx((300, 2, 50 + payment - 2)) and got[2][3] == pytest.approx(payment / 1.01) and sum(r[5] for r in got) == pytest.approx(300)


def test_a_tape_is_replaced_by_a_rerun_for_its_month_only(spark, tmp_path):
    panel = [loan(1, "2022-12-31"), loan(1, "2023-01-31"), loan(1, "2023-03-31", mba_payments_due=None), loan(1, mba_payments_due=12), loan(1, mba_payments_due=12), loan(2, investor_code=7, close_code=4), loan(3, "2023-11-30")]
    more = dict(deal_names=[DEAL], loan_general=[dict(account=1, prop_state="ca ")], loan_transactions=[pay(1, "2023-05-02", 5), pay(1, "2023-06-02", -5), pay(1, "2024-01-02", 5)])
    tape = lambda name, rows: {r["account"]: r for r in investors.investor_loan_tape(spark, write_tables(spark, tmp_path / name, loan_month=rows, **more), str(tmp_path / "tape")).collect()}
    got = tape("a", panel)
    assert set(got) == {1, 2} and (got[1]["pay_string"], got[1]["last_payment"], got[1]["prop_state"], got[1]["client_name"]) == ("2-X--------9", day("2023-05-02"), "CA", "Client A")
    assert (got[2]["pay_string"], got[2]["client_name"], got[2]["last_payment"]) == ("-----------2", None, None)
    assert set(tape("b", panel[:5])) == {1} and set(tape("c", panel + [loan(4, "2024-01-31")])) == {4}
    assert {x.name for x in (tmp_path / "tape").iterdir()} == {"month=2023-12-31", "month=2024-01-31"}


def test_what_arrives_later_changes_only_the_next_columns(spark, tmp_path):
    panel = [loan(1, "2023-01-31", mba_payments_due=5), loan(1, "2023-03-31", close_code=4, mba_payments_due=7), loan(1, "2023-04-30", mba_payments_due=None)]
    known = dict(call_log=[call(1, "2023-01-31T23:00", rpc=1), call(1, "2023-01-31T09:00", loaded_at=at("2023-02-01T00:00"))],
                 loan_transactions=[pay(1, "2023-01-31", 3), pay(1, "2023-01-31", 3), pay(1, "2023-01-31", -1), pay(1, "2022-11-02", 10)],
                 complaints=[dict(form_id="f", account=1, received_ts=at("2022-04-30T10:00")), dict(form_id="f", account=1, received_ts=at("2022-05-01T10:00"))])
    rows = lambda name, panel, **more: {str(r["run_date"]): tuple(r)[3:] for r in features.point_in_time_features(spark, write_tables(spark, tmp_path / name, loan_month=panel, **more)).collect()}
    got = rows("a", panel, **known)
    assert got["2023-01-31"] == (5, 5, 1, 1, Decimal("2.00"), 1, None, None)  # the payment of 2 November is a day too old
    assert got["2023-04-30"] == (None, 7, 2, 1, Decimal("2.00"), 1, None, None) and len(got) == 2
    later = dict(known, call_log=known["call_log"] + [call(1, "2023-02-01T09:00")])
    assert rows("b", panel + [loan(1, "2023-02-28", mba_payments_due=6)], **later)["2023-01-31"] == (*got["2023-01-31"][:6], 6, 1)


def test_features_of_null_accounts_repeats_and_odd_arrivals(spark, tmp_path):
    form = lambda i, account, date: dict(form_id=i, account=account, received_ts=at(date))
    late = call(1, "2023-01-05T09:00", loaded_at=at("2023-02-01T00:00"))
    base = write_tables(
        spark, tmp_path, loan_month=[loan(1, "2023-01-31"), loan(1, "2023-01-31"), loan(1, "2023-02-28", close_code=2), loan(None, "2023-01-31"), loan(1, run_date=None), loan(2, "2023-01-31", principal_balance=None, mba_payments_due=None)],
        call_log=[late, late, dict(late, agent_id="a"), call(1, "2023-01-05T09:00", loaded_at=at("2022-12-31T00:00")), call(1, "2023-01-05T09:00", None, 1), call(None, "2023-01-05T09:00"), dict(call(1, "2023-01-06T09:00"), call_date=None), call(3, "2023-01-05T09:00")],
        loan_transactions=[pay(1, "2023-01-05", 3), pay(1, "2023-01-05", 3), pay(1, "2023-01-05", None, prin_activity=4), pay(None, "2023-01-05", 9)],
        complaints=[form("f", 1, "2022-12-01T00:00"), form("f", 1, "2023-01-02T00:00"), form("g", 1, "2023-01-02T00:00"), form("g", None, "2023-01-02T00:00")])
    got = {(r["account"], r["run_date"] and str(r["run_date"])): tuple(r)[2:] for r in features.point_in_time_features(spark, base).collect()}
    assert got.pop((1, "2023-01-31")) == (100, 2, 2, 1, 1, 7, 2, 2, 2)
    assert got.pop((2, "2023-01-31")) == (None, None, None, 0, 0, 0, 0, None, None)
    assert {k: v[3:7] for k, v in got.items()} == {(None, "2023-01-31"): (0, 0, 0, 0), (1, None): (0, 0, 0, 0)}


def test_features_shuffle_the_panel_and_the_daily_sums_once(spark, data_root):
    plan = features.point_in_time_features(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # By account: panel, daily sums and complaint counts; by account and day: calls and payments. Only complaints need more.
    assert plan.count("REPARTITION_BY") == 5 and plan.count("ENSURE_REQUIREMENTS") == 3 and "Join" not in plan


def test_sales_that_an_agreement_may_stop(spark, tmp_path):
    sale = lambda i, account, date, status="Scheduled": dict(sale_id=i, account=account, entered_date=day("2023-11-01"), sale_date=date and day(date), sale_status=status)
    app = lambda number, account, deal, flag, date="2023-12-01": dict(account=account, application_id=number, deal_id=deal, status_date=day(date), active_flag=flag)
    plan = lambda i, account, status: dict(plan_id=i, account=account, plan_status=status, begin_date=day("2023-10-01"))
    base = write_tables(
        spark, tmp_path, loan_daily=[loan(1)], property_sales=[sale(1, 1, "2023-12-31"), sale(1, 1, "2023-12-31"), sale(2, 1, "2024-02-28", "scheduled "), sale(3, 1, "2024-02-29"), sale(4, 1, None), sale(5, 2, "2024-01-01"), sale(6, 3, "2024-01-01"), sale(7, 1, "2024-01-01", "Held")],
        repayment_plans=[plan(1, 1, "ACTIVE "), plan(2, 1, "Active"), plan(3, 1, "Broken")],
        lossmit_apps=[app(1, 2, 1, "N"), app(1, 2, 2, "Y"), app(1, 2, 3, "N", "2024-01-01"), app(2, 3, 1, "Y"), app(2, 3, 2, None)])
    got = {r["sale_id"]: tuple(r)[3:] for r in workouts.foreclosure_sale_conflicts(spark, base).collect()}
    assert got == {1: (0, 2, None, 100), 2: (59, 2, None, 100), 5: (1, None, 1, None)}


def test_plans_are_kept_by_the_money_received_since_they_began(spark, tmp_path):
    def plan(i, account, *installments, begin="2023-02-01"):
        return dict(plan_id=i, account=account, plan_status="Active", begin_date=day(begin), installments=[(d and day(d), a and Decimal(a)) for d, a in installments])
    plans = [plan(1, 1, ("2023-03-01", 10), ("2023-04-01", 10), ("2023-05-01", 10), ("2024-01-01", 10)), plan(2, 1, ("2023-03-01", 5), ("2023-03-01", 7), (None, 5), ("2023-06-01", None)),
             plan(3, 2), dict(plan(4, 2), installments=None), plan(5, 3, ("2023-01-15", 4))]
    money = [pay(1, "2023-01-31", 50), pay(1, "2023-02-01", 6), pay(1, "2023-03-01", 4), pay(1, "2023-03-01", 4), pay(1, "2023-04-30", 25, tran_code="PF"), pay(1, "2023-05-01", -5), pay(3, "2023-01-20", 9)]
    base = write_tables(spark, tmp_path, repayment_plans=plans + plans[:1], loan_transactions=money)
    got = {r["plan_id"]: tuple(r)[3:] for r in workouts.repayment_plan_performance(spark, base).collect()}
    assert got == {1: (3, 30, 30, 1, day("2023-04-01")), 2: (2, 12, 10, 2, day("2023-03-01")), 3: (0, 0, 0, 0, None), 4: (0, 0, 0, 0, None), 5: (1, 4, 0, 1, day("2023-01-15"))}
