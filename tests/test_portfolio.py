import os

import numpy as np
import pytest

from ledgerloom.plans import portfolio as P
from tests.oracle import assert_same, duck

CASES = [
    (P.delinquency_mix, P.DELINQUENCY_MIX_SQL),
    (P.balance_by_deal_group, P.BALANCE_BY_DEAL_GROUP_SQL),
    (P.top_balance_loans, P.TOP_BALANCE_LOANS_SQL),
    (P.state_case_blind_match, P.STATE_CASE_BLIND_MATCH_SQL),
    (P.exclude_ever_coded, P.EXCLUDE_EVER_CODED_SQL),
    (P.charge_off_entries, P.CHARGE_OFF_ENTRIES_SQL),
    (P.delinquent_without_calls, P.DELINQUENT_WITHOUT_CALLS_SQL),
    (P.complaint_flag_join, P.COMPLAINT_FLAG_JOIN_SQL),
    (P.boarding_vintage_delinquency, P.BOARDING_VINTAGE_DELINQUENCY_SQL),
    (P.panel_quality_report, P.PANEL_QUALITY_REPORT_SQL),
    (P.pay_history_bands, P.PAY_HISTORY_BANDS_SQL),
    (P.delinquency_transition_matrix, P.DELINQUENCY_TRANSITION_MATRIX_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, sf, fn, sql):
    base = os.path.join(data_root, sf)
    assert_same(fn(spark, base), sql, base)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_roll_forward_projection_matches_matrix_power(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    got = {(r["step"], r["state"]): r["projected_loans"]
           for r in P.roll_forward_projection(spark, base).collect()}
    con = duck(base)
    trans = con.sql(P.DELINQUENCY_TRANSITION_MATRIX_SQL).fetchall()
    states = ["current", "30", "60", "90+", "exit"]
    months = sorted({r[0] for r in trans})[-6:]
    m = np.zeros((5, 5))
    for run_date, f, t, loans, *_ in trans:
        if run_date not in months or f == "unknown" or t == "unknown":
            continue
        t = "exit" if t in ("paid_off", "closed", "missing") else t
        m[states.index(f), states.index(t)] += loans
    m[4, 4] = 1
    rows = m.sum(axis=1, keepdims=True)
    m = np.divide(m, rows, out=np.zeros_like(m), where=rows > 0)
    start = con.sql("""select case when mba_payments_due <= 0 then 'current' when mba_payments_due = 1 then '30'
        when mba_payments_due = 2 then '60' else '90+' end, count(*) from
        (select distinct account, mba_payments_due from loan_month where run_date = (select max(run_date) from loan_month)
         and close_code in (1,6,9) and mba_payments_due is not null) group by 1""").fetchall()
    v = np.zeros(5)
    for s, n in start:
        v[states.index(s)] = n
    total = v.sum()
    for h in range(1, 13):
        v = v @ m
        for i, s in enumerate(states):
            assert abs(got[(h, s)] - v[i]) < 1e-6 * max(1, total), (h, s)
        assert abs(sum(got[(h, s)] for s in states) - total) < 1e-6 * max(1, total)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_balance_quantile_ranks_within_one_percent(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    got = P.approx_balance_quantiles(spark, base).collect()
    con = duck(base)
    for r in got:
        vals = sorted(float(x[1]) for x in con.sql(
            "select distinct m.account, m.principal_balance from loan_month m join deal_names d "
            "on d.investor_number = m.investor_code where close_code in (1,6,9) and run_date = ? "
            "and deal_level_name = ?", params=[r["run_date"], r["deal_level_name"]]).fetchall())
        n = len(vals)
        assert r["loans"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, int(np.ceil(q * n)))
            v = float(r[col])
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, col)
