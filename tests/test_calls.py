import os

import pytest
from ledgerloom.plans import calls as C
from tests.oracle import duck


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_distinct_callers_within_error(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    got = {(r["period_type"], r["period_start"]): r for r in C.approx_distinct_callers(spark, base).collect()}
    exact = duck(base).sql("""
        select 'day', call_date, count(distinct account), count(*) from call_log where account <> 0 group by 2
        union all
        select 'month', date_trunc('month', call_date)::date, count(distinct account), count(*) from call_log
        where account <> 0 group by 2""").fetchall()
    assert len(exact) == len(got)
    for kind, start, n, calls in exact:
        r = got[(kind, start)]
        assert r["calls"] == calls
        assert abs(r["distinct_accounts"] - n) <= 0.05 * n
