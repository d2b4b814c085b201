import os

import pytest

from ledgerloom.plans import notes as N
from ledgerloom.plans import payments as PM
from tests.oracle import assert_same

CASES = [
    (N.stitch_note_fragments, N.STITCH_NOTE_FRAGMENTS_SQL),
    (N.note_keyword_hits, N.NOTE_KEYWORD_HITS_SQL),
    (N.contact_payment_buckets, N.CONTACT_PAYMENT_BUCKETS_SQL),
    (N.call_notes_report, N.CALL_NOTES_REPORT_SQL),
    (PM.monthly_activity_rollup, PM.MONTHLY_ACTIVITY_ROLLUP_SQL),
    (PM.late_month_payment_shift, PM.LATE_MONTH_PAYMENT_SHIFT_SQL),
    (PM.payment_slot_pivot, PM.PAYMENT_SLOT_PIVOT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, sf, fn, sql):
    base = os.path.join(data_root, sf)
    assert_same(fn(spark, base), sql, base)


def test_stitch_handles_gaps_nulls_repeats_and_order(spark):
    from ledgerloom.operators.events import stitch_fragments
    # Made-up note fragments: out of order, a repeat, a gap, a null and a
    # seq with two different texts.
    rows = [
        (1, "a", 2, "world  "), (1, "a", 1, "hello "), (1, "a", 1, "hello "),
        (2, "b", 1, "x"), (2, "b", 3, "z"),
        (3, "c", 1, "p"), (3, "c", 2, None),
        (4, "d", 1, "q"), (4, "d", 1, "r"),
        (5, "e", 1, "déjà vu "),
    ]
    df = spark.createDataFrame(rows, "k int, t string, seq int, msg string")
    got = {r["k"]: (r["fragments"], r["complete"], r["note"])
           for r in stitch_fragments(df, ["k", "t"], "seq", "msg").collect()}
    assert got[1] == (2, True, "helloworld")
    assert got[2] == (2, False, None)
    assert got[3] == (2, False, None)
    assert got[4] == (1, False, None)
    assert got[5] == (1, True, "déjà vu")
