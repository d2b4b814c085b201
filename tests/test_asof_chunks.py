import datetime as dt
import random

import pytest

from ledgerloom.operators.events import as_of_last, next_on_or_after


def _rows(seed: int):
    """Hand-made left and right rows: one busy key spread over many days and
    months, quiet keys, a key with no right rows, ties at the same instant,
    null right values and rows on chunk borders."""
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 31, 23, 59)
    left, right = [], []
    for i in range(400):
        key = 1 if i % 3 else rnd.choice([2, 3, 4])
        left.append((key, i, base + dt.timedelta(hours=rnd.randint(0, 24 * 70))))
    for j in range(300):
        key = 1 if j % 2 else rnd.choice([2, 3])
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 70))
        val = None if j % 17 == 0 else 1000 + j
        right.append((key, ts, val))
    # Ties: a right row at exactly a left row's instant, and on a chunk border.
    right.append((1, left[1][2], 5000))
    right.append((2, dt.datetime(2023, 3, 1, 0, 0), 5001))
    left.append((2, 9001, dt.datetime(2023, 3, 1, 0, 0)))
    left.append((5, 9002, dt.datetime(2023, 2, 10)))  # key with no right rows
    return left, right


def _brute_asof(left, right, strict: bool):
    out = {}
    for k, i, ts in left:
        best = None
        for rk, rts, v in right:
            if rk != k or v is None or (rts >= ts if strict else rts > ts):
                continue
            if best is None or rts > best[0]:
                best = (rts, v)
        out[i] = None if best is None else best[1]
    return out


@pytest.mark.parametrize("chunk", [None, "day", "month"])
@pytest.mark.parametrize("right_first", [True, False])
def test_as_of_last_matches_brute_force(spark, chunk, right_first):
    left, right = _rows(3)
    # Keep one right row per (key, ts) so "latest" is well defined.
    seen, uniq = set(), []
    for r in right:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            uniq.append(r)
    ldf = spark.createDataFrame(left, "k long, i long, ts timestamp_ntz")
    rdf = spark.createDataFrame(uniq, "k long, rts timestamp_ntz, v long")
    got = {r["i"]: r["out"] for r in as_of_last(ldf, rdf, ["k"], "ts", "rts", "v", "out",
                                                right_first_on_tie=right_first, chunk=chunk).collect()}
    assert got == _brute_asof(left, uniq, strict=not right_first)


@pytest.mark.parametrize("chunk", [None, "day", "month"])
def test_next_on_or_after_matches_brute_force(spark, chunk):
    left, right = _rows(5)
    ldays = [(k, i, ts.date()) for k, i, ts in left]
    rdays = [(k, ts.date()) for k, ts, _ in right] + [(3, None)]
    ldf = spark.createDataFrame(ldays, "k long, i long, d date")
    rdf = spark.createDataFrame(rdays, "k long, rd date")
    got = {r["i"]: r["nxt"] for r in next_on_or_after(ldf, rdf, ["k"], "d", "rd", "nxt", chunk=chunk).collect()}
    want = {}
    for k, i, d in ldays:
        cands = [rd for rk, rd in rdays if rk == k and rd is not None and rd >= d]
        want[i] = min(cands) if cands else None
    assert got == want
