"""Bucketed time joins against brute-force loops, with one hot key holding most rows."""

import datetime as dt
import random

import pytest

from clinlake.operators.timejoin import band_pairs_hours, first_at_or_after, interval_join_left, next_within_days

T0 = dt.datetime(2020, 1, 1)


def rand_ts(rnd, days=200):
    return T0 + dt.timedelta(minutes=rnd.randrange(days * 24 * 60))


@pytest.mark.parametrize("days", [1, 2, 30])
def test_next_within_days(spark, days):
    rnd = random.Random(days)
    keys = ["hot"] * 6 + ["a", "b"]
    probes = [(rnd.choice(keys), rand_ts(rnd)) for _ in range(120)]
    cands = [(rnd.choice(keys), rand_ts(rnd), rnd.choice(["X", "Y"])) for _ in range(200)]
    # Boundary candidates: at the probe instant, at exactly 30 days, one second later.
    k, t = probes[0]
    cands += [(k, t, "X"), (k, t + dt.timedelta(days=days), "Y"), (k, t + dt.timedelta(days=days, seconds=1), "X")]
    pdf = spark.createDataFrame(probes, "k string, t timestamp_ntz")
    cdf = spark.createDataFrame(cands, "k string, a timestamp_ntz, c string")
    got = {(r.k, r.t): (r.next_x, r.next_y, r.next_any)
           for r in next_within_days(pdf, cdf, "k", "t", "a", ["X", "Y"], "c", days).collect()}
    for k, t in probes:
        def best(cls):
            xs = [a for kk, a, c in cands if kk == k and (cls is None or c == cls) and t < a <= t + dt.timedelta(days=days)]
            return min(xs) if xs else None
        assert got[(k, t)] == (best("X"), best("Y"), best(None))


def test_first_at_or_after(spark):
    rnd = random.Random(2)
    keys = ["hot"] * 5 + ["a"]
    probes = [(rnd.choice(keys), rand_ts(rnd, 400)) for _ in range(80)]
    events = [(rnd.choice(keys), rand_ts(rnd, 400), rnd.choice(["OTHER", "FOLLOW_UP"])) for _ in range(60)]
    k, t = probes[0]
    events += [(k, t, "OTHER"), (k, t, "FOLLOW_UP")]
    pdf = spark.createDataFrame(probes, "k string, t timestamp_ntz")
    edf = spark.createDataFrame(events, "k string, e timestamp_ntz, v string")
    got = {(r.k, r.t): (r.first_ts, r.first_payload) for r in first_at_or_after(pdf, edf, "k", "t", "e", "v").collect()}
    for k, t in probes:
        xs = sorted((e, v) for kk, e, v in events if kk == k and e >= t)
        assert got[(k, t)] == (xs[0] if xs else (None, None))


def hour_floor(x):
    return x.replace(minute=0, second=0, microsecond=0)


def test_band_pairs_hours(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", "a"]), f"e{i}", rand_ts(rnd, 30), rand_ts(rnd, 30)) for i in range(80)]
    left = spark.createDataFrame([(k, e, d) for k, e, _, d in rows], "k string, le string, d timestamp_ntz")
    right = spark.createDataFrame([(k, e, a) for k, e, a, _ in rows], "k string, re string, a timestamp_ntz")
    got = sorted((r.k, r.le, r.re, r.hours_between) for r in band_pairs_hours(left, right, "k", "d", "a", 48).collect())
    want = []
    for k, le, _, d in rows:
        for k2, re_, a, _ in rows:
            gap = int((hour_floor(a) - hour_floor(d)).total_seconds() // 3600)
            if k == k2 and a > d and gap <= 48:
                want.append((k, le, re_, gap))
    assert got == sorted(want)


def test_interval_join_left(spark):
    rnd = random.Random(4)
    pts = [(rnd.choice(["hot", "a", "b"]), f"p{i}", rand_ts(rnd, 60)) for i in range(60)] + [("z", "lonely", T0)]
    ivs = []
    for i in range(40):
        s = rand_ts(rnd, 60)
        ivs.append((rnd.choice(["hot", "a"]), f"i{i}", s, s + dt.timedelta(hours=rnd.randrange(1, 24 * 20))))
    ivs += [("hot", "open end", T0, dt.datetime(9999, 12, 30)), ("a", "ends first", T0 + dt.timedelta(days=9), T0)]
    pts.append(("hot", "far", dt.datetime(9999, 12, 1)))
    pdf = spark.createDataFrame(pts, "k string, pid string, t timestamp_ntz")
    idf = spark.createDataFrame(ivs, "k string, iid string, lo timestamp_ntz, hi timestamp_ntz")
    got = sorted((r.pid, r.iid or "") for r in interval_join_left(pdf, idf, "k", "t", "lo", "hi", 7).collect())
    want = []
    for k, pid, t in pts:
        m = [iid for kk, iid, lo, hi in ivs if kk == k and lo <= t <= hi]
        want += [(pid, x) for x in m] or [(pid, "")]
    assert got == sorted(want)
