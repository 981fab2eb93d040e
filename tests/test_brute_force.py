"""Reports without reference SQL, checked against brute-force Python on small rows the
tests build (with nulls, ties and repeated keys)."""

import datetime as dt
import math
import random


from metafold.operators import graph
from metafold.plans import record_reports as rr
from metafold.plans import run_reports as runr

T0 = dt.datetime(2024, 1, 1)


def test_failure_streaks_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for p in ("p1", "p2", None):
        for i in range(60):
            start = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 5))
            rows.append(("f", p, f"{p}-{i:03d}", rnd.choice(["Failed", "Failed", "Succeeded", "Cancelled"]), start))
    df = spark.createDataFrame(rows, "factory_name string, pipeline_name string, run_id string, status string, run_start timestamp_ntz")
    got = {r.pipeline_name: (r.longest_streak, r.current_streak, r.last_failure_start) for r in runr.failure_streaks(df).collect()}
    for p in ("p1", "p2", None):
        runs = sorted((r for r in rows if r[1] == p), key=lambda r: (r[4], r[2]))
        best = cur = 0
        for r in runs:
            cur = cur + 1 if r[3] == "Failed" else 0
            best = max(best, cur)
        last_fail = max((r[4] for r in runs if r[3] == "Failed"), default=None)
        assert got[p] == (best, cur, last_fail)


def test_peak_concurrency_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for f in ("a", "b"):
        for _ in range(80):
            s = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
            e = s + dt.timedelta(minutes=rnd.choice([0, 1, 5, 30, 90, 200]))
            rows.append((f, s, e))
    rows.append(("a", T0, None))
    df = spark.createDataFrame(rows, "factory_name string, start timestamp_ntz, end timestamp_ntz")
    got = {r.factory_name: (r.peak_running, r.peak_at) for r in rr.peak_concurrency(df).collect()}
    for f in ("a", "b"):
        iv = [(s, e) for g, s, e in rows if g == f and e is not None and e > s]
        best, at = 0, None
        for t in sorted({s for s, _ in iv}):
            n = sum(1 for s, e in iv if s <= t < e)
            if n > best:
                best, at = n, t
        assert got[f] == (best, at)


def test_nearest_rank_brute_force(spark):
    rnd = random.Random(5)
    pool = [-7000, -5, -1, 0, 1, 2, 2, 3, 5, 8, 13, 100, 61234, 61240, 10**9]
    rows = [(g, rnd.choice(pool)) for g in ("x", "y", "z") for _ in range(rnd.randint(1, 300))]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: (r.p50, r.p95) for r in runr.nearest_rank(df, ["g"], "v", {"p50": 50, "p95": 95}).collect()}
    for g in ("x", "y", "z"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[math.ceil(q * n / 100) - 1] for q in (50, 95))
        assert got[g] == want


def test_reachable_brute_force(spark, scratch):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e"), ("d", "f")]
    nodes = sorted({x for e in edges for x in e} | {"g"})
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {(r.start, r.node): r.hops for r in graph.reachable(e, n, [], scratch, include_start=False).collect()}
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    want = {}
    for s in nodes:
        frontier, hops = set(adj.get(s, ())), 1
        seen = {}
        while frontier:
            for x in frontier:
                seen.setdefault(x, hops)
            frontier = {y for x in frontier for y in adj.get(x, ())} - set(seen)
            hops += 1
        for x, h in seen.items():
            want[(s, x)] = h
    assert got == want


def test_longest_path_depth_with_cycle(spark, scratch):
    nodes = spark.createDataFrame([(1, x) for x in "abcdefg"], "item int, node string")
    edges = spark.createDataFrame(
        [(1, "b", "a"), (1, "c", "b"), (1, "c", "a"), (1, "d", "c"), (1, "e", "f"), (1, "f", "e"), (1, "g", "f")],
        "item int, node string, pred string",
    )
    got = {r.node: r.depth for r in graph.longest_path_depth(nodes, edges, ["item"], scratch).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": None, "f": None, "g": None}
