"""Approximate jobs stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math
import os

from aerolog.plans import history_jobs, ingest_jobs
from tests import oracle


def rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + slack * n and at_or_below >= q * n - slack * n and v in values


def test_daily_percentiles(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    con = oracle.duck(tables)
    groups = {}
    for d, node, iaq, eco2 in con.execute(
            "SELECT CAST(timezone('Europe/Paris', created_at) AS DATE), node, iaq, eco2 FROM readings").fetchall():
        g = groups.setdefault((d, node), ([], []))
        if iaq is not None:
            g[0].append(float(iaq))
        if eco2 is not None:
            g[1].append(eco2)
    for r in history_jobs.daily_percentiles_approx(spark, tables).collect():
        iaqs, eco2s = groups[(r.local_date, r.node)]
        for vals, p50, p95 in ((iaqs, r.iaq_p50, r.iaq_p95), (eco2s, r.eco2_p50, r.eco2_p95)):
            if not vals:
                assert p50 is None and p95 is None
                continue
            assert rank_ok(vals, float(p50), 0.5) and rank_ok(vals, float(p95), 0.95)


def test_landing_delays(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    con = oracle.duck(tables)
    groups = {}
    for d, delay in con.execute(
            "SELECT CAST(timezone('Europe/Paris', received_at) AS DATE), (epoch_us(landed_at) - epoch_us(received_at)) / 1e6 "
            "FROM (SELECT DISTINCT ON (request_id) * FROM requests)").fetchall():
        groups.setdefault(d, []).append(delay)
    for r in ingest_jobs.landing_delay_quantiles(spark, tables).collect():
        vals = groups[r.local_date]
        assert r.n == len(vals)
        assert rank_ok(vals, r.p50, 0.5) and rank_ok(vals, r.p99, 0.99)


def test_active_nodes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = dict(oracle.duck(tables).execute(
        "SELECT CAST(timezone('Europe/Paris', created_at) AS DATE), count(DISTINCT node) FROM readings GROUP BY 1").fetchall())
    got = {r.local_date: r.nodes_est for r in history_jobs.active_nodes_approx(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= math.ceil(0.05 * exact[d]) for d in exact)


def test_heavy_hitters(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = oracle.duck(tables).execute(
        "SELECT user_agent, count(*) FROM (SELECT DISTINCT ON (request_id) * FROM requests) GROUP BY 1").fetchall()
    total = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.user_agent: r.est for r in ingest_jobs.heavy_hitter_agents(spark, tables).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * total} <= got.keys()
    assert all(exact[a] >= 0.005 * total and abs(got[a] - exact[a]) <= 0.001 * total for a in got)
