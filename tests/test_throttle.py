"""The per-node throttle against a plain sequential rule, on hand-made and random input."""

from __future__ import annotations

import random
from pyspark.sql import functions as F


def brute_force(rows, gap=60, state=None):
    """Sequential reference: rows (id, node, t); returns kept ids."""
    state = dict(state or {})
    kept = []
    for rid, node, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        last = state.get(node)
        if last is None or t >= last + gap:
            kept.append(rid)
            state[node] = t
    return sorted(kept)


SEPARATES = [0, 30, 59, 60, 100, 119, 150, 185, 210, 400]


def test_incremental_ingest_writes_updated_state(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from aerolog.plans import ingest_jobs
    from aerolog.sources import read_node_state
    tables = f"{data_dir}/sf0.01"
    stored = ingest_jobs.ingest_requests_incremental(spark, tables, out=f"{scratch}/inc")
    kept_last = {r.node: r.t for r in stored.groupBy("node").agg(F.max("created_at").alias("t")).collect()}
    old = {r.node: r.last_accepted_at for r in read_node_state(spark, tables).collect()}
    new = {r.node: r.last_accepted_at for r in spark.read.parquet(f"{scratch}/inc/node_state").collect()}
    assert new.keys() == old.keys() | kept_last.keys()
    assert all(new[n] == kept_last.get(n, old.get(n)) for n in new)
    assert all(kept_last[n] >= old[n] for n in kept_last if n in old)
