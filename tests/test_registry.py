"""Replacement chains, checked against following the chain by hand."""

from __future__ import annotations

from aerolog.operators import registry


def walk(edges: dict[int, int], start: int):
    seen, cur, hops = [start], edges[start], 1
    while cur in edges:
        if cur in seen:
            loop = seen[seen.index(cur):]
            return None, len(loop)
        seen.append(cur)
        cur, hops = edges[cur], hops + 1
    return cur, hops


def test_chains_and_cycles(spark):
    edges = {1: 2, 2: 3, 3: 4, 10: 11, 20: 21, 21: 22, 22: 20, 30: 20, 40: 41, 41: 40}
    for i in range(100, 140):
        edges[i] = i + 1
    remap = spark.createDataFrame(list(edges.items()), "old_node long, new_node long")
    got = {r.old_node: (r.final_node, r.hops) for r in registry.remap_closure(remap).collect()}
    assert got == {k: walk(edges, k) for k in edges}
