"""Operators over the whole corpus: duplicates, passages, URLs, mixing, sharding and the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolog.llm import fuzzy_passages, hilbert_shards, queries, source_mix, url_templates
from aerolog.llm.components import connected
from tests.llm import brute


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def numbered(name: str, n: int) -> list[str]:
    return [f"{name}{i}" for i in range(n)]


def test_chains_take_the_best_predecessor_within_the_gap():
    """Scores equal those of a search through all earlier matches."""
    draw = random.Random(3)
    for _ in range(200):
        reach = draw.choice([30, 150, 600])
        matches = sorted({(draw.randrange(reach), draw.randrange(reach)) for _ in range(draw.randrange(1, 60))})
        best = {}
        for x, y in matches:
            links = [best[u, v] + u + v - x - y for u, v in best if 0 < x - u <= fuzzy_passages.FARTHEST and 0 < y - v <= fuzzy_passages.FARTHEST]
            best[x, y] = 80 + max([0, *links])
        chains = fuzzy_passages.best_chains(matches, set(matches))
        assert sorted(m for chain in chains for m in chain) == matches
        top = chains[0]
        assert 80 * len(top) - sum(top[-1]) + sum(top[0]) == max(best.values())


def test_a_repeated_word_gives_one_run():
    words = np.full(900, 7, np.uint64)
    assert [len(x) for x in fuzzy_passages.shared_runs(words, np.arange(900), 50)] == [1, 1]


def test_url_rules_and_templates(spark):
    urls = ["https://Shop.Example.com/en/1", "http://www.example.com/en/2?q=/x", "http://a.net/es/", "http://a.net/es", "x", None, "ftp://", "http://b.org",
            "http://notcom/en/", "http://example.com", "://É.NET/fr/#a"]
    rows = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), queries.URL_RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = brute.url_parts(urls[r["page_id"]])
        rule = brute.url_rule(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule[0])
        assert r["verdict"] == (rule[1] if rule else "allow")


def test_template_with_blocked_labels_rejects_other_pages(spark):
    rules = [url_templates.Rule("block", "a.org", f"/spam/{n}") for n in range(1, 10)] + [url_templates.Rule("allow", "a.org", "/news/")]
    urls = [f"http://a.org/spam/{n}" for n in range(100, 1000, 7)] + [f"http://a.org/news/{n}" for n in range(90)] + ["http://a.org/spam/0", "http://b.org/spam/0"]
    judged = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).where("rule is null").collect()
    assert {r["url"]: r["verdict"] for r in judged} == {"http://a.org/spam/0": "block", "http://b.org/spam/0": "allow"}


def test_branches_that_part_deep_down_get_their_own_verdicts(spark):
    rules = [url_templates.Rule(verdict, "a.org", f"/1/2/3/4/{kind}/{n}") for kind, verdict in (("spam", "block"), ("news", "allow")) for n in range(1, 10)]
    urls = [f"http://a.org/1/2/3/4/{kind}/{n}" for kind in ("spam", "news") for n in [0, *range(100, 1000, 7)]]
    judged = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).where("rule is null").collect()
    assert {(r["url"], r["verdict"], r["template"]) for r in judged} == {
        ("http://a.org/1/2/3/4/spam/0", "block", "/1/2/3/4/spam/*"), ("http://a.org/1/2/3/4/news/0", "allow", "/1/2/3/4/news/*")}


def test_blocks_go_to_the_highest_quotients(spark):
    shares = {"a": 530.0, "b": 240.0, "c": 160.0, "d": 70.0}
    goals = spark.createDataFrame([(s, 1000, t) for s, t in shares.items()], "source string, source_size long, target double")
    quotas = {r["source"]: r["quotas"] for r in source_mix.block_quotas(goals, 10, 4).collect()}
    won = dict.fromkeys(shares, 0)
    for block in range(1, 101):
        won[max(won, key=lambda s: (shares[s] / (2 * won[s] + 1), -ord(s)))] += 1
        if block % 25 == 0:
            assert {s: q[block // 25 - 1] for s, q in quotas.items()} == won


@pytest.mark.parametrize("dims", [2, 3])
def test_curve_visits_neighbours(spark, dims):
    side = spark.range(8)
    cells = side.toDF("c0")
    for i in range(1, dims):
        cells = cells.join(side.toDF(f"c{i}"))
    path = cells.withColumn("at", hilbert_shards.curve_index([F.col(f"c{i}") for i in range(dims)], 3)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(8 ** dims))
    assert all(sum(abs(a[i] - b[i]) for i in range(dims)) == 1 for a, b in zip(path, path[1:]))


def test_texts_with_a_long_common_start_are_kept_apart(spark):
    """Each of four sources lies in few of 16 shards, whatever their names begin with; clashing column names survive."""
    for name in ("concat('https://common.example/', id % 4)", "concat(id % 4, '-common')"):
        rows = spark.range(400).selectExpr("id", f"{name} as `the.source`", "id % 7 as rank", "id as part")
        placed = hilbert_shards.hilbert_shards(rows, ["the.source", "rank"], 16, ["id"]).collect()
        assert len({(r["the.source"], r["shard"]) for r in placed}) <= 24
        assert all((r["rank"], r["part"]) == (r["id"] % 7, r["id"]) for r in placed)


def test_written_shards_cover_narrow_ranges(spark, scratch):
    """A file per shard, and most of them hold no value of a small range in either dimension."""
    rows = spark.range(4096).selectExpr("id", "id % 64 as a", "id div 64 as b")
    hilbert_shards.write_shards(hilbert_shards.hilbert_shards(rows, ["a", "b"], 16, ["id"]), f"{scratch}/shards")
    ranges = spark.read.parquet(f"{scratch}/shards").groupBy("shard").agg(*[F.expr(f"{f}({c}) as {f}_{c}") for f in ("min", "max") for c in "ab"]).collect()
    assert len(ranges) == 16
    for c in "ab":
        assert sum(r[f"min_{c}"] <= 5 and r[f"max_{c}"] >= 3 for r in ranges) <= 5
