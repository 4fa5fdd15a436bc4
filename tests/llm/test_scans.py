"""Scans of single texts against plain Python versions of their rules."""

from __future__ import annotations

import os

from aerolog.llm import host_quality, personal_data, queries, trigrams
from tests.llm import brute


def spans(found, flag):
    return [(s["kind"], s["start"], s["end"]) for s in found if s[flag]]


def test_bad_host_is_rejected_but_not_for_few_documents(spark):
    good, bad = " ".join(map(str, range(20))), "too short"
    rows = [("junk", bad)] * 95 + [("junk", good)] * 5 + [("fine", good)] * 300 + [("new", bad), ("new", good)]
    kept = host_quality.judge(spark.createDataFrame(rows, "source string, text string")).groupBy("source", "base_failed", "kept").count().collect()
    assert {(r["source"], r["kept"]) for r in kept if not r["base_failed"]} == {("junk", False), ("fine", True), ("new", True)}


def test_spans_are_listed_by_kind_then_start(spark, scratch):
    """Added spans stand among the sure ones; the digest covers the sure ones alone.  Numbers and addresses are made up."""
    text = "please call (212) 555-0134 or +1 212 555 0199 or 10.0.0.1 or a@b.org"
    rows = [(i, text) for i in range(30)] + [(99, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.personal_data_documents(spark, scratch).collect()}
    want = [(k, text.index(m), text.index(m) + len(m)) for k, m in (("email", "a@b.org"), ("ip", "10.0.0.1"), ("phone", "(212) 555-0134"), ("phone", "+1 212 555 0199"))]
    assert found[3]["spans"] == ",".join(f"{k}:{a}:{b}" for k, a, b in want)
    assert found[3]["base_sha256"] == brute.digest(brute.personal(text)) and found[99]["base_sha256"] == brute.digest([])
    assert [found[3][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 0, 1]


def test_labeler_reliability_decides_about_loose_spans(spark):
    """Context agrees with shape here, so both count; a number called an order is left alone."""
    rows = [(i, "please call (212) 555-0134 today") for i in range(30)] + [(i, "see order 123-456-7890 today") for i in range(30, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all([s["kind"] for s in r["personal"]] == (["phone"] if r["doc_id"] < 30 else []) for r in found)


def test_classifier_learns_from_the_words_in_front(spark):
    """The labelers say the same about both last numbers; only what stood before other numbers tells them apart.  All are made up."""
    texts = ["please call (212) 555-0134 today"] * 60 + ["in stock: order 123-456-7890 today"] * 60 + ["in stock: 312-555-0199", "please, (312) 555-0199"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["personal"] for r in personal_data.find_personal_data(rows).collect()}
    assert {i for i, spans in found.items() if spans} == {*range(60), 121}


def test_required_trigrams():
    assert trigrams.required(r"[0-9a-f]+") == []
    (clause,) = trigrams.required(r"(abcd|xyz)[0-9]+")
    assert {len(way) for way in clause} == {1, 2}
    assert trigrams.required(r"(ab|xyz)[0-9]+q") == []
