"""URL filtering by listed rules and, beyond them, by path templates learnt per host.

Paths of a host form a tree of segments.  A segment that holds a fair share of its branch's
pages stays as it is; the rest become a wildcard, level by level.  Pages on which a rule
decides label their template.  Templates of a host whose labels do not differ by more than
chance are merged, and a template is rejected when its share of blocked labels, smoothed by
the share of all labels, is high enough.  Pages without any such evidence are allowed.

Odd input: a null URL or one without ``://`` has an empty host and path and is judged as a
host of its own; repeated rows are judged each; input columns named like a result are
replaced; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.tables import without, written

RESULTS = ("host", "path", "rule", "verdict", "template", "blocked_share")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Decides for a host and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    begins = F.instr(url, "://")
    rest = F.when(begins > 0, F.substring(url, begins + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def ruled(rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Add ``template``: the path with variable segments as ``*``.

    Different paths are counted once and then followed level by level, as deep as any branch
    still holds ``min_pages`` pages; further down every segment is variable.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")).withColumns({"segments": segments, "template": F.lit("")})
    level = 0
    while True:
        paths = written(paths.withColumn("segment", F.get("segments", F.lit(level))), "path-templates")
        counts = written(paths.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("pages").alias("n")), "segment-counts")
        branches = counts.groupBy("host", "template").agg(F.sum("n").alias("all")).where(F.col("all") >= min_pages)
        if branches.isEmpty():
            break
        steady = (counts.where(F.col("n") >= min_pages).join(branches, ["host", "template"]).where(F.col("n") >= min_share * F.col("all"))
                  .select("host", "template", "segment", F.lit(True).alias("steady")))
        name = F.when(F.col("segment").isNull(), "").when(F.col("steady"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        paths = (paths.join(steady, ["host", "template", "segment"], "left")
                 .select("host", "path", "pages", "segments", F.concat("template", name).alias("template")))
        level += 1
    rest = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0)))
    return pages.join(paths.select("host", "path", F.concat("template", rest).alias("template")), ["host", "path"])


def template_purity(labels: DataFrame, weight: float) -> DataFrame:
    """``blocked_share`` of each labelled template (host, template, blocked as 0 or 1).

    A template joins the pool of its host unless its share is over two standard errors away
    from the host's; the pool's or its own share is then drawn towards that of all labels.
    """
    counts = written(labels.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("k")), "template-labels")
    total = counts.agg(F.sum("n"), F.sum("k")).first()
    prior = (total[1] or 0) / total[0] if total[0] else 0.0
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("k").alias("host_k"))
    mean = F.col("host_k") / F.col("host_n")
    alike = F.abs(F.col("k") / F.col("n") - mean) <= 2 * F.sqrt(mean * (1 - mean) / F.col("n"))
    judged = counts.join(hosts, "host").withColumn("alike", alike)
    pools = judged.where("alike").groupBy("host").agg(F.sum("n").alias("pool_n"), F.sum("k").alias("pool_k"))
    n, k = F.when(F.col("alike"), F.col("pool_n")).otherwise(F.col("n")), F.when(F.col("alike"), F.col("pool_k")).otherwise(F.col("k"))
    return written(judged.join(pools, "host", "left").select("host", "template", ((k + weight * prior) / (n + weight)).alias("blocked_share")), "template-purity")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", min_pages: int = 3, min_share: float = 0.05,
               weight: float = 5.0, limit: float = 0.8) -> DataFrame:
    """``pages`` with host, path, the deciding ``rule`` if any, ``verdict`` (allow or block), template and ``blocked_share``."""
    pages = without(pages, set(RESULTS) - {url.lower()})
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("_ruled", ruled(rules))
    pages = path_templates(pages, min_pages, min_share)
    labels = pages.where("_ruled is not null").select("host", "template", (F.col("_ruled.verdict") == "block").cast("int").alias("blocked"))
    learnt = F.when(F.col("blocked_share") >= limit, "block").otherwise("allow")
    return (pages.join(template_purity(labels, weight), ["host", "template"], "left")
            .withColumn("rule", F.col("_ruled.rule")).withColumn("verdict", F.coalesce("_ruled.verdict", learnt)).drop("_ruled"))
