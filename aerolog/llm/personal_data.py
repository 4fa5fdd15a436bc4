"""Personal data in whole texts: e-mail and IP addresses, payment cards, phone numbers.

Spans in an unmistakable format are always reported.  Looser formats (spelled-out e-mail
addresses, national phone and identity numbers) are candidates on which labelers vote: the
number's shape, gazetteers of endings and prefixes, and the words in front.  Expectation
maximisation over the counts of all vote patterns estimates how reliable each labeler is
without any labels.  These estimates say how likely every candidate is, and with that a naive
Bayes classifier learns from the candidates' form and the words in front of them.  It decides
about those for which the labelers speak on balance.

Odd input: a null text is empty; repeated rows are scanned each; an input column named
``personal`` is replaced; an empty table gives an empty result.  The patterns neither
backtrack nor recurse over long runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.tables import without, written

# Each pattern starts at the front of a run of its characters or where the last match ended;
# starting inside a run could not succeed where its front has failed.
SURE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?i:at)[\])]\x20?[A-Za-z0-9-]{1,63}(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)[A-Za-z]{2,24}",
    "phone": r"(?<![0-9A-Za-z+.(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "identity": r"(?<![0-9A-Za-z+.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Labelers on the match itself: what speaks for it and what against it.
SHAPE = (r"^\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}|^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)|^[A-Za-z]", r"^\(?[01]|^000|^666|^9[0-9]{2}-[0-9]{2}-|^[0-9._%+-]+\x20?[\[(]")
GAZETTEER = (r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$|^\(?(?:212|213|310|312|415|617|646|702|718|800|888|917)\b", r"(?i)(?:png|jpg|gif|js|css|html|py|txt)$|^123|^000")
#: Labelers on the 40 characters in front.
CONTEXT = (r"(?i)\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|reach|e-?mail|write to|ssn|social security|identity)\b", r"(?i)\b(?:order|invoice|isbn|version|serial|part|item|model|ref|case|ticket)\b")
LABELERS = ("shape", "gazetteer", "context")
#: Hashed features of the classifier; its weights are one row each.
FEATURES = 4096
#: Numbers that are summed step by step before their sums are.
BLOCK = 128


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def totals(numbers: Column) -> Column:
    """Sum of the numbers up to each place of a short array; the array grows by a copy at each step."""
    none = F.expr("cast(array() as array<bigint>)")
    return F.aggregate(numbers, none, lambda sums, n: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + n)))


def running_totals(numbers: Column) -> Column:
    """Sum of the numbers up to each place, added up in blocks so that no long array grows step by step."""
    def within(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(BLOCK))
        return F.transform(starts, lambda start: totals(F.slice(numbers, start + 1, F.lit(BLOCK))))

    def joined(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, lambda b: F.coalesce(F.get(b, F.size(b) - 1), F.lit(0))))
        return F.flatten(F.zip_with(blocks, ends, lambda b, end: F.transform(b, lambda n: n + end - F.get(b, F.size(b) - 1))))

    return named(numbers, lambda numbers: named(within(numbers), joined))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start, end, the match and up to 40 characters before it.

    The pieces between the matches give their places: a match ends where the lengths of all
    pieces and matches up to it end.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(F.arrays_zip(F.split(text, pattern, -1), found),
                        lambda pair: F.struct(F.length(pair["0"]).alias("skipped"), F.right(pair["0"], F.lit(40)).alias("before"), pair["1"].alias("match")))
    pairs = F.filter(pairs, lambda pair: pair["match"].isNotNull())  # no match follows the last piece

    def place(pairs: Column) -> Column:
        ends = running_totals(F.transform(pairs, lambda pair: (pair["skipped"] + F.length(pair["match"])).cast("long")))
        return F.zip_with(pairs, ends, lambda pair, end: F.struct((end - F.length(pair["match"])).alias("start"), end.alias("end"), pair["match"].alias("match"),
                                                                  pair["before"].alias("before")))

    return named(pairs, place)


def luhn(digits: Column) -> Column:
    """Whether the check digit of a short digit string fits."""
    def value(digit: Column, place: Column) -> Column:
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: value(d.try_cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def sure_spans(text: Column, kind: str) -> Column:
    """Matches of a kind's unmistakable format that also pass its check."""
    return F.transform(F.filter(matches(text, SURE[kind]), lambda s: valid(kind, s["match"])),
                       lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(True).alias("sure")))


def vote(value: Column, patterns: tuple[str, str]) -> Column:
    """1 for, -1 against, 0 for no opinion or both."""
    return value.rlike(patterns[0]).cast("int") - value.rlike(patterns[1]).cast("int")


def features(match: Column, before: Column, kind: str) -> Column:
    """Hashed form of a match (digits as 0, letters as a) and the three words in front of it."""
    form = F.regexp_replace(F.regexp_replace(match, "[0-9]", "0"), "[A-Za-z]+", "a")
    words = F.slice(F.reverse(F.regexp_extract_all(F.lower(before), F.lit("[a-z]+"), F.lit(0))), 1, 3)
    return F.array_distinct(F.transform(F.concat(F.array(form), words), lambda f: F.pmod(F.xxhash64(F.lit(kind), f), F.lit(FEATURES)).cast("int")))


def labelled(found: Column, kind: str) -> Column:
    """Loose matches of one kind with the labelers' votes and the classifier's features."""
    return F.transform(found, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.array(vote(s["match"], SHAPE), vote(s["match"], GAZETTEER), vote(s["before"], CONTEXT)).alias("votes"),
        features(s["match"], s["before"], kind).alias("features")))


def candidates(text: Column) -> Column:
    return F.concat(*[labelled(matches(text, pattern), kind) for kind, pattern in LOOSE.items()])


def estimate(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> tuple[float, dict[str, float], list[list[float]]]:
    """Fit two classes to counted vote patterns (kind, votes, count) by expectation maximisation.

    Returns log odds that a candidate is personal data: a constant, one per kind, and one per
    labeler and vote (-1, 0, 1).  A sum of the labelers' votes starts the first round, which
    also settles which of the two classes is which.
    """
    kinds = sorted(LOOSE)
    belief = [1 / (1 + math.exp(-2 * sum(votes))) for _, votes, _ in patterns]
    constant, by_kind, by_vote = 0.0, dict.fromkeys(kinds, 0.0), [[-1.0, 0.0, 1.0] for _ in LABELERS]
    for _ in range(rounds if patterns else 0):
        yes = [count * b for (_, _, count), b in zip(patterns, belief)]
        no = [count * (1 - b) for (_, _, count), b in zip(patterns, belief)]

        def odds(chosen: list[bool], ways: int) -> float:
            for_it, against = (sum(w for w, c in zip(side, chosen) if c) for side in (yes, no))
            return math.log((for_it + 1) / (sum(yes) + ways)) - math.log((against + 1) / (sum(no) + ways))

        constant = math.log((sum(yes) + 1) / (sum(no) + 1))
        by_kind = {k: odds([kind == k for kind, _, _ in patterns], len(kinds)) for k in kinds}
        by_vote = [[odds([votes[i] == v for _, votes, _ in patterns], 3) for v in (-1, 0, 1)] for i in range(len(LABELERS))]
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, constant + by_kind[kind] + sum(by_vote[i][v + 1] for i, v in enumerate(votes))))))
                  for kind, votes, _ in patterns]
    return constant, by_kind, by_vote


def in_order(spans: Column) -> Column:
    """Spans by kind, those with a sure format first, then by start."""
    kinds = F.array(*map(F.lit, dict.fromkeys([*SURE, *LOOSE])))
    placed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
                                                   s["kind"].alias("kind"), s["sure"].alias("sure")))
    return F.transform(F.sort_array(placed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["sure"].alias("sure")))


def likelihood(constant: float, by_kind: dict[str, float], by_vote: list[list[float]]) -> Column:
    """How likely a candidate is personal data by the votes on it."""
    score = F.lit(constant)
    for kind, weight in by_kind.items():
        score = score + F.when(F.col("kind") == kind, weight).otherwise(0.0)
    for i, weights in enumerate(by_vote):
        score = score + F.get(F.array(*map(F.lit, weights)), F.get("votes", F.lit(i)) + 1)
    return 1 / (1 + F.exp(-score))


def train(found: DataFrame, likely: Column) -> tuple[float, list[float]]:
    """Log odds of the classifier: a constant and one per feature, from candidates that count for both classes by their likelihood."""
    weighed = found.select(likely.alias("yes"), (1 - likely).alias("no"), F.explode(F.concat("features", F.array(F.lit(FEATURES)))).alias("feature"))
    sums = {r["feature"]: (r["yes"], r["no"]) for r in weighed.groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).collect()}
    yes, no = sums.pop(FEATURES, (0.0, 0.0))  # stands for every candidate
    weights = [0.0] * FEATURES
    for feature, (with_yes, with_no) in sums.items():
        weights[feature] = round(math.log((with_yes + 1) / (yes + 2)) - math.log((with_no + 1) / (no + 2)), 6)
    return math.log((yes + 1) / (no + 1)), weights


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``personal``: spans in characters with their kind and whether the format alone was ``sure``."""
    documents = without(documents, {"personal"} - {text.lower()})
    content = F.coalesce(F.col(text), F.lit(""))
    found = written(documents.select(F.inline(candidates(content))).select("kind", "votes", "features"), "loose-spans")
    counted = found.groupBy("kind", "votes").count().collect()  # at most 81 patterns
    constant, weights = train(found, likelihood(*estimate(sorted((r["kind"], tuple(r["votes"]), r["count"]) for r in counted))))
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")

    def accepted(c: Column) -> Column:
        score = F.aggregate(c["features"], F.lit(constant), lambda total, feature: total + F.get(table, feature))
        agreeing = F.aggregate(c["votes"], F.lit(0), lambda total, v: total + v)
        return (score > 0) & (agreeing > 0)

    sure = F.concat(*[sure_spans(content, kind) for kind in SURE])
    more = F.transform(F.filter(candidates(content), accepted), lambda c: F.struct(c["kind"], c["start"], c["end"], F.lit(False).alias("sure")))
    apart = F.filter("_more", lambda m: ~F.exists("_sure", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return documents.withColumns({"_sure": sure, "_more": more}).withColumn("personal", in_order(F.concat("_sure", apart))).drop("_sure", "_more")
