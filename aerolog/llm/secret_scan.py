"""Secrets in whole texts: passwords and tokens in assignments, access keys, hex keys, private keys.

Each rule is a regular expression.  A trigram index over every block of texts names the
texts that can match at all, and only those are searched; rules without a mandatory
trigram read every text.  The formats of well-known issuers come on top of the general
rules and are reported where no general rule has found the place already.

Odd input: a null text holds no secret; repeated rows are scanned each; an input column
named ``secrets`` is replaced by the result; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerolog.llm import trigrams, words
from aerolog.llm.tables import without


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0          # the part whose length counts
    min_length: int = 0
    any_case: bool = False
    general: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, general=True),
    Rule("hex", r"[0-9a-f]+", 0, 16, general=True),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("payment", r"(?:sk|rk)_live_[A-Za-z0-9]{24,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("general", T.BooleanType())])


def compiled(rule: Rule) -> re.Pattern:
    if rule.pattern.endswith("]+") and rule.pattern.startswith("[") and not rule.group:
        # One class repeated: a run is long enough or not, so short runs need not be reported at all.
        return re.compile(f"{rule.pattern[:-1]}{{{rule.min_length},}}", re.ASCII)
    return re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))


def search(rule: Rule, pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches that are long enough; a short match still takes its place."""
    return [m.span() for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.min_length]


def find_secrets(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` without the text, plus ``secrets``: spans in characters, by start and then rule order."""
    rest = without(documents, {"secrets"} - {text.lower()})
    kept = [f for f in rest.schema if f.name != text]
    schema = T.StructType([*kept, T.StructField("secrets", T.ArrayType(SPAN))])
    codes, queries = trigrams.numbered([trigrams.required(rule.pattern) for rule in rules])

    def scan(part: words.Slice, table: np.ndarray, patterns: list[re.Pattern]) -> list[list[dict]]:
        index = trigrams.TrigramIndex(part, table, len(codes))
        raw, texts = part.data.tobytes(), {}
        spans: list[list[tuple[int, int, int]]] = [[] for _ in index.everything]
        for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
            for row in index.candidates(query).tolist():
                if row not in texts:
                    texts[row] = raw[part.bounds[row]:part.bounds[row + 1]].decode()
                for start, end in search(rule, pattern, texts[row]):
                    if rule.general or not any(start < e and s < end for s, _, e in spans[row]):
                        spans[row].append((start, order, end))
        return [[{"kind": rules[o].kind, "start": s, "end": e, "general": rules[o].general} for s, o, e in sorted(own)] for own in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, patterns = trigrams.code_table(codes), [compiled(rule) for rule in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("general", pa.bool_())]))
        for batch in batches:
            at = batch.schema.get_field_index(text)
            found = [own for part in words.slices(batch.column(at)) for own in scan(part, table, patterns)]
            own = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in own], pa.array(found, kind)],
                                             [*[batch.schema.names[i] for i in own], "secrets"])

    return rest.mapInArrow(run, schema)
