"""The device message grammar and agent rule.

A message such as ``101325 hPa; 45% (humidity); 21 °C; 25.0 IAQ;  500 ppm
(eCO2); 0.50 VOC`` is six ``;``-separated fields, starting at the beginning
of the text or right after any ``says:`` (relays prefix one), and running to
the end.  A field is optional whitespace, a number, then at least one
character other than ``;``.  Regex backtracking gives the number as the
longest run that still leaves that character, so ``45;`` reads as 4 and
``21.7 °C`` as 21 in a whole-number field.  Units are not checked, and there is
no minus sign: a sub-zero temperature fails unless allowed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolog.functions.timezones import col_of

# Field kinds in message order: hpa, hum, temp, iaq, eco2, voc.
FIELD_NAMES = ["hpa", "hum", "temp", "iaq", "eco2", "voc"]
WHOLE, DOTTED = r"\d+", r"[0-9.]+"
FIELD_KINDS = [WHOLE, WHOLE, WHOLE, DOTTED, WHOLE, DOTTED]
# ASCII whitespace allowed before a number: space, tab, LF, VT, FF, CR.
SPACE = r"[ \t\n\x0B\f\r]"
# Places of the two dotted fields once stored.
DOTTED_SCALES = {"iaq": 1, "voc": 2}


def message_pattern(allow_negative_temp: bool = False) -> str:
    """Java regex matching a whole message; groups 1-6 are the six numbers."""
    kinds = list(FIELD_KINDS)
    if allow_negative_temp:
        kinds[2] = r"-?\d+"
    # A field that has matched is never tried again at another length: the time stays linear.
    fields = ";".join(rf"(?>{SPACE}*({k})[^;]+)" for k in kinds)
    # The lazy prefix tries the start of the text first, then each 'says:' from the left.
    return rf"(?s)^(?:|.*?says:){fields}\z"


def agent_pattern(token: str = "SensorNode") -> str:
    """Java regex: ``<token>/<digits>`` at the very end of the agent; group 1 the digits."""
    return rf"\Q{token}\E/([0-9]+)\z"


def node_from_agent(agent, token: str = "SensorNode") -> Column:
    """Node id from the final digits of the agent, when it fits a BIGINT; else null."""
    return F.regexp_extract(col_of(agent), agent_pattern(token), 1).try_cast("long")


def _dotted_value(text: Column, scale: int) -> Column:
    """A dotted field as DECIMAL(10, scale), rounded half away from zero.

    Rounding a non-negative number to ``scale`` places needs only the next
    digit, so the text is cut to ``scale + 1`` places before the exact decimal
    cast; no intermediate rounding can move the result.
    """
    ok = text.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    kept = F.regexp_extract(text, rf"^(-?[0-9]*(?:\.[0-9]{{0,{scale + 1}}})?)", 1)
    value = F.round(kept.try_cast(f"decimal(38,{scale + 1})"), scale).try_cast(f"decimal(10,{scale})")
    return F.when(ok, value)


def canonical_numbers(message, allow_negative_temp: bool = False) -> Column:
    """The six numbers of a matching message as ``a;b;c;d;e;f``; the message itself otherwise.

    One regex evaluation per message.  A rewrite is always shorter than its
    input (each field loses its unit text), so an unchanged text means no match.
    """
    return F.regexp_replace(col_of(message), message_pattern(allow_negative_temp), "$1;$2;$3;$4;$5;$6")


def parse_canonical(message, canon) -> Column:
    """Struct ``(matched, hpa, hum, temp, iaq, eco2, voc)`` from :func:`canonical_numbers`.

    ``matched`` also requires every number to convert (no ``1.2.3``, no
    BIGINT overflow); measures are null when it is false.
    """
    msg, canon = col_of(message), col_of(canon)
    grammar_ok = msg.isNotNull() & (canon != msg)
    parts = F.split(canon, ";")
    values = {}
    for i, name in enumerate(FIELD_NAMES):
        part = F.get(parts, F.lit(i))
        if name in DOTTED_SCALES:
            values[name] = _dotted_value(part, DOTTED_SCALES[name])
        else:
            values[name] = part.try_cast("long")
    matched = grammar_ok
    for v in values.values():
        matched = matched & v.isNotNull()
    matched = F.coalesce(matched, F.lit(False))
    return F.struct(matched.alias("matched"),
                    *[F.when(matched, values[n]).alias(n) for n in FIELD_NAMES])
