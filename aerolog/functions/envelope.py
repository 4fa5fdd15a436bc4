"""Request envelope decoding: form field, JSON member and base64 payload.

Devices post ``data={"msg":"<base64 text>"}&uptime=<ms>`` with the node id in
the User-Agent header.  Every step is a null-safe built-in expression, so a
malformed request yields nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolog.functions.timezones import col_of

# Standard base64 alphabet in groups of four, '=' padding only at the end.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# Whitespace JSON allows around a value.
JSON_SPACE = " \t\n\r"


def _encoded_name_pattern(name: str) -> str:
    """Regex of every spelling of ``name`` in a form: each character literal or ``%XX``."""
    parts = []
    for ch in name:
        code = "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in f"{ord(ch):02x}")
        literal = ch if ch.isalnum() else "\\" + ch
        parts.append(f"(?:{literal}|%{code})")
    return "".join(parts)


def form_field_raw(body, name: str = "data") -> Column:
    """Raw (still URL-encoded) value of the last form field called ``name``.

    Fields are separated by ``&``; a field's name is what precedes its first
    ``=`` and is compared after form decoding, so every spelling of ``name``
    (plain letters or ``%XX`` escapes) matches.  A field without ``=`` has an
    empty value.  Null when the body is null or has no such field.
    """
    pattern = rf"(?:^|&){_encoded_name_pattern(name)}(?:=([^&]*))?(?=&|\z)"
    return F.try_element_at(F.regexp_extract_all(col_of(body), F.lit(pattern), 1), F.lit(-1))


def form_decode(raw) -> Column:
    """Form decoding: ``+`` is a space, ``%XX`` are UTF-8 bytes; null when malformed."""
    return F.try_url_decode(col_of(raw))


def json_string_member(text, member: str = "msg") -> Column:
    """Member ``member`` of a JSON object when it is a string, else null.

    The parser stops after the first value, so the text is parsed as the first
    element of an array that ends in the text's own hash: anything after the
    object keeps the hash from being the second element.
    """
    c = col_of(text)
    seal = F.md5(c.cast("binary"))
    v = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), seal, F.lit('"]')))
    sub = F.try_variant_get(v, f"$[0].{member}", "variant")
    return F.when((F.try_variant_get(v, "$[1]", "string") == seal) & (F.schema_of_variant(sub) == F.lit("STRING")),
                  F.try_variant_get(v, f"$[0].{member}", "string"))


def is_json_false(text) -> Column:
    """True when ``text`` is the JSON literal ``false``."""
    return F.trim(col_of(text), F.lit(JSON_SPACE)) == F.lit("false")


def decode_base64_text(b64) -> Column:
    """UTF-8 text of strictly valid, padded base64; null otherwise."""
    c = col_of(b64)
    return F.when(c.rlike(BASE64_PATTERN), F.try_validate_utf8(F.unbase64(c)))
