"""Decode and validate landed requests (the ingest endpoint's checks).

All of it is one narrow projection per request: no shuffle, whole-stage code
generation, and null-safe ``try_*`` functions so no input fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions import envelope, grammar
from aerolog.functions.timezones import DEFAULT_TZ, epoch_second, local_date
from aerolog.session import evaluate_once

AGENT_TOKEN = "SensorNode"

# Outcomes in the order the checks run; the first failing check wins.
OUTCOMES = ["no_form", "missing_data", "json_false", "missing_agent", "bad_agent", "bad_reading", "valid"]


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request_id.  Copies of a request are identical, so any one is kept."""
    cols = list(columns) if columns else requests.columns
    if "request_id" not in cols:
        cols = ["request_id"] + cols
    return requests.select(*cols).dropDuplicates(["request_id"])


def decode_envelopes(requests: DataFrame) -> DataFrame:
    """Add ``data_raw`` (undecoded form field), ``data`` and ``message``.

    ``data`` is the last ``data`` form field, form-decoded; ``message`` the
    base64-decoded ``msg`` string member of its JSON object, as UTF-8 text.
    """
    return (requests
            .withColumn("data_raw", envelope.form_field_raw("body"))
            .withColumn("data", envelope.form_decode("data_raw"))
            .withColumn("message", envelope.decode_base64_text(envelope.json_string_member("data"))))


def identify_nodes(requests: DataFrame, agent: str = AGENT_TOKEN) -> DataFrame:
    """Add ``agent_ok`` and ``node``: the agent must end in ``<agent>/<digits>`` (a BIGINT)."""
    ua = F.col("user_agent")
    node = grammar.node_from_agent(ua, agent)
    present = ua.isNotNull() & ~ua.isin("", "0")
    return (requests.withColumn("node", F.when(present, node))
            .withColumn("agent_ok", F.col("node").isNotNull()))


def parse_readings(decoded: DataFrame, allow_negative_temp: bool = False) -> DataFrame:
    """Add ``matched`` and the six measures read from ``message``, all or nothing."""
    return (decoded
            .withColumn("_canon", grammar.canonical_numbers("message", allow_negative_temp))
            .withColumn("_parsed", grammar.parse_canonical("message", "_canon"))
            .select("*", "_parsed.*").drop("_canon", "_parsed"))


def classify_requests(parsed: DataFrame) -> DataFrame:
    """Add ``outcome`` and HTTP ``status``: the first failing check wins.

    ``missing_data`` looks at the raw field, so an undecodable value is a
    ``bad_reading`` rather than a missing one.
    """
    body, ua = F.col("body"), F.col("user_agent")
    raw, data = F.col("data_raw"), F.col("data")
    outcome = (F.when(body.isNull() | (body == ""), "no_form")
               .when(raw.isNull() | F.coalesce(data, raw).isin("", "0"), "missing_data")
               .when(F.coalesce(envelope.is_json_false(data), F.lit(False)), "json_false")
               .when(ua.isNull() | ua.isin("", "0"), "missing_agent")
               .when(F.col("node").isNull(), "bad_agent")
               .when(~F.col("matched"), "bad_reading")
               .otherwise("valid"))
    status = (F.when(F.col("outcome") == "no_form", F.lit(None).cast("int"))
              .when(F.col("outcome") == "valid", F.lit(200)).otherwise(F.lit(400)))
    return parsed.withColumn("outcome", outcome).withColumn("status", status)


def classified_requests(requests: DataFrame, agent: str = AGENT_TOKEN,
                        allow_negative_temp: bool = False) -> DataFrame:
    """decode -> identify -> parse -> classify, as narrow projections over ``requests``.

    The decoded and parsed columns are evaluated once per row before the
    outcome is computed, so filters on ``outcome`` stay cheap.
    """
    parsed = parse_readings(identify_nodes(decode_envelopes(requests), agent), allow_negative_temp)
    return classify_requests(evaluate_once(parsed))


def stamp_readings(kept: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Project kept rows to the stored schema: id, created_at (whole second), ..., local_date.

    Expects ``request_id``, ``t`` (epoch second) and ``node`` plus the measures.
    """
    created = F.timestamp_seconds(F.col("t"))
    return kept.select(
        F.col("request_id").alias("id"), created.alias("created_at"), "node",
        "hpa", "hum", "temp", "iaq", "eco2", "voc", local_date(created, tz).alias("local_date"))


def with_second(df: DataFrame, ts: str = "received_at") -> DataFrame:
    """Add ``t``: the epoch second of ``ts`` (the throttle compares whole seconds)."""
    return df.withColumn("t", epoch_second(ts))
