"""Ingest jobs: landed request logs to stored readings and a reject log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog import session
from aerolog.session import evaluate_once
from aerolog.functions.timezones import DEFAULT_TZ, epoch_second, in_local_days, local_date
from aerolog.operators import throttle as thr
from aerolog.operators import validate
from aerolog.schemas import NODE_STATE, STORED_COLUMNS, STORED_READINGS
from aerolog.sources import read_node_state, read_requests, sinks

# Decimal measures cross the Python throttle step as scaled longs.
_SCALED = {"iaq": 10, "voc": 100}
_PAYLOAD = ["hpa", "hum", "temp", "_iaq", "eco2", "_voc"]


def classified(spark: SparkSession, tables: str, allow_negative_temp: bool = False) -> DataFrame:
    """Every landed row (copies included) with its decoded fields, node, measures and outcome."""
    return validate.classified_requests(read_requests(spark, tables), allow_negative_temp=allow_negative_temp)


# Copies of a request decode alike, so the request-check jobs decode first and
# de-duplicate their narrow outputs: the shuffle carries results, not bodies.

def decoded_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: the ``data`` form field and its base64-decoded ``msg`` text."""
    req = read_requests(spark, tables).select("request_id", "body")
    return validate.decode_envelopes(req).select("request_id", "data", "message").dropDuplicates(["request_id"])


def identify_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: whether the agent names a node, and which."""
    req = read_requests(spark, tables).select("request_id", "user_agent")
    return validate.identify_nodes(req).select("request_id", "agent_ok", "node").dropDuplicates(["request_id"])


def parsed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Per request with a decoded message: the six measures read by the grammar, all or nothing."""
    req = read_requests(spark, tables).select("request_id", "body")
    dec = evaluate_once(validate.decode_envelopes(req)).where(F.col("message").isNotNull())
    return (validate.parse_readings(dec)
            .select("request_id", "matched", "hpa", "hum", "temp", "iaq", "eco2", "voc")
            .dropDuplicates(["request_id"]))


def request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: validation outcome, HTTP status and node.

    Outcomes travel as numbers until copies are removed: rows of fixed width are hashed, not sorted.
    """
    req = read_requests(spark, tables).select("request_id", "received_at", "user_agent", "body")
    names = F.array(*[F.lit(name) for name in validate.OUTCOMES])
    distinct = (validate.classified_requests(req)
                .select("request_id", "received_at", F.array_position(names, F.col("outcome")).cast("int").alias("_code"), "status", "node")
                .dropDuplicates(["request_id"]))
    return distinct.select("request_id", "received_at", F.element_at(names, F.col("_code")).alias("outcome"), "status", "node")


def reject_log(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write every refused request (reason, status, raw input) by outcome; return it read back."""
    out = out or session.run_folder(spark, "rejects")
    rejects = classified(spark, tables).where(F.col("outcome") != "valid")
    sinks.write_rejects(rejects.dropDuplicates(["request_id"]), out)
    return spark.read.schema(sinks.REJECT_SCHEMA).parquet(out).select(*sinks.REJECT_COLUMNS)


def rejects_of_ingest(spark: SparkSession, out: str) -> DataFrame:
    """The reject log of every batch that :func:`ingest` wrote into ``out``."""
    return sinks.read_rejects(spark, f"{out}/checked")


def valid_requests(spark: SparkSession, tables: str, allow_negative_temp: bool = False) -> DataFrame:
    """Valid rows with their epoch second ``t`` (copies not yet removed)."""
    rows = classified(spark, tables, allow_negative_temp).where(F.col("outcome") == "valid")
    return rows.withColumn("t", epoch_second("received_at"))


def throttled_readings(valid: DataFrame, gap_s: int, tz: str, marked_at: str | None = None) -> DataFrame:
    """Throttle valid rows and stamp the kept ones as stored readings."""
    scaled = valid.select("request_id", "node", "t", "hpa", "hum", "temp", "eco2",
                          (F.col("iaq") * 10).cast("long").alias("_iaq"),
                          (F.col("voc") * 100).cast("long").alias("_voc"))
    kept = thr.throttle(scaled, gap_s, payload=_PAYLOAD, marked_at=marked_at)
    kept = kept.select("request_id", "node", "t", "hpa", "hum", "temp", "eco2",
                       (F.col("_iaq") / 10).cast("decimal(10,1)").alias("iaq"),
                       (F.col("_voc") / 100).cast("decimal(10,2)").alias("voc"))
    return validate.stamp_readings(kept, tz)


def throttled_requests(spark: SparkSession, tables: str, gap_s: int = thr.GAP_S) -> DataFrame:
    """Valid requests kept by the per-node throttle: at most one per ``gap_s`` seconds."""
    kept = thr.throttle(valid_requests(spark, tables).select("request_id", "node", "t"), gap_s)
    return kept.select("request_id", "node", F.timestamp_seconds("t").alias("created_at"))


def ingest(spark: SparkSession, requests: DataFrame, out: str, tz: str = DEFAULT_TZ,
           state: DataFrame | None = None, gap_s: int = thr.GAP_S,
           allow_negative_temp: bool = False, run: str | None = None) -> DataFrame:
    """Requests to stored readings under ``out``.

    ``run`` names this batch: a batch repeated under its name replaces its own rejects and readings.
    Writes a folder below ``<out>/checked`` -- every request's outcome, partitioned by
    outcome; the non-valid partitions are the reject log -- then throttles
    the ``valid`` partition into ``<out>/readings`` (partitioned by local
    date).  Validation comes first, so a reject never uses up a node's minute.
    With ``state`` (node, last_accepted_at) each node starts from its saved
    time.  Returns the readings written, read back.
    """
    run = run or uuid.uuid4().hex
    checked = f"{out}/checked/batch={run}"  # this batch alone feeds the throttle below
    sinks.write_checked_requests(
        validate.classified_requests(requests, allow_negative_temp=allow_negative_temp), checked)
    valid = (sinks.read_checked_requests(spark, checked).where(F.col("outcome") == "valid")
             .withColumn("t", epoch_second("received_at")))
    if state is not None:
        valid = thr.drop_recently_seen(valid, state, gap_s)
    readings = throttled_readings(valid, gap_s, tz)
    sinks.append_readings(readings, f"{out}/readings", run)
    return sinks.read_stored_readings(spark, f"{out}/readings")


def ingest_requests(spark: SparkSession, tables: str, out: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Whole batch ingest of the request log; returns the stored readings."""
    out = out or session.run_folder(spark, "ingest")
    return ingest(spark, read_requests(spark, tables), out, tz, run="all")


def ingest_requests_incremental(spark: SparkSession, tables: str, out: str | None = None,
                                tz: str = DEFAULT_TZ) -> DataFrame:
    """Ingest on top of earlier runs, starting each node from its saved throttle state.

    Also writes the updated state to ``<out>/node_state``: per node, the
    latest kept time, else the old state.
    """
    out = out or session.run_folder(spark, "ingest_incremental")
    state = read_node_state(spark, tables)
    stored = ingest(spark, read_requests(spark, tables), out, tz, state=state, run="all")
    sinks.write_node_state(moved_state(state, stored), f"{out}/node_state")
    return stored


def moved_state(state: DataFrame, stored: DataFrame) -> DataFrame:
    """Per node the time of its latest reading in ``stored``, else what ``state`` has."""
    latest = stored.groupBy("node").agg(F.max("created_at").alias("_new"))
    return state.join(latest, "node", "full").select("node", F.coalesce("_new", "last_accepted_at").alias("last_accepted_at"))


def load_run(spark: SparkSession, requests: DataFrame, out: str, run: str, before: str | None, tz: str = DEFAULT_TZ) -> None:
    """Ingest one scheduled run's requests below ``out``, going on from the state that the run ``before`` left.

    Readings, rejects and state are stored under the run's own name, so a run may be repeated at any time.
    """
    state = (spark.read.schema(NODE_STATE).parquet(f"{out}/node_state/run={before}") if before
             else spark.createDataFrame([], NODE_STATE))
    ingest(spark, requests, out, tz, state=state, run=run)
    stored = sinks.read_stored_readings(spark, f"{out}/readings/run={run}")
    sinks.write_node_state(moved_state(state, stored), f"{out}/node_state/run={run}")


def scheduled_loads(spark: SparkSession, tables: str, out: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The request log loaded in one run for each quarter (UTC) in which requests landed, earliest first.

    Returns the stored readings with their ``run``, the first day of its quarter.
    """
    out = out or session.run_folder(spark, "scheduled_loads")
    requests = read_requests(spark, tables)
    quarters = requests.select(F.trunc(local_date("landed_at", "UTC"), "quarter").alias("run")).distinct().orderBy("run").collect()
    before = None
    for quarter in [row.run for row in quarters]:
        last = (quarter.replace(day=28) + dt.timedelta(days=66)).replace(day=1) - dt.timedelta(days=1)
        load_run(spark, requests.where(in_local_days("landed_at", str(quarter), str(last), "UTC")), out, str(quarter), before, tz)
        before = str(quarter)
    if not quarters:
        return spark.createDataFrame([], STORED_READINGS).withColumn("run", F.lit(None).cast("date"))
    return spark.read.schema(f"{STORED_READINGS.toDDL()}, run date").parquet(f"{out}/readings").select(*STORED_COLUMNS, "run")


def drop_recently_seen(spark: SparkSession, tables: str, gap_s: int = thr.GAP_S) -> DataFrame:
    """Valid requests whose node was not accepted within ``gap_s`` seconds before, per saved state."""
    valid = valid_requests(spark, tables).select("request_id", "node", "t").dropDuplicates(["request_id"])
    passed = thr.drop_recently_seen(valid, read_node_state(spark, tables), gap_s)
    return passed.select("request_id", "node", F.timestamp_seconds("t").alias("created_at"))


def reject_counts_daily(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day of arrival: requests per outcome and their share of the day."""
    out = request_outcomes(spark, tables).withColumn("local_date", local_date("received_at", tz))
    counts = out.groupBy("local_date", "outcome").agg(F.count(F.lit(1)).alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("local_date"))
    return counts.select("local_date", "outcome", "requests", (F.col("requests") / day_total).alias("share"))


def throttle_drop_rates(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: valid requests, how many the throttle kept and dropped.

    The log is decoded once: its valid requests are checkpointed as ids and seconds for both counts.
    """
    session.ensure_checkpoint_dir(spark)
    valid = valid_requests(spark, tables).select("request_id", "node", "t").dropDuplicates(["request_id"]).checkpoint()
    per_day = (valid.groupBy(local_date(F.timestamp_seconds("t"), tz).alias("local_date"), "node")
               .agg(F.count(F.lit(1)).alias("valid")))
    kept = (thr.throttle(valid)
            .groupBy(local_date(F.timestamp_seconds("t"), tz).alias("local_date"), "node")
            .agg(F.count(F.lit(1)).alias("kept")))
    return (per_day.join(kept, ["local_date", "node"], "left")
            .select("local_date", "node", "valid", F.coalesce("kept", F.lit(0)).alias("kept"))
            .withColumn("dropped", F.col("valid") - F.col("kept")))


def top_senders_daily(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ, k: int = 10) -> DataFrame:
    """Per civil day: the ``k`` nodes with the most valid requests (ties by smaller id)."""
    valid = (request_outcomes(spark, tables).where(F.col("outcome") == "valid")
             .withColumn("local_date", local_date("received_at", tz)))
    counts = valid.groupBy("local_date", "node").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("local_date").orderBy(F.desc("requests"), F.asc("node"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("local_date", "rank", "node", "requests"))


def agent_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Per node: each distinct agent string that identified it, with counts and first/last time."""
    req = validate.distinct_requests(read_requests(spark, tables), "received_at", "user_agent")
    ids = validate.identify_nodes(req).where(F.col("node").isNotNull())
    return ids.groupBy("node", "user_agent").agg(
        F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))


def duplicate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Request ids the log holds more than once, and whether all copies are identical.

    Copies are compared by a 64-bit hash of their other columns and of which
    of these are null, so the shuffle carries no bodies.
    """
    req = read_requests(spark, tables)
    cols = [c for c in req.columns if c != "request_id"]
    row = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    counts = req.select("request_id", row.alias("_row")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_row").alias("_low"), F.max("_row").alias("_high"))
    return counts.where(F.col("copies") >= 2).select("request_id", "copies", (F.col("_low") == F.col("_high")).alias("identical"))


def landing_delay_micros() -> F.Column:
    return F.unix_micros("landed_at") - F.unix_micros("received_at")


def late_landings(spark: SparkSession, tables: str, threshold_s: int = 3600) -> DataFrame:
    """Requests that reached the table more than ``threshold_s`` seconds after arrival."""
    req = read_requests(spark, tables).select("request_id", "received_at", "landed_at")
    late = req.where(landing_delay_micros() > threshold_s * 1_000_000).dropDuplicates(["request_id"])
    return late.select("request_id", "received_at", "landed_at",
                       F.call_function("div", landing_delay_micros(), F.lit(1_000_000)).alias("delay_seconds"))


def landing_delay_quantiles(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ,
                            accuracy: int = 10_000) -> DataFrame:
    """Per civil day of arrival: request count, approximate median and 99th percentile landing delay."""
    req = validate.distinct_requests(read_requests(spark, tables), "received_at", "landed_at")
    rows = req.select(local_date("received_at", tz).alias("local_date"),
                      (landing_delay_micros() / 1e6).alias("delay"))
    agg = rows.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("_q"))
    return agg.select("local_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def heavy_hitter_agents(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Agent strings with at least ``share`` of all distinct requests, with their counts.

    Counts are exact: a hash aggregate with map-side combining handles a hot
    agent, and the total is a scalar subquery.
    """
    req = validate.distinct_requests(read_requests(spark, tables), "user_agent")
    counts = req.groupBy("user_agent").agg(F.count(F.lit(1)).alias("est"))
    total = req.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est") >= F.lit(share) * total).select("user_agent", "est")
