"""Jobs over the readings store: selections, store upkeep and fleet analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog import session
from aerolog.functions import means
from aerolog.functions.timezones import DEFAULT_TZ, day_minutes, floor_div
from aerolog.operators import history, registry, report
from aerolog.operators import throttle as thr
from aerolog.schemas import STORED_COLUMNS
from aerolog.sources import read_node_state, read_nodes, read_remap, scan_readings, sinks


def _readings(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return report.with_local_date(scan_readings(spark, tables), tz)


def local_day_readings(spark: SparkSession, tables: str, day: str | None = None,
                       end_day: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings of civil days ``day`` (default: today) to ``end_day`` (inclusive), with ``local_date``."""
    return report.filter_local_days(scan_readings(spark, tables), day, end_day, tz).select(*STORED_COLUMNS)


def top_nodes(readings: DataFrame, k: int) -> list[int]:
    """The ``k`` nodes with most rows (ties by smaller id): a k-row result."""
    counts = readings.groupBy("node").agg(F.count(F.lit(1)).alias("nb"))
    return [r.node for r in counts.orderBy(F.desc("nb"), F.asc("node")).limit(k).collect()]


def node_day_readings(spark: SparkSession, tables: str, node_ids=None, day: str | None = None,
                      end_day: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings of the given nodes within civil days ``day`` (default: today) to ``end_day``.

    Without ``node_ids`` the three nodes with most rows are used.
    """
    readings = scan_readings(spark, tables)
    if node_ids is None:
        node_ids = top_nodes(readings, 3)
    rows = registry.filter_nodes(readings, node_ids)
    return report.filter_local_days(rows, day, end_day, tz).select(*STORED_COLUMNS)


def active_node_readings(spark: SparkSession, tables: str, day: str | None = None,
                         end_day: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """For each civil day from ``day`` (default: today), the readings of every node in that day's overview.

    The overview lists exactly the nodes with a reading that day, so the day filter is all it takes.
    """
    return local_day_readings(spark, tables, day, end_day, tz)


def latest_per_second(spark: SparkSession, tables: str) -> DataFrame:
    """One reading per node and second: the highest id wins."""
    return report.latest_per_second(scan_readings(spark, tables))


def remapped_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with replaced devices moved to their replacement id (one hop)."""
    rows = scan_readings(spark, tables).select("id", "node", "created_at")
    return registry.remap_nodes(rows, read_remap(spark, tables)).select("id", "original_node", "node", "created_at")


def remap_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Each retired id's final replacement and the number of hops (cycles: null, cycle length)."""
    return registry.remap_closure(read_remap(spark, tables))


def unregistered_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes with readings but no registry entry, flagging retired (remapped) ids."""
    return registry.unregistered_nodes(scan_readings(spark, tables), read_nodes(spark, tables),
                                       read_remap(spark, tables))


def migrate_readings_store(spark: SparkSession, tables: str, out: str | None = None,
                           fmt: str = "parquet", tz: str = DEFAULT_TZ) -> DataFrame:
    """Load a dump of the existing store into a table partitioned by ``local_date``.

    Rows are copied unchanged plus ``local_date``; the written partitions are
    replaced, so a rerun never duplicates.  Returns the table read back.
    """
    out = out or session.run_folder(spark, "readings_store")
    rows = report.with_local_date(scan_readings(spark, tables, fmt), tz).select(*STORED_COLUMNS)
    sinks.overwrite_partitions(rows, out, "local_date", "node", "created_at")
    return sinks.read_stored_readings(spark, out)


def node_last_accepted(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each node's latest stored time and row count, written as the throttle state table."""
    out = out or session.run_folder(spark, "node_state")
    sinks.write_node_state(thr.last_accepted(scan_readings(spark, tables)), out)
    return spark.read.schema("node long, last_accepted_at timestamp, nb long").parquet(out)


def state_store_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes whose saved throttle state disagrees with the store's latest reading."""
    state = read_node_state(spark, tables)
    store = scan_readings(spark, tables).groupBy("node").agg(F.max("created_at").alias("store_last"))
    both = state.join(store, "node", "full")
    kind = (F.when(F.col("store_last").isNull(), "state_only")
            .when(F.col("last_accepted_at").isNull(), "store_only")
            .when(F.col("last_accepted_at") > F.col("store_last"), "state_ahead")
            .when(F.col("last_accepted_at") < F.col("store_last"), "state_behind"))
    return both.select("node", "last_accepted_at", "store_last", kind.alias("kind")).where(F.col("kind").isNotNull())


def daily_coverage(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: distinct stored seconds against the day's minutes."""
    per_sec = _readings(spark, tables, tz).groupBy("local_date", "node", "created_at").agg(F.lit(1).alias("_one"))
    agg = per_sec.groupBy("local_date", "node").agg(F.count(F.lit(1)).alias("seconds"))
    return agg.select("local_date", "node", "seconds", day_minutes("local_date", tz).alias("day_minutes"),
                      (F.col("seconds") / day_minutes("local_date", tz)).alias("coverage"))


def daily_extremes(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: lowest and highest stored value of each measure."""
    aggs = []
    for m in ["hpa", "hum", "temp", "iaq", "eco2", "voc"]:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return _readings(spark, tables, tz).groupBy("local_date", "node").agg(*aggs)


def same_second_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Node-seconds holding more than one reading: ids, winner (highest id), and whether values differ.

    The few conflicting seconds are found by counting first; only their rows are gathered.
    """
    rows = scan_readings(spark, tables)
    seconds = rows.groupBy("node", "created_at").count().where("count > 1").select("node", "created_at")
    rows = rows.join(seconds, ["node", "created_at"], "left_semi")
    measures = ["hpa", "hum", "temp", "iaq", "eco2", "voc"]
    aggs = [F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"),
            F.max("id").alias("winner")]
    for m in measures:
        aggs += [F.count(m).alias(f"_n_{m}"), F.min(m).alias(f"_lo_{m}"), F.max(m).alias(f"_hi_{m}")]
    g = rows.groupBy("node", "created_at").agg(*aggs)
    same = F.lit(True)
    for m in measures:
        same = same & ((F.col(f"_n_{m}") == 0) |
                       ((F.col(f"_n_{m}") == F.col("rows")) & (F.col(f"_lo_{m}") == F.col(f"_hi_{m}"))))
    return g.select("node", "created_at", "rows", "ids", "winner", (~same).alias("differ"))


def reading_gaps(spark: SparkSession, tables: str, min_gap_s: int = 900) -> DataFrame:
    """Silences longer than ``min_gap_s`` seconds between consecutive readings of a node."""
    return history.reading_gaps(scan_readings(spark, tables), min_gap_s)


def node_sessions(spark: SparkSession, tables: str, silence_s: int = 600) -> DataFrame:
    """Activity sessions of each node, split at silences longer than ``silence_s`` seconds."""
    return history.node_sessions(scan_readings(spark, tables), silence_s)


def polluted_spells(spark: SparkSession, tables: str, limit: float = 200, silence_s: int = 600) -> DataFrame:
    """Every spell in which a room's air-quality index stayed at ``limit`` or more, with its peaks."""
    spells = history.polluted_spells(latest_per_second(spark, tables), limit, silence_s)
    return registry.label_nodes(spells, read_nodes(spark, tables)).select(
        "node", "spell_start", "spell_end", "node_lbl", "floor", "nb", "peak_iaq", "peak_eco2")


def resampled_series(spark: SparkSession, tables: str, bucket_s: int = 300) -> DataFrame:
    """Per node and fixed ``bucket_s`` bucket: rows and rounded display means."""
    rows = scan_readings(spark, tables).withColumn(
        "bucket_start", F.timestamp_seconds(floor_div(F.unix_seconds("created_at"), bucket_s) * bucket_s))
    agg = rows.groupBy("node", "bucket_start").agg(F.count(F.lit(1)).alias("nb"), *means.sum_count_aggs())
    return agg.select("node", "bucket_start", "nb", *means.mean_columns())


def rolling_means(spark: SparkSession, tables: str, span_s: int = 900) -> DataFrame:
    """Per reading: trailing ``span_s`` mean of iaq x 10 and eco2 over the node's readings."""
    return history.rolling_means(scan_readings(spark, tables), span_s)


def node_lifetimes(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per node: first and last reading, rows, and civil days with data."""
    per_day = _readings(spark, tables, tz).groupBy("node", "local_date").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("_nb"))
    return per_day.groupBy("node").agg(
        F.min("_first").alias("first_at"), F.max("_last").alias("last_at"),
        F.sum("_nb").alias("nb"), F.count(F.lit(1)).alias("days"))


def stale_nodes(spark: SparkSession, tables: str, horizon_h: int = 24) -> DataFrame:
    """Registered nodes silent for ``horizon_h`` hours before the store's newest reading."""
    rows = scan_readings(spark, tables)
    now = rows.select(F.max("created_at")).scalar()
    last = rows.groupBy("node").agg(F.max("created_at").alias("last_at"))
    reg = read_nodes(spark, tables).select("node", "node_lbl")
    joined = reg.join(last, "node", "left")
    hours = (F.unix_micros(now) - F.unix_micros("last_at")) / 3.6e9
    return (joined.where(F.col("last_at").isNull() |
                         (F.col("last_at") < now - F.expr(f"INTERVAL {horizon_h} HOURS")))
            .select("node", "node_lbl", "last_at", hours.alias("silent_hours")))


def silent_registered_nodes(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """For each civil day with data: registered nodes that stored nothing, and when last heard.

    Missing (day, node) pairs are the data days per registered node minus the
    node's own days.  ``last_seen`` is an as-of lookup done as a running max
    over the node's day rows (bounded by the history's length in days).
    """
    session.ensure_checkpoint_dir(spark)
    node_days = (_readings(spark, tables, tz).groupBy("node", "local_date")
                 .agg(F.max("created_at").alias("_day_last")).checkpoint())
    days = node_days.select("local_date").distinct()
    reg = read_nodes(spark, tables).select("node", "node_lbl")
    bounds = days.agg(F.min("local_date").alias("lo"), F.max("local_date").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], "local_date date, node long, node_lbl string, last_seen timestamp")
    span = F.explode(F.sequence(F.lit(bounds.lo), F.lit(bounds.hi))).alias("local_date")
    candidates = (reg.select("node", "node_lbl", span)
                  .join(days, "local_date", "left_semi")
                  .join(node_days.select("node", "local_date"), ["node", "local_date"], "left_anti"))
    merged = (candidates.select("node", "local_date", "node_lbl", F.lit(None).cast("timestamp").alias("_day_last"))
              .unionByName(node_days.join(reg.select("node"), "node", "left_semi")
                           .select("node", "local_date", F.lit(None).cast("string").alias("node_lbl"), "_day_last")))
    w = Window.partitionBy("node").orderBy("local_date").rowsBetween(Window.unboundedPreceding, -1)
    return (merged.withColumn("last_seen", F.max("_day_last").over(w))
            .where(F.col("node_lbl").isNotNull())
            .select("local_date", "node", "node_lbl", "last_seen"))


def day_over_day_changes(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per node and civil day: change of mean temperature and air quality since its previous day with data."""
    rows = _readings(spark, tables, tz)
    disp = means.display_measures()
    agg = rows.groupBy("local_date", "node").agg(
        means.exact_sum(disp["temp"]).alias("_st"), F.count(disp["temp"]).alias("_nt"),
        means.exact_sum(disp["iaq"]).alias("_si"), F.count(disp["iaq"]).alias("_ni"))
    cents = agg.select("local_date", "node", means.cents_of_mean("_st", "_nt").alias("_t"),
                       means.cents_of_mean("_si", "_ni").alias("_i"))
    w = Window.partitionBy("node").orderBy("local_date")
    return cents.select(
        "local_date", "node", F.lag("local_date").over(w).alias("prev_date"),
        means.from_cents(F.col("_t") - F.lag("_t").over(w)).alias("d_temp"),
        means.from_cents(F.col("_i") - F.lag("_i").over(w)).alias("d_iaq"))


def daily_percentiles_approx(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ,
                             accuracy: int = 10_000) -> DataFrame:
    """Per civil day and node: approximate median and 95th percentile of iaq and eco2."""
    agg = _readings(spark, tables, tz).groupBy("local_date", "node").agg(
        F.percentile_approx("iaq", [0.5, 0.95], accuracy).alias("_i"),
        F.percentile_approx("eco2", [0.5, 0.95], accuracy).alias("_e"))
    return agg.select("local_date", "node", F.col("_i")[0].alias("iaq_p50"), F.col("_i")[1].alias("iaq_p95"),
                      F.col("_e")[0].alias("eco2_p50"), F.col("_e")[1].alias("eco2_p95"))


def active_nodes_approx(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ, rsd: float = 0.01) -> DataFrame:
    """Per civil day: HyperLogLog estimate of distinct nodes storing readings."""
    return _readings(spark, tables, tz).groupBy("local_date").agg(
        F.approx_count_distinct("node", rsd).alias("nodes_est"))


def measure_anomalies(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each reading scored against its node's usual values for the season and hour."""
    from aerolog.operators import models
    return models.measure_anomalies(scan_readings(spark, tables), tz)


def iaq_forecast(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each node's hourly air-quality forecast for the day after its last day with data."""
    from aerolog.operators import models
    return models.iaq_forecast(scan_readings(spark, tables), tz)


def node_health_daily(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ,
                      min_gap_s: int = 900) -> DataFrame:
    """Per node and civil day with readings: one fleet-dashboard row of data-quality signals.

    Rows, distinct stored seconds and their coverage of the day's minutes;
    silences over ``min_gap_s`` that end that day and the longest of them;
    node-seconds holding more than one row; and the sensor error and warning
    events the node's samples reported that day.  Every part is a per
    (day, node) aggregate, joined on that key.
    """
    from aerolog.plans import sample_jobs
    from aerolog.functions.timezones import local_date as to_local_date
    rows = _readings(spark, tables, tz)
    per_second = rows.groupBy("local_date", "node", "created_at").agg(F.count(F.lit(1)).alias("_c"))
    base = per_second.groupBy("local_date", "node").agg(
        F.sum("_c").alias("nb"), F.count(F.lit(1)).alias("seconds"),
        F.count(F.when(F.col("_c") > 1, F.lit(1))).alias("conflicts"))
    gaps = (history.reading_gaps(scan_readings(spark, tables), min_gap_s)
            .groupBy(to_local_date("gap_end", tz).alias("local_date"), "node")
            .agg(F.count(F.lit(1)).alias("gaps"), F.max("gap_seconds").alias("longest_gap_s")))
    faults = sample_jobs.daily_fault_counts(spark, tables, tz)
    joined = (base.join(gaps, ["local_date", "node"], "left")
              .join(faults, ["local_date", "node"], "left"))
    minutes = day_minutes("local_date", tz)
    return joined.select(
        "local_date", "node", "nb", "seconds", (F.col("seconds") / minutes).alias("coverage"),
        F.coalesce("gaps", F.lit(0)).alias("gaps"), "longest_gap_s", "conflicts",
        F.coalesce("errors", F.lit(0)).alias("errors"), F.coalesce("warnings", F.lit(0)).alias("warnings"))
