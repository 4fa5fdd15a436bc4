"""Report jobs: daily overview, series, charts and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import session
from aerolog.functions import means
from aerolog.functions.timezones import DEFAULT_TZ, local_hour, local_month
from aerolog.operators import registry, report
from aerolog.schemas import CHART_MEASURES, MEASURES
from aerolog.sources import read_nodes, read_remap, scan_readings


def daily_overview(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: count, first/last time, rounded display means, label, position."""
    return report.daily_overview(scan_readings(spark, tables), read_nodes(spark, tables), tz)


def daily_overview_in_zone(spark: SparkSession, tables: str, tz: str = "America/New_York") -> DataFrame:
    """The daily overview with days taken in another zone than the store's partitions."""
    return report.daily_overview(scan_readings(spark, tables), read_nodes(spark, tables), tz)


def overview_chart(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per day: the overview chart's title, labels and six integer arrays."""
    return report.overview_chart(daily_overview(spark, tables, tz), tz)


def node_series(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every node's chart-ready series, one value per node and second."""
    return report.node_series(scan_readings(spark, tables), read_nodes(spark, tables), tz)


def node_charts(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per node-day: the room chart's title, time labels and six integer arrays."""
    return report.node_charts(node_series(spark, tables, tz))


def daily_report(spark: SparkSession, tables: str, day: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """One civil day's report (default: today's): overview chart plus one room chart per active node."""
    return report.daily_report(scan_readings(spark, tables), read_nodes(spark, tables), day, tz)


def daily_report_range(spark: SparkSession, tables: str, day: str | None = None, end_day: str | None = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """The report of every civil day from ``day`` (default: today) to ``end_day``, for a week or month view."""
    return report.daily_report(scan_readings(spark, tables), read_nodes(spark, tables), day, tz, end_day=end_day)


def remap_history_overview(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily overview with replaced devices counted under their final replacement."""
    return report.remap_history_overview(scan_readings(spark, tables), read_nodes(spark, tables), read_remap(spark, tables), tz)


def chart_json_export(spark: SparkSession, tables: str, out: str | None = None,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Write every day's charts as JSON records partitioned by local date; return them read back."""
    from aerolog.sources.sinks import write_chart_json
    out = out or session.run_folder(spark, "chart_json")
    charts = report.all_charts(scan_readings(spark, tables), read_nodes(spark, tables), tz)
    write_chart_json(charts, out)
    chart_type = ("struct<title:string,labels:array<string>," +
                  ",".join(f"{m}:array<bigint>" for m in CHART_MEASURES) + ">")
    back = spark.read.schema(f"kind string, node bigint, chart {chart_type}, local_date date").json(out)
    return back.select("kind", "local_date", "node", F.to_json("chart").alias("json"))


def period_overview(spark: SparkSession, tables: str, day: str | None = None, end_day: str | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Overview figures per node over civil days ``day`` (default: today) to ``end_day``, inclusive."""
    return report.period_overview(scan_readings(spark, tables), read_nodes(spark, tables), day, end_day, tz)


def floor_daily_overview(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and floor: rows, distinct nodes and rounded display means.

    Two-level aggregation: per node-day partial sums first (map-side
    combined), then the small node-day rows are labelled and rolled up.
    """
    rows = report.with_local_date(scan_readings(spark, tables), tz)
    per_node = rows.groupBy("local_date", "node").agg(F.count(F.lit(1)).alias("_nb"), *means.sum_count_aggs())
    labelled = registry.label_nodes(per_node, read_nodes(spark, tables))
    helpers = means.helper_columns()
    per_floor = labelled.groupBy("local_date", "floor").agg(
        F.sum("_nb").alias("nb"), F.count(F.lit(1)).alias("nodes"), *[F.sum(h).alias(h) for h in helpers])
    return per_floor.select("local_date", "floor", "nb", "nodes", *means.mean_columns())


def monthly_overview(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per node and civil month: count, first/last time, rounded display means and label."""
    rows = scan_readings(spark, tables).withColumn("month", local_month("created_at", tz))
    stats = report.overview_stats(rows, ["month", "node"])
    return registry.label_nodes(stats, read_nodes(spark, tables)).select(
        "month", "node", "node_lbl", "floor", "known", "nb", "earliest", "latest",
        *[f"avg_{m}" for m in MEASURES])


def hourly_profile(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per node and wall-clock hour of day over the whole history: count and rounded means."""
    rows = scan_readings(spark, tables).withColumn("hour", local_hour("created_at", tz))
    agg = rows.groupBy("node", "hour").agg(F.count(F.lit(1)).alias("nb"), *means.sum_count_aggs())
    return agg.select("node", "hour", "nb", *means.mean_columns())


def labelled_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with its room label, floor and whether the node is registered."""
    rows = scan_readings(spark, tables).select("id", "node")
    return registry.label_nodes(rows, read_nodes(spark, tables)).select("id", "node", "node_lbl", "floor", "known")
