"""The daily report: room overview, per-room series and chart datasets.

One plan covers every day and node: aggregates group by ``local_date`` too,
and chart arrays are built per day (overview) or per node-day (series), so an
array is bounded by a day's readings, never by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import means
from aerolog.functions.timezones import DEFAULT_TZ, in_local_days, local_date, local_time_label
from aerolog.operators.registry import current_nodes, label_nodes
from aerolog.schemas import CHART_MEASURES, MEASURES
from aerolog.session import ensure_checkpoint_dir

PRESSURE_OFFSET = 920
OVERVIEW_COLUMNS = ["local_date", "node", "node_lbl", "floor", "known", "nb", "earliest", "latest",
                    "position"] + [f"avg_{m}" for m in MEASURES]


def with_local_date(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add ``local_date``: civil date of ``created_at`` in ``tz`` (days of 23, 24 or 25 hours)."""
    return readings.withColumn("local_date", local_date("created_at", tz))


def filter_local_days(readings: DataFrame, day=None, end_day=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings of civil days ``day`` (default: today) to ``end_day`` (inclusive) in ``tz``, with ``local_date``.

    The range is a half-open UTC interval computed from the zone rules, so it
    reaches the Parquet scan as pushed filters.  An invalid day raises before
    anything is read.
    """
    return with_local_date(readings.where(in_local_days("created_at", day, end_day, tz)), tz)


def overview_partials(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable overview figures per ``keys``: nb, earliest, latest, measure sums and counts.

    Sums and counts are merged map-side, so a busy node is pre-aggregated
    before the shuffle; partials of separate batches merge exactly.
    """
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb"), F.min("created_at").alias("earliest"),
        F.max("created_at").alias("latest"), *means.sum_count_aggs())


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial overview figures of the same ``keys``."""
    return partials.groupBy(*keys).agg(
        F.sum("nb").alias("nb"), F.min("earliest").alias("earliest"), F.max("latest").alias("latest"),
        *[F.sum(h).alias(h) for h in means.helper_columns()])


def finish_overview(partials: DataFrame, keys: list[str]) -> DataFrame:
    """nb, earliest, latest and the six rounded display means from partial figures."""
    return partials.select(*keys, "nb", "earliest", "latest", *means.mean_columns())


def overview_stats(readings: DataFrame, keys: list[str]) -> DataFrame:
    """nb, earliest, latest and the six rounded display means per ``keys``."""
    return finish_overview(overview_partials(readings, keys), keys)


def report_order() -> list:
    """Report order within a day: floor; unknown nodes first by id; known ones by label bytes; id."""
    return [F.col("floor"), F.col("known"), F.when(~F.col("known"), F.col("node")),
            F.col("node_lbl"), F.col("node")]


def order_overview(labelled: DataFrame) -> DataFrame:
    """Add the 1-based ``position`` in each day's report order, over one row per node and day."""
    return labelled.withColumn("position", F.row_number().over(Window.partitionBy("local_date").orderBy(*report_order())))


def order_nodes(labelled: DataFrame) -> DataFrame:
    """Add the 1-based ``position`` in report order over all rows.

    Rows are cut into ranges of the order and numbered within them; the counts
    of the ranges before are added, so no task sees more than its range.  The
    ranges are checkpointed, since a second sampling could cut them elsewhere.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    ranges = labelled.repartitionByRange(*report_order()).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*report_order()))
    return (ranges.withColumn("_number", number).join(offsets, "_range")
            .withColumn("position", (F.col("_before") + F.col("_number")).cast("int")).drop("_range", "_number", "_before"))


def daily_overview(readings: DataFrame, nodes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: count, first and last time, rounded means, label and position."""
    stats = overview_stats(with_local_date(readings, tz), ["local_date", "node"])
    return overview_of_stats(stats, nodes)


def overview_of_stats(stats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label per-(local_date, node) figures and number them in report order."""
    return order_overview(label_nodes(stats, nodes)).select(*OVERVIEW_COLUMNS)


def remap_history_overview(readings: DataFrame, nodes: DataFrame, remap: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily overview with each replaced device's readings counted under its final replacement.

    Readings are summed per day and original node first, so only those few
    rows are moved.  Ids that run into a cycle of replacements stay.
    """
    keys = ["local_date", "node"]
    moved = current_nodes(overview_partials(with_local_date(readings, tz), keys), remap)
    return overview_of_stats(finish_overview(merge_partials(moved, keys), keys), nodes)


def period_overview(readings: DataFrame, nodes: DataFrame, day, end_day, tz: str = DEFAULT_TZ) -> DataFrame:
    """Overview figures per node over civil days ``day`` to ``end_day`` inclusive."""
    rows = readings.where(in_local_days("created_at", day, end_day, tz))
    stats = overview_stats(rows, ["node"])
    return order_nodes(label_nodes(stats, nodes)).select(*[c for c in OVERVIEW_COLUMNS if c != "local_date"])


def chart_int(c) -> F.Column:
    """Chart value: the 2-place mean cut toward zero (20.996 shows 21, 20.99 shows 20)."""
    return F.col(c).cast("long")


def overview_chart(overview: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per day: title, one label per node and six aligned integer arrays in report order."""
    label = F.concat(F.col("node_lbl"), F.lit("@F"), F.col("floor").cast("string"),
                     F.lit(" ("), F.col("nb").cast("string"), F.lit(")"))
    item = F.struct(F.col("position"), label.alias("label"),
                    *[chart_int(f"avg_{m}").alias(m) for m in CHART_MEASURES])
    per_day = overview.groupBy("local_date").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.min("earliest").alias("first_at"), F.max("latest").alias("last_at"))
    title = F.format_string("Overview on %s between %s and %s",
                            local_date("first_at", tz).cast("string"),
                            local_time_label("first_at", tz), local_time_label("last_at", tz))
    return per_day.select(
        "local_date", title.alias("title"), F.col("_items.label").alias("labels"),
        *[F.col(f"_items.{m}").alias(m) for m in CHART_MEASURES])


def latest_per_second(readings: DataFrame) -> DataFrame:
    """One row per (node, created_at): the one with the highest id, columns unchanged.

    Each column is taken by ``max_by(column, id)`` -- nulls of the winning
    row included -- so the aggregate keeps fixed-width buffers and runs as a
    hash aggregate with map-side combining.
    """
    cols = readings.columns
    rest = [c for c in cols if c not in ("id", "node", "created_at")]
    agg = readings.groupBy("node", "created_at").agg(
        F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in rest])
    return agg.select(*cols)


def scale_series(df: DataFrame, pressure_offset: int = PRESSURE_OFFSET) -> DataFrame:
    """Display units of the series: hpa div 100 - offset, iaq x 10, voc x 100 (whole numbers)."""
    disp = means.display_measures(pressure_offset)
    return df.withColumns({m: disp[m] for m in MEASURES})


def order_series(series: DataFrame) -> DataFrame:
    """Add the 1-based ``position`` by UTC time within each (local_date, node)."""
    w = Window.partitionBy("local_date", "node").orderBy("created_at", "id")
    return series.withColumn("position", F.row_number().over(w))


def node_series(readings: DataFrame, nodes: DataFrame, tz: str = DEFAULT_TZ,
                pressure_offset: int = PRESSURE_OFFSET) -> DataFrame:
    """Every node's chart series: one value per node and second, highest id winning.

    Rows first reduce to the highest id of each node-second (map-side
    combined, so a second holding many rows costs one), then a window numbers
    the survivors by time within each node's day: a window partition holds at
    most one row per second of one day.
    """
    rows = with_local_date(latest_per_second(readings), tz)
    series = order_series(rows).withColumn("label", local_time_label("created_at", tz))
    series = label_nodes(scale_series(series, pressure_offset), nodes)
    return series.select("node", "created_at", "id", "local_date", "label", "node_lbl", "floor", "known",
                         "position", *MEASURES)


def node_charts(series: DataFrame) -> DataFrame:
    """Per node-day: title, time labels and six aligned integer arrays in time order."""
    item = F.struct("position", "label", *CHART_MEASURES)
    per = series.groupBy("local_date", "node").agg(
        F.first("node_lbl").alias("node_lbl"), F.sort_array(F.collect_list(item)).alias("_items"))
    labels = F.col("_items.label")
    title = F.format_string('Room "%s" on %s between %s and %s', F.col("node_lbl"),
                            F.col("local_date").cast("string"),
                            F.element_at(labels, 1), F.element_at(labels, -1))
    return per.select("local_date", "node", title.alias("title"), labels.alias("labels"),
                      *[F.col(f"_items.{m}").alias(m) for m in CHART_MEASURES])


def daily_report(readings: DataFrame, nodes: DataFrame, day: str | None, tz: str = DEFAULT_TZ,
                 require_data: bool = True, end_day: str | None = None) -> DataFrame:
    """The report of each civil day from ``day`` to ``end_day``: its overview chart and one room chart per active node.

    Without ``end_day`` it covers ``day`` alone.  Days without readings have no
    rows; raises ``ValueError("No data")`` when no day has any.
    """
    rows = filter_local_days(readings, day, end_day, tz)
    if require_data and rows.isEmpty():
        raise ValueError("No data")
    overview = daily_overview(rows.drop("local_date"), nodes, tz)
    chart_cols = ["title", "labels", *CHART_MEASURES]
    over = overview_chart(overview, tz).select(
        F.lit("overview").alias("kind"), "local_date", F.lit(None).cast("long").alias("node"),
        F.lit(0).alias("position"), *chart_cols)
    charts = node_charts(node_series(rows.drop("local_date"), nodes, tz))
    rooms = (charts.join(overview.select("local_date", "node", "position"), ["local_date", "node"])
             .select(F.lit("node").alias("kind"), "local_date", "node", "position", *chart_cols))
    return over.unionByName(rooms)


def all_charts(readings: DataFrame, nodes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every day's overview chart and room charts: kind, local_date, node, title, labels, arrays."""
    chart_cols = ["title", "labels", *CHART_MEASURES]
    over = overview_chart(daily_overview(readings, nodes, tz), tz).select(
        F.lit("overview").alias("kind"), "local_date", F.lit(None).cast("long").alias("node"), *chart_cols)
    rooms = node_charts(node_series(readings, nodes, tz)).select(
        F.lit("node").alias("kind"), "local_date", "node", *chart_cols)
    return over.unionByName(rooms)
