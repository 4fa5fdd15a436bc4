"""The daily report on a hand-made golden day, and civil-day bounds at clock changes.

Readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolog.functions import means
from aerolog.functions.timezones import day_bounds, day_minutes, parse_day
from aerolog.operators import report
from tests.cases import nodes_df, readings_df

GOLDEN = [
    (1, "2024-01-14 22:59:59", 4000000007, 100000, 10, 10, "10.0", 400, "0.10"),
    (2, "2024-01-14 23:00:00", 4000000007, 101399, 45, 21, "25.0", 500, "0.29"),
    (3, "2024-01-15 08:00:00", 1000000, 100000, 50, 20, "30.0", 550, "0.57"),
    (4, "2024-01-15 09:00:00", 99, 100050, 51, 19, "31.0", 560, "0.58"),
    (5, "2024-01-15 10:00:00", 4000000133, 100900, 40, 15, "40.0", 580, "0.60"),
    (6, "2024-01-15 11:00:00", 4000000009, 101000, 42, 16, "42.0", 590, "0.70"),
    (7, "2024-01-15 12:00:00", 4000000007, 101299, 46, 22, "50.5", 600, "0.50"),
    (8, "2024-01-15 12:00:00", 4000000007, 101199, 48, 22, "60.1", 701, "1.15"),
    (9, "2024-01-15 22:59:59", 71, 91950, 80, 12, "100.0", 900, "2.00"),
    (10, "2024-01-15 23:00:00", 71, 100000, 10, 10, "10.0", 400, "0.10"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return readings_df(spark, GOLDEN)


def test_overview_of_the_day(spark, golden):
    day = report.filter_local_days(golden, "2024-01-15").drop("local_date")
    rows = report.daily_overview(day, nodes_df(spark)).orderBy("position").collect()
    got = [(r.position, r.node_lbl, r.floor, r.nb, r.avg_hpa, r.avg_hum, r.avg_temp, r.avg_iaq, r.avg_eco2, r.avg_voc)
           for r in rows]
    assert got == [
        (1, "cellar", -1, 1, 919.0, 80.0, 12.0, 1000.0, 900.0, 200.0),
        (2, "kitchen", 0, 3, 1012.0, 46.33, 21.67, 452.0, 600.33, 64.67),
        (3, "loft", 2, 1, 1010.0, 42.0, 16.0, 420.0, 590.0, 70.0),
        (4, "99", 3, 1, 1000.0, 51.0, 19.0, 310.0, 560.0, 58.0),
        (5, "1000000", 3, 1, 1000.0, 50.0, 20.0, 300.0, 550.0, 57.0),
        (6, "4000000133", 3, 1, 1009.0, 40.0, 15.0, 400.0, 580.0, 60.0),
    ]


def test_charts_of_the_day(spark, golden):
    rows = report.daily_report(golden, nodes_df(spark), "2024-01-15").collect()
    over = [r for r in rows if r.kind == "overview"][0]
    assert over.title == "Overview on 2024-01-15 between 00:00:00 and 23:59:59"
    assert over.labels[:2] == ["cellar@F-1 (1)", "kitchen@F0 (3)"]
    assert over.temp == [12, 21, 16, 19, 20, 15]
    kitchen = [r for r in rows if r.kind == "node" and r.node == 4000000007][0]
    assert kitchen.title == 'Room "kitchen" on 2024-01-15 between 00:00:00 and 13:00:00'
    assert kitchen.labels == ["00:00:00", "13:00:00"]
    assert (kitchen.iaq, kitchen.eco2, kitchen.voc) == ([250, 601], [500, 701], [29, 115])
    assert (kitchen.hpa, kitchen.temp, kitchen.hum) == ([93, 91], [21, 22], [45, 48])
    cellar = [r for r in rows if r.kind == "node" and r.node == 71][0]
    assert cellar.hpa == [-1]
    assert kitchen.position == 2 and over.position == 0


def test_remap_moves_history_one_hop(spark, golden):
    from aerolog.operators import registry
    remap = spark.createDataFrame([(4000000133, 4000000009)], "old_node long, new_node long")
    moved = registry.remap_nodes(golden, remap).drop("original_node")
    day = report.filter_local_days(moved, "2024-01-15").drop("local_date")
    rows = {r.node_lbl: r for r in report.daily_overview(day, nodes_df(spark)).collect()}
    assert len(rows) == 5 and rows["loft"].nb == 2 and rows["loft"].avg_hpa == 1009.5


def test_empty_day_fails(spark, golden):
    with pytest.raises(ValueError, match="No data"):
        report.daily_report(golden, nodes_df(spark), "2024-02-01")


@pytest.mark.parametrize("day", ["2023-02-29", "2024-1-5", "20240115", "2024-13-01"])
def test_invalid_days_raise(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_leap_day_is_valid():
    assert parse_day("2024-02-29") == dt.date(2024, 2, 29)


@pytest.mark.parametrize("day,first,stop,minutes", [
    ("2024-01-15", "2024-01-14 23:00:00", "2024-01-15 23:00:00", 1440),
    ("2024-03-31", "2024-03-30 23:00:00", "2024-03-31 22:00:00", 1380),
    ("2024-10-27", "2024-10-26 22:00:00", "2024-10-27 23:00:00", 1500),
])
def test_day_bounds_at_clock_changes(spark, day, first, stop, minutes):
    start, end = day_bounds(day)
    fmt = "%Y-%m-%d %H:%M:%S"
    assert start.strftime(fmt) == first and end.strftime(fmt) == stop
    got = spark.range(1).select(day_minutes(F.lit(dt.date.fromisoformat(day))).alias("m")).first().m
    assert got == minutes


def test_repeated_autumn_hour_labels(spark):
    rows = readings_df(spark, [(1, "2024-10-27 00:30:00", 99, 100000, 50, 20, "30.0", 550, "0.57"),
                               (2, "2024-10-27 01:30:00", 99, 100000, 50, 20, "30.0", 550, "0.57")])
    series = report.node_series(rows, nodes_df(spark)).orderBy("position").collect()
    assert [s.label for s in series] == ["02:30:00", "02:30:00"]
    assert [s.position for s in series] == [1, 2]


def test_session_time_zone_does_not_change_results(spark, data_dir):
    """Local dates, hours, labels and means come from epoch arithmetic, not the session zone."""
    import os

    from aerolog.plans import report_jobs
    tables = os.path.join(data_dir, "sf0.001")

    def snapshot():
        over = [(r.local_date, r.node, r.position, r.nb, r.avg_iaq)
                for r in report_jobs.daily_overview(spark, tables).collect()]
        series = [(r.node, r.id, r.local_date, r.label, r.position)
                  for r in report_jobs.node_series(spark, tables).collect()]
        hours = [(r.node, r.hour, r.nb) for r in report_jobs.hourly_profile(spark, tables).collect()]
        return sorted(over), sorted(series), sorted(hours)

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    base = snapshot()
    try:
        spark.conf.set(key, "America/Los_Angeles")
        assert snapshot() == base
    finally:
        spark.conf.set(key, before)


def test_range_report_equals_its_single_days(spark):
    rows = readings_df(spark, [(1, "2024-05-01 10:00:00", 99, 100000, 50, 20, "30.0", 550, "0.57"),
                               (2, "2024-05-03 10:00:00", 99, 100100, 51, 21, "31.0", 560, "0.58"),
                               (3, "2024-05-03 11:00:00", 4000000007, 100100, 51, 21, "31.0", 560, "0.58")])
    nodes = nodes_df(spark)
    span = report.daily_report(rows, nodes, "2024-05-01", end_day="2024-05-03").collect()
    single = [r for day in ("2024-05-01", "2024-05-03") for r in report.daily_report(rows, nodes, day).collect()]
    assert sorted(span, key=repr) == sorted(single, key=repr) and len(span) == 5
    with pytest.raises(ValueError, match="No data"):
        report.daily_report(rows, nodes, "2024-06-01", end_day="2024-06-30")


def test_history_follows_chains_to_the_final_device(spark):
    rows = readings_df(spark, [(i, "2024-05-01 10:00:00", node, 100000, 50, temp, None, 550, "0.57")
                               for i, (node, temp) in enumerate([(1, 20), (2, 21), (3, 23), (7, 5), (9, 1)])])
    nodes = nodes_df(spark)
    remap = spark.createDataFrame([(1, 2), (2, 3), (7, 8), (8, 7)], "old_node long, new_node long")
    moved = {r.node: (r.nb, r.avg_temp, r.avg_iaq) for r in report.remap_history_overview(rows, nodes, remap).collect()}
    assert moved == {3: (3, 21.33, None), 7: (1, 5.0, None), 9: (1, 1.0, None)}
    unchanged = report.remap_history_overview(rows, nodes, remap.limit(0)).collect()
    assert sorted(unchanged) == sorted(report.daily_overview(rows, nodes).collect())


def test_positions_of_a_period_run_on_over_ranges(spark):
    rows = spark.range(500).select(F.col("id").alias("node"), (F.col("id") % 3).cast("int").alias("floor"), (F.col("id") % 2 == 0).alias("known"),
                                   F.concat(F.lit("room "), F.col("id") % 7).alias("node_lbl"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = report.order_nodes(rows).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted(got, key=lambda r: (r.floor, r.known, r.node if not r.known else 0, r.node_lbl, r.node))
    assert [r.position for r in want] == list(range(1, 501))


def test_sums_of_the_largest_values_are_exact(spark):
    values = [2**63 - 1, 2**63 - 1, -2**63, -5, None, 7, 2**63 - 1]
    rows = spark.createDataFrame([(1, v) for v in values] + [(2, None)], "k int, v long")
    found = {r["k"]: r["total"] for r in rows.groupBy("k").agg(means.exact_sum("v").alias("total")).collect()}
    assert found == {1: sum(v for v in values if v is not None), 2: None}
