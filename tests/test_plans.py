"""Physical plans: filters reach the scan, the registry is broadcast, reports stay on the JVM."""

from __future__ import annotations

import contextlib
import io
import os

from aerolog.plans import history_jobs, report_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_day_filter_reaches_the_scan(spark, data_dir):
    df = history_jobs.local_day_readings(spark, os.path.join(data_dir, "sf0.01"), "2024-10-26", "2024-10-28")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_node_filter_reaches_the_scan(spark, data_dir):
    df = history_jobs.node_day_readings(spark, os.path.join(data_dir, "sf0.01"), node_ids=[1, 2])
    assert "In(node, [1,2])" in plan_of(df)


def test_registry_is_broadcast_and_reports_have_no_python(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    for df in (report_jobs.daily_overview(spark, tables), report_jobs.node_charts(spark, tables),
               report_jobs.overview_chart(spark, tables)):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "Python" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_column_pruning(spark, data_dir):
    df = report_jobs.labelled_readings(spark, os.path.join(data_dir, "sf0.01"))
    assert "ReadSchema: struct<id:bigint,node:bigint>" in plan_of(df)
