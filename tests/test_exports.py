"""Written tables read back exactly; the JSON export carries the chart values."""

from __future__ import annotations

import json
import os

from aerolog.plans import history_jobs, report_jobs


def test_chart_json_round_trip(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    back = report_jobs.chart_json_export(spark, tables, out=f"{scratch}/charts").collect()
    overview = {r.local_date: r for r in report_jobs.overview_chart(spark, tables).collect()}
    rooms = {(r.local_date, r.node): r for r in report_jobs.node_charts(spark, tables).collect()}
    assert len(back) == len(overview) + len(rooms)
    for rec in back:
        chart = json.loads(rec.json)
        want = overview[rec.local_date] if rec.kind == "overview" else rooms[(rec.local_date, rec.node)]
        assert (rec.node is None) == (rec.kind == "overview")
        for field in ["title", "labels", "iaq", "eco2", "voc", "hpa", "temp", "hum"]:
            assert chart[field] == list(want[field]) if field != "title" else chart[field] == want[field]


def test_migration_is_idempotent(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    out = f"{scratch}/store"
    first = sorted(history_jobs.migrate_readings_store(spark, tables, out=out).collect())
    again = sorted(history_jobs.migrate_readings_store(spark, tables, out=out).collect())
    assert first == again and len(first) == spark.read.parquet(f"{tables}/readings.parquet").count()


def test_node_state_written(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    state = history_jobs.node_last_accepted(spark, tables, out=f"{scratch}/state")
    assert state.count() == spark.read.parquet(f"{tables}/readings.parquet").select("node").distinct().count()


def test_csv_dump_reads_like_parquet(spark, data_dir, scratch):
    from aerolog.sources import scan_readings
    tables = os.path.join(data_dir, "sf0.001")
    parquet = scan_readings(spark, tables)
    parquet.write.option("header", "true").csv(f"{scratch}/dump/readings")
    dumped = scan_readings(spark, f"{scratch}/dump", fmt="csv")
    assert sorted(dumped.collect()) == sorted(parquet.collect())


def test_command_line_writes_a_job_result(spark, data_dir, scratch):
    from aerolog.__main__ import main
    tables = os.path.join(data_dir, "sf0.001")
    main(["hourly_profile", tables, "--out", f"{scratch}/cli"])
    from aerolog.plans import report_jobs
    assert sorted(spark.read.parquet(f"{scratch}/cli").collect()) == sorted(report_jobs.hourly_profile(spark, tables).collect())
