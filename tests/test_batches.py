"""Ingest in several batches, odd batches, and values near the limits of what is accepted."""

from __future__ import annotations

import time

from aerolog import __main__ as command_line
from aerolog.operators import models
from aerolog.plans import ingest_jobs, report_jobs
from tests.cases import AGENT, BASE_MESSAGE, b64, body_for, nodes_df, readings_df, requests_df

HUGE = 9_000_000_000_000_000_000


def test_second_batch_leaves_the_first_alone(spark, scratch):
    first = requests_df(spark, [(1, "2024-05-01 10:00:00", AGENT, body_for(BASE_MESSAGE)), (2, "2024-05-01 10:00:05", AGENT, "x")])
    second = requests_df(spark, [(3, "2024-05-01 11:00:00", AGENT, body_for(BASE_MESSAGE))])
    nothing = requests_df(spark, [])
    counts = [ingest_jobs.ingest(spark, batch, scratch).count() for batch in (nothing, first, second, nothing)]
    assert counts == [0, 1, 2, 2]
    assert [r.request_id for r in ingest_jobs.rejects_of_ingest(spark, scratch).collect()] == [2]


def test_reject_log_of_valid_requests_is_empty(spark, scratch):
    requests_df(spark, [(1, "2024-05-01 10:00:00", AGENT, body_for(BASE_MESSAGE))]).write.parquet(f"{scratch}/requests.parquet")
    assert ingest_jobs.reject_log(spark, scratch, f"{scratch}/rejects").collect() == []


def outcomes(spark, bodies):
    df = requests_df(spark, [(i, "2024-05-01 10:00:00", AGENT, body) for i, body in enumerate(bodies)])
    from aerolog.operators import validate
    return [r.outcome for r in validate.classified_requests(df).orderBy("request_id").collect()]


def test_text_after_the_json_object_is_refused(spark):
    good = '{"msg":"' + b64(BASE_MESSAGE) + '"}'
    bodies = [f"data={good}", f"data= {good} ", f"data={good} trailing", f"data={good}{good}", f"data={good}]", f"data={good},1"]
    assert outcomes(spark, bodies) == ["valid", "valid"] + ["bad_reading"] * 4


def test_long_fields_are_refused_quickly(spark):
    outcomes(spark, ["x"])
    start = time.monotonic()
    assert outcomes(spark, [body_for(";".join(["1" * 2000] * 6) + ";")]) == ["bad_reading"]
    assert time.monotonic() - start < 5  # job start included; trying every length would take years


def test_forecast_uses_an_hour_last_seen_weeks_ago(spark):
    rows = [(1, "2024-05-01 10:00:00", 5, 1, 1, 1, "80.0", 1, "1.00"), (2, "2024-05-21 15:00:00", 5, 1, 1, 1, "20.0", 1, "1.00")]
    found = {r.hour: r.iaq_forecast for r in models.iaq_forecast(readings_df(spark, rows), tz="UTC").collect()}
    assert (found[10], found[15]) == (80.0, 20.0)


def test_repeated_chart_export_replaces_its_days(spark, scratch):
    readings_df(spark, [(1, "2024-05-01 10:00:00", 5, 1, 1, 1, "80.0", 1, "1.00")]).write.parquet(f"{scratch}/readings.parquet")
    nodes_df(spark).write.parquet(f"{scratch}/nodes.parquet")
    counts = [report_jobs.chart_json_export(spark, scratch, f"{scratch}/charts").count() for _ in range(2)]
    assert counts == [2, 2]


def test_command_line_reports_a_chosen_day(spark, scratch):
    readings_df(spark, [(i, f"2023-05-0{i} 10:00:00", 5, 1, 1, 1, "80.0", 1, "1.00") for i in (1, 2)]).write.parquet(f"{scratch}/readings.parquet")
    nodes_df(spark).write.parquet(f"{scratch}/nodes.parquet")
    command_line.main(["local_day_readings", scratch, "--day", "2023-05-02", "--zone", "UTC", "--out", f"{scratch}/day"])
    assert [r.id for r in spark.read.parquet(f"{scratch}/day").collect()] == [2]
