"""Jobs that are run again into the same folder replace their own rows."""

from __future__ import annotations

import os

import pytest

from aerolog.plans import ingest_jobs, sample_jobs
from tests.cases import AGENT, BASE_MESSAGE, body_for, requests_df


@pytest.mark.parametrize("job", [ingest_jobs.reject_log, ingest_jobs.ingest_requests, sample_jobs.clean_samples])
def test_a_job_run_twice_stores_its_rows_once(spark, data_dir, scratch, job):
    tables = os.path.join(data_dir, "sf0.001")
    first = sorted(job(spark, tables, out=scratch).collect(), key=repr)
    assert first == sorted(job(spark, tables, out=scratch).collect(), key=repr) and first


def test_an_old_run_repeated_changes_nothing(spark, scratch):
    def requests(*times):
        return requests_df(spark, [(i, t, AGENT, body_for(BASE_MESSAGE) if i % 5 else "x") for i, t in times])

    runs = {"one": requests((1, "2024-01-01 10:00:00"), (5, "2024-01-01 10:00:01"), (2, "2024-01-01 10:01:00")),
            "two": requests((3, "2024-01-01 10:01:59"), (4, "2024-01-01 10:02:00"))}

    def stored():
        state = [sorted(spark.read.parquet(f"{scratch}/node_state/run={r}").collect()) for r in runs]
        readings = sorted(r.id for r in ingest_jobs.sinks.read_stored_readings(spark, f"{scratch}/readings").collect())
        return readings, [r.request_id for r in ingest_jobs.rejects_of_ingest(spark, scratch).collect()], state

    ingest_jobs.load_run(spark, runs["one"], scratch, "one", None)
    ingest_jobs.load_run(spark, runs["two"], scratch, "two", "one")
    before = stored()
    assert before[:2] == ([1, 2, 4], [5])
    ingest_jobs.load_run(spark, runs["one"], scratch, "one", None)
    assert stored() == before
