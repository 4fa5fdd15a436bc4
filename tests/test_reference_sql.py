"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Run on the small scale factor and on the odd tables (nulls, repeated rows,
repeated keys), over the whole tables.
"""

from __future__ import annotations

import os

import pytest

from aerolog.plans import sql as refsql
from aerolog.plans.catalog import JOBS
from tests import oracle

FOLDERS = ["sf0.01", "odd"]
# The days that the reference SQL reports.
DAYS = {
    "daily_report": {"day": "2024-10-27"},
    "period_overview": {"day": "2024-03-01", "end_day": "2024-10-31"},
    "local_day_readings": {"day": "2024-10-26", "end_day": "2024-10-28"},
    "node_day_readings": {"day": "2024-01-01", "end_day": "2024-12-31"},
    "active_node_readings": {"day": "2024-01-01", "end_day": "2024-12-31"},
}


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: oracle.duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", refsql.available())
def test_matches_reference_sql(spark, data_dir, connections, name, folder):
    tables = os.path.join(data_dir, folder)
    got = oracle.rows_of_spark(JOBS[name](spark, tables, **DAYS.get(name, {})))
    want = oracle.rows_of_sql(connections[folder], refsql.load(name))
    assert oracle.diff(got, want) == ""


def test_reference_sql_does_not_depend_on_the_session_zone(data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    utc, other = oracle.duck(tables), oracle.duck(tables)
    other.execute("SET TimeZone='America/New_York'")
    for name in refsql.available():
        sql = refsql.load(name)
        assert oracle.diff(oracle.rows_of_sql(utc, sql), oracle.rows_of_sql(other, sql)) == "", name
