"""The daily health row agrees with the jobs it summarises."""

from __future__ import annotations

import os

from aerolog.plans import history_jobs, report_jobs, sample_jobs


def test_health_matches_components(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    health = {(r.local_date, r.node): r for r in history_jobs.node_health_daily(spark, tables).collect()}
    coverage = {(r.local_date, r.node): r for r in history_jobs.daily_coverage(spark, tables).collect()}
    assert health.keys() == coverage.keys()
    for k, c in coverage.items():
        assert (health[k].seconds, health[k].coverage) == (c.seconds, c.coverage)
    overview_nb = {(r.local_date, r.node): r.nb for r in report_jobs.daily_overview(spark, tables).collect()}
    assert all(health[k].nb == n for k, n in overview_nb.items())
    conflicts = history_jobs.same_second_conflicts(spark, tables).count()
    assert sum(h.conflicts for h in health.values()) == conflicts
    gaps = history_jobs.reading_gaps(spark, tables).collect()
    assert sum(h.gaps for h in health.values()) == len(gaps)
    faults = {(r.local_date, r.node): (r.errors, r.warnings) for r in sample_jobs.daily_fault_counts(spark, tables).collect()}
    for k, (e, w) in faults.items():
        if k in health:
            assert (health[k].errors, health[k].warnings) == (e, w)
