"""Raw sample rules on a made-up boot sequence."""

from __future__ import annotations

import datetime as dt

from aerolog import schemas
from aerolog.operators import samples as smp
from tests.cases import ts

ROW = (101324.6, 45.4, 20.7, 25.04, 499.8, 0.496)


def samples_df(spark, rows):
    data = [(sid, ts(at), node, boot, *vals, acc, lib, sen) for sid, at, node, boot, vals, acc, lib, sen in rows]
    return spark.createDataFrame(data, schemas.SAMPLES)


def boot_rows():
    return [
        (1, "2024-01-01 00:00:00", 7, 1, ROW, 0, 0, 0),
        (2, "2024-01-01 00:00:03", 7, 1, ROW, 1, 0, 0),
        (3, "2024-01-01 00:00:06", 7, 1, ROW, 3, 10, 2),
        (4, "2024-01-01 00:00:09", 7, 1, ROW, 3, -2, -1),
        (5, "2024-01-01 00:00:12", 7, 1, ROW, 3, 0, 0),
        (6, "2024-01-01 00:05:00", 7, 2, ROW, 1, 0, 0),
    ]


def test_fault_cut_off_and_calibration(spark):
    df = samples_df(spark, boot_rows() + boot_rows()[:2])
    kept = smp.drop_uncalibrated(smp.drop_after_fault(smp.distinct_samples(df)))
    assert sorted(r.sample_id for r in kept.collect()) == [2, 3, 6]


def test_status_events(spark):
    events = smp.sensor_faults(samples_df(spark, boot_rows())).collect()
    got = sorted((e.sample_id, e.source, e.level, e.code) for e in events)
    assert got == [(3, "library", "warning", 10), (3, "sensor", "warning", 2), (4, "library", "error", -2)]


def test_quantize(spark):
    nan = float("nan")
    rows = boot_rows()[:1] + [(9, "2024-01-01 00:00:00", 7, 1, (nan, 1.0, 1.0, 1.0, 1.0, 1.0), 1, 0, 0),
                              (10, "2024-01-01 00:00:00", 7, 1, (1.0, float("inf"), 1.0, 1.0, 1.0, 1.0), 1, 0, 0),
                              (11, "2024-01-01 00:00:00", 7, 1, (100000.5, 20.5, -20.5, 0.05, 400.0, 0.125), 1, 0, 0)]
    got = {r.sample_id: (r.hpa, r.hum, r.temp, str(r.iaq), r.eco2, str(r.voc))
           for r in smp.quantize_samples(samples_df(spark, rows)).collect()}
    assert got == {1: (101325, 45, 21, "25.0", 500, "0.50"), 11: (100001, 21, -21, "0.1", 400, "0.13")}


def test_device_boots(spark):
    boots = {(b.node, b.boot_id): b for b in smp.device_boots(samples_df(spark, boot_rows())).collect()}
    first = boots[(7, 1)]
    assert first.samples == 5 and first.warnings == 1
    assert first.calibrated_at == dt.datetime(2024, 1, 1, 0, 0, 3)
    assert first.fault_at == dt.datetime(2024, 1, 1, 0, 0, 9)
    assert boots[(7, 2)].fault_at is None
