"""Anomaly scores find injected faults; the forecast beats a flat mean on a held-out day.

The readings are made up for the tests: a daily air-quality cycle with noise.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from aerolog import schemas
from aerolog.operators import models

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def cycle(hour: int) -> float:
    return 80 + 40 * math.sin(2 * math.pi * hour / 24)


def synthetic(spark, days: int, spikes=()):
    rng = random.Random(3)
    rows, rid = [], 0
    for node in (11, 12):
        for d in range(days):
            for minute in range(0, 24 * 60, 20):
                at = START + dt.timedelta(days=d, minutes=minute)
                hour = (at + dt.timedelta(hours=1)).hour
                iaq = cycle(hour) + rng.gauss(0, 3)
                hpa = 101000 + rng.randint(-200, 200)
                if rid in spikes:
                    iaq, hpa = iaq + 400, 150000
                rows.append((rid, at, node, hpa, 45 + rng.randint(-2, 2), 21, Decimal(f"{iaq:.1f}"),
                             600 + rng.randint(-20, 20), Decimal("0.50")))
                rid += 1
    return spark.createDataFrame(rows, schemas.READINGS), rows


def test_injected_spikes_score_highest(spark):
    spikes = {500, 1700, 1900}
    df, rows = synthetic(spark, 14, spikes)
    scored = models.measure_anomalies(df).collect()
    flagged = {r.id for r in scored if r.anomalous}
    assert spikes <= flagged
    assert len(flagged) <= len(spikes) + len(rows) // 200
    top = sorted(scored, key=lambda r: -(r.score or 0))[:len(spikes)]
    assert {r.id for r in top} == spikes


def test_forecast_beats_flat_mean_on_held_out_day(spark):
    df, _ = synthetic(spark, 15)
    last = START + dt.timedelta(days=14)
    train = df.where(F.col("created_at") < F.lit(last))
    held = df.where(F.col("created_at") >= F.lit(last))
    forecast = {(r.node, r.hour): r.iaq_forecast for r in models.iaq_forecast(train).collect()}
    truth = {}
    for r in held.select("node", "created_at", "iaq").collect():
        hour = (r.created_at + dt.timedelta(hours=1)).hour
        truth.setdefault((r.node, hour), []).append(float(r.iaq))
    flat = {n: sum(float(r.iaq) for r in train.where(F.col("node") == n).select("iaq").collect()) /
            train.where(F.col("node") == n).count() for n in (11, 12)}
    err_model = sum(abs(forecast[k] - sum(v) / len(v)) for k, v in truth.items())
    err_flat = sum(abs(flat[k[0]] - sum(v) / len(v)) for k, v in truth.items())
    assert len(forecast) == 48
    assert err_model < 0.25 * err_flat
