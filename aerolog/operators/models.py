"""Per-node models over the readings history: anomaly scores and a day-ahead forecast.

Both are built from aggregates only -- per (node, season, hour) baselines and
per (node, day, hour) means -- so their work is a few partial aggregations and
joins against tables bounded by the fleet size times 96 or the history's
length in days, never a gather of a node's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions import means
from aerolog.functions.timezones import DEFAULT_TZ, local_date, local_hour
from aerolog.schemas import MEASURES

# Smallest spread of a display measure: its resolution, one whole unit.
RESOLUTION = 1.0
# Meteorological seasons by local month.
SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
           6: "summer", 7: "summer", 8: "summer", 9: "autumn", 10: "autumn", 11: "autumn"}


def season_of(month_col) -> F.Column:
    expr = None
    for month, name in SEASONS.items():
        cond = month_col == month
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def measure_anomalies(readings: DataFrame, tz: str = DEFAULT_TZ, threshold: float = 4.0,
                      accuracy: int = 1_000) -> DataFrame:
    """Score each reading by how far it sits from its node's usual values for that season and hour.

    For each (node, season, local hour) and display measure, the baseline is
    the median and the spread is the interquartile range scaled to a normal
    standard deviation (IQR / 1.349), from approximate quantiles -- robust to
    the rare absurd values that would inflate a mean and standard deviation.
    Display measures are whole numbers, so the spread is at least one unit.
    ``z_<measure>`` is the robust z-score (null when the measure is missing);
    ``score`` is the largest absolute z-score and ``anomalous`` flags scores
    above ``threshold``.
    """
    disp = means.display_measures()
    rows = readings.select("id", "node", "created_at",
                           season_of(F.month(local_date("created_at", tz))).alias("season"),
                           local_hour("created_at", tz).alias("hour"),
                           *[disp[m].cast("double").alias(m) for m in MEASURES])
    keys = ["node", "season", "hour"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("baseline_n"),
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], accuracy).alias(f"_q_{m}") for m in MEASURES])
    scored = rows.join(stats, keys, "left")
    zs = []
    for m in MEASURES:
        q = F.col(f"_q_{m}")
        spread = F.greatest((q[2] - q[0]) / F.lit(1.349), F.lit(RESOLUTION))
        z = (F.col(m) - q[1]) / spread
        zs.append(z.alias(f"z_{m}"))
    scored = scored.select("id", "node", "created_at", "season", "hour", "baseline_n", *zs)
    score = F.greatest(*[F.abs(F.col(f"z_{m}")) for m in MEASURES])
    return scored.withColumn("score", score).withColumn("anomalous", F.coalesce(F.col("score") > threshold, F.lit(False)))


def iaq_forecast(readings: DataFrame, tz: str = DEFAULT_TZ, decay: float = 0.8) -> DataFrame:
    """Forecast each node's hourly air-quality index for the day after its last day with data.

    Seasonal-naive with exponential weighting: for each local hour, the
    weighted mean of the node's hourly means over its whole history, weights
    ``decay ** age_in_days``.  Hours never seen fall back to the node's mean
    over all hours.  Values are in the index's own units (``iaq``).
    """
    rows = readings.where(F.col("iaq").isNotNull()).select(
        "node", local_date("created_at", tz).alias("local_date"), local_hour("created_at", tz).alias("hour"),
        F.col("iaq").cast("double").alias("iaq"))
    hourly = rows.groupBy("node", "local_date", "hour").agg(F.avg("iaq").alias("iaq"))
    last_day = hourly.groupBy("node").agg(F.max("local_date").alias("last_day"))
    weighed = (hourly.join(last_day, "node")
              .withColumn("age", F.datediff("last_day", "local_date"))
              # Years-old days keep a weight above zero, so an hour seen only then still has a mean.
              .withColumn("w", F.greatest(F.pow(F.lit(decay), F.col("age")), F.lit(1e-200))))
    by_hour = weighed.groupBy("node", "hour").agg(
        (F.sum(F.col("w") * F.col("iaq")) / F.sum("w")).alias("iaq_hour"), F.count(F.lit(1)).alias("days_used"))
    level = weighed.groupBy("node", "last_day").agg(
        (F.sum(F.col("w") * F.col("iaq")) / F.sum("w")).alias("iaq_level"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    grid = level.select("node", "last_day", "iaq_level", hours)
    out = grid.join(by_hour, ["node", "hour"], "left")
    return out.select(
        "node", F.date_add("last_day", 1).alias("forecast_date"), "hour",
        F.round(F.coalesce("iaq_hour", "iaq_level"), 1).alias("iaq_forecast"),
        F.coalesce("days_used", F.lit(0)).alias("days_used"))
