"""Raw device samples: fault cut-off, calibration gate, quantization, status events.

On the device a negative status halts the loop until the next boot, samples
are sent only once the air-quality model is calibrated, and values are
formatted to the stored precision.  Here these rules run over whole sample
logs, for every node and boot at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw column, stored column and places kept when the device formats a sample.
QUANTA = [
    ("pressure", "hpa", 0),
    ("humidity", "hum", 0),
    ("temperature", "temp", 0),
    ("static_iaq", "iaq", 1),
    ("co2_equivalent", "eco2", 0),
    ("breath_voc", "voc", 2),
]
RAW_MEASURES = [raw for raw, _, _ in QUANTA]


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_id; repeated uploads are identical copies."""
    return samples.dropDuplicates(["sample_id"])


def is_error() -> F.Column:
    return (F.col("library_status") < 0) | (F.col("sensor_status") < 0)


def has_status() -> F.Column:
    return (F.col("library_status") != 0) | (F.col("sensor_status") != 0)


def first_faults(samples: DataFrame) -> DataFrame:
    """Per boot (node, boot_id): the (sampled_at, sample_id) of its first error, if any.

    A hash aggregate with map-side combining, so a long boot never gathers in
    one task.
    """
    key = F.struct(F.col("sampled_at"), F.col("sample_id"))
    return (samples.where(is_error()).groupBy("node", "boot_id")
            .agg(F.min(key).alias("_fault")))


def drop_after_fault(samples: DataFrame) -> DataFrame:
    """Discard each boot's samples from its first error on; warnings fault nothing."""
    faults = first_faults(samples)
    key = F.struct(F.col("sampled_at"), F.col("sample_id"))
    return (samples.join(faults, ["node", "boot_id"], "left")
            .where(F.col("_fault").isNull() | (key < F.col("_fault")))
            .drop("_fault"))


def drop_uncalibrated(samples: DataFrame, gateway_node: int | None = None) -> DataFrame:
    """Drop samples taken while calibrating (accuracy 0) and, if given, the gateway's own."""
    keep = F.col("iaq_accuracy") != 0
    if gateway_node is not None:
        keep = keep & (F.col("node") != F.lit(gateway_node))
    return samples.where(keep)


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def quantize_samples_flagged(samples: DataFrame) -> DataFrame:
    """Add the six quantized values and ``q_ok``: all six usable (see :func:`quantize_samples`)."""
    out = samples
    ok = F.lit(True)
    for raw, name, places in QUANTA:
        c = F.col(raw)
        target = "long" if places == 0 else f"decimal(10,{places})"
        out = out.withColumn(name, F.when(_finite(c), F.round(c, places).try_cast(target)))
        ok = ok & F.col(name).isNotNull()
    return out.withColumn("q_ok", ok)


def quantize_samples(samples: DataFrame) -> DataFrame:
    """Round the six raw floats to stored precision, half away from zero.

    Adds hpa, hum, temp, eco2 (BIGINT), iaq (DECIMAL(10,1)) and voc
    (DECIMAL(10,2)).  A sample with a null, NaN, infinite or unrepresentable
    value in any of the six is dropped.
    """
    return quantize_samples_flagged(samples).where("q_ok").drop("q_ok")


def sensor_faults(samples: DataFrame) -> DataFrame:
    """One event per non-zero status: source library or sensor, level error or warning.

    A library error hides the sensor status: the device halts before reading it.
    """
    lib = F.col("library_status")
    sen = F.col("sensor_status")
    events = F.array(
        F.when(lib != 0, F.struct(F.lit("library").alias("source"), lib.alias("code"))),
        F.when((sen != 0) & (lib >= 0), F.struct(F.lit("sensor").alias("source"), sen.alias("code"))))
    exploded = samples.select("sample_id", "sampled_at", "node", "boot_id", F.explode(events).alias("_e"))
    return (exploded.where(F.col("_e").isNotNull())
            .select("sample_id", F.col("_e.source").alias("source"), "sampled_at", "node", "boot_id",
                    F.when(F.col("_e.code") < 0, "error").otherwise("warning").alias("level"),
                    F.col("_e.code").alias("code")))


def device_boots(samples: DataFrame) -> DataFrame:
    """Per boot: samples, first/last time, calibration time, first fault time and warnings."""
    warn = ((F.col("library_status") > 0) | (F.col("sensor_status") > 0)) & ~is_error()
    return samples.groupBy("node", "boot_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("sampled_at").alias("first_at"), F.max("sampled_at").alias("last_at"),
        F.min(F.when(F.col("iaq_accuracy") > 0, F.col("sampled_at"))).alias("calibrated_at"),
        F.min(F.when(is_error(), F.col("sampled_at"))).alias("fault_at"),
        F.count(F.when(warn, F.lit(1))).alias("warnings"))


def usable_samples(samples: DataFrame) -> DataFrame:
    """Samples before any fault of their boot and with a calibrated sensor."""
    return drop_after_fault(samples).where(F.col("iaq_accuracy") > 0)


def finite_means(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: sample count ``n`` and the mean of each raw measure over finite values."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.when(_finite(F.col(c)), F.col(c))).alias(c) for c in RAW_MEASURES]
    return samples.groupBy(*keys).agg(*aggs)
