"""Jobs over raw device sample logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import session
from aerolog.functions.timezones import DEFAULT_TZ, epoch_second, local_date
from aerolog.operators import samples as smp
from aerolog.operators import throttle as thr
from aerolog.plans.ingest_jobs import throttled_readings
from aerolog.schemas import MEASURES
from aerolog.sources import read_samples, sinks

SAMPLE_KEYS = ["sample_id", "sampled_at", "node", "boot_id"]


def _samples(spark: SparkSession, tables: str) -> DataFrame:
    return smp.distinct_samples(read_samples(spark, tables))


def drop_after_fault(spark: SparkSession, tables: str) -> DataFrame:
    """Samples not cut off by an earlier error of their boot."""
    return smp.drop_after_fault(_samples(spark, tables)).select(
        *SAMPLE_KEYS, "iaq_accuracy", "library_status", "sensor_status")


def calibrated_samples(spark: SparkSession, tables: str, gateway_node: int | None = None) -> DataFrame:
    """Samples taken with a calibrated sensor, excluding the gateway's own when given."""
    return smp.drop_uncalibrated(_samples(spark, tables), gateway_node).select(*SAMPLE_KEYS, "iaq_accuracy")


def quantized_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Samples rounded to the precision the device transmits; unusable values dropped."""
    return smp.quantize_samples(_samples(spark, tables)).select(
        "sample_id", "sampled_at", "node", "hpa", "hum", "temp", "iaq", "eco2", "voc")


def sensor_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-zero library or sensor status as an error or warning event.

    Only the few samples with a status go through the removal of copies.
    """
    return smp.sensor_faults(smp.distinct_samples(read_samples(spark, tables).where(smp.has_status())))


def device_boots(spark: SparkSession, tables: str) -> DataFrame:
    """Summary of each boot: span, calibration, first fault and warnings."""
    return smp.device_boots(_samples(spark, tables))


def daily_fault_counts(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: error and warning events."""
    ev = sensor_faults(spark, tables).withColumn("local_date", local_date("sampled_at", tz))
    return ev.groupBy("local_date", "node").agg(
        F.count(F.when(F.col("level") == "error", F.lit(1))).alias("errors"),
        F.count(F.when(F.col("level") == "warning", F.lit(1))).alias("warnings"))


def sample_daily_means(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per civil day and node: means of the unrounded measures over usable, finite samples."""
    usable = smp.usable_samples(_samples(spark, tables)).withColumn("local_date", local_date("sampled_at", tz))
    return smp.finite_means(usable, ["local_date", "node"]).select(
        "local_date", "node", "n", *smp.RAW_MEASURES)


def quantized_rows(usable: DataFrame) -> DataFrame:
    """Samples in the form that the throttle takes: the sample's id and second, and its quantized measures."""
    return smp.quantize_samples(usable).select(
        F.col("sample_id").alias("request_id"), "node", epoch_second("sampled_at").alias("t"), *MEASURES)


def clean(samples: DataFrame, tz: str = DEFAULT_TZ, gateway_node: int | None = None,
          gap_s: int = thr.GAP_S) -> DataFrame:
    """Raw samples to stored readings: fault cut-off, calibration gate, quantization, throttle, stamp."""
    usable = smp.drop_uncalibrated(smp.drop_after_fault(smp.distinct_samples(samples)), gateway_node)
    return throttled_readings(quantized_rows(usable), gap_s, tz)


def clean_samples(spark: SparkSession, tables: str, out: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Clean the sample logs into stored readings, appended by local date; returns them read back."""
    out = out or session.run_folder(spark, "clean_samples")
    sinks.append_readings(clean(read_samples(spark, tables), tz), out)
    return sinks.read_stored_readings(spark, out)
