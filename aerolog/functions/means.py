"""Means in display units, exact and rounded half away from zero.

Every display measure is a whole number: pressure ``hpa div 100`` (integer
division), ``iaq * 10``, ``voc * 100`` and the raw humidity, temperature and
CO2.  A mean is therefore ``sum / n`` of integers; rounding it with integer
arithmetic avoids any float or intermediate-decimal double rounding, and the
sums do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolog.functions.timezones import col_of

MEASURES = ["hpa", "hum", "temp", "iaq", "eco2", "voc"]


def display_measures(pressure_offset: int | None = None) -> dict[str, Column]:
    """The six measures in display units, as longs (null stays null)."""
    hpa = F.call_function("div", F.col("hpa"), F.lit(100))
    if pressure_offset is not None:
        hpa = hpa - F.lit(pressure_offset)
    return {
        "hpa": hpa,
        "hum": F.col("hum"),
        "temp": F.col("temp"),
        "iaq": (F.col("iaq") * 10).cast("long"),
        "eco2": F.col("eco2"),
        "voc": (F.col("voc") * 100).cast("long"),
    }


def cents_of_mean(total, n) -> Column:
    """100 x mean rounded half away from zero, as an exact decimal; null when n is 0."""
    s = col_of(total).cast("decimal(38,0)")
    k = col_of(n).cast("decimal(38,0)")
    a, b = (F.abs(s) * 200 + k).cast("decimal(38,0)"), (k * 2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    return F.when(k > 0, F.when(s < 0, -q).otherwise(q))


def from_cents(cents) -> Column:
    """Cents as a double (the nearest double to the 2-place value)."""
    return col_of(cents).cast("double") / F.lit(100.0)


def exact_sum(measure) -> Column:
    """Sum that cannot overflow: stored measures may be as large as a BIGINT.

    Multiples of 2**32 and what is left are summed as longs, which is faster than wide decimals.
    That holds 2**31 of the largest values a group, and far more of ordinary ones.
    """
    whole = col_of(measure).cast("long")
    upper, lower = F.sum(F.call_function("div", whole, F.lit(1 << 32))), F.sum(whole % F.lit(1 << 32))
    return (upper.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + lower.cast("decimal(20,0)")).cast("decimal(38,0)")


def sum_count_aggs(prefix: str = "") -> list[Column]:
    """Partial aggregates (sum and non-null count) of the display measures.

    Columns ``_s_<m>`` and ``_n_<m>`` must be combined with :func:`mean_columns`.
    Sums and counts merge map-side, so a busy node never gathers in one task.
    """
    disp = display_measures()
    aggs = []
    for m in MEASURES:
        aggs.append(exact_sum(disp[m]).alias(f"{prefix}_s_{m}"))
        aggs.append(F.count(disp[m]).alias(f"{prefix}_n_{m}"))
    return aggs


def mean_columns(prefix: str = "", out: str = "avg_{}") -> list[Column]:
    """Rounded means from the partial aggregates of :func:`sum_count_aggs`."""
    return [from_cents(cents_of_mean(F.col(f"{prefix}_s_{m}"), F.col(f"{prefix}_n_{m}"))).alias(out.format(m))
            for m in MEASURES]


def helper_columns(prefix: str = "") -> list[str]:
    return [f"{prefix}_{k}_{m}" for m in MEASURES for k in ("s", "n")]
