"""Case durations in calendar months and their statistics.

A duration is computed once per case from its bounds, never per event, and
is kept as an integer number of thirtieths of a month until the final
division, so sums and means do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog.functions import duration_units, round_half_even
from tenderlog.operators.cases import case_bounds
from tenderlog.workspace import cut

UNITS_PER_MONTH = 30.0


def case_duration_units(log: DataFrame) -> DataFrame:
    """Per case: start_time, end_time and ``units`` (thirtieths of a month)."""
    return case_bounds(log).withColumn("units", duration_units("start_time", "end_time"))


def case_durations(log: DataFrame, by: str) -> DataFrame:
    """One row per case and distinct non-null ``by`` value, with the whole case's duration.

    Columns: case_id, <by>, units.  Cases whose rows hold only nulls in ``by``
    give no row; a case with two values gives two rows.
    """
    categories = log.where(F.col("case_id").isNotNull() & F.col(by).isNotNull()).select(
        "case_id", by
    ).distinct()
    return categories.join(case_duration_units(log).select("case_id", "units"), "case_id")


def months(units: str | Column = "units") -> Column:
    c = F.col(units) if isinstance(units, str) else units
    return c.cast("double") / F.lit(UNITS_PER_MONTH)


def duration_stats(durations: DataFrame, by: str, count_name: str, rounded: bool = True) -> DataFrame:
    """Per category: number of cases, mean, median (interpolated) and sample std in months."""
    r = round_half_even if rounded else (lambda c, d=2: c)
    u = F.col("units")
    return (
        durations.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.sum(u).alias("_sum"),
            F.median(u).alias("_median"),
            F.stddev_samp(u).alias("_std"),
        )
        .select(
            by,
            count_name,
            r(F.col("_sum") / F.col(count_name) / F.lit(UNITS_PER_MONTH), 2).alias("mean_duration"),
            r(F.col("_median") / F.lit(UNITS_PER_MONTH), 2).alias("median_duration"),
            r(F.col("_std") / F.lit(UNITS_PER_MONTH), 2).alias("std_dev_duration"),
        )
    )


def attach_case_bounds(log: DataFrame) -> DataFrame:
    """Every row with its case's start, end and duration in months.

    A join of the rows with one row per case: the skewed side is split by
    adaptive execution rather than buffering a hot case in one window.
    """
    bounds = case_duration_units(log).select(
        "case_id", "start_time", "end_time", months("units").alias("duration_months")
    )
    return log.where(F.col("case_id").isNotNull()).join(cut(bounds), "case_id")


def describe(values: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of one column."""
    c = F.col(col)
    q = F.percentile(c, [0.25, 0.5, 0.75])
    return values.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("_q"),
        F.max(c).alias("max"),
    ).select(
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank_no", buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Two phases so that a large group never lands in one task: first the top
    ``k`` of each (group, hash bucket), then the top ``k`` of those candidates.
    """
    from pyspark.sql import Window

    salted = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    w1 = Window.partitionBy(group, "_b").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.row_number().over(w2).cast("int"))
        .where(F.col(rank_name) <= k)
        .drop("_b", "_r")
    )
