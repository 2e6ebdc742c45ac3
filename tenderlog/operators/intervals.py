"""Time covered by overlapping intervals, without putting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def covered_time(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``: the microseconds during which at least one of its intervals runs, as ``covered``.

    In order of their starts, each interval adds what lies behind the latest end
    so far. That end comes from the earlier starts of the same day and from one
    row for each earlier day, so a group costs as many rows as the calendar has
    days. Intervals that end before they start cover nothing.
    """
    begins = df.groupBy(key, F.col(start).alias("_start")).agg(F.max(end).alias("_end")).withColumn("_day", F.to_date("_start"))
    days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = begins.groupBy(key, "_day").agg(F.max("_end").alias("_end")).select(key, "_day", F.max("_end").over(days).alias("_before"))
    same_day = Window.partitionBy(key, "_day").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("_start", "_before", F.max("_end").over(same_day))
    new = begins.join(before, [key, "_day"]).select(key, F.timestamp_diff("MICROSECOND", reached, F.col("_end")).alias("_new"))
    return new.groupBy(key).agg(F.sum(F.greatest("_new", F.lit(0))).alias("covered"))
