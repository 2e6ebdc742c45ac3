"""Sums over a moving range of days, without putting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_sums(df: DataFrame, keys: list[str], time: str, amount: str, days: int) -> DataFrame:
    """Per group and distinct time: rows and their sum of ``amount`` in the ``days`` up to it, both ends included.

    A range of days has three parts: the whole calendar days in it, the
    beginning of its last day and the end of its first one. Whole days are summed
    from one row for each day, so a group costs as many rows as the calendar has
    days. The other two need no more than the rows of one day of a group.
    Columns: ``keys``, ``time``, window_rows and window_sum. ``keys`` and ``time``
    must not be null.
    """
    own = df.groupBy(*keys, F.col(time).alias("_at")).agg(F.count("*").alias("_n"), F.sum(amount).alias("_a"))
    day = F.datediff(F.to_date("_at"), F.lit("1970-01-01").cast("date"))
    none = [F.lit(0).cast("long").alias("_n"), F.lit(None).cast("double").alias("_a")]
    # For the end of the first day: a row without an amount where the range of each time begins.
    begin = own.select(*keys, (F.col("_at") - F.expr(f"INTERVAL '{days}' DAY")).alias("_at"), *none, F.col("_at").alias(time))
    rows = own.withColumn(time, F.lit(None).cast(own.schema["_at"].dataType)).unionByName(begin).withColumn("_day", day)
    within = Window.partitionBy(*keys, "_day")
    before = within.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = within.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.col(time).isNotNull()
    pick = lambda c: F.when(starts, F.sum(c).over(after)).otherwise(F.sum(c).over(before)).alias(c)
    ends = rows.select(*keys, F.coalesce(time, "_at").alias(time), pick("_n"), pick("_a"))
    daily = own.withColumn("_day", day).groupBy(*keys, "_day").agg(F.sum("_n").alias("_n"), F.sum("_a").alias("_a"))
    # Days whose own range holds other days get these by a window over the calendar of the group.
    span = Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - days, -1)
    whole = daily.select(*keys, "_day", F.sum("_n").over(span).alias("_n"), F.sum("_a").over(span).alias("_a"))
    whole = own.select(*keys, F.col("_at").alias(time), day.alias("_day")).join(whole, [*keys, "_day"]).drop("_day")
    return ends.unionByName(whole).groupBy(*keys, time).agg(F.sum("_n").alias("window_rows"), F.sum("_a").alias("window_sum"))
