"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlog.operators.ordering import index_within_group


def exact_medians(df: DataFrame, keys: list[str], value: str, into: str) -> DataFrame:
    """The median of ``value`` per group: its middle value, or the mean of the two middle ones.

    Values are ranked in pieces of bounded size, so no task sees a whole group.
    Nulls do not count, and a group of nulls gives no row.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("_group"), F.col(value).alias("_value"))
    # Equal values stand together with their number, which repeated values make few.
    counted = rows.groupBy("_group", "_value").agg(F.count("*").alias("_n"))
    ranked = index_within_group(counted, "_group", [F.col("_value")], "_last", weight="_n")
    sizes = counted.groupBy("_group").agg(F.sum("_n").alias("_size"))
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    first = F.col("_last") - F.col("_n") + 1
    holds = lambda rank: (first <= rank) & (rank <= F.col("_last"))
    middle = ranked.join(sizes, "_group").where(holds(low) | holds(high))
    return middle.groupBy("_group").agg(F.avg("_value").alias(into)).select("_group.*", into)
