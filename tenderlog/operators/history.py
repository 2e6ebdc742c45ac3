"""What a case has been through before each of its rows, without putting a whole case in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one case that a task looks at together.
BLOCK_ROWS = 10_000


def with_history(log: DataFrame, activities: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``history``: each activity that occurred earlier in the case, with its latest position.

    ``log`` has case_id, event_index (1-based, without gaps) and event_name. A
    case is cut into blocks of ``block_rows``, and each block takes over the latest
    positions of those before it. Only cases longer than a block need that, and
    they are found by their row at that position.
    """
    rows = log.withColumn("_block", F.floor((F.col("event_index") - 1) / block_rows))
    names = {f"_at{i}": activity for i, activity in enumerate(activities)}
    latest = {c: F.max(F.when(F.col("event_name") == a, F.col("event_index"))) for c, a in names.items()}
    long = log.where(F.col("event_index") == block_rows + 1).select("case_id")
    ends = rows.join(long, "case_id", "left_semi").groupBy("case_id", "_block").agg(*[v.alias(c) for c, v in latest.items()])
    blocks = Window.partitionBy("case_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("case_id", "_block", *[F.max(c).over(blocks).alias(f"{c}_before") for c in names])
    earlier = Window.partitionBy("case_id", "_block").orderBy("event_index").rowsBetween(Window.unboundedPreceding, -1)
    seen = [
        F.struct(F.lit(a).alias("activity"), F.coalesce(latest[c].over(earlier), f"{c}_before").alias("at")) for c, a in names.items()
    ]
    found = rows.join(carried, ["case_id", "_block"], "left").withColumn("history", F.array(*seen))
    return found.select(*log.columns, F.filter("history", lambda x: x["at"].isNotNull()).alias("history"))
