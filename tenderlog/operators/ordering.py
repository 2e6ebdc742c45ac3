"""Positions of rows within their case, without putting a whole case in one task.

A plain ``row_number()`` over ``Window.partitionBy(case)`` sends every event
of a case to one task; with one tender holding a large share of all events
that task becomes the job.  Here the rows are range-partitioned on the full
sort key (case, then order), so a large case is cut across several
partitions of bounded size.  Each partition numbers its own piece of every
case, and the offset of a piece is the number of rows of the same case in
earlier partitions, computed from a small table of per-piece counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def index_within_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    index_name: str = "index",
    num_partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add a 1-based position of each row within its group in ``order``.

    With ``weight``, a column of whole numbers, a row stands for so many and is
    given the position of its last one.

    Rows equal in ``group`` and all ``order`` keys receive distinct positions
    in an arbitrary mutual order.  The range-partitioned rows are
    checkpointed to the session's checkpoint folder, which fixes each row's
    partition and cuts the lineage.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from tenderlog.workspace import shared_dir

    shared_dir(spark)
    pieces = (
        df.repartitionByRange(n, F.col(group).asc(), *order)
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_piece", group).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = pieces.withColumn("_local", F.sum(weight).over(upto) if weight else F.row_number().over(w))
    counts = pieces.groupBy("_piece", group).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_piece").alias("_o_piece"),
        F.col(group).alias("_o_group"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    # Null-safe on the group, so rows with a null group are numbered as one group.
    cond = (F.col("_piece") == F.col("_o_piece")) & F.col(group).eqNullSafe(F.col("_o_group"))
    return (
        local.join(offsets, cond)
        .withColumn(index_name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_piece", "_local", "_offset", "_o_piece", "_o_group")
    )
