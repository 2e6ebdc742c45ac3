"""Intermediate tables in the cluster's shared folder, and bounded samples for training."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog.workspace import shared_dir


def new_folder(spark, name: str) -> str:
    """An unused place in the shared folder; every call gives another one."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage (a lost executor repeats only what follows) and lets
    adaptive execution split a hot key in the joins that read the table.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows, those with the smallest hash of ``key``; never more.

    The first pass reads only the key. Rows with equal keys stand together, so
    the limit keeps a heavily repeated key from exceeding the bound.
    """
    hashed = F.xxhash64(key, F.lit(17))
    last = df.select(hashed.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(hashed <= F.lit(last)).limit(rows)


def sample_each(df: DataFrame, group: str, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of the column ``group``, and all rows of a smaller group.

    However large the table, no value is left out: its smallest hash of ``key``
    always counts. Rows of a group with equal keys count once. Null is no value.
    """
    marked = df.withColumn("__hash", F.xxhash64(key, F.lit(17)))
    # Hashes spread evenly over 64 bits, so the size of a group tells where its share ends.
    end = ((F.lit(float(rows)) / F.count("*") - 0.5) * 2.0**64).try_cast("long")
    last = F.when(F.count("*") <= rows, F.max("__hash")).otherwise(F.greatest(F.min("__hash"), end))
    limits = F.broadcast(marked.groupBy(group).agg(last.alias("__last")))  # one row for each group
    return marked.join(limits, group).where("__hash <= __last").dropDuplicates([group, "__hash"]).select(df.columns)
