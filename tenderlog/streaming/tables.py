"""Storage for results that streaming micro-batches keep current.

``KeyedVersions`` is a merge-on-read table: each micro-batch writes the keys it
recomputed and their new rows under its own batch id, and a read keeps, for
every key, only the rows of the latest batch that touched it.  A key whose
latest batch wrote no rows has been removed.  Writing a batch id again
overwrites that batch's folders, so a micro-batch replayed after a failure
neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches written under ``path`` with their ``batch_id``; None before the first one."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path)


class KeyedVersions:
    """Rows replaced per key by each micro-batch that recomputes the key."""

    def __init__(self, path: str, key: str):
        self.path = path.rstrip("/")
        self.key = key

    def write(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        write_batch(keys.select(self.key).distinct(), f"{self.path}/keys", batch_id)
        write_batch(rows, f"{self.path}/rows", batch_id)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the rows of every key present in ``rows``.

        ``rows`` is written once and the keys are read back from that copy, so
        a micro-batch's plan (and any stateful operator in it) runs once.
        """
        write_batch(rows, f"{self.path}/rows", batch_id)
        spark = rows.sparkSession
        written = spark.read.parquet(f"{self.path}/rows/batch_id={batch_id}")
        write_batch(written.select(self.key).distinct(), f"{self.path}/keys", batch_id)

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        keys = read_batches(spark, f"{self.path}/keys")
        rows = read_batches(spark, f"{self.path}/rows")
        if keys is None or rows is None:
            raise RuntimeError(f"no batch has been written to {self.path}")
        latest = keys.groupBy(self.key).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, [self.key, "batch_id"]).select(*columns)
