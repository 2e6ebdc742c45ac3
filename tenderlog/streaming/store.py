"""A store of catalogue records that takes deliveries and keeps every earlier state readable.

Rows are only ever added, each with the number of its delivery, so a state is all
rows up to that number, however often files were merged since. Deliveries that
arrive together are taken in one pass. After it
the newest folders are merged as long as the one before them is at most twice as
large: what remains is a few folders, each over twice the size of all later ones,
and files of a set number of rows.

A snapshot lists the folders that count. It is written last, so a run that stops
halfway leaves the store as it was, and repeating the delivery adds what is missing.
One writer at a time; frames read before a delivery must be read anew after it.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlog import workspace

DELIVERY = "_delivery"
#: Rows of a file. One task sorts and writes them, so this also bounds its memory.
FILE_ROWS = 500_000


def held_after(delivery: int | Column) -> Column:
    """Whether a store held a row right after ``delivery``."""
    return F.col(DELIVERY) <= delivery


class DeliveryStore:
    """Distinct rows of one schema under ``path``, in files of about ``file_rows`` rows sorted by ``order``."""

    def __init__(self, path: str, schema: T.StructType, order: list[str], file_rows: int = FILE_ROWS):
        self.path = path.rstrip("/")
        self.schema = T.StructType([*schema.fields, T.StructField(DELIVERY, T.IntegerType())])
        self.order = order
        self.file_rows = file_rows
        self._made: set[str] = set()
        self._listed: dict[int, list[tuple[str, int]]] = {}

    def _snapshots(self, spark: SparkSession) -> list[int]:
        """Numbers of the complete snapshots, oldest first."""
        if not workspace.exists(spark, f"{self.path}/snapshots"):
            return []
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots")
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        numbers = sorted(int(f.getPath().getName()) for f in found)
        return [n for n in numbers if workspace.is_complete(spark, f"{self.path}/snapshots/{n}")]

    def folders(self, spark: SparkSession) -> list[tuple[str, int]]:
        """Name and rows of each folder of the latest snapshot, oldest first."""
        numbers = self._snapshots(spark)
        if not numbers:
            return []
        if numbers[-1] not in self._listed:  # a complete snapshot never changes
            rows = spark.read.schema("place int, folder string, rows long").parquet(f"{self.path}/snapshots/{numbers[-1]}").collect()
            self._listed = {numbers[-1]: [(r["folder"], r["rows"]) for r in sorted(rows)]}
        return list(self._listed[numbers[-1]])

    def _open(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}" for f in folders])

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """All rows, or those the store held right after delivery ``upto``."""
        rows = self._open(spark, [f for f, _ in self.folders(spark)])
        return rows if upto is None else rows.where(held_after(upto))

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        self._made.add(name)
        rows.write.parquet(f"{self.path}/data/{name}")
        return name

    def _drop(self, spark: SparkSession, names: list[str]) -> None:
        """Remove folders that this object wrote and no snapshot needs any more."""
        for name in self._made.intersection(names):
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/{name}")
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(name)

    def add(self, rows: DataFrame, delivery: int | Column) -> int:
        """Take the rows that their delivery does not hold yet, nulls being equal; returns their number.

        ``delivery`` is the number of the one delivery that ``rows`` are, or tells each row's.
        """
        spark, columns = rows.sparkSession, self.schema.names
        new = rows.withColumn(DELIVERY, delivery if isinstance(delivery, Column) else F.lit(delivery)).select(*columns)
        if self.folders(spark):
            numbers = [n for (n,) in new.select(DELIVERY).distinct().collect()]
            held = self.read(spark).where(F.col(DELIVERY).isin(numbers))
            both = held.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            # Most rows differ, so they are moved first and compared in small shares.
            new = both.repartition(*columns).groupBy(*columns).agg(F.bool_and("_new").alias("_new")).where("_new")
        else:
            new = new.repartition(*columns).distinct()
        arrived = self._write(new.select(*columns))
        number = self._open(spark, [arrived]).count()
        if number:
            kept, merged, size = self.folders(spark), [arrived], number
            while kept and kept[-1][1] <= 2 * size:
                name, more = kept.pop()
                merged.append(name)
                size += more
            files = self._open(spark, merged).repartitionByRange(math.ceil(size / self.file_rows), *self.order)
            kept.append((self._write(files.sortWithinPartitions(*self.order)), size))
            listed = spark.createDataFrame([(i, *f) for i, f in enumerate(kept)], "place int, folder string, rows long")
            listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/snapshots/{max(self._snapshots(spark), default=0) + 1}")
            self._drop(spark, merged)
        self._drop(spark, [arrived])
        return number


class TableStores:
    """One :class:`DeliveryStore` for each of several tables, so that no row carries the columns of another table."""

    def __init__(self, stores: dict[str, DeliveryStore], name: str):
        self.stores = stores
        self.name = name

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The rows of all tables, as of delivery ``upto`` if given; the column ``name`` tells the table of each."""
        tables = [s.read(spark, upto).withColumn(self.name, F.lit(t)) for t, s in self.stores.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
