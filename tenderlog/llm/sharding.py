"""Stable placement of rows on shards by a permutation-filled lookup table."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places in the lookup table: a prime far above the number of shards.
PLACES = 65_537


def fill_table(shards: list[str], places: int = PLACES) -> list[int]:
    """The shard (its number in the list) of each place.

    Each shard prefers the places in an order of its own: from a start on in
    steps of a fixed size, which visits all places as their number is prime.
    The shards take turns to claim the first place they prefer that is free, so
    each gets its share to within one place, and a change in the list of
    shards moves few others.
    """
    if not 0 < len(shards) <= places or len(set(shards)) < len(shards):
        raise ValueError(f"needs 1 to {places} different shards")
    hashed = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest(), "big") for s in shards]
    at, step = [h % places for h in hashed], [1 + (h >> 64) % (places - 1) for h in hashed]
    table, free = [-1] * places, places
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % places
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def lookup(spark: SparkSession, shards: list[str], places: int = PLACES) -> DataFrame:
    """The table as place and shard, a row for each place."""
    filled = F.split(F.lit(",".join(map(str, fill_table(shards, places)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    rows = spark.range(1).select(F.posexplode(filled).alias("place", "number"))
    return rows.select("place", F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))


def assign_shards(rows: DataFrame, shards: list[str], key: Column, places: int = PLACES) -> DataFrame:
    """Add ``shard`` to each row, by the hash of ``key``.

    Rows with equal keys share a shard, on every run and whatever else the table
    holds. Give a key that is never null for many rows: these count as equal.
    The lookup table has a fixed number of places, so it is broadcast; the rows
    are not moved. An existing column ``shard`` is replaced.
    """
    if any("\n" in s for s in shards):
        raise ValueError("a shard's name holds a line break")
    table = lookup(rows.sparkSession, shards, places).withColumnRenamed("place", "__place")
    placed = rows.drop("shard").withColumn("__place", F.pmod(F.xxhash64(key), F.lit(places)).cast("int"))
    return placed.join(F.broadcast(table), "__place").drop("__place")
