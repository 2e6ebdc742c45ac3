"""Exact search for the highest inner products between integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlog.llm.storage import stored
from tenderlog.llm.vector_dedup import comparable

#: Vectors in a block that travels between tasks; queries scored at once.
BLOCK, QUERIES = 2_048, 128
#: Matches that a task holds before it drops those that others outrank.
HELD = 1 << 20


def integers(vector: list[float], scale: float) -> np.ndarray:
    """floor(scale * x) of each component, held within 64 bits."""
    return np.clip(np.floor(scale * np.array(vector, float)), -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries and rows, one term after the other.

    A term's postings are the rows that have it. Every query that has it too
    adds its weight times the postings to its dense array of scores. Sums wrap
    at 64 bits.
    """
    found = np.zeros((len(queries), len(rows)), np.int64)
    for weights, values in zip(queries.T, rows.T):
        asking, holding = np.flatnonzero(weights), np.flatnonzero(values)
        if 2 * len(holding) > len(rows) and 2 * len(asking) > len(queries):
            found += weights[:, None] * values  # nearly all take part: no need to pick places
        elif len(holding) and len(asking):
            found[np.ix_(asking, holding)] += weights[asking, None] * values[holding]
    return found


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones the first places count."""
    if len(found) <= k:
        return np.arange(len(found))
    least = np.partition(found, len(found) - k)[len(found) - k]
    above = np.flatnonzero(found > least)
    return np.concatenate((above, np.flatnonzero(found == least)[: k - len(above)]))


def _pack(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """A block as bytes, its components in as few bytes each as the largest needs."""
    ends = vectors.min(initial=0), vectors.max(initial=0)
    size = next(n for n in (1, 2, 4, 8) if np.iinfo(f"<i{n}").min <= ends[0] and ends[1] <= np.iinfo(f"<i{n}").max)
    return np.array([*vectors.shape, size], "<i8").tobytes() + ids.astype("<i8").tobytes() + vectors.astype(f"<i{size}").tobytes()


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, width, size = np.frombuffer(block, "<i8", 3)
    vectors = np.frombuffer(block, f"<i{size}", n * width, 24 + 8 * n)
    return np.frombuffer(block, "<i8", n, 24), vectors.reshape(n, width).astype(np.int64)


def highest(query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The k highest matches of each query; of equal scores the smaller vec_id counts."""
    order = np.lexsort((vec_id, ~score, query_id))  # ~x falls as x rises, and never overflows
    ranked = query_id[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
    return [query_id[order], vec_id[order], score[order]]


def _blocks(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            ids = batch.column(0)[at : at + BLOCK].to_numpy()
            rows = [integers(v, scale) for v in batch.column(1)[at : at + BLOCK].to_pylist()]
            vectors = np.zeros((len(rows), max(map(len, rows))), np.int64)
            for i, row in enumerate(rows):
                vectors[i, : len(row)] = row
            order = np.argsort(ids, kind="stable")
            yield pa.RecordBatch.from_pydict({"block": pa.array([_pack(ids[order], vectors[order])], pa.binary())})


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best matches of each pair of blocks, merged as long as they fit into ``HELD`` rows."""
    found, size = [], 0

    def merged() -> list[np.ndarray]:
        return highest(*map(np.concatenate, zip(*found)), k)

    def rows(columns: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    for batch in batches:
        for i in range(batch.num_rows):
            (asked, queries), (ids, vectors) = (_unpack(batch.column(c)[i].as_py()) for c in (0, 1))
            width = min(queries.shape[1], vectors.shape[1])
            for at in range(0, len(asked), QUERIES):
                for own, score in zip(asked[at:], scores(queries[at : at + QUERIES, :width], vectors[:, :width])):
                    others = ids != own
                    places = np.flatnonzero(others)[best(score[others], k)] if not others.all() else best(score, k)
                    found.append((np.full(len(places), own), ids[places], score[places]))
                    size += len(places)
            if size > HELD:
                found = [merged()]
                size = len(found[0][0])
                if size > HELD // 2:  # so many queries that little was dropped
                    yield rows(found[0])
                    found, size = [], 0
    if found:
        yield rows(merged())


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each query.

    Both tables have vec_id and embedding; components become
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score; equal
    scores are ranked by vec_id, and a query never finds its own vec_id. Rows
    without vec_id, and vectors that are null or hold null or non-finite
    components, take no part. Rows that share a vec_id but differ in their
    vectors are ranked each by its own score, so a vec_id can be found more than
    once; exact repeats count once. Of queries that share a vec_id the smallest
    vector asks. Missing components of shorter vectors count as zero.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        whole = vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(whole)
        return rows.where("vec_id is not null")

    blocks = lambda rows: rows.mapInArrow(lambda b: _blocks(b, scale), "block binary")
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = stored(blocks(usable(vectors).distinct()).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts))), "rows")
    # Each part of the rows meets every block of queries, so these travel once to each part. All
    # these copies together are large, so no process may hold them: the join is a shuffle.
    asking = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = stored(blocks(asking), "queries")
    asked = asked.select(F.col("block").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = held.join(asked.hint("merge"), "part").select("asked", "block").mapInArrow(
        lambda b: _search(b, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
