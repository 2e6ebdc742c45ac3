"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlog.llm.storage import stored

#: Sources up to which their rates are broadcast; more are joined by Spark's own choice.
FEW_SOURCES = 10_000


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """source, documents and rate: how often each document of a source is to occur on average.

    ``weights`` gives each source's share of the mixture, in any unit; sources
    that it leaves out get none. Without it shares grow with the square root of
    a source's documents, so large sources lose ground to small ones. ``size`` is the expected number of documents out for each one in. A null
    source is a source of its own, named by None in ``weights``.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        weight = F.sqrt("documents")
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(share))).otherwise(weight)
    shares = stored(counts.withColumn("weight", weight), "sources")
    documents, whole = shares.agg(F.sum("documents"), F.sum("weight")).first()
    if not whole:  # no rows, or none of the weighted sources
        return shares.select("source", "documents", F.lit(0.0).alias("rate"))
    rate = F.col("weight") * (documents * size / whole) / F.col("documents")
    return shares.select("source", "documents", rate.alias("rate"))


def _steps(rates: DataFrame) -> DataFrame:
    """Add ``steps``: the chance of at most 0, 1, 2 ... copies, up to where the rest is negligible."""
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 12)
    each = rates.where("rate > 0").withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), most)))
    upto = Window.partitionBy("source").orderBy("k")
    logs = F.sum(F.when(F.col("k") > 0, F.log("rate") - F.log("k")).otherwise(-F.col("rate"))).over(upto)
    chances = each.withColumn("p", F.exp(logs)).withColumn("upto", F.sum("p").over(upto))
    return chances.groupBy("source").agg(F.array_sort(F.collect_list("upto")).alias("steps"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = 0, into: str = "copy"
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in random order.

    ``docs`` has doc_id, text and source. How often a document occurs is drawn
    from a Poisson distribution with its source's rate (:func:`source_rates`), by
    a hash of ``seed``, doc_id and text: the same call gives the same mixture.
    Rows that repeat both are repeated alike. All columns are kept, and ``into``
    counts a document's copies from 0; an existing column of that name is replaced.
    With default weights a source of one document beside one of a million is
    repeated about a thousand times; give ``weights`` to bound it.
    """
    steps = stored(_steps(source_rates(docs, weights, size)), "rates")
    if steps.count() <= FEW_SOURCES:
        steps = F.broadcast(steps)
    names = [c for c in docs.columns if c.lower() != into.lower()]
    hashed = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    # 53 bits of the hash make a number in (0, 1); as many copies as there are steps below it.
    draw = (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / float(1 << 53)
    drawn = docs.select(*names, hashed.alias("__hash"), draw.alias("__draw"))
    own = steps.select(F.col("source").alias("__source"), F.col("steps").alias("__steps"))
    joined = drawn.join(own, drawn["source"].eqNullSafe(F.col("__source")))
    copies = F.size(F.filter("__steps", lambda x: x < F.col("__draw")))
    repeated = joined.withColumn("__copies", copies).where("__copies > 0")
    repeated = repeated.withColumn(into, F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    # A random partition and a random place in it: a global shuffle in one exchange.
    shuffled = repeated.withColumn("__order", F.xxhash64("__hash", into)).select(*names, into, "__order")
    return shuffled.repartition("__order").sortWithinPartitions("__order").drop("__order")
