"""Distance of each case from an expected lifecycle.

A lifecycle is a list of phases, each with its activities. A required phase
occurs at least once, any other may be left out. A trace fits when it is a
lifecycle or the beginning of one.

The least number of events to remove or insert equals the trace's length less
the best balance: events kept, in the order of the phases, minus required phases
that had to be inserted between them. An event changes only the balance of its
own phase, which it raises to one more than the best balance up to that phase.
Such steps can be combined in any grouping, so a long case is worked out in
blocks of rows that meet in one row for each case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog.operators.history import BLOCK_ROWS

#: Far below any balance.
NEVER = -(2**60)


def deviations(
    log: DataFrame, phases: list[tuple[list[str], bool]], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Per case: events, and the least number of events to remove or insert until its trace fits ``phases``.

    ``log`` has case_id, event_index and event_name; ``phases`` holds the
    activities of each phase and whether it is required. An activity of no phase
    can only be removed.
    """
    number = F.coalesce(*[F.when(F.col("event_name").isin(names), i) for i, (names, _) in enumerate(phases, 1)])
    step = F.struct(F.col("event_index").alias("i"), number.alias("phase"))
    block = F.floor((F.col("event_index") - 1) / block_rows).alias("_block")
    blocks = log.groupBy("case_id", block).agg(
        F.count("*").alias("events"), F.array_sort(F.collect_list(F.when(number.isNotNull(), step))).alias("steps")
    )

    # Phase 0 stands for the beginning of the trace. Row p: required phases between each phase up to p and p.
    required = [False, *[r for _, r in phases]]
    states = range(len(required))
    gaps = F.array(*[F.array(*[F.lit(sum(required[s + 1 : p])).cast("long") for s in range(p + 1)]) for p in states])

    def take(balances: Column, x: Column) -> Column:
        """The balances after one more event."""
        upto = F.slice(balances, 1, x["phase"] + 1)
        best = F.array_max(F.zip_with(upto, F.get(gaps, x["phase"]), lambda b, g: b - g))
        return F.transform(balances, lambda b, p: F.when(p == x["phase"], best + 1).otherwise(b))

    # A case's first block starts at the beginning, any later one in whatever phase the earlier ones end.
    start = lambda s: F.array(*[F.when(s == p, 0).otherwise(NEVER).cast("long") for p in states])
    starts = F.when(F.col("_block") == 0, F.array(F.lit(0))).otherwise(F.array(*[F.lit(s) for s in states]))
    gains = F.transform(starts, lambda s: F.aggregate("steps", start(s), take))
    part = F.struct("_block", "gains")
    parts = blocks.withColumn("gains", gains).groupBy("case_id").agg(
        F.sum("events").alias("events"), F.array_sort(F.collect_list(part)).alias("parts")
    )

    def follow(balances: Column, x: Column) -> Column:
        """The balances after one more block: for each end, the best of all phases it can start from."""
        ends = F.zip_with(balances, x["gains"], lambda b, row: F.transform(row, lambda g: b + g))
        return F.transform(F.sequence(F.lit(0), F.lit(len(phases))), lambda p: F.array_max(F.transform(ends, lambda row: F.get(row, p))))

    first = F.get("parts", F.lit(0))["gains"][0]
    rest = F.slice("parts", F.lit(2), F.size("parts"))
    balance = F.array_max(F.aggregate(rest, first, follow))
    return parts.select("case_id", "events", (F.col("events") - balance).alias("deviations"))
