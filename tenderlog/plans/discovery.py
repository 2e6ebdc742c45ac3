"""The process behind the stage-one log: which steps depend on each other, which cases deviate, what comes next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.operators.conformance import deviations
from tenderlog.operators.history import BLOCK_ROWS, with_history
from tenderlog.plans.analytics import TIME, indexed_steps


def dependencies(log: DataFrame, activities: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Relations between the activities of a log (case_id, event_index, event_name) and their scores.

    'direct': rows of from_event that to_event follows at once. 'loop': three
    rows in a row that go from from_event to to_event and back. 'distant': rows of
    from_event after which to_event occurs before from_event does again. Each row
    tells its relations from the latest positions of all activities before it, so
    one pass counts all three. Scores lie between -1 and 1; one near 1 means that
    to_event depends on from_event.
    """
    seen = with_history(log.select("case_id", "event_index", "event_name"), activities, block_rows)
    event, index = F.col("event_name"), F.col("event_index")
    own = F.coalesce(F.get(F.filter("history", lambda x: x["activity"] == event), F.lit(0))["at"], F.lit(0))

    def relation(name: str, holds, swapped: bool = False) -> Column:
        ends = lambda x: (event, x["activity"]) if swapped else (x["activity"], event)
        made = lambda x: F.struct(F.lit(name).alias("relation"), ends(x)[0].alias("from_event"), ends(x)[1].alias("to_event"))
        return F.transform(F.filter("history", holds), made)

    itself = F.array(F.struct(F.lit("rows").alias("relation"), event.alias("from_event"), event.alias("to_event")))
    found = F.concat(
        itself,
        relation("direct", lambda x: x["at"] == index - 1),
        relation("loop", lambda x: (x["at"] == index - 1) & (own == index - 2) & (own > 0), swapped=True),
        # The first such row behind each row of the other activity stands for it.
        relation("distant", lambda x: (x["activity"] != event) & (x["at"] > own)),
    )
    counts = seen.select(F.inline(found)).groupBy("relation", "from_event", "to_event").agg(F.count("*").alias("occurrences"))
    counts = workspace.cut(counts)  # a row for each relation of two activities

    back = counts.select("relation", F.col("from_event").alias("to_event"), F.col("to_event").alias("from_event"), F.col("occurrences").alias("_back"))
    sizes = counts.where("relation = 'rows'")
    size = lambda end, name: sizes.select(F.col("from_event").alias(end), F.col("occurrences").alias(name))
    pairs = counts.where("relation != 'rows'").join(back, ["relation", "from_event", "to_event"], "left")
    pairs = pairs.join(size("from_event", "_from"), "from_event").join(size("to_event", "_to"), "to_event")
    n, m = F.col("occurrences"), F.coalesce("_back", F.lit(0))
    score = (
        F.when(F.col("relation") == "distant", (2 * n - F.abs(F.col("_from") - F.col("_to"))) / (F.col("_from") + F.col("_to") + 1))
        .when(F.col("from_event") == F.col("to_event"), n / (n + 1))
        .when(F.col("relation") == "loop", (n + m) / (n + m + 1))
        .otherwise((n - m) / (n + m + 1))
    )
    return pairs.select("relation", "from_event", "to_event", "occurrences", score.alias("score"))


def process_dependency_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct, looping and distant dependencies between the activities of the stage-one log."""
    return dependencies(indexed_steps(spark, tables_dir), preset.ACTIVITY_ORDER)


#: The expected lifecycle of a tender: activities of each phase, and whether it is required.
LIFECYCLE = [
    (["TENDER_NOTICE"], True),
    (["PUBLICATIONS-EU", "PUBLICATIONS-IT"], False),
    (["AWARDS"], True),
    (["CONTRACT_START"], True),
    (["SUBCONTRACTS", "PROGRESS_STATES", "SUSPENSIONS", "REPRISE", "VARIANTS"], False),
    (["CONTRACT_END"], True),
    (["TESTING"], False),
]


def lifecycle_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tender: events missing or out of place against the expected lifecycle, and the share that fits.

    A tender still running is held only to the part it has reached.
    """
    found = deviations(indexed_steps(spark, tables_dir), LIFECYCLE)
    return found.withColumn("fitness", 1 - F.col("deviations") / F.col("events"))


#: What a forecast looks at, each level more closely than the one before.
CONTEXTS = [["event_name"], ["event_name", "previous"], ["event_name", "previous", "seen"]]
#: Rows that the wider context counts for when a closer one is weighed against it.
PRIOR_ROWS = 20


def forecast_steps(log: DataFrame, activities: list[str], before: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row dated from ``before`` on: the step that follows, the one forecast and its probability.

    Learned from pairs of rows that both lie before that time. A forecast knows
    the row's activity, the one before it, and which ones the case has had. How
    often each activity followed is counted for all three together, for the first
    two and for the first; each count is evened out by the wider one, so that rare
    contexts lean on common ones. Without a pair to learn from, predicted and
    probability are null. ``usual`` is what most often followed the activity.
    """
    rows = with_history(log.select("case_id", "event_index", "event_name", TIME), activities, block_rows)
    last = F.filter("history", lambda x: x["at"] == F.col("event_index") - 1)
    rows = rows.withColumns({
        "previous": F.coalesce(F.get(last, F.lit(0))["activity"], F.lit("")),
        "seen": F.array_join(F.transform("history", lambda x: x["activity"]), ","),
    }).drop("history")
    following = log.select(
        "case_id", (F.col("event_index") - 1).alias("event_index"), F.col("event_name").alias("next_event"), F.col(TIME).alias("_next_time")
    )
    rows = workspace.cut(rows.join(following, ["case_id", "event_index"], "left"))
    past = lambda t: F.col(t) < F.lit(before).cast("timestamp_ntz")
    closest = CONTEXTS[-1]
    learned = rows.where(past(TIME) & past("_next_time")).groupBy(*closest, "next_event").agg(F.count("*").alias("n"))
    learned = workspace.cut(learned)  # no more rows than there are contexts
    asked = rows.where(~past(TIME))

    if learned.isEmpty():
        none = [F.lit(None).cast(t).alias(c) for c, t in {"predicted": "string", "probability": "double", "usual": "string"}.items()]
        return asked.select("case_id", "event_index", "event_name", "next_event", *none)
    options = asked.select(*closest).distinct().withColumn("next_event", F.explode(F.array(*[F.lit(a) for a in activities])))
    options = options.withColumn("p", F.lit(1 / len(activities)))
    for i, context in enumerate(CONTEXTS):
        counts = learned.groupBy(*context, "next_event").agg(F.sum("n").alias("n"))
        sizes = learned.groupBy(*context).agg(F.sum("n").alias("_size"))
        options = options.join(sizes, context, "left").join(counts, [*context, "next_event"], "left")
        n, size = F.coalesce("n", F.lit(0)), F.coalesce("_size", F.lit(0))
        options = options.withColumn("p", (n + PRIOR_ROWS * F.col("p")) / (size + PRIOR_ROWS))
        options = (options.withColumnRenamed("n", "_often") if i == 0 else options.drop("n")).drop("_size")
    choice = lambda by: F.max_by("next_event", F.struct(F.coalesce(by, F.lit(0)), "next_event"))
    best = options.groupBy(*closest).agg(choice("p").alias("predicted"), F.max("p").alias("probability"), choice("_often").alias("usual"))
    return asked.join(workspace.cut(best), closest, "left").select(
        "case_id", "event_index", "event_name", "next_event", "predicted", "probability", "usual"
    )


def next_step_forecast(spark: SparkSession, tables_dir: str, before: str = "2021-01-01 00:00:00") -> DataFrame:
    """The step each tender takes next, forecast from the history before ``before``.

    The table ``next_step_quality`` in the shared folder has the share of right
    forecasts, and that of always naming the most usual follower.
    """
    found = workspace.save(forecast_steps(indexed_steps(spark, tables_dir), preset.ACTIVITY_ORDER, before), tables_dir, "next_steps")
    right = lambda guess: F.avg(F.coalesce(F.col(guess) == F.col("next_event"), F.lit(False)).cast("int"))
    quality = found.where("next_event IS NOT NULL").agg(
        F.count("*").alias("rows"), right("predicted").alias("forecast_right"), right("usual").alias("usual_right")
    )
    workspace.save(quality, tables_dir, "next_step_quality")
    return found.drop("usual")
