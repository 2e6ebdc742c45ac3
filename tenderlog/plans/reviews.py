"""Reviews of the stage-one log and its tenders: workload, overview, splitting of lots, changes between releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.functions import parse_event_time
from tenderlog.operators import cases, events
from tenderlog.operators.ordering import index_within_group
from tenderlog.operators.quantiles import exact_medians
from tenderlog.operators.trailing import trailing_sums
from tenderlog.plans.stage_one import clean_tender_notices, log_parts_of_tables, stored_log
from tenderlog.plans.stage_three import split_by_type_threshold
from tenderlog.sources.catalogue import dedup_ignoring, load_catalogue, load_table
from tenderlog.sources.logstore import LOG_SCHEMA, conform_log

TIME, REGION, TYPE, AMOUNT = "event_timestamp", "sezione_regionale", "oggetto_principale_contratto", "importo_lotto"
AUTHORITY = "cf_amministrazione_appaltante"


def threshold_splitting_lots(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Lots within their type's threshold that exceed it together with similar lots of the past ``days``.

    Similar lots have the same authority, contract type and product division.
    A lot is one tender of these; it counts from its first readable publication
    with its greatest amount.
    """
    keys = [AUTHORITY, TYPE, "cpv_division"]
    notices = events.filter_in(clean_tender_notices(spark, tables_dir), preset.COHORT_FILTERS)
    lots = notices.dropna(subset=[*keys, "cig"]).groupBy(*keys, "cig")
    lots = lots.agg(F.min(parse_event_time("data_pubblicazione")).alias("published"), F.max(AMOUNT).alias(AMOUNT))
    amounts = F.create_map(*[x for k, v in preset.TYPE_THRESHOLDS for x in (F.lit(k), F.lit(v))])
    threshold = F.try_element_at(amounts, F.col(TYPE))
    lots = workspace.save(lots.where(F.col("published").isNotNull() & (F.col(AMOUNT) <= threshold)), tables_dir, "small_lots")
    sums = trailing_sums(lots, keys, "published", AMOUNT, days).where(F.col("window_sum") > threshold)
    return lots.join(sums, [*keys, "published"]).select(
        *keys, "cig", "published", AMOUNT, F.col("window_rows").alias("window_lots"), F.col("window_sum").alias("window_amount")
    )


def compare_logs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cases whose rows differ between two logs, compared as multisets with nulls equal.

    Equal rows are counted on both sides before anything meets by case, so a
    large case that is in both logs costs no more than its distinct rows.
    """
    columns = LOG_SCHEMA.names
    side = lambda log, old, new: conform_log(log).withColumns({"_old": F.lit(old), "_new": F.lit(new)})
    rows = side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy(*columns)
    counts = rows.agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    per_case = counts.groupBy("case_id").agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs")
    )
    status = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return per_case.where("_differs").select("case_id", status.alias("status"), "rows_before", "rows_after")


def log_release_diff(spark: SparkSession, tables_dir: str, release: str = "2023-01-01 00:00:00") -> DataFrame:
    """Tenders whose part of the log changed since the catalogue's state just before ``release``.

    The earlier log is built from the records that had been loaded by then, with
    its own cohort, case selection and fill.
    """
    loaded = F.col(preset.LOAD_TIME_COL) < F.lit(release).cast("timestamp_ntz")
    earlier = {name: df.where(loaded) for name, df in load_catalogue(spark, tables_dir, preset.EVENT_TABLES).items()}
    old = workspace.save(conform_log(log_parts_of_tables(earlier).log), tables_dir, "earlier_log")
    return compare_logs(old, stored_log(spark, tables_dir))


def running_tenders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and region: tenders that run, start and end in it.

    A tender adds one at its first month and takes one away behind its last, so
    long tenders cost no more than short ones. The sums then run over the calendar
    of each region, which has one row for each month.
    """
    month = F.trunc(F.col(TIME).cast("date"), "month")
    spans = cases.first_row_values(stored_log(spark, tables_dir), [REGION], least={"s": month}, greatest={"e": month})
    spans = spans.withColumnRenamed(REGION, "region")
    moves = F.inline(
        F.array(
            F.struct(F.col("s").alias("month"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
            F.struct(F.col("e").alias("month"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
        )
    )
    counts = spans.select("region", moves).groupBy("region", "month").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    counts = workspace.cut(counts)
    calendar = counts.groupBy("region").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    same = (calendar["month"] == counts["month"]) & calendar["region"].eqNullSafe(counts["region"])
    whole = calendar.join(counts, same, "left").select(
        calendar["month"], calendar["region"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("started", "ended")]
    )
    upto = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("started") - F.col("ended")).over(upto) + F.col("ended")
    return whole.select("month", F.col("region").alias(REGION), running.alias("running"), "started", "ended").where("running > 0")


#: Table and column of each amount that the overview adds up.
MONEY = {
    "awarded_amount": ("awards", "importo_aggiudicazione"),
    "progress_amount": ("progress_states", "importo_sal"),
    "variant_amount": ("variants", "importo_variante"),
    "subcontract_amount": ("subcontracts", "importo_subappalto"),
}


def tender_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tender of the log: latest attributes, authorities, milestones and amounts.

    Each source is reduced to one row per tender before the join, so records of
    one never multiply another's, and all meet by the partitioning that these
    aggregates leave. A tender with very many records is added up in parts.
    """

    def when(activity: str) -> Column:
        return F.when(F.col("event_name") == activity, F.col(TIME))

    latest = [TYPE, REGION, AMOUNT]
    last = F.max(F.struct(cases.order_struct().alias("o"), F.struct(*latest).alias("v"))).getField("v")
    overview = stored_log(spark, tables_dir).groupBy("case_id").agg(
        last.alias("v"),
        F.min(when("TENDER_NOTICE")).alias("noticed"),
        F.min(when("AWARDS")).alias("awarded"),
        F.min(when("CONTRACT_START")).alias("signed"),
        F.max(when("CONTRACT_END")).alias("completed"),
        F.max(when("TESTING")).alias("tested"),
    )
    notices = load_table(spark, tables_dir, preset.NOTICES).groupBy(F.col("cig").alias("case_id"))
    overview = overview.join(notices.agg(F.array_sort(F.collect_set(AUTHORITY)).alias("authorities")), "case_id", "left")
    for name, (table, column) in MONEY.items():
        records = dedup_ignoring(load_table(spark, tables_dir, table), preset.LOAD_TIME_COL)
        sums = records.groupBy(F.col("cig").alias("case_id")).agg(F.sum(F.nanvl(column, F.lit(None).cast("double"))).alias(name))
        overview = overview.join(sums, "case_id", "left")
    none = F.array().cast("array<string>")
    dates = ["noticed", "awarded", "signed", "completed", "tested"]
    return overview.select("case_id", "v.*", F.coalesce("authorities", none).alias("authorities"), *dates, *MONEY)


def threshold_process_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps from one activity to the next above and below the amount threshold, per contract type.

    For each step and side: the tenders with it, their share of that side's
    tenders, and the median of the days it takes.
    """
    splits = split_by_type_threshold(spark, tables_dir)
    trace = F.struct("threshold_label", "side", "case_id")
    rows = index_within_group(splits.withColumn("trace", trace), "trace", cases.case_order())
    rows = workspace.save(rows.select("trace", "index", "event_name", TIME), tables_dir, "split_traces")
    following = rows.select("trace", (F.col("index") - 1).alias("index"), F.col("event_name").alias("next_event"), F.col(TIME).alias("_next"))
    days = F.timestamp_diff("MICROSECOND", F.col(TIME), F.col("_next")) / F.lit(86400e6)
    steps = rows.join(following, ["trace", "index"]).select("trace.*", "event_name", "next_event", days.alias("days"))
    steps = workspace.save(steps, tables_dir, "split_steps")
    step = ["threshold_label", "event_name", "next_event"]
    medians = exact_medians(steps, [*step, "side"], "days", "median_days")
    counts = steps.groupBy(*step, "side").agg(F.count_distinct("case_id").alias("cases")).join(medians, [*step, "side"])
    of_side = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    sides = ("above", "below")
    found = counts.groupBy(*step).agg(*[of_side(s, c).alias(f"{c}_{s}") for c in ("cases", "median_days") for s in sides])
    totals = rows.select("trace.*").distinct().groupBy(F.col("threshold_label")).agg(
        *[F.count_if(F.col("side") == s).alias(f"all_{s}") for s in sides]
    )
    cases_of = {s: F.coalesce(f"cases_{s}", F.lit(0)).cast("long") for s in sides}
    return found.join(totals, "threshold_label").select(
        *step,
        *[cases_of[s].alias(f"cases_{s}") for s in sides],
        *[F.try_divide(cases_of[s], f"all_{s}").alias(f"share_{s}") for s in sides],
        *[f"median_days_{s}" for s in sides],
    )
