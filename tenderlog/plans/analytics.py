"""Analyses of the stage-one log and of the lifecycle tables.

Process views (activity counts, directly-follows relation, trace variants,
conformance) read the stored log; the lifecycle reports read the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenderlog import preset, workspace
from tenderlog.functions import duration_units, parse_event_time
from tenderlog.operators import cases, events
from tenderlog.operators.durations import months
from tenderlog.operators.history import BLOCK_ROWS
from tenderlog.operators.ordering import index_within_group
from tenderlog.plans.stage_one import clean_tender_notices, stored_log
from tenderlog.sources.catalogue import dedup_ignoring, dedup_rows, load_table
from tenderlog.sources.logstore import LOG_SCHEMA

TIME = "event_timestamp"
TYPE = "oggetto_principale_contratto"


def _positions(log: DataFrame, order: list[Column], task_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``event_index`` to rows that carry their ``case_len``.

    Cases of up to ``task_rows`` events are numbered whole, in one shuffle; only
    longer ones, if there are any, are cut across tasks.
    """
    short = F.coalesce(F.col("case_len") <= task_rows, F.lit(False))
    whole = log.where(short).withColumn("event_index", F.row_number().over(Window.partitionBy("case_id").orderBy(*order)).cast("long"))
    long = log.where(~short)
    return whole if long.isEmpty() else whole.unionByName(index_within_group(long, "case_id", order, "event_index"))


def indexed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with ``event_index``, each row's 1-based position in case order.

    Computed once per run and stored in the shared folder.
    """
    path = workspace.table_path(spark, tables_dir, "indexed_log")
    if workspace.is_complete(spark, path):
        return spark.read.schema(StructType([*LOG_SCHEMA, StructField("event_index", LongType())])).parquet(path)
    log = stored_log(spark, tables_dir)
    return workspace.save(_positions(log, cases.case_order()), tables_dir, "indexed_log")


def indexed_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case, activity, time and position of each row of the stored log, for jobs on the order of activities.

    Time and activity alone decide that order, so the attributes, which make up
    most of a row, are neither sorted nor moved. Stored like :func:`indexed_log`.
    """
    path = workspace.table_path(spark, tables_dir, "indexed_steps")
    if workspace.is_complete(spark, path):
        schema = StructType([f for f in LOG_SCHEMA if f.name in ("case_id", "event_name", TIME)])
        return spark.read.schema(schema.add("event_index", LongType())).parquet(path)
    steps = stored_log(spark, tables_dir).select("case_id", "event_name", TIME, "case_len")
    return workspace.save(_positions(steps, cases.case_order([])).drop("case_len"), tables_dir, "indexed_steps")


def sorted_log_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the stage-one log with its position within its case."""
    cols = [f.name for f in LOG_SCHEMA.fields]
    return indexed_log(spark, tables_dir).select("case_id", "event_index", *cols[1:])


def activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity: rows, distinct cases and the time range of the stage-one log."""
    return stored_log(spark, tables_dir).groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("case_id").alias("cases"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )


def directly_follows_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one activity immediately follows another within a case.

    Consecutive rows are paired by an equi-join on (case, position), which
    spreads even the largest case evenly over the join's partitions.
    """
    idx = indexed_steps(spark, tables_dir).select("case_id", "event_index", "event_name")
    a = idx.select("case_id", "event_index", F.col("event_name").alias("from_event"))
    b = idx.select(
        "case_id",
        (F.col("event_index") - 1).alias("event_index"),
        F.col("event_name").alias("to_event"),
    )
    return (
        a.join(b, ["case_id", "event_index"])
        .groupBy("from_event", "to_event")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("case_id").alias("cases"))
    )


def trace_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct activity sequences of the stage-one log and how many cases follow each.

    Cases are told apart by their length and 128 bits of hashes over their
    (position, activity) pairs, which are combined before the shuffle.  Only one
    case of each variant then has its list built in a row.
    """
    idx = indexed_steps(spark, tables_dir).select("case_id", "event_index", "event_name")
    digests = [F.bit_xor(F.xxhash64(F.lit(i), "event_index", "event_name")).alias(f"_h{i}") for i in (1, 2)]
    per_case = idx.groupBy("case_id").agg(F.count(F.lit(1)).alias("_n"), *digests)
    variants = per_case.groupBy("_n", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("cases"), F.min("case_id").alias("case_id")
    )
    steps = F.array_sort(F.collect_list(F.struct("event_index", "event_name")))
    shown = idx.join(workspace.cut(variants.select("case_id", "cases")), "case_id")
    return (
        shown.groupBy("case_id", "cases")
        .agg(F.transform(steps, lambda s: s.getField("event_name")).alias("variant"))
        .select("variant", "cases", F.size("variant").alias("variant_length"))
    )


def cohort_summary_by_year_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per notice year and contract type (taken from each case's first row), with lot amounts."""
    first = cases.first_row_values(stored_log(spark, tables_dir), [TIME, TYPE, "importo_lotto"])
    return first.groupBy(F.year(TIME).alias("year"), TYPE).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("importo_lotto").alias("amount_sum"),
        F.max("importo_lotto").alias("amount_max"),
    )


def award_lag_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from the notice to the first award per contract type, over cases with an award."""
    awarded = F.when(F.col("event_name") == "AWARDS", F.col(TIME))
    per_case = cases.first_row_values(stored_log(spark, tables_dir), [TYPE], least={"s": F.col(TIME), "a": awarded})
    lags = per_case.where(F.col("a").isNotNull() & F.col(TYPE).isNotNull()).withColumn(
        "units", duration_units("s", "a")
    )
    return lags.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("cases"),
        (F.sum("units") / F.count(F.lit(1)) / F.lit(30.0)).alias("mean_lag"),
        (F.median("units") / F.lit(30.0)).alias("median_lag"),
        months(F.max("units")).alias("max_lag"),
    )


def lifecycle_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases where a lifecycle step's earliest time precedes that of the step it must follow."""
    names = sorted({n for rule in preset.LIFECYCLE_RULES for n in rule})
    per_case = stored_log(spark, tables_dir).groupBy("case_id").agg(
        *[F.min(F.when(F.col("event_name") == n, F.col(TIME))).alias(n) for n in names]
    )
    checks = F.array(
        *[
            F.struct(
                F.lit(a).alias("first_activity"),
                F.lit(b).alias("second_activity"),
                F.col(f"`{a}`").alias("first_time"),
                F.col(f"`{b}`").alias("second_time"),
            )
            for a, b in preset.LIFECYCLE_RULES
        ]
    )
    return (
        per_case.select("case_id", F.inline(checks))
        .where(F.col("second_time") < F.col("first_time"))
        .select("case_id", "first_activity", "second_activity", "first_time", "second_time")
    )


def progress_overrun_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-one tenders whose certified works progress exceeds the lot amount of their first row."""
    first = cases.first_row_values(stored_log(spark, tables_dir), ["importo_lotto"])
    progress = dedup_ignoring(load_table(spark, tables_dir, "progress_states"), preset.LOAD_TIME_COL)
    totals = progress.groupBy(F.col(preset.CASE_COL).alias("case_id")).agg(
        F.sum("importo_sal").alias("total_importo_sal")
    )
    amount, total = F.col("importo_lotto"), F.col("total_importo_sal")
    return (
        first.join(totals, "case_id")
        .where(amount.isNotNull() & total.isNotNull() & (amount > 0) & (total > amount))
        .select("case_id", "importo_lotto", "total_importo_sal", (total / amount).alias("ratio"))
    )


def award_discount_by_criterion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per award criterion: awards, mean winning discount and median admitted offers."""
    awards = dedup_ignoring(load_table(spark, tables_dir, "awards"), preset.LOAD_TIME_COL)
    return awards.groupBy("criterio_aggiudicazione").agg(
        F.count(F.lit(1)).alias("awards"),
        F.avg("ribasso_aggiudicazione").alias("mean_discount"),
        F.median("numero_offerte_ammesse").alias("median_offers"),
    )


def subcontract_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work category: authorisations, tenders, subcontracted amount and subcontractors."""
    subs = dedup_ignoring(load_table(spark, tables_dir, "subcontracts"), preset.LOAD_TIME_COL)
    return subs.groupBy("cod_categoria").agg(
        F.count(F.lit(1)).alias("authorisations"),
        F.count_distinct(preset.CASE_COL).alias("cases"),
        F.sum("importo_subappalto").alias("amount_sum"),
        F.count_distinct("cf_subappaltatore").alias("subcontractors"),
    )


def suspension_days_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tender: suspensions, open ones, inconsistent ones and whole days suspended."""
    susp = dedup_ignoring(load_table(spark, tables_dir, "suspensions"), preset.LOAD_TIME_COL)
    s = parse_event_time("data_sospensione")
    r = parse_event_time("data_ripresa")
    raw_r = F.col("data_ripresa")
    rows = susp.select(preset.CASE_COL, s.alias("s"), r.alias("r"), raw_r.alias("raw_r")).where(
        F.col("s").isNotNull()
    )
    closed = F.col("r").isNotNull() & (F.col("r") >= F.col("s"))
    inconsistent = F.col("raw_r").isNotNull() & (F.col("r").isNull() | (F.col("r") < F.col("s")))
    return rows.groupBy(preset.CASE_COL).agg(
        F.count(F.lit(1)).alias("suspensions"),
        F.count_if(F.col("raw_r").isNull()).alias("open_suspensions"),
        F.count_if(inconsistent).alias("inconsistent"),
        F.coalesce(
            F.sum(F.when(closed, F.timestamp_diff("DAY", F.col("s"), F.col("r")))), F.lit(0)
        ).cast("long").alias("suspended_days"),
    )


def authority_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contracting authority: cohort notices, their tenders and total lot amount, with its name."""
    code = "cf_amministrazione_appaltante"
    cohort = events.filter_in(clean_tender_notices(spark, tables_dir), preset.COHORT_FILTERS)
    per = cohort.groupBy(code).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct(preset.CASE_COL).alias("cases"),
        F.sum("importo_lotto").alias("amount_sum"),
    )
    names = load_table(spark, tables_dir, "contracting_authorities").select(
        code, "denominazione", "natura_giuridica_codice"
    )
    return per.join(names, code, "left").select(
        code, "denominazione", "natura_giuridica_codice", "notices", "cases", "amount_sum"
    )


def planned_contract_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned months from contract signature to contractual end, per distinct contract-start row."""
    starts = dedup_rows(load_table(spark, tables_dir, "contract_starts"))
    s = parse_event_time("data_stipula_contratto")
    e = parse_event_time("data_termine_contrattuale")
    rows = starts.select(preset.CASE_COL, s.alias("start_time"), e.alias("end_time")).where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    )
    return rows.withColumn("planned_months", months(duration_units("start_time", "end_time")))


def approx_distinct_cases_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tenders per regional section of the stage-one log.

    One sketch per region: bounded memory, merged map-side, one pass. Small
    counts come out exact, large ones within about one percent.
    """
    log = stored_log(spark, tables_dir).where(F.col("sezione_regionale").isNotNull())
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("case_id", 14))
    return log.groupBy("sezione_regionale").agg(sketch.cast("double").alias("approx_cases"))


def subcontract_lag_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from contract signature to the first subcontract authorisation, per contract type.

    Over stage-one cases with both a CONTRACT_START and a SUBCONTRACTS event
    whose first authorisation is not before the first signature; the type is
    that of the case's first row.  Columns: oggetto_principale_contratto,
    cases, mean_lag, median_lag, max_lag (months, unrounded).
    """
    when = lambda activity: F.when(F.col("event_name") == activity, F.col(TIME))
    per_case = cases.first_row_values(
        stored_log(spark, tables_dir), [TYPE], least={"c": when("CONTRACT_START"), "a": when("SUBCONTRACTS")}
    )
    lags = per_case.where(
        F.col("c").isNotNull() & F.col("a").isNotNull() & (F.col("a") >= F.col("c")) & F.col(TYPE).isNotNull()
    ).withColumn("units", duration_units("c", "a"))
    return lags.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("cases"),
        (F.sum("units") / F.count(F.lit(1)) / F.lit(30.0)).alias("mean_lag"),
        (F.median("units") / F.lit(30.0)).alias("median_lag"),
        months(F.max("units")).alias("max_lag"),
    )


def variant_amount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage-one tender with approved variants: their total amount against the lot amount.

    Variants are distinct rows ignoring the load time; the lot amount is that
    of the case's first row in case order.  Columns: case_id, importo_lotto,
    variants, total_importo_variante (null when no variant has an amount),
    share (total over lot amount, null unless the lot amount is above 0).
    """
    first = cases.first_row_values(stored_log(spark, tables_dir), ["importo_lotto"])
    variants = dedup_ignoring(load_table(spark, tables_dir, "variants"), preset.LOAD_TIME_COL)
    per_case = variants.groupBy(F.col(preset.CASE_COL).alias("case_id")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("importo_variante").alias("total_importo_variante"),
    )
    amount, total = F.col("importo_lotto"), F.col("total_importo_variante")
    return first.join(per_case, "case_id").select(
        "case_id",
        "importo_lotto",
        "variants",
        "total_importo_variante",
        F.when(amount > 0, total / amount).alias("share"),
    )
