"""Catalogue audits: shapes, missing values, duplicates, time text and cleaning maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.functions import (
    normalize_region,
    parse_event_time,
    recode_contract_type,
    time_has_clock,
)
from tenderlog.operators import events, profile
from tenderlog.settings import DEFAULT, Settings
from tenderlog.sources.catalogue import dedup_rows, load_table


def _tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: load_table(spark, tables_dir, n) for n in names}


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every table as delivered, repeats included."""
    tables = _tables(spark, tables_dir, preset.DELIVERED_TABLES)
    return profile.union_all([profile.table_shape(df, n) for n, df in tables.items()])


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) of every column of every table."""
    tables = _tables(spark, tables_dir, preset.DELIVERED_TABLES)
    return profile.union_all([profile.missing_counts(df, n) for n, df in tables.items()])


def duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier identical row, per table, and their share."""
    tables = _tables(spark, tables_dir, preset.DELIVERED_TABLES)
    return profile.union_all([profile.duplicate_stats(df, n) for n, df in tables.items()])


def dedup_ignoring_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of each event table with and without the load-time column.

    One aggregate per table: grouping on all columns but the load time, the
    distinct rows are the sum of each group's distinct load times (a null
    load time counts as a value).
    """
    frames = []
    for name, df in _tables(spark, tables_dir, preset.EVENT_TABLES).items():
        others = [c for c in df.columns if c != preset.LOAD_TIME_COL]
        per = df.groupBy(*others).agg(
            F.count_distinct(F.struct(preset.LOAD_TIME_COL)).alias("_k")
        )
        frames.append(
            per.agg(
                F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_without_load_time"),
            ).select(
                F.lit(name).alias("table_name"),
                "distinct_rows",
                "distinct_without_load_time",
                (F.col("distinct_rows") - F.col("distinct_without_load_time")).alias("reloaded_rows"),
            )
        )
    return profile.union_all(frames)


def profile_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue table as loaded and cleaned: shape, duplicates and missing values.

    Tables are reduced to distinct rows and notices are cleaned first.  One
    statistics file per table is written to the shared folder.
    """
    frames = []
    for name, df in _tables(spark, tables_dir, preset.PROFILED_TABLES).items():
        loaded = events.clean_notices(df) if name == preset.NOTICES else dedup_rows(df)
        # Only cleaning can make distinct rows equal again.
        frames.append(profile.profile(loaded, name, distinct=name != preset.NOTICES))
    result = profile.union_all(frames)
    return workspace.save(result, tables_dir, "catalogue_profiles", "file_name")


def time_text_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event time column: distinct rows with a readable, missing or unreadable time.

    Each table is deduplicated once. Its time values are counted by column, with
    each unreadable one in a group of its own, so the counts and the quarantine of
    unreadable values, a table in the shared folder, come from one small result.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, col, activity in preset.EVENT_SOURCES:
        by_table.setdefault(table, []).append((col, activity))
    column = ["table_name", "column_name", "event_name"]
    values = []
    for table, cols in by_table.items():
        named = lambda col, activity: [F.lit(x).alias(name) for x, name in zip((table, col, activity), column)]
        each = [F.struct(*named(*c), F.col(preset.CASE_COL).alias("case_id"), F.col(c[0]).alias("time_text")) for c in cols]
        values.append(dedup_rows(load_table(spark, tables_dir, table)).select(F.inline(F.array(*each))))
    text = F.col("time_text")
    readable = parse_event_time(text).isNotNull()
    bad = F.when(text.isNotNull() & ~readable, F.struct("case_id", "time_text")).alias("bad")
    counts = {"rows": F.count("*"), "missing": F.count_if(text.isNull()), "readable": F.count_if(readable), "with_time": F.count_if(time_has_clock(text))}
    found = profile.union_all(values).groupBy(*column, bad).agg(*[n.alias(c) for c, n in counts.items()])
    found = workspace.save(found, tables_dir, "time_text_counts")
    unreadable = F.col("bad").isNotNull()
    each = F.explode(F.array_repeat("bad", F.col("rows").cast("int"))).alias("bad")
    workspace.save(found.where(unreadable).select(*column[:2], each).select(*column[:2], "bad.*"), tables_dir, "quarantine_time_text")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    sources = spark.createDataFrame(preset.EVENT_SOURCES, column)
    return sources.join(found, column, "left").groupBy(*column).agg(
        *[total(c).alias(c) for c in counts], total(F.when(unreadable, F.col("rows"))).alias("unreadable")
    )


def orphan_lifecycle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lifecycle table: distinct rows, and those whose tender has no notice at all."""
    notice_ids = workspace.cut(
        load_table(spark, tables_dir, preset.NOTICES)
        .select(preset.CASE_COL)
        .distinct()
        .withColumn("_has_notice", F.lit(True))
    )
    frames = []
    for name in preset.LIFECYCLE_TABLES:
        df = dedup_rows(load_table(spark, tables_dir, name))
        orphan = F.col("_has_notice").isNull()
        frames.append(
            df.join(notice_ids, preset.CASE_COL, "left")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(orphan).alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col(preset.CASE_COL))).alias("orphan_cases"),
            )
            .select(F.lit(name).alias("table_name"), "rows", "orphan_rows", "orphan_cases")
        )
    return profile.union_all(frames)


def late_records_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity: events, those loaded more than thirty days late, and the longest delay in days."""
    from tenderlog.plans.stage_one import distinct_sources

    ev = events.raw_events(distinct_sources(spark, tables_dir), keep=[preset.LOAD_TIME_COL])
    ins = F.col(preset.LOAD_TIME_COL)
    t = F.col("event_timestamp")
    return ev.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.timestamp_diff("SECOND", t, ins) > preset.LATE_AFTER_SECONDS).alias("late_events"),
        F.max(F.timestamp_diff("DAY", t, ins)).alias("max_delay_days"),
    )


def _cleaning_map(spark: SparkSession, tables_dir: str, col: str, clean) -> DataFrame:
    notices = dedup_rows(load_table(spark, tables_dir, preset.NOTICES))
    return notices.groupBy(F.col(col).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("notices")
    ).select("raw_value", clean(F.col("raw_value")).alias("_c"), "notices")


def contract_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw contract-type spelling, its recoded value and its distinct notice rows."""
    m = _cleaning_map(spark, tables_dir, "oggetto_principale_contratto", recode_contract_type)
    return m.select("raw_value", F.col("_c").alias("recoded"), "notices")


def region_cleaning_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw regional-section spelling, what cleaning makes of it and its distinct notice rows."""
    m = _cleaning_map(spark, tables_dir, "sezione_regionale", normalize_region)
    return m.select("raw_value", F.col("_c").alias("cleaned"), "notices")


def changed_notice_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders whose notices disagree on a case attribute, and which attributes change.

    An attribute changes if its least and greatest values differ or only some are
    null, which needs no copy of the notices for each attribute.
    """
    from tenderlog.plans.stage_one import clean_tender_notices

    attrs = preset.CASE_ATTRIBUTES
    combos = clean_tender_notices(spark, tables_dir).select("cig", *attrs).distinct()
    differs = lambda a: F.coalesce(F.min(a) != F.max(a), F.lit(False)) | F.count(a).between(1, F.count(F.lit(1)) - 1)
    per = combos.groupBy("cig").agg(
        F.count(F.lit(1)).alias("versions"),
        *[differs(a).alias(f"_d{i}") for i, a in enumerate(attrs)],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d{i}"), F.lit(a)) for i, a in enumerate(attrs)]),
        lambda x: x.isNotNull(),
    )
    return per.where(F.col("versions") >= 2).select("cig", "versions", changed.alias("changed"))


def authority_region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices whose cleaned region differs from their contracting authority's cleaned region."""
    from tenderlog.plans.stage_one import clean_tender_notices

    code = "cf_amministrazione_appaltante"
    notices = clean_tender_notices(spark, tables_dir).select(
        "cig", code, F.col("sezione_regionale").alias("notice_region")
    )
    authorities = load_table(spark, tables_dir, "contracting_authorities").select(
        code, normalize_region("sezione_regionale").alias("authority_region")
    )
    return notices.join(authorities, code).where(
        F.col("notice_region").isNotNull()
        & F.col("authority_region").isNotNull()
        & (F.col("notice_region") != F.col("authority_region"))
    ).select("cig", code, "notice_region", "authority_region")


def value_frequencies(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per profiled table and column, each non-null value's share of the column's non-null rows.

    Tables are taken as loaded and cleaned (distinct rows, notices cleaned).
    Columns: table_name, Column, Value, Frequency (%) rounded half to even to
    two decimals.  One statistics file per table is written to the shared folder.
    """
    frames = []
    for name, cols in settings.profiled.items():
        df = load_table(spark, tables_dir, name)
        loaded = events.clean_notices(df) if name == preset.NOTICES else dedup_rows(df)
        frames.append(
            profile.value_frequencies(loaded, cols).select(F.lit(name).alias("table_name"), "*")
        )
    result = profile.union_all(frames)
    return workspace.save(result, tables_dir, settings.table("value_frequencies"), "table_name")


def case_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tender, each distinct notice version in case order and the attributes it changes.

    A version is a distinct (readable publication time, seven cleaned case
    attributes) of the tender's notice rows, ordered as case order orders
    notices (time, then attributes ascending, nulls last).  ``changed`` names
    the attributes whose value differs from the previous version (null
    counting as a value), in attribute order; it is empty for the first
    version.  Tenders re-published with new values show how their filled
    attributes will change midway through the case.

    The window runs over one tender's notice versions, which are few.
    """
    from pyspark.sql import Window

    from tenderlog.plans.stage_one import clean_tender_notices

    attrs = preset.CASE_ATTRIBUTES
    versions = (
        clean_tender_notices(spark, tables_dir)
        .select(
            F.col(preset.CASE_COL).alias("cig"),
            parse_event_time("data_pubblicazione").alias("published"),
            *attrs,
        )
        .where(F.col("published").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("cig").orderBy(
        F.col("published").asc(), *[F.col(a).asc_nulls_last() for a in attrs]
    )
    prev = [F.lag(F.struct(F.col(a).alias("v")), 1).over(w).alias(f"_p{i}") for i, a in enumerate(attrs)]
    ranked = versions.select("*", F.row_number().over(w).cast("int").alias("version_no"), *prev)
    changed = F.filter(
        F.array(
            *[
                F.when(
                    F.col(f"_p{i}").isNotNull() & ~F.col(f"_p{i}.v").eqNullSafe(F.col(a)), F.lit(a)
                )
                for i, a in enumerate(attrs)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return ranked.select("cig", "version_no", "published", *attrs, changed.alias("changed"))


def awards_before_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders whose first award is dated before, or on the day of, their first notice.

    Read from the staged events of stage one (every readable notice time,
    cohort or not, and every readable award time), not from the log, which
    drops exactly these tenders when the award comes first.  One row per
    such tender: cig, oggetto_principale_contratto of its first notice (time,
    then attributes ascending, nulls last), first_notice, first_award and
    relation, 'before' or 'same_day'.
    """
    from tenderlog.operators.cases import order_struct
    from tenderlog.plans.stage_one import read_staged, stored_events

    stored_events(spark, tables_dir)
    staged = read_staged(spark, tables_dir)
    kind, name = F.col("kind"), F.col("event_name")
    is_notice = kind.isin("notice", "notice_outside_cohort")
    is_award = (kind == "lifecycle") & (name == "AWARDS")
    per_case = (
        staged.where(is_notice | is_award)
        .groupBy(F.col("case_id").alias("cig"))
        .agg(
            F.min(F.when(is_notice, F.struct(order_struct().alias("o"), F.col("oggetto_principale_contratto").alias("v")))).alias("_n"),
            F.min(F.when(is_award, F.col("event_timestamp"))).alias("first_award"),
        )
        .select(
            "cig",
            F.col("_n.v").alias("oggetto_principale_contratto"),
            F.col("_n.o.t").alias("first_notice"),
            "first_award",
        )
    )
    n, a = F.col("first_notice"), F.col("first_award")
    relation = F.when(a < n, F.lit("before")).when(F.to_date(a) == F.to_date(n), F.lit("same_day"))
    return (
        per_case.where(n.isNotNull() & a.isNotNull())
        .withColumn("relation", relation)
        .where(F.col("relation").isNotNull())
    )
