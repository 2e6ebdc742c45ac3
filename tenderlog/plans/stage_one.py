"""Stage one: catalogue tables to the case-ordered event log.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one Parquet file per catalogue table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.operators import cases, events
from tenderlog.settings import DEFAULT, SPECIAL_SECTORS, Settings
from tenderlog.sources.catalogue import load_catalogue, load_table
from tenderlog.sources.logstore import (
    STAGED_SCHEMA,
    conform_log,
    read_event_log,
    write_delimited,
    write_event_log,
)


def distinct_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The nine event tables, each reduced to distinct rows; notices cleaned."""
    return events.distinct_sources(load_catalogue(spark, tables_dir, preset.EVENT_TABLES))


def extracted_events(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(cohort notice events, lifecycle events) of the nine event tables, as delivered."""
    src = events.distinct_sources(tables)
    notice_events = events.extract_events(
        events.filter_in(src[preset.NOTICES], preset.COHORT_FILTERS),
        "data_pubblicazione",
        preset.START_ACTIVITY,
        with_attributes=True,
    )
    return notice_events, events.lifecycle_events(src)


def stored_events(
    spark: SparkSession, tables_dir: str, force: bool = False, settings: Settings = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """(cohort notice events, lifecycle events), written once to the shared folder and read back.

    One pass over the sources classifies every present time value as a notice
    event, a lifecycle event or unreadable text, and writes them as one table
    partitioned by kind; the unreadable part is the time quarantine.  Case
    selection, the attribute fill and the case lengths all read the stored
    events, so every source is scanned and deduplicated exactly once and a
    lost executor recomputes from here, not from the sources.
    """
    if force or not workspace.is_complete(spark, staged_events_path(spark, tables_dir, settings)):
        settings.check(distinct_sources(spark, tables_dir))
        tables = load_catalogue(spark, tables_dir, preset.EVENT_TABLES)
        src = events.distinct_sources(tables, settings.event_columns())
        found = events.classify_times(src, settings.cohort, settings.event_sources)
        workspace.save(found, tables_dir, settings.table("staged_events"), "kind")
    staged = read_staged(spark, tables_dir, settings)
    cols = events.EVENT_COLUMNS
    return (
        staged.where(F.col("kind") == "notice").select(*cols),
        staged.where(F.col("kind") == "lifecycle").select(*cols),
    )


def staged_events_path(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> str:
    return workspace.table_path(spark, tables_dir, settings.table("staged_events"))


def read_staged(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """All classified time values as :func:`stored_events` wrote them."""
    return spark.read.schema(STAGED_SCHEMA).parquet(staged_events_path(spark, tables_dir, settings))


def unreadable_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time quarantine of stage one: table, column, case id and the unreadable text."""
    stored_events(spark, tables_dir)
    staged = read_staged(spark, tables_dir)
    return staged.where(F.col("kind") == "unreadable").select(
        "table_name", "column_name", "case_id", "time_text"
    )


def log_parts(
    spark: SparkSession, tables_dir: str, force: bool = False, settings: Settings = DEFAULT
) -> cases.EventLogParts:
    """Plan of the stage-one log and its intermediate stages, over the stored events."""
    staged = stored_events(spark, tables_dir, force, settings)
    return cases.assemble_log(*staged, excluded_regions=settings.excluded_regions)


def log_parts_of_tables(tables: dict[str, DataFrame]) -> cases.EventLogParts:
    """The stage-one log of the nine event tables given as DataFrames, as delivered (lazy)."""
    return cases.assemble_log(*extracted_events(tables))


def clean_tender_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct notice rows with literal cleaning, framework flag and product division."""
    return events.clean_notices(load_table(spark, tables_dir, preset.NOTICES))


def cohort_case_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tender ids with a cleaned notice row that passes the cohort conditions."""
    return events.cohort_case_ids(clean_tender_notices(spark, tables_dir))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated event of every tender, one per distinct source row and time column.

    Read from the staged events of stage one (written first when missing),
    whose 'unreadable' part is the quarantine of unreadable time text.
    """
    stored_events(spark, tables_dir)
    staged = read_staged(spark, tables_dir)
    return staged.where(F.col("kind") != "unreadable").select(*events.EVENT_COLUMNS)


def stage_one_paths(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> dict[str, str]:
    return {
        "events": staged_events_path(spark, tables_dir, settings),
        "log": workspace.table_path(spark, tables_dir, settings.table("event_log")),
        "case_ids": workspace.table_path(spark, tables_dir, settings.table("event_log_caseids")),
    }


def run_stage_one(spark: SparkSession, tables_dir: str, force: bool = False, settings: Settings = DEFAULT) -> str:
    """Build, sort and store the stage-one log and its case-id list.

    The staged events (with the time quarantine as their 'unreadable' part)
    are written first.  Returns the log's path.  A complete earlier run over
    the same input is reused unless ``force`` is set, which is how later
    stages resume.
    """
    paths = stage_one_paths(spark, tables_dir, settings)
    if not force and all(workspace.is_complete(spark, p) for p in paths.values()):
        return paths["log"]
    log = log_parts(spark, tables_dir, force, settings).log
    path = workspace.new_path(spark, tables_dir, settings.table("event_log"))
    write_event_log(log, path)
    stored = read_event_log(spark, path, dedup=False)
    write_delimited(stored.select("case_id"), workspace.new_path(spark, tables_dir, settings.table("event_log_caseids")))
    return path


def stored_log(
    spark: SparkSession, tables_dir: str, dedup: bool = False, settings: Settings = DEFAULT
) -> DataFrame:
    """The stored stage-one log (built first when missing), read with fixed types."""
    return read_event_log(spark, run_stage_one(spark, tables_dir, settings=settings), dedup=dedup)


def build_event_log(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stage one: the case-ordered event log of cohort tenders that start with a notice.

    Runs the whole stage (sorted log, case-id list and time quarantine are
    written to the shared folder) and returns the stored log.  Other
    ``settings`` give another cohort or other sources of events.
    """
    run_stage_one(spark, tables_dir, True, settings)
    return stored_log(spark, tables_dir, settings=settings)


def event_log_by_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one for a study with its own settings: the special sectors, contracts starting with the work."""
    return build_event_log(spark, tables_dir, SPECIAL_SECTORS)


def export_log_case_ids(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One case id per event of the final log, for the outside text search."""
    run_stage_one(spark, tables_dir, settings=settings)
    from tenderlog.sources.logstore import read_delimited

    return read_delimited(spark, stage_one_paths(spark, tables_dir, settings)["case_ids"])


def case_ids_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case id of the stage-one log once, also written as a one-column file."""
    ids = stored_log(spark, tables_dir).select("case_id").distinct()
    path = workspace.new_path(spark, tables_dir, "event_log_caseids_distinct")
    write_delimited(ids, path)
    from tenderlog.sources.logstore import read_delimited

    return read_delimited(spark, path)


def reload_event_log(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Store the stage-one log and read it back deduplicated, as later stages resume."""
    path = workspace.new_path(spark, tables_dir, settings.table("event_log_reload"))
    write_event_log(log_parts(spark, tables_dir, settings=settings).log, path)
    return read_event_log(spark, path, dedup=True)


def case_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: the case_len the log carries and the rows left after the region exclusion."""
    return stored_log(spark, tables_dir).groupBy("case_id").agg(
        F.max("case_len").alias("case_len"), F.count(F.lit(1)).alias("log_rows")
    )


def first_event_attributes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per kept case, the first non-null value of each attribute in case order, before filling."""
    return cases.first_event_values(log_parts(spark, tables_dir, settings=settings).kept_events)


def excluded_region_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cases that lost rows to the unclassified-region exclusion, and how many."""
    filled = log_parts(spark, tables_dir, settings=settings).filled
    is_excluded = F.col("sezione_regionale").isin(settings.excluded_regions)
    return (
        filled.groupBy("case_id")
        .agg(
            F.count_if(F.coalesce(is_excluded, F.lit(False))).alias("removed_rows"),
            F.max("case_len").alias("case_len"),
        )
        .where(F.col("removed_rows") > 0)
        .withColumn("kept_rows", F.col("case_len") - F.col("removed_rows"))
    )


def log_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the sorted stage-one log, numbered 1 to 5.

    A distributed top-k (``orderBy`` + ``limit``); the at most five rows are
    then numbered by sorting them in one small array, bounded by the limit.
    """
    log = stored_log(spark, tables_dir)
    cols = conform_log(log).columns
    top = log.orderBy(*cases.log_order()).limit(5)
    keyed = top.select(
        F.struct(
            F.col("case_id").alias("_c"),
            cases.order_struct().alias("_o"),
            F.struct(*cols).alias("_r"),
        ).alias("e")
    )
    numbered = keyed.agg(F.array_sort(F.collect_list("e")).alias("a")).select(
        F.posexplode("a").alias("pos", "e")
    )
    return numbered.select(
        (F.col("pos") + 1).cast("int").alias("row_no"),
        *[F.col("e._r").getField(c).alias(c) for c in cols],
    )
