"""Stage two: keep the cases of the stored log whose ids an outside text search
found in EU journal notices, and reports on that selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.operators import cases
from tenderlog.operators.mentions import mentioned_ids
from tenderlog.plans.stage_one import stored_log
from tenderlog.settings import DEFAULT, Settings
from tenderlog.sources.catalogue import load_table
from tenderlog.sources.logstore import read_event_log, write_delimited, write_event_log

ID_TABLE = "ted_matches"
ID_COL = "cig_ted"


def listed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outside id list as delivered: ids as text, repeats kept."""
    return load_table(spark, tables_dir, ID_TABLE)


def run_stage_two(spark: SparkSession, tables_dir: str, force: bool = False, settings: Settings = DEFAULT) -> str:
    """Write the sorted sub-log to the shared folder and return its path."""
    path = workspace.table_path(spark, tables_dir, settings.table("event_log_listed"))
    if not force and workspace.is_complete(spark, path):
        return path
    path = workspace.new_path(spark, tables_dir, settings.table("event_log_listed"))
    log = stored_log(spark, tables_dir, True, settings)
    sub = cases.filter_by_case_ids(log, listed_ids(spark, tables_dir), ID_COL)
    write_event_log(sub, path)
    # The stage's report: rows and distinct cases kept, next to the sub-log.
    stored = read_event_log(spark, path, dedup=False)
    write_delimited(
        stored.agg(F.count(F.lit(1)).alias("rows_num"), F.count_distinct("case_id").alias("cases")),
        f"{path}_report",
    )
    return path


def listed_log(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stored sub-log, distinct rows, with the fixed log types."""
    return read_event_log(spark, run_stage_two(spark, tables_dir, settings=settings), dedup=False)


def select_listed_cases(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stage two: distinct log rows whose case id equals a listed id exactly.

    Runs the stage (the sorted sub-log is written to the shared folder) and
    returns the stored sub-log.
    """
    return read_event_log(spark, run_stage_two(spark, tables_dir, True, settings), dedup=False)


def listed_case_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct cases of the sub-log, the figures stage two reports."""
    sub = read_event_log(spark, run_stage_two(spark, tables_dir), dedup=False)
    return sub.agg(
        F.count(F.lit(1)).alias("rows_num"), F.count_distinct("case_id").alias("cases")
    )


def case_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last activity of each listed case in case order."""
    return cases.case_endpoints(listed_log(spark, tables_dir))


def endpoint_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed cases per (first activity, last activity) pair."""
    return case_endpoints(spark, tables_dir).groupBy("first_event", "last_event").agg(
        F.count(F.lit(1)).alias("cases")
    )


def endpoint_filtered_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cases of the stored log that start with a notice and end with completion."""
    return cases.filter_endpoints(
        stored_log(spark, tables_dir, dedup=True), preset.START_ACTIVITY, preset.END_ACTIVITY
    )


def ted_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the outside id list and the stage-one log, as one row of counts.

    A full outer join of the two distinct id sets; both sides are
    aggregated first, so the join sees each id once.
    """
    ids = listed_ids(spark, tables_dir).select(F.col(ID_COL).alias("id")).distinct()
    log_ids = stored_log(spark, tables_dir).select(F.col("case_id").alias("id")).distinct()
    both = ids.withColumn("listed", F.lit(True)).join(
        log_ids.withColumn("in_log", F.lit(True)), "id", "full_outer"
    )
    listed = F.coalesce(F.col("listed"), F.lit(False))
    in_log = F.coalesce(F.col("in_log"), F.lit(False))
    return both.agg(
        F.count_if(listed).alias("listed_ids"),
        F.count_if(listed & in_log).alias("listed_in_log"),
        F.count_if(listed & ~in_log).alias("listed_not_in_log"),
        F.count_if(in_log).alias("log_cases"),
        F.count_if(in_log & ~listed).alias("log_cases_not_listed"),
    )


def unmatched_listed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids that match no case of the log, with their rows, notice presence and notices found."""
    ids = listed_ids(spark, tables_dir)
    log_ids = stored_log(spark, tables_dir).select(F.col("case_id").alias(ID_COL))
    notice_ids = (
        load_table(spark, tables_dir, preset.NOTICES)
        .select(F.col(preset.CASE_COL).alias(ID_COL))
        .distinct()
        .withColumn("in_notices", F.lit(True))
    )
    per_id = ids.groupBy(ID_COL).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("ted_doc").alias("ted_docs")
    )
    return (
        per_id.join(log_ids, ID_COL, "left_anti")
        .join(notice_ids, ID_COL, "left")
        .select(
            ID_COL,
            "occurrences",
            F.coalesce("in_notices", F.lit(False)).alias("in_notices"),
            "ted_docs",
        )
    )


def log_region_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional sections of the sub-log with rows, cases and allow-list membership."""
    region = F.col("sezione_regionale")
    return (
        listed_log(spark, tables_dir)
        .groupBy("sezione_regionale")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("case_id").alias("cases"))
        .withColumn("in_allow_list", F.coalesce(region.isin(preset.SPLIT_REGIONS), F.lit(False)))
    )


def search_journal_texts(spark: SparkSession, tables_dir: str, texts: DataFrame) -> DataFrame:
    """Find the tenders of the log in journal notices (ted_doc, text): the id list that stage two selects by.

    The texts are stored before the search, and the list after it, in the columns
    of ``ted_matches``.
    """
    texts = workspace.save(texts.select("ted_doc", "text"), tables_dir, "journal_texts")
    found = mentioned_ids(texts, "text", "ted_doc", stored_log(spark, tables_dir), "case_id")
    return workspace.save(found.select(F.col("case_id").alias(ID_COL), "ted_doc"), tables_dir, "journal_id_list")
