"""Stage three: threshold splits of the listed-case log and case-duration statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.operators import durations, thresholds
from tenderlog.operators.cases import log_order
from tenderlog.plans.stage_one import stored_log
from tenderlog.plans.stage_two import listed_log
from tenderlog.settings import DEFAULT, Settings
from tenderlog.sources.catalogue import load_table
from tenderlog.sources.logstore import write_delimited

TYPE = "oggetto_principale_contratto"
REGION = "sezione_regionale"


def write_splits(splits: DataFrame, path: str, labels: list[str]) -> None:
    """One sorted log per (label, side): a folder per pair, rows sorted by case then time.

    A single job: rows are range-partitioned on the sort key and written
    with ``partitionBy``.  A side without rows gets a log without rows.
    """
    (
        splits.repartitionByRange("threshold_label", "side", "case_id", "event_timestamp")
        .sortWithinPartitions("threshold_label", "side", *log_order())
        .write.mode("overwrite")
        .partitionBy("threshold_label", "side")
        .parquet(path)
    )
    empty = splits.drop("threshold_label", "side").limit(0)
    for label in labels:
        for side in thresholds.SIDES:
            folder = f"{path}/threshold_label={label}/side={side}"
            if not workspace.exists(splits.sparkSession, folder):
                empty.write.parquet(folder)


def threshold_splits(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stage three as coded: every eligible row above or below each of three thresholds.

    Writes the six split logs and the statistics table next to them in the
    shared folder, and returns the splits as one DataFrame.
    """
    sub = listed_log(spark, tables_dir, settings)
    splits = thresholds.split_by_thresholds(sub, settings.split_regions, settings.thresholds)
    labels = [k for k, _ in settings.thresholds]
    base = workspace.new_path(spark, tables_dir, settings.table("threshold_splits"))
    write_splits(splits, f"{base}/logs", labels)
    write_delimited(duration_stats_by_type(spark, tables_dir, settings), f"{base}/stats_by_type")
    stored = spark.read.schema(splits.schema).parquet(f"{base}/logs").select("threshold_label", "side", *sub.columns)
    # The stage's report: rows, columns and cases of each of the six outputs.
    sizes = thresholds.split_sizes(stored, labels)
    write_delimited(sizes, f"{base}/split_sizes")
    return stored


def threshold_split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and cases of each of the six split outputs, as the job reports them."""
    splits = thresholds.split_by_thresholds(listed_log(spark, tables_dir))
    return thresholds.split_sizes(splits, [k for k, _ in preset.THRESHOLDS])


def split_by_type_threshold(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each eligible row against its own contract type's threshold (preset region spellings)."""
    sub = listed_log(spark, tables_dir, settings)
    splits = thresholds.split_by_type_threshold(sub, settings.split_regions, settings.type_thresholds)
    path = workspace.new_path(spark, tables_dir, settings.table("type_threshold_splits"))
    write_splits(splits, path, [k for k, _ in settings.type_thresholds])
    return splits


def split_by_type_threshold_normalized_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-type split with regions spelled as stage one cleans them."""
    return thresholds.split_by_type_threshold(
        listed_log(spark, tables_dir), regions=preset.SPLIT_REGIONS_NORMALIZED
    )


def _duration_table(durs: DataFrame, by: str, count_name: str) -> DataFrame:
    return durations.duration_stats(durs, by, count_name)


def duration_stats_by_type(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per contract type: listed cases and the mean, median and std of their durations in months.

    The table is computed once, stored, and also written as a ';'-separated
    file with a header line next to it in the shared folder.
    """
    durs = durations.case_durations(listed_log(spark, tables_dir, settings), TYPE)
    name = settings.table("duration_stats_by_type")
    stats = workspace.save(_duration_table(durs, TYPE, "case_len"), tables_dir, name)
    write_delimited(stats, workspace.new_path(spark, tables_dir, f"{name}_text"))
    return stats


def notice_case_durations_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract type, the duration statistics of every stage-one case (not only listed ones)."""
    durs = durations.case_durations(stored_log(spark, tables_dir, dedup=True), TYPE)
    return _duration_table(durs, TYPE, "case_len")


def duration_stats_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed-case duration statistics per regional section."""
    durs = durations.case_durations(listed_log(spark, tables_dir), REGION)
    return _duration_table(durs, REGION, "cases")


def duration_stats_by_authority_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed-case duration statistics per legal nature of the contracting authority.

    A case counts once for each legal nature among the authorities that any of
    its notices names.
    """
    code, nature = "cf_amministrazione_appaltante", "natura_giuridica_codice"
    notices = load_table(spark, tables_dir, preset.NOTICES).select(F.col(preset.CASE_COL).alias("case_id"), code)
    authorities = load_table(spark, tables_dir, "contracting_authorities").select(code, nature)
    units = durations.case_duration_units(listed_log(spark, tables_dir)).select("case_id", "units")
    pairs = notices.distinct().join(authorities.where(F.col(nature).isNotNull()), code)
    return _duration_table(pairs.select("case_id", nature).distinct().join(units, "case_id"), nature, "cases")


def case_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest event time of every listed case."""
    from tenderlog.operators.cases import case_bounds as bounds

    return bounds(listed_log(spark, tables_dir))


def case_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration in months of each listed case, once per contract type it carries."""
    durs = durations.case_durations(listed_log(spark, tables_dir), TYPE)
    return durs.select("case_id", TYPE, durations.months("units").alias("duration_months"))


def attach_case_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed-case row with its case's start, end and duration in months."""
    return durations.attach_case_bounds(listed_log(spark, tables_dir))


def describe_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of case durations over event rows, so long traces weigh more."""
    return durations.describe(attach_case_bounds(spark, tables_dir), "duration_months")


def nonpositive_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any listed case lasts zero months or less, and how many do."""
    per_case = durations.case_duration_units(listed_log(spark, tables_dir))
    return per_case.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("units") <= 0).alias("nonpositive_cases"),
    ).withColumn("any_nonpositive", F.col("nonpositive_cases") > 0)


def longest_cases_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest-running listed cases of each contract type."""
    durs = case_durations(spark, tables_dir)
    top = durations.top_k_per_group(
        durs, TYPE, [F.col("duration_months").desc(), F.col("case_id").asc()], 10
    )
    return top.select(TYPE, "rank_no", "case_id", "duration_months")


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile durations per contract type.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does
    not grow with the number of cases; ``accuracy`` bounds the rank error to
    ``n / accuracy``.
    """
    durs = case_durations(spark, tables_dir)
    q = F.percentile_approx("duration_months", [0.1, 0.5, 0.9], accuracy)
    return durs.groupBy(TYPE).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        TYPE,
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )
