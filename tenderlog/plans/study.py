"""A whole study in one run: all stages under its own settings, and a list of what they delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import workspace
from tenderlog.operators.profile import union_all
from tenderlog.plans import audits, stage_one, stage_three, stage_two
from tenderlog.settings import DEFAULT, SPECIAL_SECTORS, Settings


def run_study(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Run the three stages and the value profile, and return their outputs as stored, by name.

    The stages continue from the stored log. Outputs of other settings are kept apart.
    """
    store = lambda df, name: workspace.save(df, tables_dir, settings.table(f"study_{name}"))
    outputs = {"event_log": stage_one.build_event_log(spark, tables_dir, settings)}
    outputs["case_ids"] = stage_one.export_log_case_ids(spark, tables_dir, settings)
    outputs["first_events"] = store(stage_one.first_event_attributes(spark, tables_dir, settings), "first_events")
    outputs["excluded_regions"] = store(stage_one.excluded_region_events(spark, tables_dir, settings), "excluded_regions")
    outputs["listed_log"] = stage_two.select_listed_cases(spark, tables_dir, settings)
    splits = store(stage_three.split_by_type_threshold(spark, tables_dir, settings), "splits")
    outputs |= {side: splits.where(F.col("side") == side) for side in ("above", "below")}
    outputs["duration_stats"] = stage_three.duration_stats_by_type(spark, tables_dir, settings)
    outputs["value_shares"] = audits.value_frequencies(spark, tables_dir, settings)
    return outputs


def study_manifest(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct cases of each output; cases is null where an output is not by case."""
    sizes = []
    for name, df in outputs.items():
        cases = F.count_distinct("case_id") if "case_id" in df.columns else F.lit(None).cast("long")
        sizes.append(df.agg(F.count("*").alias("rows"), cases.alias("cases")).select(F.lit(name).alias("output"), "rows", "cases"))
    return union_all(sizes)


def study_by_settings(spark: SparkSession, tables_dir: str, settings: Settings = SPECIAL_SECTORS) -> DataFrame:
    """What the study of the special sectors delivers: each stored output with its rows and cases."""
    manifest = study_manifest(run_study(spark, tables_dir, settings))
    return workspace.save(manifest, tables_dir, settings.table("study_manifest"))
