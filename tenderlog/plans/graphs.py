"""Framework agreements: chains of lots that name a parent agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset
from tenderlog.operators.graph import resolve_roots
from tenderlog.plans.stage_one import clean_tender_notices
from tenderlog.sources.catalogue import load_table
from tenderlog.workspace import shared_dir

PARENT_COL = "cig_accordo_quadro"


def agreement_parents(notices: DataFrame) -> DataFrame:
    """Per lot, its parent: the least non-null agreement id it names other than itself."""
    cig, parent = F.col(preset.CASE_COL), F.col(PARENT_COL)
    return (
        notices.where(parent.isNotNull() & (parent != cig))
        .groupBy(cig.alias("node"))
        .agg(F.min(parent).alias("parent"))
    )


def framework_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each lot with a parent agreement: its root agreement, chain length and cycle flag."""
    shared_dir(spark)
    parents = agreement_parents(load_table(spark, tables_dir, preset.NOTICES))
    return resolve_roots(parents).select(
        F.col("node").alias("cig"), F.col("root").alias("root_cig"), "depth", "in_cycle"
    )


def framework_agreement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root agreement: lots under it through chains, deepest chain and total lot amount."""
    roots = framework_roots(spark, tables_dir).where(F.col("root_cig").isNotNull())
    amounts = clean_tender_notices(spark, tables_dir).groupBy(preset.CASE_COL).agg(
        F.max("importo_lotto").alias("amount")
    )
    return (
        roots.join(amounts, "cig", "left")
        .groupBy("root_cig")
        .agg(
            F.count_distinct("cig").alias("lots"),
            F.max("depth").alias("max_depth"),
            F.sum("amount").alias("amount_sum"),
        )
    )
