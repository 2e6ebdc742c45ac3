"""Reviews of contracts: delays of completion, and how far authorities depend on few suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.functions import parse_event_time
from tenderlog.operators.intervals import covered_time
from tenderlog.plans.exports import parsed_exports
from tenderlog.sources import csv_exports
from tenderlog.sources.catalogue import load_table

AUTHORITY = "cf_amministrazione_appaltante"
DAY = 86400e6


def completion_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per completed contract: days behind its planned end, those it was suspended, and the rest.

    Suspensions that overlap count once, and an open one runs until completion.
    Those that are unreadable, or end before they start, are left out.
    """
    cig = preset.CASE_COL
    latest = lambda table, column, name: (
        load_table(spark, tables_dir, table).groupBy(cig).agg(F.max(parse_event_time(column)).alias(name)).where(F.col(name).isNotNull())
    )
    ends = latest("contract_starts", "data_termine_contrattuale", "planned_end").join(
        latest("contract_ends", "data_effettiva_ultimazione", "completed"), cig
    )
    ends = workspace.save(ends, tables_dir, "completed_contracts")
    start, resumed = parse_event_time("data_sospensione"), parse_event_time("data_ripresa")
    open_end = F.when(F.col("data_ripresa").isNull(), F.lit("9999-12-31").cast("timestamp_ntz"))
    runs = load_table(spark, tables_dir, "suspensions").select(cig, start.alias("start"), F.coalesce(resumed, open_end).alias("end"))
    # Of suspensions that start together the longest counts, which leaves few rows of a tender to join.
    runs = runs.where("start <= end").groupBy(cig, "start").agg(F.max("end").alias("end"))
    runs = runs.join(ends.select(cig, "completed"), cig).where("start < completed").withColumn("end", F.least("end", "completed"))
    found = ends.join(covered_time(runs, cig, "start", "end"), cig, "left")
    delay = F.timestamp_diff("MICROSECOND", F.col("planned_end"), F.col("completed"))
    suspended = F.coalesce("covered", F.lit(0))
    return found.select(
        cig, "planned_end", "completed",
        (delay / DAY).alias("delay_days"), (suspended / DAY).alias("suspended_days"), ((delay - suspended) / DAY).alias("unexplained_days"),
    )


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contracting authority: its tenders and operators, the most frequent one, and how concentrated they are.

    A link is an authority, an operator and a tender of both, whatever the number
    of records. ``concentration`` is the sum of the operators' squared shares of links.
    """
    exported = csv_exports.records(parsed_exports(spark, tables_dir)).where(F.col("source").startswith("ECONOMIC_OPERATOR"))
    field = lambda name: F.try_element_at("fields", F.lit(name)).alias(name)
    operators = exported.select(field("cig"), field("codice_fiscale")).dropna().distinct()
    notices = load_table(spark, tables_dir, preset.NOTICES).select("cig", AUTHORITY).dropna().distinct()
    links = workspace.save(notices.join(operators, "cig"), tables_dir, "supplier_links")
    tenders = links.select(AUTHORITY, "cig").distinct().groupBy(AUTHORITY).agg(F.count("*").alias("tenders"))
    n = F.col("n")
    shares = links.groupBy(AUTHORITY, "codice_fiscale").agg(F.count("*").alias("n")).groupBy(AUTHORITY).agg(
        F.count("*").alias("operators"),
        F.min(F.struct(-n, F.col("codice_fiscale").alias("operator")))["operator"].alias("top_operator"),
        (F.max(n) / F.sum(n)).alias("top_share"),
        (F.sum(n.cast("double") * n) / F.sum(n) / F.sum(n)).alias("concentration"),
    )
    return tenders.join(shares, AUTHORITY).select(AUTHORITY, "tenders", "operators", "top_operator", "top_share", "concentration")
