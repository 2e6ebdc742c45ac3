"""Splitting a log above and below amount thresholds, within a region allow-list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog import preset

AMOUNT = "importo_lotto"
REGION = "sezione_regionale"
TYPE = "oggetto_principale_contratto"
SIDES = ("above", "below")


def eligible(regions: list[str], amount: str = AMOUNT, region: str = REGION) -> Column:
    """Region exactly in the allow-list and an amount that is a number (not null, not NaN)."""
    a = F.col(amount)
    return F.coalesce(F.col(region).isin(regions), F.lit(False)) & a.isNotNull() & ~F.isnan(a)


def side(amount: Column, threshold: Column) -> Column:
    """'above' when the amount exceeds the threshold, else 'below' (equal is below)."""
    return F.when(amount > threshold, F.lit("above")).otherwise(F.lit("below"))


def split_by_thresholds(
    log: DataFrame,
    regions: list[str] | None = None,
    thresholds: list[tuple[str, float]] | None = None,
) -> DataFrame:
    """Each eligible row once per threshold label, whatever its type, with its side.

    One scan: the labels are a literal array exploded next to each row.
    Columns: threshold_label, side, then the log's columns.
    """
    regions = preset.SPLIT_REGIONS if regions is None else regions
    thresholds = preset.THRESHOLDS if thresholds is None else thresholds
    labels = F.array(
        *[F.struct(F.lit(k).alias("label"), F.lit(float(v)).alias("amount")) for k, v in thresholds]
    )
    cols = log.columns
    return (
        log.where(eligible(regions))
        .select(F.explode(labels).alias("_t"), *cols)
        .select(
            F.col("_t.label").alias("threshold_label"),
            side(F.col(AMOUNT), F.col("_t.amount")).alias("side"),
            *cols,
        )
    )


def split_by_type_threshold(
    log: DataFrame,
    regions: list[str] | None = None,
    type_thresholds: list[tuple[str, float]] | None = None,
) -> DataFrame:
    """Each eligible row once, against its own contract type's threshold.

    Rows whose type has no threshold are not eligible.  The threshold table is
    a literal map, so no join is needed.
    """
    regions = preset.SPLIT_REGIONS if regions is None else regions
    type_thresholds = preset.TYPE_THRESHOLDS if type_thresholds is None else type_thresholds
    amounts = F.create_map(*[x for k, v in type_thresholds for x in (F.lit(k), F.lit(float(v)))])
    t = F.col(TYPE)
    keys = [k for k, _ in type_thresholds]
    cols = log.columns
    return log.where(eligible(regions) & F.coalesce(t.isin(keys), F.lit(False))).select(
        t.alias("threshold_label"),
        side(F.col(AMOUNT), F.element_at(amounts, t)).alias("side"),
        *cols,
    )


def split_sizes(
    splits: DataFrame, labels: list[str], sides: tuple[str, ...] = SIDES, cols_num: int = 11
) -> DataFrame:
    """Rows, columns and cases per (label, side), every pair present even when empty."""
    spark = splits.sparkSession
    pairs = spark.createDataFrame(
        [(lab, s) for lab in labels for s in sides], "threshold_label string, side string"
    )
    counts = splits.groupBy("threshold_label", "side").agg(
        F.count(F.lit(1)).alias("rows_num"), F.count_distinct("case_id").alias("cases")
    )
    return pairs.join(counts, ["threshold_label", "side"], "left").select(
        "threshold_label",
        "side",
        F.coalesce("rows_num", F.lit(0)).cast("long").alias("rows_num"),
        F.lit(cols_num).cast("long").alias("cols_num"),
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
    )
