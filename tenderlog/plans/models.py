"""Predicting how many months a tender will last from its notice attributes.

Completed tenders (those whose stage-one history holds a contract end) are
the examples: features are the attributes of the case's first row and the
label is its duration in months.  A gradient-boosted tree regressor from
Spark ML is trained on a deterministic share of them, scored on the held-out
rest against the mean-duration baseline, and applied to running tenders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset, workspace
from tenderlog.functions import duration_units
from tenderlog.operators import cases
from tenderlog.operators.durations import months
from tenderlog.plans.stage_one import stored_log

CATEGORICAL = [
    "oggetto_principale_contratto",
    "sezione_regionale",
    "cod_tipo_scelta_contraente",
    "cod_modalita_realizzazione",
    "cpv_division",
]
HOLD_OUT_PERCENT = 20


def case_examples(log: DataFrame) -> DataFrame:
    """One row per case: first-row attributes, log amount, completion flag and duration."""
    time = F.col("event_timestamp")
    found = cases.first_row_values(
        log.where(F.col("case_id").isNotNull()),
        CATEGORICAL + ["importo_lotto", "event_timestamp"],
        least={"start_time": time},
        greatest={"end_time": time, "completed": F.col("event_name") == preset.END_ACTIVITY},
    )
    amount = F.col("importo_lotto")
    return (
        found.withColumn("duration_months", months(duration_units("start_time", "end_time")))
        .drop("start_time", "end_time")
        .withColumn("log_amount", F.log1p(F.when(amount > 0, amount).otherwise(F.lit(0.0))))
        .withColumn("notice_year", F.year("event_timestamp").cast("double"))
        .withColumn("bucket", F.pmod(F.xxhash64("case_id"), F.lit(100)))
    )


def duration_pipeline() -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    vec = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["log_amount", "notice_year"],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTRegressor(labelCol="duration_months", featuresCol="features", maxIter=30, maxDepth=4, seed=7)
    return Pipeline(stages=[*idx, enc, vec, gbt])


def case_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted months per tender: held-out completed tenders (with actuals) and running ones.

    Columns: case_id, role ('held_out' or 'running'), actual_months (null
    when running), predicted_months, baseline_months (mean of the training
    durations).  Without a completed tender to learn from, both are null.
    """
    # Stored rather than cached: read back, the examples are split by file
    # size (few partitions for a small catalogue, many for a large one), and
    # every boosting pass reads them instead of recomputing the log joins.
    examples = workspace.save(case_examples(stored_log(spark, tables_dir)), tables_dir, "duration_model_examples")
    completed = examples.where(F.col("completed"))
    train = completed.where(F.col("bucket") >= HOLD_OUT_PERCENT)
    baseline = train.agg(F.avg("duration_months")).first()[0]
    wanted = examples.where(~F.col("completed") | (F.col("bucket") < HOLD_OUT_PERCENT))
    if baseline is None:
        scored = wanted.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = duration_pipeline().fit(train).transform(wanted)
    return scored.select(
        "case_id",
        F.when(F.col("completed"), F.lit("held_out")).otherwise(F.lit("running")).alias("role"),
        F.when(F.col("completed"), F.col("duration_months")).alias("actual_months"),
        F.col("prediction").alias("predicted_months"),
        F.lit(baseline).cast("double").alias("baseline_months"),
    )
