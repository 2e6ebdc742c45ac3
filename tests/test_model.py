"""The duration model beats the mean-duration baseline on held-out completed tenders."""

from pyspark.sql import functions as F

from compare import data_dir
from tenderlog.plans.models import case_duration_model


def test_model_beats_baseline_on_held_out_cases(spark):
    scored = case_duration_model(spark, data_dir("sf0.01"))
    held = scored.where(F.col("role") == "held_out")
    err = held.agg(
        F.sqrt(F.avg((F.col("actual_months") - F.col("predicted_months")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("actual_months") - F.col("baseline_months")) ** 2)).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 50
    assert err.model < err.baseline
    assert scored.where(F.col("role") == "running").count() > 0
