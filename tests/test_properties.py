"""Properties: results do not depend on partitioning or row order; splits partition the eligible rows."""

from pyspark.sql import functions as F

from compare import assert_same, data_dir
from tenderlog import preset
from tenderlog.operators import thresholds
from tenderlog.plans import stage_one, stage_two
from tenderlog.sources.catalogue import load_catalogue


def test_stage_one_ignores_partitioning_and_row_order(spark):
    tables = load_catalogue(spark, data_dir("sf0.001"), preset.EVENT_TABLES)
    expected = stage_one.log_parts_of_tables(tables).log.toPandas()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = {
            name: df.repartition(5, F.rand(seed=7)).orderBy(F.rand(seed=11)) for name, df in tables.items()
        }
        assert_same(stage_one.log_parts_of_tables(shuffled).log, expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sides_partition_the_eligible_rows(spark):
    sub = stage_two.listed_log(spark, data_dir("sf0.01"))
    eligible = sub.where(thresholds.eligible(preset.SPLIT_REGIONS)).count()
    counts = {
        r.threshold_label: r["count"]
        for r in thresholds.split_by_thresholds(sub).groupBy("threshold_label").count().collect()
    }
    assert counts == {label: eligible for label, _ in preset.THRESHOLDS}


def test_deduplication_is_idempotent(spark):
    log = stage_one.stored_log(spark, data_dir("sf0.001"))
    once = log.dropDuplicates()
    assert_same(once.dropDuplicates(), once.toPandas())


def test_fill_never_changes_a_present_value(spark):
    parts = stage_one.log_parts(spark, data_dir("odd"))
    notices = F.col("event_name") == preset.START_ACTIVITY
    for a in preset.CASE_ATTRIBUTES:
        raw = parts.kept_events.where(notices & F.col(a).isNotNull()).select("case_id", "event_timestamp", a)
        filled = parts.filled.where(notices).select("case_id", "event_timestamp", a)
        assert raw.join(filled, ["case_id", "event_timestamp", a], "left_anti").count() == 0, a
