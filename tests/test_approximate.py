"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from tenderlog.plans import analytics, stage_one, stage_three


def test_sketch_path_of_distinct_cases_is_within_five_percent(spark):
    tables = data_dir("sf0.01")
    approx = {
        r.sezione_regionale: r.approx_cases
        for r in analytics.approx_distinct_cases_by_region(spark, tables).collect()
    }
    exact = {
        r[0]: r[1]
        for r in stage_one.stored_log(spark, tables)
        .where(F.col("sezione_regionale").isNotNull())
        .groupBy("sezione_regionale")
        .agg(F.count_distinct("case_id"))
        .collect()
    }
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n, (region, approx[region], n)


def test_small_regions_are_exact(spark):
    tables = data_dir("sf0.01")
    got = {r[0]: r[1] for r in analytics.approx_distinct_cases_by_region(spark, tables).collect()}
    exact = {
        r[0]: r[1]
        for r in stage_one.stored_log(spark, tables)
        .where(F.col("sezione_regionale").isNotNull())
        .groupBy("sezione_regionale")
        .agg(F.count_distinct("case_id"))
        .collect()
    }
    for region, n in exact.items():
        if n <= 100:
            assert got[region] == n


def test_duration_deciles_are_within_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    durs = stage_three.case_durations(spark, tables).collect()
    by_type = {}
    for r in durs:
        by_type.setdefault(r.oggetto_principale_contratto, []).append(r.duration_months)
    for row in stage_three.approx_duration_quantiles(spark, tables).collect():
        values = sorted(by_type[row.oggetto_principale_contratto])
        n = len(values)
        assert row.n == n
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate must be one of the durations"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
