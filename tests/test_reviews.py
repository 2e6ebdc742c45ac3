"""Reviews of the log against reference SQL on odd rows, brute force and logs of other catalogues."""

import datetime as dt
import random
import tempfile
from collections import Counter
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catalogue_fixture import SCHEMAS, write_catalogue
from compare import assert_same, data_dir, duckdb_result
from queries import job
from tenderlog.operators.quantiles import exact_medians
from tenderlog.operators.trailing import trailing_sums
from tenderlog.plans import reviews, stage_one
from tenderlog.plans.reference_sql import reference_sql
from tenderlog.sources.logstore import LOG_SCHEMA


@pytest.mark.parametrize(
    "name", ["threshold_splitting_lots", "running_tenders_by_month", "tender_overview", "threshold_process_comparison"]
)
def test_reference_on_odd_rows(spark, name):
    tables = data_dir("odd")
    assert_same(job(name)(spark, tables), duckdb_result(tables, reference_sql(name)))


def test_trailing_sums_equal_brute_force(spark):
    draw = random.Random(3)
    start = dt.datetime(2020, 1, 1)
    # Made-up lots: one group holds most, times repeat, and some lie exactly 30 days apart.
    times = [start + dt.timedelta(days=draw.randint(0, 90), hours=draw.choice([0, 0, 0, 7, 23])) for _ in range(600)]
    rows = [("hot" if i % 10 else f"g{i % 3}", t, float(draw.randint(1, 50))) for i, t in enumerate(times)]
    found = trailing_sums(spark.createDataFrame(rows, "g string, t timestamp_ntz, a double"), ["g"], "t", "a", 30)
    got = {(r["g"], r["t"]): (r["window_rows"], r["window_sum"]) for r in found.collect()}
    assert set(got) == {(g, t) for g, t, _ in rows}
    for (g, t), value in got.items():
        own = [a for h, u, a in rows if h == g and t - dt.timedelta(days=30) <= u <= t]
        assert value == (len(own), sum(own))


def test_medians_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(None if i % 50 == 0 else "hot" if i % 5 else f"g{i % 7}", draw.choice([None, draw.random(), float(i % 9)])) for i in range(900)]
    found = exact_medians(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", "m").collect()
    groups = {g for g, _ in rows}
    assert {r["g"]: r["m"] for r in found} == {g: median([x for h, x in rows if h == g and x is not None]) for g in groups}


def test_changes_since_a_release_equal_two_separate_logs(spark):
    """Both logs by reference SQL over their own catalogue, compared row by row."""
    tables, release = data_dir("sf0.001"), dt.datetime(2023, 1, 1)
    logs = []
    for earlier in (True, False):
        folder = tables
        if earlier:
            rows = {t: pq.read_table(f"{tables}/{t}.parquet").to_pylist() for t in SCHEMAS if "data_inserimento" in SCHEMAS[t]}
            rows = {t: [r for r in own if r["data_inserimento"].replace(tzinfo=None) < release] for t, own in rows.items()}
            folder = write_catalogue(spark, tempfile.mkdtemp(prefix="release-"), rows)
        log = duckdb_result(folder, reference_sql("build_event_log"))
        cases = {}
        for row in log.itertuples(index=False):
            cases.setdefault(row[0], Counter())[str(tuple(row))] += 1
        logs.append(cases)
    wanted = set()
    for case in {*logs[0], *logs[1]}:
        old, new = (log.get(case, Counter()) for log in logs)
        if old != new:
            status = "added" if not old else "removed" if not new else "changed"
            wanted.add((case, status, old.total(), new.total()))
    assert {tuple(r) for r in reviews.log_release_diff(spark, tables).collect()} == wanted
    assert wanted


def test_logs_are_compared_as_multisets(spark):
    schema = "case_id string, event_name string, event_timestamp timestamp_ntz, importo_lotto double"
    day = dt.datetime(2021, 1, 1)
    row = lambda case, event, amount=None: (case, event, day, amount)
    old = [row("same", "A"), row("same", "A"), row("gone", "A"), row("equal", "A"), row("equal", "B"), row("twice", "A"), row("twice", "B")]
    new = [row("same", "A"), row("same", "A"), row("new", "A", 1.0), row("equal", "A"), row("equal", "B", 1.0)]
    new += [row("twice", "A"), row("twice", "A"), row("twice", "B")]
    log = lambda rows: spark.createDataFrame(rows, schema).withColumns({c: F.lit(None) for c in LOG_SCHEMA.names if c not in schema})
    found = {tuple(r) for r in reviews.compare_logs(log(old), log(new)).collect()}
    assert found == {("gone", "removed", 1, 0), ("new", "added", 0, 1), ("equal", "changed", 2, 2), ("twice", "changed", 2, 3)}


def test_log_of_the_special_sectors(spark):
    notice = {"data_pubblicazione": "2024-01-01", "settore": "SETTORI SPECIALI", "anno_pubblicazione": "2024"}
    catalogue = write_catalogue(
        spark,
        tempfile.mkdtemp(prefix="special-"),
        {
            "tender_notices": [
                {"cig": "A", **notice, "cig_accordo_quadro": "X"},
                {"cig": "B", **notice, "settore": "SETTORI ORDINARI"},
                {"cig": "C", **notice, "anno_pubblicazione": "2017"},
            ],
            "contract_starts": [{"cig": "A", "data_stipula_contratto": "2024-02-01", "data_inizio_effettiva": "2024-03-01"}],
        },
    )
    rows = stage_one.event_log_by_settings(spark, catalogue).orderBy("event_timestamp").collect()
    assert [(r["case_id"], r["event_name"], r["accordo_quadro"], r["case_len"]) for r in rows] == [
        ("A", "TENDER_NOTICE", "1", 2),
        ("A", "CONTRACT_START", "1", 2),
    ]
    assert rows[1]["event_timestamp"] == dt.datetime(2024, 3, 1)
