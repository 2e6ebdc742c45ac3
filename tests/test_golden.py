"""The golden fixture: a hand-built catalogue whose stage results were derived by hand."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from catalogue_fixture import write_catalogue
from tenderlog.plans import analytics, stage_one, stage_three, stage_two

# Invented notices, awards and completions; each case pins one rule of the jobs.
NOTICE_ROWS = [
    ("001", "2020-01-31", "SETTORI ORDINARI", None, "1", "1", "2020", "03111000-2", "SEZIONE REGIONALE LAZIO", "LAVORI", 6000000.0),
    ("001", "2020-01-31", "SETTORI ORDINARI", None, "1", "1", "2020", "03111000-2", "SEZIONE REGIONALE LAZIO", "LAVORI", 6000000.0),
    ("002", "2021-01-15", "SETTORI ORDINARI", None, "24", "11", "2021", "72000000-5", "SEZIONE REGIONALE  PIEMONTE", "SERVIZI", 215000.0),
    ("003", "2021-02-28", "SETTORI ORDINARI", None, "4", "7", "2021", None, "SEZIONE REGIONALE PROVINCIA AUTONOMA DI TRENTO", "SERVIZI", 300000.0),
    ("004", "2021-01-01", "SETTORI ORDINARI", None, "1", "1", "2021", "33600000-6", None, "FORNITURE", 1000.0),
    ("005", "2021-06-01", "SETTORI ORDINARI", None, "1", "1", "2021", "33600000-6", "SEZIONE REGIONALE LAZIO", "FORNITURE", 1000.0),
    ("006", "2021-01-01", "SETTORI ORDINARI", None, "1", "1", "2021", "33600000-6", "NON CLASSIFICATO", "FORNITURE", 1000.0),
    ("007", "2021-01-01", "SETTORI SPECIALI", None, "1", "1", "2021", "33600000-6", "SEZIONE REGIONALE LAZIO", "FORNITURE", 1000.0),
    ("008", "2021-01-01", "SETTORI ORDINARI", "001", "1", "1", "2021", "33600000-6", "SEZIONE REGIONALE LAZIO", "FORNITURE", 1000.0),
    ("009", None, "SETTORI ORDINARI", None, "1", "1", "2021", "33600000-6", "SEZIONE REGIONALE LAZIO", "FORNITURE", 1000.0),
    ("010", "2021-01-01", "SETTORI ORDINARI", None, "1", "1", "2021", None, "SEZIONE REGIONALE LAZIO", "FORNITURE", 100000.0),
    ("010", "2021-03-01", "SETTORI ORDINARI", None, "1", "1", "2021", "30200000-1", "SEZIONE REGIONALE LAZIO", "FORNITURE", 400000.0),
    ("011", "2021-01-01", "SETTORI ORDINARI", None, "1", "1", "2021", "45000000-7", "SEZIONE REGIONALE CENTRALE", "LAVORI", 9000000.0),
    ("012", "2021-01-01", "SETTORI ORDINARI", None, "1", "1", "2021", "72000000-5", "SEZIONE REGIONALE VENETO", "SERVIZI", None),
    ("013", "2021-01-01", "SETTORI ORDINARI", None, "1", "1", "2021", "72000000-5", "SEZIONE REGIONALE VENETO", "SERVIZI", 1000.0),
]
NOTICE_COLS = [
    "cig", "data_pubblicazione", "settore", "cig_accordo_quadro", "cod_tipo_scelta_contraente",
    "cod_modalita_realizzazione", "anno_pubblicazione", "cod_cpv", "sezione_regionale",
    "oggetto_principale_contratto", "importo_lotto",
]
AWARD_ROWS = [
    ("001", 1, "2020-02-10"), ("001", 2, "2020-02-10"), ("002", 3, "2021-02-01"), ("004", 4, "2021-01-01"),
    ("005", 5, "2021-05-01"), ("009", 6, "2021-02-01"), ("010", 7, "2021-02-01"), ("012", 8, None),
    ("999", 9, "2021-01-01"),
]
END_ROWS = [("001", "2020-02-29"), ("002", "2021-03-10"), ("003", "2021-03-31"), ("010", "2021-04-01")]
LISTED = ["001", "001", "002", "003", "004", "010", "011", "012", "777"]


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    return write_catalogue(
        spark,
        folder,
        {
            "tender_notices": [dict(zip(NOTICE_COLS, r)) for r in NOTICE_ROWS],
            "awards": [
                {"cig": c, "id_aggiudicazione": i, "data_aggiudicazione_definitiva": d} for c, i, d in AWARD_ROWS
            ],
            "contract_ends": [{"cig": c, "data_effettiva_ultimazione": d} for c, d in END_ROWS],
            "ted_matches": [{"cig_ted": c, "ted_doc": f"2021/S 001-{i:06d}"} for i, c in enumerate(LISTED)],
        },
    )


def _per_case(df):
    return {r[0]: r[1] for r in df.groupBy("case_id").count().collect()}


def test_stage_one(spark, golden):
    log = stage_one.build_event_log(spark, golden)
    assert log.count() == 18
    assert _per_case(log) == {"001": 4, "002": 3, "003": 2, "004": 2, "010": 4, "011": 1, "012": 1, "013": 1}
    lens = {r.case_id: r.case_len for r in log.select("case_id", "case_len").distinct().collect()}
    assert lens == {"001": 4, "002": 3, "003": 2, "004": 2, "010": 4, "011": 1, "012": 1, "013": 1}
    c010 = log.where("case_id = '010'").orderBy("event_timestamp", "importo_lotto").collect()
    assert [r.importo_lotto for r in c010] == [100000.0, 100000.0, 400000.0, 400000.0]
    assert {r.cpv_division for r in c010} == {"30"}
    assert {r.sezione_regionale for r in log.where("case_id = '002'").collect()} == {"PIEMONTE"}
    assert {r.sezione_regionale for r in log.where("case_id = '003'").collect()} == {"PA TRENTO"}
    assert log.where("case_id = '004'").orderBy("event_timestamp").first().event_name == "TENDER_NOTICE"


def test_steps_are_put_in_order_without_attributes(spark, golden):
    steps = analytics.indexed_steps(spark, golden)
    assert set(steps.columns) == {"case_id", "event_name", "event_timestamp", "event_index"}
    columns = ["case_id", "event_index", "event_name", "event_timestamp"]
    found = sorted(map(tuple, steps.select(columns).collect()))
    assert found and found == sorted(map(tuple, analytics.indexed_log(spark, golden).select(columns).collect()))


def test_stage_two(spark, golden):
    sub = stage_two.select_listed_cases(spark, golden)
    assert sub.count() == 16
    assert sub.select("case_id").distinct().count() == 7
    assert sub.where("case_id = '001'").select("case_len").distinct().first()[0] == 4
    kept = {r[0] for r in stage_two.endpoint_filtered_log(spark, golden).select("case_id").distinct().collect()}
    assert kept == {"001", "002", "003", "010"}


def test_threshold_splits(spark, golden):
    splits = stage_three.threshold_splits(spark, golden)
    got = {(r[0], r[1]): r[2] for r in splits.groupBy("threshold_label", "side").count().collect()}
    assert got == {
        ("LAVORI", "above"): 3, ("LAVORI", "below"): 7,
        ("SERVIZI", "above"): 5, ("SERVIZI", "below"): 5,
        ("FORNITURE", "above"): 5, ("FORNITURE", "below"): 5,
    }
    by_type = stage_three.split_by_type_threshold(spark, golden)
    got = {(r[0], r[1]): r[2] for r in by_type.groupBy("threshold_label", "side").count().collect()}
    assert got == {("W", "above"): 3, ("S", "below"): 3, ("U", "above"): 2, ("U", "below"): 2}
    normalized = stage_three.split_by_type_threshold_normalized_regions(spark, golden)
    assert normalized.where("threshold_label = 'S' AND side = 'above'").count() == 2


def test_duration_statistics(spark, golden):
    stats = {r[0]: tuple(r[1:]) for r in stage_three.duration_stats_by_type(spark, golden).collect()}
    assert stats == {"S": (3, 0.96, 1.1, 0.89), "U": (2, 1.5, 1.5, 2.12), "W": (2, 0.5, 0.5, 0.71)}
    durations = {
        (r.case_id, r.oggetto_principale_contratto): r.duration_months
        for r in stage_three.case_durations(spark, golden).collect()
    }
    assert math.isclose(durations[("002", "S")], 1 + 23 / 30)
    assert math.isclose(durations[("003", "S")], 1.1)
    assert durations[("010", "U")] == 3.0


def test_split_sizes_report_every_pair(spark, golden):
    sizes = stage_three.threshold_split_sizes(spark, golden)
    assert sizes.count() == 6
    assert sizes.where(F.col("cols_num") != 11).count() == 0


def test_stage_one_quarantine_holds_every_unreadable_time(spark):
    from compare import data_dir
    from tenderlog.operators import events

    tables = data_dir("odd")
    got = sorted(tuple(r) for r in stage_one.unreadable_time_rows(spark, tables).collect())
    want = sorted(tuple(r) for r in events.unreadable_times(stage_one.distinct_sources(spark, tables)).collect())
    assert got == want and got
