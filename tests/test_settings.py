"""Runs with other settings than the defaults: another cohort, other sources, other splits."""

import tempfile

import pytest

from catalogue_fixture import write_catalogue
from tenderlog import preset, workspace
from tenderlog.plans import analytics, stage_one, stage_three
from tenderlog.settings import Settings

# Invented notices: one tender a year, all else equal.
NOTICE = {
    "settore": "SETTORI ORDINARI", "cod_tipo_scelta_contraente": "1", "cod_modalita_realizzazione": "1",
    "sezione_regionale": "SEZIONE REGIONALE LAZIO", "oggetto_principale_contratto": "LAVORI", "importo_lotto": 100.0,
}
# Invented export files; the last record of the first one repeats its first.
EXPORTS = {
    "ECONOMIC_OPERATOR_1.csv": "cig;ruolo;tipo_soggetto\n1;A;X\n2;B;\n1;A;X\n",
    "ECONOMIC_OPERATOR_2.csv": "cig;ruolo;tipo_soggetto\r\n3;A;Y\r\n",
    "WORK_CATEGORY_1.csv": 'cig;descrizione\n1;"a;b"\n',
    "OTHER.csv": "cig;ruolo\n1;Z\n",
}


@pytest.fixture(scope="module")
def catalogue(spark):
    years = ["2014", "2015", "2020", "2021"]
    return write_catalogue(
        spark,
        tempfile.mkdtemp(prefix="settings-"),
        {
            "tender_notices": [NOTICE | {"cig": y, "data_pubblicazione": f"{y}-03-01", "anno_pubblicazione": y} for y in years],
            "awards": [{"cig": y, "id_aggiudicazione": 1, "data_aggiudicazione_definitiva": f"{y}-04-01"} for y in years],
            "ted_matches": [{"cig_ted": y, "ted_doc": "1"} for y in years],
            "csv_exports": [{"file_name": n, "body": b} for n, b in EXPORTS.items()],
        },
    )


def _events(log):
    return sorted((r.case_id, r.event_name) for r in log.collect())


def test_another_range_of_years_gives_another_log(spark, catalogue):
    both = ["TENDER_NOTICE", "AWARDS"]
    early = Settings(cohort=preset.COHORT_FILTERS | {"anno_pubblicazione": ["2014", "2015"]})
    assert _events(stage_one.build_event_log(spark, catalogue)) == sorted((y, e) for y in ("2020", "2021") for e in both)
    assert _events(stage_one.build_event_log(spark, catalogue, early)) == sorted((y, e) for y in ("2014", "2015") for e in both)
    assert _events(stage_one.stored_log(spark, catalogue)) == sorted((y, e) for y in ("2020", "2021") for e in both)


def test_other_event_sources(spark, catalogue):
    notices = Settings(event_sources=[s for s in preset.EVENT_SOURCES if s[0] == preset.NOTICES])
    assert _events(stage_one.build_event_log(spark, catalogue, notices)) == [("2020", "TENDER_NOTICE"), ("2021", "TENDER_NOTICE")]


@pytest.mark.parametrize(
    "settings",
    [
        Settings(event_sources=[*preset.EVENT_SOURCES, ("awards", "no_such_column", "X")]),
        Settings(event_sources=[*preset.EVENT_SOURCES, ("no_such_table", "data", "X")]),
        Settings(event_sources=preset.EVENT_SOURCES[1:]),
        Settings(cohort={"no_such_column": ["1"]}),
    ],
)
def test_settings_that_fit_no_table_are_refused(spark, catalogue, settings):
    with pytest.raises(ValueError):
        stage_one.build_event_log(spark, catalogue, settings)


def test_every_side_of_a_split_gets_a_log(spark, catalogue):
    low = Settings(thresholds=[("SMALL", 50.0)])
    splits = stage_three.threshold_splits(spark, catalogue, low)
    assert {(r.threshold_label, r.side) for r in splits.collect()} == {("SMALL", "above")}
    logs = f"{workspace.table_path(spark, catalogue, low.table('threshold_splits'))}/logs/threshold_label=SMALL"
    assert spark.read.parquet(f"{logs}/side=below").count() == 0
    assert spark.read.parquet(f"{logs}/side=above").count() == 4


def test_variants_of_equal_cases_are_counted_together(spark, catalogue):
    rows = analytics.trace_variants(spark, catalogue).collect()
    assert [tuple(r) for r in rows] == [(["TENDER_NOTICE", "AWARDS"], 2, 2)]
