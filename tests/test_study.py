"""A study delivers what the jobs of its stages return under the same settings."""

import tempfile

import pytest

from catalogue_fixture import write_catalogue
from compare import data_dir
from tenderlog import preset
from tenderlog.plans import audits, stage_one, stage_three, stage_two, study
from tenderlog.settings import DEFAULT, SPECIAL_SECTORS, Settings


def sizes(manifest):
    return {r["output"]: (r["rows"], r["cases"]) for r in manifest.collect()}


@pytest.mark.parametrize("settings", [DEFAULT, SPECIAL_SECTORS])
def test_outputs_are_those_of_their_jobs(spark, settings):
    tables = data_dir("sf0.001")
    found = sizes(study.study_by_settings(spark, tables, settings))
    own = (spark, tables) if settings == DEFAULT else (spark, tables, settings)
    splits = stage_three.split_by_type_threshold(*own)
    want = {
        "event_log": stage_one.build_event_log(*own),
        "case_ids": stage_one.export_log_case_ids(*own),
        "first_events": stage_one.first_event_attributes(*own),
        "excluded_regions": stage_one.excluded_region_events(*own),
        "listed_log": stage_two.select_listed_cases(*own),
        "above": splits.where("side = 'above'"),
        "below": splits.where("side = 'below'"),
        "duration_stats": stage_three.duration_stats_by_type(*own),
        "value_shares": audits.value_frequencies(*own),
    }
    assert found == {k: (v.count(), v.select("case_id").distinct().count() if "case_id" in v.columns else None) for k, v in want.items()}
    assert found["event_log"][0] > 0


def test_outputs_without_rows_stay_in_the_list(spark):
    tables = write_catalogue(spark, tempfile.mkdtemp(prefix="study-"), {})
    found = sizes(study.study_by_settings(spark, tables))
    assert len(found) == 9 and {rows for rows, _ in found.values()} == {0}


def test_profiled_columns_are_settings(spark):
    notice = {"cig": "1", "data_pubblicazione": "2020-01-01"}
    tables = write_catalogue(spark, tempfile.mkdtemp(prefix="study-"), {
        "tender_notices": [notice | {"cod_cpv": c, "stato": s} for c, s in [("a", "x"), ("a", "y"), ("b", "z"), (None, "z")]],
    })
    rows = audits.value_frequencies(spark, tables, Settings(profiled={preset.NOTICES: ["cod_cpv"]}))
    assert sorted(tuple(r)[-3:] for r in rows.select("Column", "Value", "Frequency (%)").collect()) == [("cod_cpv", "a", 66.67), ("cod_cpv", "b", 33.33)]


@pytest.mark.parametrize("profiled", [{"no_such_table": ["cig"]}, {preset.NOTICES: ["no_such_column"]}])
def test_unknown_profiled_columns_are_refused(spark, profiled):
    with pytest.raises(ValueError):
        study.run_study(spark, data_dir("sf0.001"), Settings(profiled=profiled))
