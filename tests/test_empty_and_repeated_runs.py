"""Jobs over a catalogue without rows, and results that outlive a second run."""

import tempfile

import pytest

from catalogue_fixture import write_catalogue
from tenderlog.plans import stage_one, stage_three, stage_two


@pytest.fixture(scope="module")
def empty(spark):
    return write_catalogue(spark, tempfile.mkdtemp(prefix="empty-"), {})


def test_earlier_results_stay_readable(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for run in (stage_one.build_event_log, stage_two.select_listed_cases, stage_three.threshold_splits):
        first = run(spark, tables)
        second = run(spark, tables)
        assert first.count() == second.count() > 0
        assert not set(first.inputFiles()) & set(second.inputFiles())
