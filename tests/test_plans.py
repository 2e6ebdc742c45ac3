"""Plan shape: the stage-one plan stays in the JVM and does not gather a case in one window."""

from compare import data_dir
from tenderlog.plans import stage_one


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_one_plan_has_no_python_and_no_event_window(spark):
    parts = stage_one.log_parts(spark, data_dir("sf0.001"))
    plan = _plan(parts.log)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The only window is the notice fill (it feeds both the notice rows and the
    # governing intervals); lifecycle events reach their case through joins.
    assert plan.count("Window [") <= 2
    assert "SinglePartition" not in plan


def test_position_index_never_windows_a_whole_case(spark):
    from tenderlog.operators.cases import case_order
    from tenderlog.operators.ordering import index_within_group

    log = stage_one.stored_log(spark, data_dir("sf0.001"))
    plan = _plan(index_within_group(log, "case_id", case_order(), "event_index"))
    # Row numbers are taken per (range piece, case), never per case alone.
    assert "_piece" in plan


def test_reports_read_only_the_columns_they_use(spark):
    from tenderlog.plans import analytics

    plan = _plan(analytics.activity_counts(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema") :]
        assert "importo_lotto" not in schema and "sezione_regionale" not in schema


def test_time_filter_is_pushed_to_the_scan(spark):
    from tenderlog.plans import analytics

    plan = _plan(analytics.planned_contract_months(spark, data_dir("sf0.001")))
    assert "DataFilters" in plan and "data_stipula_contratto" in plan


def test_changed_notices_are_found_without_copies_for_each_attribute(spark):
    from tenderlog.plans import audits

    assert "Expand" not in _plan(audits.changed_notice_cases(spark, data_dir("sf0.001")))


def test_first_rows_and_case_starts_are_found_without_sorting_the_log(spark):
    from tenderlog.operators import cases

    log = stage_one.stored_log(spark, data_dir("sf0.001"))
    assert "Sort" not in _plan(cases.cases_starting_with(log.drop("case_len"), "TENDER_NOTICE"))
    # What is sorted has gone through a hash aggregate, which leaves about one row for each case.
    plan = _plan(cases.first_row_values(log, ["importo_lotto"]))
    assert plan.index("HashAggregate") > plan.rindex("SortAggregate")


def test_long_texts_are_not_moved_to_drop_repeated_notices(spark):
    from tenderlog.operators import events
    from tenderlog.settings import DEFAULT
    from tenderlog.sources.catalogue import load_table

    notices = load_table(spark, data_dir("sf0.001"), "tender_notices")
    kept = events.clean_notices(notices, DEFAULT.event_columns()["tender_notices"])
    assert "oggetto_lotto" not in _plan(kept).split("Exchange")[0]
    whole = events.clean_notices(notices).select(*kept.columns)
    assert kept.exceptAll(whole).isEmpty() and whole.exceptAll(kept).isEmpty()
