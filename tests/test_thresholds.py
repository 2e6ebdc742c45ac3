"""Threshold splits on odd rows built here: NaN and null amounts, ties, spellings, empty sides."""

import math

from tenderlog.operators import thresholds
from tenderlog.sources.logstore import LOG_SCHEMA


def _log(spark, rows):
    base = {f.name: None for f in LOG_SCHEMA.fields}
    data = []
    for i, r in enumerate(rows):
        row = dict(base, case_id=f"C{i}", event_name="TENDER_NOTICE", case_len=1)
        row.update(r)
        data.append(tuple(row[f.name] for f in LOG_SCHEMA.fields))
    return spark.createDataFrame(data, LOG_SCHEMA)


def test_eligibility_and_sides(spark):
    rows = [
        {"sezione_regionale": "LAZIO", "importo_lotto": 215000.0, "oggetto_principale_contratto": "S"},
        {"sezione_regionale": "LAZIO", "importo_lotto": 215000.01, "oggetto_principale_contratto": "S"},
        {"sezione_regionale": "LAZIO", "importo_lotto": float("nan"), "oggetto_principale_contratto": "S"},
        {"sezione_regionale": "LAZIO", "importo_lotto": None, "oggetto_principale_contratto": "S"},
        {"sezione_regionale": " PROVINCIA AUTONOMA DI BOLZANO", "importo_lotto": 6e6, "oggetto_principale_contratto": "W"},
        {"sezione_regionale": "PA TRENTO", "importo_lotto": 6e6, "oggetto_principale_contratto": "W"},
        {"sezione_regionale": "CENTRALE", "importo_lotto": 6e6, "oggetto_principale_contratto": "W"},
        {"sezione_regionale": None, "importo_lotto": 6e6, "oggetto_principale_contratto": "W"},
        {"sezione_regionale": "lazio", "importo_lotto": 6e6, "oggetto_principale_contratto": "U"},
        {"sezione_regionale": "VENETO", "importo_lotto": 0.0, "oggetto_principale_contratto": "S E W"},
    ]
    log = _log(spark, rows)
    coded = {(r.case_id, r.threshold_label): r.side for r in thresholds.split_by_thresholds(log).collect()}
    eligible = {"C0", "C1", "C4", "C9"}
    assert {c for c, _ in coded} == eligible
    assert coded[("C0", "SERVIZI")] == "below" and coded[("C1", "SERVIZI")] == "above"
    assert coded[("C4", "LAVORI")] == "above" and coded[("C9", "FORNITURE")] == "below"
    assert len(coded) == 3 * len(eligible)

    by_type = {(r.case_id, r.threshold_label): r.side for r in thresholds.split_by_type_threshold(log).collect()}
    assert by_type == {("C0", "S"): "below", ("C1", "S"): "above", ("C4", "W"): "above"}


def test_split_sizes_report_empty_pairs(spark):
    log = _log(spark, [{"sezione_regionale": "LAZIO", "importo_lotto": 1.0, "oggetto_principale_contratto": "U"}])
    sizes = {
        (r.threshold_label, r.side): (r.rows_num, r.cols_num, r.cases)
        for r in thresholds.split_sizes(thresholds.split_by_thresholds(log), ["LAVORI", "SERVIZI", "FORNITURE"]).collect()
    }
    assert len(sizes) == 6
    assert sizes[("LAVORI", "below")] == (1, 11, 1) and sizes[("LAVORI", "above")] == (0, 11, 0)
    assert not any(math.isnan(v) for t in sizes.values() for v in t)
