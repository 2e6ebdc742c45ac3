"""Completion delays and supplier concentration on hand-checked catalogues and against brute force."""

import datetime as dt
import random
import tempfile

import pytest

from catalogue_fixture import write_catalogue
from compare import assert_same, data_dir, duckdb_result
from tenderlog.operators.intervals import covered_time
from tenderlog.plans import contracts
from tenderlog.plans.reference_sql import reference_sql


def test_delays_on_odd_rows(spark):
    tables = data_dir("odd")
    assert_same(contracts.completion_delays(spark, tables), duckdb_result(tables, reference_sql("completion_delays")))


def test_covered_time_equals_brute_force(spark):
    draw = random.Random(7)
    begin = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(400):
        start = begin + dt.timedelta(hours=draw.randint(0, 24 * 300))
        rows.append(("hot" if i % 4 else f"g{i % 20}", start, start + dt.timedelta(hours=draw.randint(-5, 60))))
    found = covered_time(spark.createDataFrame(rows, "g string, s timestamp_ntz, e timestamp_ntz"), "g", "s", "e").collect()
    hours = {g: set() for g, _, _ in rows}
    for g, s, e in rows:
        hours[g].update(range(int((s - begin).total_seconds() // 3600), int((e - begin).total_seconds() // 3600)))
    assert {r["g"]: r["covered"] for r in found} == {g: len(h) * 3600 * 10**6 for g, h in hours.items()}


def test_delays_by_hand(spark):
    pause = lambda cig, start, end: {"cig": cig, "data_sospensione": start, "data_ripresa": end}
    tables = write_catalogue(spark, tempfile.mkdtemp(prefix="delays-"), {
        "contract_starts": [{"cig": c, "data_termine_contrattuale": d} for c, d in
                            [("A", "2020-01-01"), ("A", "2020-03-01"), ("B", "2020-03-01"), ("C", "n.d."), ("D", "2020-01-01")]],
        "contract_ends": [{"cig": c, "data_effettiva_ultimazione": d} for c, d in
                          [("A", "2020-03-31 12:00:00"), ("B", "2020-02-20"), ("C", "2020-01-01")]],
        "suspensions": [
            pause("A", "2020-01-01", "2020-01-11"), pause("A", "2020-01-05", "2020-01-15"), pause("A", "2020-01-05", "2020-01-15"),
            pause("A", "2020-03-31", None), pause("A", "2020-02-01", "n.d."), pause("A", "2020-02-10", "2020-02-01"), pause("B", "2020-02-21", None),
        ],
    })
    found = {r["cig"]: (r["delay_days"], r["suspended_days"], r["unexplained_days"]) for r in contracts.completion_delays(spark, tables).collect()}
    assert found == {"A": (30.5, 14.5, 16.0), "B": (-10.0, 0.0, -10.0)}


def test_concentration_by_hand(spark):
    header = "cig;ruolo;tipo_soggetto;codice_fiscale;denominazione\n"
    # Made-up operators: 01 works on three tenders, in one of them in two roles; an empty code names nobody.
    lines = ["T1;a;x;01;n", "T1;b;x;01;n", "T2;a;x;01;n", "T3;a;x;01;n", "T3;a;x;1;n", "T4;a;x;;n", "T9;a;x;02;n"]
    notice = lambda cig, authority: {"cig": cig, "cf_amministrazione_appaltante": authority}
    tables = write_catalogue(spark, tempfile.mkdtemp(prefix="suppliers-"), {
        "csv_exports": [
            {"file_name": "ECONOMIC_OPERATOR_1.csv", "body": header + "\n".join(lines)},
            {"file_name": "WORK_CATEGORY_1.csv", "body": "cig;codice_fiscale\nT1;99"},
        ],
        "tender_notices": [notice("T1", "X"), notice("T1", "X"), notice("T2", "X"), notice("T3", "X"), notice("T3", "Y"), notice("T4", "Z"), notice("T2", None)],
    })
    rows = [tuple(r) for r in contracts.supplier_concentration(spark, tables).collect()]
    assert sorted(rows) == [("X", 3, 2, "01", 3 / 4, pytest.approx(10 / 16)), ("Y", 1, 2, "01", 1 / 2, 1 / 2)]
