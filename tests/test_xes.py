"""XES documents: valid alone, and nothing changes on the way through them."""

import datetime as dt
import os
import tempfile
from glob import glob
from xml.etree import ElementTree

from tenderlog.sources.xes import read_xes, write_xes
from tenderlog.workspace import shared_dir

COLUMNS = {"event_name": "string", "event_timestamp": "timestamp_ntz", "importo_lotto": "double", "cpv_division": "string", "case_len": "bigint"}


def test_round_trip_of_odd_values(spark):
    """Made-up values with markup, edge spaces, line breaks, forbidden characters and amounts of all sizes."""
    texts = ["<a href=\"x\">&amp;'", "  edges  ", "line\r\nbreak\ttab", "007", "", None, "è \U0001f600", "bell\x07"]
    amounts = [0.1, 1e-300, 12345678.9, 1.7976931348623157e308, None, -0.0, 215000.0, 3.0]
    at = dt.datetime(2020, 1, 31, 23, 59, 59, 120)
    rows = [(f"c{i % 3}", i // 3 + 1, "A&B", at, a, t, i) for i, (t, a) in enumerate(zip(texts, amounts))]
    rows += [("large", i + 1, "same", at, 1.0, "x", 9) for i in range(30)]
    log = spark.createDataFrame(rows, "case_id string, event_index long, " + ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    path = f"{tempfile.mkdtemp(prefix='xes-')}/log"
    write_xes(log, path, events=10)
    found = read_xes(spark, path, COLUMNS)
    assert found.columns == log.columns
    wanted = [(*r[:5], r[5] and r[5].replace("\x07", ""), r[6]) for r in rows]
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, wanted))
    documents = glob(f"{path}/*/part-*")
    cases = [[t[0].get("value") for t in ElementTree.parse(d).getroot() if t.tag.endswith("trace")] for d in documents]
    assert len(documents) > 2 and ["large"] in cases
    assert sorted(c for own in cases for c in own) == ["c0", "c1", "c2", "large"]


def test_large_trace_is_read_by_many_tasks(spark):
    rows = spark.range(3_000).selectExpr("if(id < 2500, 'large', 'c' || id % 7) AS case_id", "id + 1 AS event_index", "'e' || id AS event_name")
    path = f"{tempfile.mkdtemp(prefix='xes-')}/log"
    write_xes(rows, path)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        found = read_xes(spark, path, {"event_name": "string"}).orderBy("case_id", "event_index").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    wanted = []
    for case in sorted({r["case_id"] for r in rows.collect()}):
        own = [i for i in range(3_000) if case == ("large" if i < 2500 else f"c{i % 7}")]
        wanted += [(case, k, f"e{i}") for k, i in enumerate(own, 1)]
    assert list(map(tuple, found)) == wanted
    pieces = spark.read.parquet(max(glob(f"{shared_dir(spark).removeprefix('file:')}/xes/*"), key=os.path.getmtime))
    assert pieces.where("case_id IS NULL").select("begin").distinct().count() > 10


def test_log_without_events_is_one_document(spark):
    path = f"{tempfile.mkdtemp(prefix='xes-')}/log"
    empty = spark.createDataFrame([], "case_id string, event_index long, event_name string")
    write_xes(empty, path)
    assert read_xes(spark, path, {"event_name": "string"}).count() == 0
    assert len([ElementTree.parse(d) for d in glob(f"{path}/*/part-*")]) == 1
