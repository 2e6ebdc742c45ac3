"""Dependencies, alignment and forecasts against brute force, with cases cut into short blocks."""

import datetime as dt
import itertools
import random
import re
from collections import Counter

import pytest

from tenderlog import preset, workspace
from tenderlog.operators.conformance import deviations
from tenderlog.operators.history import with_history
from tenderlog.plans import discovery

LETTERS = dict(zip("NPQASCUVRWET", [
    "TENDER_NOTICE", "PUBLICATIONS-EU", "PUBLICATIONS-IT", "AWARDS", "CONTRACT_START", "SUBCONTRACTS",
    "PROGRESS_STATES", "SUSPENSIONS", "REPRISE", "VARIANTS", "CONTRACT_END", "TESTING",
]))
FITTING = re.compile("(N+([PQ]*(A+(S+([CUVRW]*(E+T*)?)?)?)?)?)?")


def log_of(spark, traces):
    """A made-up log: one case for each trace, a day for each row."""
    start = dt.datetime(2020, 1, 1)
    rows = [(f"c{c}", i, LETTERS.get(x, x), start + dt.timedelta(days=i)) for c, t in enumerate(traces) for i, x in enumerate(t, 1)]
    return spark.createDataFrame(rows, "case_id string, event_index long, event_name string, event_timestamp timestamp_ntz")


def fewest_edits(trace):
    """Tries all traces one insertion or removal away, then two, until one fits."""
    reached, edits = {trace}, 0
    while not any(FITTING.fullmatch(t) for t in reached):
        removed = {t[:i] + t[i + 1 :] for t in reached for i in range(len(t))}
        # Only required activities are ever worth inserting.
        reached = removed | {t[:i] + x + t[i:] for t in reached for i in range(len(t) + 1) for x in "NASE"}
        edits += 1
    return edits


@pytest.mark.parametrize("block_rows", [2, 3, 10_000])
def test_deviations_equal_brute_force(spark, block_rows):
    draw = random.Random(5)
    traces = ["NAE", "NSAS", "NA", "E", "ZN", "NPQAASUUVRWEET"]
    traces += ["".join(draw.choices("NPASUET", k=draw.randint(1, 6))) for _ in range(60)]
    found = {r["case_id"]: (r["events"], r["deviations"]) for r in deviations(log_of(spark, traces), discovery.LIFECYCLE, block_rows).collect()}
    assert found == {f"c{i}": (len(t), fewest_edits(t)) for i, t in enumerate(traces)}
    assert [found[f"c{i}"][1] for i in range(3)] == [1, 1, 0]


@pytest.mark.parametrize("block_rows", [1, 4, 10_000])
def test_history_is_carried_over_blocks(spark, block_rows):
    traces = ["NAUUNVU", "N", "UVUVUVUVU"]
    rows = with_history(log_of(spark, traces), preset.ACTIVITY_ORDER, block_rows).collect()
    assert len(rows) == sum(map(len, traces))
    for r in rows:
        earlier = traces[int(r["case_id"][1:])][: r["event_index"] - 1]
        assert {x["activity"]: x["at"] for x in r["history"]} == {LETTERS[x]: i for i, x in enumerate(earlier, 1)}


@pytest.mark.parametrize("block_rows", [2, 10_000])
def test_dependencies_equal_brute_force(spark, block_rows):
    draw = random.Random(6)
    traces = ["NAUVUVUUE", "N", "NN"] + ["".join(draw.choices("NAUVE", k=draw.randint(1, 12))) for _ in range(30)]
    want = Counter()
    for t in traces:
        want.update(("direct", a, b) for a, b in itertools.pairwise(t))
        want.update(("loop", a, b) for a, b, c in zip(t, t[1:], t[2:]) if a == c != b)
        for i, a in enumerate(t):
            want.update(("distant", a, b) for b in set(t[i + 1 :].split(a)[0]))
    found = discovery.dependencies(log_of(spark, traces), preset.ACTIVITY_ORDER, block_rows).collect()
    assert {(r["relation"], r["from_event"], r["to_event"]): r["occurrences"] for r in found} == {
        (k, LETTERS[a], LETTERS[b]): n for (k, a, b), n in want.items()
    }
    assert all(-1 < r["score"] < 1 for r in found)


def test_scores_of_a_known_process(spark):
    found = discovery.dependencies(log_of(spark, ["NAE"] * 9 + ["NAUVUE"]), preset.ACTIVITY_ORDER).collect()
    score = {(r["relation"], r["from_event"], r["to_event"]): r["score"] for r in found}
    assert score["direct", "TENDER_NOTICE", "AWARDS"] == 10 / 11
    assert score["direct", "PROGRESS_STATES", "SUSPENSIONS"] == 0
    assert score["loop", "PROGRESS_STATES", "SUSPENSIONS"] == 1 / 2
    assert score["distant", "TENDER_NOTICE", "CONTRACT_END"] == 20 / 21


def test_forecast_learns_what_the_last_step_alone_does_not_tell(spark):
    # Made-up traces: what follows the second U depends on the step before it.
    log = log_of(spark, ["NAUE"] * 60 + ["NVUT"] * 40)
    late = log.selectExpr("concat('late', case_id) AS case_id", "event_index", "event_name", "event_timestamp + INTERVAL '400' DAY AS event_timestamp")
    rows = discovery.forecast_steps(log.unionByName(late), preset.ACTIVITY_ORDER, "2021-01-01 00:00:00").collect()
    assert len(rows) == 400 and all(0 < r["probability"] <= 1 for r in rows)
    assert all(r["predicted"] == r["next_event"] for r in rows if r["event_name"] == "PROGRESS_STATES")
    assert {r["usual"] for r in rows if r["event_name"] == "PROGRESS_STATES"} == {"CONTRACT_END"}
    assert all(r["next_event"] is None for r in rows if r["event_index"] == 4)


def test_forecast_without_a_past(spark):
    rows = discovery.forecast_steps(log_of(spark, ["NA", "N"]), preset.ACTIVITY_ORDER, "2019-01-01 00:00:00").collect()
    assert sorted((r["next_event"] or "", r["predicted"], r["probability"]) for r in rows) == [("", None, None)] * 2 + [("AWARDS", None, None)]


def test_forecast_reports_its_quality(spark, data_root):
    tables = f"{data_root}/sf0.01"
    discovery.next_step_forecast(spark, tables)
    quality = spark.read.parquet(workspace.table_path(spark, tables, "next_step_quality")).first()
    assert quality["rows"] > 2000 and quality["forecast_right"] > quality["usual_right"] - 0.02
