"""Operators checked against brute-force versions on small rows built here."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlog.operators.durations import top_k_per_group
from tenderlog.operators.graph import resolve_roots
from tenderlog.operators.ordering import index_within_group


def test_index_within_group_matches_row_number_with_a_hot_group(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [("HOT", base + dt.timedelta(hours=i % 500), f"a{i % 3}") for i in range(3000)]
    rows += [(f"C{i % 37}", base + dt.timedelta(days=i), "b") for i in range(400)]
    rows += [("TIE", base, "x")] * 5 + [(None, base, "n")]
    df = spark.createDataFrame(rows, "case_id string, t timestamp_ntz, v string")
    order = [F.col("t").asc(), F.col("v").asc()]
    got = index_within_group(df, "case_id", order, "idx", num_partitions=7)
    w = Window.partitionBy("case_id").orderBy(*order)
    want = df.withColumn("idx", F.row_number().over(w).cast("long"))
    key = ["case_id", "t", "v", "idx"]
    assert sorted(got.select(*key).collect(), key=repr) == sorted(want.select(*key).collect(), key=repr)


def test_resolve_roots_with_chains_and_cycles(spark):
    # a -> b -> c (root); d -> c; e -> f -> e (cycle); g -> e (leads into the cycle); h -> z (root without row)
    edges = [("a", "b"), ("b", "c"), ("d", "c"), ("e", "f"), ("f", "e"), ("g", "e"), ("h", "z")]
    df = spark.createDataFrame(edges, "node string, parent string")
    got = {r.node: (r.root, r.depth, r.in_cycle) for r in resolve_roots(df).collect()}
    assert got == {
        "a": ("c", 2, False),
        "b": ("c", 1, False),
        "d": ("c", 1, False),
        "e": (None, None, True),
        "f": (None, None, True),
        "g": (None, None, True),
        "h": ("z", 1, False),
    }


def test_resolve_roots_long_chain(spark):
    edges = [(f"n{i}", f"n{i + 1}") for i in range(100)]
    got = resolve_roots(spark.createDataFrame(edges, "node string, parent string"))
    depth = {r.node: (r.root, r.depth) for r in got.collect()}
    assert depth["n0"] == ("n100", 100) and depth["n99"] == ("n100", 1)


def test_top_k_per_group_matches_full_ranking(spark):
    rows = [("A" if i % 10 else "B", f"c{i:04d}", float(i % 13)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, case_id string, d double")
    order = [F.col("d").desc(), F.col("case_id").asc()]
    got = top_k_per_group(df, "g", order, 10, buckets=8)
    want = df.withColumn("rank_no", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int")).where(
        "rank_no <= 10"
    )
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_positions_are_the_same_for_short_and_long_cases(spark):
    from tenderlog.operators.cases import case_order
    from tenderlog.plans.analytics import _positions

    rows = [(f"c{i % 3}" if i % 5 else "long", f"2020-01-{i % 28 + 1:02} 00:00:{i:02}", "AWARDS") for i in range(60)]
    log = spark.createDataFrame(rows, "case_id string, t string, event_name string")
    log = log.select("case_id", F.col("t").cast("timestamp_ntz").alias("event_timestamp"), "event_name")
    log = log.join(log.groupBy("case_id").agg(F.count("*").alias("case_len")), "case_id")
    places = [{tuple(r) for r in _positions(log, case_order([]), n).collect()} for n in (1, 14, 1000)]
    assert places[0] == places[1] == places[2]
    assert sorted(r[-1] for r in places[0] if r[0] == "long") == list(range(1, 13))
