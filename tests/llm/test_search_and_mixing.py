from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderlog.llm import topk
from tenderlog.llm.mixing import mix_sources, source_rates
from tenderlog.llm.sharding import assign_shards, fill_table
from tenderlog.llm.topk import best, scores, top_scores


def test_scores_add_up_term_by_term():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-9, 9, (n, 20)) * (rng.random((n, 20)) < share) for n, share in ((7, 0.2), (50, 0.3)))
    assert (scores(a, b) == a @ b.T).all()
    assert best(np.array([5, 7, 5, 7, 5]), 3).tolist() == [1, 3, 0]


def test_top_scores_match_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, np.round(rng.normal(size=8), 1).tolist()) for i in range(300)]
    bad = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(400, [0.5]), (401, [0.0] * 8), (402, [])] + [(500 + i, v) for i, v in enumerate(bad)] + [(None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_scores(table, table.where("vec_id % 50 = 0"), k=5).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if i is not None and i < 500}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_scores(table.limit(0), table).collect() == []


def test_copies_of_queries_are_never_broadcast(spark):
    table = spark.range(200).selectExpr("id AS vec_id", "array(double(id), 1.0) AS embedding")
    found = top_scores(table, table.where("vec_id % 20 = 0"), k=2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20


def test_matches_of_many_blocks_are_merged(monkeypatch):
    rng = np.random.default_rng(3)
    blocks = [topk._pack(np.arange(i, i + 40), rng.integers(-3, 3, (40, 4))) for i in range(0, 400, 40)]
    pairs = pa.RecordBatch.from_pydict({"asked": blocks[:2] * 10, "block": [b for b in blocks for _ in (0, 1)]})
    ranked = lambda: topk.highest(*(np.concatenate([b[c].to_numpy() for b in topk._search(iter([pairs]), 3)]) for c in range(3)), 3)
    whole = ranked()
    assert len(whole[0]) == 80 * 3 == sum(b.num_rows for b in topk._search(iter([pairs]), 3))
    monkeypatch.setattr(topk, "HELD", 100)
    assert all((a == b).all() for a, b in zip(whole, ranked()))


def test_every_vector_of_a_repeated_id_is_ranked(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [2.0, 0.0]), (1, [9.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_scores(table, table.where("vec_id = 1"), k=3, scale=2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 12), (1, 2, 3, 8), (1, 3, 2, 2)]


def test_shards_get_even_shares_and_stay_when_one_leaves():
    names = [f"shard {i}" for i in range(10)]
    table = fill_table(names, 997)
    assert set(Counter(table).values()) <= {99, 100}
    fewer = fill_table(names[:-1], 997)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 997
    with pytest.raises(ValueError):
        fill_table(["a", "a"])


def test_equal_keys_share_a_shard(spark, odd_docs):
    placed = assign_shards(odd_docs.withColumn("shard", F.lit(1)), ["a", "b", "c"], F.col("doc_id")).collect()
    assert len(placed) == odd_docs.count() and {r["shard"] for r in placed} <= {"a", "b", "c"}
    shards = {}
    for r in placed:
        assert shards.setdefault(r["doc_id"], r["shard"]) == r["shard"]
    many = assign_shards(spark.range(30_000), ["a", "b", "c"], F.col("id")).groupBy("shard").count().collect()
    assert all(9_500 < r["count"] < 10_500 for r in many)


def test_mixture_meets_its_weights(spark):
    source = F.when(F.col("id") < 20_000, "big").when(F.col("id") < 29_900, "small").otherwise(None)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), source.alias("source"), F.lit(0).alias("copy"))
    weights = {"big": 1, "small": 2, None: 0.1}
    mixed = mix_sources(docs, weights, size=2.0, seed=3)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for name, share in weights.items():
        expected = 60_000 * share / 3.1
        assert abs(counts[name] - expected) < 5 * np.sqrt(expected * 1.5)
    each = mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    rate = 60_000 * 2 / 3.1 / 9_900
    chance = np.exp(-rate) * rate**3 / 6
    assert abs({r[0]: r[1] for r in each}[3] / 9_900 - chance) < 0.02
    assert mixed.select("doc_id", "copy").exceptAll(mix_sources(docs, weights, 2.0, 3).select("doc_id", "copy")).count() == 0
    first = [r["doc_id"] for r in mixed.limit(200).collect()]
    assert first != sorted(first)


def test_mixture_of_odd_rows(odd_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.columns == [*odd_docs.columns, "copy"]
    mixed.collect()
    assert mix_sources(odd_docs.limit(0)).collect() == []
    assert mix_sources(odd_docs, {"unknown": 1}).collect() == []
    assert sum(r["documents"] * r["rate"] for r in source_rates(odd_docs).collect()) == pytest.approx(odd_docs.count())
