"""The store of deliveries: merged files, earlier states, repeated deliveries and stops."""

import os
import tempfile
from collections import Counter

import pytest
from tenderlog.streaming.store import DELIVERY, DeliveryStore

SCHEMA = "k string, x double"


def new_store(spark, file_rows=1000):
    return DeliveryStore(tempfile.mkdtemp(prefix="store-"), spark.createDataFrame([], SCHEMA).schema, ["k"], file_rows)


def rows_of(delivery):
    """Made-up rows: each delivery has 50, of which some repeat and some hold nulls."""
    return [(None if i % 10 == 0 else f"{delivery}-{i % 40}", None if i % 7 == 0 else float(i % 40)) for i in range(50)]


def test_many_deliveries_leave_few_files_and_every_state(spark):
    store, frame = new_store(spark), lambda d: spark.createDataFrame(rows_of(d), SCHEMA)
    for d in range(1, 13):
        assert store.add(frame(d), d) == len(set(rows_of(d)))
    files = [f for _, _, names in os.walk(f"{store.path}/data") for f in names if f.endswith(".parquet")]
    assert len(files) <= 4 and len(store.folders(spark)) <= 4
    for upto in (1, 6, 12):
        want = Counter(r for d in range(1, upto + 1) for r in set(rows_of(d)))
        assert Counter(tuple(r) for r in store.read(spark, upto).drop(DELIVERY).collect()) == want
    assert store.add(frame(3), 3) == 0
    assert store.add(spark.createDataFrame([("late", 1.0), *rows_of(3)], SCHEMA), 3) == 1
    assert store.read(spark, 3).where("k = 'late'").count() == 1 and store.read(spark, 2).where("k = 'late'").count() == 0


def test_a_stop_before_the_snapshot_loses_and_doubles_nothing(spark, monkeypatch):
    store = new_store(spark)
    store.add(spark.createDataFrame(rows_of(1), SCHEMA), 1)
    write, written = DeliveryStore._write, []

    def stop_while_merging(self, rows):
        written.append(write(self, rows))
        if len(written) == 2:
            raise KeyboardInterrupt
        return written[-1]

    with monkeypatch.context() as stopped:
        stopped.setattr(DeliveryStore, "_write", stop_while_merging)
        with pytest.raises(KeyboardInterrupt):
            store.add(spark.createDataFrame(rows_of(2), SCHEMA), 2)
    again = DeliveryStore(store.path, spark.createDataFrame([], SCHEMA).schema, ["k"])
    assert again.read(spark).count() == len(set(rows_of(1)))
    assert again.add(spark.createDataFrame(rows_of(2), SCHEMA), 2) == len(set(rows_of(2)))
    assert again.read(spark).count() == len(set(rows_of(1))) + len(set(rows_of(2)))
