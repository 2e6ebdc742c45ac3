"""Search of ids in texts, on made-up notices."""

import tempfile

from catalogue_fixture import write_catalogue
from tenderlog.operators.mentions import mentioned_ids
from tenderlog.plans.stage_two import search_journal_texts


def test_ids_stand_alone_in_any_case(spark):
    texts = [
        ("d1", "see 0a1b, and 0A1B again"), ("d2", "10A1B 0A1BX é0A1B 0A1Bé"), ("d3", "0A1B"), ("d4", "(0A1B)\nXY9-7;ſ1"), ("d5", None), ("d6", ""),
    ]
    ids = spark.createDataFrame([("0A1B",), ("0A1B",), ("xy9",), ("XY9-7",), ("S1",), ("",), (None,)], "id string")
    found = mentioned_ids(spark.createDataFrame(texts, "doc string, text string"), "text", "doc", ids, "id")
    assert sorted(tuple(r) for r in found.collect()) == [("0A1B", "d1"), ("0A1B", "d3"), ("0A1B", "d4"), ("xy9", "d4")]


def test_found_ids_are_a_list_for_stage_two(spark):
    tables = write_catalogue(spark, tempfile.mkdtemp(prefix="journal-"), {})
    found = search_journal_texts(spark, tables, spark.createDataFrame([("2020/S 1", "nothing")], "ted_doc string, text string"))
    assert found.columns == ["cig_ted", "ted_doc"] and found.count() == 0
