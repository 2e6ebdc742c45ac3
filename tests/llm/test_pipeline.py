from functools import reduce
from operator import or_

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    assert 0 < docs.count() < 2 * rows


def test_pipeline_packs_what_is_left(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").groupBy("sequence_id").sum("length").collect()
    assert rows and all(r[1] <= 4096 for r in rows)


def test_stages_keep_columns_with_any_name(spark, data_root):
    """Columns named like what the stages add inside pass unchanged; n_chars may be missing."""
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").drop("n_chars")
    names = ["steps", "secrets", "copy", "rate", "score", "length"]
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    wrong = [F.col(name) != F.concat(F.lit(name), F.col("doc_id")) for name in names]
    assert docs.count() and not docs.where(reduce(or_, wrong)).count()
