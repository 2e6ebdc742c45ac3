"""The operators applied to whole tables: functions of the session and the folder that holds them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog.llm import (
    clusters,
    codebooks,
    extraction,
    language,
    mixing,
    packing,
    secrets,
    sharding,
    simhash,
    token_files,
    topk,
    toxicity,
    vector_dedup,
)
from tenderlog.llm.storage import new_folder, stored

#: Shards that a training job reads side by side.
SHARDS = [f"shard-{i:03}" for i in range(64)]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and give each one's place and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(_read(spark, tables_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each kind, and where."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    by_rule = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in secrets.RULES]
    digest = F.sha2(_listed(by_rule), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("secrets")).alias("spans"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector."""
    vectors = _read(spark, tables_dir, "embeddings")
    return topk.top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors; the first vector of each group is kept."""
    found = vector_dedup.near_vectors(_read(spark, tables_dir, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    pieces = packing.cut_documents(_read(spark, tables_dir, "documents"), capacity=4096)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(checked, capacity=4096)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.assign_shards(_read(spark, tables_dir, "documents"), SHARDS, F.coalesce("doc_id", F.xxhash64("text")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated or left out so that large sources do not drown small ones."""
    return mixing.mix_sources(_read(spark, tables_dir, "documents"))


def text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"), width=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with letter statistics learned from the documents."""
    letters = language.train_letters(_read(spark, tables_dir, "documents"))
    return language.identify_languages(_read(spark, tables_dir, "pages"), letters)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors, with what they lose in all and for each label."""
    vectors = _read(spark, tables_dir, "embeddings")
    books = codebooks.learn_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    coded = stored(codebooks.encode_vectors(vectors, books, scale=4096), "codes")
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = extraction.extract_text(_read(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of all vectors, with how tight each of them and all together are."""
    found, centroids = clusters.cluster_vectors(_read(spark, tables_dir, "embeddings"), clusters=16, rounds=3, scale=64)
    found = stored(found, "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.join(F.broadcast(facts), "cluster").select(columns)  # one row for each cluster
