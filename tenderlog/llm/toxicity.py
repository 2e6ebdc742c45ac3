"""Toxicity scores of texts by a classifier that is trained on labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlog.llm.storage import stored
from tenderlog.llm.textcnn import (
    SIZE,
    STEP_TEXTS,
    THRESHOLD,
    Model,
    Reader,
    Scorer,
    improve,
    language_shares,
    new_weights,
    shifts,
    texts_with,
)

#: Classifiers whose mean counts. Each leaves out its own share of the training texts, which then sets the thresholds.
MEMBERS = 2
#: Texts that one task trains on, at least, and the steps that it takes, at least.
SHARD, STEPS = 16_000, 100
#: Labelled ids that are sent to every executor; if there are more, the texts are moved to them once.
SENT_IDS = 1 << 24
#: Most words that have an embedding of their own.
WORDS = 1 << 16
#: Toxic texts of a language that has its own threshold.
LANGUAGE_TEXTS = 30
#: In thresholds, a label with more texts than this weighs like so many, or the clean ones would outweigh all others.
EVEN = 1_500
#: Characters that a task scores at once.
AT_ONCE = 1 << 18
#: Parts of a unit that logits and training steps are rounded to, so that sums do not depend on their order.
LOGIT_PARTS, STEP_PARTS = 32, 2.0**40


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows of ``batch`` with their texts, about ``AT_ONCE`` characters at a time."""
    texts, first, size = [], 0, 0
    for i, x in enumerate(batch.column("text"), 1):
        texts.append(x.as_py() or "")
        size += len(texts[-1])
        if size > AT_ONCE or i == len(batch):
            yield batch.slice(first, i - first), texts
            texts, first, size = [], i, 0


def _training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One text of each labelled id, with its label, its language and the member that leaves it out."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = stored(known.where("toxic in (0, 1)"), "labels")
    few = known.count() <= SENT_IDS
    met = lambda texts, ids, keys: texts.join(F.broadcast(ids) if few else ids, keys)
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"), "text", "lang")
    # The text is chosen by its hash, so that no other text has to be moved.
    chosen = stored(met(texts.select("doc_id", "h"), known, "doc_id").groupBy("doc_id", "toxic").agg(F.min("h").alias("h")), "chosen-texts")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(MEMBERS)).cast("int").alias("fold")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    found = met(texts, chosen, ["doc_id", "h"]).select(F.col("doc_id").alias("id"), "text", lang, "toxic", fold)
    return found if few else stored(found, "labelled-texts")


def _count_words(texts: DataFrame, names: list[str]) -> DataFrame:
    """For each bucket of words: texts with it by fold and label (c0, c1, ...), then by language."""
    columns = [f"c{i}" for i in range(2 * MEMBERS + len(names))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, at = Reader(), {name: i for i, name in enumerate(names)}
        for batch in batches:
            for rows, chunk in _chunks(batch):
                found, text = texts_with(read, chunk)
                own, place = np.unique(found, return_inverse=True)
                counts = np.zeros((len(columns), len(own)), np.int64)
                kind = 2 * rows.column("fold").to_numpy() + rows.column("toxic").to_numpy()
                language = np.array([2 * MEMBERS + at.get(x, 0) for x in rows.column("lang").to_pylist()])
                np.add.at(counts, (kind[text], place), 1)
                np.add.at(counts, (language[text], place), 1)
                yield pa.RecordBatch.from_arrays([pa.array(own), *map(pa.array, counts)], ["bucket", *columns])

    found = texts.mapInArrow(run, ", ".join(f"{c} long" for c in ["bucket", *columns]))
    return found.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns])


def _frequent(counts: DataFrame) -> np.ndarray:
    """The counts of words that several texts have, of the most frequent ones if there are more than ``WORDS``."""
    number = sum(F.col(f"c{i}") for i in range(2 * MEMBERS))
    sizes = sorted(counts.groupBy(number.alias("n")).count().where("n > 1").collect(), reverse=True)
    least, total = 2, 0
    for n, words in sizes:
        total += words
        if total > WORDS:
            least = n + 1
            break
    table = counts.where(number >= least).toArrow()
    found = np.stack([c.to_numpy() for c in table.columns])
    return found[:, np.argsort(found[0])]


def _train_members(texts: DataFrame, seen: np.ndarray, members: list[np.ndarray], shards: int) -> None:
    """Train all members in place. Each shard of the texts starts from the same weights, and their steps are averaged."""
    columns = [f"d{i}" for i in range(SIZE)]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        own, labels, folds = table.column("text").to_pylist(), table.column("toxic").to_numpy(), table.column("fold").to_numpy()
        read, found = Reader(seen), []
        for k, start in enumerate(members):
            fit, weights = np.flatnonzero(folds != k), start.copy()
            improve(weights, read, [own[i] for i in fit], labels[fit], max(STEPS, -(-len(fit) // STEP_TEXTS)), k)
            moved = np.rint((weights - start) * STEP_PARTS).astype(np.int64)
            rows = np.flatnonzero(moved.any(axis=1))
            found.append(np.column_stack([np.full(len(rows), k), rows, moved[rows]]))
        return pa.table(dict(zip(["member", "place", *columns], np.concatenate(found).T)))

    shard = F.pmod(F.xxhash64("id", F.lit(23)), F.lit(shards))
    steps = texts.groupBy(shard.alias("shard")).applyInArrow(run, ", ".join(f"{c} long" for c in ["member", "place", *columns]))
    mean = steps.groupBy("member", "place").agg(*[(F.sum(c) / F.count("*")).alias(c) for c in columns]).toArrow()
    member, place, *moved = (c.to_numpy() for c in mean.columns)
    for k, weights in enumerate(members):
        weights[place[member == k]] += np.column_stack(moved)[member == k] / STEP_PARTS


def _rank(texts: DataFrame, model: Model) -> DataFrame:
    """How many texts of each label and language get each logit from the member that left them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            for rows, chunk in _chunks(batch):
                logits, language = score.logits(chunk, each=True)
                own = logits[np.arange(len(chunk)), rows.column("fold").to_numpy()]
                own = np.rint(np.clip(own, -50, 50) * LOGIT_PARTS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(own), rows.column("toxic")], ["language", "logit", "toxic"])

    return texts.mapInArrow(run, "language long, logit long, toxic int").groupBy("language", "logit", "toxic").count()


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a classifier to all texts of ``docs`` that ``labels`` (doc_id, toxic) covers.

    Words are counted in all of them, each one trains all members but one, and
    that one's score of it counts for the thresholds. Labels that are null are
    ignored; an id with several labels counts as toxic if one says so, and one text
    of an id counts, chosen by a hash. Without toxic examples every score is low.
    """
    texts = _training_texts(docs, labels)
    facts = texts.groupBy("lang", "fold", "toxic").count().collect()
    total = lambda test: sum(r["count"] for r in facts if test(r))
    names = ["", *sorted({r["lang"] for r in facts} - {""})]
    names = names[:1] + [x for x in names[1:] if total(lambda r: r["lang"] == x and r["toxic"]) >= LANGUAGE_TEXTS]
    counts = _frequent(stored(_count_words(texts, names), "word-counts"))
    seen, counts = counts[0], counts[1:]
    members = []
    for k in range(MEMBERS):
        present = sum(counts[2 * i : 2 * i + 2] for i in range(MEMBERS) if i != k)
        number = [total(lambda r: r["fold"] != k and r["toxic"] == label) for label in (0, 1)]
        members.append(new_weights(present, number[1] / sum(number) if sum(number) else 0.5, k))
    model = Model(seen, members, language_shares(counts[2 * MEMBERS :].T), np.zeros(len(names)))
    if facts:
        _train_members(texts, seen, members, max(1, total(lambda r: True) // SHARD))
        language, logit, toxic, number = (c.to_numpy() for c in _rank(texts, model).orderBy("logit", "language", "toxic").toArrow().columns)
        weight = np.array([min(1, EVEN / max(1, total(lambda r: r["toxic"] == label))) for label in (0, 1)])
        model.shifts = shifts(len(names), language, logit / LOGIT_PARTS, toxic, number * weight[toxic])
    return model


def score_toxicity(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to ``docs``, from the column text alone.

    Null texts are scored like empty ones. An existing column ``into`` is
    replaced, all others are kept.
    """
    docs = docs.drop(into)
    names = docs.columns
    at = [c.lower() for c in names].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            scores, texts, size = [np.zeros(0)], [], 0
            for x in batch.column(at):
                texts.append(x.as_py() or "")
                size += len(texts[-1])
                if size > AT_ONCE:
                    scores.append(score(texts))
                    texts, size = [], 0
            if texts:
                scores.append(score(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(into, T.DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``THRESHOLD``, with their own columns."""
    scored = score_toxicity(docs, train_toxicity(docs, labels), "__toxicity")
    return scored.where(F.col("__toxicity") < THRESHOLD).drop("__toxicity")
