"""Finding and masking credentials in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlog.llm.storage import bounded_sample, stored
from tenderlog.llm.tagger import decoder, train

#: Kinds in the order that equal starts are listed: pattern, group that must be long enough, its least length.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: What the tagger adds.
LEARNED = "learned"
#: Texts that the tagger is trained on: those in which the rules find secrets, and others.
WITH, WITHOUT = 1_000, 4_000

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def rule_matches(text: str) -> list[tuple[str, re.Match]]:
    """What the rules find, leftmost and without overlap within a kind; too short matches are dropped."""
    found = []
    for kind, (pattern, group, least) in RULES.items():
        if kind != "assign" or "=" in text or ":" in text:
            found += [(kind, m) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def rules_match(text: Column) -> Column:
    """True for texts in which :func:`rule_matches` finds something, told without Python."""
    found = F.lit(False)
    for pattern, group, least in RULES.values():
        flags = "(?i)" if pattern.flags & re.IGNORECASE else ""
        parts = F.regexp_extract_all(text, F.lit(flags + pattern.pattern), F.lit(group))
        found |= F.exists(parts, lambda x: F.length(x) >= least)
    return found


def _secret_parts(text: str) -> list[tuple[int, int]]:
    """The secrets themselves, without the names they are assigned to."""
    return [m.span(RULES[kind][1]) for kind, m in rule_matches(text)]


def training_texts(docs: DataFrame) -> list[str]:
    """Up to ``WITH`` texts of ``docs`` (doc_id, text) that hold secrets, and up to ``WITHOUT`` others.

    The rules look at every document, so there is something to learn from
    however rare secrets are.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text <> ''")
    texts = texts.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    marks = stored(texts.select("key", rules_match(F.col("text")).alias("secret")), "marks").distinct()
    chosen = [bounded_sample(marks.where(F.col("secret") == k), F.col("key"), n) for k, n in ((True, WITH), (False, WITHOUT))]
    few = F.broadcast(chosen[0].union(chosen[1]).select("key"))  # two samples of bounded size
    rows = texts.join(few, "key").dropDuplicates(["key"]).collect()
    return [r["text"] for r in sorted(rows)]


def find_secrets(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """Add ``into``: an array of kind, start and end (code points, end exclusive) by start.

    ``docs`` has doc_id and text. Rules find assigned passwords, access keys
    and long hexadecimal strings. A tagger learns from what the rules find in
    bounded samples how secrets and their surroundings look, and adds spans
    that touch none of the rules' ones. Null and empty texts have none. An
    existing column ``into`` is replaced.
    """
    docs = docs.drop(into)
    sample = training_texts(docs)
    tagger = train(sample, [_secret_parts(t) for t in sample])
    weights, moves = tagger.weights.tobytes(), tagger.moves.tobytes()
    names = docs.columns
    at = names.index(next(c for c in names if c.lower() == "text"))

    order = {kind: i for i, kind in enumerate([*RULES, LEARNED])}

    def spans(text: str, tagged: list[tuple[int, int]]) -> list[dict]:
        found = [(m.start(), order[kind], m.end(), kind) for kind, m in rule_matches(text)]
        apart = [(a, b) for a, b in tagged if all(b <= m[0] or m[2] <= a for m in found)]
        found += [(a, order[LEARNED], b, LEARNED) for a, b in apart]
        return [{"kind": kind, "start": a, "end": b} for a, _, b, kind in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag = decoder(weights, moves).spans
        for batch in batches:
            found = [spans(t, tag(t)) for t in (x.as_py() or "" for x in batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _SPANS)], [*names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(into, SPANS)]))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mask``; overlapping ones by one mask.

    Documents without secrets stay as they are.
    """
    # Spans are sorted by start: keep what lies between the end of the last one and the next start.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(state, span):
        fresh = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        kept = F.when(span["start"] >= state["at"], F.concat(state["kept"], fresh, F.lit(mask))).otherwise(state["kept"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("kept"))

    rest = lambda state: F.concat(state["kept"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.aggregate("__secrets", start, step, rest)
    found = find_secrets(docs, "__secrets").withColumn("text", F.when(F.size("__secrets") > 0, masked).otherwise(F.col("text")))
    return found.drop("__secrets")
