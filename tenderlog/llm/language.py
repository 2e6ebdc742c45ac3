"""Language of web pages by Bayesian fusion of text, markup, address and host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog.llm.storage import sample_each, stored

#: Texts of each language that the letter statistics are taken from, and hashed groups of three bytes.
SAMPLE, GRAMS = 4_000, 1 << 16
#: Weight of the text evidence: neighbouring groups of letters repeat each other's evidence.
TEMPER = 0.1
#: Pages that a host's or domain's own statistics need to outweigh those of the level above.
PRIOR_PAGES = 5.0

_HIDDEN = re.compile(r"<(!--|(?:script|style|template|noscript)\b)", re.IGNORECASE)
_TAG = re.compile(r"<[^>]*>")


@dataclass
class Letters:
    """Log share of each hashed group of three bytes in each language."""

    languages: list[str]
    table: np.ndarray

    def evidence(self, text: str) -> np.ndarray:
        """Tempered log likelihood of a text in each language; zeros if it is too short."""
        grams = _grams(text)
        return TEMPER * self.table[grams].sum(axis=0) if len(grams) else np.zeros(len(self.languages))


def _grams(text: str) -> np.ndarray:
    raw = np.frombuffer(re.sub(r"[\W\d_]+", " ", text.lower()).encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.int64)
    mixed = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64)


def _without_hidden(page: str) -> str:
    """A page without comments and elements that are not shown; what is never closed stays."""
    kept, at, open_ = [], 0, set()
    for m in _HIDDEN.finditer(page):
        kind = m[1].lower()
        if m.start() < at or kind in open_:
            continue
        end = re.compile("-->" if kind == "!--" else rf"</{kind}\s*>", re.IGNORECASE).search(page, m.end())
        if end:
            kept.append(page[at : m.start()])
            at = end.end()
        else:
            open_.add(kind)  # no later one ends either
    return " ".join([*kept, page[at:]])


def visible_text(page: str) -> str:
    """The text of a page without scripts, styles, comments and tags."""
    page = _without_hidden(page)
    end = page.rfind(">") + 1  # behind the last one no tag ends
    return html.unescape(_TAG.sub(" ", page[:end]) + page[end:])


def train_letters(docs: DataFrame) -> Letters:
    """Letter statistics of every language in ``docs`` (doc_id, text, lang), from about ``SAMPLE`` rows of each."""
    known = docs.where("text <> '' and lang is not null").select("doc_id", "text", "lang")
    found: dict[str, np.ndarray] = {}
    for r in sample_each(known, "lang", F.struct("doc_id", "text"), SAMPLE).toLocalIterator():
        found.setdefault(r["lang"], np.full(GRAMS, 0.5))
        found[r["lang"]] += np.bincount(_grams(r["text"]), minlength=GRAMS)
    languages = sorted(found) or ["und"]
    counts = np.stack([found.get(x, np.full(GRAMS, 0.5)) for x in languages], axis=1)
    return Letters(languages, np.log(counts / counts.sum(axis=0)))


def _normal(logs: list[Column]) -> list[Column]:
    """Shares that add up to 1 from their logarithms."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - top) for x in logs]
    return [p / sum(parts[1:], parts[0]) for p in parts]


def identify_languages(pages: DataFrame, letters: Letters) -> DataFrame:
    """page_id, language, probability and text_language of each page (page_id, url, html).

    The text alone gives each page a first vote. Grouped votes then say how
    each language declares itself in the markup and which address suffixes it
    uses, and what its host speaks: a host with few pages leans on its domain,
    and this on the whole table. A page's own vote is taken out of these
    groups. Pages without text, url or markup are judged by what remains.
    """
    n = range(len(letters.languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letters.evidence(visible_text(x.as_py() or "")).tolist() for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))], ["page_id", "url", "declared", "logs"])

    tag = F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.lower(tag).alias("declared"), "html")
    kind = dict(pages.dtypes)["page_id"]
    read = rows.mapInArrow(run, f"page_id {kind}, url string, declared string, logs array<double>")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    votes = _normal([F.col("logs")[i] for i in n])
    voted = read.select(
        "page_id",
        F.coalesce("declared", F.lit("")).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit("")).alias("domain"),
        F.coalesce(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
        *[F.col("logs")[i].alias(f"log{i}") for i in n],
        *[v.alias(f"v{i}") for i, v in zip(n, votes)],
    )
    voted = stored(voted, "votes")
    whole = voted.agg(F.count("*"), *[F.sum(f"v{i}") for i in n]).first()
    totals = [x or 0.0 for x in whole[1:]]
    common = [(t + 1) / (whole[0] + len(totals)) for t in totals]
    joined = voted
    for key in ("declared", "suffix", "domain", "host"):
        sums = voted.groupBy(key).agg(*[F.sum(f"v{i}").alias(f"{key}{i}") for i in n])
        joined = joined.join(stored(sums, key), key)
    # Votes of the other pages of the group.
    others = lambda key, i: F.greatest(F.col(f"{key}{i}") - F.col(f"v{i}"), F.lit(0.0))

    def prior(key: str, above: list[Column]) -> list[Column]:
        size = sum([others(key, i) for i in n], F.lit(PRIOR_PAGES))
        return [(others(key, i) + PRIOR_PAGES * above[i]) / size for i in n]

    speaks = prior("host", prior("domain", [F.lit(c) for c in common]))
    says = lambda key, i: F.log((others(key, i) + common[i]) / (totals[i] + 1))
    posterior = _normal([F.col(f"log{i}") + says("declared", i) + says("suffix", i) + F.log(speaks[i]) for i in n])
    name = lambda shares: F.array_max(F.array(*[F.struct(s.alias("p"), F.lit(x).alias("x")) for s, x in zip(shares, letters.languages)]))
    best = name(posterior)
    text = name([F.col(f"v{i}") for i in n])["x"]
    return joined.select("page_id", best["x"].alias("language"), best["p"].alias("probability"), text.alias("text_language"))
