"""A small convolutional text classifier: hashed word embeddings, several filter widths, max pooling.

Its parts work on any share of the texts, so that many tasks can count words,
take training steps and rank texts side by side.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from tenderlog.llm.memory import forget_rare

WORD = re.compile(r"\w+")
#: Hashes of words, of which only those seen in several training texts get an embedding.
BUCKETS = 1 << 24
SIZE, FILTERS, WIDTHS = 8, 6, (1, 2, 3)
#: First letters that have an embedding of their own.
STEMS = (4, 6)
#: Score from which a text counts as positive; each language's scores are shifted to meet it.
THRESHOLD = 0.3
#: A clean text that is taken for a positive one costs as much as so many missed ones.
CAUTION = 4
#: Positive texts of all languages that count for the threshold of each one.
COMMON = 50
#: Texts that one training step looks at.
STEP_TEXTS = 128
#: Words that one Python worker remembers.
KNOWN = 1 << 18


def buckets(word: str) -> tuple[int, ...]:
    """A word's embedding is the sum of one for itself and those for its first letters, which its forms share."""
    return tuple(crc32(part.encode()) % BUCKETS for part in (word, *(f"{word[:n]}-" for n in STEMS)))


#: Filters in all, and the rows that follow the words in a table of weights.
TOTAL, PLACES = FILTERS * len(WIDTHS), sum(WIDTHS)
LAST = -(-(2 * TOTAL + 1) // SIZE)
REST = PLACES * FILTERS + LAST


@dataclass
class Model:
    """Several classifiers whose mean counts, with common words.

    ``buckets`` (sorted) have the first rows of each table in ``members`` from 1 on; row
    0 stands for all other words. ``languages`` has, for each of these rows, the
    word's log share in each language, and ``shifts`` what to add to the score of
    a text in it.
    """

    buckets: np.ndarray
    members: list[np.ndarray]
    languages: np.ndarray
    shifts: np.ndarray


def _split(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a table of weights: embeddings, filters by place, and the rest.

    Places are one of width 1, two of width 2 and so on. The rest holds each
    filter's bias, then each one's weight, then the offset.
    """
    return weights[:-REST], weights[-REST:-LAST].reshape(PLACES, FILTERS, SIZE), weights[-LAST:].reshape(-1)


def new_weights(present: np.ndarray, share: float, seed: int = 5) -> np.ndarray:
    """Weights to begin with: ``present`` has the clean and the positive texts with each word; ``share`` of all are positive."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((present.shape[1] + 1 + REST, SIZE))
    words, filters, last = _split(weights)
    words[1:] = rng.normal(0, 0.1, (len(words) - 1, SIZE))
    # The first component starts as the log odds of texts with the word, held near the mean for rare words.
    odds = (present[1] + 10 * share + 0.01) / (present[0] + 10 * (1 - share) + 0.01)
    words[1:, 0] = np.log(odds) - np.log((share + 0.001) / (1.001 - share))
    filters[:] = rng.normal(0, 0.2, filters.shape)
    filters[[sum(WIDTHS[:k]) for k in range(len(WIDTHS))], :, 0] += 0.5
    last[:TOTAL], last[TOTAL : 2 * TOTAL], last[2 * TOTAL] = -0.5, 0.1, -1.0
    return weights


def language_shares(spoken: np.ndarray) -> np.ndarray:
    """``Model.languages`` from the texts of each language with each word."""
    shares = np.vstack([np.ones(spoken.shape[1]), spoken + 1.0])
    shares = np.log(shares / shares.sum(axis=0))
    shares[0] = 0
    return shares


def words_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of all texts, the number of the one at each place, and where each text starts.

    Two empty places follow each text.
    """
    words, starts = [], []
    for text in texts:
        starts.append(len(words))
        words += WORD.findall(text.lower())
        words += ("", "")
    numbers = dict.fromkeys(["", *words])
    numbers.update(zip(numbers, range(len(numbers))))
    return list(numbers), np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array(starts, np.int64)


class Reader:
    """Looks up the words of texts: their buckets, or the rows that a model has for these."""

    def __init__(self, seen: np.ndarray | None = None):
        self._seen = seen
        self._known = {"": 0}
        self._rows = np.zeros((1, 1 + len(STEMS)), np.int32)

    def _learn(self, words: list[str]) -> None:
        begun = [word[: max(STEMS)] for word in words]  # words share few beginnings, which are looked up once
        stems = {start: buckets(start)[1:] for start in set(begun)}
        own = np.array([(crc32(word.encode()) % BUCKETS, *stems[start]) for word, start in zip(words, begun)], np.int64)
        if self._seen is not None:
            at = np.searchsorted(self._seen, own)
            own = np.where(np.append(self._seen, -1)[at] == own, at + 1, 0)
        first = len(self._known)
        self._known.update(zip(words, range(first, first + len(words))))
        self._rows = np.concatenate((self._rows[:first], own.astype(np.int32)))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :func:`words_of`, with what was looked up in place of each word."""
        words, places, starts = words_of(texts)
        forget_rare(self._known, KNOWN)
        if new := [w for w in words if w not in self._known]:
            self._learn(new)
        at = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        return self._rows[at].astype(np.int64), places, starts


def texts_with(read: Reader, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a bucket and the number of a text with it, each pair once."""
    found, places, starts = read(texts)
    own = [np.unique(found[(x := np.unique(part))[x > 0]]) for part in np.split(places, starts[1:])]
    return np.concatenate([np.zeros(0, np.int64), *own]), np.repeat(np.arange(len(own)), [len(x) for x in own])


def _pooled(answers: np.ndarray, places: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The responses of each width's filters at every place, and the largest one in each text.

    ``answers`` holds, for each place of the filters, what each word adds to them there.
    """
    found, first = [], 0
    for width in WIDTHS:
        response = np.zeros((len(places), answers.shape[2]), answers.dtype)
        for o in range(width):
            response[: len(places) - o] += answers[first + o].take(places[o:], axis=0)
        found.append((response, np.maximum.reduceat(response, starts, axis=0)))
        first += width
    return found


def _peaks(response: np.ndarray, top: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each filter responds most in each text."""
    lengths = np.diff(np.append(starts, len(response)))
    at = np.where(response == np.repeat(top, lengths, axis=0), np.arange(len(response))[:, None], len(response) - 1)
    return np.minimum.reduceat(at, starts, axis=0)


def improve(weights: np.ndarray, read: Reader, texts: list[str], labels: np.ndarray, steps: int, seed: int = 5) -> None:
    """Train ``weights`` in place by ``steps`` steps through the texts, in a new order for each time through."""
    rng, memory = np.random.default_rng(seed), np.full_like(weights, 1e-6)
    words, filters, end = _split(weights)
    order, rest = np.zeros(0, np.int64), np.arange(len(words), len(weights))
    for _ in range(steps if len(texts) else 0):
        if not len(order):
            order = rng.permutation(len(texts))
        batch, order = order[:STEP_TEXTS], order[STEP_TEXTS:]
        rows, places, starts = read([texts[i] for i in batch])
        embedded = words[rows].sum(axis=1)
        pooled = _pooled(embedded @ filters.transpose(0, 2, 1), places, starts)
        out = end[TOTAL : 2 * TOTAL]
        top = np.concatenate([x for _, x in pooled], axis=1) + end[:TOTAL]
        active = np.maximum(top, 0)
        off = labels[batch] - 1 / (1 + np.exp(-(active @ out + end[2 * TOTAL])))
        down = off[:, None] * out * (top > 0)
        tail = np.zeros((len(rest), SIZE))
        filter_slopes, last = tail[: filters.shape[0] * FILTERS].reshape(filters.shape), tail[filters.shape[0] * FILTERS :].reshape(-1)
        word_slopes, first = np.zeros_like(embedded), 0
        for k, width in enumerate(WIDTHS):
            part, peaks = down[:, k * FILTERS : (k + 1) * FILTERS], _peaks(*pooled[k], starts)
            for o in range(width):
                at = places[np.minimum(peaks + o, len(places) - 1)]
                filter_slopes[first + o] = np.einsum("nf,nfe->fe", part, embedded[at])
                np.add.at(word_slopes, at, part[:, :, None] * filters[first + o])
            first += width
        last[:TOTAL], last[TOTAL : 2 * TOTAL], last[2 * TOTAL] = down.sum(axis=0), active.T @ off, off.sum()
        moved = np.flatnonzero(word_slopes.any(axis=1))
        own, at = np.unique(rows[moved], return_inverse=True)
        slopes = np.zeros((len(own), SIZE))
        np.add.at(slopes, at.reshape(-1, rows.shape[1]), word_slopes[moved][:, None])
        slopes[own == 0] = 0
        own, slope = np.append(own, rest), np.concatenate([slopes, tail]) / len(batch) - 1e-5 * weights[np.append(own, rest)]
        memory[own] += slope * slope
        weights[own] += 0.05 * slope / np.sqrt(memory[own])


def _shift(logits: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> float:
    """What to add so that a score of ``THRESHOLD`` separates the labels with the least cost of errors.

    Each logit and label stands for ``numbers`` texts.
    """
    order = np.argsort(logits, kind="stable")
    ranked, positive, clean = logits[order], (labels * numbers)[order], ((1 - labels) * numbers)[order]
    errors = np.cumsum(np.append(0, positive)) + CAUTION * (clean.sum() - np.cumsum(np.append(0, clean)))
    edges = np.concatenate((ranked[:1] - 2, ranked, ranked[-1:] + 2))
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    cut = max(best, key=lambda i: edges[i + 1] - edges[i])
    return float(np.log(THRESHOLD / (1 - THRESHOLD)) - (edges[cut] + edges[cut + 1]) / 2)


def shifts(languages: int, language: np.ndarray, logits: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``Model.shifts``, each set by the texts of its language and, as much as ``COMMON`` positive ones, by all."""
    positive = (labels * numbers).sum()
    if not positive:
        return np.zeros(languages)
    return np.array([_shift(logits, labels, numbers * ((language == k) + COMMON / positive)) for k in range(languages)])


def train(texts: list[str], labels: np.ndarray, languages: list[str], steps: int = 240, seed: int = 5) -> Model:
    """Fit one classifier to a few texts with labels 0 or 1, a fifth of which only sets the thresholds."""
    order = np.random.default_rng(seed).permutation(len(texts))
    fit, held = order[len(order) // 5 :], order[: len(order) // 5]
    names = sorted({str(x) for x in languages}) or [""]
    own = [texts[i] for i in fit]
    found, text = texts_with(Reader(), own)
    seen, at, number = np.unique(found, return_inverse=True, return_counts=True)
    present, spoken = np.zeros((2, len(seen))), np.zeros((len(seen), len(names)))
    np.add.at(present, (labels[fit][text], at), 1)
    np.add.at(spoken, (at, np.array([names.index(str(languages[i])) for i in fit], np.int64)[text]), 1)
    often = number > 1
    weights = new_weights(present[:, often], labels[fit].mean() if len(fit) else 0.5, seed)
    improve(weights, Reader(seen[often]), own, labels[fit], steps, seed)
    model = Model(seen[often], [weights], language_shares(spoken[often]), np.zeros(len(names)))
    check = held if len(held) and labels[held].any() else order
    if len(check):
        logits, language = Scorer(model).logits([texts[i] for i in check])
        model.shifts = shifts(len(names), language, logits, labels[check], np.ones(len(check)))
    return model


class Scorer:
    """Scores whole texts between 0 and 1."""

    def __init__(self, model: Model):
        self._model, self._read = model, Reader(model.buckets)
        words, filters, self._ends = zip(*map(_split, model.members))
        self._words = np.concatenate(words, axis=1).astype(np.float32)
        # One table for all members: each one's filters see only its own embeddings.
        self._filters = np.zeros((PLACES, self._words.shape[1], len(words) * FILTERS), np.float32)
        for k, own in enumerate(filters):
            self._filters[:, k * SIZE : (k + 1) * SIZE, k * FILTERS : (k + 1) * FILTERS] = own.transpose(0, 2, 1)

    def logits(self, texts: list[str], each: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """What each text scores before the shift (or, with ``each``, by each member), and the language whose words it uses."""
        rows, places, starts = self._read(texts)
        answers = self._words[rows].sum(axis=1) @ self._filters
        tops = [top for _, top in _pooled(answers, places, starts)]
        found = []
        for k, end in enumerate(self._ends):
            top = np.concatenate([top[:, k * FILTERS : (k + 1) * FILTERS] for top in tops], axis=1)
            found.append(np.maximum(top + end[:TOTAL], 0) @ end[TOTAL : 2 * TOTAL] + end[2 * TOTAL])
        spoken = np.add.reduceat(self._model.languages[rows[:, 0]][places], starts, axis=0).argmax(axis=1)
        return np.stack(found, axis=1) if each else np.mean(found, axis=0), spoken

    def __call__(self, texts: list[str]) -> np.ndarray:
        """One score for each text; they are held in memory together."""
        logits, language = self.logits(texts)
        return 1 / (1 + np.exp(-np.clip(logits + self._model.shifts[language], -500, 500)))
