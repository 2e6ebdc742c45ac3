"""A linear-chain conditional random field that tags tokens as beginning, inside or outside of a secret."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from math import log2
from zlib import crc32

import numpy as np

from tenderlog.llm.memory import forget_rare, kept

TOKEN = re.compile(r"[\w+/.\-]+|[^\s\w]")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Hashed features of one kind, and kinds: of the token, of the one before it, of the one after it, of the file.
SPACE = 1 << 13
OWN, BEFORE, AFTER, FILE = range(4)
#: Tokens whose scores one Python worker remembers, also while later jobs need its memory.
KNOWN = 1 << 16
#: Training windows of a text without secrets in them: around so many tokens with digits, and one for so many tokens.
WITH_DIGITS, APART = 20, 400


def shape(word: str) -> str:
    """Letter cases and digits of a word, without repeats: "Ab12c" gives "Aa0a"."""
    if word.isalpha() and word[1:].islower():  # most words, told at once
        return "Aa" if word[0].isupper() else "a"
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word]
    return "".join(c for c, last in zip(kinds, ["", *kinds]) if c != last)


def hashed(name: str) -> int:
    return crc32(name.encode()) % SPACE


@lru_cache(maxsize=1 << 14)
def _form_features(form: str, switches: int, length: int, letters: bool, hexadecimal: bool, long: bool) -> tuple[int, ...]:
    names = [
        "bias",
        f"form {form}",
        f"switches {switches} length {length}",
        f"mixed {'0' in form} {letters} {hexadecimal} {long}",
    ]
    return tuple(map(hashed, names))


def token_features(word: str) -> tuple[int, ...]:
    """Hashed features of one token: shape, length, switches between kinds of characters, text.

    Text counts without case, and only in words without digits: no key occurs twice.
    """
    form = shape(word)
    text = "" if "0" in form else word.lower()
    letters = "a" in form or "A" in form
    size, switches = min(len(word).bit_length(), 7), min(len(form), 12) // 2
    hexadecimal = not word.strip("0123456789abcdef")
    return *_form_features(form[:4], switches, size, letters, hexadecimal, len(word) >= 12), hashed(f"text {text}")


def file_features(text: str) -> list[int]:
    """Hashed features of a whole text: its length and how often it assigns something."""
    names = [f"length {len(text).bit_length() // 4}", f"assigns {min(8, int(log2(1 + text.count('=') + text.count(':'))))}"]
    return [hashed(name) for name in names]


@dataclass(frozen=True)
class Tagger:
    """Weights: for each kind of feature, feature and tag; and for each tag after another."""

    weights: np.ndarray  # 4 x SPACE x 3
    moves: np.ndarray  # 3 x 3

    def margin(self) -> float:
        """By how much a neighbour can at most speak for another tag than OUTSIDE."""
        m = self.moves
        gains = m[:, None, :] + m.T[None, :, :] - m[:, OUTSIDE][:, None, None] - m[OUTSIDE][None, :, None]
        return float(max(0.0, gains.max()))


def scores(tagger: Tagger, tokens: list[tuple[int, ...]], file: list[int]) -> np.ndarray:
    """Score of each tag for each token, given the features of all."""
    w = tagger.weights
    own, left, right = (np.array([w[k][list(f)].sum(axis=0) for f in tokens]) for k in (OWN, BEFORE, AFTER))
    own = own + w[FILE][file].sum(axis=0)
    own[1:] += left[:-1]
    own[:-1] += right[1:]
    return own


def viterbi(found: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best sequence of tags between two tokens that lie outside."""
    best, back = found[0] + moves[OUTSIDE], []
    for row in found[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


class Decoder:
    """Tags whole texts.

    A token whose own score for OUTSIDE exceeds the others by more than its
    neighbours could outweigh lies outside in every best sequence, so the
    search runs only over the tokens between such ones; its result is that of
    a search over the whole text.
    """

    def __init__(self, tagger: Tagger):
        self._tagger, self._margin = tagger, tagger.margin()
        self._place: dict[str, int] = {}
        self._scores = np.zeros((1024, 3, 3))

    def _learn(self, words: set[str]) -> None:
        first = len(self._place)
        while len(self._scores) < first + len(words):
            self._scores = np.concatenate((self._scores, np.zeros_like(self._scores)))
        self._place.update(zip(words, range(first, first + len(words))))
        features = np.array(list(map(token_features, words)))
        own = self._tagger.weights[:3, features].sum(axis=2)  # kinds x words x tags
        self._scores[first : first + len(words)] = own.transpose(1, 0, 2)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each tagged secret."""
        words = TOKEN.findall(text)
        if not words:
            return []
        forget_rare(self._place, KNOWN)  # between texts, so the places of one text stay valid
        places = list(map(self._place.get, words))
        if None in places:
            self._learn({w for w, p in zip(words, places) if p is None})
            places = list(map(self._place.__getitem__, words))
        parts = self._scores[places]
        found = parts[:, OWN] + self._tagger.weights[FILE][file_features(text)].sum(axis=0)
        found[1:] += parts[:-1, BEFORE]
        found[:-1] += parts[1:, AFTER]
        open_ = np.flatnonzero(found[:, OUTSIDE] - found[:, 1:].max(axis=1) <= self._margin)
        if not len(open_):
            return []
        tags = np.zeros(len(words), int)
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            tags[run] = viterbi(found[run], self._tagger.moves)
        if not tags.any():
            return []
        spans: list[list[int]] = []
        for i, (tag, last, m) in enumerate(zip(tags, [OUTSIDE, *tags], TOKEN.finditer(text))):
            if tag == INSIDE and last != OUTSIDE:
                spans[-1][1] = m.end()
            elif tag != OUTSIDE:
                spans.append([m.start(), m.end()])
        return [(a, b) for a, b in spans]


def _decoder(weights: bytes, moves: bytes) -> Decoder:
    return Decoder(Tagger(np.frombuffer(weights).reshape(4, SPACE, 3), np.frombuffer(moves).reshape(3, 3)))


def decoder(weights: bytes, moves: bytes) -> Decoder:
    """One decoder for each Python worker, kept from task to task."""
    return kept(_decoder, weights, moves)


def _windows(texts: list[str], secrets: list[list[tuple[int, int]]], width: int) -> tuple[list, list, list]:
    """Windows of tokens to learn from: around secrets, around some tokens with digits, and at even distances.

    Windows of short texts are filled up with tokens that have the feature
    ``SPACE``, which no real token has.
    """
    tokens, files, tags = [], [], []
    for text, spans in zip(texts, secrets):
        found = list(TOKEN.finditer(text))
        tag = np.zeros(max(width, len(found)), int)
        starts = np.array([m.start() for m in found])
        for a, b in spans:
            i, j = np.searchsorted(starts, (a, b))
            tag[i:j], tag[i : i + 1] = INSIDE, BEGIN
        odd = [i for i, m in enumerate(found) if not tag[i] and any(map(str.isdigit, m[0]))]
        odd = odd[:: -(-len(odd) // WITH_DIGITS) or 1]
        for middle in {*np.flatnonzero(tag == BEGIN).tolist(), *odd, *range(0, len(found), APART)}:
            low = max(0, min(middle - width // 2, len(found) - width))
            own = [token_features(m[0]) for m in found[low : low + width]]
            tokens.append(own + [(SPACE,) * len(own[0])] * (width - len(own)))
            files.append(file_features(text))
            tags.append(tag[low : low + width])
    return tokens, files, tags


def _added(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` (one row of tags for each row of places) by place."""
    each = places.shape[-1]
    return np.stack([np.bincount(places.ravel(), np.repeat(v.ravel(), each), size) for v in np.moveaxis(values, -1, 0)], axis=1)


def train(texts: list[str], secrets: list[list[tuple[int, int]]], steps: int = 120, width: int = 9) -> Tagger:
    """Fit the weights to texts with known secrets by gradient ascent on the likelihood of their tags."""
    tokens, files, tags = _windows(texts, secrets, width)
    weights, moves = np.zeros((4, SPACE + 1, 3)), np.zeros((3, 3))
    if not any((t != OUTSIDE).any() for t in tags):
        weights[FILE, :, OUTSIDE] = 100.0  # nothing to learn from: no token is tagged
        return Tagger(weights[:, :SPACE], moves)
    weights[OWN, SPACE, 1:] = -100.0  # what fills up a window lies outside
    own, file, gold = np.array(tokens), np.array(files), np.array(tags)
    each = np.eye(3)
    observed, steps_seen = each[gold], each[gold[:, :-1]][..., None] * each[gold[:, 1:]][..., None, :]
    memory = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        found = weights[OWN][own].sum(axis=2) + weights[FILE][file].sum(axis=1)[:, None]
        found[:, 1:] += weights[BEFORE][own[:, :-1]].sum(axis=2)
        found[:, :-1] += weights[AFTER][own[:, 1:]].sum(axis=2)
        ahead, behind = found.copy(), np.zeros_like(found)
        total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        for t in range(1, width):
            ahead[:, t] += total(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(width - 2, -1, -1):
            behind[:, t] = total(moves + (found[:, t + 1] + behind[:, t + 1])[:, None], 2)
        whole = total(ahead[:, -1], 1)[:, None, None]
        off = observed - np.exp(ahead + behind - whole)
        pairs = ahead[:, :-1, :, None] + moves + (found[:, 1:] + behind[:, 1:])[:, :, None]
        gradient = np.stack(
            [
                _added(own, off, SPACE + 1),
                _added(own[:, :-1], off[:, 1:], SPACE + 1),
                _added(own[:, 1:], off[:, :-1], SPACE + 1),
                _added(file, off.sum(axis=1), SPACE + 1),
            ]
        )
        slopes = gradient - 0.05 * weights, (steps_seen - np.exp(pairs - whole[..., None])).sum(axis=(0, 1)) - 0.05 * moves
        slopes[0][:, SPACE] = 0
        for value, slope, past in zip((weights, moves), slopes, memory):
            past += slope * slope
            value += 0.3 * slope / np.sqrt(past)
    return Tagger(weights[:, :SPACE].copy(), moves)
