"""Token ids of whole texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tenderlog.llm.memory import kept

#: The id that ends each document.
END_ID = 1
#: Words whose ids one Python worker remembers.
KNOWN_WORDS = 1 << 18
#: Bytes of text that are looked up together, and words that are encoded as one text.
AT_ONCE, JOINED = 1 << 21, 64
#: Words of European letters whose small forms are single letters.
LETTERS = "^[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+"
#: What may follow such a word.
MARKS = ["", ".", ","]
ID = np.dtype("<u4")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, to be sent to the tasks (a few MB, whatever the data).

    ``path`` defaults to word_bpe_49k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def copied(ids: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at ``places`` one after another, and where those of each end; ``starts`` tells where each word's ids begin."""
    first, length = starts[places], starts[places + 1] - starts[places]
    ends = np.cumsum(length)
    return ids[np.arange(length.sum()) + np.repeat(first - ends + length, length)], ends


class Encoder:
    """Turns texts into little-endian 32-bit ids, each text followed by the end id.

    Vocabularies that drop white space encode every word by itself, so each
    distinct word is encoded once and its ids are copied to where it occurs. If they
    also ignore case, words that differ only in capitals or in a stop or comma at the
    end are one word. Other vocabularies encode whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._end = np.array([END_ID], ID).tobytes()
        a, e, stop, both, spaced, marked = map(list, self._encode(["a", "é", ".", "a é", " \n a", "É."]))
        self._by_word = both == a + e and spaced == a
        self._by_letters = marked == e + stop
        # Ids that end a word, if the vocabulary marks them.
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ids = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(ids.values()) + 1, bool)
        self._ends[[i for word, i in ids.items() if suffix and word.endswith(suffix)]] = True
        # The words known, and where the ids of each begin.
        self._known, self._starts, self._ids = pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, ID)
        self._remember(pa.array(MARKS), *self._encode_apart(MARKS))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, ID) for x in found]

    def _encode_apart(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids and their numbers for any words."""
        ids = self._encode(words)
        return ids, np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_letters(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids and their numbers for words of letters, many encoded as one text; an id that ends a word tells them apart."""
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        ids, lengths = [], [np.zeros(0, np.int64)]
        for group, found in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self._ends[found]) + 1
            if len(ends) != len(group):
                apart, each = self._encode_apart(group)
                found, ends = np.concatenate(apart), np.cumsum(each)
            ids.append(found)
            lengths.append(np.diff(ends, prepend=0))
        return ids, np.concatenate(lengths)

    def _remember(self, words: pa.Array, ids: list[np.ndarray], lengths: np.ndarray) -> None:
        self._known = pa.concat_arrays([self._known, words])
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(lengths)))
        self._ids = np.concatenate((self._ids, *ids))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words are remembered; new ones are encoded."""
        places = pc.index_in(words, value_set=self._known).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        letters = np.zeros(len(new), bool)
        if self._by_letters:
            letters = pc.match_substring_regex(words.take(pa.array(new)), LETTERS + "$").to_numpy(zero_copy_only=False)
        for own, encode in ((new[letters], self._encode_letters), (new[~letters], self._encode_apart)):
            places[own] = np.arange(len(own)) + len(self._known)
            found = words.take(pa.array(own))
            self._remember(found, *encode(found.to_pylist()))
        return places

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words one after another, and where those of each begin."""
        heads, marks = words, np.zeros(len(words), np.int64)
        if self._by_letters:
            plain = pc.match_substring_regex(words, LETTERS + "[.,]?$")
            heads = pc.if_else(plain, pc.utf8_rtrim(pc.utf8_lower(words), "".join(MARKS)), words)
            for i, mark in enumerate(MARKS[1:], 1):
                marks[pc.and_(plain, pc.ends_with(words, mark)).to_numpy(zero_copy_only=False)] = i
        heads = heads.dictionary_encode()
        places = self._places(heads.dictionary)
        # The marks are known from the start.
        parts = np.column_stack((places[heads.indices.to_numpy()], marks)).ravel()
        ids, ends = copied(self._ids, self._starts, parts)
        return ids, np.append(0, ends[1::2])

    def _look_up(self, texts: pa.Array) -> Iterator[bytes]:
        if len(self._known) > KNOWN_WORDS:
            # Frequent words are met early, so most of what goes are words that occur once.
            self._known = pa.concat_arrays([self._known[: KNOWN_WORDS // 2]])
            self._starts = self._starts[: len(self._known) + 1].copy()
            self._ids = self._ids[: self._starts[-1]].copy()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        flat = words.flatten().dictionary_encode()
        ids, ends = copied(*self._encode_words(flat.dictionary), flat.indices.to_numpy())
        at = 0
        for last in ends[np.cumsum(pc.list_value_length(words).to_numpy()) - 1].tolist():
            yield ids[at:last].tobytes() + self._end
            at = last

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow column; null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            # As many texts as stay within the bound, at least one.
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + AT_ONCE, "right")))
            part = texts[at:end]
            yield from self._look_up(part) if self._by_word else (x.tobytes() + self._end for x in self._encode(part.to_pylist()))
            at = end


def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return kept(Encoder, vocabulary)
