import os
import random
import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlog.llm.fillings import best_fit, lower_bound, pack
from tenderlog.llm.packing import pack_documents
from tenderlog.llm.storage import new_folder
from tenderlog.llm.token_files import decode_levels, encode_levels, fetch_tokens, read_tokens, tokens_at, write_tokens


def expected_ids(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = docs.select("doc_id", "text").collect()
    return [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows]


def ids_of(raw):
    return np.frombuffer(raw, "<u4").tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), min_size=1, max_size=2000))
def test_levels_give_back_every_id(ids):
    levels = encode_levels(np.array(ids, np.uint32))
    assert decode_levels(levels).tolist() == ids
    places = np.array(random.Random(len(ids)).choices(range(len(ids)), k=50))
    assert tokens_at(levels, places).tolist() == [ids[p] for p in places]


def test_token_files_hold_all_documents_in_order(spark, odd_docs):
    path = new_folder(spark, "tokens")
    write_tokens(odd_docs, path)
    found = sorted(read_tokens(spark, path).collect(), key=lambda r: r["start"])
    key = lambda x: (x[0] is not None, x[0] or 0, str(x[1]))
    assert sorted(((r["doc_id"], ids_of(r["ids"])) for r in found), key=key) == sorted(expected_ids(odd_docs), key=key)
    order = [r["doc_id"] for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found[:-1])]).tolist()

    known = {r["doc_id"]: ids_of(r["ids"]) for r in found}
    wanted = [(6, 0), (6, 12345), (7, len(known[7]) - 1), (7, len(known[7])), (8, 3), (8, 3), (77, 0), (1, -1)]
    read = fetch_tokens(spark, path, spark.createDataFrame(wanted, "doc_id long, position long")).collect()
    assert sorted(map(tuple, read)) == sorted((i, p, known[i][p]) for i, p in {w for w in wanted[:3]} | {(8, 3)})


def test_token_files_of_no_documents(spark, odd_docs):
    path = new_folder(spark, "tokens")
    write_tokens(odd_docs.limit(0), path)
    assert read_tokens(spark, path).collect() == []


def test_sequences_hold_every_token_once_without_gaps(spark, odd_docs):
    rows = pack_documents(odd_docs, capacity=64).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert r["length"] == len(ids_of(r["ids"])) <= 64
        assert r["start"] == 64 * r["piece"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).extend(ids_of(r["ids"]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert total == sum(len(ids) for _, ids in expected_ids(odd_docs))
    assert len(sequences) <= -(-total // 64) + 1
    assert pack_documents(odd_docs.limit(0)).collect() == []


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=8))
def test_fillings_hold_every_length_and_beat_best_fit(counts):
    found = pack(counts, 30)
    used = {}
    for filling, times in found.items():
        assert sum(n * k for n, k in filling) <= 30
        for n, k in filling:
            used[n] = used.get(n, 0) + k * times
    assert used == counts
    assert lower_bound(counts, 30) <= found.total() <= best_fit(counts, 30).total()


def fewest(pieces, capacity, rooms=()):
    """The least number of sequences by trying every place for every piece."""
    if not pieces:
        return len(rooms)
    first, rest = pieces[0], pieces[1:]
    tried = [fewest(rest, capacity, (*rooms, capacity - first))]
    for i, room in enumerate(rooms):
        if first <= room and room not in rooms[:i]:
            tried.append(fewest(rest, capacity, (*rooms[:i], room - first, *rooms[i + 1 :])))
    return min(tried)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(3, 20), min_size=1, max_size=8))
def test_search_finds_the_fewest_sequences(pieces):
    assert pack(Counter(pieces), 20).total() == fewest(sorted(pieces, reverse=True), 20)


def test_search_in_many_lengths_needs_little_memory_and_reaches_the_bound():
    counts = Counter(np.random.default_rng(1).integers(1, 3500, 100_000).tolist())
    assert best_fit(counts, 4096).total() > lower_bound(counts, 4096)
    tracemalloc.start()
    found = pack(counts, 4096)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.total() == lower_bound(counts, 4096) and peak < 50e6


def test_completion_finds_a_packing_that_best_fit_misses():
    counts = {6: 2, 5: 2, 4: 2, 3: 2, 2: 2}  # fits 4 sequences of 10: 6+4, 6+4, 5+5, 3+3+2+2
    assert pack(counts, 10).total() == 4
    assert pack({44: 2, 36: 2, 28: 1, 24: 2, 32: 2}, 100).total() == lower_bound({44: 2, 36: 2, 28: 1, 24: 2, 32: 2}, 100) == 3
