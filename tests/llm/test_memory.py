"""What workers remember about words changes the speed of a job, never its result."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tenderlog.llm import tagger, textcnn, tokens


def test_full_memories_change_no_result(monkeypatch):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcAB01") for _ in range(draw.randint(1, 5)))
    texts = [" ".join(word() for _ in range(draw.randint(0, 60))) for _ in range(200)]  # made up for the test
    weights, moves = (np.random.default_rng(1).normal(0, 1, n) for n in ((4, tagger.SPACE, 3), (3, 3)))
    model = textcnn.train(texts[:60], np.arange(60) % 2, ["x"] * 60, steps=5)
    vocabulary = tokens.read_vocabulary()

    def results():
        tag, score = tagger.Decoder(tagger.Tagger(weights, moves)), textcnn.Scorer(model)
        encode = tokens.Encoder(vocabulary)
        return [(tag.spans(t), float(score([t])[0]), *encode(pa.array([t]))) for t in texts]

    expected = results()
    monkeypatch.setattr(tagger, "KNOWN", 50)
    monkeypatch.setattr(textcnn, "KNOWN", 50)
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 50)
    assert results() == expected


def held_by(read, texts):
    """Bytes that stay in use after reading some texts."""
    tracemalloc.start()
    for text in texts:
        read(text)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    return held


def test_forms_of_a_word_are_remembered_once():
    encode = tokens.Encoder(tokens.read_vocabulary())
    before = len(encode._known)
    once, many = encode(pa.array(["tender", "Tender tender. TENDER, tender"]))
    assert len(encode._known) == before + 1
    assert many.count(once[:-4]) == 4


def test_classifier_remembers_words_in_little_memory():
    read = textcnn.Reader()
    texts = [" ".join(f"w{i:x}x{k:x}" for k in range(1000)) for i in range(40)]  # made up for the test
    assert held_by(lambda t: read([t]), texts) < 40_000 * 200


def test_tagger_remembers_a_bounded_number_of_words():
    tag = tagger.Decoder(tagger.Tagger(np.zeros((4, tagger.SPACE, 3)) + [100.0, 0, 0], np.zeros((3, 3))))
    texts = [" ".join(f"w{i:x}x{k:x}" for k in range(5000)) for i in range(30)]  # made up for the test
    assert held_by(tag.spans, texts) < 25e6
