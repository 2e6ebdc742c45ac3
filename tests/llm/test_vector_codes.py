"""Codebooks and clusters of vectors against brute force."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlog.llm.clusters import cluster_vectors, nearest_centroids, pivot_distances
from tenderlog.llm.codebooks import encode_vectors, learn_codebooks
from tenderlog.llm.point_tree import build_tree, nearest_entries


def nearest(points, entries):
    distance = ((points[:, None].astype(object) - entries[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def moved(points, entries, own):
    return np.array([points[own == i].sum(axis=0) // (own == i).sum() if (own == i).any() else e for i, e in enumerate(entries)])


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 300), st.integers(1, 17), st.integers(1, 4), st.sampled_from([2, 40, 5000]), st.integers(0, 99))
def test_two_trees_find_the_nearest_entry(number, entries, width, spread, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread, (number, width)) + rng.integers(0, 3, (number, 1)) * 4 * spread
    others = points[rng.integers(0, number, entries)]
    tree = build_tree(points, 4)
    found = nearest_entries(tree, build_tree(others, 1))
    chosen = np.full(number, -1)
    for level in range(tree.depth + 1):
        starts = tree.starts(level)
        for node, entry in zip(found.nodes - (1 << level) + 1, found.node_entries):
            if 0 <= node < 1 << level:
                chosen[tree.order[starts[node] : starts[node + 1]]] = entry
    chosen[tree.order[found.places]] = found.place_entries
    assert (chosen == nearest(points, others)[0]).all()


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 100), st.integers(1, 17), st.sampled_from([1, 30, 1 << 23]), st.integers(0, 99))
def test_pivots_find_the_nearest_centroid(number, entries, spread, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread, (number, 5))
    others = points[rng.integers(0, number, entries)]
    pivots = others[:3]
    own, distance = nearest_centroids(points, pivot_distances(points, pivots), others, pivots)
    wanted = nearest(points, others)
    assert (own == wanted[0]).all() and (distance == wanted[1]).all()


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up vectors with ties, repeats, odd values, a clashing column and one label for most."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 16) / 7 + i % 3], 1 if i % 4 else i % 12) for i in range(700)]
    rows += [(i, rows[i % 5][1], None) for i in range(700, 740)]
    odd = [None, [], [0.5] * 15, [0.5] * 15 + [None], [0.5] * 15 + [float("nan")], [float("-inf")] + [0.5] * 15]
    rows += [(-i - 1, v, 1) for i, v in enumerate(odd)]
    table = [(i, v, label, "x") for i, v, label in rows]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, cells string").repartition(5), rows[:740]


def test_codes(odd_vectors):
    table, kept = odd_vectors
    whole = np.floor(4096 * np.array([v for _, v, _ in kept])).astype(int)
    codes, errors, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:7]
        for _ in range(3):
            book = moved(part, book, nearest(part, book)[0])
        code, error = nearest(part, book)
        codes, errors, books = [*codes, code], errors + error, [*books, book]
    found = learn_codebooks(table, parts=4, entries=7, rounds=3, scale=4096, size=16)
    assert (found == np.array(books)).all()
    rows = encode_vectors(table, found, 4096).collect()
    got = sorted((r["vec_id"], r["label"] or 0, bytes(r["code"]), r["error"]) for r in rows)
    assert got == [(i, label or 0, bytes(c), e) for (i, _, label), c, e in zip(kept, np.array(codes, np.uint8).T, errors)]


def test_clusters(odd_vectors):
    table, kept = odd_vectors
    whole = np.floor(64 * np.array([v for _, v, _ in kept])).astype(int)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest())
    centroids = whole[order[:6]]
    for _ in range(3):
        centroids = moved(whole, centroids, nearest(whole, centroids)[0])
    own, distance = nearest(whole, centroids)
    found, got = cluster_vectors(table, clusters=6, rounds=3, scale=64, size=16)
    assert (got == centroids).all()
    assert sorted(map(tuple, found.collect())) == list(zip([i for i, _, _ in kept], own, distance))


def test_few_and_no_vectors(odd_vectors):
    table, kept = odd_vectors
    for rows, number in ((table.limit(0), 0), (table.where("vec_id in (3, 4)"), 2), (table.where("vec_id < 0"), 0)):
        books = learn_codebooks(rows, parts=4, entries=7, rounds=2, size=16)
        assert books.shape == (4, number, 4)
        assert [r["error"] for r in encode_vectors(rows, books).collect()] == [0] * number
        found, centroids = cluster_vectors(rows, clusters=5, size=16)
        assert [r["distance"] for r in found.collect()] == [0] * number == [0] * len(centroids)
