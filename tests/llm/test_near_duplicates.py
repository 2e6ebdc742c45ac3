import re

import numpy as np
import xxhash

from tenderlog.llm.components import forest, smallest_reachable
from tenderlog.llm.simhash import fingerprint, keep_one, near_duplicates
from tenderlog.llm.storage import stored
from tenderlog.llm.vector_dedup import near_vectors


def groups(n, links):
    """Smallest reachable item of each, by plain search."""
    near = {i: {i} for i in range(n)}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for i in range(n):
        if i not in found:
            seen, open_ = {i}, [i]
            while open_:
                new = near[open_.pop()] - seen
                seen |= new
                open_ += new
            found |= dict.fromkeys(seen, i)
    return [found[i] for i in range(n)]


def test_components_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(60)]
    star = [(70, i) for i in range(71, 130)]
    some = rng.integers(130, 300, (90, 2)).tolist()
    links = chain + star + some
    items = stored(spark.range(300).selectExpr("id", "id as least"), "items")
    found = smallest_reachable(items, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component_id"] for r in found} == dict(enumerate(groups(300, links)))
    a, b = np.array(links).T
    assert forest(a, b, 300).tolist() == groups(300, links)


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def test_fingerprint_counts_every_shingle():
    for text in [None, "", "  ", "One", "two Words", "a b c d a b c d", "ÉTÉ été Aa\tb\x0bc\n d" * 50]:
        assert fingerprint(text) == plain_fingerprint(text)


def varied(rng, n):
    """Made-up texts in families that differ by a few words."""
    texts = []
    for _ in range(n):
        words = [f"w{x}" for x in rng.integers(0, 5000, 300)]
        for _ in range(int(rng.integers(1, 6))):
            copy = list(words)
            copy[int(rng.integers(0, 300))] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    texts = varied(np.random.default_rng(4), 60)
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made)
    rows = docs.collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    group = groups(len(rows), links)
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    expected = [(r["doc_id"], p, least[g]) for r, p, g in zip(rows, prints, group)]
    found = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert len(links) > 60

    kept = keep_one(docs).collect()
    assert len(kept) == len(set(group))
    assert {r["doc_id"] for r in kept} == set(least.values())
    assert keep_one(odd_docs).columns == odd_docs.columns
    assert near_duplicates(docs.limit(0)).collect() == [] == keep_one(docs.limit(0)).collect()


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = []
    for i in range(400):
        v = centres[i % 40] + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.12])
        rows.append((i, (v * rng.choice([1.0, 3.0])).tolist(), int(i % 3)))
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] * 16, [None] + [1.0] * 15, [1.0], [1e300] * 16, [1e-300] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0), (2001, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def usable(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and any(v)

    units = [np.array(v) / max(map(abs, v)) if usable(v, g) else None for _, v, g in rows]
    units = [u if u is None else u / np.linalg.norm(u) for u in units]
    links = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.98
    ]
    group, count = groups(len(rows), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    expected = [(r[0], int(n), rows[g][0]) for r, n, g in zip(rows, count, group)]
    assert sorted(map(tuple, near_vectors(table).collect())) == sorted(expected)
    assert len(links) > 200
    assert near_vectors(table.limit(0)).collect() == []
