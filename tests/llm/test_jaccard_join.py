"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from settlekit.llm import jaccard_join
from settlekit.llm.jaccard_join import drop_near_copies, link_documents, signatures


def _sets(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split(" ")
    w = [x for y in w for x in y.split("\n") if x]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _expected(rows):
    sets, group = [_sets(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    return sorted((d, len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g)) for (d, _), s, g in zip(rows, sets, group))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \n "), (1003, "one two"), (1004, "One TWO"), (1005, "one two three")]
    for base in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 12, 30, 80, 300]))]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 60 if copy else 0):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((base * 10 + copy, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in link_documents(docs).collect())
    assert got == _expected(rows)
    docs = docs.withColumn("component_id", F.lit("kept as it is"))
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({c for _, _, c in _expected(rows)})


def test_what_pivots_leave_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    rng = random.Random(8)
    sets = {k: sorted(rng.sample(range(k // 10 * 5, k // 10 * 5 + 22), 20)) for k in range(40)}
    members = spark.createDataFrame([(k % 2 if k < 38 else s, k, k) for k in sets for s in (0, 1)], "signature bigint, set bigint, group bigint")
    kept = spark.createDataFrame(list(sets.items()), "set bigint, shingles array<bigint>")
    got = {frozenset(r) for r in jaccard_join._remaining_links(members, kept).collect()}
    similar = lambda x, y: 100 * len({*x} & {*y}) >= 75 * len({*x} | {*y})
    expected = {frozenset((a, b)) for a in sets for b in range(a) if similar(sets[a], sets[b])}
    assert len(expected) > 20 and got == expected


def test_linked_pairs_share_a_signature():
    rng = np.random.default_rng(5)
    missed = 0
    for size in (8, 16, 30, 50, 100, 300, 1000):
        for _ in range(300):
            a = rng.integers(0, 2**63, size, dtype=np.uint64)
            common = -(-6 * size // 7)  # of two sets of this size, this is a similarity of 0.75
            b = np.concatenate([a[:common], rng.integers(0, 2**63, size - common, dtype=np.uint64)])
            missed += not set(signatures(np.sort(a)).tolist()) & set(signatures(np.sort(b)).tolist())
    assert missed <= 2


def test_small_linked_pairs_always_share_a_signature():
    rng = np.random.default_rng(6)
    for common in range(1, 11):
        for more in range(11 - common):
            for other in range(more, 11 - common):
                if common < 0.75 * (common + more + other):
                    continue
                for _ in range(400):
                    a = rng.integers(0, 2**63, common + more + other, dtype=np.uint64)
                    x, y = np.sort(a[: common + more]), np.sort(np.concatenate([a[:common], a[common + more :]]))
                    assert np.isin(signatures(x), signatures(y)).any(), (len(x), len(y))


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
