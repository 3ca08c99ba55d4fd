"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from settlekit.llm import spelling
from settlekit.llm.spelling import grow, letter_counts, letter_runs, letters_of, near_words, one_edit, spelling_variants


def apart(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n, letters="abcé", seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([6, 7, 8, 9, 70]))) for _ in range(n)]
    return words + [w[:3] + w[4:] for w in words] + [w[:2] + "z" + w[2:] for w in words[: n // 2]]


def expected(words):
    n = Counter(w for w in words if w)
    kept = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [x for x in kept if apart(w, x)] for w in kept}
    form = {w: min(xs, key=lambda x: (-kept[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if kept[x] >= 10 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), c, len(near[w]), kept.get(form.get(w))) for w, c in kept.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    words = [w for w in made_up_words(300) for _ in range(rng.choice([1, 2, 3, 20, 40, 400]))] + [None, "", "a"]
    # A chain of forms: each word leads to one ten times as frequent.
    words += ["qqqqqqq"] * 2 + ["qqqqqqqq"] * 20 + ["qqqqqqqqq"] * 200
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {tuple(r) for r in got} == expected(words) and len(got) == len(expected(words))
    assert ("qqqqqqq", "qqqqqqqq", "qqqqqqqqq", 2, 1, 20) in {tuple(r) for r in got}


def test_words_are_found_across_cells(monkeypatch):
    words = sorted({w for w in made_up_words(2000, "abcdef") if len(w) == 8})
    longer = sorted({w for w in made_up_words(2000, "abcdef", 3) if len(w) == 9})
    monkeypatch.setattr(spelling, "LEAF_WORDS", 5)
    for guests, own in ((words, words), (words, longer)):
        a, b = near_words(guests, own)
        assert sorted(zip(a, b)) == [(i, j) for i, x in enumerate(guests) for j, y in enumerate(own) if apart(x, y)]
    counts = letter_counts(letters_of(words))
    tree = grow(counts[::7], np.arange(len(counts[::7])), 20, (np.zeros(32, np.int8), np.full(32, 9, np.int8)))
    homes = np.concatenate([which for _, which in tree.search(counts, 0, np.arange(len(words)))])
    assert sorted(homes) == list(range(len(words))) and len(list(tree.leaves())) > 5
    reached = {id(leaf): set(which) for leaf, which in tree.search(counts, 2, np.arange(len(words)))}
    cell = {w: id(leaf) for leaf, which in tree.search(counts, 0, np.arange(len(words))) for w in which}
    assert all(i in reached[cell[j]] for i, j in zip(*near_words(words, words)))


@pytest.mark.parametrize("a, b, same", [("abcdefg", "abcdefgh", True), ("abcdefg", "xabcdefg", True), ("aaaaaaa", "aaaaaaaa", True), ("abcdefg", "abxdefgh", False), ("abcdefg", "abcdefg", False), ("abcdefg", "abxdefg", True), ("abcdefg", "bacdefg", False)])
def test_one_edit(a, b, same):
    assert one_edit(letters_of([a]), letters_of([b]))[0] == same


def test_letter_runs_and_empty_table(spark):
    docs = spark.createDataFrame([("Ünder-STANDING éÉtranger-x 1abcdefg2 short",), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(letter_runs("text")).collect()] == [["standing", "éÉtranger", "abcdefg"], None, []]
    assert spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
