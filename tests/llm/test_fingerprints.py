"""Fingerprints of equal, edited and unrelated texts."""

import numpy as np
import pandas as pd
import pytest

from settlekit.llm import fingerprints
from settlekit.llm.fingerprints import WINDOW, entropy_bins, entropy_ranks, fingerprint, fingerprint_likeness, fingerprints_of, likeness


def prose(seed, words=400):
    """Made-up text of invented words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnoprstuvwy"), rng.integers(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def ranks(spark):
    return entropy_ranks(spark.createDataFrame([(prose(i),) for i in range(20)] + [(None,)], "text string"))


def test_entropy_of_every_window():
    data = np.frombuffer((prose(1, 50) + "a" * 40 + "é").encode(), dtype=np.uint8)
    for start, got in enumerate(entropy_bins(data)):
        share = np.unique(data[start : start + WINDOW], return_counts=True)[1] / WINDOW
        assert abs(got - 255 * -(share * np.log2(share)).sum() / np.log2(WINDOW)) < 1.1


def test_likeness_follows_shared_text(ranks):
    a, b = prose(100, 2000), prose(101, 2000)
    half = len(a) // 2
    prints = fingerprints_of(pd.Series([a, b, a[:half] + b[half:], a]), ranks)
    assert prints[0] == prints[3] and likeness(prints[0], prints[3]) == 1
    assert likeness(prints[0], prints[1]) < 0.05
    assert 0.4 < likeness(prints[0], prints[2]) < 0.6 and likeness(prints[0], prints[2]) == likeness(prints[2], prints[0])


def test_a_text_has_one_fingerprint_whatever_lies_beside_it(ranks, monkeypatch):
    texts = [None, "", "x", "short text", "a" * 500, prose(5), prose(6, 30_000), "x", "é" * 17]
    together = fingerprints_of(pd.Series(texts), ranks)
    monkeypatch.setattr(fingerprints, "BLOCK", 1000)
    assert [fingerprints_of(pd.Series([t]), ranks)[0] for t in texts] == together.tolist()
    assert together[0] == together[1] == "" and all(together[2:]) and together[2] == together[7]


def test_columns(spark, ranks):
    docs = spark.createDataFrame([(prose(5), None, 1), (None, "x", 2), ("", None, 3)], "text string, other string, fingerprint int")
    got = docs.select(fingerprint_likeness(fingerprint("text", ranks), fingerprint("other", ranks))).collect()
    assert [r[0] for r in got] == [0, 0, 1]
    assert len(entropy_ranks(docs.limit(0))) == 256
