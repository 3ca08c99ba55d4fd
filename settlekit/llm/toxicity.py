"""Toxic texts, also where their words are disguised.

A disguised word (leetspeak, letters repeated or spaced out, separators inside) is a noisy
observation of a plain one. Each such token becomes a lattice of the letters it may stand
for, and the Viterbi path under a character trigram model restores it. The model is
counted over all documents, the restored words are scored by weights learned from labels.

A null text counts as empty and holds no toxic word. Every input row gets a score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from math import comb, exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.labels import MAX_TRAINING_DOCS, held_out, training_rows

# What a sign may stand for; the empty string means that it only separates letters.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "-": "", ".": "", "_": "", "'": "",
}
# Longer tokens are no words.
MAX_WORD = 40
PREFIXES = (4, 5, 6)
KNOWN_WORDS = 300_000
# Letters counted at once, which bounds a worker's memory.
SLICE = 1 << 20


def _plain(byte: int) -> int:
    """The unaccented small letter of a Latin-1 byte, or the byte itself."""
    letter = unicodedata.normalize("NFKD", chr(byte).lower().replace("ß", "s"))[0]
    return ord(letter) if "a" <= letter <= "z" else byte


PLAIN = bytes(map(_plain, range(256)))
SYMBOL = bytes(b - 96 if 97 <= b <= 122 else 0 for b in PLAIN)
SIGNS = "".join(chr(b) for b in range(33, 127) if not chr(b).isalnum())
# Signs that may be the first letter of a word.
LEADING = "@$!|(+"
SPACED = re.compile(r"(?<!\S)(?:[a-z0-9@$!|][ ._*-]){3,}[a-z0-9@$!|](?![a-z0-9])")
THRICE = re.compile(r"([a-z])\1\1+")
# Letters that Latin-1 lacks; words with one are scored as they stand.
FURTHER = re.compile(r"[^\W\x00-\xff]")
WORD = re.compile(r"\w+")


def _slices(texts: Iterable[str | None]) -> Iterator[str]:
    """All texts, joined by spaces, in slices of at most ``SLICE`` letters; each repeats the last two of the one before."""
    joined, size = [], 0
    for text in texts:
        if text:
            joined.append(text)
            size += len(text)
        if size > SLICE:
            yield from _cut("  ".join(joined))
            joined, size = [], 0
    yield from _cut("  ".join(joined))


def _cut(text: str) -> Iterator[str]:
    text = f"  {text} "
    for start in range(0, len(text) - 2, SLICE - 2):
        yield text[start : start + SLICE]


def _trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(27**3, dtype=np.int64)
    for batch in batches:
        for text in _slices(batch["text"]):
            s = np.frombuffer(text.encode("latin-1", "replace").translate(SYMBOL), dtype=np.uint8).astype(np.int32)
            total += np.bincount(s[:-2] * 729 + s[1:-1] * 27 + s[2:], minlength=27**3)
    yield pd.DataFrame({"code": np.flatnonzero(total), "n": total[total > 0]})


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter (or word end) after two others, over all documents.

    At most 27 cubed counts come to the driver."""
    rows = docs.select("text").mapInPandas(_trigrams, "code int, n bigint").groupBy("code").agg(F.sum("n")).collect()
    counts = np.full(27**3, 0.1)
    for code, n in rows:
        counts[code] += n
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def lattice(token: str) -> list[tuple[str, ...]]:
    """The strings that each sign, or run of one letter, may stand for."""
    out = []
    for m in re.finditer(r"([a-z])\1*|.", token):
        if m[1]:
            out.append((m[1], m[1] * 2) if len(m[0]) > 2 else (m[0],))
        else:
            out.append(tuple(STANDS_FOR.get(m[0], "")) or ("",))
    return out


def restore(token: str, model: np.ndarray) -> str:
    """Most likely plain word behind a disguised token."""
    paths = {(0, 0): (0.0, "")}
    for choices in lattice(token):
        best: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (p, word) in paths.items():
            for choice in choices:
                q, x, y = p, a, b
                for c in choice:
                    z = ord(c) - 96
                    q, x, y = q + float(model[x, y, z]), y, z
                if (x, y) not in best or q > best[x, y][0]:
                    best[x, y] = (q, word + choice)
        paths = best
    return max((p + float(model[a, b, 0]), word) for (a, b), (p, word) in paths.items())[1]


def separate(letters: str, model: np.ndarray) -> list[str]:
    """Most likely words behind a phrase whose letters all stood apart: a word may end at every gap."""
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for choices in map(lambda c: tuple(STANDS_FOR.get(c, c)), letters):
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (p, before) in paths.items():
            for letter in choices:
                z = ord(letter) - 96
                if not 0 < z < 27:
                    continue
                on = p + float(model[a, b, z])
                if (b, z) not in best or on > best[b, z][0]:
                    best[b, z] = (on, (letter, before))
                if b:
                    new = p + float(model[a, b, 0]) + float(model[b, 0, z])
                    if (0, z) not in best or new > best[0, z][0]:
                        best[0, z] = (new, (" " + letter, before))
        paths = best or paths
    _, last = max(((p + float(model[a, b, 0]), node) for (a, b), (p, node) in paths.items()), key=lambda x: x[0])
    out = []
    while last:
        out.append(last[0])
        last = last[1]
    return "".join(reversed(out)).split()


class Reader:
    """Words of texts as ``of`` sees them; keeps what it has found for each token."""

    def __init__(self, model: np.ndarray, of):
        self.model, self.of, self.known = model, of, {}

    def _found(self, token: str) -> list:
        """Results for the token without its outer signs and, if disguised, for what it restores to."""
        bare = token.strip(SIGNS)
        words = [bare]
        core = token.rstrip(SIGNS).lstrip(SIGNS.translate({ord(c): None for c in LEADING}))
        if (core != bare or not bare.isalpha() or THRICE.search(bare)) and 2 < len(core) <= MAX_WORD:
            words.append(restore(core, self.model))
        return [x for w in words if (x := self.of(w))]

    def read(self, text: str | None) -> list:
        """Results for all distinct tokens of ``text``; empty ones are left out."""
        if not text:
            return []
        plain = text.encode("latin-1", "replace").translate(PLAIN).decode("latin-1")
        tokens = set(plain.split())
        for m in SPACED.finditer(plain):
            letters = re.sub(r"[ ._*-]", "", m[0])
            tokens.update((letters, *separate(letters, self.model)))
        if not text.isascii() and FURTHER.search(text):
            tokens.update(w for w in WORD.findall(text.lower()) if FURTHER.search(w))
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for token in tokens.difference(known):
            known[token] = self._found(token)
        return [x for t in tokens for x in known[t]]


def features(word: str) -> tuple[str, ...]:
    """The word and its beginnings, which inflected forms share."""
    return (word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)) if len(word) >= 3 else ()


def _unlikely(hits: int, of: int, share: float) -> float:
    """Chance of at least ``hits`` toxic texts among ``of`` texts that have a feature without bearing."""
    return 1.0 if hits == 0 else sum(comb(of, k) * share**k * (1 - share) ** (of - k) for k in range(hits, min(of, hits + 60) + 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, model: np.ndarray, max_training_docs: int = MAX_TRAINING_DOCS):
    """Weights of toxic words and beginnings, and intercept and slope of the score."""
    rows = training_rows(docs.select("doc_id", "text"), labels, "toxic", max_training_docs).select("text", "label")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, reader = (Counter(), Counter()), Reader(model, features)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label == 1].update({f for fs in reader.read(text) for f in fs} | {""})
        yield pd.DataFrame([(f, seen[1][f], seen[0][f]) for f in seen[0].keys() | seen[1].keys()], columns=["feature", "toxic", "clean"])

    counts = rows.mapInPandas(counted, "feature string, toxic bigint, clean bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = counts.orderBy("feature").limit(1).collect()
    if not totals or not totals[0]["toxic"]:
        return {}, -20.0, 0.0
    _, p, n = totals[0]
    odds = F.log((F.col("toxic") + 0.5) / (p + 1.0)) - F.log((F.col("clean") + 0.5) / (n + 1.0))
    found = counts.filter("feature <> '' and toxic > 1").withColumn("odds", odds).filter("odds > 1.5")
    # No more features than the bounded training texts have.
    weights = {r["feature"]: r["odds"] for r in found.collect() if _unlikely(r["toxic"], min(500, r["toxic"] + r["clean"]), p / (p + n)) < 1e-3}

    @F.pandas_udf("double")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model, _weight_of(weights))
        for batch in texts:
            yield pd.Series([sum(reader.read(t)) for t in batch], dtype=float)

    x = rows.select(evidence("text").alias("x"), "label").toPandas()
    return weights, *_logistic(x["x"].to_numpy(), (x["label"] == 1).to_numpy(dtype=float))


def _weight_of(weights: dict[str, float]):
    return lambda word: max((weights.get(f, 0.0) for f in features(word)), default=0.0)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic fit (Newton steps)."""
    a = np.stack([np.ones(len(x)), x], axis=1)
    w, ridge = np.zeros(2), np.diag([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + ridge, a.T @ (p - y) + ridge @ w)
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def with_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity", max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``docs`` with the probability that a text is toxic in ``column``."""
    model = character_model(docs)
    weights, intercept, slope = fit_toxicity(docs, labels, model, max_training_docs)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model, _weight_of(weights))
        for batch in texts:
            yield pd.Series([1 / (1 + exp(-max(-30.0, min(30.0, intercept + slope * sum(reader.read(t)))))) for t in batch], dtype=float)

    return docs.withColumn(column, score.asNondeterministic()("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    d = with_toxicity(docs.select("doc_id", "text"), labels, "score")
    return d.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
