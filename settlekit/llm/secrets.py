"""Secrets in texts: known shapes, and strings that pass a battery of randomness tests.

Three shapes are always reported: values assigned to a password-like name, access key
ids, and long hexadecimal strings. Beyond them, every long token with letters is tested for
randomness in the alphabet of its inferred encoding: a chi-squared test of uniform use, a
runs test and a serial correlation test. A token that passes all three may still be ordinary
text, such as a few words joined by hyphens. So it is reported as ``random`` only if a model
of the corpus's own text makes it unlikely too. That is Benjamini-Hochberg controlled over
the whole corpus within classes of encoding and length: at most a share ``q`` of the reported
tokens are expected to be ordinary text.

A null text counts as empty and has no spans. Repeated rows are each scanned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.config import cut_lineage

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

# Alphabets from narrow to wide; a token's encoding is the first that holds it.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
PLACES = tuple({c: i for i, c in enumerate(alphabet)} for alphabet in ENCODINGS)
# p-values are kept in steps of a tenth of a power of ten, down to 10**-12.
STEPS_PER_POWER, LAST_STEP = 10, 120
# Tokens with a smaller p-value in the battery are not random.
LEAST_RANDOM = 1e-3
# Letters counted at once, which bounds a worker's memory.
SLICE = 1 << 20
SPAN = "array<struct<kind:int,start:bigint,end:bigint,cls:int,step:int>>"


# Symbols of the text model: 0 for anything that parts words, then a to z, A to Z, and any digit.
SYMBOLS = 54
SYMBOL = bytes(
    c - 96 if 97 <= c <= 122 else c - 38 if 65 <= c <= 90 else 53 if 48 <= c <= 57 else 0 for c in range(256)
)
# Letters of Latin-script text, roughly from frequent to rare.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
# What usually follows a word end, small letter, capital or digit, in the same order; counted so many times.
FOLLOWS = ((0.05, 0.75, 0.15, 0.05), (0.19, 0.8, 0.003, 0.007), (0.19, 0.6, 0.2, 0.01), (0.37, 0.02, 0.01, 0.6))
FOLLOWS_WEIGHT = 200


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(SYMBOLS**2, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            for at in range(0, len(text or ""), SLICE):
                s = f" {text[at : at + SLICE]}" if at == 0 else text[at - 1 : at + SLICE]
                s = np.frombuffer(s.encode("latin-1", "replace").translate(SYMBOL), dtype=np.uint8).astype(np.int16)
                total += np.bincount(s[:-1] * SYMBOLS + s[1:], minlength=SYMBOLS**2)
    yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})


def text_model(docs: DataFrame) -> list[list[float]]:
    """Log probability of each symbol after another in ordinary text, over all documents.

    A symbol may also follow as if a new word began, since tokens join words without a
    gap. At most 54 squared counts come to the driver."""
    rank = {c: i for i, c in enumerate(BY_FREQUENCY)}
    letters = np.array([1 / (rank[chr(97 + i)] + 3) for i in range(26)])
    letters /= letters.sum()
    usual = np.array([np.concatenate([[end], small * letters, large * letters, [digit]]) for end, small, large, digit in FOLLOWS])
    counts = FOLLOWS_WEIGHT * usual[[0] + [1] * 26 + [2] * 26 + [3]]
    for pair, n in docs.select("text").mapInPandas(_pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts[divmod(pair, SYMBOLS)] += n
    after = counts / counts.sum(axis=1, keepdims=True)
    return np.log(0.9 * after + 0.1 * after[0]).tolist()


def surprise(token: str, encoding: int, model: list[list[float]]) -> float:
    """Log of how much likelier a token is as a random string of its encoding than as text.

    For ordinary text this exceeds x with a chance of at most exp(-x)."""
    symbols = token.encode().translate(SYMBOL)
    as_text = sum(model[a][b] for a, b in zip(b"\0" + symbols, symbols))
    # A digit or separator is one of ten or four.
    as_text -= symbols.count(53) * math.log(10) + symbols.count(0) * math.log(4)
    return -len(token) * math.log(len(ENCODINGS[encoding])) - math.log(len(ENCODINGS)) - as_text


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def battery(token: str) -> tuple[int, float]:
    """Encoding number and the p-value of "uniformly random in that encoding".

    The smallest of the three tests' p-values, times three (Bonferroni)."""
    encoding = next(i for i, places in enumerate(PLACES) if all(c in places for c in token))
    places, n = PLACES[encoding], len(token)
    k, x = len(places), [PLACES[encoding][c] for c in token]
    counts: dict[int, int] = {}
    for v in x:
        counts[v] = counts.get(v, 0) + 1
    chi = sum(c * c for c in counts.values()) * k / n - n
    # Few characters for the alphabet: scale to the exact variance, then cube root (Wilson-Hilferty).
    scaled = (chi - (k - 1)) / math.sqrt((n - 1) / n) + (k - 1)
    z = ((max(scaled, 0) / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1)))
    uniform = math.erfc(z / math.sqrt(2)) / 2
    high = [2 * v >= k for v in x]
    up = sum(high)
    down = n - up
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    if up and down and n > 2:
        mean = 1 + 2 * up * down / n
        variance = (mean - 1) * (mean - 2) / (n - 1)
        order = _two_sided((runs - mean) / math.sqrt(variance)) if variance > 0 else 1.0
    else:
        order = 2.0 ** (1 - n)
    mid = sum(x) / n
    spread = sum((v - mid) ** 2 for v in x)
    serial = _two_sided(math.sqrt(n) * sum((a - mid) * (b - mid) for a, b in zip(x, x[1:])) / spread) if spread else 0.0
    return encoding, min(1.0, 3 * min(uniform, order, serial))


def length_band(n: int) -> int:
    """0 for 20 to 27 characters, then one band for each doubling from 28 on."""
    return 0 if n < 28 else min(9, (n // 28).bit_length())


def spans_of(text: str | None, model: list[list[float]]) -> list[tuple[int, int, int, int, int]]:
    """(kind, start, end, class, p-value step) of known shapes and of tested tokens."""
    if not text:
        return []
    found = [(0, m.start(), m.end(), 0, 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(1, m.start(), m.end(), 0, 0) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), 0, 0) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b, _, _ in found]
    for m in TOKEN.finditer(text):
        token, (a, b) = m[0], m.span()
        if token.strip("0123456789+/_-") == "":
            continue
        if any(x < b and a < y for x, y in known):
            continue
        encoding, p = battery(token)
        unlike_text = surprise(token, encoding, model) if p >= LEAST_RANDOM else 0.0
        step = min(LAST_STEP, int(max(0.0, unlike_text) / math.log(10) * STEPS_PER_POWER))
        found.append((3, a, b, encoding * 10 + length_band(b - a), step))
    return sorted(found, key=lambda s: (s[1], s[0], s[2]))


def _find_spans(model: list[list[float]]):
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("kind", "start", "end", "cls", "step"), s)) for s in spans_of(t, model)] for t in batch])

    return F.pandas_udf(spans, SPAN)


def rejected_steps(counts: list[tuple[int, int, int]], q: float) -> dict[int, int]:
    """Benjamini-Hochberg within each class: the first p-value step that is rejected.

    ``counts`` holds (class, step, tokens); higher steps are smaller p-values. A class
    without a rejection has no entry."""
    out: dict[int, int] = {}
    for cls in {c for c, _, _ in counts}:
        steps = {s: n for c, s, n in counts if c == cls}
        total, below = sum(steps.values()), 0
        for s in sorted(steps, reverse=True):
            below += steps[s]
            if 10 ** (-s / STEPS_PER_POWER) * total <= q * below:
                out[cls] = s
    return out


def _kept(rejected: dict[int, int]):
    """Filter on one span: known shapes stay, and tested tokens where "ordinary text" is rejected."""
    if not rejected:
        return lambda s: s["kind"] < 3
    limit = F.create_map(*[F.lit(v) for pair in sorted(rejected.items()) for v in pair])
    return lambda s: (s["kind"] < 3) | (s["step"] >= F.coalesce(limit[s["cls"]], F.lit(LAST_STEP + 1)))


def _rejected(spans: DataFrame, q: float) -> dict[int, int]:
    """One row per class and step at most (70 classes, 121 steps) comes to the driver."""
    s = spans.select(F.explode("found").alias("s")).filter("s.kind = 3")
    return rejected_steps([tuple(r) for r in s.groupBy("s.cls", "s.step").count().collect()], q)


def scan_secrets(docs: DataFrame, q: float = 0.01) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive), one row per document."""
    found = cut_lineage(docs.select("doc_id", _find_spans(text_model(docs))("text").alias("found")), "secret-spans")
    name = F.array(*[F.lit(k) for k in KINDS])
    keep = F.filter("found", _kept(_rejected(found, q)))
    return found.select(
        "doc_id",
        F.transform(keep, lambda s: F.struct(name[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]", q: float = 0.01) -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mask``; other columns stay.

    ``n_chars``, where present, follows the new text."""
    model = text_model(docs)
    rejected = _rejected(docs.select(_find_spans(model)("text").alias("found")), q)

    @F.pandas_udf("string")
    def redact(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([masked(t, model, rejected, mask) for t in batch], dtype=object)

    out = docs.withColumn("text", redact("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def masked(text: str | None, model: list[list[float]], rejected: dict[int, int], mask: str) -> str | None:
    """``text`` with its spans replaced; overlapping spans become one mask."""
    parts, at = [], 0
    for kind, start, end, cls, step in spans_of(text, model):
        if kind == 3 and step < rejected.get(cls, LAST_STEP + 1):
            continue
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])
