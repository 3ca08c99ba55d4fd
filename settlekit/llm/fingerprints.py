"""Fingerprints of documents that stay alike when part of the text changes.

Every window of ``WINDOW`` bytes is ranked by how rare its entropy is among all windows of
all documents. Windows that are the rarest in most of the neighbourhoods around them are the
document's features: improbable pieces of text, found again wherever that text occurs. A
chain of Bloom filters holds them, each up to ``FILTER_FEATURES``, and two fingerprints are
compared by the bits that their filters share beyond chance.

A null text counts as empty, and an empty text has an empty fingerprint, which is like no
other but the empty one. A text shorter than a window is one feature. Equal texts have
equal fingerprints under one ranking.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 16
# A feature is the rarest window in at least this many of the WINDOW neighbourhoods it lies in.
POPULAR = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
BINS = 256
# Windows below this share of the highest entropy are runs and rulers, features only where nothing else is.
PLAIN = 0.4
# Bytes worked on at once, which bounds a worker's memory.
BLOCK = 1 << 19

_N = np.arange(WINDOW + 1)
# c log2 c in thousandths: the entropy of a window is log2 of its length less their mean over its bytes' counts.
_STEP = np.diff(np.round(1000 * _N * np.log2(np.maximum(_N, 1))).astype(np.int32), prepend=0)
_FULL = 1000 * WINDOW * np.log2(WINDOW)


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """Entropy of the window at each start, as a whole number below ``BINS``."""
    before, after = np.ones(len(data), dtype=np.uint8), np.ones(len(data), dtype=np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        before[shift:] += same
        after[:-shift] += same
    # A byte that enters a window, or leaves it, changes the sum by one step of its count.
    entered, left = np.cumsum(_STEP[before], dtype=np.int64), np.cumsum(_STEP[after], dtype=np.int64)
    total = entered[WINDOW - 1 :].copy()
    total[1:] -= left[: len(data) - WINDOW]
    return ((1 - total / _FULL) * (BINS - 1)).astype(np.int32)


class Block:
    """Pieces of several texts side by side. A long text is cut into pieces that overlap enough for equal results."""

    def __init__(self):
        self.data, self.owners, self.size = [], [], 0

    def add(self, owner: int, piece: bytes, skip: int, keep: int) -> None:
        """Features of ``piece`` may start from ``skip`` up to ``skip + keep``."""
        self.owners.append((owner, self.size, max(1, len(piece) - WINDOW + 1), skip, keep))
        self.data.append(piece.ljust(WINDOW, b"\0"))
        self.size += len(self.data[-1])

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes, which starts hold a whole window of one piece, and which of them are this block's own."""
        data = np.frombuffer(b"".join(self.data), dtype=np.uint8)
        whole, own = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
        for _, start, n, skip, keep in self.owners:
            whole[start : start + n] = True
            own[start + skip : start + min(n, skip + keep)] = True
        return data, whole, own


def blocks(texts: Iterable[str | None]) -> Iterator[Block]:
    block = Block()
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        for start in range(0, len(raw), BLOCK):
            lead = min(start, WINDOW - 1)
            block.add(i, raw[start - lead : start + BLOCK + 2 * WINDOW], lead, BLOCK)
            if block.size >= BLOCK:
                yield block
                block = Block()
    if block.size:
        yield block


def entropy_ranks(texts: DataFrame) -> np.ndarray:
    """Rank of each entropy: 0 for the one that fewest windows of the column ``text`` have.

    At most ``BINS`` counts come to the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BINS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                data, _, own = block.windows()
                total += np.bincount(entropy_bins(data)[own[: len(data) - WINDOW + 1]], minlength=BINS)
        yield pd.DataFrame({"bin": np.arange(BINS), "n": total})

    counts = np.zeros(BINS)
    for b, n in texts.select("text").mapInPandas(count, "bin int, n bigint").groupBy("bin").agg(F.sum("n")).collect():
        counts[b] = n
    plain = np.arange(BINS) < PLAIN * BINS
    ranks = np.empty(BINS, dtype=np.int64)
    ranks[np.lexsort((np.arange(BINS), counts, plain))] = np.arange(BINS)
    return ranks


def _features(block: Block, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of each feature of a block, in order."""
    data, whole, own = block.windows()
    n = len(data) - WINDOW + 1
    # The rarest start of each neighbourhood, the first of equals. Pieces lie a window apart, so none sees two of them.
    key = np.full(n + 2 * WINDOW, np.iinfo(np.int64).max)
    key[WINDOW : WINDOW + n] = np.where(whole[:n], (ranks[entropy_bins(data)] << 32) + np.arange(n), key[0])
    span = 1
    while span < WINDOW:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    rarest = key[key != np.iinfo(np.int64).max] & 0xFFFFFFFF
    chosen = np.flatnonzero((np.bincount(rarest, minlength=n) >= POPULAR) & own[:n])
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view("<u8")
    hashes = np.full(len(chosen), 0x9E3779B97F4A7C15, dtype=np.uint64)
    for word in words.T:
        hashes = (hashes ^ word) * np.uint64(0xFF51AFD7ED558CCD)
        hashes ^= hashes >> np.uint64(32)
    starts = np.array([start for _, start, *_ in block.owners])
    return np.array([o[0] for o in block.owners])[np.searchsorted(starts, chosen, "right") - 1], hashes


def fingerprints_of(texts: pd.Series, ranks: np.ndarray) -> pd.Series:
    found = [_features(block, ranks) for block in blocks(texts)]
    if not found:
        return pd.Series([""] * len(texts), dtype=object)
    owner, hashes = (np.concatenate(x) for x in zip(*found))
    # A piece of text that repeats within a document counts once.
    _, first = np.unique(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
    first.sort()
    owner, hashes = owner[first], hashes[first]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    filters = -(-np.diff(starts) // FILTER_FEATURES)
    ends = np.cumsum(filters)
    into = (ends - filters)[owner] + (np.arange(len(owner)) - starts[owner]) // FILTER_FEATURES
    bits = np.zeros((ends[-1], FILTER_BITS // 8), dtype=np.uint8)
    for k in range(BITS_PER_FEATURE):
        at = (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS
        np.bitwise_or.at(bits, (into, at >> 3), (1 << (at & 7)).astype(np.uint8))
    return pd.Series([b64encode(bits[e - f : e].tobytes()).decode() for e, f in zip(ends, filters)], dtype=object)


def fingerprint(text: str | Column, ranks: np.ndarray) -> Column:
    """Fingerprint of a text under the ranking of :func:`entropy_ranks`."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return fingerprints_of(texts, ranks)

    return digest(text)


def _filters(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), dtype=np.uint8).reshape(-1, FILTER_BITS // 8)


def likeness(a: str, b: str) -> float:
    """Share of the smaller fingerprint's features that the other one holds, 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    small, large = sorted((a, b), key=lambda f: (len(f), f))
    small, large = (np.unpackbits(_filters(f), axis=1) for f in (small, large))
    weights, sizes, best = small.sum(axis=1, dtype=np.float32), large.sum(axis=1, dtype=np.float32), []
    other = large.T.astype(np.float32)
    for start in range(0, len(small), 256):
        shared = small[start : start + 256].astype(np.float32) @ other
        chance = np.outer(weights[start : start + 256], sizes) / FILTER_BITS
        most = np.minimum.outer(weights[start : start + 256], sizes)
        beyond = np.where(shared > chance + 3 * np.sqrt(chance), (shared - chance) / np.maximum(most - chance, 1), 0)
        best.append(beyond.max(axis=1))
    return float(np.clip(np.average(np.concatenate(best), weights=weights), 0, 1))


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """:func:`likeness` of two columns of fingerprints; a null one counts as empty."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x or "", y or "") for x, y in zip(a, b)], dtype=float)

    return compare(a, b)
