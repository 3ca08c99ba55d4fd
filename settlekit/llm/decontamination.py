"""Benchmark passages in documents, also where words were changed, added or left out.

Texts are compared as sequences of words. The CGK embedding walks over a window: at each
step it writes the current word and moves on or stays by a random bit of that word, so
windows at a small edit distance give embeddings at a small Hamming distance. Locality
sensitive hashes of a few sampled places pair document windows with benchmark items of their
size; the exact edit distance then decides. A walk that falls out of step early misses with all
its hashes, so they are spread over independent walks: of passages with the largest permitted
share of words edited, at least ``TARGET_RECALL`` are found, and exact copies always.

Walks drift apart over long texts, so long items are searched by pieces of at most
``PIECE_WORDS`` words. In a match some piece has no more than its share of the edits; where
one is found, the whole item is compared around it.

An edit breaks at most q runs of q words. So a window can only match if it keeps enough
pairs and triples of neighbouring words of the items of its size, and only such windows are
walked: this filter loses no match. Null and empty texts match nothing, and items of fewer than
``MIN_WORDS`` words are too common to show a leak. Repeated documents are each searched.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
MIN_WORDS = 5
# Longer items are searched by pieces.
PIECE_WORDS = 80
# Share of an item's words that may be edited.
MAX_EDITS = 0.2
TARGET_RECALL = 0.99
# Places in a hash, hashes of a walk, and walks.
SAMPLED, REPEATS, WALKS = 3, 4, 16
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
# Words of one class share their random bits.
WORD_CLASSES = 256
# Runs of this many neighbouring words are counted before a window is walked.
RUNS = (2, 3)
# Hashed sets answer "perhaps" or "surely not"; this many places keep them sparse.
HASHED_PLACES = 2**20
BLOCK_WORDS = 50_000
LEAK = "array<struct<item_id:bigint,start:int,edits:int>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between ``item`` and a beginning of ``text``."""
    row, places = np.arange(len(text) + 1), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        below = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        below[0] = i
        row = np.minimum.accumulate(below - places) + places
    return int(row.min())


def whole_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any part of ``text``, and where that part begins."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        below = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(below - places) + places
    end = int(row.argmin())
    # From its end backwards the same part is a beginning.
    back, places = np.arange(end + 1), np.arange(end + 1)
    for i, word in enumerate(item[::-1], 1):
        below = np.minimum(back + 1, np.concatenate([[i], back[:-1] + (text[:end][::-1] != word)]))
        back = np.minimum.accumulate(below - places) + places
    return int(row[end]), end - int(back.argmin())


def pieces_of(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(place, words) of near-equal pieces; short items are one piece."""
    n = -(-len(words) // PIECE_WORDS)
    bounds = [len(words) * i // n for i in range(n + 1)]
    return [(a, words[a:b]) for a, b in zip(bounds, bounds[1:])]


def places_of(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes in a hashed set."""
    return ((hashes ^ (hashes >> 31)) * 0x2545F4914F6CDD1D >> 40) & (HASHED_PLACES - 1)


def hashed_set(parts: list[np.ndarray]) -> np.ndarray:
    held = np.zeros(HASHED_PLACES, dtype=bool)
    held[places_of(np.concatenate(parts))] = True
    return held


def runs_of(words: np.ndarray, q: int) -> np.ndarray:
    """One number for the ``q`` words from each place on."""
    out = words[: max(0, len(words) - q + 1)]
    for k in range(1, q):
        out = out * 1_000_003 + words[k : len(words) - q + 1 + k]
    return out


class Index:
    """Items by sampled places of their embeddings, in bands of similar length."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 7):
        self.vocabulary: dict[str, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        self.items = [(i, np.array([number(w) for w in ws], dtype=np.int64)) for i, t in items if len(ws := words_of(t)) >= MIN_WORDS]
        rng = np.random.default_rng(seed)
        # What is walked: an item's number, the piece's place in it, and the piece's words.
        self.pieces = [(k, *piece) for k, (_, words) in enumerate(self.items) for piece in pieces_of(words)]
        self.bands = defaultdict(list)
        for k, (_, _, words) in enumerate(self.pieces):
            self.bands[int(np.log(len(words)) / np.log(1.3))].append(k)
        self.moves, self.places, self.keys, self.held, self.runs = {}, {}, {}, {}, {}
        self.mix = rng.integers(1, 2**62, SAMPLED + 1, dtype=np.int64) | 1
        for band, members in self.bands.items():
            # The walk moves on at every other step, so this many stay inside the shortest item.
            n = min(len(self.pieces[k][2]) for k in members)
            steps = max(SAMPLED, int(1.5 * n))
            self.moves[band] = rng.integers(0, 2, (WALKS, steps, WORD_CLASSES), dtype=np.int8)
            places = [rng.choice(steps, SAMPLED, replace=False) for _ in range(WALKS * REPEATS)]
            self.places[band] = np.sort(np.stack(places), axis=1).reshape(WALKS, REPEATS, SAMPLED)
            table = defaultdict(list)
            for k in members:
                for key in self.hashes(band, self.pieces[k][2], np.zeros(1, dtype=np.int64))[0].tolist():
                    table[key].append(k)
            self.keys[band] = table
            self.held[band] = hashed_set([np.fromiter(table, dtype=np.int64, count=len(table))])
            self.runs[band] = {q: hashed_set([runs_of(self.pieces[k][2], q) for k in members]) for q in RUNS}

    def starts(self, band: int, words: np.ndarray, runs: dict[int, np.ndarray]) -> np.ndarray:
        """Places where a match may begin: what follows holds enough runs of the band's items.

        ``runs`` has the places of the text's runs in a hashed set, by their length."""
        sizes = [len(self.pieces[k][2]) for k in self.bands[band]]
        reach = max(n + int(MAX_EDITS * n) for n in sizes)
        possible = words > 0
        for q in RUNS:
            least = min(n - q + 1 - q * int(MAX_EDITS * n) for n in sizes)
            if least > 0:
                seen = np.zeros(len(words) + reach, dtype=np.int32)
                np.cumsum(self.runs[band][q][runs[q]], out=seen[1 : len(runs[q]) + 1])
                seen[len(runs[q]) + 1 :] = seen[len(runs[q])]
                possible &= seen[reach - q + 1 :][: len(words)] - seen[: len(words)] >= least
        return np.flatnonzero(possible)

    def hashes(self, band: int, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of sampled hashes for the window at each start."""
        steps = self.moves[band].shape[1]
        padded, seen = np.concatenate([words, np.zeros(steps, dtype=np.int64)]), np.empty((steps, len(starts)), dtype=np.int64)
        out = np.repeat(np.arange(WALKS * REPEATS, dtype=np.int64)[:, None] * self.mix[-1], len(starts), axis=1)
        for walk, (moves, places) in enumerate(zip(self.moves[band], self.places[band])):
            at = starts.copy()
            for step, move in enumerate(moves):
                np.take(padded, at, out=seen[step], mode="clip")
                at += move[seen[step] % WORD_CLASSES]
            part = out[walk * REPEATS : (walk + 1) * REPEATS]
            for k in range(SAMPLED):
                part[:] = (part ^ (part >> 29)) * self.mix[k] + seen[places[:, k]]
        return out.T

    def search(self, texts: Iterable[str | None]) -> Iterator[list[dict]]:
        """Per text, the best place of every item found: ``item_id``, ``start`` (word) and ``edits``.

        Texts are searched in blocks of many words, as each step then costs little per text."""
        block, size = [], 0
        for text in texts:
            block.append(words := words_of(text))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from self._search_block(block)
                block, size = [], 0
        yield from self._search_block(block)

    def _search_block(self, texts: list[list[str]]) -> Iterator[list[dict]]:
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        number = self.vocabulary.get
        words = np.array([number(w, 0) for t in texts for w in t], dtype=np.int64)
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        compared: dict[tuple[int, int], list[int]] = defaultdict(list)
        runs = {q: places_of(runs_of(words, q)) for q in RUNS}
        for band in self.bands if len(words) >= max(RUNS) else ():
            starts = self.starts(band, words, runs)
            if not len(starts):
                continue
            table, keys = self.keys[band], self.hashes(band, words, starts)
            window, repeat = np.nonzero(self.held[band][places_of(keys)])
            pairs = {(k, s) for s, key in zip(starts[window].tolist(), keys[window, repeat].tolist()) for k in table.get(key, ())}
            for piece, s in sorted(pairs):
                k, place, part = self.pieces[piece]
                item = self.items[k][1]
                text = int(np.searchsorted(ends, s, side="right"))
                begin = int(ends[text]) - len(texts[text])
                limit = found[text].get(k, (int(MAX_EDITS * len(item)) + 1,))[0]
                if limit == 0:
                    continue
                if len(part) == len(item):
                    edits = edit_distance(item, words[s : min(s + len(item) + limit, ends[text])])
                else:
                    # A match begins within ``most`` words of where the piece puts it, and each
                    # comparison covers twice that, so nearby places need no second one.
                    most, at = int(MAX_EDITS * len(item)), s - place
                    if any(abs(at - x) <= most for x in compared[text, k]):
                        continue
                    if edit_distance(part, words[s : min(s + 2 * len(part), ends[text])]) > MAX_EDITS * len(part):
                        continue
                    compared[text, k].append(at)
                    low = max(begin, at - 2 * most)
                    edits, start = whole_match(item, words[low : min(at + len(item) + 3 * most, ends[text])])
                    s = low + start
                if edits < limit:
                    found[text][k] = (edits, s - begin)
        for best in found:
            yield [{"item_id": self.items[k][0], "start": s, "edits": e} for k, (e, s) in sorted(best.items())]


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """``docs`` with an array of the benchmark items found in ``text`` (empty where none is)."""
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = docs.withColumn(column, F.array().cast(LEAK))
    for k in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).sort("item_id", "text").collect()
        found = _search(Index([tuple(r) for r in chosen])).asNondeterministic()("text")
        out = out.withColumn(column, found if passes == 1 else F.concat(column, found))
    return out


def _search(index: Index):
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(list(index.search(batch)), dtype=object)

    return F.pandas_udf(search, LEAK)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``start``, ``edits``."""
    found = with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("l"))
    return found.select("doc_id", "l.item_id", "l.start", "l.edits")
