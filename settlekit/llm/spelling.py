"""Groups the spelling variants of a corpus: words one edit apart, led by a far more frequent one.

An inserted or deleted letter changes a word's letter counts by one in total, a replaced one
by two. Words are therefore searched by their vectors of letter counts: for each pair of
lengths, K-d trees give the words within that distance, pruning every box that lies further
away, and the order of letters decides which are truly one edit apart.

A first tree, fitted to a bounded sample, cuts the words of a length into cells that fit one
task; all words are then placed, and each also visits the cells its edits may reach. The
sample only sets the size of cells, never which words are found.

A null word is left out. Words of any length are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.config import cut_lineage

MIN_LETTERS = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
LETTERS = "a-zÀ-ÿ"
# Letter counts: a to z each, and the accented letters in a few further classes.
CLASSES = 32
SAMPLE_WORDS = 100_000
CELL_WORDS = 40_000
LEAF_WORDS = 32
# Pairs compared letter by letter at once.
BLOCK = 1 << 16
# Longer words need wider numbers for their counts.
MANY = 60


def letter_runs(text: str | Column) -> Column:
    """The longest runs of letters of a text that have at least ``MIN_LETTERS``, with A to Z in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    kinds = np.where((letters >= 97) & (letters <= 122), letters - 97, 26 + letters % (CLASSES - 26)).astype(np.int64)
    cells = kinds + np.arange(len(letters))[:, None] * CLASSES
    counts = np.bincount(cells.ravel(), minlength=len(letters) * CLASSES).reshape(-1, CLASSES)
    return counts.astype(np.int8 if letters.shape[1] < MANY else np.int32)


def total(counts: np.ndarray) -> np.ndarray:
    """Sums over the last axis. Those of small counts fit a byte, so eight bytes are added at a time."""
    if counts.dtype != np.int8:
        return counts.sum(axis=-1)
    packed = np.ascontiguousarray(counts).view(np.uint64)
    lanes = packed[..., 0].copy()
    for i in range(1, packed.shape[-1]):
        lanes += packed[..., i]
    return (lanes * np.uint64(0x0101010101010101)) >> np.uint64(56)


@dataclass
class Box:
    """A node of a K-d tree: the bounds of its letter counts, and its halves or, in a leaf, its rows."""

    low: np.ndarray
    high: np.ndarray
    halves: list["Box"] = field(default_factory=list)
    rows: np.ndarray | None = None

    def leaves(self) -> Iterator["Box"]:
        if not self.halves:
            yield self
        for half in self.halves:
            yield from half.leaves()

    def search(self, points: np.ndarray, reach: int, which: np.ndarray) -> Iterator[tuple["Box", np.ndarray]]:
        """Leaves, each with those of the points ``which`` that lie within ``reach`` of its box."""
        p = points[which]
        which = which[total(np.maximum(self.low - p, 0) + np.maximum(p - self.high, 0)) <= reach]
        if not len(which):
            return
        if not self.halves:
            yield self, which
        for half in self.halves:
            yield from half.search(points, reach, which)


def grow(points: np.ndarray, rows: np.ndarray, leaf: int, open_bounds: tuple[np.ndarray, np.ndarray] | None = None) -> Box:
    """K-d tree over ``points[rows]``. Boxes are as tight as their points, or, given
    ``open_bounds``, share out all space between those, so that any later point has one leaf."""
    p = points[rows]
    low, high = open_bounds or (p.min(axis=0), p.max(axis=0))
    box = Box(low, high, rows=rows)
    if len(rows) <= leaf:
        return box
    # The letter whose counts split the words most evenly.
    middle = np.median(p, axis=0).astype(p.dtype)
    below = np.minimum((p <= middle).mean(axis=0), 1)
    under = (p < middle).mean(axis=0)
    cut = np.where(np.abs(below - 0.5) <= np.abs(under - 0.5), middle, middle - 1)
    share = np.where(cut == middle, below, under)
    letter = int(np.argmin(np.abs(share - 0.5)))
    if share[letter] in (0, 1):
        return box
    left = p[:, letter] <= cut[letter]
    bounds = [None, None]
    if open_bounds:
        upto, beyond = high.copy(), low.copy()
        upto[letter], beyond[letter] = cut[letter], cut[letter] + 1
        bounds = [(low, upto), (beyond, high)]
    box.rows = None
    box.halves = [grow(points, rows[part], leaf, b) for part, b in zip((left, ~left), bounds)]
    return box


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter or, if ``long`` has one more, one inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    size = short.shape[1]
    end = np.ones((len(short), 1), dtype=bool)
    front = np.argmax(np.hstack([short != long[:, :-1], end]), axis=1)
    back = np.argmax(np.hstack([(short != long[:, 1:])[:, ::-1], end]), axis=1)
    return front + back >= size


def _cells(vocabulary: DataFrame, words: int) -> dict[int, Box]:
    """For each length that needs more than one cell, a tree whose leaves are cells."""
    step = max(1, -(-words // SAMPLE_WORDS))
    sample = vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(step)) == 0).select("word").toPandas()["word"]
    trees = {}
    for length, group in sample.groupby(sample.str.len()):
        if len(group) * step > CELL_WORDS:
            counts = letter_counts(letters_of(group.tolist()))
            everywhere = np.zeros(CLASSES, dtype=counts.dtype), np.full(CLASSES, length + 1, dtype=counts.dtype)
            tree = grow(counts, np.arange(len(group)), max(1, CELL_WORDS // step), everywhere)
            for i, cell in enumerate(tree.leaves()):
                cell.rows = np.array([i])
            trees[length] = tree
    return trees


def _visits(words: pd.DataFrame, trees: dict[int, Box]) -> Iterator[pd.DataFrame]:
    """Each word in its own cell, and as a visitor in the other cells that its edits may reach."""
    for length, group in words.groupby(words["word"].str.len()):
        counts = None
        for size, reach in ((length, 2), (length + 1, 1)):
            if size not in trees:
                yield group.assign(size=size, cell=0, own=size == length)
                continue
            counts = letter_counts(letters_of(group["word"].tolist())) if counts is None else counts
            for cell, which in trees[size].search(counts, reach, np.arange(len(group))):
                inside = ((counts[which] >= cell.low) & (counts[which] <= cell.high)).all(axis=1)
                yield group.iloc[which].assign(size=size, cell=cell.rows[0], own=inside & (size == length))


def near_words(guests: list[str], own: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a guest and an own word that are one edit apart. Each list
    has words of one length; guests are as long as the own words or one letter shorter."""
    short, long = letters_of(guests), letters_of(own)
    counts, points = letter_counts(short), letter_counts(long)
    reach = 2 if short.shape[1] == long.shape[1] else 1
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for leaf, which in grow(points, np.arange(len(own)), LEAF_WORDS).search(counts, reach, np.arange(len(guests))):
        a, b = np.nonzero(total(np.abs(counts[which][:, None, :] - points[leaf.rows][None, :, :])) <= reach)
        found.append((which[a], leaf.rows[b]))
    a, b = (np.concatenate(x) for x in zip(*found))
    near = np.concatenate([one_edit(short[a[i : i + BLOCK]], long[b[i : i + BLOCK]]) for i in range(0, len(a) + 1, BLOCK)])
    return a[near], b[near]


def _near_in_cell(group: pd.DataFrame) -> pd.DataFrame:
    """How many words of this cell are near each of its words and visitors, and the most frequent of them."""
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []}, dtype=object)]
    own = group[group["own"]]
    for length, guests in group.groupby(group["word"].str.len()):
        if len(own):
            a, b = near_words(guests["word"].tolist(), own["word"].tolist())
            pair = guests.iloc[a].reset_index(drop=True), own.iloc[b].reset_index(drop=True)
            # Two words of one length find each other; of two lengths, only the shorter one searches.
            for x, y in (pair,) if length == group["size"].iloc[0] else (pair, pair[::-1]):
                found.append(pd.DataFrame({"word": x["word"], "near": y["word"], "near_n": y["n"]}))
    pairs = pd.concat(found).sort_values(["near_n", "near"], ascending=[False, True], kind="stable")
    best = pairs.groupby("word", sort=False).agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))
    return best.reset_index().astype({"word": object, "near": object, "n_near": "int64", "near_n": "int64"})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each round doubles the steps taken, and forms grow tenfold a step."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        further = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        roots = cut_lineage(further, "word-roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every frequent enough word of the column ``word`` with its form.

    ``n`` is the word's count and ``n_near`` how many words are one edit apart; ``form`` is
    the most frequent of those (of equals, the first in code-point order) if it occurs at
    least ``FORM_RATIO`` times as often, ``form_n`` its count, and ``root`` the last word
    that forms lead to. A word without form is its own root."""
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    counted = counted.filter((F.char_length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))
    vocabulary = cut_lineage(counted, "vocabulary")
    trees = _cells(vocabulary, vocabulary.count())

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _visits(batch.astype({"word": object}), trees)

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = vocabulary.mapInPandas(visits, "word string, n bigint, size int, cell int, own boolean")
    near = placed.repartition(parts, "size", "cell").groupBy("size", "cell").applyInPandas(
        _near_in_cell, "word string, n_near bigint, near string, near_n bigint"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    leads = -F.col("_best.less") >= FORM_RATIO * F.col("n")
    known = cut_lineage(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("_best.near")).alias("form"), F.when(leads, -F.col("_best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(known.filter("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
