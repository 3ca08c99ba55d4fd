"""Documents that share most of their five-word shingles, and the groups they form.

Two documents link when the Jaccard similarity of their shingle sets is 0.75 or more.
Candidates come from PartEnum signatures: the shingle domain is partitioned by hash into
parts of about two and a half shingles for the document's band of sizes, and subsets of
two parts are enumerated; similar sets agree in whole parts, so they share signatures.
Sets near the top of a band also get the signatures of the next one. The number of subsets
per document is bounded, so a pair just at the threshold can in principle miss a common
signature; the tests measure this for sets of all sizes. Small sets may leave most parts empty,
so those of up to ten shingles get a signature for each subset that a linked set can have in
common with them: two such sets never miss each other.

Equal sets are merged first, so copies cost one row. Documents that share a signature are
not paired with each other: all are compared with the signature's most connected document
(by exact set intersection), then those still in different groups with the next one. What is
then left is settled exactly: documents that hang together by open signatures form a cluster,
and those outside its largest group are compared with all of it, in blocks of bounded size.

A null text, or one without words, has an empty set and links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.config import broadcast_if_small, cut_lineage, spread
from settlekit.operators.components import connected_components

WORDS = 5
SIMILARITY = 0.75
PART_SHINGLES = 2.5
MAX_PARTS = 32
MIN_SHARED = 3
# Sets up to this size get all subsets as signatures, at most 56.
SMALL_SET = 10
PIVOT_ROUNDS = 2
# Bounds of a block in the exact comparison of what the pivots leave.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2**20

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all five-word shingles.

    Words end at ASCII white space and A-Z are lower-cased; a shorter text is one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(h) - WORDS + 1)
    total = np.full(n, min(len(h), WORDS), dtype=np.uint64)
    for k in range(min(len(h), WORDS)):
        total = _mix(total + h[k : k + n] * _FACTORS[k])
    return np.unique(total)


def _subsets(found: np.ndarray) -> np.ndarray:
    """A signature for the set less none, one or two shingles, as far as linked sets can lack them."""
    each = _mix(found)
    total, lacking = each.sum(dtype=np.uint64), int(len(found) * (1 - SIMILARITY))
    left = [total[None]]
    if lacking >= 1:
        left.append(total - each)
    if lacking >= 2:
        first, second = np.triu_indices(len(found), 1)
        left.append(total - each[first] - each[second])
    return _mix(np.concatenate(left))


def signatures(found: np.ndarray) -> np.ndarray:
    """Subsets of a small shingle set; PartEnum signatures (pairs of parts with their whole content) of others."""
    if not len(found):
        return np.zeros(0, dtype=np.int64)
    out = [_subsets(found)] if len(found) <= SMALL_SET else []
    if len(found) <= SIMILARITY * (SMALL_SET + 1):
        # No linked set is larger than a small one.
        return out[0].view(np.int64)
    band = int(np.log2(len(found)))
    # Up to 15 shingles can still leave many parts empty, so they are dealt to parts twice.
    deals = [(band, found)] + [(band + 32, _mix(found))] * (band == 3)
    if len(found) >= SIMILARITY * 2 ** (band + 1):
        deals.append((band + 1, found))
    for deal, dealt in deals:
        b = deal % 32
        largest = 2 ** (b + 1)
        # Small sets: two parts more than a linked pair can differ in, so two parts always agree.
        differing = int(2 * largest * (1 - SIMILARITY) / (1 + SIMILARITY))
        parts = differing + 2 if differing <= 9 else int(np.ceil(largest * SIMILARITY / PART_SHINGLES))
        part = (dealt >> np.uint64(20)) % np.uint64(parts)
        used = min(parts, MAX_PARTS)
        held = found[part < used], part[part < used].astype(np.int64)
        order = np.argsort(held[1], kind="stable")
        sizes = np.bincount(held[1], minlength=used)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(held[0][order]), dtype=np.uint64)])
        ends = np.cumsum(sizes)
        content = sums[ends] - sums[ends - sizes]
        # All pairs of few parts; of many, each part with the next two.
        first, step = np.meshgrid(np.arange(used), np.arange(1, 3 if used > 12 else used))
        first, second = first.ravel(), (first + step).ravel()
        if used > 12:
            second %= used
        else:
            first, second = first[second < used], second[second < used]
        enough = sizes[first] + sizes[second] >= min(MIN_SHARED, max(1, b - 2))
        first, second = first[enough], second[enough]
        place = np.uint64(deal << 12) + (first * 64 + second).astype(np.uint64) * np.uint64(1 << 20)
        out.append(_mix(_mix(content[first] + place) + content[second]))
    return np.concatenate(out).view(np.int64)


SKETCH = "struct<n:bigint,set:bigint,signatures:array<bigint>>"


def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Set size, a hash that names the set, and its signatures."""
    for batch in texts:
        sets = [shingles(t) for t in batch]
        yield pd.DataFrame({
            "n": [len(s) for s in sets],
            "set": pd.array([xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets], dtype="Int64"),
            "signatures": [signatures(s) for s in sets],
        })


def _shingle_array(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).view(np.int64) for t in texts], dtype=object)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of sets (``a``, ``b``) whose Jaccard similarity is high enough."""
    a = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    union = F.size("x") + F.size("y") - F.col("common")
    return both.filter(100 * F.col("common") >= round(100 * SIMILARITY) * union).select("a", "b")


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the outsiders of a block and its other sets, one per outsider and group."""
    outside, inside = block[block["outsider"]], block[~block["outsider"]]
    found: dict[tuple[int, int], int] = {}
    if len(outside) and len(inside):
        sizes = outside["shingles"].map(len).to_numpy()
        known, codes = np.unique(np.concatenate(outside["shingles"].to_list()), return_inverse=True)
        firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        sets, groups = outside["set"].to_numpy(), outside["group"].to_numpy()
        for other, group, shingle in zip(inside["set"], inside["group"], inside["shingles"]):
            held = np.zeros(len(known) + 1, dtype=np.int32)
            at = np.searchsorted(known, shingle)
            held[at[known[np.minimum(at, len(known) - 1)] == shingle]] = 1
            common = np.add.reduceat(held[codes], firsts)
            similar = 100 * common >= round(100 * SIMILARITY) * (sizes + len(shingle) - common)
            for one in sets[similar & (groups != group)]:
                found.setdefault((one, group), other)
    return pd.DataFrame({"a": [one for one, _ in found], "b": list(found.values())}, dtype="int64")


def _remaining_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """All links between different groups that share a signature in ``members``."""
    first = members.groupBy("signature").agg(F.min("set").alias("b"), F.min("group").alias("low"), F.max("group").alias("high"))
    chained = members.join(first.filter("low <> high"), "signature").select(F.col("set").alias("a"), "b", "group").distinct()
    chained = cut_lineage(chained, "open-sets")
    clusters = connected_components(chained.filter("a <> b").select("a", "b"))
    of_set = chained.select(F.col("a").alias("set"), "group").distinct().join(clusters.withColumnRenamed("node", "set"), "set", "left")
    of_set = of_set.withColumn("component", F.coalesce("component", "set"))
    of_set = cut_lineage(of_set.join(sets, "set"), "open-clusters")
    sizes = of_set.groupBy("component", "group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("shingles")).alias("total"))
    blocks = lambda n, total: F.ceil(F.greatest(n / BLOCK_SETS, total / BLOCK_SHINGLES)).cast("int")
    largest = sizes.groupBy("component").agg(
        F.max(F.struct("n", "total", "group")).alias("top"), F.sum("n").alias("n"), F.sum("total").alias("total")
    ).select(
        "component", F.col("top.group").alias("largest"), blocks(F.col("n"), F.col("total")).alias("rows"),
        blocks(F.col("n") - F.col("top.n"), F.col("total") - F.col("top.total")).alias("columns"),
    ).filter("columns > 0")
    placed = of_set.join(largest, "component")
    # Every outsider meets every block of its cluster, every set every block of outsiders.
    own = lambda n: F.pmod(F.xxhash64("set"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["component", "set", "group", "shingles"]
    outside = placed.filter("group <> largest").select(*columns, F.lit(True).alias("outsider"), own(F.col("columns")).alias("column"), every("rows").alias("row"))
    inside = placed.select(*columns, F.lit(False).alias("outsider"), own(F.col("rows")).alias("row"), every("columns").alias("column"))
    cells = outside.unionByName(inside).groupBy("component", "row", "column")
    return cells.applyInPandas(_links_in_block, "a bigint, b bigint")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked ``doc_id``), one row per input row."""
    texts = spread(docs.select("doc_id", "text"))
    rows = cut_lineage(texts.select("doc_id", F.pandas_udf(_sketch, SKETCH)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    sets = rows.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("signatures").alias("signatures"))
    postings = sets.select("set", "doc_id", F.explode("signatures").alias("signature"))
    shared = postings.groupBy("signature").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = cut_lineage(postings.join(shared, "signature"), "shared-signatures")
    weight = members.groupBy("set").agg(F.sum("size").alias("weight"), F.min("doc_id").alias("doc_id"))
    weight = cut_lineage(weight, "candidates")
    # Shingle sets are kept only for documents that have a candidate.
    wanted = broadcast_if_small(weight.select("doc_id", F.col("set")))
    kept = texts.join(wanted, "doc_id").select("set", F.pandas_udf(_shingle_array, "array<bigint>")("text").alias("shingles"))
    kept = cut_lineage(kept.dropDuplicates(["set"]), "shingle-sets")

    members = members.select("signature", "set").join(weight.select("set", "weight"), "set").withColumn("group", F.col("set"))
    links, groups = None, None
    for _ in range(PIVOT_ROUNDS):
        by = members.groupBy("signature").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("weight", "set", "group")).alias("pivot")
        ).filter("low <> high").select("signature", "pivot")
        open_ = cut_lineage(members.join(by, "signature").filter("set <> pivot.set"), "open-signatures")
        pairs = open_.filter("group <> pivot.group").select(F.greatest("set", "pivot.set").alias("a"), F.least("set", "pivot.set").alias("b"))
        found = cut_lineage(_verified(pairs.distinct(), kept), "links")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links)
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        members = open_.drop("pivot", "group").join(groups.withColumnRenamed("node", "set"), "set", "left")
        members = members.select("signature", "set", "weight", F.coalesce("component", "set").alias("group"))
    rest = cut_lineage(_remaining_links(members, kept), "remaining-links")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(rest))

    named = sets.select("set", "doc_id").join(groups.withColumnRenamed("node", "set"), "set", "left")
    named = named.select("set", "doc_id", F.coalesce("component", "set").alias("group"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_set = named.select("set", "group").join(least, "group").select("set", "component_id")
    out = rows.select("doc_id", "n", "set").join(of_set, "set", "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each linked group, that with the smallest ``doc_id``.

    Of rows that repeat this id, all stay; texts without words stay."""
    others = link_documents(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
