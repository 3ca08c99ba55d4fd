"""A Merkle manifest of a document table: one root digest, and for each document a proof that it belongs to it.

A document's leaf is the digest of its columns. The leaves of a language, in ascending
``doc_id``, are hashed in runs of eight, level by level, up to one subroot; the subroots,
in order of language, likewise give the root.

No sort finds a leaf's place. The ids of each language are merged into a compressed bitmap
(only words of 64 ids that hold any), running counts of its set bits are its directory, and
the rank of an id in it is the leaf's coordinate. Nodes then meet by coordinate in arrays of
``CHUNK`` slots, four levels of the tree at a time.

Columns may be null; a null ``doc_id`` or language comes first. Rows that share a ``doc_id``
are separate leaves, ordered by digest. An empty table has no rows in its manifest.
"""

from __future__ import annotations

from hashlib import sha256
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.config import broadcast_if_small, cut_lineage, spread
from settlekit.operators.prefix import running_sum

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
LEVELS = 4
CHUNK = FAN_OUT**LEVELS
NODE = "tree string, pos bigint, n bigint, node string"
PATH = "tree string, pos bigint, top string, path string"


def leaf_digest(values: dict[str, Column]) -> Column:
    """Digest of a document's fields: each is ``-`` if null, else its length in bytes, a colon and its text."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(values[f]) for f in FIELDS]), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


# Where each leaf stands in its language


def _bitmaps(leaves: DataFrame) -> DataFrame:
    """The bitmap words of each language with the number of leaves before them."""
    words = leaves.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("leaves")
    )
    return running_sum(cut_lineage(words, "id-bitmaps"), ["tree"], "word", "leaves", "before", inclusive=False, bucket_width=1 << 16)


def _repeated(leaves: DataFrame) -> DataFrame:
    """Places within a word that holds some id more than once. Equal rows are counted, not sorted."""
    rows = leaves.groupBy("tree", "word", "before", "bit", "doc_id", "leaf", "received").agg(F.count("*").alias("copies"))
    ids = rows.groupBy("tree", "word", "bit").agg(F.sum("copies").alias("_n"))
    smaller = Window.partitionBy("tree", "word").orderBy("bit").rowsBetween(Window.unboundedPreceding, -1)
    ids = ids.select("tree", "word", "bit", F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_smaller"))
    keyed = rows.withColumn("_key", F.conv(F.hex(F.substring("leaf", 1, 7)), 16, 10).cast("bigint"))
    placed = running_sum(keyed, ["tree", "word", "bit"], "_key", "copies", "_earlier", inclusive=False, bucket_width=1 << 48)
    first = F.col("before") + F.col("_smaller") + F.col("_earlier")
    return placed.join(ids, ["tree", "word", "bit"]).select(
        "tree", F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("pos"), "doc_id", "leaf", "received"
    )


def place_leaves(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves (tree, doc_id, leaf, received) with their place ``pos`` and the size ``n`` of their tree; and the tree sizes."""
    # A word below all others takes the null ids.
    keyed = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(-(1 << 62)))).withColumn(
        "bit", F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int")
    )
    bitmaps = cut_lineage(_bitmaps(keyed), "id-directory")
    sizes = bitmaps.groupBy("tree").agg(F.sum("leaves").alias("n"))
    found = keyed.join(bitmaps, ["tree", "word"])
    once = F.bit_count("bits") == F.col("leaves")
    rank = F.when(F.col("bit") == 0, 0).otherwise(F.bit_count(F.expr("shiftleft(bits, 64 - bit)")))
    places = found.filter(once).select("tree", (F.col("before") + rank).alias("pos"), "doc_id", "leaf", "received")
    if not bitmaps.filter(~once).isEmpty():
        places = places.unionByName(_repeated(found.filter(~once)))
    return cut_lineage(places.join(broadcast_if_small(sizes), "tree"), "leaf-places"), sizes


# Digests up the tree, and paths down again


def _levels(group: pd.DataFrame) -> list[list[str]]:
    """Levels of the tree over the slots of one chunk, from its nodes to the last one it can reach."""
    slots: list[str] = [""] * len(group)
    for pos, node in zip(group["pos"], group["node"]):
        slots[pos % CHUNK] = node
    levels, n = [slots], int(group["n"].iloc[0])
    while (len(levels) <= LEVELS) if n > CHUNK else (len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    return levels


def _reduce(group: pd.DataFrame) -> pd.DataFrame:
    pos, n = int(group["pos"].iloc[0]) // CHUNK, ceil(int(group["n"].iloc[0]) / CHUNK)
    return pd.DataFrame({"tree": [group["tree"].iloc[0]], "pos": [pos], "n": [n], "node": [_levels(group)[-1][0]]})


def _paths(group: pd.DataFrame, above: str) -> list[str]:
    """For each slot of a chunk, the steps to the top: the node's own slot in its run, and its siblings.

    ``above`` holds the steps that follow those within the chunk."""
    paths = [above]
    for level in reversed(_levels(group)[:-1]):
        steps = []
        for i in range(len(level)):
            run, slot = i - i % FAN_OUT, i % FAN_OUT
            siblings = "".join(level[run:i] + level[i + 1 : run + FAN_OUT])
            steps.append(f"{slot}{siblings}/{paths[i // FAN_OUT]}")
        paths = steps
    return paths


def _trace(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    paths = _paths(group, above["path"].iloc[0])
    return pd.DataFrame(
        {"tree": group["tree"], "pos": group["pos"], "top": above["top"].iloc[0], "path": [paths[p % CHUNK] for p in group["pos"]]}
    )


def _chunks(nodes: DataFrame):
    return nodes.groupBy("tree", (F.shiftright("pos", 3 * LEVELS)).alias("chunk"))


def reduce_chunks(nodes: DataFrame) -> DataFrame:
    """One node for each chunk of ``nodes``."""
    return cut_lineage(_chunks(nodes).applyInPandas(_reduce, NODE), "tree-nodes")


def climb(nodes: DataFrame, largest: int) -> DataFrame:
    """The top digest of each node's tree and the node's path to it; ``largest`` is the size of the largest tree."""
    if largest <= 1:
        return nodes.select("tree", "pos", F.col("node").alias("top"), F.lit("").alias("path"))
    above = climb(reduce_chunks(nodes), ceil(largest / CHUNK))
    return cut_lineage(_chunks(nodes).cogroup(above.groupBy("tree", "pos")).applyInPandas(_trace, PATH), "tree-paths")


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and the steps of its proof lead to."""
    for step in path.split("/")[:-1]:
        at = 1 + 64 * int(step[0])
        leaf = digest([step[1:at], leaf, step[at:]])
    return leaf


def _prove(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    group["node"] = [leaf.hex() for leaf in group["leaf"]]
    paths = _paths(group, above["path"].iloc[0])
    paths = [paths[p % CHUNK] for p in group["pos"]]
    root = above["root"].iloc[0]
    folded = [fold(received.hex(), path) for received, path in zip(group["received"], paths)]
    return pd.DataFrame(
        {
            "doc_id": group["doc_id"],
            "leaf": group["node"],
            "subroot": above["top"].iloc[0],
            "root": root,
            "proof_sha256": [digest([step[1:] for step in path.split("/")]) for path in paths],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
    )


PROOF = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def verify_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """The manifest of ``docs``, with each document's text as it was received elsewhere checked against it.

    ``received`` names the column with that text. ``proof_sha256`` is the digest of the
    siblings on a leaf's way to the root, ``folded_root`` the root that the received document
    leads to with them, and ``verified`` whether that is the manifest's root."""
    values = {f: F.col(f) for f in FIELDS}
    leaves = spread(docs.select(*{*FIELDS, received})).select(
        # Null first, then languages in byte order.
        F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(leaf_digest(values)).alias("leaf"),
        F.unhex(leaf_digest(values | {"text": F.col(received)})).alias("received"),
    )
    places, sizes = place_leaves(cut_lineage(leaves, "leaves"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    nodes = places.select("tree", "pos", "n", F.lower(F.hex("leaf")).alias("node"))
    above = climb(reduce_chunks(nodes), ceil(largest / CHUNK))
    # One row for each language.
    tops = above.groupBy("tree").agg(F.first("top").alias("node"))
    ranked = tops.select(
        "tree", (F.row_number().over(Window.orderBy("tree")) - 1).cast("bigint").alias("pos"), "node", F.count("*").over(Window.partitionBy()).alias("n")
    )
    ranked = cut_lineage(ranked, "subroots")
    roots = climb(ranked.select(F.lit("").alias("tree"), "pos", "n", "node"), ranked.count())
    roots = ranked.select("tree", "pos").join(roots.select("pos", F.col("top").alias("root"), F.col("path").alias("_path")), "pos")
    above = above.join(broadcast_if_small(roots.drop("pos")), "tree").select("tree", "pos", "top", "root", F.concat("path", "_path").alias("path"))
    return _chunks(places).cogroup(above.groupBy("tree", "pos")).applyInPandas(_prove, PROOF)
