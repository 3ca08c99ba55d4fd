"""The manifest against a Merkle tree built in plain Python."""

from hashlib import sha256

import pytest

from settlekit.llm.manifest import FIELDS, verify_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, received string, leaf int, pos string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = {**dict(zip(("doc_id", "source", "lang", "n_chars"), row)), "text": text}
    return h("-" if values[f] is None else f"{len(str(values[f]).encode())}:{values[f]}" for f in FIELDS)


def climb(level):
    """The top of a tree, and for each leaf its (slot, siblings) on every level."""
    steps, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for k, i in enumerate(at):
            run = level[i - i % 8 : i - i % 8 + 8]
            steps[k].append((i % 8, run[: i % 8] + run[i % 8 + 1 :]))
        at = [i // 8 for i in at]
        level = [h(level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], steps


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for x in langs]
    trees = [climb([leaf(r, r[4]) for r in g]) for g in groups]
    root, tops = climb([top for top, _ in trees])
    out = []
    for group, (subroot, steps), top in zip(groups, trees, tops):
        for row, own in zip(group, steps):
            node = leaf(row, row[5])
            for slot, siblings in own + top:
                node = h(siblings[:slot] + [node] + siblings[slot:])
            proof = h(x for _, siblings in own + top for x in siblings)
            out.append((row[0], leaf(row, row[4]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def rows(n, lang="en", start=0):
    return [(start + i, "web", lang, 5, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}", 7, "x") for i in range(n)]


ODD = [
    (None, None, None, None, None, None, None, None),
    (-70, "a", "é", 1, "long " * 50_000, "long " * 50_000, 1, "y"),
    (-1, "a", "é", 1, "", "", 1, "y"),
    *[(4, "a", "fr", 1, "same", "same", 1, "y")] * 20,
    *[(4, "a", "fr", 1, f"other {i}", None, 1, "y") for i in range(9)],
    (5, "a", "fr", 1, "x", "x", 1, "y"),
    (2**62, "a", "fr", 1, "x", "y", 1, "y"),
]


@pytest.mark.parametrize("table", [rows(1), rows(9), rows(4097) + rows(70, "de", 10_000) + ODD])
def test_manifest_equals_plain_tree(spark, table):
    got = verify_documents(spark.createDataFrame(table, SCHEMA), "received").collect()
    assert sorted(map(tuple, got), key=str) == expected(table)


def test_empty_table(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).isEmpty()
