"""Token ids, token files and packing: exact round trips."""

import os
import struct
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from settlekit.config import scratch_path
from settlekit.llm.packing import pack, pack_documents
from settlekit.llm.token_files import Codebook, code_lengths, decode, read_token_digests, read_token_files, write_token_files
from settlekit.llm.tokens import encoder

TEXTS = ["Hello  world\n", None, "", "naïve café — ½ 𝔘", "a\x1cb  \t c '  's", "<|endoftext|> stays one id", "word " * 5000, "x", "x"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(file):
    t = Tokenizer.from_file(file)
    return [t.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def digest(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_ids_equal_the_library(file, expected):
    assert [encoder(file).encode(t).tolist() for t in TEXTS] == expected


def test_token_files_round_trip(spark, file, expected):
    docs = spark.createDataFrame([(50 - i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")
    folder = scratch_path(spark, "files")
    write_token_files(docs, folder, file)
    start, want = 0, []
    for i in reversed(range(len(TEXTS))):
        ids = expected[i] + [0]
        want.append((50 - i, start, len(ids), digest(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_digests(spark, folder).collect()) == want
    read = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_token_files(spark, folder).collect()}
    assert read == {50 - i: ids + [0] for i, ids in enumerate(expected)}


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)])
    lengths = code_lengths(counts, 8)
    assert lengths.max() <= 8 and abs(sum(0.5**lengths) - 1) < 1e-12
    assert code_lengths(np.array([5, 9, 12, 13, 16, 45])).tolist() == [4, 4, 3, 3, 3, 1]
    book = Codebook(np.arange(30), code_lengths(counts))
    ids = np.random.default_rng(1).integers(0, 30, 1001)
    checkpoints, bits = book.encode(ids)
    assert decode(bits, checkpoints, len(ids), *book.table()).tolist() == ids.tolist()


def test_packing_places_every_id_once(spark, file, expected):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    pieces, used = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, file).collect():
        ids = expected[r["doc_id"]] + [1]
        assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == digest(ids[r["start"] : r["start"] + r["length"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for found, total in [(pieces[i], len(expected[i]) + 1) for i in range(len(TEXTS))] + [(u, None) for u in used.values()]:
        at = 0
        for start, length in sorted(found):
            assert start == at
            at += length
        assert at == total or total is None and at <= 2048


def test_windows_are_nearly_full():
    lengths = np.random.default_rng(2).integers(1, 513, 1000).tolist()
    windows = pack(lengths, 2048)
    assert sorted(i for w in windows for i in w) == list(range(1000))
    assert max(sum(lengths[i] for i in w) for w in windows) <= 2048
    assert len(windows) * 2048 < 1.03 * sum(lengths)


def test_many_empty_texts_fill_their_windows(spark, file):
    docs = spark.range(100_000).selectExpr("id as doc_id", "'' as text").repartition(1)
    per = pack_documents(docs.coalesce(1), file).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in per) == 100_000 and len(per) <= 4 + 100_000 / 2048


def test_empty_tables(spark, file):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    folder = scratch_path(spark, "files")
    write_token_files(none, folder, file)
    assert read_token_digests(spark, folder).count() == 0 and pack_documents(none, file).count() == 0
