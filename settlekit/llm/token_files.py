"""Token ids in compact files: canonical length-limited Huffman codes in blocks.

Code lengths come from the counts of all ids and are limited by the package-merge method,
so one lookup in a table decodes one id. Blocks can be read independently of each other:
each holds whole documents, the bit offset of every 256th id, and its place in the order
of documents. Decoding starts at all these checkpoints of a block at once.

A folder has two Parquet tables, written by Spark with its usual commit: ``codes`` (id,
length) and ``blocks``. Documents are in ascending order of ``doc_id`` over all blocks,
nulls first. A null text counts as empty and still has its end id. Repeated rows are all
written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.config import cut_lineage, spread
from settlekit.llm.tokens import encoder, ids_crc32

MAX_BITS = 20
CHECKPOINT_IDS = 256
BLOCK_IDS = 1 << 19
BLOCKS = (
    "part int, block int, ids_before bigint, n_ids bigint, docs array<struct<doc_id:bigint,n:bigint>>, "
    "checkpoints binary, bits binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix code lengths of at most ``max_bits`` for positive ``counts``."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    by_weight = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, dtype=np.int64)[by_weight]
    items, is_leaf = leaves, [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        items = both[order]
        is_leaf.append(order < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        chosen = int(level[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, dtype=np.int64)
    out[by_weight] = lengths
    return out


class Codebook:
    """Canonical codes of ``ids`` (ascending) with the given lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.n_bits = np.asarray(ids)[order], np.asarray(lengths)[order].astype(np.int64)
        # Codes in canonical order fill the table of all MAX_BITS-bit strings from the start.
        room = np.int64(1) << (MAX_BITS - self.n_bits)
        self.first = np.cumsum(room) - room
        size = int(self.ids.max()) + 1 if len(self.ids) else 0
        self.code, self.bits = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.code[self.ids], self.bits[self.ids] = self.first >> (MAX_BITS - self.n_bits), self.n_bits

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of every 256th id, and the bits."""
        bits = self.bits[ids]
        start = np.cumsum(bits) - bits
        word = self.code[ids] << (32 - bits - (start & 7))
        size, at = (int(bits.sum()) + 7) // 8 + 4, start >> 3
        out = sum(np.bincount(at + k, (word >> (24 - 8 * k)) & 255, minlength=size)[:size] for k in range(4))
        return start[::CHECKPOINT_IDS].astype("<u4"), out.astype(np.uint8).tobytes()

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every string of MAX_BITS bits."""
        room = np.int64(1) << (MAX_BITS - self.n_bits)
        return np.repeat(self.ids.astype("<u4"), room), np.repeat(self.n_bits.astype(np.uint8), room)


def decode(bits: bytes, checkpoints: np.ndarray, n_ids: int, ids: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    """All ids of a block; one step decodes the next id after every checkpoint."""
    b = np.frombuffer(bits, dtype=np.uint8).astype(np.uint32)
    b = np.concatenate([b, np.zeros(4, dtype=np.uint32)])
    words = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
    at, out = checkpoints.astype(np.int64), np.empty((CHECKPOINT_IDS, len(checkpoints)), dtype="<u4")
    last = n_ids - CHECKPOINT_IDS * (len(checkpoints) - 1)
    for step in range(min(CHECKPOINT_IDS, n_ids)):
        if step == last:
            at = at[:-1]
        found = (words[at >> 3] >> (32 - MAX_BITS - (at & 7))) & ((1 << MAX_BITS) - 1)
        out[step, : len(at)] = ids[found]
        at = at + n_bits[found]
    return out.T.reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encodes every text, appends ``end_id`` and writes the two tables below ``folder``."""
    spark = docs.sparkSession
    width = encoder(tokenizer_file).vocab_size
    kind = "<u2" if max(width, end_id + 1) <= 1 << 16 else "<u4"

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            ids = [np.append(encode(t), np.uint32(end_id)).astype(kind).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(max(width, end_id + 1), dtype=np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=kind), minlength=len(total))
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    ids = cut_lineage(spread(docs.select("doc_id", "text")).mapInPandas(tokenised, "doc_id bigint, ids binary"), "token-ids")
    # As many rows as the vocabulary has ids, at most.
    counts = ids.select("ids").mapInPandas(counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("id")
    lengths = code_lengths(counts["n"].to_numpy())
    codes = pd.DataFrame({"id": counts["id"].to_numpy(), "length": lengths})
    spark.createDataFrame(codes, "id bigint, length int").coalesce(1).write.parquet(f"{folder}/codes")

    def blocked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook(codes["id"].to_numpy(), lengths)
        part, block, before, waiting, n = TaskContext.get().partitionId(), 0, 0, [], 0

        def pack() -> pd.DataFrame:
            values = np.frombuffer(b"".join(ids for _, ids in waiting), dtype=kind)
            checkpoints, bits = book.encode(values)
            size = np.dtype(kind).itemsize
            held = [{"doc_id": None if pd.isna(d) else int(d), "n": len(i) // size} for d, i in waiting]
            row = (part, block, before, len(values), held, checkpoints.tobytes(), bits)
            return pd.DataFrame([row], columns="part block ids_before n_ids docs checkpoints bits".split())

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"], batch["ids"]):
                waiting.append((doc_id, found))
                n += len(found) // np.dtype(kind).itemsize
                if n >= BLOCK_IDS:
                    yield pack()
                    block, before, waiting, n = block + 1, before + n, [], 0
        if waiting:
            yield pack()

    ids.sort("doc_id").mapInPandas(blocked, BLOCKS).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit) per document."""
    return _read(spark, folder, "ids binary", lambda ids: ids.tobytes())


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_token_files``, with ``n_tokens`` and ``ids_crc32`` in place of the ids."""
    out = _read(spark, folder, "ids_crc32 bigint", ids_crc32)
    return out.select("doc_id", "start", "n_tokens", "ids_crc32")


def _read(spark: SparkSession, folder: str, column: str, of) -> DataFrame:
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per written part; a part's documents follow those of all parts before it.
    parts = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    before = dict(zip((p for p, _ in parts), np.cumsum([0, *(n for _, n in parts)]).tolist()))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Codebook(codes["id"].to_numpy(), codes["length"].to_numpy()).table() if len(codes) else None
        for batch in batches:
            for r in batch.itertuples():
                ids = decode(r.bits, np.frombuffer(r.checkpoints, dtype="<u4"), r.n_ids, *table)
                ends = np.cumsum([d["n"] for d in r.docs])
                starts = ends - [d["n"] for d in r.docs]
                yield pd.DataFrame({
                    "doc_id": pd.array([d["doc_id"] for d in r.docs], dtype="Int64"),
                    "start": before[r.part] + r.ids_before + starts,
                    "n_tokens": ends - starts,
                    column.split()[0]: [of(ids[a:b]) for a, b in zip(starts, ends)],
                })

    return blocks.mapInPandas(decoded, f"doc_id bigint, start bigint, n_tokens bigint, {column}")
