"""Documents packed into windows of a fixed token capacity by multiway differencing.

Every document's ids (with an end id) are cut into pieces: whole windows first, then the
rest in pieces of at most a quarter window, so that windows can be balanced. A whole
window is a sequence of its own. The other pieces are gathered until they fill a few
hundred windows and divided by the Karmarkar-Karp differencing method: partial partitions
are merged largest imbalance first, each one's fullest window with the other's emptiest.
If the fullest window still exceeds the capacity, the window count rises and the pieces
are divided again.

Packing needs no shuffle: each task packs its own documents, in groups of bounded size,
and a lost task packs them again in the same way. A null or empty text still has its end
id. Repeated rows are packed separately.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from settlekit.config import spread
from settlekit.llm.tokens import encoder, ids_crc32

SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
# Pieces are gathered until they fill so many windows; a task holds no more at a time.
GROUP_WINDOWS = 256
# Very short pieces are divided once there are so many, as each one carries a sum per window.
GROUP_PIECES = 16 * 2048


def difference(lengths: list[int], windows: int) -> tuple[list[list[int]], int]:
    """Divides pieces over ``windows`` near-equal windows (lists of indices); the largest sum."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    # A partial partition: sums from small to large, less the smallest, and its windows' pieces
    # as linked pairs, so that merging takes no copies.
    heap = []
    for rank, i in enumerate(order):
        sums = np.zeros(windows, dtype=np.int64)
        sums[-1] = lengths[i]
        heap.append((-lengths[i], rank, sums, [None] * (windows - 1) + [(i, None, None)]))
    heapq.heapify(heap)
    rank = len(order)
    while len(heap) > 1:
        _, _, a, x = heapq.heappop(heap)
        _, _, b, y = heapq.heappop(heap)
        sums, y = a + b[::-1], y[::-1]
        by = np.argsort(sums, kind="stable")
        sums = sums[by]
        merged = [x[k] if y[k] is None else y[k] if x[k] is None else (None, x[k], y[k]) for k in by.tolist()]
        sums -= sums[0]
        heapq.heappush(heap, (-int(sums[-1]), rank, sums, merged))
        rank += 1
    out = []
    for node in heap[0][3] if heap else []:
        pieces, todo = [], [node]
        while todo:
            if (n := todo.pop()) is not None:
                if n[0] is not None:
                    pieces.append(n[0])
                todo += [n[2], n[1]]
        out.append(pieces)
    return out, max((sum(lengths[i] for i in w) for w in out), default=0)


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows (lists of indices) of at most ``capacity``; more windows until all fit."""
    if not lengths:
        return []
    if max(lengths) > capacity:
        raise ValueError(f"a piece of {max(lengths)} exceeds the capacity of {capacity}")
    windows = -(-sum(lengths) // capacity)
    while True:
        out, most = difference(lengths, windows)
        if most <= capacity:
            return [w for w in out if w]
        windows += max(1, windows // 200)


def cut(total: int, capacity: int, longest_rest: int) -> list[tuple[int, int]]:
    """(start, length) of whole windows, then of near-equal pieces of the rest."""
    pieces = [(s, capacity) for s in range(0, total - capacity + 1, capacity)]
    start = len(pieces) * capacity
    parts = -(-(total - start) // longest_rest)
    bounds = [start + (total - start) * i // parts for i in range(parts + 1)] if parts else []
    return pieces + [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    ``start`` and ``length`` count ids of the document, ``offset`` ids of the sequence."""
    columns = [c.split()[0] for c in SCHEMA.split(", ")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        task = TaskContext.get()
        next_id = (task.partitionId() if task else 0) << 33
        waiting, waiting_sum = [], 0

        def emit(pieces: list[tuple], windows: list[list[int]]) -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for w in windows:
                offset = 0
                for i in w:
                    rows.append((*pieces[i], next_id, offset))
                    offset += pieces[i][2]
                next_id += 1
            return pd.DataFrame(rows, columns=columns, dtype="Int64")

        for batch in batches:
            whole = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(end_id))
                doc = None if pd.isna(doc_id) else int(doc_id)
                for start, length in cut(len(ids), capacity, capacity // 4):
                    piece = (doc, start, length, ids_crc32(ids[start : start + length]), len(ids))
                    if length == capacity:
                        whole.append(piece)
                        continue
                    waiting.append(piece)
                    waiting_sum += length
                    if waiting_sum >= GROUP_WINDOWS * capacity or len(waiting) >= GROUP_PIECES:
                        yield emit(waiting, pack([p[2] for p in waiting], capacity))
                        waiting, waiting_sum = [], 0
            yield emit(whole, [[i] for i in range(len(whole))])
        yield emit(waiting, pack([p[2] for p in waiting], capacity))

    return spread(docs.select("doc_id", "text")).mapInPandas(packed, SCHEMA)
