"""Token ids of texts by a byte-level BPE file of the ``tokenizers`` library.

The vocabulary is read from the file and run by ``tiktoken``, which gives the same ids
several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache
from zlib import crc32

import numpy as np
import tiktoken

# How byte-level BPE splits a text into pieces.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level BPE vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts to unsigned 32-bit ids; a null text has none."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte = _bytes_of_letters()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in self.special}
        self.vocab_size = 1 + max([*ranks.values(), *self.special.values()])
        self.model = tiktoken.Encoding("file", pat_str=PIECE, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text``; the string of a special token gives that token's id."""
        if not text:
            return np.zeros(0, dtype="<u4")
        if any(s in text for s in self.special):
            return np.array(self.model.encode(text, allowed_special="all"), dtype="<u4")
        return np.array(self.model.encode_ordinary(text), dtype="<u4")


@lru_cache(maxsize=2)
def encoder(file: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(file)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())
