"""Sets of records, packed 64 to a row.

A record's processing position (see :func:`settlekit.operators.orders.position`) is one bit
here, so a mark on every record of a large topic still fits a broadcast, and other tables
look it up without being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small, cut_lineage

# Some 50 MB as a broadcast, for up to 128 million records; more are joined by a shuffle.
MARKS_MAX_ROWS = 2_000_000


def _word_and_bit(seq: Column) -> tuple[Column, Column]:
    """64 successive offsets of a partition share a word."""
    partitions = F.lit(schemas.TOPIC_PARTITIONS)
    offset = F.floor(seq / partitions).cast("bigint")
    return F.shiftright(offset, 6) * partitions + seq % partitions, offset.bitwiseAND(F.lit(63)).cast("int")


def pack(marks: DataFrame, *names: str) -> DataFrame:
    """Packs ``marks``, rows of (seq, mark) with a mark from ``names``; repeats do not matter."""
    word, bit = _word_and_bit(F.col("seq"))
    bits = marks.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"), "mark")
    words = bits.groupBy("_word").agg(*[F.bit_or(F.when(F.col("mark") == n, F.col("_bit"))).alias(f"_{n}") for n in names])
    return broadcast_if_small(cut_lineage(words, "marks"), MARKS_MAX_ROWS)


def pack_set(records: DataFrame, name: str) -> DataFrame:
    """Packs the positions ``seq`` of ``records`` as the one mark ``name``."""
    return pack(records.select("seq", F.lit(name).alias("mark")), name)


def marked(rows: DataFrame, packed: DataFrame) -> DataFrame:
    """Adds a boolean column for each packed mark: whether the record at ``seq`` has it."""
    word, bit = _word_and_bit(F.col("seq"))
    found = rows.withColumn("_word", word).join(packed, "_word", "left")
    names = [c for c in packed.columns if c != "_word"]
    return found.select(*rows.columns, *[F.coalesce(F.getbit(c, bit) == 1, F.lit(False)).alias(c[1:]) for c in names])
