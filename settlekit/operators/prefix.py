"""Skew-safe running sums and gap-free ranks over the processing position ``seq``.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task,
and an unpartitioned window puts the whole table into one task. Both break when one key
(a flash-sale commodity, one of five currencies) holds a large share of the rows.

Here rows are also split into ranges of ``seq`` (buckets). A small table of per-bucket
totals gets its own running sum, and each row adds the total of the buckets before its
own to a running sum within its (key, bucket). No task ever holds more than one
bucket of one key, and the per-bucket table has one row per non-empty (key, bucket).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.config import broadcast_if_small

# Width of a seq bucket. With 1000 topic partitions this is about 4,000 offsets of
# every partition, so at most ~4M rows share a bucket.
SEQ_BUCKET = 1 << 22


def _bucket(order: str, width: int):
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool = True,
    bucket_width: int = SEQ_BUCKET,
    keep_bucket: bool = False,
    split: Column | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` that come before
    this row in ``order`` (and this row itself when ``inclusive``).

    ``order`` must be unique within a key for the result to be well defined. With
    ``keep_bucket`` the rows keep their bucket as ``_b``: a window over ``keys``, ``_b`` and
    more columns then finds them where they are, without another shuffle. ``split``, true or
    false for all rows of a key, leaves keys with few rows whole, which saves their totals.
    """
    tagged = df.withColumn("_b", _bucket(order, bucket_width) if split is None else F.when(split, _bucket(order, bucket_width)).otherwise(F.lit(-1)))
    totals = (tagged if split is None else tagged.filter(split)).groupBy(*keys, "_b").agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # Each bucket begins with a row that holds the sum of those before it, so the rows move once.
    heads = totals.select(*keys, "_b", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_part"), F.lit(True).alias("_head"))
    rows = tagged.withColumns({"_part": F.col(value), "_head": F.lit(False)}).unionByName(heads, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_b").orderBy(F.desc("_head"), order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    total = F.sum("_part").over(upto)
    return rows.withColumn(out, total if split is None else F.coalesce(total, F.lit(0))).filter("not _head").drop(
        "_part", "_head", *([] if keep_bucket else ["_b"])
    )


def global_rank(df: DataFrame, order: str, out: str, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``out`` = 1-based rank of each row in ascending ``order`` (values unique),
    with no gaps, without moving all rows into one task."""
    tagged = df.withColumn("_b", _bucket(order, bucket_width))
    counts = tagged.groupBy("_b").agg(F.count("*").alias("_n"))
    # One row per non-empty bucket: the table grows with the seq range / bucket width.
    everything_before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(everything_before), F.lit(0)).alias("_before"))
    joined = tagged.join(broadcast_if_small(offsets), "_b")
    within = Window.partitionBy("_b").orderBy(order)
    return joined.withColumn(out, (F.col("_before") + F.row_number().over(within)).cast("bigint")).drop(
        "_b", "_before"
    )


def running_max(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool = True,
    bucket_width: int = SEQ_BUCKET,
) -> DataFrame:
    """Like :func:`running_sum`, with the maximum instead of the sum (null when no row
    comes before)."""
    tagged = df.withColumn("_b", _bucket(order, bucket_width))
    tops = tagged.groupBy(*keys, "_b").agg(F.max(value).alias("_bm"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_b").alias("_ob"), F.max("_bm").over(before).alias("_before")
    )
    on = reduce(
        lambda a, b: a & b,
        [tagged[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [tagged["_b"] == offsets["_ob"]],
    )
    joined = tagged.join(offsets, on, "inner").drop(*[f"_k_{k}" for k in keys], "_ob")
    upto = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    return joined.withColumn(out, F.greatest(F.col("_before"), F.max(value).over(within))).drop("_b", "_before")
