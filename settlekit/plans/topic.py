"""Checks of the landed order topic before settlement: copies, retries, offset gaps,
late time stamps and unexpected message fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.operators import orders as O
from settlekit.operators.prefix import SEQ_BUCKET, global_rank, running_max


# The answer of arrival_sequence stated in plain SQL (DuckDB dialect, input tables as views).
ARRIVAL_SEQUENCE_SQL = """
SELECT "partition", "offset", row_number() OVER (ORDER BY "offset", "partition")::BIGINT AS seq
FROM (SELECT DISTINCT "partition", "offset" FROM requests)
"""


def distinct_envelopes(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["partition", "offset"])


def arrival_sequence(requests: DataFrame, topic_partitions: int = schemas.TOPIC_PARTITIONS) -> DataFrame:
    """Gap-free 1-based processing rank of every distinct record."""
    keys = requests.select(
        O.position(F.col("partition"), F.col("offset"), topic_partitions).alias("_pos"), "partition", "offset"
    ).dropDuplicates(["_pos"])
    return global_rank(keys, "_pos", "seq").select("partition", "offset", "seq")


def replayed_records(requests: DataFrame) -> DataFrame:
    return (
        requests.groupBy("partition", "offset")
        .agg(
            F.count("*").cast("bigint").alias("copies"),
            F.count_distinct(F.struct("key", "value", "timestamp")).alias("_variants"),
        )
        .filter(F.col("copies") > 1)
        .select("partition", "offset", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def retried_requests(requests: DataFrame, topic_partitions: int = schemas.TOPIC_PARTITIONS) -> DataFrame:
    recs = distinct_envelopes(requests).withColumn(
        "_pos", O.position(F.col("partition"), F.col("offset"), topic_partitions)
    )
    first = F.min_by(F.struct("partition", "offset"), "_pos")
    last = F.max_by(F.struct("partition", "offset"), "_pos")
    agg = recs.groupBy(F.col("key").alias("rid")).agg(
        F.count("*").cast("bigint").alias("records"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("values"),
        first.alias("_f"),
        last.alias("_l"),
    )
    return agg.filter(F.col("records") >= 2).select(
        "rid",
        "records",
        "values",
        F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"),
        F.col("_l.partition").alias("last_partition"),
        F.col("_l.offset").alias("last_offset"),
    )


def _with_lateness(requests: DataFrame, bucket_width: int) -> DataFrame:
    """Distinct records with ``_prior_max``: the latest time stamp among lower offsets
    of the same partition (null for the first record)."""
    recs = distinct_envelopes(requests).select(
        "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_us")
    )
    return running_max(recs, ["partition"], "offset", "_us", "_prior_max", inclusive=False, bucket_width=bucket_width)


def late_requests(requests: DataFrame, bucket_width: int = SEQ_BUCKET >> 10) -> DataFrame:
    r = _with_lateness(requests, bucket_width)
    return r.filter(F.col("_us") < F.col("_prior_max")).select(
        "partition", "offset", "timestamp", (F.col("_prior_max") - F.col("_us")).cast("bigint").alias("lag_us")
    )


def partition_offsets(requests: DataFrame, bucket_width: int = SEQ_BUCKET >> 10) -> DataFrame:
    r = _with_lateness(requests, bucket_width)
    return r.groupBy("partition").agg(
        F.count("*").cast("bigint").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum((F.col("_us") < F.col("_prior_max")).cast("bigint")).alias("late"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).cast("bigint").alias("missing"),
        F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
        "first_time",
        "last_time",
    )


def order_extra_fields(requests: DataFrame) -> DataFrame:
    """Top-level keys other than the four order fields, over records whose value is a
    JSON object, with how many of those records are unreadable as orders."""
    recs = O.decoded_records(requests).select("seq", "valid")
    keys = distinct_envelopes(requests).select(
        O.position(F.col("partition"), F.col("offset"), schemas.TOPIC_PARTITIONS).alias("seq"),
        F.array_distinct(F.json_object_keys("value")).alias("_keys"),
    ).filter(F.col("_keys").isNotNull())
    extra = keys.select("seq", F.explode("_keys").alias("field")).filter(~F.col("field").isin(*schemas.ORDER_FIELDS))
    return extra.join(recs, "seq").groupBy("field").agg(
        F.count("*").cast("bigint").alias("records"), F.sum((~F.col("valid")).cast("bigint")).alias("malformed")
    )
