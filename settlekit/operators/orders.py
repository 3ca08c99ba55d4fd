"""Decoding the order topic: typed orders, their lines and their processing order.

Everything here is a narrow, per-record projection except :func:`distinct_requests`,
which removes records landed twice. It shuffles the keys of all records, but only the
messages of repeated ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small, cut_lineage, spread
from settlekit.functions import json_values as J
from settlekit.operators.marks import marked, pack_set


def position(partition: Column, offset: Column, topic_partitions: int) -> Column:
    """Processing position of a record: ascending offset, then ascending partition.

    ``offset * topic_partitions + partition`` is a single BIGINT with that order as
    long as every partition id is in ``[0, topic_partitions)``; other ids stop the job.
    """
    bad = partition.isNull() | (partition < 0) | (partition >= topic_partitions)
    return F.when(
        bad, F.raise_error(F.lit(f"topic partition outside [0, {topic_partitions})"))
    ).otherwise(offset * F.lit(topic_partitions) + partition.cast("bigint"))


# user_id and initiator may be JSON strings or numbers, so their JSON type is kept
# (VARIANT); every other leaf is read as text, which is enough to test for an integer.
ORDER_SCHEMA = (
    "user_id: variant, initiator: variant, time: string, "
    "items: array<struct<id: string, number: string>>"
)


def _integer(text: Column, sql_type: str) -> Column:
    return F.when(text.rlike(J.INTEGER_TEXT), text.try_cast(sql_type))


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def _mended_code(code: Column) -> Column:
    """A currency code without outer white space and in capitals, if the rate lookup knows it then."""
    plain = F.translate(_trimmed(code), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(plain.isin(*schemas.KNOWN_CODES), plain).otherwise(code)


def decode(requests: DataFrame, topic_partitions: int = schemas.TOPIC_PARTITIONS, mend: bool = False) -> DataFrame:
    """Decode every landed record (copies included).

    Output: seq, partition, offset, rid, timestamp, valid, user_id, initiator, time,
    items (ARRAY<STRUCT<id, commodity_id, number>>, message order) and ``negative``
    (some item number is below 0). A record is valid when its value is a JSON object
    whose keys user_id, initiator, time and items are present and not null; user_id
    and initiator are strings or numbers; time is an integer; items is an array of
    objects whose id and number are 32-bit integers, bare or quoted (an optional sign
    and digits, nothing else). Invalid records carry nulls in every decoded column.
    The message is parsed once, by ``from_json``; unknown keys are skipped unparsed.
    With ``mend``, white space around time, ids and numbers is removed, and so are white
    space and small letters of a currency code that is known without them.
    """
    text, code = (_trimmed, _mended_code) if mend else (lambda c: c, lambda c: c)
    # Read as the only element of an array: text after the object then breaks the array.
    order = F.from_json(
        F.concat(F.lit("["), "value", F.lit("]")), f"array<struct<{ORDER_SCHEMA}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )
    stage = requests.select(
        position(F.col("partition"), F.col("offset"), topic_partitions).alias("seq"),
        "partition",
        "offset",
        F.col("key").alias("rid"),
        "timestamp",
        F.when(J.ends_as_object(F.col("value")), order).alias("_all"),
    ).withColumn("_o", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).select(
        "seq",
        "partition",
        "offset",
        "rid",
        "timestamp",
        J.variant_text_or_number(F.col("_o.user_id")).alias("_user_id"),
        code(J.variant_text_or_number(F.col("_o.initiator"))).alias("_initiator"),
        _integer(text(F.col("_o.time")), "bigint").alias("_time"),
        F.transform(
            F.col("_o.items"),
            lambda x: F.struct(
                text(x["id"]).alias("id"),
                _integer(text(x["id"]), "int").cast("bigint").alias("commodity_id"),
                _integer(text(x["number"]), "int").alias("number"),
            ),
        ).alias("_items"),
    )
    valid = (
        F.col("_user_id").isNotNull()
        & F.col("_initiator").isNotNull()
        & F.col("_time").isNotNull()
        & F.col("_items").isNotNull()
        & F.forall("_items", lambda x: x["commodity_id"].isNotNull() & x["number"].isNotNull())
    )
    return stage.select(
        "seq",
        "partition",
        "offset",
        "rid",
        "timestamp",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, F.col("_user_id")).alias("user_id"),
        F.when(valid, F.col("_initiator")).alias("initiator"),
        F.when(valid, F.col("_time")).alias("time"),
        F.when(valid, F.col("_items")).cast(schemas.ITEMS).alias("items"),
    ).withColumn("negative", F.coalesce(F.exists("items", lambda x: x["number"] < 0), F.lit(False)))


# Keys of records landed twice are two numbers each, so more of them fit a broadcast.
REPEATED_MAX_ROWS = 2_000_000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per (partition, offset): records landed twice are exact copies."""
    counts = requests.groupBy(F.col("partition").alias("_p"), F.col("offset").alias("_o")).agg(F.count("*").alias("_n"))
    repeated = broadcast_if_small(cut_lineage(counts.filter("_n > 1").select("_p", "_o"), "repeated"), REPEATED_MAX_ROWS)
    same = F.col("partition").eqNullSafe(F.col("_p")) & F.col("offset").eqNullSafe(F.col("_o"))
    copies = requests.join(repeated, same, "left_semi").dropDuplicates(["partition", "offset"])
    return requests.join(repeated, same, "left_anti").unionByName(copies)


def decoded_records(requests: DataFrame, topic_partitions: int = schemas.TOPIC_PARTITIONS) -> DataFrame:
    decoded = decode(distinct_requests(spread(requests)), topic_partitions).select(F.struct("*").alias("_record"))
    # Spark moves no filter below a generator, so later filters don't parse messages again.
    return decoded.select(F.inline(F.array("_record")))


DECODE_COLUMNS = ["partition", "offset", "rid", "valid", "user_id", "initiator", "time", "items"]


def decode_orders(requests: DataFrame) -> DataFrame:
    """Typed orders, one row per distinct record, with a validity flag."""
    return decoded_records(requests).select(*DECODE_COLUMNS)


def sorted_items(items: Column) -> Column:
    """Items ordered by numeric commodity id; equal ids keep their message order."""
    keyed = F.transform(
        items,
        lambda x, i: F.struct(
            x["commodity_id"].alias("k"), i.alias("pos"), x["id"].alias("id"), x["number"].alias("number")
        ),
    )
    return F.transform(
        F.array_sort(keyed),
        lambda x: F.struct(x["id"].alias("id"), x["k"].alias("commodity_id"), x["number"].alias("number")),
    ).cast(schemas.ITEMS)


def sort_items(requests: DataFrame) -> DataFrame:
    return (
        decoded_records(requests)
        .filter("valid")
        .select("partition", "offset", sorted_items(F.col("items")).alias("items"))
    )


def lines(records: DataFrame, sort: bool = False) -> DataFrame:
    """One row per item of each valid record: ``line`` is the 0-based position in the
    message, or in numeric id order when ``sort`` is set. Empty orders give no rows."""
    items = sorted_items(F.col("items")) if sort else F.col("items")
    return records.filter("valid").select(
        *[c for c in records.columns if c != "items"], F.posexplode(items).alias("line", "item")
    ).select(
        *[c for c in records.columns if c != "items"],
        F.col("line").cast("int").alias("line"),
        F.col("item.id").alias("id"),
        F.col("item.commodity_id").alias("commodity_id"),
        F.col("item.number").alias("number"),
    )


def order_lines(requests: DataFrame) -> DataFrame:
    return lines(decoded_records(requests).select("seq", "partition", "offset", "valid", "items")).select(
        "partition", "offset", "line", "id", "commodity_id", "number"
    )


def quarantine(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Records that can never be settled: unreadable (malformed) or asking for a
    negative quantity (invalid_quantity), with the raw message text."""
    bad = records.filter(~F.col("valid") | F.col("negative")).select(
        "seq",
        "partition",
        "offset",
        "rid",
        F.when(~F.col("valid"), F.lit(schemas.MALFORMED)).otherwise(F.lit(schemas.INVALID_QUANTITY)).alias("reason"),
    )
    return with_raw_value(bad, requests)


def with_raw_value(keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach the raw message text to a set of records (by partition and offset).

    Messages of other records are left out before the join, so they are scanned but not moved.
    """
    wanted = pack_set(keys.select((F.col("offset") * F.lit(schemas.TOPIC_PARTITIONS) + F.col("partition")).alias("seq")), "wanted")
    raw = requests.select("partition", "offset", "value", (F.col("offset") * F.lit(schemas.TOPIC_PARTITIONS) + F.col("partition")).alias("seq"))
    raw = marked(raw, wanted).filter("wanted").drop("seq", "wanted")
    matched = raw.join(keys, ["partition", "offset"], "inner").dropDuplicates(["partition", "offset"])
    return matched.select(*[c for c in keys.columns if c != "seq"], "value")


def quarantine_orders(requests: DataFrame) -> DataFrame:
    q = quarantine(decoded_records(requests), requests)
    return q.select("partition", "offset", "rid", "reason", "value")


def audit_text(rid: Column, user_id: Column, initiator: Column, time: Column, items: Column) -> Column:
    """``rid - { user_id: U, initiator: I, time: T, items: [{ id: X, number: N }, ...] }``."""
    rendered = F.array_join(
        F.transform(items, lambda x: F.format_string("{ id: %s, number: %d }", x["id"], x["number"])), ", "
    )
    return F.concat(
        rid,
        F.lit(" - { user_id: "),
        user_id,
        F.lit(", initiator: "),
        initiator,
        F.lit(", time: "),
        time.cast("string"),
        F.lit(", items: ["),
        rendered,
        F.lit("] }"),
    )


def order_audit_text(requests: DataFrame) -> DataFrame:
    r = decoded_records(requests).filter("valid")
    return r.select(
        "partition",
        "offset",
        "rid",
        audit_text(F.col("rid"), F.col("user_id"), F.col("initiator"), F.col("time"), F.col("items")).alias("audit"),
    )


def order_demand(requests: DataFrame) -> DataFrame:
    """Units wanted per record and commodity; repeated ids within an order add up."""
    ls = lines(decoded_records(requests).select("seq", "partition", "offset", "valid", "items"))
    return ls.groupBy("partition", "offset", "commodity_id").agg(
        F.sum("number").cast("bigint").alias("demand"), F.count("*").cast("int").alias("lines")
    )
