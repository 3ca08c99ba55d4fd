"""Declared schemas of the inputs and the fixed vocabulary of the settlement rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The order topic's record envelope: text key (request id) and value (JSON order),
# topic partition and offset, and the time the record reached the topic.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

COMMODITY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("inventory", T.LongType()),
    ]
)

RATE_DOCUMENTS = T.StructType(
    [
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("document", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("initiator", T.StringType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("paid", T.DoubleType()),
    ]
)

OPENING_TOTALS = T.StructType(
    [
        T.StructField("initiator", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("commodity_id", T.LongType()),
        T.StructField("number", T.IntegerType()),
    ]
)
ITEMS = T.ArrayType(ITEM)

RATE = T.DecimalType(12, 4)
PRICE = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(38, 6)
PAID = T.DecimalType(20, 2)
TOTAL = T.DecimalType(38, 2)

# The currencies every rate document must price, in the order rates are reported.
REQUIRED_CURRENCIES = ("RMB", "USD", "JPY", "EUR")
# Codes that borrow another code's rate: CNY is priced at the RMB rate.
CURRENCY_ALIASES = {"CNY": "RMB"}
# Every code the rate lookup recognises; anything else (other case, spaces) has rate 0.
KNOWN_CODES = REQUIRED_CURRENCIES + tuple(CURRENCY_ALIASES)

# Outcome statuses and reasons, in the order the settlement rules test them.
ACCEPTED, REJECTED, ERROR = "accepted", "rejected", "error"
MALFORMED = "malformed"
INVALID_QUANTITY = "invalid_quantity"
RATES_UNAVAILABLE = "rates_unavailable"
UNKNOWN_COMMODITY = "unknown_commodity"
INSUFFICIENT_STOCK = "insufficient_stock"
UNKNOWN_INITIATOR = "unknown_initiator"

# Top-level keys of an order message; any other key is an extra field.
ORDER_FIELDS = ("user_id", "initiator", "time", "items")

# A topic has at most this many partitions unless the caller says otherwise; the
# processing position of a record is offset * TOPIC_PARTITIONS + partition.
TOPIC_PARTITIONS = 1000
