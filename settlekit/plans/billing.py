"""What buyers are billed: invoices whose lines add up, and orders charged twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small, cut_lineage
from settlekit.functions import money
from settlekit.operators.marks import marked, pack_set
from settlekit.plans.settle import Settlement
from settlekit.sources import rates as R
from settlekit.sources.commodity import commodity_scan


def invoice_lines(s: Settlement) -> DataFrame:
    """Every line of the accepted orders with its share of the payment.

    Lines rounded one by one would not add up to what was paid. The running sum of an
    order's lines is converted and rounded instead, and a line's amount is the step it
    adds, so the amounts of an order always sum to its payment."""
    orders = s.records.join(s.accepted().select("seq", "result_id"), "seq").select(
        "seq", "partition", "offset", "result_id", "initiator", "init_rate", *R.RATE_COLUMNS, F.posexplode("items").alias("line", "item")
    )
    catalogue = commodity_scan(s.catalogue).select(F.col("id").alias("commodity_id"), "price", "currency")
    lines = orders.withColumn("commodity_id", F.col("item.commodity_id")).join(broadcast_if_small(catalogue), "commodity_id")
    rate = R.lookup(F.col("currency"), *[F.col(c) for c in R.RATE_COLUMNS])
    upto = Window.partitionBy("seq").orderBy("line")
    so_far = F.sum(money.line_amount(F.col("item.number"), F.col("price"), rate)).over(upto)
    billed = lines.withColumn("_billed", money.convert(so_far, F.col("init_rate")))
    before = F.coalesce(F.lag("_billed").over(upto), F.lit(0))
    return billed.select(
        "partition", "offset", F.col("line").cast("int").alias("line"), "result_id", "commodity_id",
        F.col("item.number").alias("number"), "price", "currency", "initiator",
        (F.col("_billed") - before).cast(schemas.PAID).alias("amount"),
    )


def order_digest(*fields: str) -> Column:
    """Digest of an order's content: two messages with the same decoded fields share it,
    whatever their spacing, key order or further fields."""
    items = F.transform("items", lambda x: F.struct(x["commodity_id"], x["number"]))
    return F.sha2(F.to_json(F.struct(*fields, items.alias("items"))), 256)


def double_charges(s: Settlement) -> DataFrame:
    """Accepted records that repeat an earlier accepted one, with the first of them.

    Repeats are found by partial aggregation on the digest, and only orders that have
    any are joined back, so an order sent very often needs no task of its own."""
    charged = marked(s.records, pack_set(s.accepted(), "charged")).filter("charged")
    content = charged.select("seq", "partition", "offset", order_digest("rid", "user_id", "initiator", "time").alias("_order"))
    first = F.min(F.struct("seq", "partition", "offset")).alias("_first")
    repeated = content.groupBy("_order").agg(first, F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    repeated = broadcast_if_small(cut_lineage(repeated, "repeated-orders"))
    repeats = content.join(repeated, "_order").filter(F.col("seq") > F.col("_first.seq")).select("seq", "_first")
    repeats = cut_lineage(repeats, "repeats")
    return marked(s.accepted(), pack_set(repeats, "repeat")).filter("repeat").join(repeats, "seq").select(
        "partition", "offset", "rid", "user_id", "initiator", "result_id", "paid",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
    )


def undercharged_orders(s: Settlement, rate_documents: DataFrame) -> DataFrame:
    """Accepted orders with lines that cost nothing because a known currency had the rate 0.

    Such lines are priced again at their currency's last rate that wasn't 0, and ``due`` is
    what the payment would have been more. It is null where no such rate came before."""
    known = F.col("currency").isin(*schemas.KNOWN_CODES) & (F.col("price_rate") == 0)
    free = s.lines.filter(known & (F.col("number") != 0) & (F.coalesce("price", F.lit(0)) != 0)).select("seq", "number", "price", "currency")
    versions = s.records.select("seq", "valid_from", "init_rate")
    priced = free.join(versions, "seq").join(broadcast_if_small(R.last_nonzero_rates(rate_documents)), "valid_from")
    amount = money.line_amount(F.col("number"), F.col("price"), R.lookup(F.col("currency"), *[F.col(c) for c in R.RATE_COLUMNS]))
    missed = priced.groupBy("seq", "init_rate").agg(
        F.when(F.count_if(amount.isNull()) == 0, F.sum(amount)).cast(schemas.AMOUNT).alias("_missed")
    )
    right = money.convert(F.col("union_total") + F.col("_missed"), F.col("init_rate"))
    billed = s.accepted().join(missed, "seq").join(s.cand.select("seq", "union_total"), "seq").withColumn("right_paid", right)
    return billed.select(
        "partition", "offset", "rid", "user_id", "initiator", "result_id", "paid", "right_paid",
        (F.col("right_paid") - F.col("paid")).cast(schemas.PAID).alias("due"),
    )
