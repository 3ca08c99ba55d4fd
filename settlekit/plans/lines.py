"""Per-line and per-order views of the decoded orders: catalogue matches, rates, prices,
demand and buyer-currency checks. None of these depends on the allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small
from settlekit.functions import money
from settlekit.operators import orders as O
from settlekit.sources import rates as R
from settlekit.sources.commodity import commodity_scan



def _rates() -> list:
    return [F.col(c) for c in R.RATE_COLUMNS]


def _catalogue(commodity: DataFrame) -> DataFrame:
    scan = commodity_scan(commodity).select(
        F.col("id").alias("commodity_id"),
        F.col("price").alias("_price"),
        F.col("currency").alias("_currency"),
        F.col("inventory").alias("_inventory"),
        F.lit(True).alias("_found"),
    )
    return broadcast_if_small(scan)


def message_lines(records: DataFrame) -> DataFrame:
    """Lines of valid records in message order (``line``) with the record's columns."""
    return O.lines(records)


def lines_with_commodity(requests: DataFrame, commodity: DataFrame) -> DataFrame:
    ls = message_lines(O.decoded_records(requests).select("seq", "partition", "offset", "valid", "items"))
    j = ls.join(_catalogue(commodity), "commodity_id", "left")
    return j.select(
        "partition",
        "offset",
        "line",
        "commodity_id",
        "number",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        F.col("_price").alias("price"),
        F.col("_currency").alias("currency"),
        F.col("_inventory").alias("inventory"),
    )


def unknown_commodities(requests: DataFrame, commodity: DataFrame) -> DataFrame:
    ls = message_lines(O.decoded_records(requests).select("seq", "partition", "offset", "valid", "items"))
    ids = commodity.select(F.col("id").alias("commodity_id"))
    return ls.join(broadcast_if_small(ids), "commodity_id", "left_anti").select(
        "partition", "offset", "line", "commodity_id"
    )


def _priced_lines(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Message-order lines of valid records with the record's rate version, catalogue
    attributes and both rates."""
    recs = R.as_of(
        O.decoded_records(requests).select("seq", "partition", "offset", "timestamp", "valid", "initiator", "items", "negative"),
        rate_documents,
    )
    ls = message_lines(recs)
    j = ls.join(_catalogue(commodity), "commodity_id", "left").withColumn(
        "found", F.coalesce(F.col("_found"), F.lit(False))
    )
    usable = F.col("usable")
    return j.select(
        "seq",
        "partition",
        "offset",
        "line",
        "commodity_id",
        "number",
        "negative",
        "found",
        "usable",
        "initiator",
        F.col("_price").alias("price"),
        F.col("_currency").alias("currency"),
        F.when(usable, R.lookup(F.col("_currency"), *_rates())).alias("price_rate"),
        F.when(usable, R.lookup(F.col("initiator"), *_rates())).alias("initiator_rate"),
    )


def lines_with_rates(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    return _priced_lines(requests, commodity, rate_documents).select(
        "partition", "offset", "line", "commodity_id", "currency", "price_rate", "initiator", "initiator_rate"
    )


def line_amount(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    p = _priced_lines(requests, commodity, rate_documents).filter(F.col("found") & F.col("usable"))
    return p.select(
        "partition",
        "offset",
        "line",
        money.line_amount(F.col("number"), F.col("price"), F.col("price_rate")).alias("amount"),
        (F.col("price_rate") == 0).alias("free"),
    )


def _order_totals(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Per valid record with a usable version: union total of its existing lines,
    whether every line exists, the buyer's rate and whether it has a negative line."""
    recs = R.as_of(
        O.decoded_records(requests).select("seq", "partition", "offset", "timestamp", "valid", "initiator", "items", "negative"),
        rate_documents,
    ).filter(F.col("valid") & F.col("usable"))
    p = _priced_lines(requests, commodity, rate_documents).filter("usable")
    per = p.groupBy("seq").agg(
        F.sum(F.when(F.col("found"), money.line_amount(F.col("number"), F.col("price"), F.col("price_rate")))).alias("_u"),
        F.min(F.col("found").cast("int")).alias("_complete"),
    )
    return recs.join(per, "seq", "left").select(
        "seq",
        "partition",
        "offset",
        "negative",
        F.coalesce(F.col("_u"), F.lit(0).cast(schemas.AMOUNT)).cast(schemas.AMOUNT).alias("union_total"),
        (F.coalesce(F.col("_complete"), F.lit(1)) == 1).alias("complete"),
        R.lookup(F.col("initiator"), *_rates()).alias("initiator_rate"),
    )


def order_union_total(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    return _order_totals(requests, commodity, rate_documents).select("partition", "offset", "union_total", "complete")


def convert_payment(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    t = _order_totals(requests, commodity, rate_documents).filter(
        ~F.col("negative") & F.col("complete") & (F.col("initiator_rate") != 0)
    )
    return t.select(
        "partition", "offset", "union_total", money.convert(F.col("union_total"), F.col("initiator_rate")).alias("paid")
    )


def _settleable_lines(requests: DataFrame) -> DataFrame:
    recs = O.decoded_records(requests).select("seq", "partition", "offset", "valid", "negative", "items")
    return message_lines(recs.filter(~F.col("negative")))


def stock_check(requests: DataFrame, commodity: DataFrame) -> DataFrame:
    recs = O.decoded_records(requests).filter(F.col("valid") & ~F.col("negative")).select("seq", "partition", "offset")
    ls = _settleable_lines(requests)
    demand = ls.groupBy("seq", "commodity_id").agg(F.sum("number").alias("_d"))
    j = demand.join(_catalogue(commodity), "commodity_id", "inner")
    short = j.groupBy("seq").agg(F.sum((F.col("_d") > F.col("_inventory")).cast("int")).alias("_short"))
    return recs.join(short, "seq", "left").select(
        "partition",
        "offset",
        F.coalesce(F.col("_short"), F.lit(0)).cast("int").alias("short_ids"),
        (F.coalesce(F.col("_short"), F.lit(0)) == 0).alias("fits_alone"),
    )


def commodity_demand(requests: DataFrame, commodity: DataFrame) -> DataFrame:
    """Orders that name each commodity and units they want of it, with its stock.

    Each order adds one row per line and one per commodity it names, so no task has to
    remember which orders it has counted."""
    recs = O.decoded_records(requests).filter(F.col("valid") & ~F.col("negative"))
    row = lambda commodity, number, orders: F.struct(
        commodity.alias("commodity_id"), number.cast("bigint").alias("number"), F.lit(orders).cast("bigint").alias("orders")
    )
    named = F.array_distinct(F.transform("items", lambda x: x["commodity_id"]))
    asks = F.concat(
        F.transform("items", lambda x: row(x["commodity_id"], x["number"], 0)), F.transform(named, lambda x: row(x, F.lit(0), 1))
    )
    per = recs.select(F.inline(asks)).groupBy("commodity_id").agg(F.sum("orders").alias("orders"), F.sum("number").alias("requested"))
    j = per.join(_catalogue(commodity), "commodity_id", "left")
    stock = F.when(F.col("_found"), F.col("_inventory")).cast("bigint")
    return j.select(
        "commodity_id",
        "orders",
        "requested",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        stock.alias("stock"),
        F.when(stock > 0, F.col("requested").cast("double") / stock.cast("double")).alias("ratio"),
    )


def cross_currency_orders(requests: DataFrame, commodity: DataFrame) -> DataFrame:
    recs = O.decoded_records(requests).select("seq", "partition", "offset", "valid", "initiator", "items")
    ls = message_lines(recs).join(_catalogue(commodity), "commodity_id", "left")
    return ls.groupBy("initiator", F.col("_currency").alias("currency")).agg(
        F.count("*").cast("bigint").alias("lines"), F.sum("number").cast("bigint").alias("units")
    )


def free_lines(requests: DataFrame, commodity: DataFrame) -> DataFrame:
    ls = message_lines(O.decoded_records(requests).select("seq", "partition", "offset", "valid", "items"))
    j = ls.join(_catalogue(commodity), "commodity_id", "inner")
    unknown = F.col("_currency").isNull() | ~F.col("_currency").isin(*schemas.KNOWN_CODES)
    return j.filter(unknown).select("partition", "offset", "line", "commodity_id", F.col("_currency").alias("currency"))


def currency_rate(requests: DataFrame, commodity: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Rate of every code seen in the catalogue or in valid orders under the current
    snapshot; no rows when the current version is unusable."""
    snap = R.rate_snapshot(rate_documents)
    rates = snap.groupBy().pivot("currency", list(schemas.REQUIRED_CURRENCIES)).agg(F.first("rate"))
    codes = (
        commodity.select(F.col("currency").alias("code"))
        .unionByName(O.decoded_records(requests).filter("valid").select(F.col("initiator").alias("code")))
        .distinct()
    )
    # One row (or none): the current snapshot, looked up by a constant key.
    have = rates.filter(F.col("RMB").isNotNull()).withColumn("_k", F.lit(1))
    return codes.withColumn("_k", F.lit(1)).join(F.broadcast(have), "_k").select(
        "code", R.lookup(F.col("code"), *[F.col(c) for c in schemas.REQUIRED_CURRENCIES]).alias("rate")
    )


def initiator_anomalies(requests: DataFrame) -> DataFrame:
    recs = O.decoded_records(requests).filter("valid")
    odd = recs.filter(~F.col("initiator").isin(*schemas.KNOWN_CODES))
    cleaned = F.upper(F.regexp_replace(F.col("initiator"), r"^\s+|\s+$", ""))
    return odd.groupBy("initiator").agg(F.count("*").cast("bigint").alias("records")).select(
        "initiator", "records", F.when(cleaned.isin(*schemas.KNOWN_CODES), cleaned).alias("looks_like")
    )


def client_clock_skew(requests: DataFrame) -> DataFrame:
    recs = O.decoded_records(requests).filter("valid")
    return recs.select("partition", "offset", (F.unix_millis("timestamp") - F.col("time")).cast("bigint").alias("skew_ms"))


def approx_top_commodities(requests: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Commodities named by at least ``threshold`` of all order lines, with their share.

    Line counts per commodity are combined map-side, so the exact count costs no more
    than a sketch here; the shares are exact."""
    ls = message_lines(O.decoded_records(requests).select("seq", "partition", "offset", "valid", "items"))
    per = ls.groupBy("commodity_id").agg(F.count("*").alias("_n"))
    total = ls.agg(F.count("*").alias("_total")).withColumn("_k", F.lit(1))
    return (
        per.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("commodity_id", (F.col("_n") / F.col("_total")).alias("share"))
        .filter(F.col("share") >= threshold)
    )
