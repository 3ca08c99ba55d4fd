"""Reports over a settlement: stock, sales, buyers, intake and fairness checks.

Every function takes a :class:`~settlekit.plans.settle.Settlement` (plus inputs where
needed) and returns a DataFrame; none collects rows to the driver. Groupings by a
handful of keys (buyer currency, day) use partial aggregation, and the only ranked
output (top buyers) ranks within salted sub-groups first, so no task holds a whole
currency's buyers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small
from settlekit.operators import orders as O
from settlekit.operators.prefix import SEQ_BUCKET, running_sum
from settlekit.plans.settle import Settlement
from settlekit.sources import rates as R


def utc_day(timestamp: str) -> Column:
    """UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: str) -> Column:
    """Start of an instant's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def order_outcomes(s: Settlement) -> DataFrame:
    return s.outcomes.select("partition", "offset", "status", "reason")


def allocate_stock(s: Settlement) -> DataFrame:
    """Records that reached the stock check (rules 1 to 3 passed) and whether they
    were accepted."""
    earlier = F.col("reason").isin(schemas.MALFORMED, schemas.INVALID_QUANTITY, schemas.RATES_UNAVAILABLE)
    return s.outcomes.filter(F.col("reason").isNull() | ~earlier).select(
        "partition", "offset", (F.col("status") == schemas.ACCEPTED).alias("accepted")
    )


def first_shortage(s: Settlement) -> DataFrame:
    keys = s.outcomes.select("seq", "partition", "offset")
    return s.failures.join(keys, "seq").select(
        "partition", "offset", "line", "commodity_id", "kind", "required", "left"
    )


def result_ids(s: Settlement) -> DataFrame:
    return s.outcomes.filter(F.col("result_id").isNotNull()).select("partition", "offset", "result_id")


def failed_orders(s: Settlement, requests: DataFrame) -> DataFrame:
    return s.errors(requests).select("partition", "offset", "rid", "reason", "value")


def currency_intake(s: Settlement) -> DataFrame:
    return s.accepted().groupBy("initiator").agg(
        F.count("*").cast("bigint").alias("orders"), F.sum("paid").cast(schemas.TOTAL).alias("paid_total")
    )


def stock_audit(s: Settlement) -> DataFrame:
    per = s.accepted_demand.groupBy("commodity_id").agg(
        F.count("*").cast("bigint").alias("orders"), F.sum("demand").cast("bigint").alias("taken")
    )
    cat = s.catalogue
    j = cat.join(per, cat["id"] == per["commodity_id"], "left")
    opening = F.coalesce(F.col("inventory"), F.lit(0)).cast("bigint")
    taken = F.coalesce(F.col("taken"), F.lit(0)).cast("bigint")
    return j.select(
        "id",
        opening.alias("opening"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        taken.alias("taken"),
        (opening - taken).alias("closing"),
        ((opening - taken == 0) & (taken > 0)).alias("sold_out"),
    )


def stock_movements(s: Settlement, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Stock card of every commodity: each accepted order that took units of it, with
    the stock left right after."""
    taken = s.accepted_demand.filter(F.col("demand") > 0)
    run = running_sum(taken, ["commodity_id"], "seq", "demand", "_taken", bucket_width=bucket_width)
    opening = s.catalogue.select(F.col("id").alias("commodity_id"), F.coalesce("inventory", F.lit(0)).alias("_open"))
    keys = s.outcomes.select("seq", "partition", "offset")
    return run.join(broadcast_if_small(opening), "commodity_id").join(keys, "seq").select(
        "commodity_id", "partition", "offset", F.col("demand").alias("taken"), (F.col("_open") - F.col("_taken")).cast("bigint").alias("left")
    )


def currency_exposure(s: Settlement, rate_documents: DataFrame) -> DataFrame:
    """Per currency: money taken from buyers who pay in it, value of the goods sold that
    are priced in it, and the difference, also at the latest usable rates.

    Both sides are added up per currency first, so a handful of rows meet."""
    nothing = F.lit(0).cast(schemas.TOTAL)
    received = s.accepted().groupBy(F.col("initiator").alias("currency")).agg(F.sum("paid").cast(schemas.TOTAL).alias("received"))
    value = F.col("number").cast("decimal(10,0)") * F.coalesce("price", F.lit(0).cast(schemas.PRICE))
    sold = _accepted_lines(s).groupBy("currency").agg(F.sum(value).cast(schemas.TOTAL).alias("sold"))
    both = received.withColumn("sold", nothing).unionByName(sold.withColumn("received", nothing))
    per = both.groupBy("currency").agg(F.sum("received").cast(schemas.TOTAL).alias("received"), F.sum("sold").cast(schemas.TOTAL).alias("sold"))
    usable = R.versions(rate_documents).filter("usable")
    latest = usable.agg(F.max_by(F.struct(*R.RATE_COLUMNS), "valid_from").alias("r")).first()["r"]
    rates = [F.lit(latest[c] if latest else None).cast(schemas.RATE) for c in R.RATE_COLUMNS]
    net = (F.col("received") - F.col("sold")).cast(schemas.TOTAL)
    return per.select("currency", "received", "sold", net.alias("net"), R.lookup(F.col("currency"), *rates).alias("rate")).withColumn(
        "net_union", (F.col("net").cast("decimal(25,2)") * F.col("rate")).cast(schemas.AMOUNT)
    )


def rate_coverage(requests: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Share of records per hour and buyer currency that arrived under usable rates;
    unreadable records form the group without a currency."""
    records = R.as_of(O.decoded_records(requests).select("timestamp", "initiator"), rate_documents)
    per = records.groupBy(utc_hour("timestamp").alias("hour"), "initiator").agg(
        F.count("*").alias("records"), F.count_if("usable").alias("covered")
    )
    return per.withColumn("share", F.col("covered") / F.col("records"))


def _accepted_lines(s: Settlement) -> DataFrame:
    acc = s.accepted().select("seq")
    return s.lines.join(acc, "seq", "left_semi")


def commodity_sales(s: Settlement) -> DataFrame:
    # An order has one row per commodity here, so counting rows counts orders.
    sold = s.accepted_demand.groupBy("commodity_id").agg(F.count("*").alias("orders"), F.sum("demand").cast("bigint").alias("units"))
    revenue = _accepted_lines(s).groupBy("commodity_id").agg(F.sum("amount").cast(schemas.AMOUNT).alias("revenue"))
    return sold.join(revenue, "commodity_id")


def sellout_times(s: Settlement, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """First accepted record after which a commodity has no units left."""
    d = s.accepted_demand.withColumn("_one", F.lit(1).cast("bigint"))
    run = running_sum(d, ["commodity_id"], "seq", "demand", "_taken", bucket_width=bucket_width)
    run = running_sum(run, ["commodity_id"], "seq", "_one", "_orders", bucket_width=bucket_width)
    cat = s.catalogue.select(F.col("id").alias("commodity_id"), F.coalesce(F.col("inventory"), F.lit(0)).alias("_open"))
    hits = run.join(cat, "commodity_id").filter((F.col("demand") > 0) & (F.col("_open") - F.col("_taken") == 0))
    first = hits.groupBy("commodity_id").agg(F.min_by(F.struct("seq", "_orders"), "seq").alias("f"))
    keys = s.outcomes.select("seq", "partition", "offset", "timestamp")
    return first.join(keys, first["f.seq"] == keys["seq"]).select(
        "commodity_id", "partition", "offset", "timestamp", F.col("f._orders").cast("bigint").alias("orders")
    )


def unmet_demand(s: Settlement) -> DataFrame:
    return (
        s.failures.filter(F.col("kind") == schemas.INSUFFICIENT_STOCK)
        .groupBy("commodity_id")
        .agg(F.count("*").cast("bigint").alias("rejected_orders"), F.sum("required").cast("bigint").alias("unmet_units"))
    )


def overtaken_orders(s: Settlement, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Rejected orders overtaken on their failing commodity by later accepted orders."""
    rejected = s.outcomes.filter(
        (F.col("status") == schemas.REJECTED) & (F.col("reason") == schemas.INSUFFICIENT_STOCK)
    ).select("seq", "partition", "offset")
    asks = s.failures.filter(F.col("kind") == schemas.INSUFFICIENT_STOCK).join(rejected, "seq").select(
        "seq", "partition", "offset", "commodity_id"
    )
    takers = s.accepted_demand.filter(F.col("demand") > 0).select("seq", "commodity_id")
    points = takers.select("seq", "commodity_id", F.lit(1).cast("bigint").alias("_v"), F.lit(False).alias("_ask")).unionByName(
        asks.select("seq", "commodity_id", F.lit(0).cast("bigint").alias("_v"), F.lit(True).alias("_ask"))
    )
    run = running_sum(points, ["commodity_id"], "seq", "_v", "_prior", bucket_width=bucket_width).filter("_ask")
    total = takers.groupBy("commodity_id").agg(F.count("*").alias("_total"))
    return (
        run.join(total, "commodity_id")
        .join(asks.select("seq", "partition", "offset"), "seq")
        .select("partition", "offset", "commodity_id", (F.col("_total") - F.col("_prior")).cast("bigint").alias("overtaken_by"))
        .filter(F.col("overtaken_by") > 0)
    )


def user_spend(s: Settlement) -> DataFrame:
    return s.accepted().groupBy("user_id", "initiator").agg(
        F.count("*").cast("bigint").alias("orders"), F.sum("paid").cast(schemas.TOTAL).alias("paid_total")
    )


def top_buyers(s: Settlement, k: int = 10, salts: int = 64) -> DataFrame:
    """The k biggest spenders per buyer currency (ties by user id, binary order).

    Ranked in two steps: first within (currency, hash of user) sub-groups, keeping k
    each, then within the currency over at most k x salts candidates."""
    spend = user_spend(s).withColumn("_salt", F.pmod(F.xxhash64("user_id"), F.lit(salts)))
    order = [F.col("paid_total").desc(), F.col("user_id").asc()]
    local = Window.partitionBy("initiator", "_salt").orderBy(*order)
    cands = spend.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy("initiator").orderBy(*order)
    return (
        cands.withColumn("rank", F.row_number().over(final).cast("int"))
        .filter(F.col("rank") <= k)
        .select("initiator", "rank", "user_id", "orders", "paid_total")
    )


def user_outcome_rates(s: Settlement) -> DataFrame:
    valid = s.records.filter("valid").select("seq")
    o = s.outcomes.join(valid, "seq", "left_semi")
    return o.groupBy("user_id").agg(
        F.count("*").cast("bigint").alias("records"),
        F.sum((F.col("status") == schemas.ACCEPTED).cast("bigint")).alias("accepted"),
        F.sum((F.col("status") == schemas.REJECTED).cast("bigint")).alias("rejected"),
        F.sum((F.col("status") == schemas.ERROR).cast("bigint")).alias("errors"),
    ).withColumn("accept_rate", F.col("accepted").cast("double") / F.col("records").cast("double"))


def hourly_intake(s: Settlement) -> DataFrame:
    return (
        s.accepted()
        .groupBy(utc_hour("timestamp").alias("hour"), "initiator")
        .agg(F.count("*").cast("bigint").alias("orders"), F.sum("paid").cast(schemas.TOTAL).alias("paid_total"))
    )


def daily_settlement_report(s: Settlement) -> DataFrame:
    return (
        s.outcomes.groupBy(utc_day("timestamp").alias("day"), "initiator", "status", "reason")
        .agg(
            F.count("*").cast("bigint").alias("records"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(schemas.TOTAL).alias("paid_total"),
        )
    )


def approx_buyers_per_currency(s: Settlement, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per day and currency (mergeable
    sketches, so the per-group work is split across tasks)."""
    return s.accepted().groupBy(utc_day("timestamp").alias("day"), "initiator").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("buyers")
    )


def order_value_percentiles(s: Settlement, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of accepted payments per currency; each is one of the
    payments, with rank error at most n / accuracy."""
    pct = F.percentile_approx("paid", [0.5, 0.9, 0.99], accuracy)
    agg = s.accepted().groupBy("initiator").agg(F.count("*").cast("bigint").alias("orders"), pct.alias("_p"))
    return agg.select(
        "initiator",
        "orders",
        *[F.col("_p")[i].cast(schemas.PAID).alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def sampled_outcomes(s: Settlement, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record independently with probability ``fraction``, decided by a hash
    of (seed, partition, offset): repeatable, and blind to status, time and
    partition."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "partition", "offset"), F.lit(scale))
    return s.outcomes.filter(h < F.lit(int(fraction * scale))).select(
        "partition", "offset", "rid", "status", "reason", "result_id", "paid"
    )
