"""First come, first served, all-or-nothing stock allocation, without serial processing.

Serially, an order is accepted when every commodity it names still has enough stock
after the orders accepted before it, and a rejected order takes nothing. Whether an
order succeeds therefore depends on which earlier orders succeeded; a single running
sum of demand per commodity counts rejected demand and gives wrong answers.

:func:`allocate` decides the orders in rounds of safe bounds (in the spirit of
Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching
are parallel on average", SPAA 2012). Over the undecided rows, per commodity in
processing order:

1. an order is **accepted** when on every row the demand of all undecided orders up
   to and including it fits the stock left: it fits even if all of them succeed;
2. an order is **rejected** when on some row its own demand plus that of the orders
   already accepted before it exceeds the stock left: it fails whatever the
   undecided orders before it do;
3. accepted demand leaves the stock, decided orders leave the table, repeat.

The earliest undecided order is always decided, so every round makes progress. Stock
taken by an accepted order that comes *after* an undecided one never wrongly rejects
it: rule 1 left room for every undecided order before the accepted one. Commodities
whose remaining demand fits their stock can never fail anyone and drop out early.

Rounds grow with the longest chain of orders that wait for one another, while most orders
are decided in the first few. Once no more than ``FINISH_ROWS`` rows are undecided, one
task serves them in order, which ends a chain of any length at once.

Behind an undecided order, all later ones on a nearly sold-out commodity wait, and every
round would move them again. A large table is therefore decided in spans of the processing
order, each from the stock that the spans before it left: most commodities are then either
safe for the whole span or sold out before it.

Each round is a handful of shuffles over the undecided rows only. When a commodity has
more undecided rows than one task should hold, the round splits the running sums by
seq bucket (as :mod:`settlekit.operators.prefix` does), so a flash-sale commodity named
by a large share of all lines is spread over many tasks; otherwise one window partition
per commodity is used, which needs fewer shuffles.
"""

from __future__ import annotations

import logging
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import cut_lineage, write_stage
from settlekit.operators.marks import marked, pack_set
from settlekit.operators.prefix import SEQ_BUCKET, running_sum

log = logging.getLogger(__name__)


def contended_commodities(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Commodities whose total demand exceeds their stock: (commodity_id, stock, _rows),
    with their number of rows."""
    totals = demand.groupBy("commodity_id").agg(F.sum("demand").alias("_total"), F.count("*").alias("_rows"))
    return totals.join(stock, "commodity_id").filter(F.col("_total") > F.col("stock")).select(
        "commodity_id", "stock", "_rows"
    )


# A commodity with more undecided rows than this is split into seq buckets for its
# running sums; below it one task per commodity is cheaper (fewer shuffles).
HOT_COMMODITY_ROWS = 2_000_000
# With no more rows than this (some 250 MB) left to decide, one task serves them in order.
FINISH_ROWS = 1_000_000
# Rows of one span of the processing order, unless that gives more than MAX_SPANS spans.
SPAN_ROWS = 3_000_000
MAX_SPANS = 16


def _serve_in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Decides orders one at a time. ``fresh`` rows are of accepted orders whose demand is yet to leave the stock."""
    left = dict(zip(rows["commodity_id"], rows["stock"]))
    rows = rows.sort_values("seq")
    verdicts = []
    lines = zip(rows["seq"], rows["fresh"], rows["commodity_id"], rows["demand"])
    for (seq, fresh), order in groupby(lines, key=itemgetter(0, 1)):
        wants = [line[2:] for line in order]
        served = fresh or all(demand <= left[commodity] for commodity, demand in wants)
        if served:
            for commodity, demand in wants:
                left[commodity] -= demand
        if not fresh:
            verdicts.append((seq, served))
    return pd.DataFrame(verdicts, columns=["seq", "accepted"]).astype({"seq": "int64", "accepted": "bool"})


def _score_plain(rows: DataFrame) -> DataFrame:
    """Running sums per commodity with one window partition per commodity."""
    fresh_demand = F.when(F.col("fresh"), F.col("demand")).otherwise(F.lit(0))
    by_c = Window.partitionBy("commodity_id")
    upto = by_c.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    prior = by_c.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "seq",
        "commodity_id",
        "demand",
        "fresh",
        F.col("stock").alias("_stock"),
        F.sum("demand").over(upto).alias("_upto"),
        F.coalesce(F.sum(fresh_demand).over(prior), F.lit(0)).alias("_taken"),
        F.sum("demand").over(by_c).alias("_open_demand"),
        F.sum(fresh_demand).over(by_c).alias("_fresh_total"),
        F.count("*").over(by_c).alias("_rows"),
    )


def _score_bucketed(rows: DataFrame, bucket_width: int) -> DataFrame:
    """The same running sums with each commodity split into seq buckets: a small
    per-bucket table carries the sums of earlier buckets."""
    fresh_demand = F.when(F.col("fresh"), F.col("demand")).otherwise(F.lit(0))
    tagged = rows.withColumn("_b", F.floor(F.col("seq") / F.lit(bucket_width)).cast("bigint"))
    # Every row of a commodity carries the same stock left.
    per_bucket = tagged.groupBy("commodity_id", "_b").agg(
        F.sum("demand").alias("_bt"),
        F.sum(fresh_demand).alias("_bf"),
        F.max("stock").alias("_stock"),
        F.count("*").alias("_bn"),
    )
    before = Window.partitionBy("commodity_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("commodity_id")
    offsets = per_bucket.select(
        "commodity_id",
        "_b",
        "_stock",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_bf").over(before), F.lit(0)).alias("_before_fresh"),
        F.sum("_bt").over(whole).alias("_open_demand"),
        F.sum("_bf").over(whole).alias("_fresh_total"),
        F.sum("_bn").over(whole).alias("_rows"),
    )
    upto = Window.partitionBy("commodity_id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    prior = Window.partitionBy("commodity_id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.drop("stock")
        .join(offsets, ["commodity_id", "_b"])
        .withColumn("_upto", F.col("_before") + F.sum("demand").over(upto))
        .withColumn("_taken", F.col("_before_fresh") + F.coalesce(F.sum(fresh_demand).over(prior), F.lit(0)))
    )


def _contended_rows(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Demand for commodities that can run out, as the rows of a first round."""
    rows = demand.join(contended_commodities(demand, stock), "commodity_id").select(
        "seq", "commodity_id", "demand", F.lit(False).alias("fresh"), "stock", "_rows"
    )
    return cut_lineage(rows, "alloc-rows")


def _decide(rows: DataFrame, bucket_width: int, hot_rows: int, finish_rows: int) -> DataFrame:
    """Orders (``seq``, with repeats) that rounds over ``rows`` reject; all others are accepted.

    Orders accepted in one round stay one more round as ``fresh`` rows: their demand
    is not yet taken from the stock, but it counts as certainly taken by everything
    after them. Each round writes its rows to the shared work folder, so a lost
    executor costs at most the current round.
    """
    spark = rows.sparkSession
    round_tables: list[str] = []
    rejected = spark.createDataFrame([], "seq bigint")
    while True:
        stats = rows.agg(
            F.coalesce(F.sum((~F.col("fresh")).cast("long")), F.lit(0)).alias("undecided"),
            F.coalesce(F.max("_rows"), F.lit(0)).alias("hottest"),
            F.count("*").alias("rows"),
        ).first()
        if stats["undecided"] == 0:
            break
        if stats["rows"] <= finish_rows:
            last = rows.select("seq", "commodity_id", "demand", "fresh", "stock")
            verdicts = last.groupBy().applyInPandas(_serve_in_order, "seq bigint, accepted boolean")
            rejected = verdicts.filter("not accepted").select("seq")
            break
        log.info(
            "allocation round %d: %d undecided rows, largest commodity %d rows", len(round_tables) + 1, stats["undecided"], stats["hottest"]
        )
        base = rows.drop("_rows")
        scored = _score_bucketed(base, bucket_width) if stats["hottest"] > hot_rows else _score_plain(base)
        # A commodity whose open demand fits its stock can fail no one again, and fresh rows have
        # served their purpose, so neither moves on to the orders.
        scored = scored.filter((F.col("_open_demand") > F.col("_stock")) & ~F.col("fresh")).select(
            "seq",
            "commodity_id",
            "demand",
            (F.col("_upto") <= F.col("_stock")).alias("_pass"),
            (F.col("_taken") + F.col("demand") > F.col("_stock")).alias("_fail"),
            # Fresh demand leaves the stock once this round has used it.
            (F.col("_stock") - F.col("_fresh_total")).alias("stock"),
            "_rows",
        )
        per_order = Window.partitionBy("seq")
        status = F.when(F.min("_pass").over(per_order), F.lit("A")).when(F.max("_fail").over(per_order), F.lit("R"))
        judged = scored.select("seq", "commodity_id", "demand", status.alias("_status"), "stock", "_rows")
        round_tables.append(write_stage(judged, "alloc-round"))
        rows = (
            spark.read.schema(judged.schema)
            .parquet(round_tables[-1])
            .filter(F.col("_status").isNull() | (F.col("_status") == "A"))
            .select("seq", "commodity_id", "demand", F.coalesce(F.col("_status") == "A", F.lit(False)).alias("fresh"), "stock", "_rows")
        )
    log.info("allocation finished after %d rounds", len(round_tables))
    if round_tables:
        # All rounds' tables in one scan.
        rejected = rejected.unionByName(spark.read.parquet(*round_tables).filter("_status = 'R'").select("seq"))
    return rejected


def _decide_in_spans(rows: DataFrame, spans: int, *options: int) -> DataFrame:
    """:func:`_decide` for one span of the processing order after another."""
    cuts = rows.approxQuantile("seq", [i / spans for i in range(1, spans)], 0.1 / spans)
    cuts = sorted({int(cut) for cut in cuts})
    left = cut_lineage(rows.groupBy("commodity_id").agg(F.max("stock").alias("stock")), "alloc-stock")
    rejected = []
    for after, upto in zip([None, *cuts], [*cuts, None]):
        span = rows.select("seq", "commodity_id", "demand")
        if after is not None:
            span = span.filter(F.col("seq") > after)
        if upto is not None:
            span = span.filter(F.col("seq") <= upto)
        rejected.append(cut_lineage(_decide(_contended_rows(span, left), *options), "alloc-span"))
        if upto is not None:
            served = marked(span, pack_set(rejected[-1], "rejected")).filter("not rejected")
            taken = served.groupBy("commodity_id").agg(F.sum("demand").alias("_taken"))
            stock = (F.col("stock") - F.coalesce(F.col("_taken"), F.lit(0))).alias("stock")
            left = cut_lineage(left.join(taken, "commodity_id", "left").select("commodity_id", stock), "alloc-stock")
    return reduce(DataFrame.unionByName, rejected)


def allocate(
    orders: DataFrame,
    demand: DataFrame,
    stock: DataFrame,
    bucket_width: int = SEQ_BUCKET,
    hot_rows: int = HOT_COMMODITY_ROWS,
    finish_rows: int = FINISH_ROWS,
    span_rows: int = SPAN_ROWS,
) -> DataFrame:
    """Decide which orders are accepted.

    ``orders``: one row per order taking part, with its processing position ``seq``.
    ``demand``: (seq, commodity_id, demand) with demand >= 0, one row per order and
    commodity, for commodities in ``stock`` only. ``stock``: (commodity_id, stock)
    opening units, possibly negative. Returns (seq, accepted) for every order; an
    order whose rows are all on uncontended commodities (or that has none) is
    accepted.
    """
    rows = _contended_rows(demand, stock)
    spans = min(MAX_SPANS, -(-rows.count() // span_rows))
    options = bucket_width, hot_rows, finish_rows
    rejected = _decide_in_spans(rows, spans, *options) if spans > 1 else _decide(rows, *options)
    decided = marked(orders.select("seq"), pack_set(rejected, "rejected")).select("seq", (~F.col("rejected")).alias("accepted"))
    return cut_lineage(decided, "verdicts")


def _hot_commodities(rows: DataFrame, hot_rows: int) -> list[int]:
    """Commodities with about ``hot_rows`` rows or more. A sample tells well enough, since it
    only decides which running sums are split, not what they add up."""
    share = min(1.0, 1000 / max(hot_rows, 1))
    counts = rows.sample(share, seed=1).groupBy("commodity_id").count()
    return [r[0] for r in counts.filter(F.col("count") >= hot_rows * share / 2).select("commodity_id").collect()]


def first_failures(
    lines: DataFrame, accepted_demand: DataFrame, bucket_width: int = SEQ_BUCKET, hot_rows: int = HOT_COMMODITY_ROWS
) -> DataFrame:
    """The first failing line of each examined order, in sorted line order.

    ``lines``: (seq, pos, commodity_id, number, found, opening) for the orders to
    examine (none of them accepted). ``accepted_demand``: (seq, commodity_id, demand)
    of the accepted orders. Units left for a line = opening - units taken by accepted
    orders before it - this order's earlier lines on the same commodity. A line fails
    when its commodity is unknown or when it wants more than is left.

    Returns (seq, line, commodity_id, kind, required, left); orders without a failing
    line are absent.
    """
    # Lines take nothing themselves, so they only read off what accepted orders took before them.
    points = lines.filter("found").withColumn("_v", F.lit(0).cast("bigint")).unionByName(
        accepted_demand.select("seq", "commodity_id", F.col("demand").cast("bigint").alias("_v")), allowMissingColumns=True
    )
    split = F.col("commodity_id").isin(_hot_commodities(points.select("commodity_id"), hot_rows))
    asks = running_sum(
        points, ["commodity_id"], "seq", "_v", "_taken", inclusive=False, bucket_width=bucket_width, keep_bucket=True, split=split
    ).filter("found")
    # An order's lines share a bucket, so they are in one place already.
    earlier = Window.partitionBy("commodity_id", "_b", "seq").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    known = asks.withColumn("_left", F.col("opening") - F.col("_taken") - F.coalesce(F.sum("number").over(earlier), F.lit(0))).drop("_b")
    examined = known.unionByName(lines.filter("not found"), allowMissingColumns=True)
    kind = F.when(~F.col("found"), F.lit(schemas.UNKNOWN_COMMODITY)).when(
        F.col("number") > F.col("_left"), F.lit(schemas.INSUFFICIENT_STOCK)
    )
    failing = examined.select(
        "seq",
        F.struct(
            F.col("pos").alias("line"),
            "commodity_id",
            kind.alias("kind"),
            F.col("number").alias("required"),
            F.when(F.col("found"), F.col("_left")).cast("bigint").alias("left"),
        ).alias("f"),
    ).filter(F.col("f.kind").isNotNull())
    return failing.groupBy("seq").agg(F.min("f").alias("f")).select("seq", "f.*")
