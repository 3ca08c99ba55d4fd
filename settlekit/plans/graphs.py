"""Which orders and commodities go together: co-ordered commodity pairs and groups of
orders that compete for oversubscribed stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small, cut_lineage
from settlekit.operators import orders as O
from settlekit.operators.components import connected_components
from settlekit.operators.lookup import HOT_ROWS, look_up
from settlekit.plans.lines import commodity_demand
from settlekit.plans.topic import arrival_sequence


def co_ordered_pairs(requests: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of distinct commodities named together by at least
    ``min_orders`` valid records.

    A pair can only reach the threshold if each of its commodities is named by that
    many records, so commodities below it are dropped before pairs are formed; each
    record then contributes the pairs of its own remaining ids (bounded by its own
    line count), and pair counts are combined map-side before the shuffle.
    """
    recs = O.decoded_records(requests).filter("valid").select(
        "seq", F.array_distinct(F.transform("items", lambda x: x["commodity_id"])).alias("ids")
    )
    per_id = recs.select("seq", F.explode("ids").alias("commodity_id"))
    frequent = per_id.groupBy("commodity_id").agg(F.count("*").alias("_n")).filter(F.col("_n") >= min_orders)
    kept = per_id.join(broadcast_if_small(frequent.select("commodity_id")), "commodity_id", "left_semi")
    ids = kept.groupBy("seq").agg(F.array_sort(F.collect_list("commodity_id")).alias("ids"))
    n = F.size("ids")
    pairs = ids.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), n - 1),
                    lambda i: F.transform(
                        F.slice("ids", i + 2, n),
                        lambda b: F.struct(F.element_at("ids", i + 1).alias("first_id"), b.alias("second_id")),
                    ),
                )
            )
        ).alias("p")
    ).filter(F.col("p").isNotNull())
    return (
        pairs.groupBy(F.col("p.first_id").alias("first_id"), F.col("p.second_id").alias("second_id"))
        .agg(F.count("*").cast("bigint").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def contention_groups(requests: DataFrame, commodity: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Connected components of valid, non-negative records linked through contended
    commodities (found in the catalogue, requested beyond stock).

    The groups are the connected components of the record-commodity graph, whose number
    of steps grows with the logarithm of the longest chain. Most records can be in one group
    or name one commodity; those with ``hot_rows`` records or more are spread over many tasks.
    """
    demand = commodity_demand(requests, commodity)
    contended = demand.filter(F.col("found") & (F.col("requested") > F.col("stock"))).select("commodity_id", F.lit(True).alias("contended"))
    recs = O.decoded_records(requests).filter(F.col("valid") & ~F.col("negative"))
    named = recs.select("seq", F.explode(F.array_distinct(F.transform("items", lambda x: x["commodity_id"]))).alias("commodity_id"))
    edges = look_up(cut_lineage(named, "named-commodities"), cut_lineage(contended, "contended"), "commodity_id", hot_rows).filter("contended")
    # Positions are not negative, so commodities take the numbers below zero.
    found = connected_components(edges.select("seq", (F.lit(-(2**31) - 1) - F.col("commodity_id")).alias("commodity")), hot_rows)
    members = found.filter("node >= 0")
    groups = members.groupBy("component").agg(F.min("node").alias("first"), F.count("*").cast("bigint").alias("size")).filter("size >= 2")
    ranks = arrival_sequence(requests).select(O.position(F.col("partition"), F.col("offset"), schemas.TOPIC_PARTITIONS).alias("first"), F.col("seq").alias("group_id"))
    groups = cut_lineage(groups.join(ranks, "first").select("component", "group_id", "size"), "contention-groups")
    return look_up(members, groups, "component", hot_rows).filter("size is not null").select(
        (F.col("node") % schemas.TOPIC_PARTITIONS).cast("int").alias("partition"),
        F.expr(f"node div {schemas.TOPIC_PARTITIONS}").alias("offset"),
        "group_id",
        "size",
    )
