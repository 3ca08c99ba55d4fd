"""Lookups and groups in which most rows share a key."""

import random

from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.operators.components import connected_components
from settlekit.operators.lookup import look_up
from settlekit.plans.graphs import contention_groups
from test_settle_rules import CATALOGUE, order, requests_df


def test_rows_of_a_hot_key_stay_apart(spark):
    keys = [7] * 400 + [None] * 30 + list(range(40))
    rows = spark.createDataFrame(list(enumerate(keys)), "n int, k int").repartition(4)
    side = spark.createDataFrame([(k, k * 10) for k in range(5, 60)], "k int, v int")
    got = look_up(rows, side, "k", hot_rows=100)
    assert {(r["n"], r["v"]) for r in got.collect()} == {(n, k * 10 if k is not None and k >= 5 else None) for n, k in enumerate(keys)}
    assert got.filter("k = 7").select(F.spark_partition_id()).distinct().count() == 4


def test_groups_around_hot_nodes(spark):
    rng = random.Random(3)
    links = [(i, 500 + i % 2) for i in range(200)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    edges = spark.createDataFrame(links, "a bigint, b bigint")
    plain, spread = ({tuple(r) for r in connected_components(edges, n).collect()} for n in (10**6, 5))
    assert plain == spread
    assert {c for n, c in spread if n < 200 or n >= 500} == {0, 1}


def test_contending_orders_in_one_large_group(spark):
    # Commodities 1 and 2 run out and share an order; 10 does too; 3 does not.
    items = [[(1, 1)]] * 9 + [[(1, 1), (2, 4)], [(2, 1)], [(3, 1)], [(10, 1)], [(10, 1), (3, 1)]]
    requests = requests_df(spark, [order("RMB", i) for i in items])
    commodity = spark.createDataFrame(CATALOGUE, schemas.COMMODITY)
    for hot_rows in (3, 10**6):
        got = {(r["offset"], r["partition"]): (r["group_id"], r["size"]) for r in contention_groups(requests, commodity, hot_rows).collect()}
        positions = sorted((r["offset"], r["partition"]) for r in requests.collect())
        assert got == {p: (1, 11) if i < 11 else (13, 2) for i, p in enumerate(positions) if i != 11}
