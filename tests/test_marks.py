"""Marks on records, looked up without shuffling the tables that ask for them."""

from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.operators.marks import marked, pack
from settlekit.plans.reports import allocate_stock
from settlekit.plans.settle import settle
from test_settle_rules import CATALOGUE, STANDARD, T0, order, rates_df, requests_df


def test_marks_of_sparse_and_repeated_positions(spark):
    positions = [offset * 1000 + partition for offset in (0, 63, 64, 5_000_000_000) for partition in (0, 7, 999)]
    a, b = positions[::2], positions[::3]
    marks = spark.createDataFrame([(p, "a") for p in a + a] + [(p, "b") for p in b], "seq bigint, mark string")
    rows = spark.createDataFrame([(p,) for p in positions + [1, 62_000]], "seq bigint")
    got = {tuple(r) for r in marked(rows, pack(marks, "a", "b")).collect()}
    assert got == {(p, p in a, p in b) for p in positions + [1, 62_000]}


def test_large_tables_stay_in_place(spark, capsys):
    """Neither lines nor messages are shuffled to find those of some records, whatever their number."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # The first order names a commodity twice; the last two fail.
        values = [order("RMB", [(1, 1), (3, 2), (1, 2)]), order("RMB", [(3, 1)]), order("GBP", [(3, 1)]), "{bad"]
        requests = requests_df(spark, values)
        s = settle(requests, spark.createDataFrame(CATALOGUE, schemas.COMMODITY), rates_df(spark, [(T0, STANDARD)]))
        s.accepted_demand.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert sorted(map(tuple, s.accepted_demand.filter(F.col("seq") < 1000).collect()))[:2] == [(0, 1, 3), (0, 3, 2)]
        failed = s.errors(requests).select("reason", "value").collect()
        assert {tuple(r) for r in failed} == {("unknown_initiator", values[2]), ("malformed", values[3])}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stock_decisions_are_read_off_the_outcomes(spark, capsys):
    values = [order("RMB", [(1, 1)]), order("RMB", [(1, 99)]), order("GBP", [(3, 1)]), order("RMB", [(99, 1)]), order("RMB", [(1, -1)]), "{bad"]
    s = settle(requests_df(spark, values), spark.createDataFrame(CATALOGUE, schemas.COMMODITY), rates_df(spark, [(T0, STANDARD)]))
    decided = allocate_stock(s)
    decided.explain()
    assert "Join" not in capsys.readouterr().out
    assert [r["accepted"] for r in decided.orderBy("offset", "partition").collect()] == [True, False, False, False]
