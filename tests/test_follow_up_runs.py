"""Daily runs, mended and undercharged orders, and reports on what settlement moved, on made-up orders."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import serial_model as M
from settlekit import schemas
from settlekit.plans.billing import undercharged_orders
from settlekit.plans.replay import double_charge_impact, mended_outcomes, settle_mended
from settlekit.plans.reports import currency_exposure, rate_coverage, stock_movements
from settlekit.plans.settle import settle
from test_settle_rules import CATALOGUE, STANDARD, T0, order, rates_df, requests_df

NO_DOLLAR = STANDARD.replace('"12.0"', '"0.0"')
AGAIN = order("USD", [(1, 2)])
VALUES = [
    AGAIN, AGAIN,
    # One unit is left, which only this order's rival could have had before the repeat.
    order("EUR", [(1, 3)]), order("RMB", [(1, 1), (3, 0)]),
    # Stray white space and letter case; the last two have other faults too.
    order(" usd\n", [(3, 1)]), order("RMB", [("3 ", 1), ("\t4", "1 ")]), order("gbp", [(3, 1)]), order("Rmb", [("x", 1)]),
    # The dollar has the rate 0 from here on.
    order("RMB", [(3, 1), (1, 0)]), order("EUR", [(1, 0), (2, 1), (11, 1)]),
]


@pytest.fixture(scope="module")
def settled(spark):
    late = F.when(F.col("offset") > 7, F.make_dt_interval(mins=F.lit(70))).otherwise(F.make_dt_interval())
    requests = requests_df(spark, VALUES, {0: "a", 1: "a"}).withColumn("timestamp", F.col("timestamp") + late)
    rates = rates_df(spark, [(T0, STANDARD), (T0 + dt.timedelta(minutes=60), NO_DOLLAR)])
    catalogue = spark.createDataFrame(CATALOGUE, schemas.COMMODITY)
    return requests, rates, settle(requests, catalogue, rates)


def test_mended_orders(settled):
    requests, rates, first = settled
    got = [tuple(r)[1:] for r in mended_outcomes(settle_mended(first, requests, rates)).orderBy("offset").collect()]
    last = first.outcomes.agg(F.max("result_id")).first()[0]
    assert got == [
        (4, "r4", "USD", "accepted", None, last + 1, Decimal("0.75"), str(last + 1)),
        (5, "r5", "RMB", "accepted", None, last + 2, Decimal("4.53"), str(last + 2)),
    ]


def test_orders_that_a_double_charge_pushed_out(settled):
    got = [tuple(r)[1:] for r in double_charge_impact(settled[2]).orderBy("offset").collect()]
    assert got == [
        (2, "r2", "rejected", "insufficient_stock", "accepted", None, Decimal("0.00"), Decimal("40.00")),
        (3, "r3", "accepted", None, "rejected", "insufficient_stock", Decimal("60.00"), Decimal("0.00")),
    ]


def test_goods_given_away_at_rate_zero(spark):
    com = spark.createDataFrame([(1, Decimal("10.00"), "USD", 9), (2, Decimal("1.00"), "CNY", 9), (3, Decimal("5.00"), "GBP", 9)], schemas.COMMODITY)
    requests = requests_df(spark, [order("RMB", [(1, 1), (1, 1), (2, 1)]), order("EUR", [(3, 1)]), order("EUR", [(1, 0), (2, 3)])])
    for docs, want in (
        ([(T0 - dt.timedelta(hours=2), STANDARD), (T0 - dt.timedelta(hours=1), "{bad"), (T0, NO_DOLLAR)], (Decimal("121.00"), Decimal("120.00"))),
        ([(T0, NO_DOLLAR)], (None, None)),
    ):
        rates = rates_df(spark, docs)
        got = undercharged_orders(settle(requests, com, rates), rates).collect()
        assert [(r["offset"], r["paid"], r["right_paid"], r["due"]) for r in got] == [(0, Decimal("1.00"), *want)]


def test_stock_cards_end_at_the_closing_stock(settled):
    s = settled[2]
    cards = stock_movements(s, bucket_width=2000).orderBy("commodity_id", "offset").collect()
    assert [(r["commodity_id"], r["offset"], r["taken"], r["left"]) for r in cards] == [(1, 0, 2, 3), (1, 1, 2, 1), (1, 3, 1, 0), (2, 9, 1, 2), (3, 8, 1, 9), (11, 9, 1, 1)]
    closing = {r["id"]: r["inventory"] for r in s.closing_inventory().collect()}
    assert all(closing[i] == left for i, left in {r["commodity_id"]: r["left"] for r in cards}.items())


def test_currency_exposure_and_rate_coverage(settled):
    requests, rates, s = settled
    got = {r["currency"]: tuple(r)[1:] for r in currency_exposure(s, rates).collect()}
    d = Decimal
    assert got == {
        "USD": (d("40.00"), d("50.00"), d("-10.00"), d("0"), d("0")), "RMB": (d("64.50"), d("0"), d("64.50"), d("2"), d("129")),
        "EUR": (d("1.67"), d("0"), d("1.67"), d("9"), d("15.03")), "CNY": (d("0"), d("4.50"), d("-4.50"), d("2"), d("-9")),
        "JPY": (d("0"), d("100.00"), d("-100.00"), d("0.15"), d("-15")), "GBP": (d("0"), d("7.00"), d("-7.00"), d("0"), d("0")),
    }
    only_later = rates.filter(F.col("valid_from") > F.lit(T0))
    found = {(r["hour"].hour, r["initiator"]): tuple(r)[2:] for r in rate_coverage(requests.union(requests), only_later).collect()}
    assert found[0, None] == (2, 0, 0.0) and found[0, "USD"] == (2, 0, 0.0) and found[1, "EUR"] == (1, 1, 1.0)
