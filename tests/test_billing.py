"""Invoices, double charges and the replay after a rate outage, on made-up orders."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.plans.billing import double_charges, invoice_lines
from settlekit.plans.replay import replay_outage, replay_outcomes
from settlekit.plans.settle import settle
from test_settle_rules import CATALOGUE, STANDARD, T0, order, rates_df, requests_df

LATER = STANDARD.replace('"2.0"', '"4.0"')


def reordered(text, **more):
    return json.dumps({**dict(reversed(json.loads(text).items())), **more}, indent=1)


THREE = order("EUR", [(4, 1), (3, 1), (11, 1), (3, 0)])
AGAIN = order("USD", [(3, 1)])
VALUES = [
    THREE, AGAIN, reordered(AGAIN, note="sent again"), order("USD", [(3, 2)]), AGAIN, AGAIN,
    # From here on the rates are out.
    order("RMB", [(1, 4)]), order("USD", [(1, 2)]), order("RMB", [(1, 1)]), order("GBP", [(3, 0)]),
    # After the last usable rates.
    order("RMB", [(3, 1)]),
]
RIDS = {0: "a", **{i: "b" for i in range(1, 5)}, 5: "c"}


@pytest.fixture(scope="module")
def settled(spark):
    requests = requests_df(spark, VALUES, RIDS)
    minutes = F.when(F.col("offset") > 9, 90).when(F.col("offset") > 5, 20).otherwise(0)
    requests = requests.withColumn("timestamp", F.col("timestamp") + F.make_dt_interval(mins=minutes))
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rates = rates_df(spark, [(at(0), STANDARD), (at(15), "{bad"), (at(30), None), (at(75), LATER), (at(80), "{}")])
    return requests, rates, settle(requests, spark.createDataFrame(CATALOGUE, schemas.COMMODITY), rates)


def test_invoice_lines_add_up(settled):
    lines = invoice_lines(settled[2]).orderBy("offset", "line").collect()
    assert [(r["line"], r["commodity_id"], r["currency"]) for r in lines[:4]] == [(0, 4, "RMB"), (1, 3, "CNY"), (2, 11, "GBP"), (3, 3, "CNY")]
    # 0.06 and 9.06 union units at 9 a euro are 0.01 and 1.01; the line in an unknown currency is free.
    assert [r["amount"] for r in lines[:4]] == [Decimal("0.01"), Decimal("1.00"), Decimal("0.00"), Decimal("0.00")]
    paid = {r["offset"]: r["paid"] for r in settled[2].accepted().collect()}
    assert {o: sum(r["amount"] for r in lines if r["offset"] == o) for o in paid} == paid


def test_double_charges_ignore_how_a_message_is_written(settled):
    got = double_charges(settled[2]).orderBy("offset").collect()
    assert [(r["offset"], r["rid"], r["first_offset"], r["result_id"], r["paid"]) for r in got] == [
        (2, "b", 1, 3, Decimal("0.75")), (4, "b", 1, 5, Decimal("0.75"))
    ]
