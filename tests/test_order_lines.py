"""Lines, prices and stock of single orders, with amounts worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from settlekit import schemas
from settlekit.operators import orders as O
from settlekit.plans import lines as L

T0 = dt.datetime(2026, 3, 2, 1, 0, tzinfo=dt.timezone.utc)


def order(initiator, items):
    return json.dumps({"user_id": "u1", "initiator": initiator, "time": 1, "items": [{"id": str(i), "number": n} for i, n in items]})


# Made-up orders for the test: a repeated id, an unknown one, a negative number and broken text.
ORDERS = [order("USD", [(2, 1), (1, 2), (2, 3)]), order("RMB", [(3, 1), (99, 1)]), order("RMB", [(1, -1)]), "{bad"]
CATALOGUE = [(1, D("10.00"), "USD", 5), (2, D("100.00"), "JPY", 3), (3, D("4.50"), "GBP", 10)]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(f"r{i}", v, 0, i, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(ORDERS)]
    rates = [(T0 - dt.timedelta(hours=1), '{"RMB": "2.0", "USD": "12", "JPY": "0.15", "EUR": 9}')]
    return (
        spark.createDataFrame(rows + rows[:1], schemas.ENVELOPE),
        spark.createDataFrame(CATALOGUE, schemas.COMMODITY),
        spark.createDataFrame(rates, schemas.RATE_DOCUMENTS),
    )


def found(df, *columns):
    return sorted(tuple(r) for r in df.select("offset", *columns).collect())


def test_lines_and_demand(topic):
    requests, catalogue, _ = topic
    assert found(O.order_lines(requests), "line", "commodity_id", "number") == [(0, 0, 2, 1), (0, 1, 1, 2), (0, 2, 2, 3), (1, 0, 3, 1), (1, 1, 99, 1), (2, 0, 1, -1)]
    assert found(O.order_demand(requests), "commodity_id", "demand", "lines") == [(0, 1, 2, 1), (0, 2, 4, 2), (1, 3, 1, 1), (1, 99, 1, 1), (2, 1, -1, 1)]
    assert found(L.unknown_commodities(requests, catalogue), "line", "commodity_id") == [(1, 1, 99)]
    assert found(L.stock_check(requests, catalogue), "short_ids", "fits_alone") == [(0, 1, False), (1, 0, True)]


def test_quarantine_and_audit_text(topic):
    requests = topic[0]
    assert found(O.quarantine_orders(requests), "reason", "value") == [(2, "invalid_quantity", ORDERS[2]), (3, "malformed", "{bad")]
    text = "r0 - { user_id: u1, initiator: USD, time: 1, items: [{ id: 2, number: 1 }, { id: 1, number: 2 }, { id: 2, number: 3 }] }"
    assert found(O.order_audit_text(requests), "audit")[0] == (0, text)


def test_prices(topic):
    assert found(L.line_amount(*topic), "line", "amount", "free") == [
        (0, 0, D(15), False), (0, 1, D(240), False), (0, 2, D(45), False), (1, 0, D(0), True), (2, 0, D(-120), False),
    ]
    assert found(L.order_union_total(*topic), "union_total", "complete") == [(0, D(300), True), (1, D(0), False), (2, D(-120), True)]
    assert found(L.convert_payment(*topic), "paid") == [(0, D(25))]


def test_demand_counts_an_order_once(topic):
    demand = L.commodity_demand(*topic[:2])
    rows = {tuple(r) for r in demand.select("commodity_id", "orders", "requested", "found", "stock").collect()}
    assert rows == {(1, 1, 2, True, 5), (2, 1, 4, True, 3), (3, 1, 1, True, 10), (99, 1, 1, False, None)}
    # Counting distinct orders would keep every order of a task in memory.
    assert "count(distinct" not in demand._jdf.queryExecution().analyzed().toString()


def test_sales_count_an_order_once(topic):
    from settlekit.plans.reports import commodity_sales
    from settlekit.plans.settle import settle

    requests, _, rates = topic
    catalogue = requests.sparkSession.createDataFrame([(1, D("10.00"), "USD", 5), (2, D("100.00"), "JPY", 4)], schemas.COMMODITY)
    sales = commodity_sales(settle(requests, catalogue, rates))
    assert {tuple(r) for r in sales.collect()} == {(1, 1, 2, D(240)), (2, 1, 4, D(60))}
    assert "count(distinct" not in sales._jdf.queryExecution().analyzed().toString()
