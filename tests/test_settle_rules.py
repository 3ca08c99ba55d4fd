"""Settlement rules on small made-up inputs with hand-worked answers, and on random
small cases against the one-record-at-a-time model."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import serial_model as M
from settlekit import schemas
from settlekit.plans.settle import settle

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
STANDARD = '{"RMB": "2.0", "USD": "12.0", "JPY": "0.15", "EUR": "9.0"}'
CATALOGUE = [
    (1, Decimal("10.00"), "USD", 5),
    (2, Decimal("100.00"), "JPY", 3),
    (3, Decimal("4.50"), "CNY", 10),
    (4, Decimal("0.03"), "RMB", 1),
    (10, Decimal("20.00"), "EUR", 1),
    (11, Decimal("7.00"), "GBP", 2),
]


def order(initiator, items):
    return json.dumps({"user_id": "u1", "initiator": initiator, "time": 1, "items": [{"id": str(i), "number": n} for i, n in items]})


# Made-up orders; each pins down one settlement rule.
EDGE = [
    (order("RMB", [(1, 2), (2, 1)]), "accepted", None, "1", Decimal("127.50")),
    (order("USD", [(1, 3), (10, 2)]), "rejected", "insufficient_stock", "2", Decimal("0.00")),
    (order("EUR", [(1, 3)]), "accepted", None, "3", Decimal("40.00")),
    (order("JPY", [(2, 2), (2, 1)]), "rejected", "insufficient_stock", "4", Decimal("0.00")),
    (order("CNY", [(3, 4)]), "accepted", None, "5", Decimal("18.00")),
    (order("USD", [(3, 1), (99, 1)]), "error", "unknown_commodity", "-1", None),
    (order("USD", [(99, 1), (1, 1)]), "rejected", "insufficient_stock", "6", Decimal("0.00")),
    (order("GBP", [(3, 1)]), "error", "unknown_initiator", "-1", None),
    (order("GBP", [(1, 1)]), "rejected", "insufficient_stock", "7", Decimal("0.00")),
    (order("USD", [(11, 1)]), "accepted", None, "8", Decimal("0.00")),
    (order("RMB", []), "accepted", None, "9", Decimal("0.00")),
    ('{"user_id": "u1", "initiator": "RMB", "ti', "error", "malformed", "-1", None),
    (order("RMB", [(3, -1)]), "error", "invalid_quantity", "-1", None),
    (
        '{"user_id": "u1", "initiator": "JPY", "time": 1, "items": [{"id": "10", "number": 1}, {"id": "2", "number": "2"}]}',
        "accepted",
        None,
        "10",
        Decimal("1400.00"),
    ),
    (order("USD", [(10, 1), (9, 1)]), "error", "unknown_commodity", "-1", None),
    (order("EUR", [(3, 1), (1, 0)]), "accepted", None, "11", Decimal("1.00")),
    (order("USD", [(4, 1)]), "accepted", None, "12", Decimal("0.01")),
]


def requests_df(spark, values, rids=None, start=T0 + dt.timedelta(minutes=1)):
    rows = [((rids or {}).get(i, f"r{i}"), v, 0, i, start + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def rates_df(spark, docs=((T0, STANDARD),)):
    return spark.createDataFrame(list(docs), schemas.RATE_DOCUMENTS)


def test_edge_cases(spark):
    req = requests_df(spark, [e[0] for e in EDGE])
    com = spark.createDataFrame(CATALOGUE, schemas.COMMODITY)
    s = settle(req, com, rates_df(spark))
    got = {r["offset"]: r for r in s.settle_orders().collect()}
    for i, (_, status, reason, reply, paid) in enumerate(EDGE):
        g = got[i]
        assert (g["status"], g["reason"], g["reply"], g["paid"]) == (status, reason, reply, paid), i
    totals = {r["initiator"]: r["total"] for r in s.totals().collect()}
    assert totals == {"CNY": Decimal("18.00"), "EUR": Decimal("41.00"), "JPY": Decimal("1400.00"), "RMB": Decimal("127.50"), "USD": Decimal("0.01")}
    stock = {r["id"]: r["inventory"] for r in s.closing_inventory().collect()}
    assert stock == {1: 0, 2: 0, 3: 5, 4: 0, 10: 0, 11: 1}


def test_no_rates_means_rates_unavailable(spark):
    req = requests_df(spark, [order("RMB", [(1, 1)]), "{bad"])
    com = spark.createDataFrame(CATALOGUE, schemas.COMMODITY)
    empty = spark.createDataFrame([], schemas.RATE_DOCUMENTS)
    got = {r["offset"]: r["reason"] for r in settle(req, com, empty).settle_orders().collect()}
    assert got == {0: "rates_unavailable", 1: "malformed"}


def test_ids_continue_after_ledger_and_latest_reply_wins(spark):
    req = requests_df(spark, [order("RMB", [(3, 1)]), order("RMB", [(3, 1)])], rids={1: "r0"})
    com = spark.createDataFrame(CATALOGUE, schemas.COMMODITY)
    ledger = spark.createDataFrame([("9", "u", "RMB", 1, 1.0), ("10", "u", "RMB", 0, 0.0)], schemas.LEDGER)
    s = settle(req, com, rates_df(spark), ledger)
    assert sorted(r["result_id"] for r in s.settle_orders().collect()) == [11, 12]
    assert [(r["rid"], r["reply"]) for r in s.replies().collect()] == [("r0", "12")]


@pytest.mark.parametrize("n, options", [(40, {"finish_rows": 0}), (2000, {})])
def test_long_chain_alternates(spark, n, options):
    com = spark.createDataFrame([(i, Decimal("1.00"), "RMB", 1) for i in range(n + 1)], schemas.COMMODITY)
    req = requests_df(spark, [order("RMB", [(i, 1), (i + 1, 1)]) for i in range(n)])
    got = {r["offset"]: r["status"] for r in settle(req, com, rates_df(spark), **options).settle_orders().collect()}
    assert got == {i: ("accepted" if i % 2 == 0 else "rejected") for i in range(n)}


def _random_cases(seed, cases):
    """Independent small contests: each case has its own commodities, scarce stock
    (zero or negative included) and orders with repeated ids and zero quantities."""
    rnd = random.Random(seed)
    catalogue, values = [], []
    for c in range(cases):
        base = 1000 * (c + 1)
        ids = [base + k for k in range(rnd.randint(1, 4))]
        for i in ids:
            catalogue.append((i, Decimal(rnd.choice(["1.00", "2.50", "0.10"])), rnd.choice(["RMB", "USD", "XXX"]), rnd.choice([-1, 0, 1, 2, 3, 5])))
        for _ in range(rnd.randint(1, 10)):
            items = [(rnd.choice(ids + [base + 99]), rnd.choice([0, 1, 1, 2, 3])) for _ in range(rnd.randint(0, 4))]
            values.append(order(rnd.choice(["RMB", "USD", "GBP"]), items))
    rnd.shuffle(values)
    return catalogue, values


def _check_against_model(spark, catalogue, values, **options):
    req = requests_df(spark, values)
    com = spark.createDataFrame(catalogue, schemas.COMMODITY)
    got = {r["offset"]: r for r in settle(req, com, rates_df(spark), **options).settle_orders().collect()}
    envelope = [{"key": f"r{i}", "value": v, "partition": 0, "offset": i, "timestamp": T0 + dt.timedelta(minutes=1, seconds=i)} for i, v in enumerate(values)]
    expect, _, _ = M.settle(envelope, {c[0]: c[1:] for c in catalogue}, [(T0, STANDARD)])
    for (_, off), e in expect.items():
        g = got[off]
        assert (g["status"], g["reason"], g["result_id"], g["paid"]) == (e["status"], e["reason"], e["result_id"], e["paid"]), off


@pytest.mark.parametrize("finish_rows", [0, 250])
def test_random_contests_match_serial_model(spark, finish_rows):
    # Decided by rounds alone, and by rounds until few rows are left.
    catalogue, values = _random_cases(11, 150)
    _check_against_model(spark, catalogue, values, finish_rows=finish_rows)


def test_split_running_sums_match_serial_model(spark):
    # Every commodity counts as hot and buckets hold a few offsets each.
    catalogue, values = _random_cases(23, 100)
    _check_against_model(spark, catalogue, values, hot_rows=0, bucket_width=8000, finish_rows=0)


def test_spans_of_the_order_match_serial_service(spark):
    from settlekit.operators.allocation import allocate

    rng = random.Random(5)
    stock = {c: rng.randint(0, 60) for c in range(12)}
    wants = {seq * 7: {c: rng.randint(0, 3) for c in rng.sample(range(12), rng.randint(1, 3))} for seq in range(600)}
    left, expect = dict(stock), {}
    for seq, lines in wants.items():
        expect[seq] = all(n <= left[c] for c, n in lines.items())
        for c, n in lines.items():
            left[c] -= n * expect[seq]
    orders = spark.createDataFrame([(seq,) for seq in wants], "seq bigint")
    demand = spark.createDataFrame([(seq, c, n) for seq, ls in wants.items() for c, n in ls.items()], "seq bigint, commodity_id bigint, demand bigint")
    opening = spark.createDataFrame(list(stock.items()), "commodity_id bigint, stock bigint")
    got = allocate(orders, demand, opening, finish_rows=60, span_rows=400)
    assert {r["seq"]: r["accepted"] for r in got.collect()} == expect


def test_running_sums_move_rows_once(spark, capsys):
    from settlekit.operators.prefix import running_sum

    rows = [(k, i * 3, i % 7) for i in range(40) for k in ("a", None)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint")
    for inclusive in (True, False):
        run = running_sum(df, ["k"], "seq", "v", "total", inclusive=inclusive, bucket_width=10)
        assert run.columns == ["k", "seq", "v", "total"]
        assert {(r["k"], r["seq"]): r["total"] for r in run.collect()} == {
            (k, seq): sum(v for k2, s, v in rows if k2 == k and (s < seq or inclusive and s == seq)) for k, seq, _ in rows
        }
    # A join with the sums of earlier buckets would move all rows once more.
    run.explain()
    assert "Join" not in capsys.readouterr().out


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10**6))
def test_hypothesis_contests(spark, seed):
    catalogue, values = _random_cases(seed, 60)
    _check_against_model(spark, catalogue, values)


@pytest.mark.parametrize("mode", ["error", "reject"])
def test_sample_tables_match_serial_model(spark, data_dir, mode):
    import pyarrow.parquet as pq

    from settlekit.sources.tables import load_inputs

    folder = f"{data_dir}/sf0.001"
    inp = load_inputs(spark, folder)
    s = settle(inp.requests, inp.commodity, inp.rate_documents, inp.ledger, inp.opening_totals, unknown_commodity=mode)
    got = {(r["partition"], r["offset"]): r for r in s.settle_orders().collect()}
    req = pq.read_table(f"{folder}/requests.parquet").to_pylist()
    com = {r["id"]: (r["price"], r["currency"], r["inventory"]) for r in pq.read_table(f"{folder}/commodity.parquet").to_pylist()}
    docs = [(r["valid_from"], r["document"]) for r in pq.read_table(f"{folder}/rate_documents.parquet").to_pylist()]
    ids = [r["id"] for r in pq.read_table(f"{folder}/ledger.parquet").to_pylist()]
    opening = {r["initiator"]: r["amount"] for r in pq.read_table(f"{folder}/opening_totals.parquet").to_pylist()}
    expect, stock, totals = M.settle(req, com, docs, ids, opening, unknown=mode)
    assert len(got) == len(expect)
    for k, e in expect.items():
        g = got[k]
        assert (g["status"], g["reason"], g["result_id"], g["paid"], g["reply"], g["rid"]) == (
            e["status"], e["reason"], e["result_id"], e["paid"], e["reply"], e["rid"]
        ), k
    assert {r["initiator"]: r["total"] for r in s.totals().collect()} == totals
    assert {r["id"]: r["inventory"] for r in s.closing_inventory().collect()} == stock
    # Result ids have no gaps and stock never goes below zero where it started at or above zero.
    ids_issued = sorted(r["result_id"] for r in got.values() if r["result_id"] is not None)
    assert ids_issued == list(range(ids_issued[0], ids_issued[0] + len(ids_issued)))
    assert all(stock[i] >= 0 for i, (_, _, inv) in com.items() if (inv or 0) >= 0)
