"""Order decoding against the plain-Python model, on made-up messages covering each
validity rule."""

import datetime as dt

from pyspark.sql import functions as F

import serial_model as M
from settlekit import schemas
from settlekit.operators import orders as O
from settlekit.sources.rates import rate_document_check

T0 = dt.datetime(2026, 3, 2, 1, 0, tzinfo=dt.timezone.utc)

# Made-up order messages for the test, valid and broken.
MESSAGES = [
    '{"user_id": "7", "initiator": "RMB", "time": 1704067200000, "items": [{"id": "1", "number": 2}]}',
    '{"user_id": 7, "initiator": "usd", "time": "1704067200", "items": [{"id": 10, "number": "3"}], "note": "héllo"}',
    '{"items": [], "time": 1, "initiator": " EUR", "user_id": "a b"}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "007", "number": 0}, {"id": "9", "number": -1}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "1", "number": 2.5}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "1", "number": "2.0"}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "1 ", "number": 1}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "SKU-1", "number": 1}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "3000000000", "number": 1}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "1", "number": null}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "1"}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [5]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": null}',
    '{"user_id": "7", "initiator": "RMB", "time": 1}',
    '{"user_id": true, "initiator": "RMB", "time": 1, "items": []}',
    '{"user_id": {"a": 1}, "initiator": "RMB", "time": 1, "items": []}',
    '{"user_id": "7", "initiator": null, "time": 1, "items": []}',
    '{"user_id": "7", "initiator": "RMB", "time": "12a", "items": []}',
    '{"user_id": "7", "initiator": "RMB", "time": 1.5, "items": []}',
    '{"User_id": "7", "initiator": "RMB", "time": 1, "items": []}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "+5", "number": "+2"}]}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": []} xyz',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": []}{"user_id": "7", "initiator": "RMB", "time": 1, "items": []}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": []}, {"user_id": "7", "initiator": "RMB", "time": 1, "items": []}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": []}]',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": []} ] junk',
    '{"user_id": NaN, "initiator": "RMB", "time": 1, "items": []}',
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": []} \n',
    "{'user_id': '7', 'initiator': 'RMB', 'time': 1, 'items': []}",
    '{"user_id": "7", "initiator": "RMB", "time": 1, "items": [{"id": "12\\n", "number": 1}]}',
    '{"user_id": "7", "initiator": "RMB", "time": "5\\n", "items": []}',
    "{bad",
    "",
    "null",
    "[1, 2]",
    '{"user_id": "7", "initiator": "RMB"',
    None,
]


def test_decode_matches_model(spark):
    rows = [("r%d" % i, m, 0, i, T0) for i, m in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, schemas.ENVELOPE)
    got = {r["offset"]: r for r in O.decode(df).collect()}
    for i, m in enumerate(MESSAGES):
        valid, user_id, initiator, time, items = M.decode(m)
        g = got[i]
        assert g["valid"] == valid, m
        if valid:
            assert (g["user_id"], g["initiator"], g["time"]) == (user_id, initiator, time), m
            assert [(x["id"], x["commodity_id"], x["number"]) for x in g["items"]] == items, m
        else:
            assert g["items"] is None and g["user_id"] is None, m


def test_text_after_a_rate_document_makes_it_unusable(spark):
    good = '{"RMB": "2.0", "USD": 12, "JPY": "0.15", "EUR": " 9 "}'
    docs = [good, good + " xyz", good + "]", good + " \n", "{bad"]
    df = spark.createDataFrame([(T0 + dt.timedelta(hours=i), d) for i, d in enumerate(docs)], schemas.RATE_DOCUMENTS)
    got = rate_document_check(df).orderBy("valid_from").select("problem").collect()
    assert [r[0] for r in got] == [None, "not_json", "not_json", None, "not_json"]


def test_sorted_items_numeric_and_stable(spark):
    df = spark.createDataFrame(
        [([("10", 10, 1), ("9", 9, 1), ("007", 7, 1), ("7", 7, 2)],)], "items array<struct<id:string,commodity_id:bigint,number:int>>"
    )
    out = df.select(O.sorted_items(F.col("items")).alias("s")).first()["s"]
    assert [(x["id"], x["number"]) for x in out] == [("007", 1), ("7", 2), ("9", 1), ("10", 1)]


def test_copies_count_once(spark):
    m = MESSAGES[0]
    rows = [("r1", m, 0, 5, T0), ("r1", m, 0, 5, T0), ("r2", m, 1, 5, T0)]
    df = spark.createDataFrame(rows, schemas.ENVELOPE)
    assert O.decode_orders(df).count() == 2


def test_only_messages_of_repeated_records_move(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(f"r{i}", "{}", i % 2, i, at) for i in range(20)]
    spark.createDataFrame(rows + rows[:3] + rows[:1], schemas.ENVELOPE).write.parquet(str(tmp_path / "topic"))
    distinct = O.distinct_requests(spark.read.parquet(str(tmp_path / "topic")))
    assert sorted(r["key"] for r in distinct.collect()) == sorted(r[0] for r in rows)
    plan = distinct._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.index("Aggregate") < plan.index("LeftSemi")
