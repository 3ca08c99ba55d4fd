"""Tables written by settlement runs, reports in other time zones, and graph components."""

import random
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from settlekit.operators.components import connected_components
from settlekit.plans.reports import utc_day, utc_hour


def _settled(spark, first_id, stock):
    """Stands for a settled run: one accepted order of commodity 1."""
    frame = spark.createDataFrame
    return SimpleNamespace(
        results=lambda: frame([(str(first_id), 1)], "id string, success int"),
        inventory=lambda: frame([(1, 2.0, "USD", stock, True), (2, 2.0, "USD", None, False)], "id bigint, price double, currency string, inventory bigint, changed boolean"),
        totals=lambda: frame([("USD", 2.0 * first_id)], "initiator string, total double"),
        replies=lambda: frame([("r1", str(first_id))], "rid string, reply string"),
        errors=lambda requests: frame([("r9", "malformed", "{bad")], "rid string, reason string, value string"),
    )


def test_days_and_hours_are_utc(spark):
    instant = datetime(2026, 3, 2, 23, 45, tzinfo=timezone.utc)
    df = spark.createDataFrame([(instant,)], "timestamp timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_day("timestamp").cast("string"), utc_hour("timestamp").cast("long")).first()
            assert tuple(row) == ("2026-03-02", int(instant.timestamp()) // 3600 * 3600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_components_of_a_long_chain_and_random_links(spark):
    rng = random.Random(1)
    order = rng.sample(range(1000, 1400), 400)
    links = list(zip(order, order[1:])) + [(rng.randrange(300), rng.randrange(300)) for _ in range(120)] + [(5, None)]
    group = {i: i for i in range(1400)}
    for a, b in links:
        if b is not None and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(got.get(i, i) == g for i, g in group.items())
