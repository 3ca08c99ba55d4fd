"""Queries whose answer plain SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from settlekit.plans import topic
from settlekit.sources import commodity, ledger
from settlekit.sources.tables import load_inputs

CASES = [
    ("commodity_scan", commodity.COMMODITY_SCAN_SQL, lambda i: commodity.commodity_scan(i.commodity)),
    ("last_result_id", ledger.LAST_RESULT_ID_SQL, lambda i: ledger.last_result_id(i.ledger)),
    ("arrival_sequence", topic.ARRIVAL_SEQUENCE_SQL, lambda i: topic.arrival_sequence(i.requests)),
]


@pytest.mark.parametrize("name,sql,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_dir, name, sql, query, sample):
    folder = f"{data_dir}/{sample}"
    con = duckdb.connect()
    for t in ("requests", "commodity", "ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expect = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in query(load_inputs(spark, folder)).collect())
    assert got == expect
