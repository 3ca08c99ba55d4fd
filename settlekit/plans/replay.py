"""Settling orders again: after a rate outage, after mending their text, or without double charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import cut_lineage
from settlekit.operators import orders as O
from settlekit.operators.marks import marked, pack_set
from settlekit.plans.billing import double_charges
from settlekit.plans.settle import OUTCOME_COLUMNS, Settlement, settle_records
from settlekit.sources import rates as R


def replay_outage(s: Settlement, rate_documents: DataFrame) -> Settlement:
    """Settles the records of ``s`` that ended with rates_unavailable once more, in their
    old order, each with the first usable rates after its arrival.

    They meet the stock and totals that ``s`` left, and result ids continue after its own.
    Records without later rates stay errors."""
    failed = s.outcomes.filter(F.col("reason") == schemas.RATES_UNAVAILABLE).select("seq")
    records = marked(s.records, pack_set(failed, "failed")).filter("failed").drop("failed", "valid_from", "usable", "init_rate", *R.RATE_COLUMNS)
    records = cut_lineage(R.with_buyer_rate(R.next_usable(records, rate_documents)), "replayed-records")
    return _settle_after(s, records)


def _settle_after(s: Settlement, records: DataFrame) -> Settlement:
    """Settles ``records`` against the stock and totals that ``s`` left, with result ids after its own."""
    last_id = s.outcomes.agg(F.max("result_id")).first()[0] or s.last_id
    totals = s.totals().select("initiator", F.col("total").cast("string").alias("amount"))
    return settle_records(records, cut_lineage(s.inventory().drop("changed"), "stock-left"), last_id, cut_lineage(totals, "totals-left"))


def replay_outcomes(replayed: Settlement) -> DataFrame:
    """One row per replayed record, with the time from which the rates it used applied."""
    used = replayed.records.select("seq", "valid_from")
    columns = [*OUTCOME_COLUMNS[:3], "valid_from", *OUTCOME_COLUMNS[3:]]
    return replayed.outcomes.join(used, "seq").select(*columns)


def settle_mended(s: Settlement, requests: DataFrame, rate_documents: DataFrame) -> Settlement:
    """Settles the failed records of ``s`` that stray white space or letter case made unusable.

    Their messages are read once more with such faults removed; records that are valid now,
    and weren't before or had another currency code, meet what ``s`` left."""
    failed = s.outcomes.filter(F.col("reason").isin(schemas.MALFORMED, schemas.UNKNOWN_INITIATOR))
    raw = O.with_raw_value(failed.select("seq", "partition", "offset", F.col("rid").alias("key"), "timestamp", F.col("initiator").alias("_before")), requests)
    before = cut_lineage(raw, "failed-messages")
    read = O.decode(before.drop("_before"), mend=True).filter("valid")
    mended = read.join(before.select("partition", "offset", "_before"), ["partition", "offset"])
    changed = mended.filter(~F.col("initiator").eqNullSafe(F.col("_before"))).select(*read.columns)
    return _settle_after(s, cut_lineage(R.with_buyer_rate(R.as_of(changed, rate_documents)), "mended-records"))


def mended_outcomes(mended: Settlement) -> DataFrame:
    return mended.outcomes.select(*OUTCOME_COLUMNS[:3], "initiator", *OUTCOME_COLUMNS[3:])


def double_charge_impact(s: Settlement) -> DataFrame:
    """Records that would have ended differently if no order had been charged twice.

    All other records are settled again from the same opening stock, and both outcomes
    stand side by side where status or reason differ."""
    repeats = s.records.select("seq", "partition", "offset").join(double_charges(s), ["partition", "offset"], "left_semi")
    rest = marked(s.records, pack_set(repeats, "repeat")).filter("not repeat").drop("repeat")
    without = settle_records(rest, s.catalogue, s.last_id).outcomes
    without = without.select("seq", *[F.col(c).alias(f"{c}_without") for c in ("status", "reason", "paid")])
    differs = (F.col("status") != F.col("status_without")) | ~F.col("reason").eqNullSafe(F.col("reason_without"))
    return s.outcomes.join(without, "seq").filter(differs).select(
        "partition", "offset", "rid", "status", "reason", "status_without", "reason_without", "paid", "paid_without"
    )
