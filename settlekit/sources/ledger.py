"""The existing result ledger and the stored per-currency totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit import schemas

# The answer of last_result_id stated in plain SQL (DuckDB dialect, input tables as views).
LAST_RESULT_ID_SQL = """
SELECT coalesce(max(coalesce(TRY_CAST(nullif(regexp_extract(id, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)), 0)::BIGINT AS last_id
FROM ledger
"""

# Leading integer of an id: optional white space, optional sign, digits.
_LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"


def id_value(text: Column) -> Column:
    """The integer an id's text begins with after leading white space; anything after
    the digits (a fraction, other text) is ignored; text not starting so reads as 0."""
    digits = F.regexp_extract(text, _LEADING_INTEGER, 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0).cast("bigint"))


def last_result_id(ledger: DataFrame) -> DataFrame:
    """One row: the largest result id in the ledger, 0 when it is empty."""
    return ledger.agg(F.coalesce(F.max(id_value(F.col("id"))), F.lit(0).cast("bigint")).alias("last_id"))


def ledger_id_anomalies(ledger: DataFrame) -> DataFrame:
    """Ledger id texts that repeat or are not clean integers, with what they read as."""
    per_id = ledger.groupBy("id").agg(F.count("*").alias("rows"))
    t = F.col("id")
    inner = F.regexp_replace(t, r"^\s+|\s+$", "")
    unsigned = F.regexp_replace(inner, r"^[+-]", "")
    checks = [
        ("repeated", F.col("rows") > 1),
        ("padded", t != inner),
        ("leading_zero", F.regexp_extract(inner, r"^[+-]?([0-9]+)", 1).rlike(r"^0[0-9]")),
        ("fraction", inner.rlike(r"^[+-]?[0-9]+\.")),
        ("not_numeric", ~unsigned.rlike(r"^[0-9]")),
    ]
    issues = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return per_id.select(
        "id", F.col("rows").cast("bigint"), issues.alias("issues"), id_value(t).alias("value")
    ).filter(F.size("issues") > 0)


def ledger_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("initiator", "success").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.sum("paid").cast("double").alias("paid_total"),
        F.count_distinct("user_id").cast("bigint").alias("distinct_users"),
    )


def opening_amounts(opening_totals: DataFrame) -> DataFrame:
    """Stored totals as exact cents: decimal text (plain or E notation) rounded half
    away from zero; a null or unreadable amount reads as 0."""
    return opening_totals.select(
        "initiator",
        F.coalesce(F.col("amount").try_cast(schemas.TOTAL), F.lit(0).cast(schemas.TOTAL)).alias("opening"),
    )


def ledger_totals_check(ledger: DataFrame, opening_totals: DataFrame) -> DataFrame:
    """Stored totals next to the sum of accepted payments already in the ledger."""
    stored = opening_amounts(opening_totals).withColumnRenamed("opening", "stored")
    paid = ledger.filter(F.col("success") == 1).groupBy("initiator").agg(F.sum("paid").alias("ledger_paid"))
    both = stored.join(paid, "initiator", "full_outer")
    ledger_paid = F.coalesce(F.col("ledger_paid"), F.lit(0.0)).cast("double")
    return both.select(
        "initiator",
        F.col("stored").cast(schemas.TOTAL).alias("stored"),
        ledger_paid.alias("ledger_paid"),
        F.when(F.col("stored").isNotNull(), F.col("stored").cast("double") - ledger_paid).alias("difference"),
    )
