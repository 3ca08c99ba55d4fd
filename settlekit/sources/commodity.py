"""The commodity catalogue: stock, unit price and price currency per commodity id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas

# The answer of commodity_scan stated in plain SQL (DuckDB dialect, input tables as views).
COMMODITY_SCAN_SQL = """
SELECT id, coalesce(price, 0)::DECIMAL(12,2) AS price, currency, coalesce(inventory, 0)::BIGINT AS inventory
FROM commodity
"""


def commodity_scan(commodity: DataFrame) -> DataFrame:
    """Catalogue rows as settlement reads them: a missing price or stock reads as zero,
    negative stock is kept and the currency is kept exactly as given."""
    return commodity.select(
        "id",
        F.coalesce(F.col("price"), F.lit(0).cast(schemas.PRICE)).cast(schemas.PRICE).alias("price"),
        "currency",
        F.coalesce(F.col("inventory"), F.lit(0).cast("bigint")).alias("inventory"),
    )


def catalogue_anomalies(commodity: DataFrame) -> DataFrame:
    """Rows whose price, currency or stock will be read in a surprising way, with the
    list of issues in a fixed order."""
    checks = [
        ("null_price", F.col("price").isNull()),
        ("zero_price", F.col("price") == 0),
        ("null_currency", F.col("currency").isNull()),
        ("unknown_currency", F.col("currency").isNotNull() & ~F.col("currency").isin(*schemas.KNOWN_CODES)),
        ("null_inventory", F.col("inventory").isNull()),
        ("negative_inventory", F.col("inventory") < 0),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return commodity.select("id", issues.alias("issues")).filter(F.size("issues") > 0)
