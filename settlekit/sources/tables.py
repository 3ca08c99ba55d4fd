"""Batch readers for the settlement inputs, each projecting its declared columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The landed order topic with the fixed envelope schema."""
    return _read(spark, path, schemas.ENVELOPE)


def read_commodity(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.COMMODITY)


def read_rate_documents(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.RATE_DOCUMENTS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LEDGER)


def read_opening_totals(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.OPENING_TOTALS)


@dataclass(frozen=True)
class Inputs:
    """The five input tables of one settlement run."""

    requests: DataFrame
    commodity: DataFrame
    rate_documents: DataFrame
    ledger: DataFrame
    opening_totals: DataFrame


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read ``<folder>/<table>.parquet`` for each input table."""
    folder = folder.rstrip("/")
    return Inputs(
        requests=read_requests(spark, f"{folder}/requests.parquet"),
        commodity=read_commodity(spark, f"{folder}/commodity.parquet"),
        rate_documents=read_rate_documents(spark, f"{folder}/rate_documents.parquet"),
        ledger=read_ledger(spark, f"{folder}/ledger.parquet"),
        opening_totals=read_opening_totals(spark, f"{folder}/opening_totals.parquet"),
    )
