"""One entry point per operator: ``(spark, folder)`` to its full result over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.config import scratch_path
from settlekit.llm import decontamination, jaccard_join, licenses, packing, quality_classifier, quality_rules, secrets, token_files, toxicity


# Text handed to a Python worker at once. Documents differ in length, so a count of rows bounds no memory.
BATCH_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. From here on the session hands texts to Python in batches of ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans per document; the digest covers the known shapes only."""
    spans = secrets.scan_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return spans.select(
        "doc_id",
        count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_classification(spark: SparkSession, folder: str) -> DataFrame:
    return quality_classifier.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in the shared work folder and reads them back."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files, tokenizer_file())
    return token_files.read_token_digests(spark, files)


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.find_licenses(table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_join.link_documents(table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.apply_quality_rules(table(spark, folder, "documents"))
