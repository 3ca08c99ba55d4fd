"""Training rows for classifiers: a fixed fold of the labelled documents, bounded in number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# A classifier here has few parameters; more rows than these change it little.
MAX_TRAINING_DOCS = 20_000


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``docs`` with a column ``label`` for at most ``limit`` labelled rows outside the held-out fold.

    The labelled rows are chosen by a hash of their id, so the choice does not depend on
    their order; being bounded, they are broadcast and the texts are not shuffled."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.filter(~held_out(F.col("labelled_id"))).orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(limit)
    return docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
