"""Streams over the order topic that do not settle: landing the raw records once,
decoding them into typed orders and a quarantine, and counting traffic per minute."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlekit import schemas
from settlekit.operators import orders as O


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def land_requests(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct record (partition, offset) to a Parquet table as it
    arrives, key and value untouched; copies landed twice are dropped by the stream's
    de-duplication state."""
    records = requests.dropDuplicates(["partition", "offset"]).select(*schemas.ENVELOPE.fieldNames())
    w = records.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="3 seconds")
    return w.start()


def decode_stream(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode arriving records into ``<out>/orders`` and put unusable ones (malformed
    or with a negative quantity) into ``<out>/quarantine``, per batch id."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decoded = O.decode(batch).persist()
        decoded.select(*O.DECODE_COLUMNS).write.mode("overwrite").parquet(f"{out}/orders/batch_id={batch_id}")
        bad = decoded.filter(~F.col("valid") | F.col("negative")).select(
            "partition",
            "offset",
            "rid",
            F.when(~F.col("valid"), F.lit(schemas.MALFORMED)).otherwise(F.lit(schemas.INVALID_QUANTITY)).alias("reason"),
        )
        bad.join(batch.select("partition", "offset", "value"), ["partition", "offset"]).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )
        decoded.unpersist()
        batch.unpersist()

    records = requests.dropDuplicates(["partition", "offset"])
    w = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="3 seconds")
    return w.start()


def request_rate_stream(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Records and unreadable messages per minute and partition. No watermark: a late
    record still counts in its minute; the full table is rewritten each batch."""
    decoded = O.decode(requests.dropDuplicates(["partition", "offset"]))
    counts = decoded.groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "partition").agg(
        F.count("*").cast("bigint").alias("records"), F.sum((~F.col("valid")).cast("bigint")).alias("malformed")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = counts.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="3 seconds")
    return w.start()


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finish(q: StreamingQuery) -> None:
    _finish(q)
