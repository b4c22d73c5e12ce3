"""Firewall-log streams: exactly-once deduplicated ingest, and event-time port windows
with a lateness bound.

Both read the log with its declared schema as a file stream.  Restarting from the same
checkpoint resumes where the last committed micro-batch ended: the file sink and the
per-batch outputs are keyed by batch id, so a replayed batch overwrites rather than
duplicates its output.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import epoch_day
from ..session import cut_lineage
from ..sources.tables import FIREWALL_SCHEMA
from .files import file_stream

TEN_MIN_US = 600 * 1000000
HOUR_US = 3600 * 1000000


def ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None,
           dedupe_window: str = "48 hours") -> DataFrame:
    """Deduplicated log table: one row per seq_no, appended to Parquet partitioned by day of receipt.

    Re-delivered copies are identical, so (seq_no, received_at) identifies a record; the
    watermark on received_at bounds the deduplication state.  Runs until the available
    input is consumed and returns the table.
    """
    s = (file_stream(spark, FIREWALL_SCHEMA, source, max_files)
         .withWatermark("received_at", dedupe_window)
         .dropDuplicates(["seq_no", "received_at"])
         .withColumn("day", epoch_day("received_at")))
    q = (s.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .partitionBy("day").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink).select(*FIREWALL_SCHEMA.fieldNames())


def _prefix_max_before(df: DataFrame, order: list[str], value: str, partitions: int) -> DataFrame:
    """Adds ``_before``: the maximum of ``value`` over rows strictly earlier in ``order``.

    Rows are range-partitioned on the order; a window inside each range gives the local
    running maximum, and the maxima of earlier ranges (one row per range) complete it.
    """
    # Materialised once: range boundaries are sampled from the input, so two evaluations could disagree.
    ranged = df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id()).transform(cut_lineage)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(w))
    pmax = local.groupBy("_pid").agg(F.max(value).alias("_pm"))
    earlier = pmax.withColumn("_prev", F.max("_pm").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    return (local.join(earlier.select("_pid", "_prev"), "_pid")
            .withColumn("_before", F.greatest("_local", "_prev")).drop("_pid", "_local", "_prev"))


def port_windows(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                 lateness_us: int = 2 * HOUR_US, partitions: int = 8) -> DataFrame:
    """Sessions and bytes per destination port in 10-minute tumbling windows of session_end.

    A row counts if its session_end is at most ``lateness_us`` before the largest
    session_end among rows received before it (carried across micro-batches).  Each
    micro-batch writes its partial window sums and its running maximum under its batch
    id, so a replayed batch overwrites its own output; the result sums the partials of
    every committed batch.
    """
    parts = os.path.join(out, "partials")
    marks = os.path.join(out, "marks")

    def process(batch: DataFrame, batch_id: int):
        sp = batch.sparkSession
        prev = None
        if batch_id > 0:
            prev = sp.read.parquet(marks).filter(F.col("batch_id") < batch_id).agg(F.max("max_end")).first()[0]
        rows = batch.select("seq_no", "received_at", "session_end", "destination_port", "bytes")
        with_before = _prefix_max_before(rows, ["received_at", "seq_no"], "session_end", partitions)
        before = F.greatest(F.col("_before"), F.lit(prev).cast("timestamp")) if prev is not None else F.col("_before")
        lateness = F.unix_micros(before) - F.unix_micros("session_end")
        kept = with_before.filter(F.coalesce(lateness <= lateness_us, F.lit(True)))
        start = F.timestamp_micros(F.floor(F.unix_micros("session_end") / TEN_MIN_US) * TEN_MIN_US)
        partial = (kept.groupBy(start.alias("window_start"), "destination_port")
                   .agg(F.count(F.lit(1)).alias("sessions"), F.sum("bytes").alias("bytes"))
                   .withColumn("batch_id", F.lit(batch_id)))
        partial.write.mode("overwrite").parquet(os.path.join(parts, f"batch_id={batch_id}"))
        top = rows.agg(F.max("session_end")).first()[0]
        best = max([t for t in (top, prev) if t is not None], default=None)
        sp.createDataFrame([(batch_id, best)], "batch_id long, max_end timestamp").write.mode("overwrite").parquet(
            os.path.join(marks, f"b={batch_id}"))

    s = (file_stream(spark, FIREWALL_SCHEMA, source, max_files)
         .withWatermark("received_at", "48 hours")
         .dropDuplicates(["seq_no", "received_at"]))
    q = (s.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    try:
        p = spark.read.parquet(parts)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "window_start timestamp, destination_port int, sessions bigint, bytes bigint")
    return (p.groupBy("window_start", "destination_port")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"), F.sum("bytes").cast("bigint").alias("bytes")))
