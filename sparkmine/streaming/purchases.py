"""The purchasing log as a stream: a status table of all cases that stays current while events arrive.

The state of a case never expires, because an event counts however late it arrives.  It holds the event ids seen
and one row for each case.  Every micro-batch stores the new status of the cases it touched under its batch id, so a batch
that is repeated after a stop overwrites its own rows.  The newest row of a case is its status.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import PURCHASE_SCHEMA
from .files import file_stream

REVISION = "revise quote request"
STATUS = "case_id string, events long, first_ts timestamp, last_ts timestamp, last_activity string, quote_revisions long, batch int"


def update_case_status(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Read the events that have arrived since the last run, then return the status of every case.

    (case_id, events, first_ts, last_ts, last_activity, quote_revisions): repeated events count once; activities are
    trimmed and in lower case; ``last_activity`` is that of the last event by (ts, event_id).
    """
    events = file_stream(spark, PURCHASE_SCHEMA, source, max_files).dropDuplicates(["event_id"]).withColumn("activity", F.lower(F.trim("activity")))
    status = events.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max_by("activity", F.struct("ts", "event_id")).alias("last_activity"), F.count_if(F.col("activity") == REVISION).alias("quote_revisions"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch}"))

    run = status.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run.awaitTermination()
    return case_status(spark, out)


def case_status(spark: SparkSession, out: str) -> DataFrame:
    """The status of every case as far as the stream has stored it.  Can be read while the stream runs."""
    rows = spark.read.schema(STATUS).parquet(out)
    columns = [c for c in rows.columns if c not in ("case_id", "batch")]
    return rows.groupBy("case_id").agg(F.max_by(F.struct(*columns), "batch").alias("now")).select("case_id", "now.*")
