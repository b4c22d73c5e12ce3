"""Process mining on event logs (case, activity, timestamp, resource).

A case's events are ordered by (ts, event_id).  Directly-follows pairs come from numbering
each case's events with range-partitioned positions and joining every event to the one
at the next position: the join key includes the position, so even a case holding a large
share of the log spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import global_positions

START, END = "[start]", "[end]"


def clean_events(log: DataFrame) -> DataFrame:
    """One row per event_id (re-delivered copies are identical), activity trimmed and lower-cased."""
    return (log.dropDuplicates(["event_id"])
            .withColumn("activity", F.lower(F.trim(F.col("activity")))))


def case_table(events: DataFrame) -> DataFrame:
    """Per case: event count, first and last timestamp and duration in microseconds."""
    return events.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("duration_us"))


def with_cohorts(cases: DataFrame, low: float = 0.2, high: float = 0.8) -> DataFrame:
    """Cohort 'short' (duration <= p20), 'long' (>= p80) or 'middle'; the cut points are scalar subqueries."""
    qs = cases.agg(F.percentile(F.col("duration_us").cast("double"), F.array(F.lit(low), F.lit(high))).alias("q"))
    p_lo, p_hi = qs.select(F.col("q")[0]).scalar(), qs.select(F.col("q")[1]).scalar()
    d = F.col("duration_us")
    return cases.withColumn("cohort", F.when(d <= p_lo, "short").when(d >= p_hi, "long").otherwise("middle"))


def transitions(events: DataFrame) -> DataFrame:
    """Directly-follows pairs of every case, with '[start]' and '[end]' pseudo-activities.

    Returns (case_id, from_activity, to_activity, wait_us), wait NULL for start and end rows.
    """
    numbered = global_positions(events.select("case_id", "event_id", "activity", "ts"),
                                [F.col("ts"), F.col("event_id")], "pos", by=["case_id"])
    after = numbered.select("case_id", (F.col("pos") - 1).alias("pos"), F.col("activity").alias("nxt"),
                            F.col("ts").alias("nts"))
    e = numbered.join(after, ["case_id", "pos"], "left")
    inner = e.select("case_id", F.col("activity").alias("from_activity"),
                     F.coalesce(F.col("nxt"), F.lit(END)).alias("to_activity"),
                     F.when(F.col("nxt").isNotNull(), F.unix_micros("nts") - F.unix_micros("ts")).alias("wait_us"))
    start = e.filter(F.col("pos") == 1).select("case_id", F.lit(START).alias("from_activity"),
                                               F.col("activity").alias("to_activity"),
                                               F.lit(None).cast("bigint").alias("wait_us"))
    return inner.unionByName(start)
