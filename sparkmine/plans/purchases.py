"""Purchasing-process jobs: log checks, case durations and cohorts, the directly-follows
process map, the busiest employees and the contrast between slow and fast cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import process as pm
from ..operators import relational as rel
from ..sources.sinks import replace_table
from ..sources.tables import load, table_path


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "purchase_log")


def _events(spark, data_dir):
    return pm.clean_events(read_log(spark, data_dir))


EVENTS_SQL = "SELECT DISTINCT ON (event_id) event_id, case_id, lower(trim(activity)) AS activity, resource, ts FROM purchase_log"
CASES_SQL = f"""SELECT case_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
  epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_us FROM ({EVENTS_SQL}) GROUP BY case_id"""
COHORTS_SQL = f"""
WITH c AS ({CASES_SQL}),
q AS (SELECT quantile_cont(duration_us::DOUBLE, 0.2) AS p20, quantile_cont(duration_us::DOUBLE, 0.8) AS p80 FROM c)
SELECT c.*, CASE WHEN duration_us <= p20 THEN 'short' WHEN duration_us >= p80 THEN 'long' ELSE 'middle' END AS cohort
FROM c, q"""


def case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration of every purchasing case and its cohort: fastest fifth, slowest fifth or middle."""
    return pm.with_cohorts(pm.case_table(_events(spark, data_dir)))


CASE_DURATIONS_SQL = COHORTS_SQL


def process_map(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Directly-follows graph with occurrences, distinct cases, mean wait and the frequent part marked."""
    ev = _events(spark, data_dir)
    n_cases = ev.agg(F.count_distinct("case_id")).scalar()
    t = pm.transitions(ev)
    return (t.groupBy("from_activity", "to_activity")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("case_id").alias("cases"),
                 F.avg(F.col("wait_us").cast("double")).alias("mean_wait_us"))
            .withColumn("frequent", F.col("cases") >= F.lit(share) * n_cases))


TRANSITIONS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
o AS (SELECT case_id, activity, ts, lead(activity) OVER w AS nxt, lead(ts) OVER w AS nts, row_number() OVER w AS pos
      FROM e WINDOW w AS (PARTITION BY case_id ORDER BY ts, event_id))
SELECT case_id, activity AS from_activity, coalesce(nxt, '[end]') AS to_activity,
       CASE WHEN nxt IS NOT NULL THEN epoch_us(nts) - epoch_us(ts) END AS wait_us FROM o
UNION ALL SELECT case_id, '[start]', activity, NULL FROM o WHERE pos = 1"""

PROCESS_MAP_SQL = f"""
WITH t AS ({TRANSITIONS_SQL})
SELECT from_activity, to_activity, count(*) AS transitions, count(DISTINCT case_id) AS cases,
       avg(wait_us::DOUBLE) AS mean_wait_us,
       count(DISTINCT case_id) >= 0.05 * (SELECT count(DISTINCT case_id) FROM purchase_log) AS frequent
FROM t GROUP BY ALL
"""


def cohort_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities and transitions whose presence separates slow cases from fast ones."""
    ev = _events(spark, data_dir)
    cohorts = pm.with_cohorts(pm.case_table(ev)).select("case_id", "cohort").filter(F.col("cohort") != "middle")
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"))
    n_short = sizes.filter(F.col("cohort") == "short").select("n").scalar()
    n_long = sizes.filter(F.col("cohort") == "long").select("n").scalar()
    t = pm.transitions(ev)
    items = (ev.select("case_id", F.lit("activity").alias("kind"), F.col("activity").alias("item"))
             .unionByName(t.filter((F.col("from_activity") != pm.START) & (F.col("to_activity") != pm.END))
                          .select("case_id", F.lit("transition").alias("kind"),
                                  F.concat_ws(" -> ", "from_activity", "to_activity").alias("item")))
             .distinct())
    per = (items.join(cohorts, "case_id").groupBy("kind", "item")
           .agg(F.count_if(F.col("cohort") == "short").alias("s"), F.count_if(F.col("cohort") == "long").alias("l")))
    sshort = F.coalesce(F.try_divide(F.col("s").cast("double"), n_short.cast("double")), F.lit(0.0))
    slong = F.coalesce(F.try_divide(F.col("l").cast("double"), n_long.cast("double")), F.lit(0.0))
    return per.select("kind", "item", sshort.alias("share_short"), slong.alias("share_long"),
                      (slong - sshort).alias("difference"))


COHORT_CONTRAST_SQL = f"""
WITH e AS ({EVENTS_SQL}), c AS ({COHORTS_SQL}), t AS ({TRANSITIONS_SQL}),
k AS (SELECT case_id, cohort FROM c WHERE cohort <> 'middle'),
i AS (SELECT DISTINCT case_id, 'activity' AS kind, activity AS item FROM e
      UNION SELECT DISTINCT case_id, 'transition', from_activity || ' -> ' || to_activity FROM t
      WHERE from_activity <> '[start]' AND to_activity <> '[end]'),
p AS (SELECT kind, item, count(*) FILTER (WHERE cohort = 'short') AS s, count(*) FILTER (WHERE cohort = 'long') AS l
      FROM i JOIN k USING (case_id) GROUP BY ALL),
n AS (SELECT count(*) FILTER (WHERE cohort = 'short') AS ns, count(*) FILTER (WHERE cohort = 'long') AS nl FROM k)
SELECT kind, item, coalesce(s / nullif(ns, 0), 0.0) AS share_short, coalesce(l / nullif(nl, 0), 0.0) AS share_long,
       coalesce(l / nullif(nl, 0), 0.0) - coalesce(s / nullif(ns, 0), 0.0) AS difference FROM p, n
"""


def busiest_resources(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three busiest employees, their activity mix and the median duration of the cases they work on."""
    ev = _events(spark, data_dir)
    cases = pm.case_table(ev).select("case_id", "duration_us")
    staffed = ev.filter(F.col("resource").isNotNull())
    top = (staffed.groupBy("resource").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("case_id").alias("cases"))
           .orderBy(F.col("events").desc(), F.col("resource")).limit(k))
    mine = staffed.join(F.broadcast(top.select("resource")), "resource")
    mix = (mine.groupBy("resource", "activity").agg(F.count(F.lit(1)).alias("c"))
           .groupBy("resource").agg(F.map_from_entries(F.collect_list(F.struct("activity", "c"))).alias("activities")))
    med = (mine.select("resource", "case_id").distinct().join(cases, "case_id")
           .groupBy("resource").agg(F.percentile(F.col("duration_us").cast("double"), F.lit(0.5)).alias("median_case_us")))
    return top.join(mix, "resource").join(med, "resource").select("resource", "events", "cases", "activities",
                                                                  "median_case_us")


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every case from the log read as a stream: progress, latest activity and quote revisions,
    which make cases slow.  Rerunning reads only what has arrived since."""
    from ..streaming.files import stream_folders
    from ..streaming.purchases import update_case_status
    out, progress = stream_folders(spark, data_dir, "purchase_case_status")
    return update_case_status(spark, table_path(data_dir, "purchase_log"), out, progress)


STREAM_CASE_STATUS_SQL = f"""
SELECT case_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(activity, (ts, event_id)) AS last_activity,
       count(*) FILTER (WHERE activity = 'revise quote request') AS quote_revisions
FROM ({EVENTS_SQL}) GROUP BY case_id
"""


def log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts for the purchasing log, written as a check table."""
    log = read_log(spark, data_dir)
    norm = F.lower(F.trim(F.col("activity")))
    spell = (log.groupBy(norm.alias("norm"), F.col("activity")).agg(F.count(F.lit(1)).alias("c"))
             .groupBy("norm").agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("activity"))).alias("b"))
             .select("norm", F.col("b.activity").alias("canonical")))
    ev = log.dropDuplicates(["event_id"])
    tied = (ev.groupBy("case_id", "ts").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1)
            .agg(F.sum("c")).scalar())
    one = ev.groupBy("case_id").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") == 1).agg(F.count(F.lit(1))).scalar()
    variants = log.withColumn("norm", norm).join(spell, "norm", "left")
    checks = {
        "rows": F.count(F.lit(1)),
        "repeated_event_id": F.count(F.lit(1)) - F.count_distinct("event_id"),
        "null_resource": F.count_if(F.col("resource").isNull()),
        "activity_variant": F.count_if(F.col("activity") != F.col("canonical")),
        "tied_ts": F.coalesce(tied, F.lit(0)),
        "one_event_cases": one,
    }
    return replace_table(rel.check_table(variants, checks), "purchase_log_checks")


LOG_CHECKS_SQL = f"""
WITH sp AS (SELECT lower(trim(activity)) AS norm, activity, count(*) AS c FROM purchase_log GROUP BY ALL),
can AS (SELECT norm, arg_min(activity, (-c, activity)) AS canonical FROM sp GROUP BY norm),
e AS (SELECT DISTINCT ON (event_id) * FROM purchase_log)
SELECT 'rows' AS "check", count(*) AS violations FROM purchase_log
UNION ALL SELECT 'repeated_event_id', count(*) - count(DISTINCT event_id) FROM purchase_log
UNION ALL SELECT 'null_resource', count(*) FILTER (WHERE resource IS NULL) FROM purchase_log
UNION ALL SELECT 'activity_variant', count(*) FILTER (WHERE activity <> canonical)
  FROM purchase_log JOIN can ON lower(trim(purchase_log.activity)) = can.norm
UNION ALL SELECT 'tied_ts', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM e GROUP BY case_id, ts HAVING count(*) > 1)
UNION ALL SELECT 'one_event_cases', count(*) FROM (SELECT case_id FROM e GROUP BY case_id HAVING count(*) = 1)
"""


BUSIEST_RESOURCES_SQL = f"""
WITH e AS ({EVENTS_SQL}), c AS ({CASES_SQL}),
s AS (SELECT * FROM e WHERE resource IS NOT NULL),
top AS (SELECT resource, count(*) AS events, count(DISTINCT case_id) AS cases FROM s GROUP BY 1
        ORDER BY events DESC, resource LIMIT 3),
mix AS (SELECT resource, map_from_entries(list(struct_pack(k := activity, v := n))) AS activities
        FROM (SELECT resource, activity, count(*) AS n FROM s WHERE resource IN (SELECT resource FROM top) GROUP BY ALL)
        GROUP BY resource),
med AS (SELECT resource, quantile_cont(duration_us::DOUBLE, 0.5) AS median_case_us
        FROM (SELECT DISTINCT resource, case_id FROM s WHERE resource IN (SELECT resource FROM top)) JOIN c USING (case_id)
        GROUP BY resource)
SELECT resource, events, cases, activities, median_case_us FROM top JOIN mix USING (resource) JOIN med USING (resource)
"""


SQL_CHECKS = [
    (case_durations, CASE_DURATIONS_SQL),
    (process_map, PROCESS_MAP_SQL),
    (cohort_contrast, COHORT_CONTRAST_SQL),
    (busiest_resources, BUSIEST_RESOURCES_SQL),
    (log_checks, LOG_CHECKS_SQL),
    (stream_case_status, STREAM_CASE_STATUS_SQL),
]
