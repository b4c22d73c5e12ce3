"""Firewall-log jobs: typed load, port rankings, shares, quantiles, data checks,
daily and hourly traffic series, and rank tests between firewall actions.

Every job reads the log with its declared schema.  The log is sharded by the
reader's file splits; each aggregation is partial (map-side) before its shuffle,
so a hot destination port (443 holds about a tenth of all sessions) only ever
contributes one partial row per task to the exchange.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import epoch_day, quantile, utc_floor
from ..operators import evaluation as ev
from ..operators import relational as rel
from ..sources.sinks import read_delimited, replace_table, write_delimited
from ..sources.tables import FIREWALL_SCHEMA, load

ACTIONS = ["allow", "deny", "drop", "reset-both"]
PORT_COLUMNS = ["source_port", "destination_port", "nat_source_port", "nat_destination_port"]
HOUR_US = 3600 * 1000000


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log, typed by its declared 15-column schema."""
    return load(spark, data_dir, "firewall_log", FIREWALL_SCHEMA)


def load_log_table(spark: SparkSession, data_dir: str, table: str = "firewall_log") -> DataFrame:
    """Create the typed log table from the raw log, replacing earlier contents."""
    return replace_table(read_log(spark, data_dir), table)


def top_allowed_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three destination ports with most allowed sessions, their count and mean elapsed time."""
    log = load_log_table(spark, data_dir)
    return rel.top_groups(
        log.filter(F.col("action") == "allow"), "destination_port", 3,
        [F.col("requests").desc(), F.col("destination_port").asc()],
        requests=F.count(F.lit(1)), avg_elapsed=F.avg(F.col("elapsed_time").cast("double")),
    )


TOP_ALLOWED_PORTS_SQL = """
SELECT destination_port, count(*) AS requests, avg(CAST(elapsed_time AS DOUBLE)) AS avg_elapsed
FROM firewall_log WHERE action = 'allow'
GROUP BY destination_port ORDER BY requests DESC, destination_port ASC LIMIT 3
"""


def https_busiest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest source port towards 443, then its maximum bytes sent and bytes per packet over all its sessions.

    The busiest port is a one-row top-1 result, broadcast into a semi join, so the
    second pass over the log reads only that port's sessions.  The result is stored
    as a comma-separated folder and read back with its schema.
    """
    log = read_log(spark, data_dir)
    top = rel.busiest_key(log.filter(F.col("destination_port") == 443), "source_port")
    rows = rel.rows_of_keys(log, top, "source_port")
    out = rows.groupBy("source_port").agg(
        F.max("bytes_sent").alias("max_bytes_sent"),
        F.try_divide(F.sum("bytes_sent").cast("double"), F.sum("packets").cast("double")).alias("bytes_per_packet"),
    )
    path = write_delimited(out, "firewall_https_busiest_source")
    return read_delimited(spark, path, "source_port int, max_bytes_sent bigint, bytes_per_packet double")


HTTPS_BUSIEST_SOURCE_SQL = """
WITH top AS (
  SELECT source_port FROM firewall_log WHERE destination_port = 443
  GROUP BY source_port ORDER BY count(*) DESC, source_port ASC LIMIT 1)
SELECT source_port, max(bytes_sent) AS max_bytes_sent,
       CASE WHEN sum(packets) = 0 THEN NULL ELSE CAST(sum(bytes_sent) AS DOUBLE) / CAST(sum(packets) AS DOUBLE) END
         AS bytes_per_packet
FROM firewall_log WHERE source_port IN (SELECT source_port FROM top) GROUP BY source_port
"""


def port_action_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination port by action counts, with row totals and a final totals row."""
    return rel.crosstab_counts(read_log(spark, data_dir), "destination_port", "action",
                               ACTIONS, ["allow", "deny", "drop", "reset_both"])


PORT_ACTION_CROSSTAB_SQL = """
WITH per AS (
  SELECT destination_port,
         count(*) FILTER (WHERE action = 'allow') AS allow,
         count(*) FILTER (WHERE action = 'deny') AS deny,
         count(*) FILTER (WHERE action = 'drop') AS "drop",
         count(*) FILTER (WHERE action = 'reset-both') AS reset_both,
         count(*) AS total
  FROM firewall_log GROUP BY destination_port)
SELECT * FROM per
UNION ALL
SELECT NULL, sum(allow)::BIGINT, sum(deny)::BIGINT, sum("drop")::BIGINT, sum(reset_both)::BIGINT, sum(total)::BIGINT FROM per
"""


def action_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each action within its destination port and over the whole log."""
    return rel.shares(read_log(spark, data_dir), "destination_port", "action")


ACTION_SHARES_SQL = """
SELECT destination_port, action, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY destination_port) AS share_in_port,
       count(*) / (SELECT count(*) FROM firewall_log) AS share_overall
FROM firewall_log GROUP BY destination_port, action
"""


def busy_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination ports with more than twice the mean number of sessions per port."""
    per = read_log(spark, data_dir).groupBy("destination_port").agg(F.count(F.lit(1)).alias("n"))
    mean_n = per.agg(F.avg(F.col("n").cast("double"))).scalar()
    return per.filter(F.col("n") > 2 * mean_n).select("destination_port", "n", mean_n.alias("mean_n"))


BUSY_PORTS_SQL = """
WITH per AS (SELECT destination_port, count(*) AS n FROM firewall_log GROUP BY destination_port)
SELECT destination_port, n, (SELECT avg(n) FROM per) AS mean_n FROM per WHERE n > 2 * (SELECT avg(n) FROM per)
"""


def distinct_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct source ports per destination port, with the exact row count.

    The sketch is merged map-side, so each task ships one fixed-size register array per port.
    """
    return (read_log(spark, data_dir).groupBy("destination_port")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("source_port", 0.01).alias("_est"))
            .select("destination_port", "rows", F.least(F.col("_est"), F.col("rows")).alias("distinct_sources")))


def elapsed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR and 90th percentile of elapsed time per action (exact, interpolated)."""
    out = read_log(spark, data_dir).groupBy("action").agg(
        F.count(F.lit(1)).alias("n"),
        quantile("elapsed_time", 0.25).alias("q1"),
        quantile("elapsed_time", 0.5).alias("median"),
        quantile("elapsed_time", 0.75).alias("q3"),
        quantile("elapsed_time", 0.9).alias("p90"),
    )
    return out.select("action", "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), "p90")


ELAPSED_QUANTILES_SQL = """
SELECT action, count(*) AS n,
  quantile_cont(elapsed_time::DOUBLE, 0.25) AS q1, quantile_cont(elapsed_time::DOUBLE, 0.5) AS median,
  quantile_cont(elapsed_time::DOUBLE, 0.75) AS q3,
  quantile_cont(elapsed_time::DOUBLE, 0.75) - quantile_cont(elapsed_time::DOUBLE, 0.25) AS iqr,
  quantile_cont(elapsed_time::DOUBLE, 0.9) AS p90
FROM firewall_log GROUP BY action
"""


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record numbers delivered more than once, with the number of copies and whether they agree."""
    return rel.duplicate_groups(read_log(spark, data_dir), "seq_no")


DUPLICATE_RECORDS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM firewall_log GROUP BY ALL)
SELECT seq_no, sum(c)::BIGINT AS copies, count(*) = 1 AS identical FROM d GROUP BY seq_no HAVING sum(c) > 1
"""


def load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts for the raw log, computed in one aggregate pass and written as a table."""
    log = load_log_table(spark, data_dir)
    c = F.col
    checks = {"rows": F.count(F.lit(1)),
              "repeated_seq_no": F.count(F.lit(1)) - F.count_distinct("seq_no")}
    for name in FIREWALL_SCHEMA.fieldNames():
        checks[f"null_{name}"] = F.count_if(c(name).isNull())
    checks["port_out_of_range"] = F.count_if(F.greatest(*[(c(p) < 0) | (c(p) > 65535) for p in PORT_COLUMNS]))
    checks["port_over_smallint"] = F.count_if(F.greatest(*[c(p) > 32767 for p in PORT_COLUMNS]))
    checks["elapsed_over_smallint"] = F.count_if(c("elapsed_time") > 32767)
    checks["bytes_over_int"] = F.count_if(c("bytes") > 2147483647)
    checks["bytes_mismatch"] = F.count_if(c("bytes") != c("bytes_sent") + c("bytes_received"))
    checks["packets_mismatch"] = F.count_if(c("packets") != c("pkts_sent") + c("pkts_received"))
    checks["late_arrival"] = F.count_if(F.unix_micros(c("received_at")) - F.unix_micros(c("session_end")) > HOUR_US)
    checks["end_after_receipt"] = F.count_if(c("session_end") > c("received_at"))
    return replace_table(rel.check_table(log, checks), "firewall_load_checks")


def _load_checks_sql() -> str:
    conds = [("rows", "true")]
    conds += [(f"null_{n}", f"{n} IS NULL") for n in FIREWALL_SCHEMA.fieldNames()]
    conds += [
        ("port_out_of_range", " OR ".join(f"{p} NOT BETWEEN 0 AND 65535" for p in PORT_COLUMNS)),
        ("port_over_smallint", " OR ".join(f"{p} > 32767" for p in PORT_COLUMNS)),
        ("elapsed_over_smallint", "elapsed_time > 32767"),
        ("bytes_over_int", "bytes > 2147483647"),
        ("bytes_mismatch", "bytes <> bytes_sent + bytes_received"),
        ("packets_mismatch", "packets <> pkts_sent + pkts_received"),
        ("late_arrival", "epoch_us(received_at) - epoch_us(session_end) > 3600000000"),
        ("end_after_receipt", "session_end > received_at"),
    ]
    parts = [f"SELECT '{n}' AS \"check\", count(*) FILTER (WHERE {c}) AS violations FROM firewall_log" for n, c in conds]
    parts.append("SELECT 'repeated_seq_no', count(*) - count(DISTINCT seq_no) FROM firewall_log")
    return "\nUNION ALL\n".join(parts)


LOAD_CHECKS_SQL = _load_checks_sql()


def source_port_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ports seen in allowed sessions against those seen in refused (deny or drop) sessions."""
    log = read_log(spark, data_dir).select(
        "source_port",
        (F.col("action") == "allow").alias("a"),
        F.col("action").isin("deny", "drop").alias("r"))
    flags = (log.filter(F.col("a") | F.col("r")).groupBy("source_port")
             .agg(F.bool_or("a").alias("in_allowed"), F.bool_or("r").alias("in_refused")))
    kind = (F.when(F.col("in_allowed") & F.col("in_refused"), "both")
            .when(F.col("in_allowed"), "allowed_only").otherwise("refused_only"))
    return flags.select("source_port", "in_allowed", "in_refused", kind.alias("kind"))


SOURCE_PORT_SETS_SQL = """
SELECT source_port, bool_or(action = 'allow') AS in_allowed, bool_or(action IN ('deny', 'drop')) AS in_refused,
  CASE WHEN bool_or(action = 'allow') AND bool_or(action IN ('deny', 'drop')) THEN 'both'
       WHEN bool_or(action = 'allow') THEN 'allowed_only' ELSE 'refused_only' END AS kind
FROM firewall_log WHERE action IN ('allow', 'deny', 'drop') GROUP BY source_port
"""


def top_source_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest one percent of source ports, their share of sessions and the running share."""
    log = read_log(spark, data_dir)
    per = log.groupBy("source_port").agg(F.count(F.lit(1)).alias("sessions"))
    counts = per.agg(F.count(F.lit(1)).alias("p"), F.sum("sessions").alias("total")).first()
    keep = int(math.ceil(0.01 * counts["p"])) if counts["p"] else 0
    top = per.orderBy(F.col("sessions").desc(), F.col("source_port").asc()).limit(keep)
    w = Window.orderBy(F.col("sessions").desc(), F.col("source_port").asc())
    share = F.col("sessions") / F.lit(float(counts["total"] or 1))
    return (top.withColumn("rank", F.row_number().over(w))
            .withColumn("share", share)
            .withColumn("cumulative_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source_port", "sessions", "rank", "share", "cumulative_share"))


TOP_SOURCE_FRACTION_SQL = """
WITH per AS (SELECT source_port, count(*) AS sessions FROM firewall_log GROUP BY source_port),
r AS (SELECT *, row_number() OVER (ORDER BY sessions DESC, source_port) AS rank,
             sessions / (SELECT count(*) FROM firewall_log) AS share FROM per)
SELECT source_port, sessions, rank::INTEGER AS rank, share,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r WHERE rank <= ceil(0.01 * (SELECT count(*) FROM per))
"""


def daily_cumulative_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bytes per destination port, running total, day-over-day increase and monotone-growth flag.

    The window runs over the already-aggregated (port, day) rows, a few hundred per
    port at most, so even the hottest port's partition stays small.
    """
    daily = (read_log(spark, data_dir).groupBy("destination_port", epoch_day("session_end").alias("day"))
             .agg(F.sum("bytes").alias("daily_bytes")))
    w = Window.partitionBy("destination_port").orderBy("day")
    port = Window.partitionBy("destination_port")
    inc = F.col("daily_bytes") > F.lag("daily_bytes").over(w)
    return (daily
            .withColumn("cumulative_bytes", F.sum("daily_bytes").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("increased", inc)
            .withColumn("always_increasing", F.coalesce(F.bool_and("increased").over(port), F.lit(True)))
            .select("destination_port", "day", "daily_bytes", "cumulative_bytes", "increased", "always_increasing"))


DAILY_CUMULATIVE_BYTES_SQL = """
WITH d AS (
  SELECT destination_port, DATE '1970-01-01' + CAST(floor(epoch_us(session_end) / 86400000000) AS INTEGER) AS day,
         sum(bytes)::BIGINT AS daily_bytes
  FROM firewall_log GROUP BY ALL),
w AS (
  SELECT *, sum(daily_bytes) OVER (PARTITION BY destination_port ORDER BY day)::BIGINT AS cumulative_bytes,
         daily_bytes > lag(daily_bytes) OVER (PARTITION BY destination_port ORDER BY day) AS increased
  FROM d)
SELECT *, coalesce(bool_and(increased) OVER (PARTITION BY destination_port), true) AS always_increasing FROM w
"""


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step AR(1) forecast of hourly allowed bytes for ports with traffic in at least 90% of hours.

    Hours without allowed traffic are zeros: each qualifying port's series is densified by
    exploding its own hour range, then the lagged pairs are summed into OLS moments.
    """
    log = read_log(spark, data_dir)
    hour = (F.floor(F.unix_micros("session_end") / F.lit(HOUR_US))).cast("bigint")
    span = log.agg(F.min(hour).alias("h0"), F.max(hour).alias("h1"))
    h0, h1 = span.select("h0").scalar(), span.select("h1").scalar()
    n_hours = h1 - h0 + 1
    sparse = (log.filter(F.col("action") == "allow")
              .groupBy("destination_port", hour.alias("h")).agg(F.sum("bytes").cast("double").alias("y")))
    series = (sparse.groupBy("destination_port").agg(F.count_if(F.col("y") > 0).alias("pos"))
              .filter(F.col("pos") >= 0.9 * n_hours).select("destination_port"))
    dense = (series.select("destination_port", F.explode(F.sequence(h0, h1)).alias("h"))
             .join(sparse, ["destination_port", "h"], "left")
             .withColumn("y", F.coalesce(F.col("y"), F.lit(0.0))))
    w = Window.partitionBy("destination_port").orderBy("h")
    pairs = dense.withColumn("x", F.lag("y").over(w)).withColumn("is_last", F.col("h") == h1)
    m = pairs.groupBy("destination_port").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("y").alias("mean_all"),
        F.max(F.when(F.col("is_last"), F.col("y"))).alias("y_last"),
        F.count("x").alias("n"), F.avg("x").alias("mx"),
        F.avg(F.when(F.col("x").isNotNull(), F.col("y"))).alias("my"),
        F.covar_pop("x", "y").alias("sxy"), F.var_pop("x").alias("sxx"),
    )
    b = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    a = F.when(F.col("sxx") > 0, F.col("my") - F.col("b") * F.col("mx")).otherwise(F.col("mean_all"))
    fitted = m.withColumn("b", b).withColumn("a", a)
    err = (pairs.filter(F.col("x").isNotNull()).join(fitted.select("destination_port", "a", "b"), "destination_port")
           .groupBy("destination_port")
           .agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("a") - F.col("b") * F.col("x"), 2))).alias("rmse")))
    return (fitted.join(err, "destination_port", "left")
            .select("destination_port", "hours", "a", "b",
                    (F.col("a") + F.col("b") * F.col("y_last")).alias("forecast"), "rmse"))


def daily_action_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in score table: mean elapsed time per (UTC day, action), on days where all four actions occur."""
    log = read_log(spark, data_dir)
    scores = (log.filter(F.col("action").isin(*ACTIONS))
              .groupBy(epoch_day("session_end").alias("day"), "action")
              .agg(F.avg(F.col("elapsed_time").cast("double")).alias("score")))
    full = scores.groupBy("day").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") == len(ACTIONS)).select("day")
    return scores.join(full, "day", "left_semi")


def action_scores_friedman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friedman rank test of the four actions over days."""
    return ev.friedman(daily_action_scores(spark, data_dir), "day", "action", "score")


def action_scores_wilcoxon(spark: SparkSession, data_dir: str, a: str = "allow", b: str = "deny") -> DataFrame:
    """Signed-rank comparison of two actions on relative daily differences (a - b) / a."""
    s = daily_action_scores(spark, data_dir)
    pair = (s.filter(F.col("action") == a).select("day", F.col("score").alias("a"))
            .join(s.filter(F.col("action") == b).select("day", F.col("score").alias("b")), "day")
            .filter(F.col("a") != 0)
            .select(F.lit(1).alias("_pair"), ((F.col("a") - F.col("b")) / F.col("a")).alias("d")))
    return ev.signed_rank(pair, ["_pair"]).select("n", "r_plus", "r_minus", "p_value")


def action_scores_pairwise_holm(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairwise signed-rank tests between actions on raw daily differences, Holm-adjusted."""
    s = daily_action_scores(spark, data_dir)
    left = s.select("day", F.col("action").alias("method_a"), F.col("score").alias("sa"))
    right = s.select("day", F.col("action").alias("method_b"), F.col("score").alias("sb"))
    diffs = (left.join(right, "day").filter(F.col("method_a") < F.col("method_b"))
             .select("method_a", "method_b", (F.col("sa") - F.col("sb")).alias("d")))
    tests = ev.signed_rank(diffs, ["method_a", "method_b"]).select("method_a", "method_b", "n",
                                                                     F.col("p_value").alias("p_raw"))
    return ev.holm(tests, "p_raw", "p_holm").select("method_a", "method_b", "n", "p_raw", "p_holm")


# Jobs paired with the SQL that states their result, used by the test suite.
SQL_CHECKS = [
    (top_allowed_ports, TOP_ALLOWED_PORTS_SQL),
    (https_busiest_source, HTTPS_BUSIEST_SOURCE_SQL),
    (port_action_crosstab, PORT_ACTION_CROSSTAB_SQL),
    (action_shares, ACTION_SHARES_SQL),
    (busy_ports, BUSY_PORTS_SQL),
    (elapsed_quantiles, ELAPSED_QUANTILES_SQL),
    (duplicate_records, DUPLICATE_RECORDS_SQL),
    (load_checks, LOAD_CHECKS_SQL),
    (daily_cumulative_bytes, DAILY_CUMULATIVE_BYTES_SQL),
    (source_port_sets, SOURCE_PORT_SETS_SQL),
    (top_source_fraction, TOP_SOURCE_FRACTION_SQL),
]


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log read as a stream, deduplicated by record number and appended exactly once to a table
    partitioned by day of receipt; rerunning resumes from the checkpoint."""
    from ..streaming.files import stream_folders
    from ..streaming.firewall import ingest
    out, ckpt = stream_folders(spark, data_dir, "firewall_ingest")
    return ingest(spark, os.path.join(data_dir, "firewall_log.parquet"), out, ckpt)


def stream_port_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming session and byte counts per destination port in 10-minute event-time windows, rows more
    than two hours behind the latest earlier arrival left out."""
    from ..streaming.files import stream_folders
    from ..streaming.firewall import port_windows
    out, ckpt = stream_folders(spark, data_dir, "firewall_port_windows")
    return port_windows(spark, os.path.join(data_dir, "firewall_log.parquet"), out, ckpt)
