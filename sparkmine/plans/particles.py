"""Particle-event jobs for imbalanced binary classification: profiling and feature
statistics, scaling, folds, neighbour joins, rebalancing, noise filtering, instance
selection, learners and the end-to-end experiment.

Training rows have role 'tra', test rows 'tst'.  Neighbour-based jobs use complete rows
(no NULL feature) with the 18 features as one array column.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import f_sf_udf, hash_uniform
from ..operators import evaluation as ev
from ..operators import profile as prof
from ..operators import sampling as smp
from ..operators.neighbors import add_neighbours, feature_array, knn_approximate, knn_join
from ..operators.relational import global_positions, prefix_sum_before
from ..sources.sinks import append_table, replace_table
from ..sources.tables import PARTICLE_FEATURES, PARTICLE_SCHEMA, load
from ..session import cut_lineage, release

FEATURES = PARTICLE_FEATURES


def read_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "particles", PARTICLE_SCHEMA)


def complete_rows(spark: SparkSession, data_dir: str, role: str | None = None) -> DataFrame:
    """Rows with every feature present, with a ``features`` array; optionally one role."""
    df = read_particles(spark, data_dir)
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    df = df.filter(ok)
    if role:
        df = df.filter(F.col("role") == role)
    return df.withColumn("features", feature_array(FEATURES))


def _long(df: DataFrame, keep=(), drop_null=True) -> DataFrame:
    return prof.long_values(df, FEATURES, keep, name="feature", drop_null=drop_null)


def _sql_long(keep: str = "", where: str = "true") -> str:
    k = f"{keep}, " if keep else ""
    return " UNION ALL ".join(
        f"SELECT {k}'{c}' AS feature, {c} AS value FROM particles WHERE {c} IS NOT NULL AND {where}" for c in FEATURES)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature profile: count, missing, min, quartiles, mean, max, variance, non-zeros."""
    long = _long(read_particles(spark, data_dir), drop_null=False)
    return long.groupBy("feature").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min"), F.percentile("value", F.lit(0.25)).alias("q1"),
        F.percentile("value", F.lit(0.5)).alias("median"), F.percentile("value", F.lit(0.75)).alias("q3"),
        F.avg("value").alias("mean"), F.max("value").alias("max"), F.var_samp("value").alias("variance"),
        F.count_if(F.col("value") != 0).alias("nonzero"))


FEATURE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, count(*) - count({c}) AS missing, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"avg({c}) AS mean, max({c}) AS max, var_samp({c}) AS variance, count(*) FILTER (WHERE {c} <> 0) AS nonzero "
    f"FROM particles" for c in FEATURES)


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moment skewness of every feature and whether it is skewed (|skewness| > 1)."""
    return prof.skewness(_long(read_particles(spark, data_dir)), ["feature"])


SKEWNESS_SQL = f"""
WITH l AS ({_sql_long()}), m AS (SELECT feature, avg(value) AS mu FROM l GROUP BY 1),
c AS (SELECT feature, avg(pow(value - mu, 2)) AS m2, avg(pow(value - mu, 3)) AS m3 FROM l JOIN m USING (feature) GROUP BY 1)
SELECT feature, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       abs(CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END) > 1 AS skewed FROM c
"""


def correlation_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of every feature pair, overall and within each class."""
    df = read_particles(spark, data_dir)
    overall = prof.pair_correlations(df, FEATURES, F.lit("all"))
    per_class = prof.pair_correlations(df, FEATURES, F.col("class").cast("string"))
    return overall.unionByName(per_class)


def _corr_sql() -> str:
    parts = []
    for grp, where in (("all", "true"), ("0", "class = 0"), ("1", "class = 1")):
        for i, a in enumerate(FEATURES):
            for b in FEATURES[i + 1:]:
                parts.append(
                    f"SELECT '{grp}' AS grp, '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, "
                    f"covar_samp({a}, {b}) AS covariance, "
                    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END AS correlation "
                    f"FROM particles WHERE {where} AND {a} IS NOT NULL AND {b} IS NOT NULL")
    return " UNION ALL ".join(parts)


CORRELATION_BY_CLASS_SQL = _corr_sql()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, shares, imbalance ratio, balancing weights and prior log-odds per role."""
    per = read_particles(spark, data_dir).groupBy("role", "class").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("role")
    big_n, k = F.sum("n").over(w), F.count(F.lit(1)).over(w)
    return per.select(
        "role", "class", "n", (F.col("n") / big_n).alias("share"),
        (F.min("n").over(w) / F.max("n").over(w)).alias("ratio"),
        (big_n / (k * F.col("n"))).alias("weight"),
        F.when(F.col("n") < big_n, F.log(F.col("n") / (big_n - F.col("n")))).alias("log_odds"))


CLASS_BALANCE_SQL = """
WITH p AS (SELECT role, class, count(*) AS n FROM particles GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY role) AS big, count(*) OVER (PARTITION BY role) AS k,
             min(n) OVER (PARTITION BY role) AS lo, max(n) OVER (PARTITION BY role) AS hi FROM p)
SELECT role, class, n, n / big AS share, lo / hi AS ratio, big / (k * n) AS weight,
       CASE WHEN n < big THEN ln(n / (big - n)) END AS log_odds FROM w
"""


def train_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and min-max scaling fitted on training rows and applied unchanged to all rows."""
    df = read_particles(spark, data_dir)
    train = df.filter(F.col("role") == "tra")
    st = _long(train).groupBy("feature").agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"),
                                             F.min("value").alias("lo"), F.max("value").alias("hi"))
    long = _long(df, ["event_id"], drop_null=False)
    return long.join(F.broadcast(st), "feature").select(
        "event_id", "feature", "value",
        F.when(F.col("sd") != 0, (F.col("value") - F.col("mu")) / F.col("sd")).alias("z"),
        F.when(F.col("hi") != F.col("lo"), (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("unit"))


TRAIN_SCALING_SQL = f"""
WITH s AS (SELECT feature, avg(value) AS mu, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
           FROM ({_sql_long(where="role = 'tra'")}) GROUP BY 1),
l AS ({" UNION ALL ".join(f"SELECT event_id, '{c}' AS feature, {c} AS value FROM particles" for c in FEATURES)})
SELECT event_id, feature, value, CASE WHEN sd <> 0 THEN (value - mu) / sd END AS z,
       CASE WHEN hi <> lo THEN (value - lo) / (hi - lo) END AS unit FROM l JOIN s USING (feature)
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic stratified five-fold assignment of all rows by a hashed order within (role, class)."""
    df = read_particles(spark, data_dir).select("event_id", "role", "class")
    return smp.stratified_folds(df, "event_id", ["role", "class"], 5, 42).select("event_id", "role", "class", "u", "fold")


STRATIFIED_FOLDS_SQL = """
WITH h AS (SELECT event_id, role, class,
                  CAST(('0x' || substr(md5('42:' || CAST(event_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u
           FROM particles)
SELECT event_id, role, class, u,
       CAST((row_number() OVER (PARTITION BY role, class ORDER BY u, event_id) - 1) % 5 + 1 AS INTEGER) AS fold FROM h
"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-products of [1, features] with themselves and with the class, as (i, j, value) rows."""
    df = complete_rows(spark, data_dir, "tra")
    cols = [F.lit(1.0)] + [F.col(c) for c in FEATURES]
    y = F.col("class").cast("double")
    aggs, cells = [], []
    for i in range(19):
        for j in range(i, 19):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"g{i}_{j}"))
            cells.append((i, j, f"g{i}_{j}"))
            if i != j:
                cells.append((j, i, f"g{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"g{i}_19"))
        cells.append((i, 19, f"g{i}_19"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"{i}, {j}, {n}" for i, j, n in cells)
    return wide.selectExpr(f"stack({len(cells)}, {stack}) AS (i, j, value)").select(
        F.col("i").cast("int"), F.col("j").cast("int"), F.col("value").cast("double"))


def _gram_sql() -> str:
    cols = ["1.0"] + FEATURES
    where = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES) + " AND role = 'tra'"
    parts = [f"SELECT {i} AS i, {j} AS j, sum({cols[i]} * {cols[j]}) AS value FROM particles WHERE {where}"
             for i in range(19) for j in range(19)]
    parts += [f"SELECT {i}, 19, sum({cols[i]} * class) FROM particles WHERE {where}" for i in range(19)]
    return "SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, CAST(value AS DOUBLE) AS value FROM (" + \
        " UNION ALL ".join(parts) + ")"


GRAM_MATRIX_SQL = _gram_sql()


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class metrics of the fixed rule missing_energy_magnitude > 1.5 on test rows."""
    test = read_particles(spark, data_dir).filter(F.col("role") == "tst")
    pred = F.coalesce(F.col("missing_energy_magnitude") > 1.5, F.lit(False)).cast("int")
    return ev.binary_metrics(ev.binary_confusion(test.withColumn("pred", pred), "class", "pred"))


RULE_METRICS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE class = 1 AND p) AS tp, count(*) FILTER (WHERE class = 1 AND NOT p) AS fn,
                  count(*) FILTER (WHERE class <> 1 AND p) AS fp, count(*) FILTER (WHERE class <> 1 AND NOT p) AS tn
           FROM (SELECT class, coalesce(missing_energy_magnitude > 1.5, false) AS p FROM particles WHERE role = 'tst')),
d AS (SELECT *, tp::DOUBLE AS a, fn::DOUBLE AS b, fp::DOUBLE AS c2, tn::DOUBLE AS d2 FROM c),
m AS (SELECT *, CASE WHEN a + b > 0 THEN a / (a + b) END AS tpr, CASE WHEN d2 + c2 > 0 THEN d2 / (d2 + c2) END AS tnr,
             CASE WHEN a + c2 > 0 THEN a / (a + c2) END AS prec,
             CASE WHEN 2 * a + c2 + b > 0 THEN 2 * a / (2 * a + c2 + b) END AS f1_1,
             CASE WHEN 2 * d2 + b + c2 > 0 THEN 2 * d2 / (2 * d2 + b + c2) END AS f1_0,
             a + b + c2 + d2 AS n FROM d),
k AS (SELECT *, CASE WHEN n > 0 THEN (a + d2) / n END AS acc,
             CASE WHEN n > 0 THEN ((a + c2) * (a + b) + (b + d2) * (c2 + d2)) / (n * n) END AS pe FROM m)
SELECT tp, fn, fp, tn, tpr, tnr, tpr * tnr AS tpr_tnr, acc AS accuracy, prec AS precision, f1_1 AS f1,
       (f1_1 + f1_0) / 2 AS macro_f1, CASE WHEN n > 0 THEN (f1_1 * (a + b) + f1_0 * (d2 + c2)) / n END AS weighted_f1,
       CASE WHEN 1 - pe <> 0 THEN (acc - pe) / (1 - pe) END AS kappa FROM k
"""


def chi2_selection(spark: SparkSession, data_dir: str, bins: int = 25, keep: int = 9) -> DataFrame:
    """Chi-square ranking of features on equal-width bins of training rows; the best nine are selected."""
    long = _long(read_particles(spark, data_dir).filter(F.col("role") == "tra"), ["class"])
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    b = F.when(F.col("hi") > F.col("lo"),
               F.least(F.greatest(1 + F.floor(bins * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))),
                                  F.lit(1)), F.lit(bins))).otherwise(F.lit(1))
    cells = (long.join(F.broadcast(rng), "feature").withColumn("bin", b)
             .groupBy("feature", "bin", "class").agg(F.count(F.lit(1)).alias("o")))
    return _chi2_rank(cells, "bin", keep)


def _chi2_rank(cells: DataFrame, level: str, keep: int) -> DataFrame:
    wr = Window.partitionBy("feature", level)
    wc = Window.partitionBy("feature", "class")
    wn = Window.partitionBy("feature")
    e = F.sum("o").over(wr).cast("double") * F.sum("o").over(wc) / F.sum("o").over(wn)
    full_levels = cells.select("feature", level).distinct()
    full_classes = cells.select("feature", "class").distinct()
    grid = (full_levels.join(full_classes, "feature").join(cells, ["feature", level, "class"], "left")
            .fillna(0, ["o"]))
    chi = grid.withColumn("e", e).groupBy("feature").agg(F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e")).alias("chi2"))
    w = Window.orderBy(F.round("chi2", 9).desc(), F.col("feature"))
    return chi.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("selected", F.col("rank") <= keep)


CHI2_SELECTION_SQL = f"""
WITH l AS ({_sql_long("class", "role = 'tra'")}),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM l GROUP BY 1),
b AS (SELECT feature, class, CASE WHEN hi > lo THEN least(greatest(1 + floor(25 * (value - lo) / (hi - lo)), 1), 25) ELSE 1 END AS bin
      FROM l JOIN r USING (feature)),
o AS (SELECT feature, bin, class, count(*) AS o FROM b GROUP BY ALL),
g AS (SELECT lv.feature, lv.bin, cl.class, coalesce(o.o, 0) AS o
      FROM (SELECT DISTINCT feature, bin FROM o) lv JOIN (SELECT DISTINCT feature, class FROM o) cl USING (feature)
      LEFT JOIN o ON o.feature = lv.feature AND o.bin = lv.bin AND o.class = cl.class),
e AS (SELECT *, sum(o) OVER (PARTITION BY feature, bin) * sum(o) OVER (PARTITION BY feature, class)
                / sum(o) OVER (PARTITION BY feature) AS e FROM g),
c AS (SELECT feature, sum(pow(o - e, 2) / e) AS chi2 FROM e GROUP BY 1)
SELECT feature, chi2, CAST(row_number() OVER (ORDER BY round(chi2, 9) DESC, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY round(chi2, 9) DESC, feature) <= 9 AS selected FROM c
"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each feature used alone as a score for class 1 (ties count one half).

    Rows are counted per distinct (feature, value, class); average ranks follow from
    running counts over the distinct values, so no row-level global sort is needed.
    """
    long = _long(read_particles(spark, data_dir), ["class"])
    cells = long.groupBy("feature", "value").agg(F.count_if(F.col("class") == 1).alias("c1"),
                                                 F.count(F.lit(1)).alias("c"))
    ranked = prefix_sum_before(cells, "c", [F.col("value")], ["feature"], "r0")
    avg_rank = F.col("r0") + (F.col("c") + 1) / 2.0
    s = ranked.groupBy("feature").agg(F.sum(F.col("c1") * avg_rank).alias("r1"), F.sum("c1").alias("positives"),
                                      (F.sum("c") - F.sum("c1")).alias("negatives"))
    p, n = F.col("positives"), F.col("negatives")
    auc = F.when((p > 0) & (n > 0), (F.col("r1") - p * (p + 1) / 2.0) / (p * n))
    return s.select("feature", F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


FEATURE_AUC_SQL = f"""
WITH l AS ({_sql_long("class")}),
r AS (SELECT feature, class, rank() OVER (PARTITION BY feature ORDER BY value)
             + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS rk FROM l)
SELECT feature, count(*) FILTER (WHERE class = 1) AS positives, count(*) FILTER (WHERE class <> 1) AS negatives,
  CASE WHEN count(*) FILTER (WHERE class = 1) > 0 AND count(*) FILTER (WHERE class <> 1) > 0 THEN
    (sum(rk) FILTER (WHERE class = 1) - count(*) FILTER (WHERE class = 1) * (count(*) FILTER (WHERE class = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE class = 1) * count(*) FILTER (WHERE class <> 1)) END AS auc
FROM r GROUP BY feature
"""


def levene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levene test of equal variances between the classes per feature, centred on class medians."""
    long = _long(read_particles(spark, data_dir), ["class"])
    med = long.groupBy("feature", "class").agg(F.percentile("value", F.lit(0.5)).alias("med"))
    z = long.join(med, ["feature", "class"]).withColumn("z", F.abs(F.col("value") - F.col("med")))
    grp = z.groupBy("feature", "class").agg(F.count(F.lit(1)).alias("nc"), F.avg("z").alias("zc"),
                                            F.sum(F.pow(F.col("z"), 2)).alias("ssc"))
    tot = grp.groupBy("feature").agg(
        F.sum("nc").alias("N"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("nc") * F.col("zc")) / F.sum("nc")).alias("zbar"),
        F.sum(F.col("ssc") - F.col("nc") * F.pow(F.col("zc"), 2)).alias("within"))
    between = (grp.join(tot.select("feature", "zbar"), "feature").groupBy("feature")
               .agg(F.sum(F.col("nc") * F.pow(F.col("zc") - F.col("zbar"), 2)).alias("between")))
    j = tot.join(between, "feature")
    f = ((F.col("N") - F.col("k")) * F.col("between")) / ((F.col("k") - 1) * F.col("within"))
    return j.select("feature", f.alias("f"), (F.col("k") - 1).cast("int").alias("df1"),
                    (F.col("N") - 2).cast("bigint").alias("df2"),
                    f_sf_udf(f, (F.col("k") - 1).cast("double"), (F.col("N") - F.col("k")).cast("double")).alias("p_value"))


def class_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of every feature within each class of the training rows."""
    train = read_particles(spark, data_dir).filter(F.col("role") == "tra")
    return prof.shapiro_wilk(_long(train, ["event_id", "class"]), ["feature", "class"], "event_id")


def knn_join_test_train(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven nearest training rows of every test row."""
    train = complete_rows(spark, data_dir, "tra")
    test = complete_rows(spark, data_dir, "tst")
    nn = knn_join(test, train, k, query_id="event_id", train_id="event_id")
    cls = train.select(F.col("event_id").alias("train_id"), F.col("class").alias("train_class"))
    return nn.join(cls, "train_id").select(F.col("query_id").alias("test_id"), "rank", "train_id", "distance",
                                           "train_class")


def knn_approximate_test_train(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Seven training rows near every test row, found without comparing it with most of them, and the share of
    these that the exact join finds too."""
    train, test = complete_rows(spark, data_dir, "tra"), complete_rows(spark, data_dir, "tst")
    near = knn_approximate(test, train, k, query_id="event_id", train_id="event_id")
    exact = knn_join(test, train, k, query_id="event_id", train_id="event_id").select("query_id", "train_id", F.lit(1.0).alias("hit"))
    recall = F.avg(F.coalesce("hit", F.lit(0.0))).over(Window.partitionBy("query_id"))
    cls = train.select(F.col("event_id").alias("train_id"), F.col("class").alias("train_class"))
    return near.join(exact, ["query_id", "train_id"], "left").withColumn("recall", recall).join(cls, "train_id").select(
        F.col("query_id").alias("test_id"), "rank", "train_id", "distance", "train_class", "recall")


def _complete_sql(role: str) -> str:
    ok = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    return f"SELECT event_id, class, [{', '.join(FEATURES)}]::DOUBLE[] AS f FROM particles WHERE role = '{role}' AND {ok}"


KNN_JOIN_SQL = f"""
WITH tr AS ({_complete_sql('tra')}), te AS ({_complete_sql('tst')}),
d AS (SELECT te.event_id AS test_id, tr.event_id AS train_id, tr.class AS train_class,
             sqrt(list_sum(list_transform(list_zip(te.f, tr.f), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
      FROM te, tr),
r AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY distance, train_id) AS rank FROM d)
SELECT test_id, CAST(rank AS INTEGER) AS rank, train_id, distance, train_class FROM r WHERE rank <= 7
"""


def knn_classify(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Seven-nearest-neighbour vote for every test row; ties go to the nearest neighbour's class."""
    nn = knn_join_test_train(spark, data_dir, k)
    test = complete_rows(spark, data_dir, "tst").select(F.col("event_id").alias("test_id"), "class")
    votes = nn.groupBy("test_id").agg(
        F.avg(F.col("train_class").cast("double")).alias("share_1"),
        F.count_if(F.col("train_class") == 1).alias("v1"), F.count_if(F.col("train_class") != 1).alias("v0"),
        F.min_by("train_class", "rank").alias("nearest"))
    pred = F.when(F.col("v1") > F.col("v0"), 1).when(F.col("v0") > F.col("v1"), 0).otherwise(F.col("nearest"))
    return (test.join(votes, "test_id").withColumn("predicted", pred.cast("int"))
            .select("test_id", "class", "share_1", "predicted", (F.col("predicted") == F.col("class")).alias("correct")))


KNN_CLASSIFY_SQL = f"""
WITH n AS ({KNN_JOIN_SQL}),
v AS (SELECT test_id, avg(train_class::DOUBLE) AS share_1, count(*) FILTER (WHERE train_class = 1) AS v1,
             count(*) FILTER (WHERE train_class <> 1) AS v0, arg_min(train_class, rank) AS nearest FROM n GROUP BY 1),
t AS (SELECT event_id AS test_id, class FROM ({_complete_sql('tst')}))
SELECT test_id, class, share_1,
       CAST(CASE WHEN v1 > v0 THEN 1 WHEN v0 > v1 THEN 0 ELSE nearest END AS INTEGER) AS predicted,
       CAST(CASE WHEN v1 > v0 THEN 1 WHEN v0 > v1 THEN 0 ELSE nearest END AS INTEGER) = class AS correct
FROM t JOIN v USING (test_id)
"""


def _train_classes(spark, data_dir):
    train = complete_rows(spark, data_dir, "tra")
    counts = smp.class_counts(train, "class")
    minority, majority = smp.minority_majority(counts)
    return train, counts, minority, majority


def enn_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edited nearest neighbours: majority training rows whose 3 nearest rows are not all of their class are removed."""
    train, _, minority, _ = _train_classes(spark, data_dir)
    flags = smp.edited_nearest_neighbours(train, "event_id", "class", 3, protect=minority)
    flags = flags.transform(cut_lineage)
    replace_table(train.join(flags.filter("kept").select("event_id"), "event_id", "left_semi").drop("features"),
                  "particle_enn_kept")
    return flags


def _self_nn_sql(k: int) -> str:
    return f"""
WITH tr AS ({_complete_sql('tra')}),
d AS (SELECT a.event_id AS qid, a.class AS qc, b.event_id AS tid, b.class AS tc,
             sqrt(list_sum(list_transform(list_zip(a.f, b.f), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
      FROM tr a, tr b WHERE a.event_id <> b.event_id),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY distance, tid) AS rank FROM d)
SELECT * FROM r WHERE rank <= {k}"""


ENN_FILTER_SQL = f"""
WITH n AS ({_self_nn_sql(3)}),
cnt AS (SELECT class, count(*) AS c FROM ({_complete_sql('tra')}) GROUP BY class),
mino AS (SELECT class FROM cnt ORDER BY c, class LIMIT 1)
SELECT qid AS event_id, any_value(qc) AS class,
       bool_and(tc = qc) OR any_value(qc) = (SELECT class FROM mino) AS kept
FROM n GROUP BY qid
"""


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomek links among training rows; their majority members are removed from the written training set."""
    train, _, _, majority = _train_classes(spark, data_dir)
    links = smp.tomek_links(train, "event_id", "class", majority).transform(cut_lineage)
    filtered = train.join(links.select(F.col("majority_id").alias("event_id")), "event_id", "left_anti")
    replace_table(filtered.drop("features"), "particle_tomek_filtered")
    return links


TOMEK_LINKS_SQL = f"""
WITH n AS ({_self_nn_sql(1)}),
cnt AS (SELECT class, count(*) AS c FROM ({_complete_sql('tra')}) GROUP BY class),
majo AS (SELECT class FROM cnt ORDER BY c DESC, class DESC LIMIT 1)
SELECT CASE WHEN a.qc = (SELECT class FROM majo) THEN a.qid ELSE a.tid END AS majority_id,
       CASE WHEN a.qc = (SELECT class FROM majo) THEN a.tid ELSE a.qid END AS minority_id, a.distance
FROM n a JOIN n b ON a.qid = b.tid AND a.tid = b.qid WHERE a.qid < a.tid AND a.qc <> a.tc
"""


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROS of the minority training class to round(0.5 * majority count) rows, each original kept."""
    train = read_particles(spark, data_dir).filter(F.col("role") == "tra")
    counts = smp.class_counts(train, "class")
    minority, majority = smp.minority_majority(counts)
    target = (counts[majority] + 1) // 2
    return smp.oversample(train, "event_id", "class", minority, counts[minority], target)


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """RUS: all minority training rows and each majority row with probability m / M."""
    train = read_particles(spark, data_dir).filter(F.col("role") == "tra")
    counts = smp.class_counts(train, "class")
    minority, majority = smp.minority_majority(counts)
    return smp.undersample(train, "event_id", "class", minority, majority, counts[minority],
                           counts[majority]).select("event_id", "class")


SQL_CHECKS = [
    (feature_summary, FEATURE_SUMMARY_SQL),
    (skewness, SKEWNESS_SQL),
    (correlation_by_class, CORRELATION_BY_CLASS_SQL),
    (class_balance, CLASS_BALANCE_SQL),
    (train_scaling, TRAIN_SCALING_SQL),
    (stratified_folds, STRATIFIED_FOLDS_SQL),
    (gram_matrix, GRAM_MATRIX_SQL),
    (rule_metrics, RULE_METRICS_SQL),
    (chi2_selection, CHI2_SELECTION_SQL),
    (feature_auc, FEATURE_AUC_SQL),
    (knn_join_test_train, KNN_JOIN_SQL),
    (knn_classify, KNN_CLASSIFY_SQL),
    (enn_filter, ENN_FILTER_SQL),
    (tomek_links, TOMEK_LINKS_SQL),
]


def _smote_output(syn: DataFrame, minority_class) -> DataFrame:
    return syn.select("synthetic_no", "seed_id", "neighbour_id", "u", F.lit(minority_class).cast("int").alias("class"),
                      "features")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE: majority - minority synthetic rows between a minority seed and one of its 5 nearest minority rows."""
    train, counts, minority, majority = _train_classes(spark, data_dir)
    minor = train.filter(F.col("class") == minority).select("event_id", "features")
    syn = smp.smote_rows(minor, minor, counts[majority] - counts[minority], "event_id", 5)
    return _smote_output(syn, minority)


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borderline SMOTE: only minority rows in danger (at least half, not all, of 5 neighbours majority) seed."""
    train, counts, minority, majority = _train_classes(spark, data_dir)
    nn = knn_join(train.filter(F.col("class") == minority), train, 5, query_id="event_id", train_id="event_id",
                  exclude_self=True)
    cls = train.select(F.col("event_id").alias("train_id"), F.col("class").alias("_c"))
    danger = (nn.join(cls, "train_id").groupBy("query_id")
              .agg(F.count_if(F.col("_c") == majority).alias("maj"), F.count(F.lit(1)).alias("k"))
              .filter((F.col("maj") * 2 >= F.col("k")) & (F.col("maj") < F.col("k")))
              .select(F.col("query_id").alias("event_id")))
    minor = train.filter(F.col("class") == minority).select("event_id", "features")
    seeds = minor.join(danger, "event_id", "left_semi")
    syn = smp.smote_rows(seeds, minor, counts[majority] - counts[minority], "event_id", 5)
    return _smote_output(syn, minority)


def adaptive_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive-neighbour SMOTE: each seed interpolates only towards as many of its nearest minority rows
    as it has minority rows among its 5 nearest training rows; seeds with none (isolated in the majority)
    are excluded."""
    train, counts, minority, majority = _train_classes(spark, data_dir)
    minor = train.filter(F.col("class") == minority).select("event_id", "features")
    nn_all = knn_join(minor, train, 5, query_id="event_id", train_id="event_id", exclude_self=True)
    cls = train.select(F.col("event_id").alias("train_id"), F.col("class").alias("_c"))
    k_i = (nn_all.join(cls, "train_id").groupBy("query_id")
           .agg(F.count_if(F.col("_c") == minority).alias("k_i")).filter(F.col("k_i") > 0))
    nn_min = knn_join(minor, minor, 5, query_id="event_id", train_id="event_id", exclude_self=True)
    nn_adapt = nn_min.join(k_i, "query_id").filter(F.col("rank") <= F.col("k_i")).drop("k_i")
    seeds = minor.join(k_i.select(F.col("query_id").alias("event_id")), "event_id", "left_semi")
    syn = smp.smote_rows(seeds, minor, counts[majority] - counts[minority], "event_id", 5, neighbours=nn_adapt)
    return _smote_output(syn, minority)


def mwmote(spark: SparkSession, data_dir: str, clusters: int = 8) -> DataFrame:
    """Majority-weighted minority oversampling: seeds near the majority border are used more often
    (weight = 1 + majority rows among the 5 nearest training rows), and each synthetic row interpolates
    towards a nearest minority row of the seed's own k-means cluster."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    train, counts, minority, majority = _train_classes(spark, data_dir)
    minor = train.filter(F.col("class") == minority).select("event_id", "features")
    nn_all = knn_join(minor, train, 5, query_id="event_id", train_id="event_id", exclude_self=True)
    cls = train.select(F.col("event_id").alias("train_id"), F.col("class").alias("_c"))
    weight = (nn_all.join(cls, "train_id").groupBy("query_id")
              .agg((1 + F.count_if(F.col("_c") == majority)).alias("w")))
    model = KMeans(k=min(clusters, max(1, counts[minority] // 5)), seed=42, featuresCol="v").fit(
        minor.withColumn("v", array_to_vector("features")))
    labelled = model.transform(minor.withColumn("v", array_to_vector("features"))).select(
        "event_id", "features", F.col("prediction").alias("cl"))
    parts = None
    for c in [r["cl"] for r in labelled.select("cl").distinct().collect()]:
        part = labelled.filter(F.col("cl") == c)
        nn = knn_join(part, part, 5, query_id="event_id", train_id="event_id", exclude_self=True)
        parts = nn if parts is None else parts.unionByName(nn)
    seeds = (minor.join(weight.withColumnRenamed("query_id", "event_id"), "event_id")
             .join(parts.select(F.col("query_id").alias("event_id")).distinct(), "event_id", "left_semi")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("w"))))
             .select((F.col("event_id") * 16 + F.col("_copy")).alias("slot"), "event_id", "features"))
    weighted_nn = seeds.select("slot", "event_id").join(parts.withColumnRenamed("query_id", "event_id"), "event_id") \
        .select(F.col("slot").alias("query_id"), "rank", "train_id", "distance")
    syn = smp.smote_rows(seeds.select(F.col("slot").alias("event_id"), "features"), minor,
                         counts[majority] - counts[minority], "event_id", 5, neighbours=weighted_nn)
    syn = syn.withColumn("seed_id", F.floor((F.col("seed_id") - 1) / 16).cast("long"))
    return _smote_output(syn, minority)


def smote_enn(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE, then edited nearest neighbours on the union of training and synthetic rows (all classes)."""
    train, counts, minority, majority = _train_classes(spark, data_dir)
    minor = train.filter(F.col("class") == minority).select("event_id", "features")
    syn = smp.smote_rows(minor, minor, counts[majority] - counts[minority], "event_id", 5)
    top = read_particles(spark, data_dir).agg(F.max("event_id")).first()[0]
    union = (train.select(F.col("event_id").alias("row_id"), F.lit(False).alias("synthetic"), "class", "features")
             .unionByName(syn.select((F.col("synthetic_no") + F.lit(top)).alias("row_id"), F.lit(True).alias("synthetic"),
                                     F.lit(minority).cast("int").alias("class"), "features"))).transform(cut_lineage)
    flags = smp.edited_nearest_neighbours(union, "row_id", "class", 3)
    return (union.join(flags.filter("kept").select("row_id"), "row_id", "left_semi")
            .select("row_id", "synthetic", "class", "features"))


def centroid_votes(train: DataFrame, k: int = 3) -> DataFrame:
    """(event_id, class, kept): rows outvoted by their k nearest centroid neighbours aren't kept."""
    ncn = smp.nearest_centroid_neighbours(train.select("event_id", "features"), "event_id", k)
    cls = train.select(F.col("event_id").alias("train_id"), F.col("class").alias("_c"))
    votes = (ncn.join(cls, "train_id").groupBy("query_id")
             .agg(F.count_if(F.col("_c") == 1).alias("v1"), F.count_if(F.col("_c") != 1).alias("v0")))
    own = train.select(F.col("event_id").alias("query_id"), "class")
    major = F.when(F.col("v1") > F.col("v0"), 1).when(F.col("v0") > F.col("v1"), 0)
    return (own.join(votes, "query_id", "left")
            .select(F.col("query_id").alias("event_id"), "class",
                    F.coalesce(major == F.col("class"), F.lit(True)).alias("kept"))).transform(cut_lineage)


def ncn_edit(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Nearest-centroid-neighbour editing: rows outvoted by their 3 nearest centroid neighbours are removed."""
    train = complete_rows(spark, data_dir, "tra")
    flags = centroid_votes(train, k)
    replace_table(train.join(flags.filter("kept").select("event_id"), "event_id", "left_semi").drop("features"),
                  "particle_ncn_kept")
    return flags


def condense(train: DataFrame, k: int = 3, max_rounds: int = 200) -> tuple[DataFrame, int, bool]:
    """Grow a subset S of (event_id, class, features) rows that classifies all of them by k-NN vote.

    S starts with the row nearest each class centroid; each round every training row is
    voted on by its nearest members of S, and for each member the nearest misclassified row
    it attracts joins S.  Rows keep their nearest members, so a round only compares them with the new ones.
    Returns (event_id, class, round), the number of rounds and whether no row is misclassified any more.
    """
    train = train.select("event_id", "class", "features").transform(cut_lineage)
    width = len(train.first()["features"])
    cents = train.groupBy("class").agg(F.array(*[F.avg(F.col("features")[i]) for i in range(width)]).alias("_c"))
    d = F.sqrt(F.aggregate(F.zip_with("features", "_c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    seeds = (train.join(F.broadcast(cents), "class").groupBy("class")
             .agg(F.min(F.struct(d.alias("d"), F.col("event_id"))).alias("b"))
             .select(F.col("b.event_id").alias("event_id"), F.lit(0).alias("round")))
    members = new = seeds.transform(cut_lineage)
    named = train.dropna(subset=["event_id", "class"]).withColumnRenamed("event_id", "id")
    rows = named.select("*", *[F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("ids", "long"), ("far", "double"), ("classes", "int"))])
    ones = F.size(F.filter("classes", lambda c: c == 1))
    pred = F.when(ones * 2 > F.size("classes"), 1).otherwise(0)
    rounds, clean = 0, False
    for r in range(1, max_rounds + 1):
        rows = add_neighbours(rows, named.join(new.select(F.col("event_id").alias("id")), "id", "left_semi"), k)
        wrong = rows.where(pred != F.col("class"))
        new = (wrong.join(members.select(F.col("event_id").alias("id")), "id", "left_anti")
               .groupBy(F.col("ids")[0]).agg(F.min(F.struct(F.col("far")[0], "id")).alias("b"))
               .select(F.col("b.id").alias("event_id"), F.lit(r).alias("round")).distinct()).transform(cut_lineage)
        if new.isEmpty():
            clean = wrong.isEmpty()
            rounds = rounds if clean else r
            break
        rounds = r
        members = members.unionByName(new).transform(cut_lineage)
    release(rows)
    found = members.join(train.select("event_id", "class"), "event_id").select("event_id", "class", F.col("round").cast("int"))
    return found, rounds, clean


def fcnn_condense(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fast condensed nearest neighbour: a subset of the training rows that classifies them by 3-NN vote.  The number
    of rounds and the stopping reason are written to the table ``particle_fcnn_report``."""
    members, rounds, clean = condense(complete_rows(spark, data_dir, "tra"), k)
    replace_table(spark.createDataFrame([(rounds, clean)], "rounds int, no_misclassified boolean"), "particle_fcnn_report")
    return members


def _vector_frames(spark, data_dir, scale: bool = False):
    from pyspark.ml.functions import array_to_vector
    from ..operators.models import standardized, standardizer
    train = complete_rows(spark, data_dir, "tra")
    test = complete_rows(spark, data_dir, "tst")
    if scale:
        st = standardizer(train, FEATURES)
        cols = standardized(FEATURES, st)
        train = train.select("event_id", "class", F.array(*cols).alias("features"))
        test = test.select("event_id", "class", F.array(*cols).alias("features"))
    train = train.select("event_id", "class", array_to_vector("features").alias("fv"),
                         F.col("class").cast("double").alias("label"))
    test = test.select("event_id", "class", array_to_vector("features").alias("fv"))
    return train, test


def _scored(model, test: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    out = model.transform(test)
    prob = vector_to_array("probability")[1]
    return out.select("event_id", "class", prob.alias("probability"), (prob > 0.5).cast("int").alias("predicted"))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree (depth 8, 32 bins) fitted on training rows, applied to test rows."""
    from pyspark.ml.classification import DecisionTreeClassifier
    train, test = _vector_frames(spark, data_dir)
    m = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", maxDepth=8, maxBins=32,
                               seed=42).fit(train)
    return _scored(m, test)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 150 Gini trees of depth 8 with 32 bins."""
    from pyspark.ml.classification import RandomForestClassifier
    train, test = _vector_frames(spark, data_dir)
    m = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=150, maxDepth=8, maxBins=32,
                               impurity="gini", featureSubsetStrategy="sqrt", seed=42).fit(train)
    return _scored(m, test)


def mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network 18-16-8-2 with sigmoid hidden units and softmax output on standardized
    features; minority training rows are replicated so both classes weigh the same in the loss."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    train, test = _vector_frames(spark, data_dir, scale=True)
    counts = smp.class_counts(train, "class")
    big = max(counts.values())
    reps = F.lit(1)
    for c, n in counts.items():
        reps = F.when(F.col("class") == c, F.lit(max(1, round(big / n)))).otherwise(reps)
    balanced = train.withColumn("_r", F.explode(F.sequence(F.lit(1), reps))).drop("_r")
    m = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="label", layers=[18, 16, 8, 2], maxIter=300,
                                       seed=42).fit(balanced)
    return _scored(m, test)


def logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised binary logistic regression by maximum likelihood, with Wald z tests per coefficient.
    Test rows scored with cut-off 0.5 are written to ``particle_logistic_scores``."""
    from pyspark.ml.regression import GeneralizedLinearRegression
    train, test = _vector_frames(spark, data_dir)
    m = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="fv", labelCol="label",
                                    maxIter=100, regParam=0.0).fit(train)
    s = m.summary
    se, z, p = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    coefs = [m.intercept] + list(m.coefficients)
    se = [se[-1]] + se[:-1]
    z = [z[-1]] + z[:-1]
    p = [p[-1]] + p[:-1]
    rows = [(t, float(b), float(e), float(zz), float(pp)) for t, b, e, zz, pp in
            zip(["intercept"] + FEATURES, coefs, se, z, p)]
    scores = m.transform(test).select("event_id", "class", F.col("prediction").alias("probability"),
                                      (F.col("prediction") > 0.5).cast("int").alias("predicted"))
    replace_table(scores, "particle_logistic_scores")
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def _discriminant(spark, data_dir, pooled: bool) -> DataFrame:
    import numpy as np
    from ..operators.models import class_moments, quadratic_score
    train = complete_rows(spark, data_dir, "tra")
    test = complete_rows(spark, data_dir, "tst")
    mom = class_moments(train, FEATURES, "class")
    n = sum(v[0] for v in mom.values())
    if pooled:
        s = sum((v[0] - 1) * v[2] for v in mom.values()) / (n - len(mom))
    scores = {}
    for c, (nc, mean, cov) in mom.items():
        S = s if pooled else cov
        prec = np.linalg.inv(S)
        const = float(np.log(nc / n))
        if not pooled:
            const -= 0.5 * float(np.linalg.slogdet(S)[1])
        scores[c] = quadratic_score(FEATURES, mean, prec, const)
    s0, s1 = scores.get(0), scores.get(1)
    post = 1.0 / (1.0 + F.exp(s0 - s1))
    return test.select("event_id", "class", post.alias("posterior_1"), (post > 0.5).cast("int").alias("predicted"))


def lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant analysis with pooled covariance; posterior class-1 probability of test rows."""
    return _discriminant(spark, data_dir, pooled=True)


def qda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic discriminant analysis with a covariance per class."""
    return _discriminant(spark, data_dir, pooled=False)


def pca(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """Principal components of the standardized training features (correlation matrix): eigenvalues,
    explained share and loadings of the first nine.  The projection is stored as ``particle_pca_loadings``
    for scoring test rows."""
    import numpy as np
    from ..operators.models import gram
    train = complete_rows(spark, data_dir, "tra")
    n, xtx, _, _ = gram(train, [F.lit(1.0)] + [F.col(c) for c in FEATURES])[None]
    mean = xtx[0, 1:] / n
    cov = (xtx[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)
    sd = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals, kind="stable")
    rows = []
    for comp, i in enumerate(order[:k], start=1):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        for f, load in zip(FEATURES, v):
            rows.append((comp, f, float(vals[i]), float(vals[i]) / len(FEATURES), float(load)))
    out = spark.createDataFrame(rows, "component int, feature string, eigenvalue double, explained double, loading double")
    replace_table(out, "particle_pca_loadings")
    return out


def kmeans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k-means (k = 10) of standardized training rows to a fixed point of Lloyd's rule; centres also in
    original units.  Every row's assignment is written to ``particle_kmeans_assignments``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from ..operators.models import standardized, standardizer
    train = complete_rows(spark, data_dir, "tra")
    st = standardizer(train, FEATURES)
    z = train.select("event_id", F.array(*standardized(FEATURES, st)).alias("z"))
    model = KMeans(k=k, seed=42, maxIter=500, tol=0.0, featuresCol="zv", initMode="k-means||").fit(
        z.withColumn("zv", array_to_vector("z")))
    assigned = model.transform(z.withColumn("zv", array_to_vector("z"))).select(
        "event_id", "z", (F.col("prediction") + 1).cast("int").alias("cluster"))
    replace_table(assigned.select("event_id", "cluster"), "particle_kmeans_assignments")
    dim = len(FEATURES)
    cent = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                           F.array(*[F.avg(F.col("z")[i]) for i in range(dim)]).alias("centre"))
    wss = (assigned.join(cent.select("cluster", "centre"), "cluster")
           .groupBy("cluster").agg(F.sum(F.aggregate(F.zip_with("z", "centre", lambda a, b: (a - b) * (a - b)),
                                                     F.lit(0.0), lambda s, x: s + x)).alias("wss")))
    means = F.array(*[F.lit(float(st[c][0])) for c in FEATURES])
    sds = F.array(*[F.lit(float(st[c][1])) for c in FEATURES])
    orig = F.zip_with(F.zip_with("centre", sds, lambda c, s: c * s), means, lambda a, m: a + m)
    return cent.join(wss, "cluster").select("cluster", "size", "wss", "centre", orig.alias("centre_original"))


def pcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """PCARD ensemble of 15 trees fitted on the training rows and applied to the test rows."""
    return pcard_scores(complete_rows(spark, data_dir, "tra"), complete_rows(spark, data_dir, "tst"))


def pcard_scores(train: DataFrame, test: DataFrame, members: int = 15, cuts: int = 5, components: int = 9) -> DataFrame:
    """(event_id, class, probability, predicted) of test rows by a PCARD ensemble: each of 15 members discretises every feature at 5 cut points drawn from its training
    values, adds principal-component scores of the training features and fits a tree; the class-1
    probability is the members' mean."""
    import numpy as np
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
    from pyspark.ml.functions import array_to_vector, vector_to_array
    train, test = (d.withColumn("fv", array_to_vector("features")) for d in (train, test))
    width = len(train.first()["features"])
    scaler = StandardScaler(inputCol="fv", outputCol="sv", withMean=True, withStd=True).fit(train)
    pca_m = PCA(k=min(components, width), inputCol="sv", outputCol="pcs").fit(scaler.transform(train))
    tr = pca_m.transform(scaler.transform(train)).withColumn("label", F.col("class").cast("double"))
    te = pca_m.transform(scaler.transform(test))
    tr = tr.transform(cut_lineage)
    te = te.transform(cut_lineage)

    def member(m):
        picks = tr.withColumn("_u", hash_uniform("event_id", 1000 + m)).orderBy("_u", "event_id").limit(cuts)
        vals = np.array([r["features"] for r in picks.select("features").collect()])
        bucket_cols = []
        for j in range(width):
            b = F.lit(0)
            for cp in sorted(set(float(x) for x in vals[:, j])):
                b = b + (F.col("features")[j] > F.lit(cp)).cast("int")
            bucket_cols.append(b.cast("double").alias(f"b{j}"))
        asm = VectorAssembler(inputCols=[f"b{j}" for j in range(width)] + ["pcs"], outputCol="mv")
        trm = asm.transform(tr.select("event_id", "class", "label", "features", "pcs", *bucket_cols))
        tem = asm.transform(te.select("event_id", "class", "features", "pcs", *bucket_cols))
        tree = DecisionTreeClassifier(featuresCol="mv", labelCol="label", maxDepth=8, maxBins=32, seed=m).fit(trm)
        return tree.transform(tem).select("event_id", "class", vector_to_array("probability")[1].alias("p"))

    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(member, range(members)))
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    total = total.groupBy("event_id", "class").agg((F.sum("p") / members).alias("probability"))
    return total.select("event_id", "class", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))


def forest_votes(train: DataFrame, folds: int = 4, trees: int = 100, depth: int = 10) -> DataFrame:
    """(event_id, class, kept): rows misclassified by a random forest trained on the other folds aren't kept."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector
    train = train.select("event_id", "class", array_to_vector("features").alias("fv"), F.col("class").cast("double").alias("label"))
    train = smp.stratified_folds(train, "event_id", ["class"], folds, 7).transform(cut_lineage)

    def predicted(f: int) -> DataFrame:
        rf = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth, seed=f)
        model = rf.fit(train.filter(F.col("fold") != f))
        return model.transform(train.filter(F.col("fold") == f)).select("event_id", "class", "prediction")

    # A forest is grown in many short jobs, so one alone leaves most cores idle.
    with ThreadPoolExecutor(4) as pool:
        preds = reduce(DataFrame.unionByName, pool.map(predicted, range(1, folds + 1)))
    return preds.select("event_id", "class", (F.col("prediction") == F.col("class")).alias("kept")).transform(cut_lineage)


def hme_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogeneous ensemble noise filter (4 folds, 100 trees of depth 10).  Returns every training row with its flag;
    kept rows are written to ``particle_hme_kept``."""
    flags = forest_votes(complete_rows(spark, data_dir, "tra"))
    replace_table(flags.filter("kept").select("event_id", "class"), "particle_hme_kept")
    return flags


def declared_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-driven encoder: each feature scaled by its declared range to [0, 1] (a zero-width range gives
    0), nominal levels coded i / (n - 1), the class coded by its header index.  The header is derived from
    the table: ranges are each feature's minimum and maximum over all rows, role levels in sorted order."""
    df = read_particles(spark, data_dir)
    rng = df.agg(*[F.min(c).alias(f"lo_{c}") for c in FEATURES], *[F.max(c).alias(f"hi_{c}") for c in FEATURES]).first()
    roles = sorted(r[0] for r in df.select("role").distinct().collect())
    classes = sorted(r[0] for r in df.select("class").distinct().collect())
    cols = []
    for c in FEATURES:
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        width = (hi - lo) if lo is not None and hi is not None else 0.0
        scaled = (F.col(c) - F.lit(lo)) / F.lit(width) if width else F.lit(0.0)
        cols.append(F.when(F.col(c).isNull(), F.lit(-1.0)).otherwise(scaled).alias(c))
    n_roles = len(roles)
    role_code = (F.array_position(F.array(*[F.lit(r) for r in roles]), F.col("role")) - 1) / F.lit(max(1, n_roles - 1))
    cls_code = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("class")) - 1
    return df.select("event_id", role_code.cast("double").alias("role"), *cols, cls_code.cast("int").alias("class"))


def _metrics_row(pred: DataFrame) -> DataFrame:
    m = ev.binary_metrics(ev.binary_confusion(pred, "class", "predicted"))
    return m.select("tp", "fn", "fp", "tn", "tpr", "tnr", "tpr_tnr", "accuracy", "weighted_f1")


def select_features(spark: SparkSession, data_dir: str, technique: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows (event_id, class, features) with all features ('none'), with the nine that
    ``chi2_selection`` picks ('chi2'), or on the nine leading principal components of the training rows ('pca')."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array
    sides = [complete_rows(spark, data_dir, role) for role in ("tra", "tst")]
    if technique == "chi2":
        best = [r["feature"] for r in chi2_selection(spark, data_dir).filter("selected").orderBy("rank").collect()]
        sides = [d.withColumn("features", feature_array(best)) for d in sides]
    elif technique == "pca":
        sides = [d.withColumn("fv", array_to_vector("features")) for d in sides]
        axes = Pipeline(stages=[StandardScaler(withMean=True, inputCol="fv", outputCol="sv"), PCA(k=9, inputCol="sv", outputCol="pcs")]).fit(sides[0])
        sides = [axes.transform(d).withColumn("features", vector_to_array("pcs")) for d in sides]
    return tuple(cut_lineage(d.select("event_id", "class", "features")) for d in sides)


def rebalance(rows: DataFrame, technique: str) -> DataFrame:
    """Rows with the smaller class repeated up to half of the larger one ('ros'), or with the larger one sampled down to
    the smaller one ('rus').  Copies get ids of their own, so that later stages judge each by itself."""
    if technique == "none":
        return rows
    counts = smp.class_counts(rows, "class")
    minority, majority = smp.minority_majority(counts)
    if technique == "ros":
        chosen = smp.oversample(rows, "event_id", "class", minority, counts[minority], (counts[majority] + 1) // 2)
    else:
        chosen = smp.undersample(rows, "event_id", "class", minority, majority, counts[minority], counts[majority])
    return cut_lineage(chosen.select("event_id").join(rows, "event_id").withColumn("event_id", F.monotonically_increasing_id()))


def filter_noise(rows: DataFrame, technique: str) -> DataFrame:
    if technique == "none":
        return rows
    flags = forest_votes(rows) if technique == "hme" else centroid_votes(rows)
    return cut_lineage(rows.join(flags.filter("kept").select("event_id"), "event_id", "left_semi"))


def select_instances(rows: DataFrame, technique: str) -> DataFrame:
    """All rows ('none'), a subset that classifies them ('fcnn'), or prototypes moved to where they do so best ('ssma')."""
    if technique == "fcnn":
        return cut_lineage(rows.join(condense(rows)[0].select("event_id"), "event_id", "left_semi"))
    return cut_lineage(smp.memetic_selection(rows, "event_id", "class").select("event_id", "class", "features")) if technique == "ssma" else rows


def predict_classes(rows: DataFrame, test: DataFrame, learner: str) -> DataFrame:
    """(event_id, class, predicted) of test rows by a 'tree', a 'forest', 'pcard' or a vote of seven neighbours ('knn')."""
    from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector
    if learner == "pcard":
        return pcard_scores(rows, test).select("event_id", "class", "predicted")
    if learner == "knn":
        votes = knn_join(test, rows, 7, query_id="event_id", train_id="event_id").join(rows.select(F.col("event_id").alias("train_id"), F.col("class").alias("vote")), "train_id")
        share = votes.groupBy(F.col("query_id").alias("event_id")).agg(F.avg("vote").alias("share"))
        return test.join(share, "event_id").select("event_id", "class", (F.col("share") > 0.5).cast("int").alias("predicted"))
    settings = {"featuresCol": "fv", "labelCol": "label", "maxDepth": 8, "maxBins": 32, "seed": 42}
    model = RandomForestClassifier(numTrees=150, **settings) if learner == "forest" else DecisionTreeClassifier(**settings)
    fitted = model.fit(rows.select(F.col("class").cast("double").alias("label"), array_to_vector("features").alias("fv")))
    return fitted.transform(test.withColumn("fv", array_to_vector("features"))).select("event_id", "class", F.col("prediction").cast("int").alias("predicted"))


def imbalance_experiment(spark: SparkSession, data_dir: str, feature_selection: str = "chi2", balancing: str = "ros",
                         noise_filter: str = "none", instance_selection: str = "none",
                         learner: str = "tree") -> DataFrame:
    """The imbalanced-classification job: select features, rebalance, filter noise, select instances and fit a learner.
    Each stage takes the training rows that the one before left; test rows only get the feature selection.  One result
    row is appended to ``particle_experiment_results``."""
    train, test = select_features(spark, data_dir, feature_selection)
    rows = select_instances(filter_noise(rebalance(train, balancing), noise_filter), instance_selection)
    params = [F.lit(feature_selection).alias("feature_selection"), F.lit(balancing).alias("balancing"),
              F.lit(noise_filter).alias("noise_filter"), F.lit(instance_selection).alias("instance_selection"),
              F.lit(learner).alias("learner")]
    row = cut_lineage(_metrics_row(predict_classes(rows, test, learner)).select(*params, "*"))
    append_table(row, "particle_experiment_results")
    return row


def reduction_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What selecting features and instances costs: training rows left after each stage and recalls on test rows, for
    every combination.  All runs sample the larger class down, filter noise with forests and fit a tree.  The rows are
    appended to ``particle_reduction_results``."""
    runs = []
    for selection in ("none", "chi2", "pca"):
        train, test = select_features(spark, data_dir, selection)
        filtered = filter_noise(rebalance(train, "rus"), "hme")
        sizes = train.count(), filtered.count()
        for instances in ("none", "fcnn", "ssma"):
            rows = select_instances(filtered, instances)
            scores = ev.binary_confusion(predict_classes(rows, test, "tree"), "class", "predicted").first()
            recalls = [scores[hit] / max(1, scores[hit] + scores[miss]) for hit, miss in (("tp", "fn"), ("tn", "fp"))]
            runs.append((selection, instances, *sizes, rows.count(), *(scores[c] for c in ("tp", "fn", "fp", "tn")), recalls[0] * recalls[1]))
    found = spark.createDataFrame(runs, "feature_selection string, instance_selection string, rows_in long, rows_filtered long, "
                                        "rows_out long, tp long, fn long, fp long, tn long, tpr_tnr double")
    append_table(found, "particle_reduction_results")
    return found


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a grid of experiment flows (feature selection x balancing with a tree, plus a kNN flow) and
    summarises them: mean, deviation and best TPR x TNR per technique (each factor level), and the best
    flow per learner."""
    flows = [(fs, bal, "tree") for fs in ("none", "chi2") for bal in ("none", "ros", "rus")] + [("chi2", "rus", "knn")]
    runs = [imbalance_experiment(spark, data_dir, fs, bal, "none", "none", learner) for fs, bal, learner in flows]
    res = runs[0]
    for r in runs[1:]:
        res = res.unionByName(r)
    res = res.transform(cut_lineage)
    factors = ["feature_selection", "balancing", "noise_filter", "instance_selection", "learner"]
    long = res.select("tpr_tnr", "learner", *factors[:-1], F.expr(
        "stack(5, 'feature_selection', feature_selection, 'balancing', balancing, 'noise_filter', noise_filter, "
        "'instance_selection', instance_selection, 'learner', learner) AS (factor, level)"))
    tech = long.groupBy("factor", "level").agg(F.avg("tpr_tnr").alias("mean_tpr_tnr"),
                                               F.stddev_samp("tpr_tnr").alias("sd_tpr_tnr"),
                                               F.max("tpr_tnr").alias("best_tpr_tnr"))
    best = res.groupBy("learner").agg(F.max_by(F.struct(*factors[:-1]), "tpr_tnr").alias("flow"),
                                      F.max("tpr_tnr").alias("flow_tpr_tnr"))
    flows = best.select(F.lit("best_flow").alias("factor"), F.col("learner").alias("level"),
                        F.col("flow_tpr_tnr").alias("mean_tpr_tnr"), F.lit(None).cast("double").alias("sd_tpr_tnr"),
                        F.col("flow_tpr_tnr").alias("best_tpr_tnr"),
                        F.concat_ws("+", "flow.feature_selection", "flow.balancing", "flow.noise_filter",
                                    "flow.instance_selection").alias("flow"))
    return tech.withColumn("flow", F.lit(None).cast("string")).unionByName(flows)


def ssma_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memetic prototype selection with differential-evolution adjustment over stratified shards of the
    training rows; returns the adjusted prototypes."""
    train = complete_rows(spark, data_dir, "tra").select("event_id", "class", "features")
    return smp.memetic_selection(train, "event_id", "class")


NEIGHBOUR_COUNTS = (1, 3, 5, 7, 9, 11)


def resampled(train: DataFrame, technique: str) -> DataFrame:
    """(row, class, features): training rows as they are ('none'), with random rows of the larger class left out
    ('under') or of the smaller one repeated ('over') until both are equal, or with synthetic rows ('smote')."""
    counts = smp.class_counts(train, "class")
    minority, majority = smp.minority_majority(counts)
    few, many = counts[minority], counts[majority]
    rows = train.select("event_id", "class", "features")
    if technique == "under":
        rows = global_positions(rows.withColumn("_u", hash_uniform("event_id")), [F.col("_u"), F.col("event_id")], "_no", ["class"]).filter(F.col("_no") <= few)
    elif technique == "over":
        rows = smp.oversample(rows, "event_id", "class", minority, few, many).join(rows.drop("class"), "event_id")
    elif technique == "smote":
        minor = rows.filter(F.col("class") == minority)
        synthetic = smp.smote_rows(minor, minor, many - few, "event_id", 5)
        rows = rows.select("class", "features").unionByName(synthetic.select(F.lit(minority).cast("int").alias("class"), "features"))
    return cut_lineage(rows.select(F.monotonically_increasing_id().alias("row"), "class", "features"))


def resampling_roc(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """ROC curves on test rows of a neighbour vote whose training rows are resampled in four ways.

    ``k`` is the number of neighbours with the largest mean ROC area over folds of the training rows, which are
    resampled inside each fold; ties go to fewer neighbours.
    """
    from ..operators.models import standardized, standardizer
    train, test = complete_rows(spark, data_dir, "tra"), complete_rows(spark, data_dir, "tst")
    stats = {c: (m, s or 1.0) for c, (m, s) in standardizer(train, FEATURES).items()}
    train, test = (cut_lineage(d.select("event_id", "class", F.array(*standardized(FEATURES, stats)).alias("features"))) for d in (train, test))
    fold = F.floor(hash_uniform("event_id", 7) * folds)

    def scores(fit: DataFrame, held: DataFrame, technique: str, counts: tuple[int, ...]) -> DataFrame:
        sample = resampled(fit, technique)
        votes = knn_join(held, sample, max(counts), query_id="event_id", train_id="row").join(sample.select(F.col("row").alias("train_id"), F.col("class").alias("vote")), "train_id")
        shares = votes.groupBy("query_id").agg(F.array(*[F.struct(F.lit(k).alias("k"), F.avg(F.when(F.col("rank") <= k, F.col("vote"))).alias("score")) for k in counts]).alias("s"))
        return cut_lineage(shares.select(F.col("query_id").alias("event_id"), F.inline("s")).join(held.select("event_id", "class"), "event_id").withColumn("technique", F.lit(technique)))

    techniques = ("none", "under", "over", "smote")
    with ThreadPoolExecutor(4) as pool:
        tried = list(pool.map(lambda a: scores(train.filter(fold != a[1]), train.filter(fold == a[1]), a[0], NEIGHBOUR_COUNTS).withColumn("fold", F.lit(a[1])),
                              [(t, f) for t in techniques for f in range(folds)]))
        areas = ev.roc_curve(reduce(DataFrame.unionByName, tried), ["technique", "k", "fold"], "score", "class").filter("threshold IS NULL")
        best = {r["technique"]: r["best"]["k"] for r in areas.groupBy("technique", "k").agg(F.avg("auc").alias("auc")).groupBy("technique").agg(
            F.max(F.struct("auc", (-F.col("k")).alias("few"), "k")).alias("best")).collect()}
        final = list(pool.map(lambda t: scores(train, test, t, (best[t],)), techniques))
    curves = ev.roc_curve(reduce(DataFrame.unionByName, final), ["technique", "k"], "score", "class")
    return curves.select("technique", "threshold", "k", "tp", "fp", "tpr", "fpr", "auc")
