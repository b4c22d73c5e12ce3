"""Fuel-use (vehicle) jobs: profiling, normality and rank statistics, univariate and
multivariate outlier detection, and fuel-use regression models.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import t_isf_udf
from ..operators import outliers as out
from ..operators import profile as prof
from ..sources.tables import VEHICLE_COLUMNS, load
from ..session import cut_lineage

NUMERIC = VEHICLE_COLUMNS


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "vehicles")


def _long(spark, data_dir, keep=()):
    return prof.long_values(read_vehicles(spark, data_dir), NUMERIC, keep)


def _sql_long(keep: str = "") -> str:
    """SQL for the same long (column, value) view of the numeric columns."""
    k = f"{keep}, " if keep else ""
    return " UNION ALL ".join(f"SELECT {k}'{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM vehicles WHERE {c} IS NOT NULL"
                              for c in NUMERIC)


def mpg_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per right-closed fuel-use band and model year, with the share within the year."""
    v = read_vehicles(spark, data_dir)
    band = (F.when(F.col("mpg") <= 15, "low").when(F.col("mpg") <= 25, "mid")
            .when(F.col("mpg") <= 35, "high").otherwise("very_high"))
    per = v.groupBy("model_year", band.alias("band")).agg(F.count(F.lit(1)).alias("cars"))
    return per.withColumn("share", F.col("cars") / F.sum("cars").over(Window.partitionBy("model_year")))


MPG_BANDS_SQL = """
WITH b AS (SELECT model_year, CASE WHEN mpg <= 15 THEN 'low' WHEN mpg <= 25 THEN 'mid' WHEN mpg <= 35 THEN 'high'
                                   ELSE 'very_high' END AS band FROM vehicles)
SELECT model_year, band, count(*) AS cars, count(*) / sum(count(*)) OVER (PARTITION BY model_year) AS share
FROM b GROUP BY model_year, band
"""


def drop_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of numeric columns correlated above ``threshold`` in size, naming the second to drop."""
    c = prof.pair_correlations(read_vehicles(spark, data_dir), NUMERIC)
    return (c.filter(F.abs(F.col("correlation")) > threshold)
            .select(F.col("feature_a").alias("column_a"), F.col("feature_b").alias("column_b"), "correlation",
                    F.col("feature_b").alias("drop")))


def _pairs_sql(template: str) -> str:
    return " UNION ALL ".join(template.format(a=a, b=b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:])


DROP_CORRELATED_SQL = "SELECT * FROM (" + _pairs_sql(
    "SELECT '{a}' AS column_a, '{b}' AS column_b, corr({a}, {b}) AS correlation, '{b}' AS \"drop\" FROM vehicles "
    "WHERE {a} IS NOT NULL AND {b} IS NOT NULL") + ") WHERE abs(correlation) > 0.9"


def robust_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, scaled MAD, IQR, range and deviation of each numeric column."""
    return prof.robust_spread(_long(spark, data_dir)).withColumnRenamed("column", "column")


ROBUST_SPREAD_SQL = f"""
WITH l AS ({_sql_long()}),
b AS (SELECT "column", median(value) AS med, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
             max(value) - min(value) AS rng, stddev_samp(value) AS sd FROM l GROUP BY 1),
m AS (SELECT l."column", 1.4826 * median(abs(value - med)) AS mad FROM l JOIN b USING ("column") GROUP BY 1)
SELECT "column", med AS median, mad, q3 - q1 AS iqr, rng AS range, sd,
       CASE WHEN sd <> 0 THEN (q3 - q1) / sd END AS iqr_sd, CASE WHEN sd <> 0 THEN rng / sd END AS range_sd
FROM b JOIN m USING ("column")
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per numeric column and model year."""
    long = _long(spark, data_dir, keep=["model_year"])
    b = prof.box_stats(long, ["column", "model_year"])
    return b.select("column", "model_year", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


BOX_STATS_SQL = f"""
WITH l AS ({_sql_long("model_year")}),
q AS (SELECT "column", model_year, quantile_cont(value, 0.25) AS q1, median(value) AS med,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT "column", model_year, count(*) AS n, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING ("column", model_year) GROUP BY "column", model_year
"""


def mpg_histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of fuel use in 20 bins with kernel density and fitted normal curve at bin centres."""
    return prof.histogram_density(read_vehicles(spark, data_dir).select(F.col("mpg").alias("value")), 20)


MPG_HISTOGRAM_DENSITY_SQL = """
WITH x AS (SELECT mpg::DOUBLE AS v FROM vehicles WHERE mpg IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, avg(v) AS mu, stddev_samp(v) AS sd,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM x),
p AS (SELECT *, (hi - lo) / 20 AS w, 0.9 * least(sd, iqr / 1.34) * pow(n, -0.2) AS h FROM s),
b AS (SELECT CAST(k AS INTEGER) AS bin, lo + (k - 1) * w AS low, lo + k * w AS high, lo + (k - 0.5) * w AS c, p.*
      FROM p, range(1, 21) t(k)),
c AS (SELECT CAST(greatest(least(ceil((v - lo) / w), 20), 1) AS INTEGER) AS bin, count(*) AS cnt FROM x, p GROUP BY 1),
k AS (SELECT b.bin, sum(exp(-0.5 * pow((b.c - x.v) / b.h, 2))) AS ks FROM b, x GROUP BY b.bin)
SELECT b.bin, b.low, b.high, coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (b.n * b.w) AS density,
       k.ks / (b.n * b.h * sqrt(2 * pi())) AS kde,
       exp(-0.5 * pow((b.c - b.mu) / b.sd, 2)) / (b.sd * sqrt(2 * pi())) AS normal
FROM b JOIN k USING (bin) LEFT JOIN c USING (bin)
"""


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantile-quantile table of each numeric column on 99 probabilities."""
    return prof.qq_normal(_long(spark, data_dir))


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b between every pair of numeric columns."""
    return prof.kendall_tau_b(read_vehicles(spark, data_dir), NUMERIC)


KENDALL_TAU_SQL = "SELECT * FROM (" + _pairs_sql(
    "SELECT '{a}' AS column_a, '{b}' AS column_b, "
    "(SELECT count(*) FROM vehicles WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    "(SELECT sum(sign(p.{a} - q.{a}) * sign(p.{b} - q.{b})) / 2.0 / sqrt("
    "  (sum(CASE WHEN p.{a} <> q.{a} THEN 1 ELSE 0 END) / 2.0) * (sum(CASE WHEN p.{b} <> q.{b} THEN 1 ELSE 0 END) / 2.0))"
    " FROM vehicles p, vehicles q WHERE p.{a} IS NOT NULL AND p.{b} IS NOT NULL AND q.{a} IS NOT NULL AND q.{b} IS NOT NULL)"
    " AS tau_b") + ")"


def anderson_darling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anderson-Darling normality statistic of each numeric column, with the small-sample adjustment."""
    return prof.anderson_darling(_long(spark, data_dir))


def grubbs(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided Grubbs test for the most extreme value of each numeric column."""
    long = _long(spark, data_dir, keep=["car_id"])
    g = out.grubbs(long, "car_id")
    tcrit = t_isf_udf(F.lit(alpha) / (2 * F.col("n")), (F.col("n") - 2).cast("double"))
    n = F.col("n").cast("double")
    gcrit = ((n - 1) / F.sqrt(n)) * F.sqrt(F.pow(F.col("t"), 2) / (n - 2 + F.pow(F.col("t"), 2)))
    return (g.withColumn("t", tcrit).withColumn("g_crit", gcrit)
            .select("column", "car_id", "value", "g", "g_crit", (F.col("g") > F.col("g_crit")).alias("outlier")))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars with values strictly outside the quartile fences in any column, with extreme flags at 3 IQR."""
    return out.iqr_flags(read_vehicles(spark, data_dir), "car_id", NUMERIC)


IQR_OUTLIERS_SQL = f"""
WITH l AS ({_sql_long("car_id")}),
f AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
o AS (SELECT car_id, "column", value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1) AS ext,
             CASE "column" {" ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(NUMERIC))} END AS pos
      FROM l JOIN f USING ("column") WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
SELECT car_id, CAST(count(*) AS INTEGER) AS n_columns, list("column" ORDER BY pos) AS columns, bool_or(ext) AS extreme
FROM o GROUP BY car_id
"""


def outlier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score profile of every car flagged by the quartile fences."""
    v = read_vehicles(spark, data_dir)
    flagged = out.iqr_flags(v, "car_id", NUMERIC).select("car_id")
    return out.z_profile(v, flagged, "car_id", NUMERIC)


OUTLIER_PROFILES_SQL = f"""
WITH flagged AS ({IQR_OUTLIERS_SQL}),
w AS ({" UNION ALL ".join(f"SELECT car_id, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM vehicles" for c in NUMERIC)}),
m AS (SELECT "column", avg(value) AS mu, stddev_samp(value) AS sd FROM w GROUP BY 1)
SELECT w.car_id, w."column", w.value, (w.value - mu) / sd AS z
FROM w JOIN m USING ("column") WHERE w.car_id IN (SELECT car_id FROM flagged)
"""


SQL_CHECKS = [
    (mpg_bands, MPG_BANDS_SQL),
    (drop_correlated, DROP_CORRELATED_SQL),
    (robust_spread, ROBUST_SPREAD_SQL),
    (box_stats, BOX_STATS_SQL),
    (kendall_tau, KENDALL_TAU_SQL),
    (iqr_outliers, IQR_OUTLIERS_SQL),
    (outlier_profiles, OUTLIER_PROFILES_SQL),
]


TERMS = ["displacement", "horse_power", "weight", "acceleration", "model_year"]


def _complete_terms(spark, data_dir):
    v = read_vehicles(spark, data_dir)
    ok = F.col("mpg").isNotNull()
    for t in TERMS:
        ok = ok & F.col(t).isNotNull()
    return v.filter(ok)


def weight_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of fuel use on weight with standard errors, t tests, 95% intervals, R^2, adjusted R^2, sigma and F."""
    from ..functions.distributions import t_ppf
    from ..operators.models import ols
    fit = ols(read_vehicles(spark, data_dir), "mpg", ["weight"])
    q = t_ppf(0.975, fit["dof"])
    rows = [(name, float(b), float(se), float(t), float(p), float(b - q * se), float(b + q * se), fit["n"],
             fit["sigma"], fit["r2"], fit["adj_r2"], fit["f"])
            for name, b, se, t, p in zip(["intercept", "weight"], fit["beta"], fit["se"], fit["t"], fit["p"])]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t double, p_value double, "
                                       "ci_low double, ci_high double, n bigint, sigma double, r2 double, "
                                       "adj_r2 double, f double")


WEIGHT_OLS_SQL = """
WITH s AS (SELECT count(*) AS n, regr_slope(mpg, weight) AS b1, regr_intercept(mpg, weight) AS b0,
                  regr_r2(mpg, weight) AS r2, regr_sxx(mpg, weight) AS sxx, avg(weight) AS mx,
                  regr_syy(mpg, weight) AS syy FROM vehicles),
e AS (SELECT n, b0, b1, r2, sxx, mx, sqrt(syy * (1 - r2) / (n - 2)) AS sigma FROM s)
SELECT 'weight' AS term, b1 AS estimate, sigma / sqrt(sxx) AS std_error, b1 / (sigma / sqrt(sxx)) AS t,
  n, sigma, r2, 1 - (1 - r2) * (n - 1) / (n - 2) AS adj_r2, r2 / ((1 - r2) / (n - 2)) AS f FROM e
UNION ALL
SELECT 'intercept', b0, sigma * sqrt(1.0 / n + mx * mx / sxx), b0 / (sigma * sqrt(1.0 / n + mx * mx / sxx)),
  n, sigma, r2, 1 - (1 - r2) * (n - 1) / (n - 2), r2 / ((1 - r2) / (n - 2)) FROM e
"""


def term_screening(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Single-term R^2, full-model p-values, drop-one R^2 and backward elimination for the five terms.
    One distributed Gram matrix serves every sub-model."""
    import numpy as np
    from ..operators.models import gram, ols_from_gram
    df = _complete_terms(spark, data_dir)
    n, xtx, xty, yty = gram(df, [F.lit(1.0)] + [F.col(t).cast("double") for t in TERMS], F.col("mpg"))[None]
    ybar = xty[0] / n

    def fit(idx):
        cols = [0] + [i + 1 for i in idx]
        return ols_from_gram(n, xtx[np.ix_(cols, cols)], xty[cols], yty, ybar)

    full = fit(range(len(TERMS)))
    kept = list(range(len(TERMS)))
    while kept:
        f = fit(kept)
        ps = f["p"][1:]
        worst = max(range(len(kept)), key=lambda i: ps[i])
        if ps[worst] > alpha:
            kept.pop(worst)
        else:
            break
    rows = []
    for i, t in enumerate(TERMS):
        rows.append((t, fit([i])["r2"], full["p"][i + 1], fit([j for j in range(len(TERMS)) if j != i])["r2"], i in kept))
    return spark.createDataFrame(rows, "term string, r2_single double, p_full double, r2_drop double, kept boolean")


def fold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation (fold = car_id mod 5) of the five-term regression: training and test errors.
    Each fold's model is the total Gram matrix minus that fold's own, so one aggregate fits all folds."""
    import numpy as np
    from ..operators.models import gram, ols_from_gram
    df = _complete_terms(spark, data_dir).withColumn("fold", (F.col("car_id") % 5).cast("int"))
    cols = [F.lit(1.0)] + [F.col(t).cast("double") for t in TERMS]
    per = gram(df, cols, F.col("mpg"), F.col("fold"))
    tot_n = sum(v[0] for v in per.values())
    tot_xtx = sum(v[1] for v in per.values())
    tot_xty = sum(v[2] for v in per.values())
    tot_yy = sum(v[3] for v in per.values())
    models = {}
    for f, (n, xtx, xty, yy) in per.items():
        tn, txx, txy, tyy = tot_n - n, tot_xtx - xtx, tot_xty - xty, tot_yy - yy
        models[f] = ols_from_gram(tn, txx, txy, tyy, txy[0] / tn)["beta"]

    def predict(fold_col):
        out = None
        for f, beta in models.items():
            e = F.lit(float(beta[0]))
            for b, t in zip(beta[1:], TERMS):
                e = e + F.lit(float(b)) * F.col(t).cast("double")
            out = F.when(F.col(fold_col) == f, e) if out is None else out.when(F.col(fold_col) == f, e)
        return out

    folds = sorted(per)
    rows = df.withColumn("_pred", predict("fold"))
    train_long = df.select("car_id", "mpg", *TERMS, F.explode(F.array_remove(F.array(*[F.lit(f) for f in folds]),
                                                                               F.col("fold"))).alias("model_fold"))
    train_pred = predict("model_fold")
    train_mse = (train_long.withColumn("_p", train_pred).groupBy(F.col("model_fold").alias("fold"))
                 .agg(F.avg(F.pow(F.col("mpg") - F.col("_p"), 2)).alias("train_mse")))
    test = rows.groupBy("fold").agg(
        F.avg(F.pow(F.col("mpg") - F.col("_pred"), 2)).alias("test_mse"),
        F.avg(F.abs(F.col("mpg") - F.col("_pred"))).alias("test_mae"),
        F.sum(F.pow(F.col("mpg") - F.col("_pred"), 2)).alias("_sse"), F.var_pop("mpg").alias("_v"),
        F.count(F.lit(1)).alias("_n"))
    out = train_mse.join(test, "fold").select(
        "fold", "train_mse", "test_mse", F.sqrt("test_mse").alias("test_rmse"), "test_mae",
        (1 - F.col("_sse") / (F.col("_v") * F.col("_n"))).alias("test_r2"))
    mean = out.agg(*[F.avg(c).alias(c) for c in ["train_mse", "test_mse", "test_rmse", "test_mae", "test_r2"]])
    return out.unionByName(mean.select(F.lit(None).cast("int").alias("fold"), "*"))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail checks of the fuel-use-on-weight regression: residual error, F test, R^2,
    Breusch-Pagan heteroscedasticity and Durbin-Watson autocorrelation (residuals in car_id order)."""
    from ..functions.distributions import chi2_sf, f_sf
    from ..operators.models import ols
    from ..operators.relational import global_positions
    v = read_vehicles(spark, data_dir)
    fit = ols(v, "mpg", ["weight"])
    b0, b1 = fit["beta"]
    res = v.select("car_id", "weight", (F.col("mpg") - F.lit(float(b0)) - F.lit(float(b1)) * F.col("weight")).alias("e"))
    res = res.withColumn("e2", F.col("e") * F.col("e"))
    aux = ols(res, "e2", ["weight"])
    mean_mpg = v.agg(F.avg("mpg")).first()[0]
    pos = global_positions(res, [F.col("car_id")], "pos")
    prev = pos.select((F.col("pos") + 1).alias("pos"), F.col("e").alias("ep"))
    dw = pos.join(prev, "pos").agg(F.sum(F.pow(F.col("e") - F.col("ep"), 2))).first()[0]
    sigma_ratio = fit["sigma"] / mean_mpg
    f_p = f_sf(fit["f"], 1, fit["dof"])
    bp = fit["n"] * aux["r2"]
    bp_p = chi2_sf(bp, 1)
    row = (sigma_ratio, sigma_ratio < 0.1, f_p, f_p < 0.05, fit["r2"], fit["r2"] > 0.8, bp, bp_p, bp_p >= 0.05,
           float(dw / fit["sse"]))
    return spark.createDataFrame([row], "sigma_ratio double, sigma_ok boolean, f_p double, f_ok boolean, r2 double, "
                                        "r2_ok boolean, bp double, bp_p double, bp_ok boolean, dw double")


def spline_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural cubic spline of fuel use on weight (knots at the quartiles, boundary knots at the extremes),
    returned as fitted values on the weight grid 1600, 1700, ..., 5200."""
    from ..operators.models import gram, ols_from_gram
    v = read_vehicles(spark, data_dir)
    q = v.agg(F.min("weight"), F.percentile("weight", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))),
              F.max("weight")).first()
    raw = [float(q[0])] + [float(x) for x in q[1]] + [float(q[2])]
    lo, span = raw[0], (raw[-1] - raw[0]) or 1.0
    # The spline space does not change under an affine map of weight; mapping it to [0, 1] keeps the
    # Gram matrix of the cubic terms well conditioned.
    knots = [(k - lo) / span for k in raw]
    basis = natural_spline_basis((F.col("weight").cast("double") - lo) / span, knots)
    n, xtx, xty, yty = gram(v, [F.lit(1.0)] + basis, F.col("mpg"))[None]
    beta = ols_from_gram(n, xtx, xty, yty, xty[0] / n)["beta"]
    grid = spark.range(16, 53).select((F.col("id") * 100).cast("int").alias("weight"))
    gb = natural_spline_basis((F.col("weight").cast("double") - lo) / span, knots)
    fitted = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], gb):
        fitted = fitted + F.lit(float(b)) * c
    return grid.select("weight", fitted.alias("fitted"))


def natural_spline_basis(x, knots):
    """Truncated-power basis of the natural cubic spline with the given knots (first and last are boundary
    knots): x and d_k - d_(K-1), d_k = ((x - k_k)^3_+ - (x - k_K)^3_+) / (k_K - k_k)."""
    def cube(k):
        return F.pow(F.greatest(x - F.lit(k), F.lit(0.0)), 3)

    last = knots[-1]

    def d(k):
        return (cube(k) - cube(last)) / F.lit(last - k)

    return [x] + [d(knots[j]) - d(knots[-2]) for j in range(len(knots) - 2)]


def _scaled_split(spark, data_dir):
    from ..operators.models import standardized, standardizer
    df = _complete_terms(spark, data_dir)
    train = df.filter(F.col("car_id") % 5 != 0)
    st = standardizer(train, TERMS)
    feats = F.array(*standardized(TERMS, st))
    return (train.select("car_id", "mpg", feats.alias("features")),
            df.filter(F.col("car_id") % 5 == 0).select("car_id", "mpg", feats.alias("features")))


def knn_regression(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Seven-nearest-neighbour regression of fuel use on standardized terms (test cars: car_id mod 5 = 0)."""
    from ..operators.neighbors import knn_join
    train, test = _scaled_split(spark, data_dir)
    nn = knn_join(test, train, k, query_id="car_id", train_id="car_id")
    pred = (nn.join(train.select(F.col("car_id").alias("train_id"), F.col("mpg").alias("nm")), "train_id")
            .groupBy("query_id").agg(F.avg("nm").alias("predicted")))
    return (test.select("car_id", "mpg").join(pred.withColumnRenamed("query_id", "car_id"), "car_id")
            .withColumn("abs_error", F.abs(F.col("mpg") - F.col("predicted"))))


KNN_REGRESSION_SQL = """
WITH c AS (SELECT * FROM vehicles WHERE mpg IS NOT NULL AND displacement IS NOT NULL AND horse_power IS NOT NULL
           AND weight IS NOT NULL AND acceleration IS NOT NULL AND model_year IS NOT NULL),
s AS (SELECT avg(displacement) m1, stddev_samp(displacement) s1, avg(horse_power) m2, stddev_samp(horse_power) s2,
             avg(weight) m3, stddev_samp(weight) s3, avg(acceleration) m4, stddev_samp(acceleration) s4,
             avg(model_year) m5, stddev_samp(model_year) s5 FROM c WHERE car_id % 5 <> 0),
z AS (SELECT car_id, mpg, car_id % 5 = 0 AS is_test, (displacement - m1) / s1 AS a, (horse_power - m2) / s2 AS b,
             (weight - m3) / s3 AS c3, (acceleration - m4) / s4 AS d, (model_year - m5) / s5 AS e FROM c, s),
d AS (SELECT q.car_id, q.mpg, t.mpg AS nm, row_number() OVER (PARTITION BY q.car_id ORDER BY
        sqrt(pow(q.a - t.a, 2) + pow(q.b - t.b, 2) + pow(q.c3 - t.c3, 2) + pow(q.d - t.d, 2) + pow(q.e - t.e, 2)), t.car_id) AS r
      FROM z q JOIN z t ON q.is_test AND NOT t.is_test)
SELECT car_id, any_value(mpg) AS mpg, avg(nm) AS predicted, abs(any_value(mpg) - avg(nm)) AS abs_error
FROM d WHERE r <= 7 GROUP BY car_id
"""


def rbf_network(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Radial-basis network: Gaussian bases at 10 k-means centres of the standardized terms (width = the
    cluster's root-mean-square distance, or dmax / sqrt(2k) for single-row clusters) and a least-squares
    linear output layer."""
    import numpy as np
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from ..operators.models import gram, ols_from_gram
    train, test = _scaled_split(spark, data_dir)
    model = KMeans(k=k, seed=42, maxIter=200, featuresCol="v").fit(train.withColumn("v", array_to_vector("features")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(train.withColumn("v", array_to_vector("features")))

    def sqdist(c):
        return F.aggregate(F.zip_with("features", F.array(*[F.lit(x) for x in c]), lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda s, x: s + x)

    d2 = F.element_at(F.array(*[sqdist(c) for c in centres]), F.col("prediction") + 1)
    spread = {r["prediction"]: (r["n"], r["ms"]) for r in
              assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"), F.avg(d2).alias("ms")).collect()}
    dmax = max(np.linalg.norm(np.array(a) - np.array(b)) for a in centres for b in centres)
    widths = []
    for i in range(len(centres)):
        n, ms = spread.get(i, (0, 0.0))
        s = float(np.sqrt(ms)) if n > 1 and ms > 0 else dmax / np.sqrt(2 * k)
        widths.append(s)
    bases = [F.exp(-sqdist(c) / F.lit(2 * s * s)) for c, s in zip(centres, widths)]
    n, xtx, xty, yty = gram(train, [F.lit(1.0)] + bases, F.col("mpg"))[None]
    beta = ols_from_gram(n, xtx, xty, yty, xty[0] / n)["beta"]
    pred = F.lit(float(beta[0]))
    for b, e in zip(beta[1:], bases):
        pred = pred + F.lit(float(b)) * e
    return test.select("car_id", "mpg", pred.alias("predicted"))

SQL_CHECKS += [(knn_regression, KNN_REGRESSION_SQL)]


def _zscored(spark, data_dir):
    """Cars with every numeric column present, each column standardized over those cars."""
    from ..operators.models import standardized, standardizer
    v = read_vehicles(spark, data_dir)
    ok = F.lit(True)
    for c in NUMERIC:
        ok = ok & F.col(c).isNotNull()
    v = v.filter(ok)
    st = standardizer(v, NUMERIC)
    return v.select("car_id", F.array(*standardized(NUMERIC, st)).alias("features"))


def lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local outlier factor of every car on z-scored columns with five neighbours, ranked."""
    from ..operators.outliers import local_outlier_factor
    from ..operators.relational import global_positions
    scores = local_outlier_factor(_zscored(spark, data_dir), "car_id", 5)
    ranked = global_positions(scores, [F.round("lof", 10).desc(), F.col("car_id")], "rank")
    return ranked.select("car_id", "lof", F.col("rank").cast("bigint"))


LOF_SQL = """
WITH c AS (SELECT * FROM vehicles WHERE displacement IS NOT NULL AND horse_power IS NOT NULL AND weight IS NOT NULL
           AND acceleration IS NOT NULL AND model_year IS NOT NULL AND mpg IS NOT NULL),
s AS (SELECT avg(displacement) m1, stddev_samp(displacement) s1, avg(horse_power) m2, stddev_samp(horse_power) s2,
             avg(weight) m3, stddev_samp(weight) s3, avg(acceleration) m4, stddev_samp(acceleration) s4,
             avg(model_year) m5, stddev_samp(model_year) s5, avg(mpg) m6, stddev_samp(mpg) s6 FROM c),
z AS (SELECT car_id, (displacement - m1) / s1 AS a, (horse_power - m2) / s2 AS b, (weight - m3) / s3 AS c3,
             (acceleration - m4) / s4 AS d, (model_year - m5) / s5 AS e, (mpg - m6) / s6 AS f FROM c, s),
d AS (SELECT p.car_id AS p, o.car_id AS o, sqrt(pow(p.a - o.a, 2) + pow(p.b - o.b, 2) + pow(p.c3 - o.c3, 2)
             + pow(p.d - o.d, 2) + pow(p.e - o.e, 2) + pow(p.f - o.f, 2)) AS dist FROM z p JOIN z o ON p.car_id <> o.car_id),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY dist, o) AS rk FROM d),
kd AS (SELECT p, dist AS kd FROM r WHERE rk = 5),
nb AS (SELECT d.p, d.o, d.dist FROM d JOIN kd USING (p) WHERE d.dist <= kd.kd),
lrd AS (SELECT nb.p, 1.0 / avg(greatest(kd.kd, nb.dist)) AS lrd FROM nb JOIN kd ON kd.p = nb.o GROUP BY nb.p),
l AS (SELECT nb.p AS car_id, avg(lo.lrd) / any_value(lp.lrd) AS lof FROM nb JOIN lrd lo ON lo.p = nb.o
      JOIN lrd lp ON lp.p = nb.p GROUP BY nb.p)
SELECT car_id, lof, row_number() OVER (ORDER BY round(lof, 10) DESC, car_id) AS rank FROM l
"""


def pure_multivariate(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top-20 LOF cars that no single column flags by the quartile fences: outliers only in combination."""
    ranked = lof(spark, data_dir).filter(F.col("rank") <= top)
    flagged = iqr_outliers(spark, data_dir).select("car_id")
    return ranked.join(flagged, "car_id", "left_anti")


PURE_MULTIVARIATE_SQL = f"""
WITH l AS ({LOF_SQL}), f AS ({IQR_OUTLIERS_SQL})
SELECT car_id, lof, rank FROM l WHERE rank <= 20 AND car_id NOT IN (SELECT car_id FROM f)
"""


def centroid_outliers(spark: SparkSession, data_dir: str, k: int = 3, top: int = 10) -> DataFrame:
    """The ten cars farthest from their own k-means centre (k = 3, Lloyd fixed point) on z-scored columns."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    z = _zscored(spark, data_dir).withColumn("v", array_to_vector("features"))
    model = KMeans(k=k, seed=42, maxIter=1000, tol=0.0, featuresCol="v").fit(z)
    assigned = model.transform(z).select("car_id", "features", F.col("prediction").alias("cluster"))
    dim = len(NUMERIC)
    cent = assigned.groupBy("cluster").agg(F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("c"))
    d = F.sqrt(F.aggregate(F.zip_with("features", "c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    out = assigned.join(cent, "cluster").select("car_id", (F.col("cluster") + 1).cast("int").alias("cluster"),
                                                d.alias("distance"))
    return out.orderBy(F.col("distance").desc(), "car_id").limit(top)

SQL_CHECKS += [(lof, LOF_SQL), (pure_multivariate, PURE_MULTIVARIATE_SQL),
               (mpg_histogram_density, MPG_HISTOGRAM_DENSITY_SQL)]


def kmedoids(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k-medoids (k = 3) of cars on z-scored columns: centres are real cars."""
    from ..operators.outliers import kmedoids as km
    return km(_zscored(spark, data_dir), "car_id", k)


def robust_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweighted MCD Mahalanobis distances of complete cars, flagged against a family-wise chi-square cut-off."""
    from ..operators.outliers import mcd_distances
    v = read_vehicles(spark, data_dir)
    ok = F.lit(True)
    for c in NUMERIC:
        ok = ok & F.col(c).isNotNull()
    return mcd_distances(v.filter(ok), "car_id", NUMERIC)


def expected_normal_distance(squared_norm: float, dims: int) -> float:
    """Mean distance from a point to a standard normal vector.

    sqrt(2) G((d + 1) / 2) / G(d / 2) 1F1(-1/2; d/2; -z) with z half the squared norm, rewritten as
    exp(-z) 1F1((d + 1) / 2; d/2; z), whose terms are all positive.  Terms peak near z and vanish a dozen
    times its square root away from there, so only those are summed, from their logarithms.
    """
    import math

    import numpy as np
    z, a, b = squared_norm / 2, (dims + 1) / 2, dims / 2
    first = math.sqrt(2) * math.exp(math.lgamma(a) - math.lgamma(b))
    if z == 0:
        return first
    width = 12 * math.sqrt(z) + 60
    k = np.arange(max(0, math.floor(z - width)), math.ceil(z + width))
    log_gamma = np.vectorize(math.lgamma)
    terms = -z + k * math.log(z) - log_gamma(k + 1) + log_gamma(k + a) - math.lgamma(a) - log_gamma(k + b) + math.lgamma(b)
    return first * float(np.exp(terms).sum())


def energy_normality(spark: SparkSession, data_dir: str, block_rows: int = 20000) -> DataFrame:
    """Energy test statistic of multivariate normality (Szekely and Rizzo) for the complete numeric rows.

    Rows are whitened with their mean and covariance; E|y - Z| against a standard normal Z
    has a closed form per row (a confluent hypergeometric series), and the mean pairwise
    distance of the sample is summed block against block in cogroup tasks that return
    one number each, so no pair is ever materialised.
    """
    import math

    import numpy as np
    from pyspark.sql import types as T
    from ..operators.models import gram
    from ..operators.outliers import all_blocks, block_of, distance_tiles, meet, pair_blocks
    v = read_vehicles(spark, data_dir)
    ok = F.lit(True)
    for c in NUMERIC:
        ok = ok & F.col(c).isNotNull()
    v = v.filter(ok)
    p = len(NUMERIC)
    cnt, xtx, _, _ = gram(v, [F.lit(1.0)] + [F.col(c).cast("double") for c in NUMERIC])[None]
    mean = xtx[0, 1:] / cnt
    cov = (xtx[1:, 1:] - cnt * np.outer(mean, mean)) / (cnt - 1)
    w = np.linalg.inv(np.linalg.cholesky(cov))
    y = F.array(*[sum(F.lit(float(w[i, j])) * (F.col(c).cast("double") - F.lit(float(mean[j])))
                      for j, c in enumerate(NUMERIC)) for i in range(p)])
    ys = v.select("car_id", y.alias("y")).transform(cut_lineage)
    n = cnt
    nb = pair_blocks(n, block_rows)
    ga = math.exp(math.lgamma((p + 1) / 2) - math.lgamma(p / 2))

    @F.pandas_udf(T.DoubleType())
    def expected_to_normal(arr: pd.Series) -> pd.Series:
        return pd.Series([expected_normal_distance(float(np.dot(a, a)), p) for a in arr])

    schema = T.StructType([T.StructField("s", T.DoubleType())])

    def pair_sum(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"s": pd.Series([], dtype="float64")})
        total = sum(float(d.sum()) for _, _, d in distance_tiles(np.stack(a["y"].to_numpy()), np.stack(b["y"].to_numpy())))
        # Each pair of different blocks is met once and counts for both orders.
        return pd.DataFrame({"s": [total if a["ba"].iloc[0] == a["bb"].iloc[0] else 2 * total]})

    blk = block_of("car_id", nb)
    left = ys.withColumn("ba", blk).withColumn("bb", all_blocks(nb)).where("ba <= bb")
    right = ys.withColumn("bb", blk).withColumn("ba", all_blocks(nb)).where("ba <= bb")
    s_pairs = (meet(left, right, ["ba", "bb"], pair_sum, schema)
               .agg(F.sum("s")).first()[0])
    e_yz = ys.agg(F.avg(expected_to_normal("y"))).first()[0]
    e_zz = 2 * ga
    stat = n * (2 * e_yz - e_zz - s_pairs / (n * n))
    return spark.createDataFrame([(int(n), p, float(stat))], "n bigint, dims int, statistic double")


def mlp_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network (two hidden layers of 16) for fuel use on min-max scaled terms, trained on car_id mod 5 in
    2..4 with early stopping on car_id mod 5 = 1; predictions for car_id mod 5 = 0, unscaled."""
    from pyspark.sql import types as T
    from ..operators.models import mlp_regressor as fit_mlp
    df = _complete_terms(spark, data_dir)
    split = F.when(F.col("car_id") % 5 == 0, "test").when(F.col("car_id") % 5 == 1, "valid").otherwise("train")
    df = df.withColumn("split", split)
    cols = TERMS + ["mpg"]
    r = df.filter(F.col("split") == "train").agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                                                 *[F.max(c).alias(f"hi_{c}") for c in cols]).first()

    def scale(c):
        width = (r[f"hi_{c}"] - r[f"lo_{c}"]) or 1.0
        return ((F.col(c) - F.lit(r[f"lo_{c}"])) / F.lit(width)).alias(c)

    scaled = df.select("car_id", "split", F.col("mpg").alias("mpg_raw"), *[scale(c) for c in cols])
    predict = fit_mlp(scaled, TERMS, "mpg", "split")
    lo, width = r["lo_mpg"], (r["hi_mpg"] - r["lo_mpg"]) or 1.0

    @F.pandas_udf(T.DoubleType())
    def unscaled(*xs: pd.Series) -> pd.Series:
        import numpy as np
        X = np.column_stack([x.to_numpy(dtype="float64") for x in xs])
        return pd.Series(predict(X) * width + lo)

    test = scaled.filter(F.col("split") == "test")
    return test.select("car_id", F.col("mpg_raw").alias("mpg"), unscaled(*[F.col(c) for c in TERMS]).alias("predicted"))


FORMULAS = [
    "weight*model_year",
    "weight*model_year + acceleration*displacement",
    "weight*model_year + acceleration*weight",
    "weight*model_year + acceleration*model_year",
    "weight*model_year + log(weight)",
    "weight*model_year + acceleration*weight + log(weight)",
    "weight + model_year + log(weight)",
    "weight + log(weight)",
    "log(weight)",
    "acceleration + log(weight) + log(displacement)",
    "weight + weight^2 + weight^3",
]


def formula_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and significance of FORMULAS for fuel use, with interactions, logarithms and powers."""
    from ..operators.formulas import fit_formulas
    cars = read_vehicles(spark, data_dir).filter("displacement > 0 AND weight > 0")
    fits = fit_formulas(cars, "mpg", FORMULAS)
    rows = [(name, len(f["terms"]), f["r2"], f["adj_r2"], f["sigma"], f["f"], float(min(abs(f["t"][1:])))) for name, f in fits.items()]
    return spark.createDataFrame(rows, "formula string, terms int, r2 double, adj_r2 double, residual_error double, f double, min_t double")


SMOOTHS = [("polynomial", 1), ("polynomial", 2), ("polynomial", 3), ("cubic", 2), ("cubic", 5), ("cubic", 6), ("cubic", 9), ("natural", 3), ("natural", 15)]


def smooth_comparison(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated errors of fuel use modelled as one smooth curve of displacement plus one of acceleration.

    Knots come from the training cars of each fold.  One pass over the cars sums the products of all designs, and a
    second one the errors of all fits.
    """
    import numpy as np
    import pandas as pd

    from ..functions.splines import smooth_basis
    cars = read_vehicles(spark, data_dir).select(*[F.col(c).cast("double") for c in ("displacement", "acceleration", "mpg")], (F.col("car_id") % folds).cast("int").alias("fold")).dropna()
    places = {s: [i / (s + 1) for i in range(s + 2)] for _, s in SMOOTHS}
    every = sorted({p for ps in places.values() for p in ps})
    quantiles = F.array(*[F.lit(p) for p in every])
    held = F.explode(F.array_remove(F.array(*[F.lit(f) for f in range(folds)]), F.col("fold"))).alias("held")
    knots = {r["held"]: r for r in cars.select("*", held).groupBy("held").agg(
        F.percentile("displacement", quantiles).alias("displacement"), F.percentile("acceleration", quantiles).alias("acceleration")).collect()}

    def design(part: pd.DataFrame, family: str, size: int, fold: int) -> np.ndarray:
        columns = [np.ones((len(part), 1))]
        for c in ("displacement", "acceleration"):
            columns.append(smooth_basis(family, size, part[c].to_numpy(), [knots[fold][c][every.index(p)] for p in places[size]]))
        return np.hstack(columns)

    models = [(family, size, f) for family, size in SMOOTHS for f in sorted(knots)]

    def products(parts):
        sums = {}
        for part in parts:
            for m, (family, size, f) in enumerate(models):
                rows = part[part["fold"] != f]
                x = np.column_stack([design(rows, family, size, f), rows["mpg"]])
                sums[m] = sums.get(m, 0) + x.T @ x
        yield pd.DataFrame({"model": list(sums), "products": [s.ravel() for s in sums.values()]})

    cells = cars.mapInPandas(products, "model int, products array<double>").select("model", F.posexplode("products").alias("cell", "value"))
    summed = cells.groupBy("model", "cell").agg(F.sum("value").alias("value")).groupBy("model").agg(F.sort_array(F.collect_list(F.struct("cell", "value"))).alias("cells"))
    totals = {r["model"]: np.array([c["value"] for c in r["cells"]]) for r in summed.collect()}
    fits = []
    for m in range(len(models)):
        xx = totals[m].reshape(int(len(totals[m]) ** 0.5), -1)
        # Basis columns sum to the constant, so the shortest of the equal solutions is taken.
        fits.append(np.linalg.pinv(xx[:-1, :-1], rcond=1e-12, hermitian=True) @ xx[:-1, -1])

    def errors(parts):
        for part in parts:
            for m, (family, size, f) in enumerate(models):
                rows = part[part["fold"] == f]
                if len(rows):
                    miss = rows["mpg"].to_numpy() - design(rows, family, size, f) @ fits[m]
                    yield pd.DataFrame({"family": [family], "size": [size], "n": [len(rows)], "squares": [(miss**2).sum()], "absolute": [np.abs(miss).sum()]})

    found = cars.mapInPandas(errors, "family string, size int, n long, squares double, absolute double").groupBy("family", "size").agg(
        (F.sum("squares") / F.sum("n")).alias("mse"), (F.sum("absolute") / F.sum("n")).alias("mae"))
    spread = cars.agg(F.max("mpg") - F.min("mpg")).scalar()
    share = found.select("family", "size", "mse", (100 * F.col("mae") / spread).alias("error_share"))
    return share.withColumn("best", F.col("error_share") == F.min("error_share").over(Window.partitionBy()))
