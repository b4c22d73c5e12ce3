"""Column profiling and one-sample or two-sample statistics.

Wide tables are turned into long (column, value) rows with ``stack`` — a narrow,
per-row expansion — so one grouped aggregate profiles every column at once, with
partial aggregation before the shuffle.  Exact quantiles use Spark's ``percentile``,
whose buffer is a value-to-count map: memory follows the distinct values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import distributions as D
from ..functions.stats import normal_cdf_udf, normal_scores_udf, normal_sf_udf
from .relational import global_positions, prefix_sum_before
from ..session import cut_lineage


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column",
                value: str = "value", drop_null: bool = True) -> DataFrame:
    """Unpivot ``cols`` into (keep..., column, value) rows, values cast to double."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    out = df.select(*keep, F.expr(f"stack({len(cols)}, {pairs}) AS (`{name}`, `{value}`)"))
    return out.filter(F.col(value).isNotNull()) if drop_null else out


def column_order(cols: Sequence[str], name: str = "column") -> Column:
    """Position of each column name in ``cols`` (for ordering long outputs as the table does)."""
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col(name))


def quantiles(long: DataFrame, by: Sequence[str], probs: dict[str, float], value: str = "value",
              accuracy: int | None = None) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, one column per named probability; exact by
    default, or the bounded-memory ``percentile_approx`` sketch when ``accuracy`` is given."""
    names = list(probs)
    grid = F.array(*[F.lit(p) for p in probs.values()])
    arr = (F.percentile_approx(F.col(value), grid, F.lit(accuracy)) if accuracy
           else F.percentile(F.col(value), grid))
    out = long.groupBy(*by).agg(arr.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def robust_spread(long: DataFrame, by: Sequence[str] = ("column",)) -> DataFrame:
    """Median, scaled MAD, IQR, range and sample deviation per group, also in deviation units."""
    by = list(by)
    base = long.groupBy(*by).agg(
        F.percentile("value", F.lit(0.5)).alias("median"),
        F.percentile("value", F.lit(0.25)).alias("q1"),
        F.percentile("value", F.lit(0.75)).alias("q3"),
        (F.max("value") - F.min("value")).alias("range"),
        F.stddev_samp("value").alias("sd"))
    mad = (long.join(base.select(*by, "median"), by)
           .groupBy(*by).agg((1.4826 * F.percentile(F.abs(F.col("value") - F.col("median")), F.lit(0.5))).alias("mad")))
    sd_ok = F.col("sd") != 0
    return (base.join(mad, by)
            .select(*by, "median", "mad", (F.col("q3") - F.col("q1")).alias("iqr"), "range", "sd",
                    F.when(sd_ok, (F.col("q3") - F.col("q1")) / F.col("sd")).alias("iqr_sd"),
                    F.when(sd_ok, F.col("range") / F.col("sd")).alias("range_sd")))


def box_stats(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Box-plot numbers per group: hinges, whiskers (most extreme values inside the 1.5 IQR fences), outliers."""
    by = list(by)
    q = quantiles(long, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = long.join(q, by)
    return joined.groupBy(*by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"))


def qq_normal(long: DataFrame, by: Sequence[str] = ("column",), probs: Sequence[float] | None = None) -> DataFrame:
    """Sample quantiles against normal quantiles (mean + sd * z_p) on a probability grid."""
    by = list(by)
    probs = list(probs or [round(i / 100, 2) for i in range(1, 100)])
    zs = [D.normal_ppf(p) for p in probs]
    agg = long.groupBy(*by).agg(F.percentile("value", F.array(*[F.lit(p) for p in probs])).alias("_q"),
                                F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    grid = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("q"),
                        F.array(*[F.lit(z) for z in zs]).alias("z"))
    return agg.select(*by, "_m", "_s", F.explode(grid).alias("g")).select(
        *by, F.col("g.p").alias("p"), F.col("g.q").alias("sample"),
        (F.col("_m") + F.col("_s") * F.col("g.z")).alias("theoretical"))


def skewness(long: DataFrame, by: Sequence[str] = ("column",), threshold: float = 1.0) -> DataFrame:
    """Moment skewness m3 / m2^1.5 (n divisor) per group and whether it exceeds ``threshold`` in size."""
    by = list(by)
    m = long.groupBy(*by).agg(F.avg("value").alias("_m"))
    mom = (long.join(m, by).groupBy(*by)
           .agg(F.avg(F.pow(F.col("value") - F.col("_m"), 2)).alias("m2"),
                F.avg(F.pow(F.col("value") - F.col("_m"), 3)).alias("m3")))
    sk = F.when(F.col("m2") > 0, F.col("m3") / F.pow(F.col("m2"), 1.5))
    return mom.select(*by, sk.alias("skewness"), (F.abs(sk) > threshold).alias("skewed"))


def anderson_darling(long: DataFrame, by: Sequence[str] = ("column",)) -> DataFrame:
    """Anderson-Darling statistic for normality with estimated mean and deviation.

    With z_j = Phi((x_(j) - mean) / sd), A^2 = -n - (1/n) sum_j [(2j-1) ln z_j + (2n+1-2j) ln(1-z_j)],
    the same sum as the usual pairing of z_i with z_(n+1-i).  Values are first counted per
    distinct value, so the rank sums are closed forms over each run of equal values.
    """
    by = list(by)
    mom = long.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                F.stddev_samp("value").alias("sd"))
    cells = long.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("c"))
    cells = prefix_sum_before(cells, "c", [F.col("value")], by, "r0").withColumn("r0", F.col("r0").cast("double"))
    j = cells.join(mom, by).filter(F.col("sd") > 0)
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    j = j.withColumn("z", normal_cdf_udf(z)).withColumn("upper", normal_cdf_udf(-z))
    r0, c, n = F.col("r0"), F.col("c").cast("double"), F.col("n").cast("double")
    w_lo = F.pow(r0 + c, 2) - F.pow(r0, 2)
    w_hi = c * (2 * n + 1) - ((r0 + c) * (r0 + c + 1) - r0 * (r0 + 1))
    # The upper tail has its own column: 1 - z loses all digits for values far above the mean.
    term = w_lo * F.log(F.col("z")) + w_hi * F.log(F.col("upper"))
    s = j.groupBy(*by).agg(F.sum(term).alias("_s"))
    out = mom.join(s, by, "left").withColumn("a2", F.when(F.col("sd") > 0, -F.col("n") - F.col("_s") / F.col("n")))
    adj = F.col("a2") * (1 + 0.75 / F.col("n") + 2.25 / F.pow(F.col("n"), 2))
    return out.select(*by, "n", "a2", adj.alias("a2_adj"), (adj > 0.752).alias("normal_rejected"))


def histogram_density(values: DataFrame, bins: int = 20, value: str = "value") -> DataFrame:
    """Equal-width histogram on [min, max] (right-closed, first bin includes min) with a Gaussian
    kernel density and a fitted normal density at each bin centre.

    The bin centres are known once min and max are, so all kernel sums are computed in one
    aggregate with one expression per bin; no join with a grid is needed.
    """
    x = F.col(value).cast("double")
    st = values.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("mean"),
                    F.stddev_samp(x).alias("sd"), F.percentile(x, F.lit(0.25)).alias("q1"),
                    F.percentile(x, F.lit(0.75)).alias("q3")).first()
    n, lo, hi, mean, sd = st["n"], st["lo"], st["hi"], st["mean"], st["sd"]
    w = (hi - lo) / bins
    h = 0.9 * min(sd, (st["q3"] - st["q1"]) / 1.34) * n ** (-0.2)
    centres = [lo + (k - 0.5) * w for k in range(1, bins + 1)]
    k_idx = F.least(F.greatest(F.ceil((x - F.lit(lo)) / F.lit(w)), F.lit(1)), F.lit(bins)) if w > 0 else F.lit(1)
    kern = [F.sum(F.exp(-0.5 * F.pow((F.lit(c) - x) / F.lit(h), 2))).alias(f"k{i}") for i, c in enumerate(centres)]
    cnt = [F.count_if(k_idx == i + 1).alias(f"c{i}") for i in range(bins)]
    row = values.filter(x.isNotNull()).agg(*kern, *cnt)
    norm = 1.0 / (n * h * (2 * 3.141592653589793) ** 0.5) if h > 0 else None
    rows = ", ".join(
        f"{i + 1}, CAST({lo + i * w!r} AS DOUBLE), CAST({lo + (i + 1) * w!r} AS DOUBLE), c{i}, k{i}, "
        f"CAST({D.normal_pdf((centres[i] - mean) / sd) / sd if sd else 'NULL'} AS DOUBLE)" for i in range(bins))
    out = row.selectExpr(f"stack({bins}, {rows}) AS (bin, low, high, count, ksum, normal)")
    return out.select(F.col("bin").cast("int"), "low", "high", F.col("count").cast("bigint"),
                      (F.col("count") / F.lit(n * w if w else 1.0)).alias("density"),
                      (F.col("ksum") * F.lit(norm)).alias("kde"), "normal")


def pair_correlations(df: DataFrame, cols: Sequence[str], group: Column | None = None) -> DataFrame:
    """Pearson correlation, sample covariance and pair count for each pair a before b,
    over rows where both are non-NULL.

    Each row is stacked into one (pair, a, b) row per column pair — a narrow expansion
    followed at once by the partial aggregate in the same stage — so only one partial
    row per pair and task crosses the shuffle.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    stack = ", ".join(f"'{a}', '{b}', CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE)" for a, b in pairs)
    keys = [group.alias("grp")] if group is not None else []
    long = (df.select(*keys, F.expr(f"stack({len(pairs)}, {stack}) AS (feature_a, feature_b, xa, xb)"))
            .filter(F.col("xa").isNotNull() & F.col("xb").isNotNull()))
    by = (["grp"] if keys else []) + ["feature_a", "feature_b"]
    return long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("xa", "xb").alias("covariance"),
        F.when((F.stddev_samp("xa") > 0) & (F.stddev_samp("xb") > 0), F.corr("xa", "xb")).alias("correlation"))


_SIGN_SCHEMA = T.StructType([T.StructField("pair", T.IntegerType()), T.StructField("s", T.DoubleType())])


def _sign_sum(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    import numpy as np
    if a.empty or b.empty:
        return pd.DataFrame({"pair": pd.Series([], dtype="int32"), "s": pd.Series([], dtype="float64")})
    same = int(a["ba"].iloc[0]) == int(b["bb"].iloc[0])
    xa, ya, ca = a["x"].to_numpy(), a["y"].to_numpy(), a["c"].to_numpy().astype("float64")
    xb, yb, cb = b["x"].to_numpy(), b["y"].to_numpy(), b["c"].to_numpy().astype("float64")
    total = 0.0
    step = max(1, 4_000_000 // max(1, len(xb)))
    for i in range(0, len(xa), step):
        sx = np.sign(xa[i:i + step, None] - xb[None, :])
        sy = np.sign(ya[i:i + step, None] - yb[None, :])
        total += float((ca[i:i + step, None] * cb[None, :] * sx * sy).sum())
    if same:
        total /= 2.0
    return pd.DataFrame({"pair": [int(a["pair"].iloc[0])], "s": [total]})


def kendall_tau_b(df: DataFrame, cols: Sequence[str], block_rows: int = 20000) -> DataFrame:
    """Kendall tau-b for every pair of columns (a before b), over rows where both are non-NULL.

    Rows are first collapsed to distinct (x, y) cells with counts.  The concordance sum
    S = sum over cell pairs of c c' sign(dx) sign(dy) is then computed block against block:
    cells are hashed into blocks, each unordered block pair meets in one cogroup task and
    returns a single number.  Tie counts come from plain group-bys.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    stacked = ", ".join(f"{i}, CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE)" for i, (a, b) in enumerate(pairs))
    xy = df.selectExpr(f"stack({len(pairs)}, {stacked}) AS (pair, x, y)").filter("x IS NOT NULL AND y IS NOT NULL")
    cells = xy.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c")).transform(cut_lineage)
    n_cells = cells.groupBy("pair").count().agg(F.max("count")).first()[0] or 0
    nb = max(1, -(-n_cells // block_rows))
    blk = F.pmod(F.xxhash64("x", "y"), F.lit(nb))
    left = cells.withColumn("ba", blk).withColumn("bb", F.explode(F.sequence(F.col("ba"), F.lit(nb - 1))))
    right = cells.withColumn("bb", blk).withColumn("ba", F.explode(F.sequence(F.lit(0), F.col("bb"))))
    s = (left.groupBy("pair", "ba", "bb").cogroup(right.groupBy("pair", "ba", "bb"))
         .applyInPandas(_sign_sum, _SIGN_SCHEMA)
         .groupBy("pair").agg(F.sum("s").alias("S")))
    tx = (cells.groupBy("pair", "x").agg(F.sum("c").alias("t")).groupBy("pair")
          .agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("ta"), F.sum("t").alias("n")))
    ty = (cells.groupBy("pair", "y").agg(F.sum("c").alias("t")).groupBy("pair")
          .agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("tb")))
    n0 = F.col("n") * (F.col("n") - 1) / 2
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    out = tx.join(ty, "pair").join(s, "pair", "left")
    den = F.sqrt((n0 - F.col("ta")) * (n0 - F.col("tb")))
    return out.select(F.get(names, F.col("pair"))["a"].alias("column_a"), F.get(names, F.col("pair"))["b"].alias("column_b"),
                      F.col("n").cast("bigint").alias("n"),
                      F.when(den > 0, F.coalesce(F.col("S"), F.lit(0.0)) / den).alias("tau_b"))


def shapiro_wilk(long: DataFrame, by: Sequence[str], unique: str, value: str = "value") -> DataFrame:
    """Shapiro-Wilk test of the non-NULL values of each group ``by``: (n, w, p_value).

    The weights are Royston's approximation from normal scores.  They depend on ranks only, which are worked out in
    ranges, so no task holds a group; everything else is a sum.  ``unique`` settles the order of equal values.
    Groups under six values or with a single value give NULL, and p-values exist for 12 to 5000 values.
    """
    by = list(by)
    rows = long.filter(F.col(value).isNotNull())
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("_mean"))
    ranked = global_positions(rows, [F.col(value), F.col(unique)], "_i", by).join(sizes, by)
    i, n = F.col("_i"), F.col("n")
    scored = ranked.withColumn("_m", normal_scores_udf((i - 0.375) / (n + 0.25)))
    at = lambda place, column: F.max(F.when(i == place, F.col(column)))
    sums = scored.groupBy(*by, "n").agg(
        F.sum(F.pow(F.col(value) - F.col("_mean"), 2)).alias("ss"), F.sum(F.col("_m") * F.col("_m")).alias("mm"),
        F.sum(F.when((i > 2) & (i < n - 1), F.col("_m") * (F.col(value) - F.col("_mean")))).alias("inner"),
        at(n, "_m").alias("m1"), at(n - 1, "_m").alias("m2"), (F.max(value) - F.min(value)).alias("d1"), (at(n - 1, value) - at(2, value)).alias("d2"))
    u = F.pow(n.cast("double"), -0.5)

    def polynomial(x: Column, *coefficients: float) -> Column:
        total = F.lit(0.0)
        for c in coefficients:  # highest power first
            total = total * x + F.lit(c)
        return total

    m1, m2, mm = F.col("m1"), F.col("m2"), F.col("mm")
    weighted = sums.withColumn("a1", m1 / F.sqrt(mm) + polynomial(u, -2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0.0)).withColumn(
        "a2", m2 / F.sqrt(mm) + polynomial(u, -3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0.0))
    a1, a2 = F.col("a1"), F.col("a2")
    scale = F.sqrt((mm - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
    w = F.when((n >= 6) & (F.col("d1") > 0), F.pow(F.col("inner") / scale + a1 * F.col("d1") + a2 * F.col("d2"), 2) / F.col("ss"))
    log_n = F.log(n.cast("double"))
    z = (F.log(1 - F.col("w")) - polynomial(log_n, 0.0038915, -0.083751, -0.31082, -1.5861)) / F.exp(polynomial(log_n, 0.0030302, -0.082676, -0.4803))
    p = normal_sf_udf(F.when((n >= 12) & (n <= 5000), z))
    return weighted.withColumn("w", w).withColumn("p_value", p).select(*by, "n", "w", F.when(F.col("p_value") < 1e-8, 0.0).otherwise(F.col("p_value")).alias("p_value"))
