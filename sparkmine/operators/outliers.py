"""Outlier detection: quartile fences, Grubbs, z-score profiles, local outlier factor,
distance to cluster centres and robust (MCD) Mahalanobis distances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profile import long_values
from ..session import cut_lineage


def iqr_flags(df: DataFrame, id_col: str, cols: Sequence[str], coef: float = 1.5, extreme: float = 3.0) -> DataFrame:
    """Rows with a value strictly outside [q1 - coef IQR, q3 + coef IQR] in one or more columns.

    The fences are one small row of quantiles, collected once and inlined as literals,
    so flagging is a single map pass over the table.
    """
    qs = df.agg(*[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(c) for c in cols]).first()
    flags, ext = [], []
    for c in cols:
        q1, q3 = qs[c] if qs[c] is not None else (None, None)
        if q1 is None:
            flags.append(F.lit(False))
            ext.append(F.lit(False))
            continue
        iqr = q3 - q1
        x = F.col(c).cast("double")
        flags.append(F.coalesce((x < q1 - coef * iqr) | (x > q3 + coef * iqr), F.lit(False)))
        ext.append(F.coalesce((x < q1 - extreme * iqr) | (x > q3 + extreme * iqr), F.lit(False)))
    names = F.array(*[F.when(f, F.lit(c)) for f, c in zip(flags, cols)])
    listed = F.filter(names, lambda n: n.isNotNull())
    out = df.select(id_col, listed.alias("columns"), F.greatest(*ext).alias("extreme"))
    return (out.filter(F.size("columns") > 0)
            .select(id_col, F.size("columns").cast("int").alias("n_columns"), "columns", "extreme"))


def z_profile(df: DataFrame, ids: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """(id, column, value, z) for the rows in ``ids``, z from each column's mean and sample deviation."""
    moments = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    picked = df.join(ids, id_col, "left_semi")
    long = long_values(picked, cols, [id_col], drop_null=False)
    mu = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(moments[f"m_{c}"]))])
    sd = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(moments[f"s_{c}"]))])
    return long.select(id_col, "column", "value", ((F.col("value") - mu[F.col("column")]) / sd[F.col("column")]).alias("z"))


def grubbs(long: DataFrame, id_col: str) -> DataFrame:
    """Per column: n, the most extreme row (largest |x - mean|, ties to the smallest id) and g = |x - mean| / sd."""
    m = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"),
                                   F.stddev_samp("value").alias("sd"))
    j = long.join(m, "column").withColumn("dev", F.abs(F.col("value") - F.col("mu")))
    best = j.groupBy("column", "n", "sd").agg(
        F.min(F.struct((-F.col("dev")).alias("nd"), F.col(id_col).alias("id"), F.col("value").alias("v"))).alias("b"))
    return best.select("column", "n", F.col("b.id").alias(id_col), F.col("b.v").alias("value"),
                       (-F.col("b.nd") / F.col("sd")).alias("g"))


def local_outlier_factor(df: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """LOF (Breunig et al.) on the ``features`` arrays: (id, lof).

    Identical rows are first collapsed into distinct points with a multiplicity m, so a
    large group of copies never turns into a list of pairs: for a row at point p, its
    neighbourhood is the m_p - 1 copies at distance 0 plus every row of the distinct points
    within its k-distance, and the k-distance follows from running multiplicities over
    p's nearest distinct points (k of them, plus ties, always suffice).  A zero mean
    reachability gives an infinite local density; a row whose own density is infinite gets
    LOF 1 when its neighbours' mean density is infinite too, else 0.
    """
    from pyspark.sql import Window
    from .neighbors import knn_join
    rows = df.select(id_col, "features")
    points = (rows.groupBy("features").agg(F.min(id_col).alias("pid"), F.count(F.lit(1)).alias("m"))
              .transform(cut_lineage))
    nn = knn_join(points, points, k, query_id="pid", train_id="pid", exclude_self=True, keep_ties=True)
    mult = points.select("pid", "m")
    nn = (nn.join(mult.select(F.col("pid").alias("train_id"), F.col("m").alias("mq")), "train_id")
          .join(mult.select(F.col("pid").alias("query_id"), F.col("m").alias("mp")), "query_id"))
    w = Window.partitionBy("query_id").orderBy("distance", "train_id").rowsBetween(Window.unboundedPreceding, 0)
    nn = nn.withColumn("cum", F.col("mp") - 1 + F.sum("mq").over(w))
    kd_nb = nn.filter(F.col("cum") >= k).groupBy("query_id").agg(F.min("distance").alias("kd_nb"))
    kd = (mult.select(F.col("pid").alias("query_id"), F.col("m").alias("mp")).join(kd_nb, "query_id", "left")
          .select("query_id", "mp", F.when(F.col("mp") - 1 >= k, F.lit(0.0)).otherwise(F.col("kd_nb")).alias("kd"))
          .transform(cut_lineage))
    hood = (nn.join(kd.select("query_id", "kd"), "query_id").filter(F.col("distance") <= F.col("kd"))
            .join(kd.select(F.col("query_id").alias("train_id"), F.col("kd").alias("kd_o")), "train_id")
            .select("query_id", "train_id", "mq", F.greatest("kd_o", "distance").alias("reach")))
    agg = hood.groupBy("query_id").agg(F.sum(F.col("mq") * F.col("reach")).alias("sr"), F.sum("mq").alias("nq"))
    inf = F.lit(float("inf"))
    lrd = (kd.join(agg, "query_id", "left").fillna(0, ["nq"]).fillna(0.0, ["sr"])
           .select("query_id", "mp", (F.col("mp") - 1 + F.col("nq")).alias("n_hood"),
                   ((F.col("mp") - 1) * F.col("kd") + F.col("sr")).alias("sum_reach")))
    lrd = lrd.withColumn("lrd", F.when(F.col("sum_reach") == 0, inf)
                         .otherwise(F.col("n_hood") / F.col("sum_reach"))).transform(cut_lineage)
    nb_lrd = (hood.join(lrd.select(F.col("query_id").alias("train_id"), F.col("lrd").alias("lrd_o")), "train_id")
              .groupBy("query_id").agg(F.sum(F.when(F.col("lrd_o") < inf, F.col("mq") * F.col("lrd_o")).otherwise(0.0))
                                       .alias("s_fin"),
                                       F.sum(F.when(F.col("lrd_o") == inf, F.col("mq")).otherwise(0)).alias("n_inf")))
    j = lrd.join(nb_lrd, "query_id", "left").fillna(0.0, ["s_fin"]).fillna(0, ["n_inf"])
    own_inf = F.col("lrd") == inf
    n_inf = F.col("n_inf") + F.when(own_inf, F.col("mp") - 1).otherwise(0)
    s_fin = F.col("s_fin") + F.when(own_inf, F.lit(0.0)).otherwise((F.col("mp") - 1) * F.col("lrd"))
    lof = (F.when(own_inf, F.when(n_inf > 0, 1.0).otherwise(0.0))
           .when(n_inf > 0, inf).otherwise(s_fin / (F.col("n_hood") * F.col("lrd"))))
    per_point = j.select(F.col("query_id").alias("pid"), lof.alias("lof"))
    keyed = rows.join(points.select("features", "pid"), "features")
    return keyed.join(per_point, "pid").select(id_col, "lof")


#: Most blocks that all pairs are split into on each side; every row is sent once for each of them.
MOST_BLOCKS = 48


def pair_blocks(rows: int, block_rows: int) -> int:
    return int(max(1, min(MOST_BLOCKS, -(-rows // block_rows))))


def block_of(id_col: str, blocks: int):
    """The block of a row, of the type that ``all_blocks`` has: grouped keys only meet if their types agree."""
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def all_blocks(blocks: int):
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def meet(left, right, keys: Sequence[str], run, schema):
    """``run`` on each pair of groups with equal ``keys``.  Partitions are set, as the work grows with the pairs, not the bytes."""
    parts = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * left.sparkSession.sparkContext.defaultParallelism)
    left, right = (side.repartition(parts, *keys).groupBy(*keys) for side in (left, right))
    return left.cogroup(right).applyInPandas(run, schema)


def distance_tiles(a, b):
    """Distances between the rows of two matrices as (rows of a, rows of b, distances), in tiles that fit a processor's cache.

    A tile is overwritten by the next one.
    """
    import numpy as np
    columns = np.ascontiguousarray(b.T)
    total, part = np.empty((2, 8, 4096))
    for i in range(0, len(a), 8):
        x = a[i:i + 8]
        for j in range(0, len(b), 4096):
            d, t = (tile[:len(x), :len(b) - j] for tile in (total, part))
            d[:] = 0
            for k, column in enumerate(columns):
                np.subtract(x[:, k, None], column[j:j + 4096], out=t)
                np.multiply(t, t, out=t)
                np.add(d, t, out=d)
            yield slice(i, i + 8), slice(j, j + 4096), np.sqrt(d, out=d)


def _swap_gain(k: int):
    import numpy as np
    import pandas as pd

    def run(cand: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if cand.empty or rows.empty:
            return pd.DataFrame({"cand": pd.Series([], dtype="int64"), "m": pd.Series([], dtype="int32"),
                                 "delta": pd.Series([], dtype="float64")})
        cx = np.stack(cand["cf"].to_numpy()).astype("float64")
        rx = np.stack(rows["rf"].to_numpy()).astype("float64")
        d1, d2 = rows["d1"].to_numpy(), rows["d2"].to_numpy()
        base = [np.where(rows["c"].to_numpy() == m, d2, d1) for m in range(k)]
        delta = np.zeros((k, len(cx)))
        for i, j, d in distance_tiles(cx, rx):
            for m in range(k):
                change = np.minimum(base[m][j], d)
                change -= d1[j]
                delta[m, i] += change.sum(axis=1)
        return pd.DataFrame({"cand": np.tile(cand["cid"].to_numpy(), k), "m": np.repeat(np.arange(k, dtype="int32"), len(cx)),
                             "delta": delta.ravel()})
    return run


def _cluster_sums():
    import numpy as np
    import pandas as pd

    def run(cand: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if cand.empty or rows.empty:
            return pd.DataFrame({"cand": pd.Series([], dtype="int64"), "s": pd.Series([], dtype="float64")})
        out = np.zeros(len(cand))
        for i, _, d in distance_tiles(np.stack(cand["cf"].to_numpy()).astype("float64"), np.stack(rows["rf"].to_numpy()).astype("float64")):
            out[i] += d.sum(axis=1)
        return pd.DataFrame({"cand": cand["cid"].to_numpy(), "s": out})
    return run


def _assign(df: DataFrame, id_col: str, medoids: list):
    """Distances to every medoid, nearest (ties to the lower cluster) and second-nearest."""
    dists = F.array(*[F.sqrt(F.aggregate(F.zip_with("features", F.array(*[F.lit(float(v)) for v in f]),
                                                    lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
                      for _, f in medoids])
    with_d = df.withColumn("_d", dists)
    d1 = F.array_min("_d")
    c = F.array_position("_d", d1) - 1
    second = F.array_min(F.filter(F.transform("_d", lambda v, i: F.when(i == c, F.lit(float("inf"))).otherwise(v)),
                                  lambda v: v.isNotNull()))
    return with_d.select(id_col, "features", c.cast("int").alias("c"), d1.alias("d1"), second.alias("d2"))


def kmedoids(df: DataFrame, id_col: str, k: int = 3, block_rows: int = 20000, max_rounds: int = 50,
             rel_tol: float = 1e-6) -> DataFrame:
    """k-medoids on the ``features`` arrays: (id, cluster, medoid_id, distance).

    Voronoi iteration (each cluster's medoid becomes the member with the smallest distance
    sum to its cluster, summed block against block without listing pairs) alternates with
    an exact PAM swap check: for every candidate row and medoid, the
    change in total distance is summed block against block in cogroup tasks, which return
    one number per (candidate, medoid).  The best improving swap is applied until none
    improves the total by more than ``rel_tol``.
    """
    from ..session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    data = df.select(id_col, "features").transform(cut_lineage)
    seeds = data.orderBy(F.xxhash64(id_col), id_col).limit(k).collect()
    medoids = [(r[id_col], list(r["features"])) for r in seeds]
    n = data.count()
    nb = pair_blocks(n, block_rows)
    from pyspark.sql import types as T
    sum_schema = T.StructType([T.StructField("cand", T.LongType()), T.StructField("s", T.DoubleType())])
    for _ in range(max_rounds):
        changed = True
        while changed:
            a = _assign(data, id_col, medoids).transform(cut_lineage)
            blocks = block_of(id_col, nb)
            cands = (a.select(F.col(id_col).alias("cid"), F.col("features").alias("cf"), "c", blocks.alias("cb"))
                     .withColumn("rb", all_blocks(nb)))
            rws = (a.select(F.col("features").alias("rf"), "c", blocks.alias("rb"))
                   .withColumn("cb", all_blocks(nb)))
            sums = (meet(cands, rws, ["c", "cb", "rb"], _cluster_sums(), sum_schema)
                    .groupBy("cand").agg(F.sum("s").alias("s")))
            sums = sums.join(a.select(F.col(id_col).alias("cand"), "c", F.col("features").alias("pf")), "cand")
            best = sums.groupBy("c").agg(F.min(F.struct("s", "cand", "pf")).alias("b")).collect()
            new = list(medoids)
            for r in best:
                new[r["c"]] = (r["b"]["cand"], list(r["b"]["pf"]))
            changed = [m[0] for m in new] != [m[0] for m in medoids]
            medoids = new
        a = _assign(data, id_col, medoids).transform(cut_lineage)
        total = a.agg(F.sum("d1")).first()[0]
        blk_c = block_of(id_col, nb)
        cand = (a.select(F.col(id_col).alias("cid"), F.col("features").alias("cf"))
                .withColumn("cb", block_of("cid", nb))
                .withColumn("rb", all_blocks(nb)))
        rows = (a.select(F.col("features").alias("rf"), "c", "d1", "d2", blk_c.alias("rb"))
                .withColumn("cb", all_blocks(nb)))
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField("cand", T.LongType()), T.StructField("m", T.IntegerType()),
                               T.StructField("delta", T.DoubleType())])
        gains = (meet(cand, rows, ["cb", "rb"], _swap_gain(k), schema)
                 .groupBy("cand", "m").agg(F.sum("delta").alias("delta")))
        ids = [m[0] for m in medoids]
        top = gains.filter(~F.col("cand").isin(ids)).orderBy("delta", "cand", "m").first()
        if top is None or top["delta"] >= -rel_tol * total:
            break
        feat = data.filter(F.col(id_col) == top["cand"]).select("features").first()[0]
        medoids[top["m"]] = (top["cand"], list(feat))
    a = _assign(data, id_col, medoids)
    mid = F.array(*[F.lit(m[0]) for m in medoids])
    return a.select(id_col, (F.col("c") + 1).cast("int").alias("cluster"), F.element_at(mid, F.col("c") + 1).alias("medoid_id"),
                    F.col("d1").alias("distance"))


def mcd_distances(df: DataFrame, id_col: str, cols: list[str], alpha: float = 0.05, max_steps: int = 100) -> DataFrame:
    """Reweighted minimum-covariance-determinant distances with a family-wise cut-off.

    C-steps: from the classical estimate, keep the h = (n + p + 1) / 2 rows with the smallest
    Mahalanobis distances (the h-th distance is an exact order statistic from ``percentile``),
    re-estimate mean and covariance on them, and repeat until the determinant stops falling.
    Rows with squared distance within the chi-square 0.975 quantile are then used for the
    reweighted estimate.  A row is flagged when its squared distance exceeds the chi-square
    quantile at level (1 - alpha)^(1/n).
    """
    import numpy as np
    from ..functions import distributions as D
    from .models import gram
    p = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    data = df.select(id_col, *x).transform(cut_lineage)
    n = data.count()
    h = (n + p + 1) // 2

    def estimate(frame):
        cnt, xtx, _, _ = gram(frame, [F.lit(1.0)] + [F.col(c) for c in cols])[None]
        mean = xtx[0, 1:] / cnt
        cov = (xtx[1:, 1:] - cnt * np.outer(mean, mean)) / (cnt - 1)
        return mean, cov

    def d2(mean, cov):
        prec = np.linalg.pinv(cov)
        diff = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, mean)]
        q = None
        for i in range(p):
            for j in range(p):
                t = F.lit(float(prec[i, j])) * diff[i] * diff[j]
                q = t if q is None else q + t
        return q

    mean, cov = estimate(data)
    det = np.linalg.det(cov)
    for _ in range(max_steps):
        scored = data.withColumn("_d2", d2(mean, cov))
        cut = scored.agg(F.percentile("_d2", F.lit((h - 1) / max(1, n - 1)))).first()[0]
        subset = scored.filter(F.col("_d2") <= cut).drop("_d2")
        m2, c2 = estimate(subset)
        det2 = np.linalg.det(c2)
        if det2 >= det * (1 - 1e-12):
            break
        mean, cov, det = m2, c2, det2

    def chi2_ppf(q, dof):
        lo, hi = 0.0, 1.0
        while D.chi2_sf(hi, dof) > 1 - q:
            hi *= 2
        for _ in range(200):
            mid = (lo + hi) / 2
            if D.chi2_sf(mid, dof) > 1 - q:
                lo = mid
            else:
                hi = mid
        return (lo + hi) / 2

    scored = data.withColumn("_d2", d2(mean, cov))
    med = scored.agg(F.percentile("_d2", F.lit(0.5))).first()[0]
    cov = cov * med / chi2_ppf(0.5, p)
    reweight = data.withColumn("_d2", d2(mean, cov)).filter(F.col("_d2") <= chi2_ppf(0.975, p)).drop("_d2")
    mean, cov = estimate(reweight)
    cutoff = chi2_ppf((1 - alpha) ** (1.0 / n), p)
    final = data.withColumn("d2", d2(mean, cov))
    return final.select(id_col, F.sqrt("d2").alias("distance"), F.lit(float(np.sqrt(cutoff))).alias("cutoff"),
                        (F.col("d2") > cutoff).alias("outlier"))
