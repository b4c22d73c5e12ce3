"""Sampling, folds, class rebalancing, noise filters and instance selection.

Randomness is drawn from a hash of (seed, id) rather than ``rand``: a row's draw does
not depend on partitioning or on task retries, so a lost executor recomputes exactly
the same sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import hash_uniform
from .neighbors import knn_join
from .relational import global_positions
from ..session import cut_lineage


def stratified_folds(df: DataFrame, id_col: str, strata: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 1..k per row: rows of each stratum ordered by (hash draw, id) and dealt out in turn."""
    u = df.withColumn("u", hash_uniform(id_col, seed))
    pos = global_positions(u, [F.col("u"), F.col(id_col)], "_no", by=strata)
    return pos.withColumn("fold", ((F.col("_no") - 1) % k + 1).cast("int")).drop("_no")


def class_counts(df: DataFrame, label: str) -> dict:
    """Row count per class (one small row per class)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def minority_majority(counts: dict) -> tuple:
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c if isinstance(c, (int, float)) else 0))
    return minority, majority


def edited_nearest_neighbours(df: DataFrame, id_col: str, label: str, k: int = 3,
                              protect: object | None = None) -> DataFrame:
    """ENN: a row is kept only if all k nearest other rows share its class.

    With ``protect`` set, rows of that class are always kept.  Returns (id, label, kept).
    """
    nn = knn_join(df, df, k, query_id=id_col, train_id=id_col, exclude_self=True)
    labels = df.select(F.col(id_col).alias("train_id"), F.col(label).alias("_nl"))
    votes = (nn.join(labels, "train_id")
             .join(df.select(F.col(id_col).alias("query_id"), F.col(label).alias("_own")), "query_id")
             .groupBy("query_id").agg(F.bool_and(F.col("_nl") == F.col("_own")).alias("_agree")))
    out = df.select(id_col, label).join(votes.withColumnRenamed("query_id", id_col), id_col, "left")
    keep = F.coalesce(F.col("_agree"), F.lit(True))
    if protect is not None:
        keep = keep | (F.col(label) == F.lit(protect))
    return out.select(id_col, label, keep.alias("kept"))


def tomek_links(df: DataFrame, id_col: str, label: str, majority) -> DataFrame:
    """Pairs of rows of different classes that are each other's single nearest neighbour."""
    nn = knn_join(df, df, 1, query_id=id_col, train_id=id_col, exclude_self=True)
    lab = df.select(F.col(id_col).alias("_id"), F.col(label).alias("_c"))
    a = nn.select(F.col("query_id").alias("a"), F.col("train_id").alias("b"), "distance")
    b = nn.select(F.col("query_id").alias("b"), F.col("train_id").alias("a"))
    mutual = (a.join(b, ["a", "b"]).filter(F.col("a") < F.col("b"))
              .join(lab.select(F.col("_id").alias("a"), F.col("_c").alias("ca")), "a")
              .join(lab.select(F.col("_id").alias("b"), F.col("_c").alias("cb")), "b")
              .filter(F.col("ca") != F.col("cb")))
    a_major = F.col("ca") == F.lit(majority)
    return mutual.select(F.when(a_major, F.col("a")).otherwise(F.col("b")).alias("majority_id"),
                         F.when(a_major, F.col("b")).otherwise(F.col("a")).alias("minority_id"), "distance")


def undersample(df: DataFrame, id_col: str, label: str, minority, majority, m: int, big: int, seed: int = 42) -> DataFrame:
    """RUS: every minority row, and each majority row independently with probability m / M."""
    keep = (F.col(label) != F.lit(majority)) | (hash_uniform(id_col, seed) < F.lit(m / big))
    return df.filter(keep)


def oversample(df: DataFrame, id_col: str, label: str, minority, m: int, target: int, seed: int = 42) -> DataFrame:
    """ROS: each minority row appears at least once, then target - m extra copies are dealt
    to minority rows by a hashed ranking (row j gets extra copies for every pass over the
    ranking that reaches it), giving exactly ``target`` minority rows.

    Returns (id, copy_no, label) rows; majority rows have copy_no 1.
    """
    extra = max(0, target - m)
    full, rest = divmod(extra, m) if m else (0, 0)
    minor = df.filter(F.col(label) == F.lit(minority))
    ranked = global_positions(minor.withColumn("_u", hash_uniform(id_col, seed)), [F.col("_u"), F.col(id_col)], "_r")
    copies = 1 + full + F.when(F.col("_r") <= rest, 1).otherwise(0)
    if target < m:
        ranked = ranked.filter(F.col("_r") <= target)
        copies = F.lit(1)
    rep = ranked.select(id_col, label, F.explode(F.sequence(F.lit(1), copies)).alias("copy_no"))
    major = df.filter(F.col(label) != F.lit(minority)).select(id_col, label, F.lit(1).alias("copy_no"))
    return rep.unionByName(major).select(id_col, F.col("copy_no").cast("int"), label)


def interpolate(seed: str, neighbour: str, u: str):
    """seed + u * (neighbour - seed), element-wise over two feature arrays."""
    return F.zip_with(F.col(seed), F.col(neighbour), lambda a, b: a + F.col(u) * (b - a))


def smote_rows(seeds: DataFrame, minority: DataFrame, count: int, id_col: str, k: int = 5, seed: int = 42,
               neighbours: DataFrame | None = None) -> DataFrame:
    """``count`` synthetic rows interpolated between a seed row and one of its k nearest minority rows.

    ``seeds`` and ``minority`` carry (id, features).  Synthetic row j takes seed number
    ((j - 1) mod n_seeds) + 1 in a hashed order of the seeds, a neighbour rank and u drawn
    from hashes of j, so every seed is used as evenly as possible and the result does not
    depend on partitioning.  Returns (synthetic_no, seed_id, neighbour_id, u, features).
    """
    spark = seeds.sparkSession
    n_seeds = seeds.count()
    if count <= 0 or n_seeds == 0:
        return spark.createDataFrame([], "synthetic_no bigint, seed_id bigint, neighbour_id bigint, u double, "
                                         "features array<double>")
    nn = neighbours if neighbours is not None else knn_join(seeds, minority, k, query_id=id_col, train_id=id_col,
                                                            exclude_self=True)
    avail = nn.groupBy("query_id").agg(F.max("rank").alias("_kmax"))
    ordered = global_positions(seeds.withColumn("_u", hash_uniform(id_col, seed)), [F.col("_u"), F.col(id_col)], "_pos")
    ordered = ordered.join(avail.withColumnRenamed("query_id", id_col), id_col)
    syn = spark.range(1, count + 1).withColumnRenamed("id", "synthetic_no").withColumn(
        "_pos", (F.col("synthetic_no") - 1) % n_seeds + 1)
    syn = (syn.join(ordered.select("_pos", F.col(id_col).alias("seed_id"), F.col("features").alias("_sf"), "_kmax"), "_pos")
           .withColumn("rank", (F.floor(hash_uniform("synthetic_no", seed + 1) * F.col("_kmax")) + 1).cast("int"))
           .withColumn("u", hash_uniform("synthetic_no", seed + 2)))
    picked = syn.join(nn.select(F.col("query_id").alias("seed_id"), "rank", F.col("train_id").alias("neighbour_id")),
                      ["seed_id", "rank"])
    feats = minority.select(F.col(id_col).alias("neighbour_id"), F.col("features").alias("_nf"))
    return (picked.join(feats, "neighbour_id")
            .select("synthetic_no", "seed_id", "neighbour_id", "u", interpolate("_sf", "_nf", "u").alias("features")))


def nearest_centroid_neighbours(df: DataFrame, id_col: str, k: int = 3) -> DataFrame:
    """The k nearest centroid neighbours of every row (Sanchez et al.), exactly.

    The j-th neighbour minimises |(S + c) / j - x|, i.e. it is the row nearest to the
    shifted point j x - S, where S sums the j - 1 neighbours already chosen.  Each step is
    therefore an ordinary kNN query at a shifted point, asking for j + 1 candidates so the
    row itself and the chosen ones can be skipped.  Returns (query_id, step, train_id).
    """
    chosen = None
    state = df.select(F.col(id_col).alias("query_id"), F.col("features").alias("_x"),
                      F.array_repeat(F.lit(0.0), F.size("features")).alias("_sum"), F.array().cast("array<long>").alias("_ids"))
    for j in range(1, k + 1):
        q = state.select(F.col("query_id").alias("qid"),
                         F.zip_with("_x", "_sum", lambda a, b: F.lit(float(j)) * a - b).alias("features"))
        cand = knn_join(q, df, j + 1, query_id="qid", train_id=id_col)
        cand = (cand.join(state.select("query_id", "_ids"), "query_id")
                .filter((F.col("train_id") != F.col("query_id")) & ~F.array_contains("_ids", F.col("train_id"))))
        best = cand.groupBy("query_id").agg(F.min(F.struct("distance", "train_id")).alias("b")).select(
            "query_id", F.col("b.train_id").alias("train_id"))
        step = best.withColumn("step", F.lit(j))
        chosen = step if chosen is None else chosen.unionByName(step)
        feats = df.select(F.col(id_col).alias("train_id"), F.col("features").alias("_f"))
        state = (state.join(best, "query_id").join(feats, "train_id")
                 .select("query_id", "_x", F.zip_with("_sum", "_f", lambda a, b: a + b).alias("_sum"),
                         F.concat("_ids", F.array("train_id")).alias("_ids"))).transform(cut_lineage)
        chosen = chosen.transform(cut_lineage)
    return chosen


def _ssma_shard(alpha: float, generations: int, population: int, de_rounds: int, seed: int):
    import numpy as np
    import pandas as pd

    def accuracy(D, y, sel, protos=None, X=None):
        idx = np.nonzero(sel)[0]
        if len(idx) == 0:
            return 0.0
        if protos is None:
            d = D[:, idx].copy()
        else:
            diff = X[:, None, :] - protos[None, :, :]
            d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
        d[idx, np.arange(len(idx))] = np.inf if protos is None else d[idx, np.arange(len(idx))]
        nearest = idx[np.argmin(d, axis=1)]
        return float((y[nearest] == y).mean())

    def fitness(D, y, sel):
        return alpha * accuracy(D, y, sel) + (1 - alpha) * (1 - sel.mean())

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng(seed + int(pdf["shard"].iloc[0]))
        X = np.stack(pdf["features"].to_numpy()).astype("float64")
        y = pdf["class"].to_numpy()
        ids = pdf["event_id"].to_numpy()
        m = len(y)
        diff = X[:, None, :] - X[None, :, :]
        D = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
        pop = [rng.random(m) < 0.1 for _ in range(population)]
        for p in pop:
            for c in np.unique(y):
                if not p[y == c].any():
                    p[rng.choice(np.nonzero(y == c)[0])] = True
        scores = [fitness(D, y, p) for p in pop]
        for _ in range(generations):
            a, b = rng.choice(len(pop), 2, replace=False)
            child = np.where(rng.random(m) < 0.5, pop[a], pop[b])
            child ^= rng.random(m) < 1.0 / m
            best_f = fitness(D, y, child)
            for c in np.unique(y):
                if not child[y == c].any():
                    child[rng.choice(np.nonzero(y == c)[0])] = True
            best_f = fitness(D, y, child)
            for i in np.nonzero(child)[0]:
                if child[y == y[i]].sum() <= 1:
                    continue
                child[i] = False
                f = fitness(D, y, child)
                if f >= best_f and child.any():
                    best_f = f
                else:
                    child[i] = True
            worst = int(np.argmin(scores))
            if best_f > scores[worst]:
                pop[worst], scores[worst] = child, best_f
        sel = pop[int(np.argmax(scores))]
        idx = np.nonzero(sel)[0]
        protos = X[idx].copy()
        cur = accuracy(D, y, sel, protos, X)
        for _ in range(de_rounds):
            for j in range(len(idx)):
                same = [k for k in range(len(idx)) if y[idx[k]] == y[idx[j]] and k != j]
                if len(same) < 3:
                    continue
                r1, r2, r3 = rng.choice(same, 3, replace=False)
                trial = protos.copy()
                mutant = protos[r1] + 0.5 * (protos[r2] - protos[r3])
                mask = rng.random(X.shape[1]) < 0.9
                trial[j] = np.where(mask, mutant, protos[j])
                acc = accuracy(D, y, sel, trial, X)
                if acc >= cur:
                    protos, cur = trial, acc
        return pd.DataFrame({"event_id": ids[idx], "class": y[idx].astype("int32"),
                             "shard": np.full(len(idx), int(pdf["shard"].iloc[0]), dtype="int32"),
                             "features": [list(map(float, r)) for r in protos]})
    return run


def memetic_selection(df: DataFrame, id_col: str, label: str, shard_rows: int = 1000, alpha: float = 0.5,
                      generations: int = 30, population: int = 10, de_rounds: int = 5, seed: int = 42) -> DataFrame:
    """Prototype selection by a steady-state memetic search (crossover, mutation and a removal local search
    maximising alpha * 1-NN accuracy + (1 - alpha) * reduction), followed by differential-evolution
    adjustment of the chosen prototypes.

    Rows are dealt into stratified shards of about ``shard_rows`` rows; each shard is searched in one
    grouped task, so every row is used and no task holds more than one shard.  Returns
    (id, class, shard, features) of the adjusted prototypes.
    """
    from pyspark.sql import types as T
    n = df.count()
    shards = max(1, -(-n // shard_rows))
    ranked = global_positions(df.withColumn("_u", hash_uniform(id_col, seed)), [F.col("_u"), F.col(id_col)], "_p",
                              by=[label])
    sharded = ranked.select(F.col(id_col).alias("event_id"), F.col(label).alias("class"), "features",
                            ((F.col("_p") - 1) % shards).cast("int").alias("shard"))
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("class", T.IntegerType()),
                           T.StructField("shard", T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    return sharded.groupBy("shard").applyInPandas(_ssma_shard(alpha, generations, population, de_rounds, seed), schema)
