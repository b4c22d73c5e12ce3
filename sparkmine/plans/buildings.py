"""Earthquake building-damage jobs: data profiling (dominant levels, repeated feature rows,
mutual information), encoding and binning, mixed-type SMOTE, ordinal and monotone
classifiers, ordered and multinomial logits, tree-size tuning and the submission tree."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import distributions as D
from ..operators import evaluation as ev
from ..operators import models as mdl
from ..operators.neighbors import knn_join
from ..operators.relational import global_positions
from ..operators.sampling import smote_rows, stratified_folds
from ..sources.sinks import read_delimited, replace_table, write_delimited
from ..sources.tables import BUILDING_CATEGORICALS, BUILDING_NUMERIC, load
from ..session import cut_lineage

SENTINEL_AGE = 995
SECONDARY = ["has_secondary_use_agriculture", "has_secondary_use_hotel", "has_secondary_use_rental",
             "has_secondary_use_institution", "has_secondary_use_school", "has_secondary_use_industry",
             "has_secondary_use_health_post", "has_secondary_use_gov_office", "has_secondary_use_use_police",
             "has_secondary_use_other"]
LOGIT_FEATURES = ["count_floors_pre_eq", "age", "area_percentage", "height_percentage", "count_families"]


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "buildings")


def labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training buildings with damage_grade, unlabelled test buildings)."""
    b = read_buildings(spark, data_dir)
    d = load(spark, data_dir, "building_damage")
    return b.join(d, "building_id"), b.join(d, "building_id", "left_anti")


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("building_id", "damage_grade")]


def dominant_levels(spark: SparkSession, data_dir: str, share: float = 0.9) -> DataFrame:
    """Columns in which one level covers at least 90% of rows (the level compared as text)."""
    b = read_buildings(spark, data_dir)
    cols = _feature_columns(b)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = b.selectExpr(f"stack({len(cols)}, {stack}) AS (`column`, level)")
    n = b.agg(F.count(F.lit(1))).scalar()
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("c"))
    top = counts.groupBy("column").agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("level"))).alias("t"))
    out = top.select("column", F.col("t.level").alias("top_level"), (-F.col("t.nc") / n).alias("top_share"))
    return out.filter(F.col("top_share") >= share)


DOMINANT_LEVELS_TEMPLATE = """
WITH l AS ({union}),
c AS (SELECT "column", level, count(*) AS c FROM l GROUP BY ALL),
t AS (SELECT "column", arg_min(level, (-c, level)) AS top_level, max(c) AS c FROM c GROUP BY 1)
SELECT "column", top_level, c / (SELECT count(*) FROM buildings) AS top_share FROM t
WHERE c / (SELECT count(*) FROM buildings) >= 0.9
"""


def feature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings repeating another's feature values under a new id, with group size, first id and labels."""
    b = read_buildings(spark, data_dir)
    d = load(spark, data_dir, "building_damage")
    cols = _feature_columns(b)
    key = F.xxhash64(*cols)
    keyed = b.withColumn("_k", key)
    groups = (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size"), F.min("building_id").alias("first_id"))
              .filter(F.col("group_size") >= 2))
    members = keyed.join(groups, cols).select("building_id", "group_size", "first_id").join(d, "building_id", "left")
    grades = members.groupBy("first_id").agg(
        F.coalesce(F.min("damage_grade") != F.max("damage_grade"), F.lit(False)).alias("conflicting"))
    return members.join(grades, "first_id").select("building_id", "group_size", "first_id", "damage_grade",
                                                   "conflicting")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per level of each categorical code (long form), plus the secondary-use flags packed
    into one '0'/'1' code per building."""
    b = read_buildings(spark, data_dir)
    stack = ", ".join(f"'{c}', `{c}`" for c in BUILDING_CATEGORICALS)
    long = b.selectExpr("building_id", f"stack({len(BUILDING_CATEGORICALS)}, {stack}) AS (`column`, value)")
    levels = long.select("column", F.col("value").alias("level")).distinct()
    ind = (long.join(levels, "column")
           .select("building_id", "column", "level", (F.col("value") == F.col("level")).cast("int").alias("indicator")))
    code = b.select("building_id", F.lit("secondary_use_code").alias("column"),
                    F.concat(*[F.col(c).cast("string") for c in SECONDARY]).alias("level"), F.lit(1).alias("indicator"))
    return ind.unionByName(code)


ONE_HOT_SQL = " UNION ALL ".join(
    f"SELECT b.building_id, '{c}' AS \"column\", l.level, CAST(b.{c} = l.level AS INTEGER) AS indicator "
    f"FROM buildings b, (SELECT DISTINCT {c} AS level FROM buildings) l" for c in BUILDING_CATEGORICALS) + \
    " UNION ALL SELECT building_id, 'secondary_use_code', " + " || ".join(f"CAST({c} AS VARCHAR)" for c in SECONDARY) + \
    ", 1 FROM buildings"


def mutual_info(spark: SparkSession, data_dir: str, keep: int = 80) -> DataFrame:
    """Mutual information (natural log) between each building column and the damage grade over training
    buildings, values taken as discrete; the best 80 are selected."""
    train, _ = labelled(spark, data_dir)
    cols = _feature_columns(train)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = train.selectExpr("damage_grade", f"stack({len(cols)}, {stack}) AS (`column`, value)")
    n = train.agg(F.count(F.lit(1))).scalar()
    cells = long.groupBy("column", "value", "damage_grade").agg(F.count(F.lit(1)).alias("c"))
    pv = Window.partitionBy("column", "value")
    pg = Window.partitionBy("column", "damage_grade")
    term = (F.col("c") / n) * F.log((F.col("c") / n) / ((F.sum("c").over(pv) / n) * (F.sum("c").over(pg) / n)))
    mi = cells.withColumn("t", term).groupBy("column").agg(F.sum("t").alias("mi"))
    ranked = global_positions(mi, [F.round("mi", 12).desc(), F.col("column")], "rank")
    return ranked.select("column", "mi", F.col("rank").cast("int"), (F.col("rank") <= keep).alias("selected"))


def age_kmeans_bins(spark: SparkSession, data_dir: str, k: int = 15, max_iter: int = 500) -> DataFrame:
    """One-dimensional k-means of building age into 15 bins (age 995 is unknown and gets no bin).

    Lloyd's steps run on the table of distinct ages with their counts, so each step is a
    small grouped aggregate whatever the number of buildings."""
    b = read_buildings(spark, data_dir)
    known = b.filter(F.col("age") != SENTINEL_AGE)
    ages = known.groupBy("age").agg(F.count(F.lit(1)).alias("c")).transform(cut_lineage)
    lo, hi = ages.agg(F.min("age"), F.max("age")).first()
    centres = [lo + (hi - lo) * i / (k - 1) for i in range(k)] if k > 1 else [float(lo)]
    prev = None
    for _ in range(max_iter):
        arr = F.array(*[F.lit(float(c)) for c in centres])
        dist = F.transform(arr, lambda c: F.abs(F.col("age") - c))
        nearest = F.array_position(dist, F.array_min(dist)) - 1
        assign = ages.withColumn("bin", nearest)
        rows = assign.groupBy("bin").agg((F.sum(F.col("age") * F.col("c")) / F.sum("c")).alias("m")).collect()
        new = list(centres)
        for r in rows:
            new[int(r["bin"])] = float(r["m"])
        key = tuple(sorted((int(r["bin"]), r["m"]) for r in rows))
        if new == centres or key == prev:
            centres = new
            break
        prev = key
        centres = new
    order = sorted(range(k), key=lambda i: centres[i])
    sorted_c = [centres[i] for i in order]
    arr = F.array(*[F.lit(float(c)) for c in sorted_c])
    dist = F.transform(arr, lambda c: F.abs(F.col("age") - c))
    idx = F.array_position(dist, F.array_min(dist))
    binned = F.when(F.col("age") != SENTINEL_AGE, idx.cast("int"))
    return b.select("building_id", "age", binned.alias("bin"),
                    F.when(F.col("age") != SENTINEL_AGE, F.element_at(arr, idx.cast("int"))).alias("centre"))


def smote_nc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """SMOTE for mixed features: synthetic grade-1 buildings up to the grade-2 count.  Distances add
    med^2 per differing categorical (med = median deviation of the numeric features over grade-1
    buildings), realised by one-hot coding scaled by med / sqrt(2); categoricals of a synthetic row are
    the most frequent level among the seed's 5 nearest grade-1 neighbours."""
    train, _ = labelled(spark, data_dir)
    g1 = train.filter(F.col("damage_grade") == 1)
    n1 = g1.count()
    n2 = train.filter(F.col("damage_grade") == 2).count()
    sds = g1.agg(*[F.stddev_samp(c).alias(c) for c in BUILDING_NUMERIC]).first()
    med = float(np.median([sds[c] or 0.0 for c in BUILDING_NUMERIC]))
    levels = {c: [r[0] for r in train.select(c).distinct().orderBy(c).collect()] for c in BUILDING_CATEGORICALS}
    scale = med / np.sqrt(2.0)
    onehot = [F.when(F.col(c) == lv, F.lit(scale)).otherwise(F.lit(0.0)) for c in BUILDING_CATEGORICALS for lv in levels[c]]
    num = F.array(*[F.col(c).cast("double") for c in BUILDING_NUMERIC])
    rows = g1.select("building_id", num.alias("numeric"),
                     F.array(*[F.col(c) for c in BUILDING_CATEGORICALS]).alias("categorical"),
                     F.concat(num, F.array(*onehot)).alias("features")).transform(cut_lineage)
    nn = knn_join(rows, rows, k, query_id="building_id", train_id="building_id", exclude_self=True)
    syn = smote_rows(rows.select("building_id", F.col("numeric").alias("features")),
                     rows.select("building_id", F.col("numeric").alias("features")), max(0, n2 - n1), "building_id", k,
                     neighbours=nn)
    cats = (nn.join(rows.select(F.col("building_id").alias("train_id"), "categorical"), "train_id")
            .select(F.col("query_id").alias("seed_id"), F.posexplode("categorical").alias("ci", "level"))
            .groupBy("seed_id", "ci", "level").agg(F.count(F.lit(1)).alias("c"))
            .groupBy("seed_id", "ci").agg(F.min(F.struct((-F.col("c")).alias("nc"), "level")).alias("b"))
            .groupBy("seed_id").agg(F.array_sort(F.collect_list(F.struct("ci", F.col("b.level").alias("level"))))
                                    .alias("_c"))
            .select("seed_id", F.transform("_c", lambda s: s["level"]).alias("categorical")))
    return syn.join(cats, "seed_id").select("synthetic_no", "seed_id", "neighbour_id",
                                            F.col("features").alias("numeric"), "categorical")


def _indexed(train: DataFrame, test: DataFrame, cats=BUILDING_CATEGORICALS):
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    idx = StringIndexer(inputCols=list(cats), outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep",
                        stringOrderType="alphabetAsc").fit(train)
    others = [c for c in _feature_columns(train) if c not in cats]
    asm = VectorAssembler(inputCols=others + [f"{c}_ix" for c in cats], outputCol="fv")
    return asm.transform(idx.transform(train)), asm.transform(idx.transform(test))


def _tree(label_expr, depth, impurity="entropy", min_leaf=1, seed=42):
    from pyspark.ml.classification import DecisionTreeClassifier
    return DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity=impurity, maxDepth=depth, maxBins=64,
                                  minInstancesPerNode=min_leaf, seed=seed)


def tree_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy tree (depth 10) on labelled buildings predicting every unlabelled building's damage grade;
    written as a building_id,damage_grade file with header."""
    train, test = labelled(spark, data_dir)
    tr, te = _indexed(train, test)
    model = _tree(None, 10).fit(tr.withColumn("label", F.col("damage_grade").cast("double")))
    out = model.transform(te).select("building_id", F.col("prediction").cast("int").alias("damage_grade"))
    path = write_delimited(out, "building_damage_submission")
    return read_delimited(spark, path, "building_id bigint, damage_grade int")


def ordinal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal damage classifier from two entropy trees of P(grade > 1) and P(grade > 2), merged by the
    product rule; the lowest grade wins ties."""
    from pyspark.ml.functions import vector_to_array
    train, test = labelled(spark, data_dir)
    tr, te = _indexed(train, test)
    probs = te.select("building_id", "fv")
    for i in (1, 2):
        m = _tree(None, 8).fit(tr.withColumn("label", (F.col("damage_grade") > i).cast("double")))
        probs = m.transform(probs).select("building_id", "fv", *[c for c in probs.columns if c.startswith("p_gt")],
                                          vector_to_array("probability")[1].alias(f"p_gt_{i}"))
    s1 = 1 - F.col("p_gt_1")
    s2 = F.col("p_gt_1") * (1 - F.col("p_gt_2"))
    s3 = F.col("p_gt_2")
    pred = F.when((s1 >= s2) & (s1 >= s3), 1).when(s2 >= s3, 2).otherwise(3)
    return probs.select("building_id", "p_gt_1", "p_gt_2", pred.alias("predicted"))


MONOTONE_FEATURES = BUILDING_NUMERIC


def monotone_classifier(spark: SparkSession, data_dir: str, cutoff: float = 0.8) -> DataFrame:
    """Monotone ordinal classifier: logistic models of P(grade > i) with non-negative coefficients;
    grade = 1 + number of thresholds whose probability exceeds 0.8."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Matrices
    train, test = labelled(spark, data_dir)
    asm = VectorAssembler(inputCols=MONOTONE_FEATURES, outputCol="fv")
    tr, te = asm.transform(train), asm.transform(test)
    out = te.select("building_id", "fv")
    for i in (1, 2):
        lr = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=200, regParam=0.0, standardization=True,
                                lowerBoundsOnCoefficients=Matrices.dense(1, len(MONOTONE_FEATURES),
                                                                         [0.0] * len(MONOTONE_FEATURES)))
        m = lr.fit(tr.withColumn("label", (F.col("damage_grade") > i).cast("double")))
        out = m.transform(out).select("building_id", "fv", *[c for c in out.columns if c.startswith("p_gt")],
                                      vector_to_array("probability")[1].alias(f"p_gt_{i}"))
    pred = 1 + (F.col("p_gt_1") > cutoff).cast("int") + (F.col("p_gt_2") > cutoff).cast("int")
    return out.select("building_id", "p_gt_1", "p_gt_2", pred.cast("int").alias("predicted"))


def _logit_rows(spark, data_dir):
    train, test = labelled(spark, data_dir)
    return train.filter(F.col("age") != SENTINEL_AGE), test.filter(F.col("age") != SENTINEL_AGE)


def ordered_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional-odds model of damage grade on five numeric features by Newton steps on distributed
    sums; test buildings' three class probabilities are written to ``building_ordered_logit_scores``."""
    train, test = _logit_rows(spark, data_dir)
    theta0 = np.array([-1.0, 1.0] + [0.0] * len(LOGIT_FEATURES))
    theta, cov = mdl.newton_fit(train, LOGIT_FEATURES, "damage_grade", mdl.ordered_logit_stats, theta0)
    se = np.sqrt(np.diag(cov))
    terms = ["t1", "t2"] + LOGIT_FEATURES
    eta = F.lit(0.0)
    for b, c in zip(theta[2:], LOGIT_FEATURES):
        eta = eta + F.lit(float(b)) * F.col(c)
    c1 = 1 / (1 + F.exp(-(F.lit(float(theta[0])) - eta)))
    c2 = 1 / (1 + F.exp(-(F.lit(float(theta[1])) - eta)))
    scores = test.select("building_id", c1.alias("p_1"), (c2 - c1).alias("p_2"), (1 - c2).alias("p_3"))
    replace_table(scores, "building_ordered_logit_scores")
    rows = [(t, float(v), float(s)) for t, v, s in zip(terms, theta, se)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double")


def multinomial_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logit of grades 2 and 3 against grade 1 on five numeric features, with Wald tests."""
    train, _ = _logit_rows(spark, data_dir)
    d = len(LOGIT_FEATURES)
    theta, cov = mdl.newton_fit(train, LOGIT_FEATURES, "damage_grade", mdl.multinomial_stats, np.zeros(2 * (d + 1)))
    se = np.sqrt(np.diag(cov))
    rows = []
    for gi, grade in enumerate((2, 3)):
        for ti, term in enumerate(["intercept"] + LOGIT_FEATURES):
            j = gi * (d + 1) + ti
            z = theta[j] / se[j]
            rows.append((grade, term, float(theta[j]), float(se[j]), float(z), min(1.0, 2 * D.normal_sf(abs(z)))))
    return spark.createDataFrame(rows, "grade int, term string, estimate double, std_error double, z double, "
                                       "p_value double")


def tree_size_tuning(spark: SparkSession, data_dir: str, depths=(4, 6, 8, 10, 12), leaves=(1, 10, 50)) -> DataFrame:
    """Five-fold (building_id mod 5) grid search of tree depth and minimum leaf size by micro F1, with
    grade 1 oversampled to the grade-2 count inside each training fold only.  Fits run in parallel."""
    from ..functions.stats import hash_uniform
    train, _ = labelled(spark, data_dir)
    tr, _ = _indexed(train, train.limit(0))
    tr = tr.withColumn("fold", (F.col("building_id") % 5).cast("int")).withColumn(
        "label", F.col("damage_grade").cast("double")).select("building_id", "fold", "label", "fv").transform(cut_lineage)

    def fold_data(f):
        fit_rows = tr.filter(F.col("fold") != f)
        c = {r["label"]: r["n"] for r in fit_rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        n1, n2 = c.get(1.0, 0), c.get(2.0, 0)
        if n1 and n2 > n1:
            full, rest = divmod(n2 - n1, n1)
            g1 = global_positions(fit_rows.filter(F.col("label") == 1.0).withColumn("_u", hash_uniform("building_id", f)),
                                  [F.col("_u"), F.col("building_id")], "_r")
            extra = g1.select("building_id", "fold", "label", "fv",
                              F.explode(F.sequence(F.lit(1), 1 + full + F.when(F.col("_r") <= rest, 1).otherwise(0)))
                              .alias("_c")).drop("_c")
            fit_rows = fit_rows.filter(F.col("label") != 1.0).unionByName(extra)
        return fit_rows.transform(cut_lineage), tr.filter(F.col("fold") == f)

    folds = {f: fold_data(f) for f in range(5)}

    def score(args):
        depth, leaf, f = args
        fit_rows, held = folds[f]
        m = _tree(None, depth, impurity="gini", min_leaf=leaf).fit(fit_rows)
        acc = m.transform(held).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        return depth, leaf, f, float(acc)

    grid = [(d, l, f) for d in depths for l in leaves for f in range(5)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(score, grid))
    res = spark.createDataFrame(results, "max_depth int, min_leaf int, fold int, f1 double")
    agg = res.groupBy("max_depth", "min_leaf").agg(F.avg("f1").alias("mean_f1"), F.stddev_samp("f1").alias("sd_f1"))
    best = agg.orderBy(F.col("mean_f1").desc(), "max_depth", "min_leaf").limit(1).select(
        F.struct("max_depth", "min_leaf").alias("b")).scalar()
    return agg.withColumn("best", F.struct("max_depth", "min_leaf") == best)


def damage_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessing job: join labels, drop repeated feature rows (keeping the first id), treat age 995
    as missing, drop columns dominated by one level, one-hot encode the categorical codes, bin age by 1-D
    k-means, keep the 80 most informative columns, oversample grade 1 and write train and test tables.
    Returns the prepared training rows."""
    b = read_buildings(spark, data_dir)
    d = load(spark, data_dir, "building_damage")
    cols = _feature_columns(b)
    firsts = b.groupBy(*cols).agg(F.min("building_id").alias("building_id")).select("building_id")
    b = b.join(firsts, "building_id", "left_semi")
    dominant = [r["column"] for r in dominant_levels(spark, data_dir).collect()]
    bins = age_kmeans_bins(spark, data_dir).select("building_id", F.col("bin").alias("age_bin"))
    b = b.join(bins, "building_id", "left").withColumn("age", F.when(F.col("age") != SENTINEL_AGE, F.col("age")))
    keep_cats = [c for c in BUILDING_CATEGORICALS if c not in dominant]
    levels = {c: [r[0] for r in b.select(c).distinct().orderBy(c).collect()] for c in keep_cats}
    encoded = b.select(*[c for c in b.columns if c not in BUILDING_CATEGORICALS and c not in dominant],
                       *[(F.col(c) == lv).cast("int").alias(f"{c}_{lv}") for c in keep_cats for lv in levels[c]])
    mi = mutual_info(spark, data_dir)
    selected = set(r["column"] for r in mi.filter("selected").collect())
    feats = [c for c in encoded.columns if c != "building_id" and (c in selected or any(c.startswith(s + "_") for s in
                                                                                      selected) or c == "age_bin")]
    train = encoded.join(d, "building_id").select("building_id", *feats, "damage_grade")
    test = encoded.join(d, "building_id", "left_anti").select("building_id", *feats)
    counts = {r["damage_grade"]: r["n"] for r in train.groupBy("damage_grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n2 = counts.get(1, 0), counts.get(2, 0)
    if n1 and n2 > n1:
        reps = max(1, round(n2 / n1))
        train = train.withColumn("_r", F.explode(F.sequence(F.lit(1), F.when(F.col("damage_grade") == 1, reps)
                                                            .otherwise(1)))).drop("_r")
    replace_table(test, "building_prepared_test")
    return replace_table(train, "building_prepared_train")


def _building_columns_sql() -> list[str]:
    """Columns of the building table other than building_id, in table order."""
    return (["geo_level_1_id", "geo_level_2_id", "geo_level_3_id", "count_floors_pre_eq", "age", "area_percentage",
             "height_percentage"] + BUILDING_CATEGORICALS
            + ["has_superstructure_adobe_mud", "has_superstructure_mud_mortar_stone", "has_superstructure_stone_flag",
               "has_superstructure_cement_mortar_stone", "has_superstructure_mud_mortar_brick",
               "has_superstructure_cement_mortar_brick", "has_superstructure_timber", "has_superstructure_bamboo",
               "has_superstructure_rc_non_engineered", "has_superstructure_rc_engineered", "has_superstructure_other",
               "count_families", "has_secondary_use"] + SECONDARY)


DOMINANT_LEVELS_SQL = DOMINANT_LEVELS_TEMPLATE.format(union=" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS level FROM buildings" for c in _building_columns_sql()))

FEATURE_DUPLICATES_SQL = f"""
WITH g AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(_building_columns_sql())}) AS group_size,
                  min(building_id) OVER (PARTITION BY {", ".join(_building_columns_sql())}) AS first_id FROM buildings),
m AS (SELECT g.building_id, group_size, first_id, d.damage_grade FROM g LEFT JOIN building_damage d USING (building_id)
      WHERE group_size >= 2)
SELECT building_id, group_size, first_id, damage_grade,
       coalesce(min(damage_grade) OVER (PARTITION BY first_id) <> max(damage_grade) OVER (PARTITION BY first_id), false)
         AS conflicting FROM m
"""

MUTUAL_INFO_SQL = f"""
WITH t AS (SELECT * FROM buildings JOIN building_damage USING (building_id)),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS v, damage_grade AS g FROM t" for c in _building_columns_sql())}),
c AS (SELECT col, v, g, count(*) AS c FROM l GROUP BY ALL),
n AS (SELECT count(*) AS n FROM t),
p AS (SELECT col, c / n AS p, sum(c) OVER (PARTITION BY col, v) / n AS pv, sum(c) OVER (PARTITION BY col, g) / n AS pg
      FROM c, n),
m AS (SELECT col, sum(p * ln(p / (pv * pg))) AS mi FROM p GROUP BY col)
SELECT col AS "column", mi, CAST(row_number() OVER (ORDER BY round(mi, 12) DESC, col) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY round(mi, 12) DESC, col) <= 80 AS selected FROM m
"""


SQL_CHECKS = [
    (dominant_levels, DOMINANT_LEVELS_SQL),
    (feature_duplicates, FEATURE_DUPLICATES_SQL),
    (one_hot, ONE_HOT_SQL),
    (mutual_info, MUTUAL_INFO_SQL),
]


SVM_GRID = [(kernel, gamma, cost) for kernel in ("radial", "polynomial") for gamma in (0.01, 0.001) for cost in (10.0, 1e3, 1e5)]
VOTE_COUNTS = (3, 5, 7, 11, 13, 15)
FOREST_SIZES = (10, 50, 200)
GRADES = (1, 2, 3)


def _component_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled buildings (building_id, label, held, fold, weight, features): a fifth of each grade is held for testing.
    Features are unit-length rows on the five leading whitened components of the others; unknown ages get their median."""
    from pyspark.ml.functions import vector_to_array
    rows, _ = labelled(spark, data_dir)
    numbers = [f.name for f in rows.schema if f.dataType.typeName() != "string" and not f.name.startswith("geo_") and f.name not in ("building_id", "damage_grade")]
    dealt = stratified_folds(rows.select("building_id", "damage_grade"), "building_id", ["damage_grade"], 25)
    rows = cut_lineage(rows.join(dealt.select("building_id", (F.col("fold") % 5 == 0).alias("held"), F.floor((F.col("fold") - 1) / 5).cast("int").alias("fold")), "building_id"))
    known = rows.filter(~F.col("held") & (F.col("age") != SENTINEL_AGE)).agg(F.median("age")).first()[0]
    age = F.when(F.col("age") == SENTINEL_AGE, F.lit(known)).otherwise(F.col("age")).cast("double")
    rows = rows.withColumn("age", age).withColumnRenamed("damage_grade", "label")
    projected = mdl.unit_components(numbers, 5).fit(rows.filter(~F.col("held"))).transform(rows)
    sizes = rows.filter(~F.col("held")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    weight = F.sum("n").over(Window.partitionBy()) / (len(GRADES) * F.col("n"))
    return cut_lineage(projected.select("building_id", "label", "held", "fold", vector_to_array("components").alias("features")).join(F.broadcast(sizes.select("label", weight.alias("weight"))), "label"))


def _votes(held: DataFrame, train: DataFrame, counts=VOTE_COUNTS) -> DataFrame:
    """(label, k, weighted, predicted): votes of the k nearest training rows, equal or by inverse distance."""
    near = knn_join(held, train, max(counts), query_id="building_id", train_id="building_id").join(
        train.select(F.col("building_id").alias("train_id"), F.col("label").alias("vote")), "train_id")
    closeness = F.when(F.min("distance").over(Window.partitionBy("query_id")) > 0, 1 / F.col("distance")).otherwise((F.col("distance") == 0).cast("double"))
    each = near.withColumn("closeness", closeness).withColumn("k", F.explode(F.array(*[F.lit(k) for k in counts]))).filter("rank <= k")
    sums = each.groupBy("query_id", "k", "vote").agg(F.count(F.lit(1)).cast("double").alias("equal"), F.sum("closeness").alias("closer"))
    choice = sums.selectExpr("query_id", "k", "vote", "stack(2, false, equal, true, closer) AS (weighted, votes)")
    won = choice.groupBy("query_id", "k", "weighted").agg(F.max(F.struct("votes", (-F.col("vote")).alias("low"), "vote"))["vote"].alias("predicted"))
    return won.join(held.select(F.col("building_id").alias("query_id"), "label"), "query_id").select("label", "k", "weighted", "predicted")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class test reports of a kernel support-vector machine, a neighbour vote and a random forest for damage
    grade, each with the settings of the best macro F1 in five folds of the training buildings.  The settings
    are stored as ``building_classifier_settings``."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    from ..operators.svm import Machine, fit_machines, predict_labels
    rows = _component_rows(spark, data_dir).withColumn("fv", array_to_vector("features"))
    train, test = rows.filter(~F.col("held")), rows.filter("held")
    folds = range(5)

    def forest(fit_rows: DataFrame, held: DataFrame, trees: int) -> DataFrame:
        model = RandomForestClassifier(featuresCol="fv", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=8, seed=42).fit(fit_rows)
        return model.transform(held).select("label", F.lit(trees).alias("trees"), F.col("prediction").cast("int").alias("predicted"))

    def tried(run, settings) -> DataFrame:
        jobs = [(train.filter(F.col("fold") != f), train.filter(F.col("fold") == f), s) for f in folds for s in settings]
        with ThreadPoolExecutor(4) as pool:
            return reduce(DataFrame.unionByName, pool.map(lambda j: cut_lineage(run(*j)), jobs))

    def best(predictions: DataFrame, by: list[str]) -> tuple:
        report = ev.class_report(predictions, by, "label", "predicted", GRADES)
        return tuple(report.orderBy(F.desc("macro_f1"), *by).first()[c] for c in by)

    machines = [Machine(*s, grade, f) for s in SVM_GRID for grade in GRADES for f in folds]
    kernel, gamma, cost = best(predict_labels(train, fit_machines(train, machines)), ["kernel", "gamma", "cost"])
    k, weighted = best(tried(lambda fit, held, _: _votes(held, fit), [None]), ["k", "weighted"])
    trees, = best(tried(forest, FOREST_SIZES), ["trees"])

    final = {
        "svm": predict_labels(test, fit_machines(train, [Machine(kernel, gamma, cost, grade) for grade in GRADES])),
        "knn": _votes(test, train, (k,)).filter(F.col("weighted") == weighted),
        "forest": forest(train, test, trees),
    }
    chosen = {"svm": f"kernel={kernel}, gamma={gamma}, cost={cost}", "knn": f"k={k}, distance-weighted={weighted}", "forest": f"trees={trees}"}
    replace_table(spark.createDataFrame(list(chosen.items()), "model string, settings string"), "building_classifier_settings")
    predictions = reduce(DataFrame.unionByName, [p.select(F.lit(m).alias("model"), "label", "predicted") for m, p in final.items()])
    return ev.class_report(predictions, ["model"], "label", "predicted", GRADES).withColumnRenamed("label", "damage_grade")


def parallel_slopes_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brant test of the proportional-odds model of damage grade: whether both thresholds may share their slopes,
    for each feature and for all together."""
    train, _ = _logit_rows(spark, data_dir)
    found = mdl.brant_test(train, LOGIT_FEATURES, "damage_grade")
    return spark.createDataFrame(found, "term string, chi2 double, df int, p_value double")
