"""Jobs without SQL checked on the sf0.01 tables: against NumPy or pandas references, by the laws their
results must satisfy, or by held-out accuracy."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmine.functions import distributions as D
from sparkmine.plans import buildings as bd
from sparkmine.plans import firewall as fw
from sparkmine.plans import particles as pt
from sparkmine.plans import vehicles as vh
from sparkmine.sources.tables import PARTICLE_FEATURES, VEHICLE_COLUMNS


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def _pq(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_classifiers_beat_constant_predictions(spark, d):
    for job, col in [(pt.decision_tree, "predicted"), (pt.lda, "predicted"), (pt.qda, "predicted")]:
        p = job(spark, d).toPandas()
        tpr = ((p["class"] == 1) & (p[col] == 1)).sum() / (p["class"] == 1).sum()
        tnr = ((p["class"] == 0) & (p[col] == 0)).sum() / (p["class"] == 0).sum()
        assert tpr * tnr > 0.05, job.__name__


def test_lda_matches_numpy(spark, d):
    df = _pq(d, "particles").dropna(subset=PARTICLE_FEATURES)
    tr, te = df[df.role == "tra"], df[df.role == "tst"]
    X, y = tr[PARTICLE_FEATURES].to_numpy(), tr["class"].to_numpy()
    n = len(y)
    means = {c: X[y == c].mean(axis=0) for c in (0, 1)}
    pooled = sum((np.sum(y == c) - 1) * np.cov(X[y == c].T) for c in (0, 1)) / (n - 2)
    prec = np.linalg.inv(pooled)
    score = {c: np.log(np.mean(y == c)) - 0.5 * np.einsum("ij,jk,ik->i", te[PARTICLE_FEATURES].to_numpy() - means[c],
                                                           prec, te[PARTICLE_FEATURES].to_numpy() - means[c])
             for c in (0, 1)}
    want = 1 / (1 + np.exp(score[0] - score[1]))
    got = pt.lda(spark, d).toPandas().set_index("event_id").loc[te["event_id"], "posterior_1"].to_numpy()
    assert np.allclose(got, want, atol=1e-8)


def test_logistic_matches_newton_in_numpy(spark, d):
    df = _pq(d, "particles").dropna(subset=PARTICLE_FEATURES)
    tr = df[df.role == "tra"]
    X = np.hstack([np.ones((len(tr), 1)), tr[PARTICLE_FEATURES].to_numpy()])
    y = tr["class"].to_numpy().astype(float)
    b = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ b))
        H = (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, X.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-10:
            break
    got = pt.logistic(spark, d).toPandas().set_index("term")
    assert np.allclose(got.loc[["intercept"] + PARTICLE_FEATURES, "estimate"].to_numpy(), b, atol=1e-4)
    se = np.sqrt(np.diag(np.linalg.inv(H)))
    assert np.allclose(got.loc[["intercept"] + PARTICLE_FEATURES, "std_error"].to_numpy(), se, rtol=1e-3)


def test_kmeans_is_a_lloyd_fixed_point(spark, d):
    out = pt.kmeans(spark, d).toPandas()
    df = _pq(d, "particles").dropna(subset=PARTICLE_FEATURES)
    tr = df[df.role == "tra"][PARTICLE_FEATURES].to_numpy()
    z = (tr - tr.mean(axis=0)) / tr.std(axis=0, ddof=1)
    centres = np.stack(out.sort_values("cluster")["centre"].to_numpy())
    assign = np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    for k in range(len(centres)):
        assert np.allclose(z[assign == k].mean(axis=0), centres[k], atol=1e-6)
    assert out["size"].sum() == len(z)


def test_fuel_regressions(spark, d):
    v = _pq(d, "vehicles").dropna()
    train_mean = v[v.car_id % 5 != 0]["mpg"].mean()
    for job in (vh.knn_regression, vh.rbf_network):
        p = job(spark, d).toPandas()
        rmse = np.sqrt(((p["mpg"] - p["predicted"]) ** 2).mean())
        assert rmse < np.sqrt(((p["mpg"] - train_mean) ** 2).mean()), job.__name__


def test_spline_matches_numpy_least_squares(spark, d):
    v = _pq(d, "vehicles")
    w, y = v["weight"].to_numpy(float), v["mpg"].to_numpy(float)
    q = np.quantile(w, [0.25, 0.5, 0.75])
    knots = [w.min(), *q, w.max()]

    def basis(x):
        def dk(k):
            return (np.maximum(x - k, 0) ** 3 - np.maximum(x - knots[-1], 0) ** 3) / (knots[-1] - k)
        return np.column_stack([np.ones_like(x), x] + [dk(knots[j]) - dk(knots[-2]) for j in range(len(knots) - 2)])

    beta = np.linalg.lstsq(basis(w), y, rcond=None)[0]
    got = vh.spline_regression(spark, d).toPandas().sort_values("weight")
    want = basis(got["weight"].to_numpy(float)) @ beta
    assert np.allclose(got["fitted"].to_numpy(), want, rtol=1e-6)


def test_term_screening_and_folds_match_numpy(spark, d):
    terms = vh.TERMS
    v = _pq(d, "vehicles").dropna(subset=terms + ["mpg"])
    y = v["mpg"].to_numpy()

    def r2(cols):
        X = np.column_stack([np.ones(len(v))] + [v[c].to_numpy(float) for c in cols])
        res = y - X @ np.linalg.lstsq(X, y, rcond=None)[0]
        return 1 - (res @ res) / ((y - y.mean()) @ (y - y.mean()))

    got = vh.term_screening(spark, d).toPandas().set_index("term")
    for t in terms:
        assert got.loc[t, "r2_single"] == pytest.approx(r2([t]), rel=1e-6)
        assert got.loc[t, "r2_drop"] == pytest.approx(r2([c for c in terms if c != t]), rel=1e-6)
    folds = vh.fold_validation(spark, d).toPandas()
    f0 = folds[folds["fold"] == 0].iloc[0]
    tr, te = v[v.car_id % 5 != 0], v[v.car_id % 5 == 0]
    X = np.column_stack([np.ones(len(tr))] + [tr[c].to_numpy(float) for c in terms])
    b = np.linalg.lstsq(X, tr["mpg"].to_numpy(), rcond=None)[0]
    pred = np.column_stack([np.ones(len(te))] + [te[c].to_numpy(float) for c in terms]) @ b
    assert f0["test_mse"] == pytest.approx(((te["mpg"].to_numpy() - pred) ** 2).mean(), rel=1e-6)


def test_grubbs_and_qq_match_numpy(spark, d):
    v = _pq(d, "vehicles")
    g = vh.grubbs(spark, d).toPandas().set_index("column")
    q = vh.qq_normal(spark, d).toPandas()
    for c in VEHICLE_COLUMNS:
        x = v[c].dropna().to_numpy(float)
        n = len(x)
        assert g.loc[c, "g"] == pytest.approx(np.abs(x - x.mean()).max() / x.std(ddof=1), rel=1e-9)
        t = D.t_isf(0.05 / (2 * n), n - 2)
        assert g.loc[c, "g_crit"] == pytest.approx((n - 1) / math.sqrt(n) * math.sqrt(t * t / (n - 2 + t * t)), rel=1e-6)
        row = q[(q["column"] == c) & (q["p"] == 0.37)].iloc[0]
        assert row["sample"] == pytest.approx(np.quantile(x, 0.37), rel=1e-9)


def test_histogram_density_matches_numpy(spark, d):
    x = _pq(d, "vehicles")["mpg"].to_numpy(float)
    out = vh.mpg_histogram_density(spark, d).toPandas().sort_values("bin")
    assert out["count"].sum() == len(x)
    sd, iqr = x.std(ddof=1), np.subtract(*np.quantile(x, [0.75, 0.25]))
    h = 0.9 * min(sd, iqr / 1.34) * len(x) ** -0.2
    c = (out["low"] + out["high"]).to_numpy() / 2
    kde = np.exp(-0.5 * ((c[:, None] - x[None]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(out["kde"].to_numpy(), kde, rtol=1e-9)


def test_rank_tests_match_pandas(spark, d):
    log = _pq(d, "firewall_log")
    log["day"] = log["session_end"].dt.tz_convert("UTC").dt.floor("D")
    s = log.groupby(["day", "action"])["elapsed_time"].mean().unstack().dropna()
    s = s[["allow", "deny", "drop", "reset-both"]]
    ranks = s.rank(axis=1)
    n, k = s.shape
    stat = 12 * ((ranks.sum() - n * (k + 1) / 2) ** 2).sum() / (n * k * (k + 1))
    f = fw.action_scores_friedman(spark, d).first()
    assert f["days"] == n and f["statistic"] == pytest.approx(stat, rel=1e-9)
    dd = ((s["allow"] - s["deny"]) / s["allow"])
    dd = dd[dd != 0]
    r = dd.abs().rank()
    w = fw.action_scores_wilcoxon(spark, d).first()
    assert w["r_plus"] == pytest.approx(r[dd > 0].sum()) and w["r_minus"] == pytest.approx(r[dd < 0].sum())


def test_levene_matches_numpy(spark, d):
    p = _pq(d, "particles")
    got = pt.levene(spark, d).toPandas().set_index("feature")
    for c in PARTICLE_FEATURES[:4]:
        grp = [p[p["class"] == k][c].dropna().to_numpy() for k in (0, 1)]
        z = [np.abs(g - np.median(g)) for g in grp]
        allz = np.concatenate(z)
        big_n = len(allz)
        num = (big_n - 2) * sum(len(g) * (g.mean() - allz.mean()) ** 2 for g in z)
        den = sum(((g - g.mean()) ** 2).sum() for g in z)
        assert got.loc[c, "f"] == pytest.approx(num / den, rel=1e-9)


def test_building_models_follow_their_laws(spark, d):
    mono = bd.monotone_classifier(spark, d).toPandas()
    assert mono["predicted"].between(1, 3).all()
    assert (mono["predicted"] == 1 + (mono["p_gt_1"] > 0.8).astype(int) + (mono["p_gt_2"] > 0.8).astype(int)).all()
    bins = bd.age_kmeans_bins(spark, d).toPandas()
    known = bins[bins["age"] != 995]
    for b, grp in known.groupby("bin"):
        assert grp["centre"].iloc[0] == pytest.approx(grp["age"].mean(), rel=1e-9)
    assert bins[bins["age"] == 995]["bin"].isna().all()


def test_energy_statistic_is_the_same_in_any_blocks(spark, d):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else all blocks are in one task
    try:
        whole, split = (vh.energy_normality(spark, d, rows).first() for rows in (20000, 40))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert split["n"] == whole["n"] > 80 and split["statistic"] == pytest.approx(whole["statistic"], rel=1e-9)


def test_kmedoids_laws(spark, d):
    out = vh.kmedoids(spark, d).toPandas()
    v = _pq(d, "vehicles").dropna(subset=VEHICLE_COLUMNS)
    x = v[VEHICLE_COLUMNS].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    zid = dict(zip(v["car_id"], z))
    medoids = out.drop_duplicates("cluster").set_index("cluster")["medoid_id"].sort_index()
    assert len(medoids) == 3
    for m in medoids:
        assert out.set_index("car_id").loc[m, "distance"] == pytest.approx(0.0, abs=1e-12)
    mz = np.stack([zid[m] for m in medoids])
    for _, r in out.iterrows():
        dist = np.sqrt(((mz - zid[r["car_id"]]) ** 2).sum(axis=1))
        assert r["cluster"] == int(np.argmin(dist)) + 1
        assert r["distance"] == pytest.approx(dist.min(), rel=1e-9)


def test_logit_estimates_are_stationary(spark, d):
    from sparkmine.operators.models import multinomial_stats, ordered_logit_stats
    b = _pq(d, "buildings").merge(_pq(d, "building_damage"), on="building_id")
    b = b[b["age"] != 995]
    X, y = b[bd.LOGIT_FEATURES].to_numpy(float), b["damage_grade"].to_numpy(float)
    ol = bd.ordered_logit(spark, d).toPandas().set_index("term")
    theta = ol.loc[["t1", "t2"] + bd.LOGIT_FEATURES, "estimate"].to_numpy()
    _, g, _ = ordered_logit_stats(theta, X, y)
    assert np.abs(g).max() < 1e-4 * len(y)
    ml = bd.multinomial_logit(spark, d).toPandas()
    theta = np.concatenate([ml[ml["grade"] == k].set_index("term").loc[["intercept"] + bd.LOGIT_FEATURES, "estimate"]
                            .to_numpy() for k in (2, 3)])
    _, g, _ = multinomial_stats(theta, X, y)
    assert np.abs(g).max() < 1e-4 * len(y)


def test_smote_nc_laws(spark, d):
    out = bd.smote_nc(spark, d).toPandas()
    lab = _pq(d, "buildings").merge(_pq(d, "building_damage"), on="building_id")
    n1, n2 = (lab["damage_grade"] == 1).sum(), (lab["damage_grade"] == 2).sum()
    assert len(out) == max(0, n2 - n1)
    g1 = lab[lab["damage_grade"] == 1].set_index("building_id")
    from sparkmine.sources.tables import BUILDING_NUMERIC
    for _, r in out.head(20).iterrows():
        s, nb = g1.loc[r["seed_id"], BUILDING_NUMERIC].to_numpy(float), g1.loc[r["neighbour_id"], BUILDING_NUMERIC].to_numpy(float)
        num = np.array(r["numeric"])
        t = np.array([(a - b) / (c - b) if c != b else np.nan for a, b, c in zip(num, s, nb)])
        t = t[~np.isnan(t)]
        assert len(t) == 0 or (np.allclose(t, t[0], atol=1e-9) and -1e-9 <= t[0] <= 1 + 1e-9)


def test_hourly_forecast_matches_numpy(spark, data_root):
    d1 = os.path.join(data_root, "sf0.1")
    got = fw.hourly_forecast(spark, d1).toPandas().set_index("destination_port")
    log = _pq(d1, "firewall_log")
    hour = (log["session_end"] - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(hours=1)
    log = log.assign(h=hour)
    h0, h1 = log["h"].min(), log["h"].max()
    hours = np.arange(h0, h1 + 1)
    allow = log[log["action"] == "allow"].groupby(["destination_port", "h"])["bytes"].sum()
    want = {}
    for port, ser in allow.groupby(level=0):
        y = ser.droplevel(0).reindex(hours, fill_value=0).to_numpy(float)
        if (y > 0).sum() < 0.9 * len(hours):
            continue
        x, t = y[:-1], y[1:]
        b = np.cov(x, t, bias=True)[0, 1] / x.var() if x.var() > 0 else 0.0
        a = t.mean() - b * x.mean() if x.var() > 0 else y.mean()
        want[port] = (a, b, a + b * y[-1], np.sqrt(((t - a - b * x) ** 2).mean()))
    assert set(got.index) == set(want)
    for port, (a, b, f, rmse) in want.items():
        assert got.loc[port, "b"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got.loc[port, "forecast"] == pytest.approx(f, rel=1e-6)
        assert got.loc[port, "rmse"] == pytest.approx(rmse, rel=1e-6)


def test_hog_svm_beats_majority(spark, data_root):
    from sparkmine.plans import images as ims
    p = ims.hog_svm(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert (p["class"] == p["predicted"]).mean() > p["class"].value_counts(normalize=True).max()
    assert ((p["margin"] > 0) == (p["predicted"] == "pedestrian")).all()


def test_random_resampling_counts(spark, d):
    tr = _pq(d, "particles").query("role == 'tra'")
    counts = tr["class"].value_counts()
    minority, majority = counts.idxmin(), counts.idxmax()
    ros = pt.random_oversample(spark, d).toPandas()
    assert (ros["class"] == minority).sum() == int(0.5 * counts[majority] + 0.5)
    assert set(ros[ros["class"] == minority]["event_id"]) == set(tr[tr["class"] == minority]["event_id"])
    rus = pt.random_undersample(spark, d).toPandas()
    m, big = counts[minority], counts[majority]
    kept = (rus["class"] == majority).sum()
    assert abs(kept - m) <= 4 * math.sqrt(m * (1 - m / big))
    assert rus["event_id"].is_unique and (rus["class"] == minority).sum() == m
