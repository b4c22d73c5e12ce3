"""Shapiro-Wilk and Brant tests and ROC curves, against plain NumPy versions."""

import numpy as np
import pytest

from sparkmine.functions import distributions as D
from sparkmine.operators import models, profile
from sparkmine.plans import particles


def test_normal_quantiles_of_arrays():
    p = np.concatenate([np.linspace(1e-6, 1 - 1e-6, 301), [1e-14, 0.5]])
    assert np.allclose(D.normal_ppf_array(p), [D.normal_ppf(x) for x in p], atol=1e-9)


def plain_w(x):
    x, n = np.sort(x), len(x)
    m = D.normal_ppf_array((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    u, mm = n**-0.5, (m**2).sum()
    a = np.zeros(n)
    a[-1] = m[-1] / mm**0.5 + np.polyval([-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], u)
    a[-2] = m[-2] / mm**0.5 + np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u)
    a[:2] = -a[-1], -a[-2]
    a[2:-2] = m[2:-2] / ((mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a[-1] ** 2 - 2 * a[-2] ** 2)) ** 0.5
    return (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()


def test_shapiro_wilk(spark):
    rng = np.random.default_rng(3)
    groups = {"normal": rng.normal(50, 3, 400), "skewed": rng.exponential(1, 60), "coarse": rng.integers(0, 5, 30).astype(float), "six": rng.normal(size=6), "five": rng.normal(size=5), "equal": np.ones(20)}
    rows = [(g, i, float(x)) for g, v in groups.items() for i, x in enumerate(v)] + [("normal", 999, None)]
    got = {r["g"]: r for r in profile.shapiro_wilk(spark.createDataFrame(rows, "g string, id long, value double"), ["g"], "id").collect()}
    for g in ("normal", "skewed", "coarse", "six"):
        assert got[g]["n"] == len(groups[g]) and got[g]["w"] == pytest.approx(plain_w(groups[g]), rel=1e-9)
    assert got["normal"]["p_value"] > 0.05 > 1e-3 > got["skewed"]["p_value"] and got["six"]["p_value"] is None
    assert got["five"]["w"] is None and got["equal"]["w"] is None and got["equal"]["p_value"] is None


def test_brant_rejects_only_unequal_slopes(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 2))
    noise = rng.logistic(size=4000)
    score = x @ [1.0, 0.5] + noise
    same = 1 + (score > -0.5) + (score > 1)
    own = 1 + (score > -0.5) + ((score > -0.5) & (x @ [-1.0, 0.5] + rng.logistic(size=4000) > 0))
    for grade, equal in ((same, True), (own, False)):
        df = spark.createDataFrame([(float(a), float(b), int(g)) for (a, b), g in zip(x, grade)], "a double, b double, grade int")
        rows = {t: (chi2, dof, p) for t, chi2, dof, p in models.brant_test(df, ["a", "b"], "grade")}
        assert [rows[t][1] for t in ("a", "b", "omnibus")] == [1, 1, 2]
        assert rows["omnibus"][0] >= max(rows["a"][0], rows["b"][0]) - 1e-9
        assert (rows["omnibus"][2] > 0.001) == equal and (rows["a"][2] > 0.001) == equal


def test_resampled_classes_are_equal(spark):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i, int(i % 7 == 0), rng.normal(size=3).tolist()) for i in range(100)], "event_id long, class int, features array<double>")
    sizes = {t: {r["class"]: r["count"] for r in particles.resampled(df, t).groupBy("class").count().collect()} for t in ("none", "under", "over", "smote")}
    assert sizes == {"none": {0: 85, 1: 15}, "under": {0: 15, 1: 15}, "over": {0: 85, 1: 85}, "smote": {0: 85, 1: 85}}


def test_roc_of_resampled_votes(spark, small):
    rows = particles.resampling_roc(spark, small, folds=2).collect()
    test = particles.complete_rows(spark, small, "tst").groupBy("class").count().collect()
    size = {r["class"]: r["count"] for r in test}
    for t in ("none", "under", "over", "smote"):
        mine = sorted((r for r in rows if r["technique"] == t), key=lambda r: (r["threshold"] is not None, -(r["threshold"] or 0)))
        assert (mine[0]["tp"], mine[0]["fp"], mine[-1]["tp"], mine[-1]["fp"]) == (0, 0, size[1], size[0]) and mine[0]["k"] in particles.NEIGHBOUR_COUNTS
        area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(mine, mine[1:]))
        assert area == pytest.approx(mine[0]["auc"])
