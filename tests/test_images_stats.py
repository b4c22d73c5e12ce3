"""HOG, band PCA and statistical helpers against NumPy references on small made-up inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.functions import distributions as D
from sparkmine.operators import images as im
from sparkmine.operators import profile as prof
from sparkmine.plans import images as jobs


def _image(spark, h=24, w=16, seed=0):
    rng = np.random.default_rng(seed)
    rgb = rng.integers(0, 256, size=(h, w, 3))
    rows = [(7, y, x, int(rgb[y, x, 0]), int(rgb[y, x, 1]), int(rgb[y, x, 2]), 0) for y in range(h) for x in range(w)]
    df = spark.createDataFrame(rows, "image_id long, y short, x short, r short, g short, b short, mask byte")
    return df, rgb


def _hog_numpy(rgb, cell=8, bins=10):
    g = 0.299 * rgb[..., 0] + 0.587 * rgb[..., 1] + 0.114 * rgb[..., 2]
    h, w = g.shape
    gx, gy = np.zeros_like(g), np.zeros_like(g)
    gx[:, 1:-1] = g[:, 2:] - g[:, :-2]
    gy[1:-1, :] = g[2:, :] - g[:-2, :]
    mag = np.sqrt(gx ** 2 + gy ** 2)
    ang = np.mod(np.degrees(np.arctan2(gy, gx)), 180.0)
    ncy, ncx = h // cell, w // cell
    hist = np.zeros((ncy, ncx, bins))
    width = 180.0 / bins
    for y in range(ncy * cell):
        for x in range(ncx * cell):
            p = (ang[y, x] - width / 2) / width
            k0 = int(math.floor(p)) % bins
            f = p - math.floor(p)
            hist[y // cell, x // cell, k0] += mag[y, x] * (1 - f)
            hist[y // cell, x // cell, (k0 + 1) % bins] += mag[y, x] * f
    out = {}
    for by in range(ncy - 1):
        for bx in range(ncx - 1):
            v = np.concatenate([hist[by + dy, bx + dx] for dy in (0, 1) for dx in (0, 1)])
            v = v / np.sqrt((v ** 2).sum() + 1e-10)
            v = np.minimum(v, 0.2)
            v = v / np.sqrt((v ** 2).sum() + 1e-10)
            for i, val in enumerate(v):
                out[(by, bx, i // bins, i % bins)] = val
    return out


def test_hog_matches_numpy(spark):
    df, rgb = _image(spark)
    got = im.hog(df).toPandas()
    want = _hog_numpy(rgb)
    assert len(got) == len(want)
    for _, r in got.iterrows():
        assert r["value"] == pytest.approx(want[(r["block_y"], r["block_x"], r["cell"], r["bin"])], abs=1e-9)


def test_band_pca_matches_numpy(spark):
    df, rgb = _image(spark, seed=1)
    got = im.band_pca(df).toPandas().sort_values("component")
    c = np.cov(rgb.reshape(-1, 3).T.astype(float))
    vals = np.sort(np.linalg.eigvalsh(c))[::-1]
    assert np.allclose(got["eigenvalue"].to_numpy(), vals)
    assert got["residual"].iloc[-1] == pytest.approx(0.0, abs=1e-6)


def test_distributions_known_values():
    assert D.chi2_sf(0.7, 2) == pytest.approx(0.7047, abs=1e-4)
    assert D.chi2_sf(8.4444, 2) == pytest.approx(0.01467, abs=1e-5)
    assert D.t_isf(0.025, 10) == pytest.approx(2.228139, abs=1e-5)
    assert D.normal_ppf(0.975) == pytest.approx(1.959964, abs=1e-6)
    assert D.f_sf(878.8, 1, 390) < 1e-50


def test_anderson_darling_matches_formula(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=60), 1)  # rounding creates ties
    df = spark.createDataFrame([(float(v),) for v in x], "value double").withColumn("column", F.lit("x"))
    got = prof.anderson_darling(df).first()
    xs = np.sort(x)
    n = len(xs)
    z = np.array([D.normal_cdf((v - xs.mean()) / xs.std(ddof=1)) for v in xs])
    i = np.arange(1, n + 1)
    a2 = -n - np.sum((2 * i - 1) * (np.log(z) + np.log(1 - z[::-1]))) / n
    assert got["a2"] == pytest.approx(a2, rel=1e-9)


def test_kendall_tau_b_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    a = rng.integers(0, 5, 50).astype(float)
    b = (a + rng.integers(0, 3, 50)).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = prof.kendall_tau_b(df, ["a", "b"], block_rows=7).first()
    s = sum(np.sign(a[i] - a[j]) * np.sign(b[i] - b[j]) for i in range(50) for j in range(i))
    n0 = 50 * 49 / 2
    ta = sum(c * (c - 1) / 2 for c in np.unique(a, return_counts=True)[1])
    tb = sum(c * (c - 1) / 2 for c in np.unique(b, return_counts=True)[1])
    assert got["tau_b"] == pytest.approx(s / math.sqrt((n0 - ta) * (n0 - tb)))


def test_ols_matches_lstsq(spark):
    from sparkmine.operators.models import ols
    rng = np.random.default_rng(7)
    x = rng.normal(size=(80, 2))
    y = 1 + x @ np.array([2.0, -1.0]) + rng.normal(size=80)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = ols(df, "y", ["a", "b"])
    X = np.hstack([np.ones((80, 1)), x])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose(fit["beta"], beta)
    resid = y - X @ beta
    assert fit["sigma"] == pytest.approx(np.sqrt(resid @ resid / 77))


def test_catalogue_parts_parse_by_themselves(spark):
    paths = ["train/pedestrian/40.5_-73.25_12.PNG", "test/background/north_-73.25_12.png", "test/background/40.5_west_12.png",
             "test/background/40.5_-73.25_x.png", "train/background/40.5_-73.25_99999999999.png", "train/40.5_-73.25_7", None]
    got = jobs.parse_catalogue(spark.createDataFrame(list(enumerate(paths)), "image_id long, path string")).orderBy("image_id").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("train", "pedestrian", 40.5, -73.25, 12, "png"), ("test", "background", None, -73.25, 12, "png"),
        ("test", "background", 40.5, None, 12, "png"), ("test", "background", 40.5, -73.25, None, "png"),
        ("train", "background", 40.5, -73.25, None, "png"), ("train", None, 40.5, -73.25, 7, None), (None,) * 6]


@pytest.mark.parametrize("few, many", [(2, 5), (3, 3), (0, 2)])
def test_pairs_use_every_crop(spark, few, many):
    a, b = (spark.range(n).select((F.col("id") * 10).alias(name)) for n, name in ((few, "a"), (many, "b")))
    expected = [(k % few * 10, k * 10) for k in range(many)] if few else []
    assert sorted(map(tuple, jobs.pair_in_turn(a, b).collect()), key=lambda r: r[1]) == expected
    assert sorted(map(tuple, jobs.pair_in_turn(b, a).collect())) == [(y, x) for x, y in expected]


def test_lab_colours_and_best_gamma(spark, small):
    colours = spark.createDataFrame([(1.0, 1.0, 1.0), (0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.2, 0.4, 0.6)], "r double, g double, b double")
    got = np.array(colours.select(*jobs.lab_channels(F.col("r"), F.col("g"), F.col("b"))).collect())
    # Published values of white, black, red and a blue.
    assert np.allclose(got, [[100, 0, 0], [0, 0, 0], [53.24, 80.09, 67.2], [42.01, -0.15, -32.84]], atol=0.1)
    rows = jobs.gamma_separation(spark, small).collect()
    images = {r["image_id"] for r in rows}
    assert len(rows) == 3 * len(images)
    for i in images:
        mine = {r["gamma"]: r for r in rows if r["image_id"] == i}
        seen = [r["difference"] for r in mine.values() if r["difference"] is not None]
        assert [r["difference"] for r in mine.values() if r["best"]] == ([max(seen)] if seen else [])
