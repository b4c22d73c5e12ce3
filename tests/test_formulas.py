"""Regression formulas against NumPy's least squares."""

import numpy as np

from sparkmine.operators.formulas import fit_formulas, terms


def test_terms_of_formulas():
    assert terms("a*b + c") == ["a", "b", "a:b", "c"]
    assert terms("a*b + a*c + log(a)") == ["a", "b", "a:b", "c", "a:c", "log(a)"]
    assert terms("a*b*c") == ["a", "b", "c", "a:b", "a:c", "b:c", "a:b:c"]


def test_fits_equal_numpy(spark):
    rng = np.random.default_rng(1)
    a, b = rng.uniform(1500, 5000, 300), rng.uniform(1, 9, 300)
    y = 3 + a / 900 - b * a / 4000 + np.log(b) + rng.normal(0, 0.3, 300)
    df = spark.createDataFrame(np.column_stack([a, b, y]).tolist(), "a double, b double, y double")
    designs = {"a*b + log(b)": [a, b, a * b, np.log(b)], "a + a^2 + a^3": [a, a**2, a**3], "log(a)": [np.log(a)]}
    for f, fit in fit_formulas(df, "y", list(designs)).items():
        x = np.column_stack([np.ones(300), *[(c - c.mean()) / c.std() for c in designs[f]]])
        beta, sse = np.linalg.lstsq(x, y, rcond=None)[:2]
        sigma2 = sse[0] / (300 - x.shape[1])
        assert np.isclose(fit["r2"], 1 - sse[0] / ((y - y.mean()) ** 2).sum()) and np.isclose(fit["sigma"] ** 2, sigma2)
        assert np.allclose(np.abs(fit["t"][1:]), np.abs(beta[1:]) / np.sqrt(sigma2 * np.diag(np.linalg.inv(x.T @ x))[1:]))
