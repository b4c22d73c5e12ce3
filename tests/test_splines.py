"""Spline bases and the comparison of smooth curves, against definitions and NumPy fits."""

import os

import duckdb
import numpy as np
import pytest

from sparkmine.functions.splines import bspline_basis, natural_basis
from sparkmine.plans import vehicles

KNOTS = np.array([1.0, 1.5, 4.0])


def test_bsplines_sum_to_one_and_are_smooth():
    x = np.linspace(-1, 7, 400)
    assert np.allclose(bspline_basis(x, KNOTS, 0, 6).sum(axis=1), 1)
    for slope in (0, 1, 2):
        a, b = (bspline_basis(KNOTS + e, KNOTS, 0, 6, slope=slope) for e in (-1e-9, 1e-9))
        assert np.allclose(a, b, atol=1e-6)
    numeric = (bspline_basis(x + 1e-6, KNOTS, 0, 6) - bspline_basis(x - 1e-6, KNOTS, 0, 6)) / 2e-6
    assert np.allclose(numeric, bspline_basis(x, KNOTS, 0, 6, slope=1), atol=1e-4)


def truncated(x, knots):
    return np.column_stack([x, x**2, x**3, *[np.maximum(x - k, 0) ** 3 for k in knots]])


def test_bases_span_the_same_curves_as_truncated_powers():
    x, y = np.linspace(0, 6, 200), np.random.default_rng(2).normal(size=200)
    fit = lambda b: b @ np.linalg.lstsq(b, y, rcond=None)[0]
    assert np.allclose(fit(bspline_basis(x, KNOTS, 0, 6)), fit(np.column_stack([np.ones(200), truncated(x, KNOTS)])), atol=1e-8)
    out = natural_basis(np.array([-3.0, -2, -1, 0, 6, 7, 8, 9]), KNOTS, 0, 6)
    assert np.allclose(np.diff(out[:4], 2, axis=0), 0, atol=1e-9) and np.allclose(np.diff(out[4:], 2, axis=0), 0, atol=1e-9)
    assert natural_basis(x, KNOTS, 0, 6).shape[1] == 5 == np.linalg.matrix_rank(natural_basis(x, KNOTS, 0, 6))


def test_smooth_comparison_equals_plain_fits(spark, medium):
    got = {(r["family"], r["size"]): r for r in vehicles.smooth_comparison(spark, medium).collect()}
    assert set(got) == set(vehicles.SMOOTHS) and sum(r["best"] for r in got.values()) == 1
    car, d, a, mpg = np.array(duckdb.sql(f"SELECT car_id, displacement, acceleration, mpg FROM '{os.path.join(medium, 'vehicles.parquet')}'").fetchall(), float).T
    for family, size in (("polynomial", 2), ("cubic", 2), ("cubic", 9)):
        miss = np.zeros(len(car))
        for f in range(5):
            fit, held = car % 5 != f, car % 5 == f
            columns = [np.ones(len(car))]
            for x in (d, a):
                z = lambda v: (v - x[fit].min()) / np.ptp(x[fit])
                knots = z(np.quantile(x[fit], np.arange(1, size + 1) / (size + 1)))
                columns += list((np.column_stack([z(x), z(x) ** 2]) if family == "polynomial" else truncated(z(x), knots)).T)
            design = np.column_stack(columns)
            miss[held] = mpg[held] - design[held] @ np.linalg.lstsq(design[fit], mpg[fit], rcond=None)[0]
        assert got[family, size]["mse"] == pytest.approx((miss**2).mean(), rel=1e-5)
        assert got[family, size]["error_share"] == pytest.approx(100 * np.abs(miss).mean() / np.ptp(mpg), rel=1e-5)
