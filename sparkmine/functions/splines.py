"""Spline bases over NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np


def bspline_basis(x: np.ndarray, inner: np.ndarray, lo: float, hi: float, degree: int = 3, slope: int = 0) -> np.ndarray:
    """B-spline basis of ``len(inner) + degree + 1`` columns, or its derivative of order ``slope``.

    Columns sum to 1.  Outside [lo, hi] the polynomials of the end pieces continue.
    """
    knots = np.concatenate([np.full(degree + 1, lo), inner, np.full(degree + 1, hi)]).astype(float)
    pieces = np.clip(np.searchsorted(knots, x, "right") - 1, degree, len(knots) - degree - 2)
    basis = (pieces[:, None] == np.arange(len(knots) - 1)).astype(float)
    for p in range(1, degree + 1):
        width = knots[p:] - knots[:-p]
        share = np.divide(1.0, width, out=np.zeros(len(width)), where=width > 0)
        left, right = basis[:, :-1] * share[:-1], basis[:, 1:] * share[1:]
        if p > degree - slope:
            basis = p * (left - right)
        else:
            basis = (x[:, None] - knots[: -p - 1]) * left + (knots[p + 1 :] - x[:, None]) * right
    return basis


def natural_basis(x: np.ndarray, inner: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Cubic splines that are linear outside [lo, hi]: ``len(inner) + 2`` columns."""
    ends = np.array([lo, hi], float)
    bend = bspline_basis(ends, inner, lo, hi, slope=2)
    free = np.linalg.svd(bend / np.abs(bend).max())[2][2:].T  # combinations without curvature at both ends
    inside = np.clip(x, lo, hi)
    return (bspline_basis(inside, inner, lo, hi) + (x - inside)[:, None] * bspline_basis(inside, inner, lo, hi, slope=1)) @ free


def smooth_basis(family: str, size: int, x: np.ndarray, knots: list[float]) -> np.ndarray:
    """Columns of one function of ``x``: a 'polynomial' of degree ``size``, or a 'cubic' or 'natural' spline with
    ``size`` inner knots.  ``knots`` holds the lower end, the inner knots and the upper end."""
    lo, hi = knots[0], knots[-1]
    if family == "polynomial":
        return ((x[:, None] - lo) / ((hi - lo) or 1.0) * 2 - 1) ** np.arange(1, size + 1)
    return (bspline_basis if family == "cubic" else natural_basis)(x, np.array(knots[1:-1]), lo, hi)
