"""Regression formulas as design columns, and many linear models fitted from one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .models import gram, ols_from_gram


def term_column(term: str) -> Column:
    """One term: a column, ``log(x)`` (natural), ``x^n`` or a product of such factors written ``a:b``."""
    value = F.lit(1.0)
    for factor in term.split(":"):
        name, _, power = factor.partition("^")
        x = F.log(F.col(name[4:-1]).cast("double")) if name.startswith("log(") else F.col(name).cast("double")
        value = value * (F.pow(x, F.lit(float(power))) if power else x)
    return value


def terms(formula: str) -> list[str]:
    """The terms of a formula in order: ``a*b`` stands for ``a``, ``b`` and ``a:b``; a term named twice enters once."""
    found = []
    for part in formula.replace(" ", "").split("+"):
        products = [""]
        for factor in part.split("*"):
            products += [f"{p}:{factor}".lstrip(":") for p in products]
        found += sorted(products[1:], key=lambda p: p.count(":"))
    return list(dict.fromkeys(found))


def fit_formulas(df: DataFrame, y: str, formulas: Sequence[str]) -> dict[str, dict]:
    """Least-squares fits with an intercept: by formula what ``ols_from_gram`` returns, and ``terms``.

    Coefficients belong to standardized terms, which keeps powers of large numbers apart.  Two aggregates serve all
    formulas: means and deviations of the terms, then their products.
    """
    every = list(dict.fromkeys(t for f in formulas for t in terms(f)))
    wide = df.select(F.col(y).cast("double").alias("y"), *[term_column(t).alias(f"t{i}") for i, t in enumerate(every)])
    stats = wide.agg(*[F.struct(F.avg(c), F.stddev_samp(c)) for c in wide.columns]).first()
    centred = [(F.col(c) - F.lit(m)) / F.lit(s or 1.0) for c, (m, s) in zip(wide.columns[1:], stats[1:])]
    n, xtx, xty, yty = gram(wide, [F.lit(1.0), *centred], F.col("y") - F.lit(stats[0][0]))[None]
    fits = {}
    for f in formulas:
        at = np.array([0] + [every.index(t) + 1 for t in terms(f)])
        fits[f] = ols_from_gram(n, xtx[np.ix_(at, at)], xty[at], yty, xty[0] / n) | {"terms": terms(f)}
    return fits
