"""Learners and fitted statistics.

Linear-model statistics come from sufficient statistics: one distributed aggregate forms
the Gram matrix X'X, X'y and y'y, and only that d x d summary is solved on the driver.
Discriminant analysis uses grouped moments the same way.  Tree ensembles, logistic GLMs,
k-means and the perceptron are MLlib estimators over vector columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import distributions as D
from ..session import cut_lineage, release


def gram(df: DataFrame, cols: Sequence[Column], y: Column | None = None, by: Column | None = None):
    """Sums of products of [cols] (and y) as numpy arrays, optionally per group value of ``by``."""
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"x{i}_{j}"))
        if y is not None:
            aggs.append(F.sum(cols[i] * y).alias(f"y{i}"))
    if y is not None:
        aggs.append(F.sum(y * y).alias("yy"))
    rows = (df.groupBy(by.alias("_g")).agg(*aggs) if by is not None else df.agg(*aggs).withColumn("_g", F.lit(None))).collect()
    out = {}
    for r in rows:
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"x{i}_{j}"] or 0.0
        xty = np.array([r[f"y{i}"] or 0.0 for i in range(k)]) if y is not None else None
        out[r["_g"]] = (int(r["n"]), xtx, xty, (r["yy"] or 0.0) if y is not None else None)
    return out


def ols_from_gram(n: int, xtx: np.ndarray, xty: np.ndarray, yty: float, ybar: float) -> dict:
    """OLS fit with intercept as the first column: coefficients, standard errors, t, p, sigma, R^2, F."""
    k = xtx.shape[0]
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    sse = float(yty - 2 * beta @ xty + beta @ xtx @ beta)
    sse = max(sse, 0.0)
    sst = float(yty - n * ybar * ybar)
    dof = n - k
    sigma2 = sse / dof if dof > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0))
    t = beta / se
    p = [D.t_two_sided(float(v), dof) if np.isfinite(v) else None for v in t]
    r2 = 1 - sse / sst if sst > 0 else float("nan")
    adj = 1 - (1 - r2) * (n - 1) / dof if dof > 0 else float("nan")
    f = ((sst - sse) / (k - 1)) / sigma2 if k > 1 and sigma2 > 0 else float("nan")
    return {"beta": beta, "se": se, "t": t, "p": p, "sigma": float(np.sqrt(sigma2)), "r2": r2, "adj_r2": adj,
            "f": f, "sse": sse, "sst": sst, "n": n, "dof": dof, "k": k}


def ols(df: DataFrame, y: str, terms: Sequence[str]) -> dict:
    cols = [F.lit(1.0)] + [F.col(t).cast("double") for t in terms]
    g = gram(df, cols, F.col(y).cast("double"))[None]
    n, xtx, xty, yty = g
    return ols_from_gram(n, xtx, xty, yty, xty[0] / n)


def linear_predictor(beta: Sequence[float], terms: Sequence[str]) -> Column:
    e = F.lit(float(beta[0]))
    for b, t in zip(beta[1:], terms):
        e = e + F.lit(float(b)) * F.col(t).cast("double")
    return e


def class_moments(df: DataFrame, features: Sequence[str], label: str):
    """Per class: count, mean vector and sample covariance matrix (from grouped sums of products)."""
    cols = [F.col(c).cast("double") for c in features]
    g = gram(df, [F.lit(1.0)] + cols, None, F.col(label))
    out = {}
    for cls, (n, xtx, _, _) in g.items():
        s = xtx[0, 1:]
        mean = s / n
        cov = (xtx[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)
        out[cls] = (n, mean, cov)
    return out


def quadratic_score(x: Sequence[str], mean: np.ndarray, prec: np.ndarray, const: float) -> Column:
    """const - 0.5 (x - mean)' P (x - mean), written out as a column expression."""
    d = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(x, mean)]
    q = None
    k = len(d)
    for i in range(k):
        for j in range(i, k):
            coef = prec[i, j] * (1.0 if i == j else 2.0)
            term = F.lit(float(coef)) * d[i] * d[j]
            q = term if q is None else q + term
    return F.lit(const) - 0.5 * q


def standardizer(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and sample deviation of each column (one small row)."""
    r = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols}


def standardized(cols: Sequence[str], stats: dict) -> list[Column]:
    return [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) for c in cols]


def unit_components(cols: Sequence[str], k: int, output: str = "components"):
    """An MLlib pipeline: rows scaled to unit length, projected on the ``k`` leading principal components of the rows
    it is fitted to, and whitened, so that every component has mean 0 and variance 1 there."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import PCA, Normalizer, StandardScaler, VectorAssembler
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="_rows"), Normalizer(p=2.0, inputCol="_rows", outputCol="_unit"),
                            PCA(k=k, inputCol="_unit", outputCol="_axes"), StandardScaler(withMean=True, withStd=True, inputCol="_axes", outputCol=output)])


def tree_parts(rows: DataFrame, key: str, features: int, part_bytes: int = 1 << 28) -> DataFrame:
    """``rows`` in enough partitions for fitting trees, which keeps 4 bytes for every feature of a row, zeros too.

    Rows that need no more than ``part_bytes`` stay as they are.  ``key`` must not repeat if forests are to be the same each time.
    """
    parts = -(-rows.count() * features * 4 // part_bytes)
    return rows if parts <= 1 else rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), key).sortWithinPartitions(key)


def newton_fit(df: DataFrame, cols: Sequence[str], label: str, stats_fn, theta0: np.ndarray, max_iter: int = 50,
               tol: float = 1e-9):
    """Maximum likelihood by Newton steps on distributed sums.

    ``stats_fn(theta, X, y)`` returns (loglik, gradient, hessian) summed over a batch of
    rows.  Each step runs one ``mapInPandas`` pass in which every task returns its sums;
    the driver adds the per-task rows, solves the k x k system and steps.  Returns
    (theta, covariance) with covariance the inverse observed information.
    """
    import pandas as pd
    from pyspark.sql import types as T
    k = len(theta0)
    data = cut_lineage(df.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("_y")))
    schema = T.StructType([T.StructField("ll", T.DoubleType()), T.StructField("g", T.ArrayType(T.DoubleType())),
                           T.StructField("h", T.ArrayType(T.DoubleType()))])
    theta = np.array(theta0, dtype="float64")
    hess = None
    for _ in range(max_iter):
        th = theta.copy()

        def part(batches, th=th):
            ll, g, h = 0.0, np.zeros(k), np.zeros((k, k))
            for b in batches:
                X = b[list(cols)].to_numpy(dtype="float64")
                y = b["_y"].to_numpy(dtype="float64")
                a, bg, bh = stats_fn(th, X, y)
                ll += a
                g += bg
                h += bh
            yield pd.DataFrame({"ll": [ll], "g": [g.tolist()], "h": [h.ravel().tolist()]})

        rows = data.mapInPandas(part, schema).collect()
        g = np.sum([np.array(r["g"]) for r in rows], axis=0)
        hess = np.sum([np.array(r["h"]).reshape(k, k) for r in rows], axis=0)
        step = np.linalg.solve(hess, g)
        theta = theta - step
        if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(theta))):
            break
    release(data)
    cov = np.linalg.inv(-hess)
    return theta, cov


def brant_test(df: DataFrame, cols: Sequence[str], grade: str) -> list[tuple[str, float, int, float]]:
    """(term, chi2, df, p) for each column and 'omnibus': do logits of grade > 1 and grade > 2 have equal slopes?

    Both logits are fitted to the same rows, so their estimates depend on each other; the covariance between them
    comes from the products of both fitted probabilities.  p-values below 1e-8 are given as 0.
    """
    fits = [newton_fit(df.withColumn(grade, (F.col(grade) > j).cast("double")), cols, grade,
                       partial(multinomial_stats, classes=(0.0, 1.0)), np.zeros(len(cols) + 1)) for j in (1, 2)]
    p1, p2 = (1 / (1 + F.exp(-linear_predictor(beta, cols))) for beta, _ in fits)
    both = F.sqrt(p2 * (1 - p1))
    _, products, _, _ = gram(df, [both, *[both * F.col(c).cast("double") for c in cols]])[None]
    between = fits[0][1] @ products @ fits[1][1]
    gap = (fits[0][0] - fits[1][0])[1:]
    cov = (fits[0][1] + fits[1][1] - between - between.T)[1:, 1:]
    found = [(c, gap[k] ** 2 / cov[k, k], 1) for k, c in enumerate(cols)] + [("omnibus", gap @ np.linalg.solve(cov, gap), len(cols))]
    tails = [(term, float(chi2), dof, D.chi2_sf(float(chi2), dof)) for term, chi2, dof in found]
    return [(term, chi2, dof, p if p >= 1e-8 else 0.0) for term, chi2, dof, p in tails]


def multinomial_stats(theta, X, y, classes=(1.0, 2.0, 3.0)):
    """Log-likelihood, gradient and Hessian of a multinomial logit with the first class as reference.
    theta stacks (intercept, coefficients) for every other class."""
    n, d = X.shape
    Xi = np.hstack([np.ones((n, 1)), X])
    m = len(classes) - 1
    B = theta.reshape(m, d + 1)
    eta = Xi @ B.T
    full = np.hstack([np.zeros((n, 1)), eta])
    mx = full.max(axis=1, keepdims=True)
    p = np.exp(full - mx)
    p /= p.sum(axis=1, keepdims=True)
    Y = np.stack([(y == c).astype(float) for c in classes], axis=1)
    ll = float((Y * (full - mx - np.log(np.exp(full - mx).sum(axis=1, keepdims=True)))).sum())
    resid = Y[:, 1:] - p[:, 1:]
    g = (resid.T @ Xi).ravel()
    H = np.zeros((m * (d + 1), m * (d + 1)))
    for a in range(m):
        for b in range(m):
            w = p[:, a + 1] * ((1.0 if a == b else 0.0) - p[:, b + 1])
            H[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = -(Xi * w[:, None]).T @ Xi
    return ll, g, H


def _logistic(z):
    return 1.0 / (1.0 + np.exp(-z))


def ordered_logit_stats(theta, X, y, levels: int = 3):
    """Log-likelihood, gradient and Hessian of the proportional-odds model, theta = (t_1..t_(K-1), b).

    With a = t_y - x'b and c = t_(y-1) - x'b (t_0 = -inf, t_K = +inf), the row's likelihood is
    F(a) - F(c); derivatives are taken analytically in a and c.
    """
    n, d = X.shape
    cuts = theta[:levels - 1]
    b = theta[levels - 1:]
    eta = X @ b
    yi = y.astype(int)
    up = np.where(yi < levels, cuts[np.clip(yi - 1, 0, levels - 2)], np.inf)
    lo = np.where(yi > 1, cuts[np.clip(yi - 2, 0, levels - 2)], -np.inf)
    a, c = up - eta, lo - eta
    Fa = np.where(np.isinf(a), 1.0, _logistic(np.where(np.isinf(a), 0, a)))
    Fc = np.where(np.isinf(c), 0.0, _logistic(np.where(np.isinf(c), 0, c)))
    fa = np.where(np.isinf(a), 0.0, Fa * (1 - Fa))
    fc = np.where(np.isinf(c), 0.0, Fc * (1 - Fc))
    dfa = np.where(np.isinf(a), 0.0, fa * (1 - 2 * Fa))
    dfc = np.where(np.isinf(c), 0.0, fc * (1 - 2 * Fc))
    p = np.maximum(Fa - Fc, 1e-300)
    ll = float(np.log(p).sum())
    k = len(theta)
    Ja = np.zeros((n, k))
    Jc = np.zeros((n, k))
    for j in range(levels - 1):
        Ja[:, j] = (yi - 1 == j) & (yi < levels)
        Jc[:, j] = (yi - 2 == j) & (yi > 1)
    Ja[:, levels - 1:] = -X
    Jc[:, levels - 1:] = -X
    Ja[np.isinf(a)] = 0.0
    Jc[np.isinf(c)] = 0.0
    dp = fa[:, None] * Ja - fc[:, None] * Jc
    g = (dp / p[:, None]).sum(axis=0)
    d2p = (dfa[:, None, None] * Ja[:, :, None] * Ja[:, None, :]) - (dfc[:, None, None] * Jc[:, :, None] * Jc[:, None, :])
    H = (d2p / p[:, None, None]).sum(axis=0) - ((dp / p[:, None])[:, :, None] * (dp / p[:, None])[:, None, :]).sum(axis=0)
    return ll, g, H


def _mlp_unpack(w, sizes):
    out, i = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        W = w[i:i + a * b].reshape(a, b)
        i += a * b
        bias = w[i:i + b]
        i += b
        out.append((W, bias))
    return out


def _mlp_forward(params, X):
    acts = [X]
    h = X
    for li, (W, b) in enumerate(params):
        z = h @ W + b
        h = z if li == len(params) - 1 else np.tanh(z)
        acts.append(h)
    return acts


def _mlp_grad(params, X, y):
    acts = _mlp_forward(params, X)
    err = acts[-1][:, 0] - y
    delta = err[:, None]
    grads = []
    for li in range(len(params) - 1, -1, -1):
        W, _ = params[li]
        grads.append((acts[li].T @ delta, delta.sum(axis=0)))
        if li > 0:
            delta = (delta @ W.T) * (1 - acts[li] ** 2)
    grads.reverse()
    return float((err ** 2).sum()), np.concatenate([np.concatenate([g.ravel(), b]) for g, b in grads])


def mlp_regressor(df: DataFrame, cols: Sequence[str], y: str, split: str, hidden=(16, 16), max_epochs: int = 1000,
                  lr: float = 0.01, patience: int = 10, seed: int = 42):
    """Dense regression network (tanh hidden layers, linear output) trained by full-batch Adam.

    Each epoch is one ``mapInPandas`` pass: tasks return the squared-error gradient of their
    'train' rows and the squared error of their 'valid' rows; the driver updates the weights.
    Training stops when validation error has not improved for ``patience`` epochs and the
    best weights are returned as a function from a feature matrix to predictions.
    """
    import pandas as pd
    from pyspark.sql import types as T
    sizes = [len(cols), *hidden, 1]
    rng = np.random.default_rng(seed)
    w = np.concatenate([np.concatenate([rng.normal(0, np.sqrt(1.0 / a), a * b), np.zeros(b)])
                        for a, b in zip(sizes[:-1], sizes[1:])])
    data = df.select(*[F.col(c).cast("double") for c in cols], F.col(y).cast("double").alias("_y"), F.col(split)).cache()
    schema = T.StructType([T.StructField("sse", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("vse", T.DoubleType()), T.StructField("vn", T.LongType()),
                           T.StructField("g", T.ArrayType(T.DoubleType()))])
    m, v = np.zeros_like(w), np.zeros_like(w)
    best, best_w, wait = float("inf"), w.copy(), 0
    for epoch in range(1, max_epochs + 1):
        cur = w.copy()

        def part(batches, cur=cur):
            params = _mlp_unpack(cur, sizes)
            sse, n, vse, vn, g = 0.0, 0, 0.0, 0, np.zeros_like(cur)
            for b in batches:
                X = b[list(cols)].to_numpy(dtype="float64")
                t = b["_y"].to_numpy(dtype="float64")
                tr = (b[split] == "train").to_numpy()
                va = (b[split] == "valid").to_numpy()
                if tr.any():
                    s, gg = _mlp_grad(params, X[tr], t[tr])
                    sse, n, g = sse + s, n + int(tr.sum()), g + gg
                if va.any():
                    pred = _mlp_forward(params, X[va])[-1][:, 0]
                    vse, vn = vse + float(((pred - t[va]) ** 2).sum()), vn + int(va.sum())
            yield pd.DataFrame({"sse": [sse], "n": [n], "vse": [vse], "vn": [vn], "g": [g.tolist()]})

        rows = data.mapInPandas(part, schema).collect()
        n = sum(r["n"] for r in rows)
        g = np.sum([np.array(r["g"]) for r in rows], axis=0) / max(1, n)
        val = sum(r["vse"] for r in rows) / max(1, sum(r["vn"] for r in rows))
        if val < best - 1e-12:
            best, best_w, wait = val, w.copy(), 0
        else:
            wait += 1
            if wait >= patience:
                break
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        w = w - lr * (m / (1 - 0.9 ** epoch)) / (np.sqrt(v / (1 - 0.999 ** epoch)) + 1e-8)
    data.unpersist()
    params = _mlp_unpack(best_w, sizes)
    return lambda X: _mlp_forward(params, X)[-1][:, 0]
