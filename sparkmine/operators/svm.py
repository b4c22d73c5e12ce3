"""Support-vector machines with radial or polynomial kernels, many fitted at once.

A kernel of a few features is a dot product of their products up to some degree, so these become columns and the
machine is linear in them.  For the radial kernel this cuts a series whose terms fall off quickly as long as
``2 * gamma * |x| * |y|`` stays near one or below.  Each Newton step is one pass over the rows in which every task
returns sums for all machines; their size depends on the number of columns only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, release

DEGREE = 3


class Machine(NamedTuple):
    """Separates rows labelled ``positive`` from the others.  Rows of fold ``without`` aren't used to fit it."""

    kernel: str  # 'radial' or 'polynomial'
    gamma: float
    cost: float
    positive: int
    without: int = -1


def kernel_columns(x: np.ndarray, kernel: str, gamma: float) -> np.ndarray:
    """Columns whose dot products are the kernel: exp(-gamma |x - y|^2), or (gamma x'y + 1) ^ DEGREE."""
    columns = []
    for k in range(DEGREE + 1):
        scale = (2 * gamma) ** k / math.factorial(k) if kernel == "radial" else math.comb(DEGREE, k) * gamma**k
        for chosen in combinations_with_replacement(range(x.shape[1]), k):
            orders = math.factorial(k) / math.prod(map(math.factorial, Counter(chosen).values()))
            columns.append(math.sqrt(scale * orders) * x[:, chosen].prod(axis=1))
    found = np.column_stack(columns)
    return found * np.exp(-gamma * (x**2).sum(axis=1))[:, None] if kernel == "radial" else found


def _mapped(part: pd.DataFrame, machines: Sequence[Machine]) -> dict[tuple[str, float], np.ndarray]:
    x = np.stack(part["features"].to_numpy())
    return {k: np.column_stack([kernel_columns(x, *k), np.ones(len(x))]) for k in {(m.kernel, m.gamma) for m in machines}}


def fit_machines(df: DataFrame, machines: Sequence[Machine]) -> dict[Machine, np.ndarray]:
    """Weights of every machine (the intercept last), with squared hinge loss.

    ``df`` has (label, fold, weight, features): ``weight`` multiplies the loss of a row.
    """
    data = cut_lineage(df.select(F.col("label").cast("int"), F.col("fold").cast("int"), F.col("weight").cast("double"), "features"))
    width = math.comb(len(data.first()["features"]) + DEGREE, DEGREE) + 1
    upper, ridge = np.triu_indices(width), np.append(np.ones(width - 1), 0)
    fits = {m: np.zeros(width) for m in machines}
    last = {m: (np.inf, fits[m]) for m in machines}
    moving = list(machines)
    while moving:
        now = [(m, fits[m]) for m in moving]

        def sums(parts: Iterator[pd.DataFrame], now=now) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(now), 1 + width + len(upper[0])))
            for part in parts:
                columns = _mapped(part, [m for m, _ in now])
                for i, (m, w) in enumerate(now):
                    a, side = columns[m.kernel, m.gamma], np.where(part["label"] == m.positive, 1.0, -1.0)
                    gap = 1 - side * (a @ w)
                    use = (gap > 0) & (part["fold"] != m.without).to_numpy()
                    a, gap, side, cost = a[use], gap[use], side[use], m.cost * part["weight"].to_numpy()[use]
                    total[i] += np.concatenate([[cost @ gap**2 / 2], -(cost * gap * side) @ a, ((a * cost[:, None]).T @ a)[upper]])
            yield pd.DataFrame({"machine": range(len(now)), "sums": list(total)})

        cells = data.mapInPandas(sums, "machine int, sums array<double>").select("machine", F.posexplode("sums").alias("at", "value"))
        rows = cells.groupBy("machine", "at").agg(F.sum("value").alias("value")).toPandas().sort_values(["machine", "at"])
        still = []
        for (m, w), total in zip(now, rows["value"].to_numpy().reshape(len(now), -1), strict=True):
            loss = total[0] + (ridge * w) @ w / 2
            best, before = last[m]
            if loss > best * (1 + 1e-9):  # too far: go halfway back
                fits[m] = (w + before) / 2
                still.append(m)
            elif loss < best * (1 - 1e-6):
                hess = np.zeros((width, width))
                hess[upper] = total[1 + width:]
                hess = hess + np.triu(hess, 1).T + np.diag(ridge + 1e-9)
                last[m] = (loss, w)
                fits[m] = w - np.linalg.solve(hess, total[1:1 + width] + ridge * w)
                still.append(m)
        moving = still
    release(data)
    return fits


def predict_labels(df: DataFrame, fits: dict[Machine, np.ndarray]) -> DataFrame:
    """(label, kernel, gamma, cost, predicted) for every row and setting: the label whose machine is surest.

    A row of fold f is judged by the machines that were fitted without f, if there are any, or by those fitted to all rows.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            columns = _mapped(part, list(fits))
            for kernel, gamma, cost, without in dict.fromkeys((m.kernel, m.gamma, m.cost, m.without) for m in fits):
                use = (part["fold"] == without).to_numpy() | (without < 0)
                mine = {m.positive: columns[kernel, gamma][use] @ w for m, w in fits.items() if m[:3] == (kernel, gamma, cost) and m.without == without}
                surest = np.array(list(mine))[np.argmax(list(mine.values()), axis=0)]
                yield pd.DataFrame({"label": part["label"].to_numpy()[use], "kernel": kernel, "gamma": gamma, "cost": cost, "predicted": surest})
    return df.select(F.col("label").cast("int"), F.col("fold").cast("int"), "features").mapInPandas(run, "label int, kernel string, gamma double, cost double, predicted int")
