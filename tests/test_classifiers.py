"""Kernel machines, multi-class reports and the comparison of damage classifiers."""

import numpy as np
import pytest

from sparkmine.operators import models, svm
from sparkmine.plans import buildings


def test_columns_reproduce_the_kernels():
    x = np.random.default_rng(1).normal(size=(40, 5))
    for kernel, gamma, want in (("polynomial", 0.3, (0.3 * x @ x.T + 1) ** 3), ("radial", 0.01, np.exp(-0.01 * ((x[:, None] - x[None]) ** 2).sum(axis=2)))):
        columns = svm.kernel_columns(x, kernel, gamma)
        assert columns.shape[1] == 56 and np.allclose(columns @ columns.T, want, atol=1e-3)


def test_machines_separate_rings_and_reach_the_optimum(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    label = 1 + (np.hypot(*x.T) > 1.2).astype(int)
    df = spark.createDataFrame([(int(c), i % 5, 1.0, v.tolist()) for i, (v, c) in enumerate(zip(x, label))], "label int, fold int, weight double, features array<double>").repartition(3)
    machines = [svm.Machine("polynomial", 0.5, 10.0, c, f) for c in (1, 2) for f in (0, -1)]
    fits = svm.fit_machines(df, machines)
    held = svm.predict_labels(df, {m: w for m, w in fits.items() if m.without == 0}).toPandas()
    assert len(held) == 60 and (held["label"] == held["predicted"]).mean() > 0.9
    a, side, w = np.column_stack([svm.kernel_columns(x, "polynomial", 0.5), np.ones(300)]), np.where(label == 1, 1, -1), fits[machines[1]]
    gap = np.maximum(1 - side * (a @ w), 0)
    assert np.abs(np.append(w[:-1], 0) - 10 * (gap * side) @ a).max() < 1e-2 * 10 * np.abs(a).sum(axis=0).max()


def test_whitened_components(spark):
    x = np.random.default_rng(4).normal(size=(200, 3)) @ np.diag([5.0, 2, 0.1]) + 7
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    z = np.array([r["z"].toArray() for r in models.unit_components(["a", "b", "c"], 2, "z").fit(df).transform(df).select("z").collect()])
    assert np.allclose(np.cov(z.T), np.eye(2), atol=1e-8) and np.allclose(z.mean(axis=0), 0, atol=1e-8)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    axes = np.linalg.svd(unit - unit.mean(axis=0))[2][:2]
    assert np.allclose(np.abs(np.corrcoef(z.T, axes @ unit.T)[[0, 1], [2, 3]]), 1)


def test_damage_classifiers(spark, medium):
    rows = buildings.classifier_comparison(spark, medium).collect()
    sizes = {r["damage_grade"]: r["count"] for r in buildings.labelled(spark, medium)[0].groupBy("damage_grade").count().collect()}
    assert {(r["model"], r["damage_grade"]) for r in rows} == {(m, g) for m in ("svm", "knn", "forest") for g in sizes}
    for r in rows:
        assert abs(r["support"] - sizes[r["damage_grade"]] / 5) <= 1
        assert r["predicted_1"] + r["predicted_2"] + r["predicted_3"] == r["support"]


def test_rows_for_trees_come_in_bounded_parts(spark):
    from pyspark.sql import functions as F
    rows = spark.range(0, 4000, 1, 1)
    sizes = [r["count"] for r in models.tree_parts(rows, "id", 5000, part_bytes=4_000_000).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 300
    assert models.tree_parts(rows, "id", 5000) is rows
