"""kNN join, neighbour filters and SMOTE against brute-force NumPy on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import sampling as smp
from sparkmine.operators.neighbors import add_neighbours, knn_approximate, knn_join


def _rows(spark, pts, labels=None):
    data = [(i + 1, [float(v) for v in p], int(labels[i]) if labels is not None else 0) for i, p in enumerate(pts)]
    return spark.createDataFrame(data, "id long, features array<double>, label int")


def _brute(q, t, k, exclude_self=False):
    out = {}
    for i, a in enumerate(q):
        d = [(float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum())), j + 1) for j, b in enumerate(t)
             if not (exclude_self and i == j)]
        out[i + 1] = sorted(d)[:k]
    return out


def _mixed_points():
    # A tight cluster with a third of the rows, equal rows, far outliers and a large offset.
    rng = np.random.default_rng(7)
    return np.vstack([rng.normal(0, 0.01, (150, 4)), rng.normal(0, 2, (200, 4)), np.repeat(rng.normal(0, 2, (1, 4)), 60, axis=0), rng.normal(0, 300, (20, 4))]) + 5000


@pytest.mark.parametrize("ties", [False, True])
def test_pruned_join_is_exact(spark, ties):
    pts = _mixed_points()
    df = _rows(spark, pts)
    got = knn_join(df, df, 4, exclude_self=True, keep_ties=ties, block_rows=50, cell_rows=12, probes=2).toPandas()
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    want = set()
    for i, row in enumerate(d):
        order = np.lexsort((np.arange(len(pts)), row))
        want.update((i + 1, int(j) + 1) for n, j in enumerate(order) if n < 4 or ties and row[j] == row[order[3]])
    assert set(zip(got["query_id"], got["train_id"])) == want and len(got) == len(want)


def test_far_groups_are_not_compared(spark, monkeypatch):
    from sparkmine.operators import neighbors
    met = []
    blocks = neighbors._blocks
    monkeypatch.setattr(neighbors, "_blocks", lambda q, cells: met.append(blocks(q, cells).count()) or blocks(q, cells))
    rng = np.random.default_rng(8)
    df = _rows(spark, rng.uniform(0, 1, (3000, 2)))
    assert knn_join(df, df, 3, block_rows=100, cell_rows=30).count() == 9000
    assert sum(met) < 0.15 * 3000 * 100  # of the 100 groups for each row


def test_approximate_join_has_true_distances_and_high_recall(spark):
    pts = np.random.default_rng(9).normal(size=(3000, 8))
    df = _rows(spark, pts)
    got = knn_approximate(df.where("id <= 500"), df, 5, cell_rows=30, probes=16).toPandas()
    assert (got.groupby("query_id")["rank"].apply(list).map(lambda r: r == [1, 2, 3, 4, 5])).all() and got["query_id"].nunique() == 500
    assert np.allclose(got["distance"], np.sqrt(((pts[got["query_id"] - 1] - pts[got["train_id"] - 1]) ** 2).sum(axis=1)))
    exact = _brute(pts[:500], pts, 5)
    assert np.mean([j in {x for _, x in exact[q]} for q, j in zip(got["query_id"], got["train_id"])]) > 0.9
    few = knn_approximate(df.where("id <= 3"), df.where("id <= 4"), 5, cell_rows=1, probes=1)
    assert few.groupBy("query_id").count().where("count = 4").count() == 3
    assert knn_approximate(df, df.limit(0), 5).count() == 0


def test_knn_keep_ties_includes_everything_at_kth_distance(spark):
    pts = [[0, 0], [1, 0], [0, 1], [-1, 0], [0, -1], [5, 5]]
    df = _rows(spark, pts)
    got = knn_join(df.filter("id = 1"), df, 2, exclude_self=True, keep_ties=True).toPandas()
    assert sorted(got["train_id"]) == [2, 3, 4, 5]


def test_knn_k_larger_than_train(spark):
    df = _rows(spark, [[0.0], [1.0], [3.0]])
    got = knn_join(df, df, 10, exclude_self=True).toPandas()
    assert got.groupby("query_id").size().tolist() == [2, 2, 2]


def test_enn_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(0, 1, size=(30, 2))
    b = rng.normal(1.2, 1, size=(10, 2))
    pts = np.vstack([a, b]).tolist()
    labels = [0] * 30 + [1] * 10
    df = _rows(spark, pts, labels)
    got = smp.edited_nearest_neighbours(df, "id", "label", 3, protect=1).toPandas().set_index("id")["kept"]
    nn = _brute(pts, pts, 3, exclude_self=True)
    for i in range(1, 41):
        own = labels[i - 1]
        agree = all(labels[j - 1] == own for _, j in nn[i])
        assert got[i] == (agree or own == 1)


def test_nearest_centroid_neighbours_match_greedy_definition(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(25, 2)).round(3).tolist()
    df = _rows(spark, pts)
    got = smp.nearest_centroid_neighbours(df.select("id", "features"), "id", 3).toPandas()
    X = np.array(pts)
    for i in range(25):
        chosen = []
        for j in range(1, 4):
            best = None
            for c in range(25):
                if c == i or c in chosen:
                    continue
                cen = (X[chosen].sum(axis=0) + X[c]) / j if chosen else X[c]
                d = np.sqrt(((cen - X[i]) ** 2).sum())
                key = (d, c + 1)
                best = key if best is None or key < best else best
            chosen.append(best[1] - 1)
        mine = got[got["query_id"] == i + 1].sort_values("step")["train_id"].tolist()
        assert mine == [c + 1 for c in chosen]


def test_smote_rows_follow_the_laws(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(12, 3)).tolist()
    df = _rows(spark, pts).select("id", "features")
    syn = smp.smote_rows(df, df, 30, "id", 5).toPandas()
    assert len(syn) == 30 and sorted(syn["synthetic_no"]) == list(range(1, 31))
    nn = _brute(pts, pts, 5, exclude_self=True)
    for _, r in syn.iterrows():
        assert r["neighbour_id"] in [j for _, j in nn[r["seed_id"]]]
        s, nb = np.array(pts[r["seed_id"] - 1]), np.array(pts[r["neighbour_id"] - 1])
        assert 0 <= r["u"] <= 1
        assert np.allclose(np.array(r["features"]), s + r["u"] * (nb - s), atol=1e-9)


def test_oversample_counts_and_keeps_originals(spark):
    df = spark.createDataFrame([(i, 1 if i <= 7 else 0) for i in range(1, 51)], "id long, label int")
    out = smp.oversample(df, "id", "label", 1, 7, 22).toPandas()
    minority = out[out["label"] == 1]
    assert len(minority) == 22 and set(minority["id"]) == set(range(1, 8))
    assert len(out[out["label"] == 0]) == 43


def test_stratified_folds_are_balanced(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 200)], "id long, g int")
    out = smp.stratified_folds(df, "id", ["g"], 5).toPandas()
    for _, grp in out.groupby("g"):
        sizes = grp["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == {1, 2, 3, 4, 5}


def _lof_reference(X, k):
    n = len(X)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(D, np.inf)
    kd = np.sort(D, axis=1)[:, k - 1]
    hood = [np.nonzero(D[i] <= kd[i])[0] for i in range(n)]
    lrd = np.array([np.inf if np.mean(np.maximum(kd[h], D[i, h])) == 0 else 1 / np.mean(np.maximum(kd[h], D[i, h]))
                    for i, h in enumerate(hood)])
    out = []
    for i, h in enumerate(hood):
        if np.isinf(lrd[i]):
            out.append(1.0 if np.isinf(lrd[h]).any() else 0.0)
        elif np.isinf(lrd[h]).any():
            out.append(np.inf)
        else:
            out.append(lrd[h].mean() / lrd[i])
    return np.array(out)


def test_lof_with_many_copies_matches_row_level_definition(spark):
    from sparkmine.operators.outliers import local_outlier_factor
    rng = np.random.default_rng(9)
    pts = rng.normal(size=(30, 2)).round(2).tolist() + [[0.5, 0.5]] * 7 + [[3.0, 3.0]] * 2
    df = _rows(spark, pts)
    got = local_outlier_factor(df, "id", 5).toPandas().set_index("id")["lof"]
    want = _lof_reference(np.array(pts, dtype=float), 5)
    for i, w in enumerate(want, start=1):
        if np.isinf(w):
            assert np.isinf(got[i])
        else:
            assert got[i] == pytest.approx(w, rel=1e-9)


def test_neighbours_kept_between_batches_equal_those_of_one_join(spark):
    rng = np.random.default_rng(5)
    rows = [(i, i % 2, rng.integers(0, 4, 3).astype(float).tolist()) for i in range(300)]
    named = spark.createDataFrame(rows, "id long, class int, features array<double>")
    kept = named.selectExpr("*", "cast(array() as array<long>) ids", "cast(array() as array<double>) far", "cast(array() as array<int>) classes")
    for low, high in ((200, 202), (0, 120), (120, 200)):
        kept = add_neighbours(kept, named.where(f"id >= {low} and id < {high}"), 3, block_rows=50)
    found = {r["id"]: list(zip(r["ids"], r["far"], r["classes"])) for r in kept.collect()}
    wanted = {i: [] for i in range(300)}
    for r in knn_join(named, named.where("id < 202"), 3).orderBy("query_id", "rank").collect():
        wanted[r["query_id"]].append((r["train_id"], r["distance"], r["train_id"] % 2))
    assert found == wanted
