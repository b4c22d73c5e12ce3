"""k-nearest-neighbour joins between two tables of feature vectors, exact or approximate.

Training rows are grouped around pivots, some of the rows themselves, and groups that lie together are packed into
blocks of bounded size.  A query row first meets the block of its nearest pivots.  The k-th distance found there rules
out most other blocks by the triangle inequality, and the row then meets only those that may hold a nearer row.  The
approximate join only compares a row with the groups of its nearest pivots.

Each (query rows, train block) pair is one cogroup task, which returns only each row's local top k (plus ties when
asked).  Inside it, both sides are halved into leaves of near rows, and leaves out of reach are skipped too.  A window
over these candidates picks the global top k, so no task holds more than two blocks and nothing but the pivots is
collected on the driver.

Neighbours are ordered by (distance, train id), which settles ties deterministically.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_OUT = "query_id long, train_id long, distance double"
#: Most pivots; they are sent to every task (8 MB for the distances between them, and a few more for the vectors).
MOST_PIVOTS = 1000
#: Rows of a leaf: enough for one matrix product to pay, few enough to lie close together.
LEAF_ROWS = 800


class Cells(NamedTuple):
    """Groups of training rows in the order of their blocks: pivots, the largest distance of a row to its pivot, the first
    block of each group and the number of its blocks."""

    pivots: np.ndarray
    radius: np.ndarray
    first_block: np.ndarray
    splits: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all pairs, and how far rounding may have moved each row of them."""
    aa, bb = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    return aa[:, None] + bb[None] - 2 * a @ b.T, 1e-12 * (aa + bb.max(initial=0))


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("float64")


def _leaves(x: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers in groups of at most ``most`` rows that lie together; neighbouring groups follow each other."""
    todo, done = [np.arange(len(x))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        part = x[rows]
        order = part[:, part.var(axis=0).argmax()].argpartition(len(rows) // 2)
        todo += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
    return done


def _first_copies(ids: np.ndarray, x: np.ndarray, most: int) -> np.ndarray:
    """Row numbers without those that have equal rows under ``most`` smaller ids; no row can need them."""
    bits = (x + 0.0).view("uint64")
    mixed = ((bits ^ (bits >> np.uint64(29))) * (2 * np.arange(x.shape[1], dtype="uint64") + 0x9E3779B97F4A7C15 | 1)).sum(axis=1)
    order = np.lexsort((ids, mixed))
    new = np.ones(len(x), bool)
    new[1:] = (x[order[1:]] != x[order[:-1]]).any(axis=1)
    place = np.cumsum(np.append(True, new[1:] | (ids[order[1:]] != ids[order[:-1]])))
    return order[place - np.maximum.accumulate(np.where(new, place, 0)) < most]


def _nearest(qid: np.ndarray, qx: np.ndarray, bound: np.ndarray, tid: np.ndarray, tx: np.ndarray, k: int, exclude_self: bool,
             keep_ties: bool, groups: np.ndarray | None = None, met: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(query row number, train id, distance) of each row's k nearest, if not farther than its ``bound``.

    With ``groups``, the group of each train row, a query row only meets those that ``met`` names for it.
    """
    if not keep_ties:
        first = _first_copies(tid, tx, k + exclude_self)
        tid, tx, groups = tid[first], tx[first], None if groups is None else groups[first]
    # Along the principal axes, boxes around leaves are tight.  Products are taken in single precision around the mean;
    # ``slack`` covers its rounding, and the distances of the few pairs left are worked out without cancellation.
    centre = tx.mean(axis=0)
    axes = np.linalg.eigh((tx - centre).T @ (tx - centre))[1]
    q, t = (qx - centre) @ axes, (tx - centre) @ axes
    qq, tt = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", t, t)
    kind = "float32" if max(qq.max(), tt.max()) < 1e30 else "float64"
    slack = (3 * q.shape[1] + 10) * 1.2e-7 * (qq + tt.max()) + 1e-30
    left = np.column_stack([-2 * q, np.ones(len(q)), qq]).astype(kind)
    right = np.column_stack([t, tt, np.ones(len(t))]).astype(kind)
    if groups is None:
        leaves = _leaves(t, LEAF_ROWS)
    else:
        order = groups.argsort(kind="stable")
        leaves = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
    low, high = (np.array([f(t[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    sides = [right[rows].T for rows in leaves]
    found = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))]
    for mine in _leaves(q, LEAF_ROWS):
        best = np.full((len(mine), k), np.inf)
        reach = bound[mine] ** 2 * (1 + 1e-12) + slack[mine]
        apart = sum(np.maximum(np.maximum(low[:, a] - q[mine, a, None], q[mine, a, None] - high[:, a]), 0) ** 2 for a in range(q.shape[1]))
        if groups is not None:
            apart[~(met[mine][:, :, None] == groups[[rows[0] for rows in leaves]]).any(axis=1)] = np.inf
        hits = []
        for leaf in apart.mean(axis=0).argsort() if groups is None else range(len(leaves)):
            rows = np.flatnonzero((apart[:, leaf] <= reach) & (apart[:, leaf] < np.inf))
            if not len(rows):
                continue
            near = left[mine[rows]] @ sides[leaf]
            limit = reach[rows]
            wide = np.flatnonzero(np.isinf(limit))
            if len(wide) and near.shape[1] > k + exclude_self:
                limit[wide] = np.partition(near[wide], k - 1 + exclude_self, axis=1)[:, k - 1 + exclude_self] + 2 * slack[mine[rows[wide]]]
            r, c = np.divmod(np.flatnonzero(near <= limit[:, None].astype(kind)), near.shape[1])
            r, c = rows[r], leaves[leaf][c]
            if exclude_self:
                other = qid[mine[r]] != tid[c]
                r, c = r[other], c[other]
            if not len(r):
                continue
            diff = qx[mine[r]] - tx[c]
            d = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            hits.append((r, tid[c], d))
            some, begin, count = np.unique(r, return_index=True, return_counts=True)
            wider = np.full((len(some), k + count.max()), np.inf)
            wider[:, :k] = best[some]
            wider[np.repeat(np.arange(len(some)), count), k + np.arange(len(r)) - np.repeat(begin, count)] = d
            best[some] = np.partition(wider, k - 1, axis=1)[:, :k]
            reach[some] = np.minimum(reach[some], best[some].max(axis=1) ** 2 * (1 + 1e-12) + slack[mine[some]])
        if hits:
            r, i, d = map(np.concatenate, zip(*hits))
            keep = d <= np.minimum(best.max(axis=1), bound[mine])[r]
            r, i, d = r[keep], i[keep], d[keep]
            order = np.lexsort((i, d, r))
            r, i, d = r[order], i[order], d[order]
            keep = keep_ties | (np.arange(len(r)) - np.searchsorted(r, r) < k)
            found.append((mine[r[keep]], i[keep], d[keep]))
    return tuple(map(np.concatenate, zip(*found)))


def _search(k: int, exclude_self: bool, keep_ties: bool, first: bool = False) -> Callable:
    """Compares query rows with one train block.  The ``first`` search returns a row for each query row, with all it found."""
    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(t):
            return pd.DataFrame({c: [] for c in ("qid", "qf", "tb", "bound", "ids", "far") if first} or {"query_id": [], "train_id": [], "distance": []})
        qid, some = q["qid"].to_numpy().astype("int64"), "met" in q
        bound = q["bound"].to_numpy() if "bound" in q else np.full(len(q), np.inf)
        r, i, d = _nearest(qid, _vectors(q["qf"]), bound, t["tid"].to_numpy().astype("int64"), _vectors(t["tf"]), k, exclude_self, keep_ties,
                           t["cell"].to_numpy() if some else None, np.stack(q["met"].to_numpy()) if some else None)
        if not first:
            return pd.DataFrame({"query_id": qid[r], "train_id": i, "distance": d})
        order = r.argsort(kind="stable")
        r, i, d = r[order], i[order], d[order]
        begin, end = np.searchsorted(r, np.arange(len(q))), np.searchsorted(r, np.arange(len(q)), "right")
        bound = [d[b + k - 1] if e - b >= k else np.inf for b, e in zip(begin, end)]
        return q[["qid", "qf", "tb"]].assign(bound=bound, ids=[i[b:e] for b, e in zip(begin, end)], far=[d[b:e] for b, e in zip(begin, end)])
    return run


def _compare(q: DataFrame, t: DataFrame, block_rows: int, search: Callable, out: str = _OUT) -> DataFrame:
    """Results of ``search`` for query rows (qid, qf, tb) and the train rows of their blocks ``tb``.

    A block that many query rows meet is sent to several tasks, and small joins are split as far as that keeps all cores busy.
    """
    spark = q.sparkSession
    met = {r["tb"]: r["n"] for r in q.groupBy("tb").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = min(block_rows, max(1000, sum(met.values()) // (3 * spark.sparkContext.defaultParallelism)))
    parts = F.broadcast(spark.createDataFrame([(b, -(-n // rows)) for b, n in met.items()], "tb int, n int"))
    qk = q.join(parts, "tb").withColumn("qb", F.pmod(F.xxhash64("qid"), F.col("n")).cast("int")).drop("n")
    tk = t.join(parts, "tb").withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).drop("n")
    return qk.groupBy("qb", "tb").cogroup(tk.groupBy("qb", "tb")).applyInPandas(search, out)


def _best(candidates: DataFrame, k: int, keep_ties: bool = False) -> DataFrame:
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "train_id")))
    if keep_ties:
        kth = F.max(F.when(F.col("rank") <= k, F.col("distance"))).over(Window.partitionBy("query_id"))
        return ranked.withColumn("_kth", kth).filter(F.col("distance") <= F.col("_kth")).drop("_kth")
    return ranked.filter(F.col("rank") <= k)


def group_rows(t: DataFrame, rows: int, cell_rows: int, block_rows: int) -> tuple[DataFrame, Cells]:
    """Training rows (tid, tf) with their group ``cell`` and block ``tb``, and the groups."""
    wanted = min(MOST_PIVOTS, -(-rows // cell_rows))
    sample = t.orderBy(F.xxhash64("tid"), "tid").limit(wanted).select("tf").toPandas()
    pivots = np.unique(_vectors(sample["tf"]), axis=0)
    pivots = pivots[np.concatenate(_leaves(pivots, 1))]

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            if len(p):
                x = _vectors(p["tf"])
                cell = np.concatenate([_squares(x[i:i + 4096], pivots)[0].argmin(axis=1) for i in range(0, len(x), 4096)])
                yield p.assign(cell=cell, far=np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1)))

    placed = cut_lineage(t.mapInPandas(assign, "tid long, tf array<double>, cell int, far double"))
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).toPandas().set_index("cell").reindex(range(len(pivots)))
    first, splits, block, held = [], [], 0, 0
    for n in sizes["n"].fillna(0).astype(int):
        if held and held + n > block_rows:
            block, held = block + 1, 0
        first.append(block)
        splits.append(max(1, -(-n // block_rows)))
        held += n
        if splits[-1] > 1:
            block, held = block + splits[-1], 0
    cells = Cells(pivots, sizes["far"].fillna(-np.inf).to_numpy(), np.array(first), np.array(splits))
    blocks = t.sparkSession.createDataFrame([(c, b, n) for c, (b, n) in enumerate(zip(first, splits))], "cell int, first_block int, n int")
    return placed.join(F.broadcast(blocks), "cell").select("tid", "tf", "cell", (F.col("first_block") + F.pmod(F.xxhash64("tid"), F.col("n"))).cast("int").alias("tb")), cells


def _home(q: DataFrame, cells: Cells, probes: int) -> DataFrame:
    """Query rows (qid, qf) with the block ``tb`` that holds most of the groups of their ``probes`` nearest pivots."""
    held = np.flatnonzero(np.isfinite(cells.radius))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), 4096):
                rows = part.iloc[i:i + 4096]
                blocks = cells.first_block[held[_squares(_vectors(rows["qf"]), cells.pivots[held])[0].argsort(axis=1, kind="stable")[:, :probes]]]
                most = (blocks[:, :, None] == blocks[:, None]).sum(axis=2).argmax(axis=1)
                yield rows.assign(tb=blocks[np.arange(len(rows)), most])
    return q.mapInPandas(run, "qid long, qf array<double>, tb int")


def _blocks(q: DataFrame, cells: Cells) -> DataFrame:
    """Query rows (qid, qf, bound) once for every block, other than their ``tb``, that may hold a row within ``bound``."""
    between = np.sqrt(np.maximum(_squares(cells.pivots, cells.pivots)[0], 0))
    apart = between > 1e-3 * np.sqrt(np.einsum("ij,ij->i", cells.pivots, cells.pivots).max())
    count = int((cells.first_block + cells.splits).max())
    starts = np.flatnonzero(np.diff(cells.first_block, prepend=-1))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), 2048):
                rows = part.iloc[i:i + 2048]
                squares, margin = _squares(_vectors(rows["qf"]), cells.pivots)
                nearest = squares.argmin(axis=1)
                # Rows of another group lie beyond the plane halfway between its pivot and the nearest one.
                plane = (squares - squares.min(axis=1)[:, None]) / np.where(apart[nearest], 2 * between[nearest], np.inf)
                least = np.maximum(np.sqrt(np.maximum(squares, 0)) - cells.radius, plane)
                may = (least <= (rows["bound"].to_numpy() + np.sqrt(margin))[:, None]) & np.isfinite(cells.radius)
                met = np.zeros((len(rows), count), bool)
                met[:, cells.first_block[starts]] = np.logical_or.reduceat(may, starts, axis=1)
                for c in np.flatnonzero(cells.splits > 1):
                    met[:, cells.first_block[c]:cells.first_block[c] + cells.splits[c]] |= may[:, c, None]
                met[np.arange(len(rows)), rows["tb"]] = False
                r, block = np.nonzero(met)
                for j in range(0, len(r), 10000):
                    yield rows[["qid", "qf", "bound"]].iloc[r[j:j + 10000]].assign(tb=block[j:j + 10000])
    return q.mapInPandas(run, "qid long, qf array<double>, bound double, tb int")


def _near_groups(q: DataFrame, cells: Cells, probes: int) -> DataFrame:
    """Query rows (qid, qf, met) once for every block ``tb`` that holds one of ``met``, the groups of their nearest pivots."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), 2048):
                rows = part.iloc[i:i + 2048]
                met = _squares(_vectors(rows["qf"]), cells.pivots)[0].argsort(axis=1, kind="stable")[:, :probes]
                blocks = [np.unique(np.concatenate([np.arange(b, b + n) for b, n in zip(cells.first_block[m], cells.splits[m])])) for m in met]
                yield rows.assign(met=list(met), tb=blocks)
    return q.mapInPandas(run, "qid long, qf array<double>, met array<int>, tb array<int>").withColumn("tb", F.explode("tb"))


def _sides(query: DataFrame, train: DataFrame, query_id: str, train_id: str, features: str):
    return (query.select(F.col(query_id).cast("long").alias("qid"), F.col(features).cast("array<double>").alias("qf")),
            train.select(F.col(train_id).cast("long").alias("tid"), F.col(features).cast("array<double>").alias("tf")))


def knn_join(query: DataFrame, train: DataFrame, k: int, *, query_id: str = "id", train_id: str = "id",
             features: str = "features", exclude_self: bool = False, keep_ties: bool = False,
             block_rows: int = 100000, cell_rows: int = 2000, probes: int = 4) -> DataFrame:
    """The k nearest ``train`` rows of every ``query`` row (Euclidean over the ``features`` arrays).

    Returns (query_id, rank, train_id, distance).  ``rank`` runs 1..k by (distance, train_id);
    with ``keep_ties`` every row at the k-th distance is also kept (ranks continue past k).
    ``exclude_self`` skips a train row whose id equals the query row's id.  The result doesn't depend on
    ``block_rows``, ``cell_rows`` (rows for each pivot) and ``probes`` (groups whose block a row meets first).
    """
    q, t = _sides(query, train, query_id, train_id, features)
    nt = t.count()
    search = _search(k, exclude_self, keep_ties)
    if nt <= block_rows:
        found = _compare(q.withColumn("tb", F.lit(0)), t.withColumn("tb", F.lit(0)), block_rows, search)
    else:
        t, cells = group_rows(t, nt, cell_rows, block_rows)
        near = cut_lineage(_compare(cut_lineage(_home(q, cells, probes)), t, block_rows, _search(k, exclude_self, keep_ties, first=True),
                                    "qid long, qf array<double>, tb int, bound double, ids array<long>, far array<double>"))
        found = near.select(F.col("qid").alias("query_id"), F.inline(F.arrays_zip(F.col("ids").alias("train_id"), F.col("far").alias("distance")))).unionByName(
            _compare(_blocks(near.select("qid", "qf", "tb", "bound"), cells), t, block_rows, search))
    return _best(found, k, keep_ties).select("query_id", F.col("rank").cast("int"), "train_id", "distance")


def add_neighbours(rows: DataFrame, more: DataFrame, k: int, block_rows: int = 100000) -> DataFrame:
    """``rows`` with their ``k`` nearest rows so far, after ``more`` train rows have come.

    ``rows`` holds (id, class, features) and three arrays with the ``ids``, distances ``far`` and ``classes`` of these nearest
    rows by (distance, id), empty at first.  ``more`` holds (id, class, features).  Rows only meet ``more``, within their k-th
    distance so far.  If ``rows`` was written by ``cut_lineage``, its folder is deleted.
    """
    parts = max(3 * rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // block_rows))
    chunks, more = -(-more.count() // block_rows), more.select("id", "class", "features").toDF("id", "class", "features")

    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(t):
            return q
        ids, classes = t["id"].to_numpy(), t["class"].to_numpy()
        order = ids.argsort(kind="stable")
        bound = np.array([d[k - 1] if len(d) >= k else np.inf for d in q["far"]])
        r, i, d = _nearest(q["id"].to_numpy(), _vectors(q["features"]), bound, ids, _vectors(t["features"]), k, False, False)
        c = classes[order[np.searchsorted(ids, i, sorter=order)]]
        old = q.iloc[np.unique(r)]
        size = old["far"].str.len().to_numpy()
        r, i, d, c = (np.concatenate(both) for both in ((np.repeat(np.unique(r), size), r), (*old["ids"], i), (*old["far"], d), (*old["classes"], c)))
        order = np.lexsort((i, d, r))
        r, i, d, c = r[order], i[order], d[order], c[order]
        some, begin, count = np.unique(r, return_index=True, return_counts=True)
        spans = [slice(b, b + min(n, k)) for b, n in zip(begin, count)]
        for name, values in (("ids", i), ("far", d), ("classes", c)):
            column = q[name].to_numpy(copy=True)
            for row, span in zip(some, spans):
                column[row] = values[span]
            q[name] = column
        return q

    for chunk in range(chunks):
        part = more.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        keyed = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        rows = cut_lineage(keyed.groupBy("part").cogroup(part.groupBy("part")).applyInPandas(run, keyed.schema).drop("part"), replaces=[rows])
    return rows


def knn_approximate(query: DataFrame, train: DataFrame, k: int, *, query_id: str = "id", train_id: str = "id",
                    features: str = "features", block_rows: int = 100000, cell_rows: int = 200, probes: int = 16) -> DataFrame:
    """Like ``knn_join``, but each query row only meets the groups of its ``probes`` nearest pivots.

    Distances are true, and some nearest rows may be missing; more probes miss fewer.  Rows whose groups have fewer
    than ``k`` rows meet all groups, so every row has ``k`` neighbours if ``train`` has.
    """
    q, t = _sides(query, train, query_id, train_id, features)
    nt = t.count()
    if not nt:
        return q.sparkSession.createDataFrame([], "query_id long, rank int, train_id long, distance double")
    placed, cells = group_rows(t, nt, cell_rows, block_rows)
    near = cut_lineage(_best(_compare(_near_groups(q, cells, probes), placed, block_rows, _search(k, False, False)), k)
                       .select("query_id", F.col("rank").cast("int"), "train_id", "distance"))
    full = near.where(F.col("rank") == min(k, nt)).select("query_id")
    short = cut_lineage(q.join(full, F.col("qid") == F.col("query_id"), "left_anti"))
    if short.isEmpty():
        return near
    rest = knn_join(short.withColumnRenamed("qf", "tf"), t, k, query_id="qid", train_id="tid", features="tf", block_rows=block_rows)
    return near.join(full, "query_id", "left_semi").unionByName(rest)


def feature_array(cols: Sequence[str]):
    """The feature columns as one array<double> column."""
    return F.array(*[F.col(c).cast("double") for c in cols])
