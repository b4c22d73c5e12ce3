"""Closest pairs of points inside groups, by an adaptive grid join.

A self-join of a group with itself is quadratic, and one group may hold a third of
all rows.  Instead:

1. identical points are collapsed first (their pairs have distance 0 and are excluded);
2. each group gets a cell size from its bounding box and point count, so a cell holds
   about one point on average;
3. every point is joined with the points of its own and the 8 surrounding cells (an
   equi-join on (group, cell)), which finds every pair closer than the cell size;
4. a group whose nearest found pair is farther than its cell size is retried with that
   distance as the cell size (an upper bound on its minimum, so the retry is exact); a
   group that found no pair retries with a cell four times larger.

The result is exact: any pair closer than the cell size lies in adjacent cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..session import cut_lineage

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _dist(x1, y1, x2, y2):
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2))


def closest_point_pairs(points: DataFrame, group: str) -> DataFrame:
    """Closest pairs of distinct points per group.

    ``points`` has columns (group, x, y) with distinct (group, x, y) rows.  Returns
    (group, x1, y1, x2, y2, distance) for every pair of points at the group's minimum
    non-zero distance, each unordered pair once (x1, y1) < (x2, y2).
    """
    checkpoint_dir(points.sparkSession)
    points = points.transform(cut_lineage)
    stats = (points.groupBy(group)
             .agg(F.count(F.lit(1)).alias("n"), (F.max("x") - F.min("x")).alias("w"),
                  (F.max("y") - F.min("y")).alias("h"))
             .filter(F.col("n") >= 2))
    cell0 = F.greatest(F.sqrt(F.col("w") * F.col("h") / F.col("n")), F.greatest("w", "h") / F.col("n"), F.lit(1e-12))
    pending = stats.select(group, cell0.alias("cell"))
    found = None
    while True:
        pts = points.join(pending, group)
        keyed = pts.select(group, "x", "y", "cell",
                           F.floor(F.col("x") / F.col("cell")).alias("cx"),
                           F.floor(F.col("y") / F.col("cell")).alias("cy"))
        probes = keyed.select(group, F.col("x").alias("x2"), F.col("y").alias("y2"),
                              F.explode(F.array(*[F.struct((F.col("cx") + dx).alias("cx"), (F.col("cy") + dy).alias("cy"))
                                                  for dx, dy in _NEIGHBOURS])).alias("k"))
        probes = probes.select(group, "x2", "y2", F.col("k.cx").alias("cx"), F.col("k.cy").alias("cy"))
        pairs = (keyed.join(probes, [group, "cx", "cy"])
                 .filter((F.col("x") < F.col("x2")) | ((F.col("x") == F.col("x2")) & (F.col("y") < F.col("y2"))))
                 .select(group, "cell", F.col("x").alias("x1"), F.col("y").alias("y1"), "x2", "y2",
                         _dist(F.col("x"), F.col("y"), F.col("x2"), F.col("y2")).alias("distance")))
        best = pairs.groupBy(group, "cell").agg(F.min("distance").alias("best"))
        best = best.transform(cut_lineage)
        done = best.filter(F.col("best") <= F.col("cell")).select(group, "best")
        exact = (pairs.join(done, group).filter(F.col("distance") == F.col("best"))
                 .select(group, "x1", "y1", "x2", "y2", "distance"))
        found = exact if found is None else found.unionByName(exact)
        retry = best.filter(~(F.col("best") <= F.col("cell"))).select(group, F.col("best").alias("nxt"))
        pending = (pending.join(done, group, "left_anti").join(retry, group, "left")
                   .select(group, F.coalesce(F.col("nxt") * 1.000001, F.col("cell") * 4).alias("cell"))
                   ).transform(cut_lineage)
        if pending.isEmpty():
            break
    return found
