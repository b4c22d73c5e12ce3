"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the pivots nearest to it, in order.  Close vectors have nearly the same
neighbours among the pivots, so each pivot keeps an inverted list of the vectors that name it.  Vectors
that meet in a list are compared by their exact cosine.

Let t be the largest angle of a link.  Pivots lie more than 3 t apart, so a dense group holds one pivot and
not many that its members would choose from at random.  No more than 9 points that far apart fit within 2 t
of a vector, so a vector that names 9 pivots or more names every pivot within 2 t.  All links of a vector
within t of a pivot are therefore in that pivot's list, and it needs no other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators import graph
from sparkmine.session import cut_lineage

#: Rows of a list that one task compares with as many others; longer lists are dealt out in blocks of this size.
BLOCK = 1500


def near_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = 256, named: int = 12,
                 vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id): links to other vectors of the same label with at least this cosine.

    ``component_id`` is the smallest id that links lead to.  Up to ``pivots`` vectors, chosen by a hash, are the
    reference points; each vector names the ``named`` nearest (9 or more), and a pair must share one of them.
    Every link of a vector near a pivot is found, however dense its surroundings; far from all pivots a link can
    be missed, which is rare.  Every vector is indexed.  Pairs are verified in double precision, so no link falls below the bound.

    Vectors that are null, empty or zero, or hold a null or non-finite component, and those without a label,
    link with nothing.  Vectors of different lengths never link.  Equal vectors are compared once and then
    counted with their number.  Ids must not repeat.  An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    usable = F.coalesce(F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.col("label").isNotNull(), F.lit(False))
    known = rows.where(usable)
    distinct = cut_lineage(known.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    named_rows = _name_pivots(distinct, cosine, pivots, max(named, 9))

    lists = named_rows.select("label", F.size("v").alias("length"), "id", "copies", "v", "named", F.explode("named").alias("pivot"))
    blocks = lists.groupBy("label", "length", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = lists.join(blocks, ["label", "length", "pivot"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other")
    found = cut_lineage(dealt.groupBy("label", "length", "pivot", "low", "high").applyInPandas(
        lambda part: _compare(part, cosine), "id long, links long, nearby long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where("nearby <> id").select(F.col("id").alias("a"), F.col("nearby").alias("b"))
    tied = graph.components(edges, distinct.select(F.col("id").alias("node")))
    per_vector = distinct.join(links, "id", "left").join(tied.withColumnRenamed("node", "id"), "id").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    return known.join(per_vector, ["label", "v"]).select("vec_id", "n_links", "component_id").unionByName(
        rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def _choose_pivots(candidates: list[np.ndarray], cosine: float, pivots: int) -> list[np.ndarray]:
    """The first ``pivots`` unit vectors that lie more than three times the angle of a link from those before them."""
    apart = np.cos(min(3 * np.arccos(np.clip(cosine, -1, 1)), np.pi)) - 1e-9
    chosen: list[np.ndarray] = []
    for c in candidates:
        if len(chosen) < pivots and all(len(c) != len(p) or c @ p < apart for p in chosen):
            chosen.append(c)
    return chosen


def _name_pivots(distinct: DataFrame, cosine: float, pivots: int, named: int) -> DataFrame:
    """Add ``named``, the numbers of each vector's nearest pivots in order; only the first if it's as near as a link.

    Only pivots of its own length count.
    """
    # More candidates than pivots, as dense groups give many that lie together.
    candidates = [_unit(np.array(r.v)) for r in distinct.orderBy(F.xxhash64("id"), "id").select("v").limit(4 * pivots).collect()]
    units = _choose_pivots(candidates, cosine, pivots)

    def run(parts):
        for part in parts:
            out = []
            for v in part["v"]:
                v = _unit(v)
                near = np.array([u @ v if len(u) == len(v) else -np.inf for u in units]) if any(len(u) != len(v) for u in units) else np.stack(units) @ v
                nearest = np.argsort(-near, kind="stable")[:named]
                out.append(nearest[:1] if near[nearest[0]] >= cosine + 1e-9 else nearest)
            yield part.assign(named=out)

    return distinct.mapInPandas(run, distinct.withColumn("named", F.lit(None).cast("array<int>")).schema)


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


def _compare(part: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of each vector within a list, or between two blocks of it, and the smallest id it's tied to there.

    A pair that meets in several lists is counted in the one of the lowest pivot that both name.
    """
    part = part.sort_values(["id", "own"]).drop_duplicates("id")
    if len(part) < 2:
        return pd.DataFrame({"id": [], "links": [], "nearby": []}, dtype="int64")
    names, columns = np.unique(np.concatenate(part["named"].to_list()), return_inverse=True)
    one_hot = np.zeros((len(part), len(names)), np.float32)
    one_hot[np.repeat(np.arange(len(part)), [len(x) for x in part["named"]]), columns] = 1
    lower = one_hot[:, names < part["pivot"].iat[0]]
    near = lower @ lower.T == 0
    v = np.stack(part["v"].to_list())
    v = v / np.abs(v).max(axis=1, keepdims=True)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near &= v @ v.T >= cosine
    np.fill_diagonal(near, False)
    if part["low"].iat[0] != part["high"].iat[0]:
        own = part["own"].to_numpy()
        near &= own[:, None] != own[None]
    ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
    nearby, before = ids.copy(), None
    while before is None or (nearby != before).any():
        before = nearby
        nearby = np.minimum(nearby, np.where(near, nearby[None], np.iinfo(np.int64).max).min(axis=1))
    linked = near.any(axis=1)
    return pd.DataFrame({"id": ids[linked], "links": (near @ copies)[linked], "nearby": nearby[linked]})
