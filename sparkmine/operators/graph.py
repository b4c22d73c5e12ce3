"""Graph analytics on edge tables with plain DataFrame joins.

The graph is undirected and simple: edges are normalised to (a, b) with a < b, repeats
and self-loops dropped; nodes are every id seen.  Iterative algorithms (components,
BFS, Brandes betweenness, power iteration, Louvain/Leiden local moves) run one join per
step and cut lineage with ``checkpoint`` into the session's shared checkpoint folder, so a
lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..session import cut_lineage
from .relational import global_positions


def simple_edges(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected simple edges (a < b)."""
    return (raw.filter(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())


def nodes(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return raw.select(F.col(src).alias("node")).union(raw.select(F.col(dst).alias("node"))).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as (u, v)."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def degrees(edges: DataFrame, all_nodes: DataFrame) -> DataFrame:
    deg = adjacency(edges).groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return all_nodes.join(deg, "node", "left").fillna(0, ["degree"])


def components(edges: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id of the connected component.

    Alternates two steps until the edges no longer change.  The large star ties every larger neighbour of
    a node to the smallest id around it; the small star does so for its smaller neighbours and itself.
    Both keep components connected, and they end with one star around each smallest id.  Minima are
    aggregated before the shuffle, and the joins can be split where one node has very many edges.
    """
    e = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().transform(cut_lineage)
    mark = None
    while True:
        both = e.union(e.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("s"))
        e = cut_lineage(small.select("s.u", "s.v").where("u <> v").distinct(), replaces=[e])
        now = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return all_nodes.join(e.select(F.col("u").alias("node"), "v"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))


def oriented(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Each edge pointed from its lower-(degree, id) end to its higher end, as (u, v)."""
    d = deg.select("node", "degree")
    e = (edges.join(d.select(F.col("node").alias("a"), F.col("degree").alias("da")), "a")
         .join(d.select(F.col("node").alias("b"), F.col("degree").alias("db")), "b"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))


def triangles(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Triangles through each node.  Edges are oriented by degree, so each triangle appears once as
    u -> v -> w with u -> w, and the 2-path join stays small around hubs (a hub's out-edges
    only go to the few nodes of even higher degree)."""
    o = oriented(edges, deg).transform(cut_lineage)
    paths = o.select("u", F.col("v").alias("m")).join(o.select(F.col("u").alias("m"), F.col("v").alias("w")), "m")
    closed = paths.join(o.select("u", F.col("v").alias("w")), ["u", "w"])
    per = closed.select(F.explode(F.array("u", "m", "w")).alias("node"))
    return per.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def bfs(adj: DataFrame, sources: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Hop distances (source, node, dist) from every source, by level-synchronous frontier joins."""
    checkpoint_dir(adj.sparkSession)
    visited = sources.select(F.col("node").alias("source"), "node", F.lit(0).alias("dist")).transform(cut_lineage)
    frontier = visited
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        if max_depth is not None and depth > max_depth:
            break
        nxt = (frontier.join(adj.select(F.col("u").alias("node"), "v"), "node")
               .select("source", F.col("v").alias("node")).distinct()
               .join(visited.select("source", "node"), ["source", "node"], "left_anti")
               .withColumn("dist", F.lit(depth))).transform(cut_lineage)
        visited = visited.unionByName(nxt).transform(cut_lineage)
        frontier = nxt
    return visited


def source_batches(all_nodes: DataFrame, batch: int) -> DataFrame:
    """(node, _b): nodes in the order of their ids, ``batch`` of them to each number from 0.  No task numbers them all."""
    return global_positions(all_nodes.select("node"), [F.col("node")]).select("node", F.floor((F.col("position") - 1) / batch).alias("_b"))


def betweenness(adj: DataFrame, all_nodes: DataFrame, batch: int | None = None,
                batch_rows: int = 20_000_000) -> DataFrame:
    """Unnormalised shortest-path betweenness (Brandes), with sources processed in batches.

    Per batch: a forward frontier pass counts shortest paths sigma(s, v) level by level, then
    a backward pass accumulates dependencies delta(s, v) = sum over successors w of
    sigma(s, v) / sigma(s, w) (1 + delta(s, w)).  Each undirected pair is seen from both
    ends, so the sum over sources is halved.  ``batch_rows`` bounds the (source, node) state
    of one batch.
    """
    spark = adj.sparkSession
    checkpoint_dir(spark)
    n = all_nodes.count()
    batch = batch or max(1, int(batch_rows // max(1, n)))
    ranked = source_batches(all_nodes, batch).transform(cut_lineage)
    n_batches = -(-n // batch)
    adj = adj.transform(cut_lineage)
    total = None
    for bi in range(n_batches):
        src = ranked.filter(F.col("_b") == bi).select(F.col("node").alias("source"), "node")
        levels = [src.withColumn("sigma", F.lit(1.0)).transform(cut_lineage)]
        seen = levels[0].select("source", "node")
        while True:
            cur = levels[-1]
            nxt = (cur.join(adj.select(F.col("u").alias("node"), "v"), "node")
                   .groupBy("source", F.col("v").alias("node")).agg(F.sum("sigma").alias("sigma"))
                   .join(seen, ["source", "node"], "left_anti")).transform(cut_lineage)
            if nxt.isEmpty():
                break
            levels.append(nxt)
            seen = seen.unionByName(nxt.select("source", "node")).transform(cut_lineage)
        delta = None
        for d in range(len(levels) - 1, 0, -1):
            w = levels[d].select("source", F.col("node").alias("w"), F.col("sigma").alias("sw"))
            if delta is not None:
                w = w.join(delta.select("source", F.col("node").alias("w"), F.col("delta").alias("dw")), ["source", "w"],
                           "left")
            else:
                w = w.withColumn("dw", F.lit(0.0))
            w = w.withColumn("dw", F.coalesce("dw", F.lit(0.0)))
            v = levels[d - 1].select("source", "node", "sigma")
            contrib = (w.join(adj.select(F.col("u").alias("w"), F.col("v").alias("node")), "w")
                       .join(v, ["source", "node"])
                       .groupBy("source", "node")
                       .agg(F.sum(F.col("sigma") / F.col("sw") * (1 + F.col("dw"))).alias("delta")))
            delta = contrib.transform(cut_lineage)
            part = delta.filter(F.col("node") != F.col("source")).groupBy("node").agg(F.sum("delta").alias("bc"))
            total = part if total is None else total.unionByName(part)
            total = total.groupBy("node").agg(F.sum("bc").alias("bc")).transform(cut_lineage)
    out = all_nodes.join(total, "node", "left") if total is not None else all_nodes.withColumn("bc", F.lit(None))
    return out.select("node", (F.coalesce(F.col("bc"), F.lit(0.0)) / 2.0).alias("betweenness"))


def eigenvector(adj: DataFrame, all_nodes: DataFrame, tol: float = 1e-7, max_blocks: int = 400,
                block: int = 10) -> DataFrame:
    """Eigenvector centrality by power iteration on A + I (the shift removes oscillation on
    bipartite parts without changing the eigenvectors), scaled to a maximum of one.

    Iterations run in blocks: ``block`` multiplications are chained lazily with a fixed
    divisor (the last observed growth), then the block is checkpointed, normalised by its
    maximum and compared with the previous vector.  The plan never carries more than one
    block of lineage.
    """
    checkpoint_dir(adj.sparkSession)
    # A + I as one edge list: every node also links to itself, so each step is one join and one sum
    # and the plan references the previous vector once.
    adj_i = adj.union(all_nodes.select(F.col("node").alias("u"), F.col("node").alias("v"))).transform(cut_lineage)
    x = all_nodes.select("node", F.lit(1.0).alias("x")).transform(cut_lineage)
    growth = 1.0
    for _ in range(max_blocks):
        y = x
        for _ in range(block):
            y = (adj_i.join(y.select(F.col("node").alias("v"), F.col("x").alias("xv")), "v")
                 .groupBy(F.col("u").alias("node")).agg((F.sum("xv") / F.lit(growth)).alias("x")))
        y = y.transform(cut_lineage)
        m = y.agg(F.max("x")).first()[0]
        if not m:
            break
        growth = growth * m ** (1.0 / block)
        y = y.select("node", (F.col("x") / F.lit(m)).alias("x")).transform(cut_lineage)
        diff = y.join(x.withColumnRenamed("x", "old"), "node").agg(F.max(F.abs(F.col("x") - F.col("old")))).first()[0]
        x = y
        if diff is not None and diff < tol:
            break
    return x.select("node", F.col("x").alias("centrality"))


def modularity_parts(edges: DataFrame, deg: DataFrame, comm: DataFrame, resolution: float = 1.0):
    """Per community: internal edges and degree sum; and the partition's modularity as a scalar column."""
    c = comm.select("node", "community")
    internal = (edges.join(c.select(F.col("node").alias("a"), F.col("community").alias("ca")), "a")
                .join(c.select(F.col("node").alias("b"), F.col("community").alias("cb")), "b")
                .filter(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("community"))
                .agg(F.count(F.lit(1)).alias("internal_edges")))
    dsum = deg.join(c, "node").groupBy("community").agg(F.sum("degree").alias("degree_sum"),
                                                        F.count(F.lit(1)).alias("nodes"))
    per = dsum.join(internal, "community", "left").fillna(0, ["internal_edges"])
    big_l = edges.agg(F.count(F.lit(1)).cast("double")).scalar()
    q = per.agg(F.sum(F.col("internal_edges") / big_l - resolution * F.pow(F.col("degree_sum") / (2 * big_l), 2))).scalar()
    return per, q


def local_moves(edges: DataFrame, deg: DataFrame, comm: DataFrame, resolution: float = 1.0, tol: float = 1e-12,
                max_rounds: int = 500, seed: int = 0) -> DataFrame:
    """Louvain's local-moving phase to a fixed point: every node moves to the neighbouring community
    with the largest modularity gain while some gain is positive.

    Gain of moving i from a to b: (k_ib - k_ia) / L - gamma k_i (D_b - D_a + k_i) / (2 L^2).
    Each round lets a hashed half of the improving nodes move, so neighbours rarely move at
    once; the loop ends when no node can improve.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    adj = adjacency(edges).transform(cut_lineage)
    big_l = float(edges.count())
    k = deg.select("node", F.col("degree").cast("double").alias("k")).transform(cut_lineage)
    comm = comm.select("node", "community").transform(cut_lineage)
    if big_l == 0:
        return comm
    for r in range(max_rounds):
        tot = comm.join(k, "node").groupBy("community").agg(F.sum("k").alias("D"))
        nb = (adj.join(comm.select(F.col("node").alias("v"), F.col("community").alias("c")), "v")
              .groupBy(F.col("u").alias("node"), "c").agg(F.count(F.lit(1)).cast("double").alias("kic")))
        me = comm.join(k, "node").join(tot.withColumnRenamed("community", "a").withColumnRenamed("D", "Da"),
                                       F.col("community") == F.col("a"))
        own = nb.select("node", F.col("c").alias("a"), F.col("kic").alias("kia"))
        cand = (nb.join(me.select("node", "a", "k", "Da"), "node").filter(F.col("c") != F.col("a"))
                .join(tot.withColumnRenamed("community", "c").withColumnRenamed("D", "Db"), "c")
                .join(own, ["node", "a"], "left").fillna(0.0, ["kia"]))
        gain = ((F.col("kic") - F.col("kia")) / big_l
                - resolution * F.col("k") * (F.col("Db") - F.col("Da") + F.col("k")) / (2 * big_l * big_l))
        best = (cand.withColumn("gain", gain).filter(F.col("gain") > tol)
                .groupBy("node").agg(F.max(F.struct("gain", (-F.col("c")).alias("nc"))).alias("b"))
                .select("node", (-F.col("b.nc")).alias("to"))).transform(cut_lineage)
        if best.isEmpty():
            break
        movers = best.filter(F.pmod(F.xxhash64("node", F.lit(r + seed)), F.lit(2)) == 0)
        comm = (comm.join(movers, "node", "left")
                .select("node", F.coalesce("to", "community").alias("community"))).transform(cut_lineage)
    return comm


def relabel_min(comm: DataFrame) -> DataFrame:
    """Community ids replaced by the smallest node id of each community."""
    m = comm.groupBy("community").agg(F.min("node").alias("_m"))
    return comm.join(m, "community").select("node", F.col("_m").alias("community"))


def split_disconnected(edges: DataFrame, comm: DataFrame) -> DataFrame:
    """Split every community into its connected pieces (components of its induced subgraph)."""
    c = comm.select("node", "community")
    inner = (edges.join(c.select(F.col("node").alias("a"), F.col("community").alias("ca")), "a")
             .join(c.select(F.col("node").alias("b"), F.col("community").alias("cb")), "b")
             .filter(F.col("ca") == F.col("cb")).select("a", "b"))
    return components(inner, c.select("node")).withColumnRenamed("component", "community")


def weighted_local_moves(wedges: DataFrame, selfw: DataFrame, resolution: float = 1.0, tol: float = 1e-12,
                         max_rounds: int = 500) -> DataFrame:
    """Local moves on a weighted graph of super-nodes: ``wedges`` (a, b, w) with a < b and ``selfw`` (node, s)
    holding each node's internal weight.  Degrees count self weight twice; L is the total weight.
    Starts from singletons and returns (node, community)."""
    adj = (wedges.select(F.col("a").alias("u"), F.col("b").alias("v"), "w")
           .union(wedges.select(F.col("b").alias("u"), F.col("a").alias("v"), "w"))).transform(cut_lineage)
    k = (selfw.join(adj.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("kw")), "node", "left")
         .select("node", (F.coalesce("kw", F.lit(0.0)) + 2 * F.col("s")).alias("k"))).transform(cut_lineage)
    big_l = (wedges.agg(F.sum("w")).first()[0] or 0.0) + (selfw.agg(F.sum("s")).first()[0] or 0.0)
    comm = selfw.select("node", F.col("node").alias("community")).transform(cut_lineage)
    if big_l == 0:
        return comm
    for r in range(max_rounds):
        tot = comm.join(k, "node").groupBy("community").agg(F.sum("k").alias("D"))
        nb = (adj.join(comm.select(F.col("node").alias("v"), F.col("community").alias("c")), "v")
              .groupBy(F.col("u").alias("node"), "c").agg(F.sum("w").alias("kic")))
        me = comm.join(k, "node").join(tot.withColumnRenamed("community", "a").withColumnRenamed("D", "Da"),
                                       F.col("community") == F.col("a"))
        own = nb.select("node", F.col("c").alias("a"), F.col("kic").alias("kia"))
        cand = (nb.join(me.select("node", "a", "k", "Da"), "node").filter(F.col("c") != F.col("a"))
                .join(tot.withColumnRenamed("community", "c").withColumnRenamed("D", "Db"), "c")
                .join(own, ["node", "a"], "left").fillna(0.0, ["kia"]))
        gain = ((F.col("kic") - F.col("kia")) / big_l
                - resolution * F.col("k") * (F.col("Db") - F.col("Da") + F.col("k")) / (2 * big_l * big_l))
        best = (cand.withColumn("gain", gain).filter(F.col("gain") > tol)
                .groupBy("node").agg(F.max(F.struct("gain", (-F.col("c")).alias("nc"))).alias("b"))
                .select("node", (-F.col("b.nc")).alias("to"))).transform(cut_lineage)
        if best.isEmpty():
            break
        movers = best.filter(F.pmod(F.xxhash64("node", F.lit(r)), F.lit(2)) == 0)
        comm = (comm.join(movers, "node", "left")
                .select("node", F.coalesce("to", "community").alias("community"))).transform(cut_lineage)
    return comm


def louvain_levels(edges: DataFrame, all_nodes: DataFrame, resolution: float = 1.0, max_levels: int = 10) -> DataFrame:
    """Louvain with its aggregation phase: local moves, then each community becomes a super-node (internal
    weight kept as a self weight) and the moves repeat on the smaller graph until a level changes nothing.
    Returns (node, community) over the original nodes."""
    wedges = edges.select("a", "b", F.lit(1.0).alias("w")).transform(cut_lineage)
    selfw = all_nodes.select("node", F.lit(0.0).alias("s")).transform(cut_lineage)
    mapping = all_nodes.select("node", F.col("node").alias("sup")).transform(cut_lineage)
    for _ in range(max_levels):
        comm = weighted_local_moves(wedges, selfw, resolution)
        n_super = selfw.count()
        n_comm = comm.select("community").distinct().count()
        if n_comm == n_super:
            break
        mapping = (mapping.join(comm.select(F.col("node").alias("sup"), "community"), "sup")
                   .select("node", F.col("community").alias("sup"))).transform(cut_lineage)
        e = (wedges.join(comm.select(F.col("node").alias("a"), F.col("community").alias("ca")), "a")
             .join(comm.select(F.col("node").alias("b"), F.col("community").alias("cb")), "b"))
        inter = (e.filter(F.col("ca") != F.col("cb"))
                 .groupBy(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).agg(F.sum("w").alias("w")))
        intra = e.filter(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("node")).agg(F.sum("w").alias("iw"))
        carried = selfw.join(comm, "node").groupBy(F.col("community").alias("node")).agg(F.sum("s").alias("cs"))
        selfw = (carried.join(intra, "node", "left")
                 .select("node", (F.col("cs") + F.coalesce("iw", F.lit(0.0))).alias("s"))).transform(cut_lineage)
        wedges = inter.transform(cut_lineage)
    return mapping.select("node", F.col("sup").alias("community"))
