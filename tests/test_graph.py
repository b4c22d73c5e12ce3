"""Graph operators against plain-Python references on a hand-made graph: a path, a star, two cliques joined
by a bridge, an isolated pair, a self-loop and a repeated edge (in both orientations)."""

from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import graph as gr

EDGES = ([(1, 2), (2, 3), (3, 4)] + [(10, 11), (10, 12), (10, 13), (10, 14)]
         + [(20, 21), (20, 22), (21, 22), (22, 23), (23, 24), (23, 25), (24, 25)]
         + [(30, 31), (31, 30), (40, 40), (2, 1)])


def _adj():
    adj = {}
    for a, b in EDGES:
        adj.setdefault(a, set())
        adj.setdefault(b, set())
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


@pytest.fixture(scope="module")
def graph(spark):
    raw = spark.createDataFrame(EDGES, "src long, dst long")
    return raw, gr.simple_edges(raw), gr.nodes(raw)


def _bfs(adj, s):
    dist = {s: 0}
    q = deque([s])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def test_components(graph):
    _, edges, nodes = graph
    got = dict(gr.components(edges, nodes).toPandas().values)
    adj = _adj()
    for v in adj:
        assert got[v] == min(_bfs(adj, v))


def test_triangles(graph):
    _, edges, nodes = graph
    deg = gr.degrees(edges, nodes)
    got = dict(gr.triangles(edges, deg).toPandas().values)
    adj = _adj()
    for v in adj:
        t = sum(1 for a in adj[v] for b in adj[v] if a < b and b in adj[a])
        assert got.get(v, 0) == t


def test_bfs_distances(spark, graph):
    _, edges, nodes = graph
    src = nodes.filter(F.col("node").isin(1, 20, 40))
    got = gr.bfs(gr.adjacency(edges), src).toPandas()
    adj = _adj()
    for s in (1, 20, 40):
        want = _bfs(adj, s)
        mine = dict(got[got["source"] == s][["node", "dist"]].values)
        assert mine == want


def test_source_batches_are_numbered_by_many_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join small partitions
    try:
        got = gr.source_batches(spark.range(1000).select((F.col("id") * 3).alias("node")), 70).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got.sort_values("node")["_b"].tolist() == [i // 70 for i in range(1000)]
    assert got.task.nunique() > 1 and got.groupby("task").size().max() < 500


def test_betweenness_matches_brandes(graph):
    _, edges, nodes = graph
    got = dict(gr.betweenness(gr.adjacency(edges), nodes, batch=4).toPandas().values)
    adj = _adj()
    bc = {v: 0.0 for v in adj}
    for s in adj:
        stack, pred, sigma, dist = [], {v: [] for v in adj}, dict.fromkeys(adj, 0), {}
        sigma[s], dist[s] = 1, 0
        q = deque([s])
        while q:
            v = q.popleft()
            stack.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    pred[w].append(v)
        delta = dict.fromkeys(adj, 0.0)
        while stack:
            w = stack.pop()
            for v in pred[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    for v in adj:
        assert got[v] == pytest.approx(bc[v] / 2)


def test_eigenvector_matches_numpy(graph):
    _, edges, nodes = graph
    got = dict(gr.eigenvector(gr.adjacency(edges), nodes).toPandas().values)
    adj = _adj()
    ids = sorted(adj)
    a = np.array([[1.0 if j in adj[i] else 0.0 for j in ids] for i in ids])
    vals, vecs = np.linalg.eigh(a)
    v = np.abs(vecs[:, np.argmax(vals)])
    v = v / v.max()
    for i, n in enumerate(ids):
        assert got[n] == pytest.approx(v[i], abs=1e-4)


def test_local_moves_reach_a_local_optimum(spark, graph):
    _, edges, nodes = graph
    deg = gr.degrees(edges, nodes)
    comm = gr.local_moves(edges, deg, nodes.select("node", F.col("node").alias("community")))
    part = dict(gr.relabel_min(comm).toPandas().values)
    adj = _adj()
    m = sum(len(v) for v in adj.values()) / 2

    def q(p):
        tot = {}
        inner = {}
        for v, c in p.items():
            tot[c] = tot.get(c, 0) + len(adj[v])
        for a in adj:
            for b in adj[a]:
                if a < b and p[a] == p[b]:
                    inner[p[a]] = inner.get(p[a], 0) + 1
        return sum(inner.get(c, 0) / m - (tot[c] / (2 * m)) ** 2 for c in tot)

    base = q(part)
    for v in adj:
        for c in {part[u] for u in adj[v]}:
            trial = dict(part)
            trial[v] = c
            assert q(trial) <= base + 1e-7


def test_louvain_levels_separate_the_two_cliques(graph):
    _, edges, nodes = graph
    part = dict(gr.louvain_levels(edges, nodes).toPandas().values)
    assert part[20] == part[21] == part[22]
    assert part[23] == part[24] == part[25]
    assert part[20] != part[23]
    assert part[1] != part[20] and part[10] == part[11]
