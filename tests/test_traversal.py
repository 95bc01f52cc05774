"""Components and hop distances against a plain breadth-first search."""

import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tagscope.operators import traversal
from tagscope.plans import graph


def _brute(links):
    by_topic = defaultdict(set)
    for t, u in links:
        by_topic[t].add(u)
    adj = defaultdict(set)
    for us in by_topic.values():
        for u in us:
            adj[u] |= us - {u}
    return {u for _, u in links}, adj


def _components(units, adj):
    out = {}
    for u in sorted(units):
        if u in out:
            continue
        seen, stack = {u}, [u]
        while stack:
            for v in adj[stack.pop()]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for v in seen:
            out[v] = (min(seen), len(seen))
    return out


def _hops(units, adj, source):
    if source not in units:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


# A made-up graph: a hot topic shared by many units, a chain, and an isolated unit.
LINKS = [("HOT", f"U{i:02d}") for i in range(12)] + [
    ("T1", "A"), ("T1", "B"), ("T2", "B"), ("T2", "C"), ("T3", "C"), ("T3", "D"), ("T4", "Z"), ("T1", "U00"),
]


def test_size_estimates_stay_bounded_over_the_rounds(spark):
    # A made-up chain, which takes several rounds to join up.
    links = spark.range(300).select(F.col("id").alias("topic"), F.explode(F.array("id", F.col("id") + 1)).alias("unit"))
    found = traversal.unit_components(links)
    assert "E+" not in found._sc._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "cost")
    assert [tuple(r) for r in found.groupBy("component", "component_size").count().collect()] == [(0, 301, 301)]


def test_small_graph(spark):
    links = spark.createDataFrame(LINKS, "topic string, unit string")
    units, adj = _brute(LINKS)
    comps = {r.unit: (r.component, r.component_size) for r in traversal.unit_components(links).collect()}
    assert comps == _components(units, adj)
    for source in ["D", "Z", "U05", "nobody"]:
        hops = {r.unit: r.hops for r in traversal.hops_from(links, source).collect()}
        assert hops == _hops(units, adj, source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agenda_graph(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    edges = graph.export_graph_edges(spark, base)
    links = [(r.topic, r.unit) for r in edges.select("topic", "unit").collect()]
    units, adj = _brute(links)
    comps = {r.unit: (r.component, r.component_size) for r in graph.collaboration_components(spark, base).collect()}
    assert comps == _components(units, adj)
    hops = {r.unit: r.hops for r in graph.collaboration_distance(spark, base).collect()}
    assert hops == _hops(units, adj, "DDE")
    assert edges.where(F.col("weight") <= 0).isEmpty()


def test_exports_replace_earlier_versions(spark, sf_dir, tmp_path):
    from tagscope.sources.versioned import VersionedExport

    folder = str(tmp_path / "edges")
    first = graph.export_graph_edges(spark, sf_dir, units=["DDE"], out_dir=folder)
    second = graph.export_graph_edges(spark, sf_dir, units=["DDS"], out_dir=folder)
    latest = VersionedExport(spark, folder).latest(second.schema)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, second.collect()))
    assert sorted(map(tuple, latest.collect())) != sorted(map(tuple, first.collect()))


def test_write_graph_publishes_both_tables(spark, sf_dir, tmp_path):
    from tagscope.operators import graph as graph_ops
    from tagscope.sources.sinks import write_graph
    from tagscope.sources.tables import Tables

    edges = graph.edges_table(Tables(spark, sf_dir), ["DDE"])
    nodes = graph_ops.graph_nodes(edges)
    stored_nodes, stored_edges = write_graph(nodes, edges, str(tmp_path / "g"), fmt="json")
    assert stored_edges.count() == edges.count() and stored_nodes.count() == nodes.count()
