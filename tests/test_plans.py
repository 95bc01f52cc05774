"""Physical plans: filters and column pruning reach the scan, dimensions are broadcast, the flagship
runs without Python workers, and pair generation has no cross join."""

from tagscope.plans import graph, topics
from tagscope.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_unit_filter_and_prunes_columns(spark, sf_dir):
    plan = _plan(topics.topic_frequency_table(Tables(spark, sf_dir), units=["DDE"]))
    assert "EqualTo(unit,DDE)" in plan
    assert "ReadSchema: struct<unit:string,topics_raw:string>" in plan


def test_flagship_broadcasts_taxonomy_and_stays_in_the_jvm(spark, sf_dir):
    plan = _plan(topics.topic_frequency_table(Tables(spark, sf_dir)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    ranked = _plan(topics.topic_cluster_frequency(spark, sf_dir))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan and python_node not in ranked


def test_pairs_have_no_cartesian_product(spark, sf_dir):
    plan = _plan(graph.unit_collaboration(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_node_scaling_has_no_cross_join(spark, sf_dir):
    plan = _plan(graph.export_graph_nodes(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
