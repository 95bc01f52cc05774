"""The weighted, undirected topic-unit graph and measures derived from it.

Edges are built with one shuffle (a count per topic and unit); nodes, sub-graphs and measures all
derive from that much smaller edge table.  Topics and units are separate name spaces: a node's key is
``(kind, name)``, so a unit named like a topic is a different node.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookups import map_literal
from .pairs import shared_key_counts

MIN_NODE_SIZE = 30.0
MAX_NODE_SIZE = 80.0
UNIT_NODE_SIZE = 40.0
EDGE_WIDTH_DIVISOR = 20

# Display colours: one per development cluster, keyed by the cluster-name prefix, and the colour of
# topics whose cluster is not among them.
CLUSTER_PREFIX_COLORS = {
    "1.": "#E41B1C",
    "2.": "#377EB8",
    "3.": "#4DAF4A",
    "4.": "#984EA3",
    "5.": "#FF7F00",
}
DEFAULT_TOPIC_COLOR = "#26619C"


def graph_edges(mentions: DataFrame, valid_taxonomy: DataFrame, width_divisor: float = EDGE_WIDTH_DIVISOR) -> DataFrame:
    """``topic, unit, cluster, weight, width`` from mentions whose topic has a non-null cluster.

    The classified-topic lookup is a fixed-size dimension joined on the map side, so unclassified
    mentions drop out before the single shuffle of the count.
    """
    classified = valid_taxonomy.where(F.col("cluster").isNotNull()).select("topic", "cluster")
    kept = mentions.where(F.col("unit").isNotNull() & F.col("topic").isNotNull()).join(classified, "topic")
    edges = kept.groupBy("topic", "unit", "cluster").agg(F.count(F.lit(1)).alias("weight"))
    return edges.withColumn("width", F.col("weight") / F.lit(float(width_divisor)))


def scale_linear(df: DataFrame, value: str, lo: float = MIN_NODE_SIZE, hi: float = MAX_NODE_SIZE) -> Column:
    """``lo + (hi - lo) * (x - min) / (max - min)`` over the whole table, ``lo`` when max equals min.

    The bounds are scalar subqueries, evaluated once and inlined, so no cross join is planned.
    """
    bounds = df.select(F.struct(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi")))
    bounds = bounds.scalar()
    m = bounds.getField("lo")
    span = bounds.getField("hi") - m
    scaled = F.lit(lo) + F.lit(hi - lo) * (F.col(value).cast("double") - m) / span
    return F.when(span == 0, F.lit(lo)).otherwise(scaled)


def graph_nodes(edges: DataFrame) -> DataFrame:
    """``kind, name, cluster, size``: topic sizes scale the weight of the topic's edge to the unit
    that sorts last; unit nodes have no cluster and size 40."""
    sized = edges.withColumn("_size", scale_linear(edges, "weight"))
    topics = sized.groupBy("topic").agg(
        F.any_value("cluster").alias("cluster"), F.max_by("_size", "unit").alias("size")
    )
    topic_nodes = topics.select(F.lit("topic").alias("kind"), F.col("topic").alias("name"), "cluster", "size")
    unit_nodes = edges.select("unit").distinct().select(
        F.lit("unit").alias("kind"),
        F.col("unit").alias("name"),
        F.lit(None).cast("string").alias("cluster"),
        F.lit(UNIT_NODE_SIZE).alias("size"),
    )
    return topic_nodes.unionByName(unit_nodes)


def topic_sizes_by_total(edges: DataFrame) -> DataFrame:
    """``topic, total, size``: each topic's summed edge weight scaled linearly to 30-80."""
    totals = edges.groupBy("topic").agg(F.sum("weight").alias("total"))
    return totals.withColumn("size", scale_linear(totals, "total"))


def subgraph_edges(edges: DataFrame, topics: Iterable[str] = (), units: Iterable[str] = ()) -> DataFrame:
    """Edges touching a chosen topic or a chosen unit (both lists empty: no edges)."""
    topics, units = list(topics), list(units)
    cond = F.lit(False)
    if topics:
        cond = cond | F.col("topic").isin(topics)
    if units:
        cond = cond | F.col("unit").isin(units)
    return edges.where(cond)


def endpoint_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes (sizes as given) that are an endpoint of one of ``edges``."""
    ends = edges.select(F.lit("topic").alias("kind"), F.col("topic").alias("name")).unionByName(
        edges.select(F.lit("unit").alias("kind"), F.col("unit").alias("name"))
    )
    return nodes.join(ends, ["kind", "name"], "left_semi")


def topic_degree(edges: DataFrame) -> DataFrame:
    """``topic, n_units, total_weight, centrality`` (units of the topic / units in the graph)."""
    n_graph_units = edges.select(F.count_distinct("unit").cast("double")).scalar()
    per_topic = edges.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_units"), F.sum("weight").alias("total_weight")
    )
    return per_topic.withColumn("centrality", F.col("n_units") / n_graph_units)


def unit_collaboration(edges: DataFrame) -> DataFrame:
    """Unit pairs ``unit_a < unit_b`` with the number of distinct topics both have an edge to."""
    links = edges.select("topic", "unit").distinct()
    return shared_key_counts(links, "topic", "unit", "unit_a", "unit_b", name="shared_topics")


def unit_similarity(edges: DataFrame) -> DataFrame:
    """Jaccard similarity of the topic sets of unit pairs that share a topic."""
    links = edges.select("topic", "unit").distinct()
    shared = shared_key_counts(links, "topic", "unit", "unit_a", "unit_b", name="shared")
    sizes = links.groupBy("unit").agg(F.count(F.lit(1)).alias("_n"))
    with_a = shared.join(sizes.select(F.col("unit").alias("unit_a"), F.col("_n").alias("_na")), "unit_a")
    both = with_a.join(sizes.select(F.col("unit").alias("unit_b"), F.col("_n").alias("_nb")), "unit_b")
    combined = F.col("_na") + F.col("_nb") - F.col("shared")
    out = both.withColumn("combined", combined).withColumn("jaccard", F.col("shared") / F.col("combined"))
    return out.select("unit_a", "unit_b", "shared", "combined", "jaccard")


def cluster_palette(valid_taxonomy: DataFrame, prefix_colors: dict[str, str] = CLUSTER_PREFIX_COLORS) -> DataFrame:
    """``cluster, color`` for the taxonomy's clusters whose name starts with one of the prefixes."""
    color = None
    for prefix, value in prefix_colors.items():
        test = F.col("cluster").startswith(prefix)
        color = F.when(test, F.lit(value)) if color is None else color.when(test, F.lit(value))
    clusters = valid_taxonomy.where(F.col("cluster").isNotNull()).select("cluster").distinct()
    return clusters.select("cluster", color.alias("color")).where(F.col("color").isNotNull())


def node_colors(topic_nodes: DataFrame, palette: DataFrame | dict, default: str = DEFAULT_TOPIC_COLOR) -> DataFrame:
    """``topic, cluster, color``: the colour mapped from the exact cluster name, else ``default``."""
    if isinstance(palette, dict):
        color = F.coalesce(F.try_element_at(map_literal(palette.items()), F.col("cluster")), F.lit(default))
        return topic_nodes.select(F.col("name").alias("topic"), "cluster", color.alias("color"))
    joined = topic_nodes.join(palette, "cluster", "left")
    return joined.select(F.col("name").alias("topic"), "cluster", F.coalesce("color", F.lit(default)).alias("color"))
