"""Collaboration-graph jobs: edge and node exports, sub-graphs, colours and graph measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bridges, communities, graph, ranking, taxonomy, traversal
from ..session import checkpoint_dir
from ..sources.versioned import VersionedExport
from ..sources.tables import Tables
from .sql_common import TOPIC_MENTIONS_CTE

DEFAULT_SUBGRAPH_TOPICS = ["EMPLEO"]


def edges_table(t: Tables, units=None) -> DataFrame:
    mentions = bridges.topic_mentions(t.agenda, t.topic_aliases, units, carry=("unit",))
    return graph.graph_edges(mentions, taxonomy.valid_taxonomy(t.taxonomy))


def stored_edges(t: Tables, units=None) -> DataFrame:
    """The edge table computed once and checkpointed to the shared folder.

    Jobs that use the edges several times (scaling bounds, both sides of a pair join, traversal rounds)
    then read this small table instead of scanning and exploding the agenda again for each use.
    """
    checkpoint_dir(t.spark)
    return edges_table(t, units).checkpoint()


def export_dir(spark: SparkSession, name: str) -> str:
    """The default export folder of a graph table under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tagscope-exports/{name}"


def export_graph_edges(
    spark: SparkSession, base_dir: str, units=None, out_dir: str | None = None, fmt: str = "parquet", table: str | None = None
) -> DataFrame:
    """Build the weighted topic-unit edges of the selected units and publish them (Parquet or JSON) to
    ``out_dir``, replacing the earlier export for every reader of that folder and of the catalogue's ``table``."""
    edges = edges_table(Tables(spark, base_dir), units)
    return VersionedExport(spark, out_dir or export_dir(spark, "graph_edges")).publish(edges, fmt, table)


GRAPH_EDGES_CTE = f"""{TOPIC_MENTIONS_CTE},
edges AS (
  SELECT m.topic, m.unit, v.cluster, count(*) AS weight, count(*) / 20.0 AS width
  FROM topic_mentions m JOIN valid_taxonomy v ON m.topic = v.topic
  WHERE m.unit IS NOT NULL AND v.cluster IS NOT NULL GROUP BY m.topic, m.unit, v.cluster
)"""

EXPORT_GRAPH_EDGES_SQL = f"WITH {GRAPH_EDGES_CTE} SELECT topic, unit, cluster, weight, width FROM edges"


def export_graph_nodes(
    spark: SparkSession, base_dir: str, units=None, out_dir: str | None = None, fmt: str = "parquet", table: str | None = None
) -> DataFrame:
    """Build the node table (scaled topic sizes, unit nodes) and publish it (Parquet or JSON) to
    ``out_dir``, replacing the earlier export for every reader of that folder and of the catalogue's ``table``."""
    nodes = graph.graph_nodes(stored_edges(Tables(spark, base_dir), units))
    return VersionedExport(spark, out_dir or export_dir(spark, "graph_nodes")).publish(nodes, fmt, table)


GRAPH_NODES_CTE = f"""{GRAPH_EDGES_CTE},
bounds AS (SELECT min(weight)::DOUBLE AS m, max(weight)::DOUBLE AS mx FROM edges),
sized AS (SELECT e.*, CASE WHEN b.mx = b.m THEN 30.0 ELSE 30.0 + 50.0 * (e.weight - b.m) / (b.mx - b.m) END AS size
          FROM edges e, bounds b),
nodes AS (
  SELECT 'topic' AS kind, topic AS name, any_value(cluster) AS cluster, arg_max(size, unit) AS size FROM sized GROUP BY topic
  UNION ALL
  SELECT DISTINCT 'unit', unit, NULL, 40.0 FROM edges
)"""

EXPORT_GRAPH_NODES_SQL = f"WITH {GRAPH_NODES_CTE} SELECT kind, name, cluster, size FROM nodes"


def subgraph_edges(
    spark: SparkSession, base_dir: str, topics=DEFAULT_SUBGRAPH_TOPICS, units_of_interest=(), out_dir: str | None = None
) -> DataFrame:
    """Edges of the full graph touching chosen topics or units; the sub-graph table is published."""
    sub = graph.subgraph_edges(edges_table(Tables(spark, base_dir)), topics, units_of_interest)
    return VersionedExport(spark, out_dir or export_dir(spark, "subgraph_edges")).publish(sub)


SUBGRAPH_EDGES_SQL = f"WITH {GRAPH_EDGES_CTE} SELECT * FROM edges WHERE topic IN ('EMPLEO')"


def subgraph_nodes(
    spark: SparkSession, base_dir: str, topics=DEFAULT_SUBGRAPH_TOPICS, units_of_interest=(), out_dir: str | None = None
) -> DataFrame:
    """Nodes of the sub-graph with sizes and clusters of the full graph; the table is written."""
    edges = stored_edges(Tables(spark, base_dir))
    sub = graph.subgraph_edges(edges, topics, units_of_interest)
    nodes = graph.endpoint_nodes(graph.graph_nodes(edges), sub)
    return VersionedExport(spark, out_dir or export_dir(spark, "subgraph_nodes")).publish(nodes)


SUBGRAPH_NODES_SQL = f"""
WITH {GRAPH_NODES_CTE},
sub AS (SELECT * FROM edges WHERE topic IN ('EMPLEO'))
SELECT kind, name, cluster, size FROM nodes
WHERE (kind = 'topic' AND name IN (SELECT topic FROM sub)) OR (kind = 'unit' AND name IN (SELECT unit FROM sub))
"""


def graph_topic_choices(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """The graph's topics in binary order, numbered, to choose from when narrowing the graph."""
    return ranking.positions(edges_table(Tables(spark, base_dir), units), "topic")


GRAPH_TOPIC_CHOICES_SQL = f"""
WITH {GRAPH_EDGES_CTE}
SELECT topic, CAST(row_number() OVER (ORDER BY topic) AS INTEGER) AS position FROM (SELECT DISTINCT topic FROM edges)
"""


def cluster_colors(spark: SparkSession, base_dir: str, palette: dict | None = None) -> DataFrame:
    """Display colour of each graph topic from its cluster, with a default for other clusters.

    Without ``palette`` the taxonomy's clusters are coloured by their numbered prefix ('1.' to '5.').
    """
    t = Tables(spark, base_dir)
    valid = taxonomy.valid_taxonomy(t.taxonomy)
    nodes = graph.graph_nodes(stored_edges(t)).where(F.col("kind") == "topic")
    return graph.node_colors(nodes, palette if palette is not None else graph.cluster_palette(valid))


CLUSTER_COLORS_SQL = f"""
WITH {GRAPH_EDGES_CTE}
SELECT DISTINCT topic, cluster, CASE
  WHEN starts_with(cluster, '1.') THEN '#E41B1C' WHEN starts_with(cluster, '2.') THEN '#377EB8'
  WHEN starts_with(cluster, '3.') THEN '#4DAF4A' WHEN starts_with(cluster, '4.') THEN '#984EA3'
  WHEN starts_with(cluster, '5.') THEN '#FF7F00' ELSE '#26619C' END AS color
FROM edges
"""


def topic_degree(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Central and niche topics: units per topic, total weight and share of all graph units."""
    return graph.topic_degree(stored_edges(Tables(spark, base_dir), units))


TOPIC_DEGREE_SQL = f"""
WITH {GRAPH_EDGES_CTE}
SELECT topic, count(*) AS n_units, sum(weight)::BIGINT AS total_weight,
       count(*) / (SELECT count(DISTINCT unit) FROM edges)::DOUBLE AS centrality
FROM edges GROUP BY topic
"""


def topic_node_sizes_total(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Topic node sizes from each topic's total edge weight, scaled linearly to 30-80."""
    return graph.topic_sizes_by_total(stored_edges(Tables(spark, base_dir), units))


TOPIC_NODE_SIZES_TOTAL_SQL = f"""
WITH {GRAPH_EDGES_CTE},
t AS (SELECT topic, sum(weight)::BIGINT AS total FROM edges GROUP BY topic),
b AS (SELECT min(total)::DOUBLE AS m, max(total)::DOUBLE AS mx FROM t)
SELECT topic, total, CASE WHEN mx = m THEN 30.0 ELSE 30.0 + 50.0 * (total - m) / (mx - m) END AS size FROM t, b
"""


def unit_collaboration(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Unit pairs that share at least one topic, with the number of shared topics."""
    return graph.unit_collaboration(stored_edges(Tables(spark, base_dir), units))


UNIT_COLLABORATION_SQL = f"""
WITH {GRAPH_EDGES_CTE}
SELECT a.unit AS unit_a, b.unit AS unit_b, count(*) AS shared_topics
FROM edges a JOIN edges b ON a.topic = b.topic AND a.unit < b.unit GROUP BY a.unit, b.unit
"""


def unit_topic_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard similarity of the topic portfolios of unit pairs sharing a topic."""
    return graph.unit_similarity(stored_edges(Tables(spark, base_dir)))


UNIT_TOPIC_SIMILARITY_SQL = f"""
WITH {GRAPH_EDGES_CTE},
n AS (SELECT unit, count(*) AS k FROM edges GROUP BY unit),
s AS (SELECT a.unit AS unit_a, b.unit AS unit_b, count(*) AS shared
      FROM edges a JOIN edges b ON a.topic = b.topic AND a.unit < b.unit GROUP BY a.unit, b.unit)
SELECT s.unit_a, s.unit_b, s.shared, na.k + nb.k - s.shared AS combined,
       s.shared / (na.k + nb.k - s.shared)::DOUBLE AS jaccard
FROM s JOIN n na ON na.unit = s.unit_a JOIN n nb ON nb.unit = s.unit_b
"""


def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units grouped into connected components of the shared-topic graph."""
    edges = stored_edges(Tables(spark, base_dir))
    return traversal.unit_components(edges.select("topic", "unit"))


def collaboration_distance(spark: SparkSession, base_dir: str, source: str = "DDE") -> DataFrame:
    """Shared-topic hops from one unit to every unit it can reach."""
    edges = stored_edges(Tables(spark, base_dir))
    return traversal.hops_from(edges.select("topic", "unit"), source)


_UNIT_LINKS_CTE = f"""{GRAPH_EDGES_CTE},
links AS (SELECT DISTINCT a.unit AS u, b.unit AS v FROM edges a JOIN edges b ON a.topic = b.topic)"""

COLLABORATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {_UNIT_LINKS_CTE},
reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u)
SELECT u AS unit, min(v) AS component, count(DISTINCT v) AS component_size FROM reach GROUP BY u
"""

COLLABORATION_DISTANCE_SQL = f"""
WITH RECURSIVE {_UNIT_LINKS_CTE},
bfs(unit, hops) AS (
  SELECT DISTINCT unit, 0 FROM edges WHERE unit = 'DDE'
  UNION
  SELECT l.v, b.hops + 1 FROM bfs b JOIN links l ON l.u = b.unit
  WHERE b.hops < (SELECT count(DISTINCT unit) FROM edges)
)
SELECT unit, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY unit
"""


def collaboration_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units with the topics they concentrate on, as candidates for joint programmes: ``kind, name, community``."""
    return communities.communities(stored_edges(Tables(spark, base_dir)))


def graph_centrality(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """How central each topic and unit is, links to central neighbours counting for more: ``kind, name, score``."""
    return communities.centrality(stored_edges(Tables(spark, base_dir), units))
