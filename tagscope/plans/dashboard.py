"""One entry point that computes and writes every dashboard table for one unit selection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bridges, frequency, graph, ranking, selection, taxonomy
from ..session import new_run_dir
from ..sources.sinks import write_and_reload, write_table
from ..sources.tables import Tables
from .topics import by_frequency


def dashboard_tables(t: Tables, units=None) -> dict[str, DataFrame]:
    """The tables behind every figure and listing of the dashboard, for one selection."""
    agenda = selection.filter_units(t.agenda, units)
    valid = taxonomy.valid_taxonomy(t.taxonomy)
    mentions = bridges.topic_mentions(agenda, t.topic_aliases, carry=("unit", "item_id", "period_code"))
    topic_freq = taxonomy.attach_taxonomy(frequency.mention_frequency(mentions, "topic"), valid)
    gaps = bridges.gap_mentions(agenda, carry=())
    sectors = bridges.sector_mentions(agenda, carry=())
    gap_legend = t.gap_legend.select(F.col("code").alias("gap"), "label")
    sector_legend = t.sector_legend.select(F.col("code").alias("sector"), "label")
    unit_counts = frequency.item_count(agenda, "unit")
    edges = graph.graph_edges(mentions, valid)
    return {
        "unit_overview": ranking.with_rank(frequency.share_within(unit_counts, "n_items"), [F.asc("n_items"), F.asc("unit")]),
        "period_counts": frequency.item_count(agenda, "period_code"),
        "topic_frequency": ranking.global_rank(topic_freq, by_frequency()),
        "gap_overview": frequency.mention_frequency(gaps, "gap").join(gap_legend, "gap", "left"),
        "sector_overview": frequency.mention_frequency(sectors, "sector").join(sector_legend, "sector", "left"),
        "items": selection.list_items(agenda),
        "items_with_gaps": selection.items_with_tag(agenda, "gaps_raw"),
        "items_with_sectors": selection.items_with_tag(agenda, "sectors_raw"),
        "graph_edges": edges,
        "graph_nodes": graph.graph_nodes(edges),
        "unit_collaboration": graph.unit_collaboration(edges),
    }


def refresh_dashboard_tables(spark: SparkSession, base_dir: str, units=None, out_dir: str | None = None) -> DataFrame:
    """Write every dashboard table under ``out_dir`` in one run; return ``table, path, n_rows``.

    The edge table is stored first and the graph tables are derived from the stored copy, so the
    mentions are scanned once for the graph.
    """
    out_dir = out_dir or new_run_dir(spark, "dashboard")
    t = Tables(spark, base_dir)
    tables = dashboard_tables(t, units)
    edges = write_and_reload(tables.pop("graph_edges"), f"{out_dir}/graph_edges")
    tables["graph_nodes"] = graph.graph_nodes(edges)
    tables["unit_collaboration"] = graph.unit_collaboration(edges)
    written = {"graph_edges": edges}
    for name, df in tables.items():
        write_table(df, f"{out_dir}/{name}")
        written[name] = spark.read.parquet(f"{out_dir}/{name}")
    manifest = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(f"{out_dir}/{name}").alias("path"), "n_rows"
        )
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, manifest)
