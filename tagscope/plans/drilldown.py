"""Counts of the rows behind the chosen topic, gap and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bridges, ranking
from ..sources.tables import Tables
from .sql_common import GAP_MENTIONS_CTE, SECTOR_MENTIONS_CTE, TOPIC_MENTIONS_CTE


def _count(mentions: DataFrame, kind: str, choice, default_order: list) -> DataFrame:
    """One row: the choice, or the first label by ``default_order``, and its number of mentions."""
    known = mentions.where(F.col(kind).isNotNull())
    if choice is not None:
        found = known.where(F.col(kind) == F.lit(choice)).agg(F.count(F.lit(1)).alias("n_rows"))
        return found.select(F.lit(kind).alias("drilldown"), F.lit(str(choice)).alias("choice"), "n_rows")
    counts = known.groupBy(kind).agg(F.count(F.lit(1)).alias("n"), F.min(ranking.packed_place()).alias("seen"))
    first = counts.orderBy(*default_order).limit(1)
    return first.agg(F.first(F.col(kind).cast("string")).alias("choice"), F.coalesce(F.first("n"), F.lit(0)).alias("n_rows")).select(
        F.lit(kind).alias("drilldown"), "choice", "n_rows"
    )


def drilldown_counts(
    spark: SparkSession, base_dir: str, units=None, topic: str | None = None, gap: int | None = None, sector: int | None = None
) -> DataFrame:
    """Mentions behind the chosen topic, gap and sector: three rows ``drilldown, choice, n_rows``.

    Without a choice, the topic and the gap are the most mentioned ones and the sector is the first one seen, as in
    the drill-down lists.  A choice that nobody mentions counts 0; a selection without any mention has no choice.
    """
    t = Tables(spark, base_dir)
    topics = _count(bridges.topic_mentions(t.agenda, t.topic_aliases, units, carry=()), "topic", topic, [F.desc("n"), F.asc("topic")])
    gaps = _count(bridges.gap_mentions(t.agenda, units, carry=()), "gap", gap, [F.desc("n"), F.asc("gap")])
    sectors = _count(bridges.sector_mentions(t.agenda, units, carry=()), "sector", sector, [F.asc("seen")])
    return topics.unionByName(gaps).unionByName(sectors)


DRILLDOWN_COUNTS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}, {GAP_MENTIONS_CTE}, {SECTOR_MENTIONS_CTE},
t AS (SELECT topic, count(*) AS n FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic ORDER BY n DESC, topic LIMIT 1),
g AS (SELECT gap, count(*) AS n FROM gap_mentions GROUP BY gap ORDER BY n DESC, gap LIMIT 1),
s AS (SELECT sector FROM sector_mentions ORDER BY row_id, pos LIMIT 1)
SELECT 'topic' AS drilldown, (SELECT topic FROM t) AS choice, coalesce((SELECT n FROM t), 0) AS n_rows
UNION ALL SELECT 'gap', CAST((SELECT gap FROM g) AS VARCHAR), coalesce((SELECT n FROM g), 0)
UNION ALL SELECT 'sector', CAST((SELECT sector FROM s) AS VARCHAR), (SELECT count(*) FROM sector_mentions WHERE sector = (SELECT sector FROM s))
"""
