"""Co-occurrence jobs: topic pairs, gap-sector and topic-gap combinations per study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bridges, cooccurrence, selection
from ..sources.tables import Tables
from .sql_common import GAP_MENTIONS_CTE, SECTOR_MENTIONS_CTE, TOPIC_MENTIONS_CTE


def topic_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows mentioning each pair of different topics together, ``topic_a < topic_b``."""
    t = Tables(spark, base_dir)
    return cooccurrence.pair_counts_within_sets(bridges.topic_sets(t.agenda, t.topic_aliases), "topics", "topic_a", "topic_b")


TOPIC_COOCCURRENCE_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
s AS (SELECT DISTINCT row_id, topic FROM topic_mentions WHERE topic IS NOT NULL)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_studies
FROM s a JOIN s b ON a.row_id = b.row_id AND a.topic < b.topic GROUP BY a.topic, b.topic
"""


def gap_sector_cooccurrence(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Rows addressing each (gap, sector) combination."""
    agenda = selection.filter_units(Tables(spark, base_dir).agenda, units)
    return cooccurrence.cross_counts(
        agenda, bridges.code_set_column("gaps_raw"), bridges.code_set_column("sectors_raw"), "gap", "sector"
    )


GAP_SECTOR_COOCCURRENCE_SQL = f"""
WITH {GAP_MENTIONS_CTE}, {SECTOR_MENTIONS_CTE},
g AS (SELECT DISTINCT row_id, gap FROM gap_mentions), s AS (SELECT DISTINCT row_id, sector FROM sector_mentions)
SELECT gap, sector, count(*) AS n_studies FROM g JOIN s USING (row_id) GROUP BY gap, sector
"""


def topic_gap_cooccurrence(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Rows linking each topic to each gap code."""
    t = Tables(spark, base_dir)
    studies = bridges.topic_sets(selection.filter_units(t.agenda, units), t.topic_aliases, carry=("gaps_raw",))
    return cooccurrence.cross_counts(studies, F.col("topics"), bridges.code_set_column("gaps_raw"), "topic", "gap")


TOPIC_GAP_COOCCURRENCE_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}, {GAP_MENTIONS_CTE},
t AS (SELECT DISTINCT row_id, topic FROM topic_mentions WHERE topic IS NOT NULL),
g AS (SELECT DISTINCT row_id, gap FROM gap_mentions)
SELECT topic, gap, count(*) AS n_studies FROM t JOIN g USING (row_id) GROUP BY topic, gap
"""
