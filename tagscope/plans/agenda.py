"""Jobs over the agenda rows themselves: selection, listings and the tag bridges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bridges, ranking, selection
from ..session import new_run_dir
from ..sources.sinks import write_and_reload
from ..sources.tables import Tables
from .sql_common import GAP_MENTIONS_CTE, SECTOR_MENTIONS_CTE, TOPIC_MENTIONS_CTE, strip_sql

DEFAULT_UNITS = ["DDE", "DDS "]
NO_SUCH_UNIT = ["NO SUCH UNIT"]
TAG_COLUMNS = ("topics_raw", "gaps_raw", "sectors_raw")


def filter_units(spark: SparkSession, base_dir: str, units=DEFAULT_UNITS) -> DataFrame:
    """Agenda rows of the selected units, all columns unchanged (None keeps every row)."""
    return selection.filter_units(Tables(spark, base_dir).agenda, units)


FILTER_UNITS_SQL = "SELECT * FROM agenda WHERE unit IN ('DDE', 'DDS ')"


def filter_tagged(spark: SparkSession, base_dir: str, column: str = "gaps_raw", units=None) -> DataFrame:
    """Selected rows whose tag column is not null, as ``row_id, unit, tag_value``."""
    if column not in TAG_COLUMNS:
        raise ValueError(f"column must be one of {TAG_COLUMNS}")
    sel = selection.filter_units(Tables(spark, base_dir).agenda, units)
    return selection.filter_tagged(sel, column).select("row_id", "unit", F.col(column).alias("tag_value"))


FILTER_TAGGED_SQL = "SELECT row_id, unit, gaps_raw AS tag_value FROM agenda WHERE gaps_raw IS NOT NULL"


def selection_is_empty(spark: SparkSession, base_dir: str, units=NO_SUCH_UNIT) -> DataFrame:
    return selection.selection_is_empty(selection.filter_units(Tables(spark, base_dir).agenda, units))


SELECTION_IS_EMPTY_SQL = "SELECT count(*) = 0 AS is_empty FROM agenda WHERE unit IN ('NO SUCH UNIT')"


def result_count(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return selection.result_count(selection.filter_units(Tables(spark, base_dir).agenda, units))


RESULT_COUNT_SQL = "SELECT count(*) AS n_rows FROM agenda"


def list_items(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return selection.list_items(selection.filter_units(Tables(spark, base_dir).agenda, units))


LIST_ITEMS_SQL = "SELECT row_id, title, detail, unit FROM agenda"


def titles_of_unit(spark: SparkSession, base_dir: str, unit: str = "DDE") -> DataFrame:
    """Answer 'list the study titles of unit X' (exact unit match)."""
    return selection.titles_of_unit(Tables(spark, base_dir).agenda, unit)


TITLES_OF_UNIT_SQL = "SELECT row_id, title FROM agenda WHERE unit = 'DDE'"


def items_with_gaps(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return selection.items_with_tag(selection.filter_units(Tables(spark, base_dir).agenda, units), "gaps_raw")


ITEMS_WITH_GAPS_SQL = "SELECT row_id, unit, title, detail, gaps_raw FROM agenda WHERE gaps_raw IS NOT NULL"


def items_with_sectors(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return selection.items_with_tag(selection.filter_units(Tables(spark, base_dir).agenda, units), "sectors_raw")


ITEMS_WITH_SECTORS_SQL = "SELECT row_id, unit, title, detail, sectors_raw FROM agenda WHERE sectors_raw IS NOT NULL"


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct units offered for selection, numbered in binary order with a missing unit last."""
    return ranking.positions(Tables(spark, base_dir).agenda, "unit")


FACET_VALUES_SQL = """
SELECT unit, CAST(row_number() OVER (ORDER BY unit ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT unit FROM agenda)
"""


def topic_mentions(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """The cleaned topic bridge of the selected rows: ``row_id, pos, topic, unit, item_id``."""
    t = Tables(spark, base_dir)
    return bridges.topic_mentions(t.agenda, t.topic_aliases, units)


TOPIC_MENTIONS_SQL = f"WITH {TOPIC_MENTIONS_CTE} SELECT row_id, CAST(pos AS INTEGER) AS pos, topic, unit, item_id FROM topic_mentions"


def split_topic_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw topic tokens, nothing cleaned: ``row_id, pos, token``."""
    return bridges.split_topic_tokens(Tables(spark, base_dir).agenda)


SPLIT_TOPIC_TOKENS_SQL = f"WITH {TOPIC_MENTIONS_CTE} SELECT row_id, CAST(pos AS INTEGER) AS pos, token FROM topic_tokens WHERE token IS NOT NULL"


def gap_mentions(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return bridges.gap_mentions(Tables(spark, base_dir).agenda, units)


GAP_MENTIONS_SQL = f"WITH {GAP_MENTIONS_CTE} SELECT row_id, CAST(pos AS INTEGER) AS pos, gap, unit, item_id FROM gap_mentions"


def sector_mentions(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return bridges.sector_mentions(Tables(spark, base_dir).agenda, units)


SECTOR_MENTIONS_SQL = f"WITH {SECTOR_MENTIONS_CTE} SELECT row_id, CAST(pos AS INTEGER) AS pos, sector, unit, item_id FROM sector_mentions"


def quarantine_bad_codes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every gap or sector token that is not a valid integer code.

    With ``out_dir`` the quarantine table is written there and the stored copy returned; the valid
    tokens of the same rows stay available through :func:`gap_mentions` and :func:`sector_mentions`.
    """
    bad = bridges.bad_code_tokens(Tables(spark, base_dir).agenda)
    return write_and_reload(bad, out_dir or new_run_dir(spark, "bad-code-tokens"))


QUARANTINE_BAD_CODES_SQL = f"""
WITH tokens AS (
  SELECT a.row_id, 'gaps_raw' AS source_column, r.i AS pos, string_split(a.gaps_raw, ',')[r.i + 1] AS token
  FROM agenda a, range(0, len(string_split(a.gaps_raw, ','))) r(i) WHERE a.gaps_raw IS NOT NULL
  UNION ALL
  SELECT a.row_id, 'sectors_raw', r.i, string_split(a.sectors_raw, ',')[r.i + 1]
  FROM agenda a, range(0, len(string_split(a.sectors_raw, ','))) r(i) WHERE a.sectors_raw IS NOT NULL
)
SELECT row_id, source_column, CAST(pos AS INTEGER) AS pos, token FROM tokens
WHERE NOT regexp_full_match({strip_sql('token')}, '[0-9]+(\\.0)?')
"""
