"""Answers to the questions people ask about the agenda table: search and profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import fold_accents
from ..sources.tables import AGENDA_COLUMNS, Tables

SEARCH_COLUMNS = ("title", "detail", "topics_raw")


def search_items(spark: SparkSession, base_dir: str, phrase: str = "cambio climático", columns=SEARCH_COLUMNS) -> DataFrame:
    """Rows whose title, detail or topics contain a phrase, ignoring case and accents (not blanks)."""
    agenda = Tables(spark, base_dir).agenda
    needle = fold_accents(F.lit(phrase))
    cond = reduce(lambda a, b: a | b, [F.coalesce(fold_accents(c).contains(needle), F.lit(False)) for c in columns])
    return agenda.where(cond).select("row_id", "title", "unit")


SEARCH_ITEMS_SQL = """
SELECT row_id, title, unit FROM agenda
WHERE contains(strip_accents(lower(title)), 'cambio climatico')
   OR contains(strip_accents(lower(detail)), 'cambio climatico')
   OR contains(strip_accents(lower(topics_raw)), 'cambio climatico')
"""


def profile_table(spark: SparkSession, base_dir: str, columns=tuple(AGENDA_COLUMNS)) -> DataFrame:
    """Per column: rows, non-null rows and distinct non-null values (text compared exactly).

    The table is unpivoted to (column, value) pairs and counted per pair first (partial aggregation on
    the map side), then per column, so every column is profiled in one pass with no driver loop.  Values are
    represented by their SHA-256 digests, so free text is not shuffled; distinct values stay distinct barring a
    256-bit collision.  Timestamps count as instants, whatever the session's time zone.
    """
    agenda = Tables(spark, base_dir).agenda

    def value_of(c: str):
        instant = isinstance(agenda.schema[c].dataType, T.TimestampType)
        return F.sha2((F.unix_micros(c) if instant else F.col(c)).cast("string"), 256)

    pairs = agenda.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value_of(c).alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("n_non_null"),
        F.count("value").alias("n_distinct"),
    )


PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_non_null, count(DISTINCT {c}) AS n_distinct FROM agenda"
    for c in AGENDA_COLUMNS
)
