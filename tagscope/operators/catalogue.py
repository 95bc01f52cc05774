"""Publication-catalogue operators: facet filters, list-literal topics and year grids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .selection import ALL_UNITS

# A quoted list item: single or double quotes, commas allowed inside the quotes.
_ITEM = r"""(?:'[^']*'|"[^"]*")"""
# A well-formed list literal: '[', quoted items separated by commas and optional blanks, ']'.
LIST_LITERAL = rf"^\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*)?\s*\]$"
EMPTY_LIST = r"^\[\s*\]$"


def isin_or_all(col: str, values: Iterable[str] | None):
    """None (or a list holding ``ALL_UNITS``) keeps everything; a list matches exactly (a null never
    matches; [] matches nothing)."""
    if values is None:
        return F.lit(True)
    values = list(values)
    if any(v is ALL_UNITS for v in values):
        return F.lit(True)
    return F.col(col).isin(values) if values else F.lit(False)


def filter_year_range(df: DataFrame, lo: int, hi: int, col: str = "pub_year") -> DataFrame:
    """Records with a year in [lo, hi]; a null year never matches."""
    return df.where(F.col(col).between(lo, hi))


def filter_facets(df: DataFrame, lo: int, hi: int, units=None, doc_types=None) -> DataFrame:
    """Records with a year in [lo, hi] matching the unit and document-type facets (all must hold)."""
    cond = F.col("pub_year").between(lo, hi) & isin_or_all("unit", units) & isin_or_all("doc_type", doc_types)
    return df.where(cond)


def parse_list_literal(df: DataFrame, col: str = "topics_literal") -> DataFrame:
    """Adds ``_items`` (array of topics, or null for a malformed literal) and ``_malformed``.

    '[...]' gives the text inside each pair of quotes; '[]' gives [null]; a bare label gives [label];
    null gives [null].
    """
    c = F.col(col)
    is_list = c.startswith("[")
    well_formed = c.rlike(LIST_LITERAL)
    quoted = F.regexp_extract_all(c, F.lit(f"({_ITEM})"), 1)
    inner = F.transform(quoted, lambda q: F.substring(q, 2, F.length(q) - 2))
    null_item = F.array(F.lit(None).cast("string"))
    items = (
        F.when(c.isNull(), null_item)
        .when(is_list & c.rlike(EMPTY_LIST), null_item)
        .when(is_list & well_formed, inner)
        .when(is_list, F.lit(None).cast("array<string>"))
        .otherwise(F.array(c))
    )
    return df.withColumn("_items", items).withColumn("_malformed", is_list & ~well_formed)


def explode_list_literal(df: DataFrame, key: str = "pub_id", col: str = "topics_literal", carry=()) -> tuple[DataFrame, DataFrame]:
    """Return ``(rows, quarantined)``: ``key, pos, topic`` per item, and ``key, value`` of malformed literals."""
    parsed = parse_list_literal(df.select(key, col, *carry), col)
    rows = parsed.where(~F.col("_malformed") | F.col("_malformed").isNull()).select(
        key, *carry, F.posexplode("_items").alias("pos", "topic")
    )
    quarantined = parsed.where(F.col("_malformed")).select(key, F.col(col).alias("value"))
    return rows.select(key, "pos", "topic", *carry), quarantined


def type_year_grid(df: DataFrame, lo: int, hi: int, id_col: str = "uri") -> DataFrame:
    """``doc_type, pub_year, n_items`` for every non-null type and every year lo..hi, zero-filled.

    The grid is generated per type with ``sequence`` (no cross join); counts are joined onto it.
    """
    counts = df.groupBy("doc_type", "pub_year").agg(F.count(id_col).alias("n_items"))
    types = df.where(F.col("doc_type").isNotNull()).select("doc_type").distinct()
    grid = types.select("doc_type", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("pub_year"))
    filled = grid.join(counts, ["doc_type", "pub_year"], "left")
    return filled.select("doc_type", "pub_year", F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"))
