"""Unit selection and the listings that only project the selected rows.

``units`` follows one rule everywhere: ``None`` means every row (null units included), an empty list
selects nothing, and a list keeps rows whose unit equals one of its values exactly.  A null unit is
never matched by a list.  A list holding :data:`ALL_UNITS` (an "all" choice next to named units) also
selects every row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = None


class _AllUnits:
    """The "all units" choice; it overrides any other units listed with it."""

    def __repr__(self) -> str:
        return "ALL_UNITS"


ALL_UNITS = _AllUnits()


def filter_units(df: DataFrame, units: Iterable[str] | None = ALL, col: str = "unit") -> DataFrame:
    """Keep the rows of the selected units (the predicate reaches the Parquet scan)."""
    if units is None:
        return df
    values = list(units)
    if any(v is ALL_UNITS for v in values):
        return df
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def filter_tagged(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose tag column is not null; an empty string is kept."""
    return df.where(F.col(column).isNotNull())


def selection_is_empty(df: DataFrame) -> DataFrame:
    """One row, ``is_empty``; only the first matching row is ever read."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def result_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: the number of rows, nulls and copies included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def list_items(df: DataFrame) -> DataFrame:
    return df.select("row_id", "title", "detail", "unit")


def titles_of_unit(df: DataFrame, unit: str) -> DataFrame:
    return df.where(F.col("unit") == F.lit(unit)).select("row_id", "title")


def items_with_tag(df: DataFrame, column: str) -> DataFrame:
    """Selected rows carrying a raw tag cell, with that cell exactly as stored."""
    return filter_tagged(df, column).select("row_id", "unit", "title", "detail", column)


def restrict_to_selection(bridge: DataFrame, selected: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep the rows of a stored bridge whose parent row is in ``selected`` (a semi-join on the key).

    Bridges built by this package are filtered before exploding instead; this is for bridges that were
    stored on their own.
    """
    return bridge.join(selected.select(key), key, "left_semi")
