"""Grouped counts over bridges and rows.

Two kinds of count are kept apart on purpose: ``frequency`` counts mentions (rows), ``n_items``
counts rows that carry a study id.  Null group keys are filtered first.  Every aggregate here is a
plain hash aggregate, so Spark combines partially on the map side before the single shuffle; a hot
key (one unit holding a large share of the rows) is reduced locally first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _not_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def mention_frequency(bridge: DataFrame, keys: Sequence[str] | str, name: str = "frequency") -> DataFrame:
    """Mentions per key (repeats within a row count), null keys dropped."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _not_null(bridge, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def item_count(df: DataFrame, keys: Sequence[str] | str, id_col: str = "item_id", name: str = "n_items") -> DataFrame:
    """Rows carrying a non-null id per key (rows, not distinct ids), null keys dropped."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _not_null(df, keys).groupBy(*keys).agg(F.count(id_col).alias(name))


def share_within(df: DataFrame, value: str, partition: Sequence[str] = (), name: str = "share") -> DataFrame:
    """``value`` divided by its total within ``partition``, or within the whole table when no partition
    is given (the total is a scalar subquery, so no single-partition window); null for a zero total."""
    if partition:
        total = F.sum(value).over(Window.partitionBy(*partition))
    else:
        total = df.select(F.sum(value)).scalar()
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def mentions_and_studies(bridge: DataFrame, key: str) -> DataFrame:
    """Per key: ``frequency`` (mentions), ``n_studies`` (distinct rows), ``n_item_ids`` (distinct ids).

    Two-phase: first one row per (key, row), then per key, so only one distinct aggregate remains.
    """
    per_row = _not_null(bridge, [key]).groupBy(key, "row_id").agg(
        F.count(F.lit(1)).alias("_m"), F.any_value("item_id").alias("item_id")
    )
    return per_row.groupBy(key).agg(
        F.sum("_m").alias("frequency"),
        F.count(F.lit(1)).alias("n_studies"),
        F.count_distinct("item_id").alias("n_item_ids"),
    )


def label_codes(freq: DataFrame, legend: DataFrame, key: str) -> DataFrame:
    """Attach ``label`` from a ``code, label`` legend to a table keyed by code (null when absent)."""
    return freq.join(legend.select(F.col("code").alias(key), "label"), key, "left")
