"""Orderings, ranks, modal values and top-k.

Ties are always broken on the ascending key, so every rank is deterministic.  Ranks are computed only
after aggregation to one row per label, and whole-table ranks use :func:`global_rank`, which never
gathers the table into one task.  Top-k uses a limit (TakeOrderedAndProject, a distributed
partial top-k) before numbering the k survivors, and per-group top-k lets Spark insert its
WindowGroupLimit so each partition keeps only k rows per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def with_rank(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Row numbers by ``order`` within each ``partition`` group, or over the whole table (distributed,
    see :func:`global_rank`) when no partition is given."""
    if not partition:
        return global_rank(df, order, name)
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Row numbers 1..n over the whole table in ``order`` without moving the table through one task.

    The table is range-partitioned and sorted; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits), and each partition's offset is
    the number of rows in the partitions before it, computed over one row per partition.  The sorted
    table is checkpointed so the positions are fixed before they are combined.  ``order`` must be a
    total order (end with a unique key) for the numbering to be deterministic.
    """
    checkpoint_dir(df.sparkSession)
    positioned = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("_mid", 33)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = positioned.join(offsets, part == F.col("_part"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.select(*df.columns, (F.col("_offset") + position + 1).cast("int").alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with ranks 1..k (fewer when fewer exist).

    The limit keeps a partial top-k in every task; only the k survivors are numbered together.
    """
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    ranked = with_rank(df, order, partition=group, name=name)
    return ranked.where(F.col(name) <= k)


def modal(freq: DataFrame, key: str, value: str = "frequency") -> DataFrame:
    """The most frequent key and its count; ties go to the least key; no row for empty input."""
    return freq.orderBy(F.desc(value), F.asc(key)).limit(1).select(key, value)


def positions(values: DataFrame, col: str, name: str = "position") -> DataFrame:
    """Distinct values numbered 1.. in ascending binary order, a null last."""
    distinct = values.select(col).distinct()
    return with_rank(distinct, [F.asc_nulls_last(col)], name=name)


PLACES = 1 << 32


def packed_place(row: str = "row_id", pos: str = "pos") -> Column:
    """One whole number that orders mentions like ``(row, pos)``.

    Unlike a struct's, its minimum is a hash aggregate: no mention has to be sorted.
    """
    return F.col(row).cast("decimal(20,0)") * F.lit(PLACES).cast("decimal(11,0)") + F.col(pos).cast("decimal(11,0)")


def first_places(bridge: DataFrame, key: str) -> DataFrame:
    """``key, first_row_id, first_pos``: where each key appears first."""
    firsts = bridge.groupBy(key).agg(F.min(packed_place()).alias("_first"))
    pos = F.pmod(F.col("_first"), F.lit(PLACES).cast("decimal(11,0)"))
    row = F.call_function("div", F.col("_first") - pos, F.lit(PLACES).cast("decimal(11,0)"))
    return firsts.select(key, row.cast("long").alias("first_row_id"), pos.cast("int").alias("first_pos"))


def first_seen(bridge: DataFrame, key: str) -> DataFrame:
    """Distinct keys in order of first appearance, the least ``(row_id, pos)``."""
    return with_rank(first_places(bridge, key), [F.asc("first_row_id"), F.asc("first_pos")], name="seen_order")
