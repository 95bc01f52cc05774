"""Co-occurrence counts: how many rows hold both members of a pair.

Each row is first reduced to the distinct set of its labels, computed inside the row with array
functions (no shuffle).  Rows with the same set are then counted together, so the pairs are emitted
once per distinct set rather than once per row, and a pair is produced only between labels of the
same row (bounded by the row's own tag count).  The pair counts are summed in a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_counts_within_sets(df: DataFrame, set_col: str, a: str, b: str) -> DataFrame:
    """Unordered pairs of different members of each row's set, ``a < b``, with the rows holding both."""
    grouped = df.where(F.size(set_col) >= 2).groupBy(F.array_sort(set_col).alias("_set")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    left = grouped.select("_set", "_rows", F.posexplode("_set").alias("_i", a))
    pairs = left.select("_rows", "_i", a, F.posexplode("_set").alias("_j", b)).where(F.col("_i") < F.col("_j"))
    return pairs.groupBy(a, b).agg(F.sum("_rows").alias("n_studies"))


def cross_counts(df: DataFrame, left_set: Column, right_set: Column, a: str, b: str) -> DataFrame:
    """Pairs (one member from each set of a row) with the number of rows holding both."""
    sets = df.select(left_set.alias("_l"), right_set.alias("_r")).where((F.size("_l") > 0) & (F.size("_r") > 0))
    grouped = sets.groupBy(F.array_sort("_l").alias("_l"), F.array_sort("_r").alias("_r")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    one = grouped.select("_r", "_rows", F.explode("_l").alias(a))
    both = one.select(a, "_rows", F.explode("_r").alias(b))
    return both.groupBy(a, b).agg(F.sum("_rows").alias("n_studies"))
