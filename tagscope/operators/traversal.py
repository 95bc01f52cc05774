"""Iterative traversals of the bipartite topic-unit graph: connected components and hop distances.

Both work on the (topic, unit) links directly, never on unit pairs, so a topic shared by many units
costs one aggregate per round instead of a quadratic number of pairs.  Each round's state is
stored as a table under the session's shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the current round.

A table has the size of its files.  ``checkpoint`` would keep the size that Spark estimated for the round's joins,
the product of their inputs; over the rounds that number grows until its digits alone fill the driver's memory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.sinks import write_and_reload


def _stored(df: DataFrame, label: str) -> DataFrame:
    return write_and_reload(df, new_run_dir(df.sparkSession, label))


def unit_components(links: DataFrame, key: str = "topic", member: str = "unit") -> DataFrame:
    """``member, component, component_size``: the component is its least member name (binary order).

    Every round, a key takes the least label of its members, a member takes the least label of its keys, and
    then the label of the member that its label names.  That last step doubles the distance a label covers, so
    long chains need few rounds.  Labels only decrease, and the loop ends when a round changes none.
    """
    links = _stored(links.select(key, member).distinct(), "links")
    labels = _stored(links.select(member).distinct().withColumn("label", F.col(member)), "labels")
    changed = True
    while changed:
        key_labels = links.join(labels, member).groupBy(key).agg(F.min("label").alias("_kl"))
        proposed = links.join(key_labels, key).groupBy(member).agg(F.min("_kl").alias("_next"))
        named = labels.select(F.col(member).alias("_next"), F.col("label").alias("_further"))
        compared = (
            proposed.join(named, "_next")
            .select(member, F.least("_next", "_further").alias("_new"))
            .join(labels, member)
            .select(member, F.col("_new").alias("label"), (F.col("_new") != F.col("label")).alias("_changed"))
        )
        compared = _stored(compared, "labels")
        labels = compared.select(member, "label")
        changed = not compared.where(F.col("_changed")).isEmpty()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(member, F.col("label").alias("component"), "component_size")


def hops_from(links: DataFrame, source: str, key: str = "topic", member: str = "unit") -> DataFrame:
    """``member, hops``: least number of shared-key links from ``source`` (0 for itself).

    Breadth-first search: each round moves the frontier through keys not yet visited to members not yet
    reached.  Unreachable members get no row; a source absent from the links gives no rows.
    """
    links = _stored(links.select(key, member).distinct(), "links")
    frontier = _stored(links.where(F.col(member) == F.lit(source)).select(member).distinct().withColumn("hops", F.lit(0)), "frontier")
    reached = frontier
    seen_keys = links.select(key).where(F.lit(False))
    for depth in count(1):
        keys = links.join(frontier.select(member), member).select(key).distinct().join(seen_keys, key, "left_anti")
        keys = _stored(keys, "keys")
        nxt = (
            links.join(keys, key)
            .select(member)
            .distinct()
            .join(reached.select(member), member, "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        nxt = _stored(nxt, "frontier")
        if nxt.isEmpty():
            return reached
        # Both sets are unions of stored pieces, so their lineage stays one level deep per round.
        reached = reached.unionByName(nxt)
        seen_keys = seen_keys.unionByName(keys)
        frontier = nxt
