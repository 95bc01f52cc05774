"""How the nodes of the topic-unit graph hang together: communities, and how central each node is."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

MOST_EDGES = 100_000
DAMPING = 0.85
ROUNDS_AT_ONCE = 3
TOLERANCE = 1e-8


def merge_communities(first: np.ndarray, second: np.ndarray, weight: np.ndarray, n_topics: int, n_nodes: int) -> np.ndarray:
    """The community of each node, named by its first node.

    Edges join a topic (below ``n_topics``) to a unit.  Each node starts alone.  The two communities that gain most by
    being merged are, until none gains: their shared weight times the whole weight, less what chance would link.  Sums are
    Python integers, so that no weight is too large.
    """
    weight = weight.astype(object)
    whole = weight.sum() if len(weight) else 0
    strength = np.zeros(n_nodes, object)
    np.add.at(strength, first, weight)
    np.add.at(strength, second, weight)
    of_topics, of_units = strength.copy(), strength
    of_topics[n_topics:] = 0
    of_units[:n_topics] = 0
    community = np.arange(n_nodes)
    while len(weight):
        gain = whole * weight - of_topics[first] * of_units[second] - of_topics[second] * of_units[first]
        best = int(np.argmax(gain))
        if gain[best] <= 0:
            break
        a, b = first[best], second[best]
        for total in (of_topics, of_units):
            total[a], total[b] = total[a] + total[b], 0
        community[community == b] = a
        ends = np.sort(np.where(np.stack([first, second]) == b, a, np.stack([first, second])), axis=0)
        # One edge for each pair, in order, so that the first of equal gains is the pair that comes first.
        pairs, places = np.unique(ends[0] * n_nodes + ends[1], return_inverse=True)
        weight_of = np.zeros(len(pairs), object)
        np.add.at(weight_of, places, weight)
        first, second = pairs // n_nodes, pairs % n_nodes
        apart = first != second
        first, second, weight = first[apart], second[apart], weight_of[apart]
    return community


def communities(edges: DataFrame, most_edges: int = MOST_EDGES) -> DataFrame:
    """``kind, name, community`` for every topic and unit, communities numbered by their first node.

    Every merge depends on the one before, so one task does them all.  The graph is as large as the vocabularies of topics
    and units, whatever the number of studies; one with more than ``most_edges`` edges is refused.
    """
    edges = edges.select("topic", "unit", "weight")
    if edges.count() > most_edges:
        raise ValueError(f"the graph has more than {most_edges} edges; narrow the selection or raise most_edges")

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(parts), ignore_index=True)
        by_name = lambda names: sorted(set(names), key=lambda name: name.encode())
        topics, units = by_name(table["topic"]), by_name(table["unit"])
        place = {("topic", t): i for i, t in enumerate(topics)} | {("unit", u): len(topics) + i for i, u in enumerate(units)}
        ends = np.array([[place["topic", t], place["unit", u]] for t, u in zip(table["topic"], table["unit"])])
        order = np.lexsort((ends[:, 1], ends[:, 0]))
        found = merge_communities(*ends[order].T, table["weight"].to_numpy()[order], len(topics), len(place))
        number = np.unique(found, return_inverse=True)[1] + 1
        yield pd.DataFrame({"kind": [k for k, _ in place], "name": [n for _, n in place], "community": number})

    return edges.coalesce(1).mapInPandas(merge, "kind string, name string, community int") if not edges.isEmpty() else (
        edges.select(F.lit("topic").alias("kind"), F.col("topic").alias("name"), F.lit(0).alias("community"))
    )


def centrality(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``kind, name, score``: each node's share of a walk along the edges, which starts anew at any node now and then.

    Units pass their score on to topics by edge weight, and topics back to units, until the units' scores settle.  Some
    rounds are planned together; then the scores are checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    totals = lambda kind: edges.groupBy(kind).agg(F.sum("weight").alias(f"{kind}_weight"))
    shares = edges.join(totals("topic"), "topic").join(totals("unit"), "unit")
    shares = shares.select("topic", "unit", (F.col("weight") / F.col("unit_weight")).alias("to_topic"), (F.col("weight") / F.col("topic_weight")).alias("to_unit"))
    shares = shares.checkpoint()
    n_nodes = sum(shares.agg(F.count_distinct("topic"), F.count_distinct("unit")).first())
    restart = F.lit((1 - damping) / max(n_nodes, 1))
    passed = lambda scores, source, target: shares.join(scores, source).groupBy(target).agg(
        (restart + damping * F.sum(F.col("score") * F.col(f"to_{target}"))).alias("score")
    )
    # Each step goes on with part of the last one, which takes a third of the rounds.  A round's eigenvalues lie between 0
    # and the square of the damping, and that fixes the best sizes.  They never change, so all rounds share compiled code.
    reach = damping**2 / 2
    keep = (1 - reach - math.sqrt(1 - 2 * reach)) / reach
    units = shares.select("unit").distinct().select("unit", F.lit(1.0 / max(n_nodes, 1)).alias("score"), F.lit(0.0).alias("step"))
    units, change = units.checkpoint(), 1.0
    while change > tolerance:
        for _ in range(ROUNDS_AT_ONCE):
            topics = passed(units.select("unit", "score"), "unit", "topic")
            flows = shares.join(topics, "topic").select("unit", (damping * F.col("score") * F.col("to_unit")).alias("flow"))
            # The old scores travel with the flows, which saves a join.
            balanced = flows.unionByName(units, allowMissingColumns=True).groupBy("unit")
            balanced = balanced.agg((restart + F.sum("flow")).alias("target"), F.max("score").alias("score"), F.max("step").alias("step"))
            step = keep**2 * F.col("step") + 2 * keep / reach * (F.col("target") - F.col("score"))
            units = balanced.select("unit", (F.col("score") + step).alias("score"), step.alias("step"))
        units = units.checkpoint()
        change = units.agg(F.sum(F.abs("step"))).first()[0] or 0.0
    units = units.select("unit", "score")
    named = lambda scores, kind: scores.select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), "score")
    return named(passed(units, "unit", "topic"), "topic").unionByName(named(units, "unit"))
