"""Shards of nearly equal bytes, cut like a k-d tree over the documents' metadata.

The tree starts with all documents and as many leaves as shards are wanted.  Each node is cut along the
dimension in which its documents are spread widest, at the weighted median of their sizes (or the matching
quantile when the leaves don't divide evenly), until every node is one leaf.  Neighbouring documents thus
share a shard.

Medians are found for all nodes of a level together: each pass adds up sizes in bins, only the bins'
totals reach the driver, and the next pass looks closer into the one bin that holds the median.  The
tree has one cut less than there are shards, so applying it to a row is a small expression without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import positions
from .tables import bucket_count, read_table, running_start, store

SHARDS = 24
BINS = 2048
COORDINATE_BITS, TIE_BITS = 32, 30


@dataclass
class Node:
    """A node of the tree: a leaf once ``leaves`` is 1, else cut where ``dimension``'s key reaches ``cut``."""

    first: int
    leaves: int
    dimension: str | None = None
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def column(self) -> Column:
        """The first shard of the deepest node that holds the row."""
        if self.below is None or self.above is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.below.column()).otherwise(self.above.column())


def _with_place(rows: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Replaces ``column`` by ``by_<column>``: its value's rank among all different values in ``docs``."""
    ranks = positions(docs.where(F.col(column).isNotNull()), column, "rank")
    ranks = ranks.select(F.col(column).alias("value"), F.col("rank").cast("double").alias(f"by_{column}"))
    return rows.join(ranks, F.col(column) == F.col("value"), "left").drop(column, "value")


def _keys(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replaces each dimension by an integer key: its place between least and greatest value, then a hash
    of the row, so that rows with equal values can be cut apart too.  Nulls come first."""
    bounds = rows.agg(*[f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]).first()
    tie = F.pmod(F.xxhash64("row"), F.lit(1 << TIE_BITS))
    steps = (1 << COORDINATE_BITS) - 2
    keys = {}
    for d in dimensions:
        low, high = bounds[f"min_{d}"] or 0.0, bounds[f"max_{d}"] or 0.0
        place = F.coalesce(1 + F.floor((F.col(d) - low) / ((high - low) or 1.0) * steps), F.lit(0))
        keys[d] = (place * (1 << TIE_BITS) + tie).cast("long")
    return rows.withColumns(keys)


def _find_cuts(rows: DataFrame, nodes: list[Node], dimensions: list[str], bins: int) -> None:
    """Sets the cut of every node: the key below which its share of the node's bytes lies."""
    span = 1 << (COORDINATE_BITS + TIE_BITS)
    search = {n.first: [0, span, 0] for n in nodes}  # first key, end, and the bytes below the first key
    goals: dict[int, float] = {}
    keys = rows.select("node", "size", F.array(*dimensions).alias("keys"))
    active = nodes
    while active:
        steps = {n.first: -(-(search[n.first][1] - search[n.first][0]) // bins) for n in active}
        ranges = [(n.first, dimensions.index(n.dimension), *search[n.first][:2], steps[n.first]) for n in active]
        wanted = rows.sparkSession.createDataFrame(ranges, "node int, dimension int, low long, high long, step long")
        inside = keys.join(F.broadcast(wanted), "node").withColumn("key", F.get("keys", "dimension"))
        inside = inside.where("key >= low and key < high")
        totals = inside.groupBy("node", F.floor((F.col("key") - F.col("low")) / F.col("step")).alias("bin"))
        found: dict[int, list] = {n.first: [] for n in active}
        for r in totals.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
            found[r["node"]].append((r["bin"], r["size"], r["n"]))
        open_ = []
        for n in active:
            low, high, below = search[n.first]
            step = steps[n.first]
            goal = goals.setdefault(n.first, sum(s for _, s, _ in found[n.first]) * (n.leaves // 2) / n.leaves)
            n.cut = high
            for place, size, count in sorted(found[n.first]):
                if below + size < goal:
                    below += size
                    continue
                start = low + place * step
                if count > 1 and step > 1:
                    search[n.first] = [start, start + step, below]
                    open_.append(n)
                else:
                    n.cut = start + step if below + size - goal < goal - below else start
                break
        active = open_


def grow_tree(rows: DataFrame, dimensions: list[str], shards: int, bins: int = BINS) -> Node:
    """The tree over ``rows`` (``row, size`` and integer keys for ``dimensions``)."""
    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        placed = rows.withColumn("node", root.column())
        spread = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
        widths = {r["node"]: r for r in placed.where(F.col("node").isin([n.first for n in level])).groupBy("node").agg(*spread).collect()}
        for n in level:
            n.dimension = max(dimensions, key=lambda d: widths[n.first][d]) if n.first in widths else dimensions[0]
        _find_cuts(placed, level, dimensions, bins)
        for n in level:
            half = n.leaves // 2
            n.below, n.above = Node(n.first, half), Node(n.first + half, n.leaves - half)
        level = [x for n in level for x in (n.below, n.above) if x.leaves > 1]
    return root


def shard_by_metadata(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8, and the shards' sizes are as near equal as whole documents
    allow.  ``slot`` numbers a shard's rows from 0 without gaps.  A null text is empty; null metadata sorts
    first.  Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) + F.lit(8)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
        "lang",
        F.log2(size).alias("by_size"),
        F.col("doc_id").cast("double").alias("by_id"),
    )
    rows = store(_with_place(_with_place(rows, docs, "source"), docs, "lang"), "sizes")
    dimensions = ["by_source", "by_lang", "by_size", "by_id"]
    keyed = _keys(rows, dimensions)
    placed = keyed.withColumn("shard", grow_tree(keyed, dimensions, shards).column().cast("int"))
    placed = placed.select("row", "doc_id", "size", "text_crc32", "shard")
    bucket = F.pmod(F.xxhash64("row"), F.lit(bucket_count(rows.count()) // 4))
    numbered = running_start(placed, ["shard"], bucket, [F.col("row")], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    return shard_by_metadata(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
