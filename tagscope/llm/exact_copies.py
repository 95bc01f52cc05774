"""Exact duplicate documents, found by naming blocks of text instead of comparing digests.

Texts are compared without blanks.  Each text is cut into blocks of a fixed number of bytes.  All distinct
blocks are sorted, and a block's place becomes its integer name.  Then adjacent names are paired, distinct
pairs are sorted and named in turn, and so on until one name is left for each document.  Two documents have
the same last name after the same number of rounds exactly if their texts are equal: no step can confuse
different texts.

Only the distinct blocks are shuffled as text, combined within each task first.  The occurrences travel as
two 64-bit hashes, which are checked to tell all distinct blocks apart before they are used as join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BLANKS, keep_rows, number_rows, read_table, store

BLOCK_BYTES = 4096


def _blocks(text: Column, size: int) -> Column:
    """The bytes of ``text`` cut into blocks of ``size``, the last one shorter; an empty text is one block."""
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(data) / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _hashes(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("h1"), F.xxhash64(F.lit(~seed), block).alias("h2"))


def _name_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """``h1, h2, name``: every distinct block's hashes and its place in the sorted order."""
    keyed = blocks.select(_hashes(F.col("block"), seed).alias("h"), "block").select("h.h1", "h.h2", "block")
    ordered = keyed.distinct().sortWithinPartitions("h1", "h2", "block")
    return store(ordered.select("h1", "h2", F.monotonically_increasing_id().alias("name")), "block-names")


def _name_pairs(pairs: DataFrame) -> DataFrame:
    """``a, b, name`` for every distinct pair of adjacent names."""
    ordered = pairs.select("a", "b").distinct().sortWithinPartitions("a", "b")
    return store(ordered.withColumn("name", F.monotonically_increasing_id()), "pair-names")


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row, doc_id, n_points, text_sha256, rounds, name`` for every row of ``docs``.

    ``(rounds, name)`` is equal for two rows exactly if their texts are equal without blanks.  A null text
    counts as empty.  ``row`` numbers the input rows, so repeated or null ids do no harm.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    blocks = docs.select(F.explode(_blocks(plain, block_bytes)).alias("block"))
    seed = 0
    names = _name_blocks(blocks, seed)
    while not names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
        seed += 1
        names = _name_blocks(blocks, seed)
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_points"), plain.alias("plain"))
    rows = store(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_points",
            F.sha2("plain", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("plain"), block_bytes), lambda b: _hashes(b, seed)).alias("hashes"),
        ),
        "texts",
    )
    found = rows.select("row", F.size("hashes").alias("n"), F.posexplode("hashes").alias("pos", "h"))
    named = found.select("row", "n", "pos", "h.h1", "h.h2").join(names, ["h1", "h2"]).select("row", "n", "pos", "name")
    named = store(named, "named-blocks")
    done = named.where("n = 1").select("row", F.lit(0).alias("rounds"), "name")
    rounds = 0
    while not (open_ := named.where("n > 1")).isEmpty():
        rounds += 1
        side = F.col("pos") % 2
        pairs = open_.groupBy("row", (F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.ceil(F.max("n") / 2).cast("int").alias("n"),
            F.max(F.when(side == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("b"),
        )
        named = store(pairs.join(_name_pairs(pairs), ["a", "b"]).select("row", "n", "pos", "name"), "named-pairs")
        done = done.unionByName(named.where("n = 1").select("row", F.lit(rounds).alias("rounds"), "name"))
    return rows.drop("hashes").join(done, "row")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of texts that are equal without blanks, the row with the most code points stays, then the one with the
    smallest ``doc_id``, null ids last; of rows that repeat both, the first read stays.
    """
    rows = store(text_identities(docs, block_bytes), "identities")
    order = F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.groupBy("rounds", "name").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"))
    groups = store(
        groups.select("rounds", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")),
        "groups",
    )
    return rows.join(groups, ["rounds", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_table(spark, base_dir, "documents"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the longest before blanks are taken out; null texts count as empty.

    Rows are told apart by number, so null and repeated ids do no harm.
    """
    numbered = number_rows(docs)
    return keep_rows(numbered, exact_copies(numbered.select(F.col("row").alias("doc_id"), "doc.text")).where("kept"))
