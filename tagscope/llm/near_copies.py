"""Documents that share most of their word sequences, found with bands of MinHash signatures.

A document is the set of its runs of five successive words.  Documents with the same set are one text from here
on.  Each text has 32 bands of MinHash values, and texts that agree on a whole band become candidates.  All bands
have the same length: the longest, up to eight values, at which two texts of the wanted similarity share one with
the target recall.

Texts linked through shared bands are brought together, cut into blocks, and every pair of them is compared
exactly.  So there are no false links, pairs are never written out, and no task holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.traversal import unit_components
from .shingles import BASE, mix, run_hashes, text_slices, word_hashes
from .tables import in_small_batches, keep_rows, number_rows, read_table, store

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99999
TREES, DEPTH = 32, 8
BLOCK_TEXTS = 250
SEEDS = np.random.default_rng(5).integers(0, 1 << 32, (DEPTH, TREES), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that two texts of this similarity share in some tree with at least this probability."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A shorter text is one run of all its words, so it only equals texts with the same words.
    """
    hashes, starts = word_hashes(texts)
    runs = run_hashes(hashes, words)
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        else:
            yield run_hashes(np.append(hashes[start:end], np.uint64(end - start)), int(end - start) + 1)


def prefixes(shingles: np.ndarray, length: int) -> np.ndarray:
    """One hash per tree of the first ``length`` MinHash values of the text's label there."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.arange(TREES, dtype=np.uint64)
    for seeds in SEEDS[:length]:
        least = np.full(TREES, np.iinfo(np.uint32).max)
        for part in range(0, len(short), 4096):
            values = short[None, part : part + 4096] * seeds[:, None]
            least = np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=1))
        keys = mix(keys * np.uint64(BASE) + least.astype(np.uint64))
    return keys


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, set_a, set_b, shingles, prefixes``; the first three columns tell different sets apart."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for s in shingle_sets(part.column("text")):
                    a, b = mix(s).sum().astype(np.int64), mix(s ^ np.uint64(BASE)).sum().astype(np.int64)
                    rows.append((int(a), int(b), len(s), prefixes(s, length).astype(np.int64)))
                columns = [part.column("doc_id"), *map(pa.array, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_a", "set_b", "shingles", "prefixes"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set_a long, set_b long, shingles long, prefixes array<long>")


def _connected(pairs: DataFrame) -> DataFrame:
    """``doc_id, component, component_size`` from pairs ``doc_id, centre``."""
    both = pairs.select("doc_id", "centre").unionByName(pairs.select(F.col("centre").alias("doc_id"), "centre"))
    return unit_components(both, key="centre", member="doc_id")


def _candidates(texts: DataFrame) -> DataFrame:
    """Texts that share a prefix with another one, with the component they form."""
    keys = texts.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    firsts = keys.groupBy("tree", "prefix").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return store(_connected(keys.join(firsts, ["tree", "prefix"]).select("doc_id", "centre").distinct()), "candidates")


def compare_texts(unit: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets have at least this Jaccard similarity, as a matrix; none with itself."""
    sizes = np.array([len(s) for s in unit])
    owners = np.repeat(np.arange(len(unit)), sizes)
    _, places, counts = np.unique(np.concatenate(unit), return_inverse=True, return_counts=True)
    shared = counts[places] > 1
    owners, places = owners[shared], np.unique(places[shared], return_inverse=True)[1]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((len(unit), len(unit)), np.float32)
    width = 4096
    for first in range(0, int(places[-1]) + 1 if len(places) else 0, width):
        a, b = np.searchsorted(places, [first, first + width])
        occurs = np.zeros((len(unit), width), np.float32)
        occurs[owners[a:b], places[a:b] - first] = 1
        common += occurs @ occurs.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(linked, False)
    return linked


def _links(docs: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, centre, links``: for every block pair, a text's links there and the first text it hangs together with."""
    blocks = F.ceil(F.col("component_size") / BLOCK_TEXTS)
    members = candidates.select(
        F.col("doc_id").alias("id"), "component", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block")
    )
    # The candidates grow with the corpus, so the join is planned the same way at every size.
    rows = docs.select("doc_id", "text").join(members.hint("merge"), F.col("doc_id") == F.col("id")).drop("id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("component"), part.column("blocks"), part.column("block"), sets],
                    ["doc_id", "component", "blocks", "block", "shingles"],
                )

    sets = rows.mapInArrow(describe, "doc_id long, component long, blocks long, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("other")
    paired = sets.select("doc_id", "component", "block", other, "shingles")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    paired = paired.select("doc_id", "component", low.alias("low"), high.alias("high"), "block", "shingles")
    groups = 16 + candidates.agg(F.sum(blocks)).first()[0] // (2 * BLOCK_TEXTS) if not candidates.isEmpty() else 1
    dealt = paired.withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(groups)))

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), unit in task.groupby(["component", "low", "high"]):
            linked = compare_texts([np.frombuffer(s, np.uint64) for s in unit["shingles"]], similarity)
            if low != high:
                block = unit["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            ids = unit["doc_id"].to_numpy()
            first, before = ids.copy(), None
            while before is None or (first != before).any():
                before = first
                first = np.minimum(first, np.where(linked, first[None, :], np.iinfo(np.int64).max).min(axis=1))
            found.append(pd.DataFrame({"doc_id": ids, "centre": first, "links": linked.sum(axis=1)})[linked.any(axis=1)])
        return pd.concat(found)

    return store(dealt.groupBy("task").applyInPandas(compare, "doc_id long, centre long, links long"), "links")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, copy_of, n_shingles``.

    ``copy_of`` is the smallest id with the same set of word runs, ``n_links`` the number of other sets at least
    this similar, and ``class_id`` the smallest id that a chain of such links reaches.  A null text is empty, and
    all empty texts are copies.  Rows without a ``doc_id`` are left out; rows that repeat one count as copies.
    """
    docs = in_small_batches(docs).select("doc_id", "text").where("doc_id is not null")
    signed = store(_signatures(docs, prefix_length(similarity, recall)), "signatures")
    same = ["set_a", "set_b", "shingles"]
    classes = store(signed.groupBy(*same).agg(F.min("doc_id").alias("copy_of")), "copies")
    texts = signed.join(classes.select("copy_of"), F.col("doc_id") == F.col("copy_of"), "left_semi")
    links = _links(docs, _candidates(texts), similarity)
    components = _connected(links).select(F.col("doc_id").alias("copy_of"), F.col("component").alias("class_id"))
    counts = links.groupBy(F.col("doc_id").alias("copy_of")).agg(F.sum("links").alias("n_links"))
    known = classes.join(components, "copy_of", "left").join(counts, "copy_of", "left")
    return signed.join(store(known, "classes"), same).select(
        "doc_id",
        F.coalesce("class_id", "copy_of").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "copy_of",
        F.col("shingles").alias("n_shingles"),
    )


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies(read_table(spark, base_dir, "documents"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies, whatever their ids."""
    numbered = number_rows(docs)
    return keep_rows(numbered, near_copies(numbered.select(F.col("row").alias("doc_id"), "doc.text")).where("doc_id = class_id"))
