"""Lines that repeat with small changes: menus, notices and signatures that differ in a date or a name.

A line is the set of its eight-character shingles, one from every character on, without case.  MinHash values of the set
are joined into bands, and lines that agree on a whole band share a bucket.  Lines of one bucket are compared exactly,
and lines that hang together form a component, whose first line in the corpus stays.

A large bucket is dealt into parts, and its first line, the centre, goes to every part.  Lines similar to the centre
hang together through it, so only the others are then compared with the rest of the bucket.  A bucket of near copies
thus takes work in proportion to its lines, and pairs are never rows.

Signatures and comparisons are numpy code in Arrow batches, everything else SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.traversal import unit_components
from .shingles import BASE, mix
from .tables import in_small_batches, read_table, store

SHINGLE_CHARACTERS = 8
BLANKS = " \t\x0b\f\r"
SIMILARITY = 0.8
# Two lines with a similarity of 0.8 share one of the bands with a probability of 0.9998.
BANDS, BAND_VALUES = 16, 4
# Odd factors permute the numbers below 2**32, so each turns a shingle's hash into another one.
FACTORS = np.random.default_rng(3).integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
PART_LINES = 256
TASK_LINES = 8192
MATRIX_LINES = 16
SLICE_CHARACTERS = 1 << 16


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, nth, a, b, line`` for every line that is not blank; ``a`` and ``b`` are two hashes of it."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("nth", "line"))
    lines = lines.where(F.btrim("line", F.lit(BLANKS)) != "")
    return lines.select("doc_id", "nth", F.xxhash64(F.lit(1), "line").alias("a"), F.xxhash64(F.lit(2), "line").alias("b"), "line")


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles, line after line, and where each line's begin.  A shorter line is one shingle itself."""
    # Line feeds, which no line holds, fill up short lines and keep neighbours apart.
    hashes = np.frombuffer(("\n" * SHINGLE_CHARACTERS).join([*lines, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    width, base = 1, BASE
    while width < SHINGLE_CHARACTERS:
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        width, base = 2 * width, base * base % (1 << 64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    counts = np.maximum(lengths - SHINGLE_CHARACTERS + 1, 1)
    starts = np.cumsum(counts) - counts
    skipped = np.cumsum(lengths + SHINGLE_CHARACTERS) - (lengths + SHINGLE_CHARACTERS) - starts
    return mix(hashes[np.repeat(skipped, counts) + np.arange(counts.sum())]), starts


def bands(lines: list[str]) -> np.ndarray:
    """One row for each line: the hashes of its bands of MinHash values."""
    hashes, starts = shingle_hashes(lines)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(short * factor, starts) for factor in FACTORS], axis=1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(lines), BANDS))
    for values in least.reshape(len(lines), BANDS, BAND_VALUES).transpose(2, 0, 1):
        keys = mix(keys * np.uint64(BASE) + values)
    return keys.astype(np.int64)


def _runs(sets: np.ndarray, lines: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of whole sets, as start and end, that fit a processor's cache; a larger set is a run of its own."""
    edges = np.append(np.flatnonzero(np.diff(sets, prepend=-1)), len(lines))
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))[edges[1:] - 1]
    start = before = 0
    while start < len(ends):
        end = max(int(np.searchsorted(ends, before + SLICE_CHARACTERS, "right")), start + 1)
        yield int(edges[start]), int(edges[end])
        start, before = end, ends[end - 1]


def _signatures(lines: DataFrame) -> DataFrame:
    """``line_id, a, b, line, bands`` for every different line."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                texts = batch.column("line").to_pylist()
                keys = np.concatenate([bands(texts[a:b]) for a, b in _runs(np.arange(len(texts)), texts)])
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, keys.ravel())], [*batch.schema.names, "bands"])

    different = lines.groupBy("a", "b").agg(F.first("line").alias("line"))
    signed = different.mapInArrow(sign, "a long, b long, line string, bands array<long>")
    return store(signed.withColumn("line_id", F.monotonically_increasing_id()), "line-signatures")


def _matrix_components(line: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each line of one set, the first line that it hangs together with, from a matrix of common shingles.

    ``line, shingle`` name the shingles of every line, sorted by shingle.
    """
    n, columns = len(sizes), 4096
    shared = np.cumsum(np.diff(shingle, prepend=shingle[0]) != 0)
    often = np.bincount(shared)[shared] > 1
    line, shared = line[often], np.cumsum(np.diff(shared[often], prepend=-1) != 0) - 1
    common = np.zeros((n, n), np.float32)
    for column in range(0, int(shared[-1]) + 1 if len(shared) else 0, columns):
        a, b = np.searchsorted(shared, [column, column + columns])
        holds = np.zeros((n, columns), np.float32)
        holds[line[a:b], shared[a:b] - column] = 1
        common += holds @ holds.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common.astype(np.float64)) - 1e-9
    np.fill_diagonal(linked, True)
    first, before = np.arange(n), None
    while before is None or (first != before).any():
        before = first
        first = np.where(linked, first[None, :], n).min(axis=1)
    return first


def components_within(lines: list[str], sets: np.ndarray, similarity: float) -> np.ndarray:
    """For each line, the place of the first line of its set that it hangs together with through similar ones.

    ``sets`` numbers the set of every line, from 0 and in order.  In each round, every set compares one of its lines
    with all others.  Lines similar to the first one hang together and need no round of their own; where many lines are
    left, one matrix compares them all.
    """
    hashes, starts = shingle_hashes(lines)
    n, bits = len(lines), np.uint64(len(lines).bit_length())
    owners = np.repeat(np.arange(n, dtype=np.uint64), np.diff(starts, append=len(hashes)))
    # A shingle's hash depends on the set, and the line fills its last bits: sorted, equal shingles of a set are neighbours.
    keys = np.sort(mix(hashes + sets.astype(np.uint64)[owners] * np.uint64(BASE)) >> bits << bits | owners)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    line = (keys & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    shingle = np.cumsum(np.diff(keys >> bits, prepend=keys[0] >> bits) != 0)
    sizes, heads = np.bincount(line, minlength=n), np.flatnonzero(np.diff(sets, prepend=-1))
    first, waiting = np.arange(n), np.ones(n, bool)
    turn = heads
    while len(turn):
        chosen = np.full(len(heads), -1)
        chosen[sets[turn]] = turn
        held = np.zeros(shingle[-1] + 1, bool)
        held[shingle[chosen[sets[line]] == line]] = True
        common = np.bincount(line[held[shingle]], minlength=n)
        similar = (common >= similarity * (sizes + sizes[chosen[sets]] - common) - 1e-9) & (chosen[sets] >= 0)
        joined = np.zeros(n, bool)
        joined[first[similar]] = True
        least = np.minimum.reduceat(np.where(similar, first, n), heads)
        first = np.where(joined[first], least[sets], first)
        waiting[similar if turn is heads else turn] = False
        waiting &= np.maximum.reduceat(first, heads)[sets] > heads[sets]
        for many in np.flatnonzero(np.add.reduceat(waiting, heads, dtype=int) > MATRIX_LINES):
            members, inside = np.flatnonzero(sets == many), sets[line] == many
            start = members[0]
            first[members] = start + _matrix_components(line[inside] - start, shingle[inside], sizes[members], similarity)
            waiting[members] = False
        rest = np.flatnonzero(waiting)
        turn = rest[np.flatnonzero(np.diff(sets[rest], prepend=-1))]
        unfinished = np.zeros(len(heads), bool)
        unfinished[sets[turn]] = True
        kept = unfinished[sets[line]]
        line, shingle = line[kept], shingle[kept]
    return first


def _compared(sets: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """``line_id, centre``: links that join the similar lines of each set in ``line_ids``."""
    sets = store(sets.distinct().withColumn("set", F.monotonically_increasing_id()), "line-sets")
    tasks = 1 + (sets.agg(F.sum(F.size("line_ids"))).first()[0] or 0) // TASK_LINES
    members = sets.select("set", F.explode("line_ids").alias("line_id"))
    # Sets grow in number with the corpus, so the join is planned the same way at every size.
    texts = members.hint("merge").join(signatures.select("line_id", "line"), "line_id")

    def compare(task: pa.Table) -> pa.Table:
        task = task.sort_by([("set", "ascending"), ("line_id", "ascending")])
        ids, lines = task.column("line_id").to_numpy(), task.column("line").to_pylist()
        sets = np.cumsum(np.diff(task.column("set").to_numpy(), prepend=-1) != 0) - 1
        centres = ids.copy()
        for a, b in _runs(sets, lines):
            centres[a:b] = ids[a + components_within(lines[a:b], sets[a:b] - sets[a], similarity)]
        linked = centres != ids
        return pa.table({"line_id": ids[linked], "centre": centres[linked]})

    dealt = texts.withColumn("task", F.pmod(F.xxhash64("set"), F.lit(tasks))).groupBy("task")
    return store(dealt.applyInArrow(compare, "line_id long, centre long").distinct(), "line-links")


def _connected(links: DataFrame) -> DataFrame:
    """``line_id, component`` for every line with a link."""
    both = links.unionByName(links.select(F.col("centre").alias("line_id"), "centre"))
    return unit_components(both, key="centre", member="line_id").select("line_id", "component")


def _part(size: Column, part_lines: int) -> tuple[Column, Column]:
    """Of a group of ``size`` lines, the part that a line is in, and the number of parts."""
    parts = F.ceil(size / part_lines).cast("int")
    return F.pmod(F.xxhash64("line_id"), parts).cast("int"), parts


def _others(large: DataFrame, components: DataFrame, part_lines: int) -> DataFrame:
    """``line_ids``: of large buckets, the lines that don't hang together with the centre, each with all other lines."""
    known = large.join(components, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    centres = known.where("line_id = centre").select("key", F.col("component").alias("main"))
    known = store(known.join(centres, "key").select("key", "line_id", "n", (F.col("component") != F.col("main")).alias("apart")), "large-buckets")
    apart = known.where("apart").groupBy("key").agg(F.count(F.lit(1)).alias("n_apart"))
    known = known.join(apart, "key")
    (row, rows), (column, columns) = _part(F.col("n_apart"), part_lines), _part(F.col("n"), part_lines)
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    down = known.where("apart").select("key", "line_id", row.alias("row"), every(columns).alias("column"))
    across = known.select("key", "line_id", every(rows).alias("row"), column.alias("column"))
    return down.unionByName(across).groupBy("key", "row", "column").agg(F.array_sort(F.collect_set("line_id")).alias("line_ids")).select("line_ids")


def line_components(lines: DataFrame, similarity: float = SIMILARITY, part_lines: int = PART_LINES) -> DataFrame:
    """``a, b, component`` for every different line that has a similar one; similar lines share their component."""
    signatures = _signatures(in_small_batches(lines))
    keys = signatures.select("line_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("centre")).where("n > 1")
    # The buckets are few beside the keys, which need no sorting to find them.
    members = store(keys.join(buckets.hint("shuffle_hash"), "key"), "line-buckets")
    parts = members.groupBy("key", "centre", _part(F.col("n"), part_lines)[0].alias("part")).agg(F.collect_list("line_id").alias("line_ids"))
    sets = parts.select(F.array_sort(F.array_union("line_ids", F.array("centre"))).alias("line_ids"))
    links = _compared(sets, signatures, similarity)
    components = _connected(links)
    large = members.where(F.col("n") > part_lines)
    if not large.isEmpty():
        components = _connected(links.unionByName(_compared(_others(large, components, part_lines), signatures, similarity)))
    return signatures.select("a", "b", "line_id").join(components, "line_id").select("a", "b", "component")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_lines, removed`` for every ``doc_id``: its lines that are not blank, and the places of those to remove.

    Places count from 0 over all lines.  Of each component, the first line of the smallest ``doc_id`` stays, an
    equal line or not.  Lines are equal without case; blank lines always stay.  A null text has no lines, a null
    ``doc_id`` comes first, and rows that repeat a ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", "text")
    lines = _lines(docs)
    components = line_components(lines, similarity)
    # A line without a similar one is its own component, named by both of its hashes.
    named = lines.select("doc_id", "nth", "a", "b").join(components, ["a", "b"], "left")
    own = F.col("component").isNull()
    key = [F.when(own, F.col("a")).otherwise(F.col("component")).alias("a"), F.when(own, F.col("b")).otherwise(-1).alias("b")]
    known = store(named.select("doc_id", "nth", *key), "lines")
    place = F.struct("doc_id", "nth")
    firsts = store(known.groupBy("a", "b").agg(F.min(place).alias("first")), "first-lines")
    judged = known.join(firsts, ["a", "b"]).withColumn("stays", place.eqNullSafe(F.col("first")))
    removed = F.array_sort(F.collect_set(F.when(~F.col("stays"), F.col("nth"))))
    by_doc = judged.select(F.col("doc_id").alias("id"), "nth", "stays").groupBy("id").agg(F.count(F.lit(1)).alias("n_lines"), removed.alias("removed"))
    ids = docs.select("doc_id").distinct()
    return ids.join(by_doc, ids["doc_id"].eqNullSafe(by_doc["id"]), "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier one, exactly or nearly."""
    return repeated_lines(read_table(spark, base_dir, "documents"))
