"""Removing passages that repeat from one document to another.

A window is a run of 13 words.  A word is removed if a window over it also starts in a document with a smaller
id.  Most windows occur once, so shuffling them all would be a waste.  A first pass counts the windows of every
part of the table in a count-min sketch and merges the parts.  Merged counts are never too low, so a window that
is estimated to occur once does occur once.  The second pass sends on only the others, and groups them exactly.

The sketch has a fixed size, which bounds what is broadcast.  If a corpus outgrows it, more single windows pass
the filter; the result stays the same, and only the second pass grows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from .shingles import BASE, run_hashes, text_slices, word_hashes
from .tables import in_small_batches, number_rows, read_table, store

WINDOW_WORDS = 13
ROWS, CELL_BITS, CHUNK_BITS = 2, 28, 21
GROUP_BYTES = 16 << 20
SECOND_BASE = 0xC2B2AE3D27D4EB4F


def _windows(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every window in the texts, its text's place in ``part``, and its first word."""
    words, starts = word_hashes(part.column("text"))
    first, second = run_hashes(words, length), run_hashes(words, length, SECOND_BASE)
    counts = np.maximum(np.diff(starts) - length + 1, 0)
    texts = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    positions = (np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
    at = starts[texts] + positions
    return first[at], second[at], texts, positions


def _cells(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Each window's cell in every row of the sketch."""
    return [(h >> np.uint64(64 - CELL_BITS)).astype(np.int64) for h in (first, second)][:ROWS]


def _pack(numbers: np.ndarray) -> bytes:
    """Mostly rising numbers below 2**32, as compressed steps.

    Steps are small, so their upper bytes, put together, take next to no space.
    """
    steps = np.diff(numbers.astype("<u4"), prepend=np.uint32(0))
    return zlib.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32).astype(np.int64)


def _sketch(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The cells that some windows count in, by chunk of the sketch; a cell counted twice or more is there twice."""
    chunks, cells_in_chunk = 1 << (CELL_BITS - CHUNK_BITS), 1 << CHUNK_BITS
    for row, cells in enumerate(_cells(first, second)):
        cells = np.sort(cells)
        cells = cells[np.append([True, True], cells[2:] != cells[:-2])[: len(cells)]]
        ends = np.searchsorted(cells, np.arange(chunks + 1) * cells_in_chunk)
        for chunk in np.flatnonzero(np.diff(ends)):
            inside = cells[ends[chunk] : ends[chunk + 1]] - chunk * cells_in_chunk
            yield row * chunks + int(chunk), _pack(inside)


def repeated_cells(docs: DataFrame, length: int = WINDOW_WORDS) -> np.ndarray:
    """The merged sketch, a bit for each cell: whether it counts two windows or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = list(_sketch(*_windows(part, length)[:2]))
                columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "cells"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"], batch["cells"]):
                total = counts.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.uint8))
                cells = _unpack(packed)
                again = cells[1:][cells[1:] == cells[:-1]]
                total[cells] = np.minimum(total[cells] + 1, 2)
                total[again] = 2
        for chunk, total in counts.items():
            yield pd.DataFrame({"chunk": [chunk], "bits": [np.packbits(total > 1).tobytes()]})

    sketches = docs.select("text").mapInArrow(count, "chunk int, cells binary").repartition("chunk")
    merged = np.zeros((ROWS << (CELL_BITS - CHUNK_BITS), 1 << (CHUNK_BITS - 3)), np.uint8)
    for r in store(sketches.mapInPandas(merge, "chunk int, bits binary"), "sketch").toLocalIterator():
        merged[r["chunk"]] = np.frombuffer(r["bits"], np.uint8)
    return merged.reshape(ROWS, -1)


def _later(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id."""
    order = np.lexsort((ids, second, first))
    new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))[: len(order)]
    sorted_ids = ids[order]
    later = np.empty(len(order), bool)
    later[order] = sorted_ids > sorted_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    return later


def _by_document(ids: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Each id once, with its positions as little-endian 32-bit numbers."""
    order = np.argsort(ids, kind="stable")
    own, firsts = np.unique(ids[order], return_index=True)
    return own, [p.tobytes() for p in np.split(positions[order].astype("<u4"), firsts[1:])] if len(own) else []


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, starts``: first words of the windows that also start in a document with a smaller id.

    Each such document has one row; ``starts`` is an array of little-endian 32-bit numbers.
    """
    docs = in_small_batches(docs)
    # Groups grow in number with the corpus, not in size.
    groups = 8 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, length))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each repeated window to its group, but only for its smallest id in this part of the table.

        For greater ids the answer is known already; those windows go along without hashes.
        """
        for batch in batches:
            for part in text_slices(batch):
                first, second, texts, positions = _windows(part, length)
                often = np.ones(len(first), bool)
                for bits, cells in zip(sketch.value, _cells(first, second)):
                    often &= (bits[cells >> 3] << (cells & 7).astype(np.uint8) & 128).astype(bool)
                first, second, texts, positions = (x[often] for x in (first, second, texts, positions))
                own = part.column("doc_id").to_numpy()
                later = _later(first, second, own[texts])
                group = np.where(later, groups, (first % np.uint64(groups)).astype(np.int64))
                order = np.argsort(group, kind="stable")
                ends = np.searchsorted(group[order], np.arange(groups + 2))
                rows = []
                for g in np.flatnonzero(np.diff(ends)):
                    at = order[ends[g] : ends[g + 1]]
                    held, places = np.unique(texts[at], return_inverse=True)
                    known = g == groups
                    hashes = (b"", b"") if known else (first[at].tobytes(), (second[at] >> np.uint64(32)).astype("<u4").tobytes())
                    target = int(own[held[0]]) % groups if known else int(g)
                    rows.append((target, own[held].astype(np.int64).tobytes(), _pack(places), _pack(positions[at]), *hashes))
                columns = [pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(6)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "ids", "texts", "positions", "first", "second"])

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        ids, positions, hashed = [], [], []
        for own, texts, at, first in zip(rows["ids"], rows["texts"], rows["positions"], rows["first"]):
            ids.append(np.frombuffer(own, np.int64)[_unpack(texts)])
            positions.append(_unpack(at))
            hashed.append(np.full(len(ids[-1]), len(first) > 0))
        ids, positions, hashed = map(np.concatenate, (ids, positions, hashed))
        later = ~hashed
        later[hashed] = _later(np.frombuffer(b"".join(rows["first"]), np.uint64), np.frombuffer(b"".join(rows["second"]), "<u4"), ids[hashed])
        own, starts = _by_document(ids[later], positions[later])
        part = own % groups
        packed = [(p, own[part == p].tobytes(), [s for s, q in zip(starts, part) if q == p]) for p in np.unique(part)]
        return pd.DataFrame(packed, columns=["part", "ids", "starts"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        """One row for each document, from what every group found in it."""
        found = [s for starts in rows["starts"] for s in starts]
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        own, starts = _by_document(np.repeat(ids, [len(s) // 4 for s in found]), np.frombuffer(b"".join(found), "<u4"))
        return pd.DataFrame({"doc_id": own, "starts": starts})

    fragments = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        send, "part int, ids binary, texts binary, positions binary, first binary, second binary"
    )
    settled = fragments.repartition(groups, "part").groupBy("part").applyInPandas(settle, "part long, ids binary, starts array<binary>")
    found = store(settled.repartition(groups, "part").groupBy("part").applyInPandas(gather, "doc_id long, starts binary"), "repeated-windows")
    sketch.destroy()
    return found


def without_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``; ``kept`` joins the words left by blanks.

    Windows are judged on the input, not on what is left.  A null text has no words.  Rows without a ``doc_id``
    are compared with nothing and keep all words.  Of rows that repeat a ``doc_id``, those read first count as smaller.
    """
    docs = docs.select("doc_id", "text")
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without_repeats(docs, length)
    numbered = number_rows(docs)
    ids = numbered.select("row", F.col("doc.doc_id").alias("own_id"))
    places = store(global_rank(ids.where("own_id is not null"), [F.asc("own_id"), F.asc("row")], "place"), "places")
    placed = numbered.join(places, "row", "left").select(F.col("place").cast("long").alias("doc_id"), "doc.text")
    found = _without_repeats(placed, length).withColumnRenamed("doc_id", "place")
    return found.join(places, "place", "left").select(F.col("own_id").alias("doc_id"), "n_words", "n_removed", "kept")


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """:func:`without_repeats` for documents that share no ``doc_id``."""
    rows = docs.join(repeated_windows(docs, length).hint("merge"), "doc_id", "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["starts"]):
                words = (text or "").encode().split()
                counts.append(len(words))
                covered = np.zeros(len(words) + 1, np.int64)
                if found is not None:
                    starts = np.unique(np.frombuffer(found, "<u4").astype(np.int64))
                    covered[starts] += 1
                    np.subtract.at(covered, starts + length, 1)
                left = np.cumsum(covered[:-1]) == 0
                removed.append(len(words) - int(left.sum()))
                kept.append(b" ".join(compress(words, left)).decode() if removed[-1] else b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": counts, "n_removed": removed, "kept": kept})

    return rows.mapInPandas(remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words, those removed as repeated passages, and a digest of the rest."""
    kept = without_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
