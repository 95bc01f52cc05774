"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full ones; what is left of each is packed best-fit decreasing,
in many parts of the table at once.  Dual feasible functions give a lower bound on the sequences any packing
of a part needs.  A part that meets its bound is certified: only its emptiest sequence is opened again.  A part
with a gap gives up every sequence with free space.  The opened documents are exchanged between parts and
packed anew, until the few that are left fit into one small part.

Only lengths and checksums are shuffled; token ids stay in the task that made them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import in_small_batches, read_table, store

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_COLUMNS = f"{PIECE_COLUMNS}, sequence_id long, offset long, open boolean"
MAX_ROUNDS = 6

# How byte-level BPE vocabularies split text before merging: contractions, letters, digits, other signs, blanks.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE ``tokenizer.json`` whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Such files write printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def document_ids(text: str | None, encoding: tiktoken.Encoding, end_id: int = END_ID) -> np.ndarray:
    """A document's token ids with the end id after them; a null text is empty."""
    return np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, end)`` of a document's pieces: all full but the first, which may be shorter."""
    first = length % capacity or capacity
    return [(max(end - capacity, 0), end) for end in range(first, length + 1, capacity)]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(tokenizer_path)
        columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = document_ids(text, encoding, end_id)
                for n, (start, end) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc_id, n, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(pieces, PIECE_COLUMNS)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``lengths``, by two families of dual feasible functions.

    The first counts pieces longer than ``capacity - e`` as full and drops those shorter than ``e``.  The
    second rounds each length down to a multiple of ``capacity / k``, unless it is one of ``capacity / (k + 1)``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    number, words = np.append(0, counts.cumsum()), np.append(0, (counts * sizes).cumsum())
    e = np.arange(capacity // 2 + 1)
    long_ = number[-1] - number[capacity - e + 1]
    bound = int((long_ - (words[e] - words[capacity - e + 1]) // capacity).max())
    for k in range(1, 21):
        exact = sizes * (k + 1) % capacity == 0
        scaled = np.where(exact, sizes * k, sizes * (k + 1) // capacity * capacity)
        bound = max(bound, -(-int((counts * scaled).sum()) // (capacity * k)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and the free space of every sequence.

    ``free`` is a bit set of the free spaces that occur, so the tightest fitting one is its lowest bit from
    the piece's length on.
    """
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    left: list[int] = []
    free = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fits = free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = by_space[space].pop()
            if not by_space[space]:
                free &= ~(1 << space)
        else:
            space, sequence = capacity, len(left)
            left.append(capacity)
        where[i], offset[i] = sequence, capacity - space
        left[sequence] = space - length
        by_space[space - length].append(sequence)
        free |= 1 << (space - length)
    return where, offset, np.array(left)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of ``pieces``."""
    placed, waiting = None, pieces
    for round_ in range(MAX_ROUNDS):
        rows = waiting.count()
        parts = min(4 + rows // 5000, 1 + rows // 256)
        last = parts == 1 or round_ == MAX_ROUNDS - 1

        def pack(key: tuple, part: pd.DataFrame, round_: int = round_, last: bool = last) -> pd.DataFrame:
            lengths = part["length"].to_numpy()
            where, offset, left = best_fit(lengths, capacity)
            certified = len(left) == fewest_sequences(lengths, capacity)
            reopened = (left == left.max()) & (np.cumsum(left == left.max()) == 1) if certified else left > 0
            base = (round_ << 56) | (int(key[0]) << 24)
            return part.assign(sequence_id=base + where, offset=offset, open=reopened[where] & (not last) & (left[where] > 0))

        dealt = F.pmod(F.xxhash64(F.lit(round_), "doc_id", "piece"), F.lit(parts)).alias("part")
        columns = [F.col(c) for c in pieces.columns]
        done = waiting.select(*columns, dealt).groupBy("part").applyInPandas(
            lambda key, part: pack(key, part.drop(columns="part").astype({"doc_id": "Int64"})), PLACED_COLUMNS
        )
        done = store(done, "packed")
        closed = done.where("not open").drop("open")
        placed = closed if placed is None else placed.unionByName(closed)
        waiting = done.where("open").select(*pieces.columns)
        if last or waiting.isEmpty():
            break
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is the end id alone.  Repeated rows are packed one by one.
    """
    return pack_pieces(store(tokenised_pieces(docs, tokenizer_path, capacity, end_id), "pieces"), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())
