"""Drawing documents that resemble a target collection, by hashed word features.

Every document is a bag of features: its runs of one or more successive words.  Features are hashed into buckets,
and a bucket's gain is the logarithm of how much more often it occurs in the target than in the corpus.  A
document's weight is the mean gain of its features.  Adding Gumbel noise to the weights and taking the highest
sums draws without replacement, with chances in proportion to the exponential of the weight.

Hashes are CRC-32 values.  A text, with one blank between words, is scanned once, and the checksum of everything so
far is kept after each word.  Two such prefixes give the checksum of the words between them: appending n bytes to
a prefix is a linear map over GF(2), so its effect on the longer prefix can be computed and cancelled out.  Runs of
any length thus cost no further reading.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from .shingles import text_slices
from .tables import in_small_batches, keep_rows, number_rows, read_table, store

PERCENT = 10
LEAST_WORDS = 20
LONGEST_RUN = 1
BUCKETS = 10_000
SEED = 2024
# Digits and letters without case stay, as do the bytes of characters beyond ASCII; all others separate words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BLANK = b" "


@cache
def _append_table(power: int) -> np.ndarray:
    """What each of a checksum's four bytes becomes when ``2 ** power`` zero bytes are appended."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    if power:
        return _apply(_append_table(power - 1), _apply(_append_table(power - 1), values))
    for _ in range(8):
        values = (values >> np.uint32(1)) ^ np.where(values & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return values


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    parts = [table[i][(crcs >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def append_zeros(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part of a longer text's checksum that stems from a prefix, ``lengths`` bytes before its end."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        crcs[at] = _apply(_append_table(power), crcs[at])
    return crcs


def feature_hashes(texts: list[bytes | None], longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of up to ``longest`` words, the place of each run's text, and every text's words."""
    words = [text.translate(WORD_BYTES).split() if text else [] for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    owners = np.repeat(np.arange(len(words)), counts)
    scanned = accumulate(chain.from_iterable(words), lambda crc, word: crc32(word, crc32(BLANK, crc)), initial=0)
    ends = np.fromiter(scanned, np.uint32, len(owners) + 1)
    begins = append_zeros(ends, np.ones(len(ends), np.int64)) ^ np.uint32(crc32(BLANK))
    places = np.append(0, np.cumsum(np.fromiter(map(len, chain.from_iterable(words)), np.int64, len(owners)) + 1))
    hashes, texts_of = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(owners[: max(len(owners) - n + 1, 0)] == owners[n - 1 :])
        hashes.append(ends[first + n] ^ append_zeros(begins[first], places[first + n] - places[first] - 1))
        texts_of.append(owners[first])
    return np.concatenate(hashes), np.concatenate(texts_of), counts


def _texts(part: pa.RecordBatch) -> list[bytes | None]:
    return part.column("text").cast(pa.binary()).to_pylist()


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one number for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                total += np.bincount(feature_hashes(_texts(part), longest)[0] % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = in_small_batches(docs).select("text").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its share in the target over that in the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """1000 times a Gumbel variate, rounded down, that only depends on the id; a null id counts as empty."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every row of ``docs``."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, owners, n_words = feature_hashes(_texts(part), longest)
                n_features = np.bincount(owners, minlength=len(part))
                sums = np.zeros(len(part), np.int64)
                np.add.at(sums, owners, gains[hashes % np.uint32(buckets)])
                weights = sums // np.maximum(n_features, 1)
                ids = part.column("doc_id")
                scores = weights + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
                columns = [ids, *map(pa.array, (n_words, n_features, weights, scores))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null if it isn't drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the highest scores, ties to
    the smaller ``doc_id``.  A null or empty text has no features and weight 0.  Repeated rows are separate
    documents.  Without a target, or without documents, all gains come from the added ones alone.
    """
    scored = store(importance_scores(docs, target, longest, buckets, seed), "importance")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = global_rank(scored.where(enough).select(*columns), order)
    rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long")).alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def document_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark's texts, among all with their scores."""
    return importance_sample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def resembling_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn rows of ``docs`` themselves, with all their columns."""
    numbered = number_rows(docs)
    rows = numbered.select(F.col("row").alias("doc_id"), "doc.text")
    return keep_rows(numbered, importance_sample(rows, target, percent).where("rank is not null"))
