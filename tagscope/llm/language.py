"""Language identification in two steps: the language family first, then the language within it.

Closely related languages share most of their letter patterns, so telling them apart needs weights of its own.
One linear support vector machine separates each pair of families, and another one each pair of languages of
the same family.  Texts are described by how often three successive letters occur in them, over the whole text.

The machines are fitted on a bounded number of labelled documents; predicting is one pass over the texts without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import in_small_batches, read_table, store

UNKNOWN = "und"
ROWS_PER_LANGUAGE = 1000
FEATURES = 2048
SLICE_BYTES = 1 << 18
# Below this score a prediction is hardly better than a guess between two languages.
LEAST_SCORE = 0.5

# Families by ISO 639-1 code.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

# Bytes as the features see them: ASCII letters without case, bytes of other letters as they are, the rest a blank.
LETTER = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 0 for b in range(128)] + [*range(128, 256)], np.uint32)


def letter_patterns(text: str) -> np.ndarray:
    """Square roots of the shares of all three-byte patterns around a letter, hashed into ``FEATURES`` places."""
    data = np.frombuffer(b" " + text.encode("utf-8") + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, SLICE_BYTES):
        letters = LETTER[data[start : start + SLICE_BYTES + 2]]
        before, middle, after = letters[:-2], letters[1:-1], letters[2:]
        places = ((before * 65536 + middle * 256 + after) * np.uint32(2654435761)) >> np.uint32(21)
        counts += np.bincount(places[middle > 0], minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1))


@dataclass
class LanguageModel:
    """Machines by the pair of families or languages they separate; a positive value speaks for the first."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; unknown if no letter occurs or no language was learned."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        margins = dict(zip(self.pairs, letter_patterns(text) @ self.weights.T + self.intercepts))
        family, sure = self._choose(sorted(self.families), margins)
        language, surer = self._choose(self.families[family], margins)
        return language, sure * surer

    @staticmethod
    def _choose(names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins most comparisons, and the least certain of the winner's comparisons."""
        chance = {name: [] for name in names}
        for pair in combinations(names, 2):
            p = 1 / (1 + np.exp(-2 * np.clip(margins[pair], -20, 20)))
            chance[pair[0]].append(p)
            chance[pair[1]].append(1 - p)
        best = max(names, key=lambda n: (sum(p > 0.5 for p in chance[n]), sum(chance[n])))
        return best, float(min(chance[best], default=1.0))


def _examples(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """``lang, features`` of about ``rows_per_language`` documents of each language, chosen by a hash."""
    counts = labelled.groupBy("lang").count()
    share = F.col("count") * F.pmod(F.xxhash64("doc_id", F.lit("examples")), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(counts), "lang").where(share < rows_per_language)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["features"] = [letter_patterns(t) for t in batch["text"]]
            yield batch[["lang", "features"]]

    return chosen.select("lang", "text").mapInPandas(describe, "lang string, features array<double>")


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from the rows of ``labelled`` (``doc_id, text, lang``) that have both text and language."""
    labelled = in_small_batches(labelled).select("doc_id", "text", "lang").where("text is not null and lang is not null")
    examples = store(_examples(labelled, rows_per_language), "examples")
    examples = examples.select("lang", array_to_vector("features").alias("features")).coalesce(4).cache()
    families: dict[str, list[str]] = {}
    for (language,) in sorted(examples.select("lang").distinct().collect()):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    tasks = [(a, b, families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    tasks += [(a, b, [a], [b]) for languages in families.values() for a, b in combinations(languages, 2)]
    machines = []
    for _, _, first, second in tasks:
        both = examples.where(F.col("lang").isin(first + second))
        label = F.col("lang").isin(first).cast("double")
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(both.withColumn("label", label))
        machines.append((machine.coefficients.toArray(), machine.intercept))
    examples.unpersist()
    return LanguageModel(
        families,
        [(a, b) for a, b, _, _ in tasks],
        np.array([w for w, _ in machines]).reshape(len(tasks), FEATURES),
        np.array([i for _, i in machines]),
    )


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct ``lang, score`` for each text."""

    @F.pandas_udf("lang string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return languages(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~_held_out() & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", _held_out().alias("held_out"), predicted(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def in_wanted_language(docs: DataFrame, languages: Sequence[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose predicted language is one of ``languages`` (None: any) with at least ``least_score``.

    The model learns from the rows that have a language.  If none has, predictions are impossible and every text with a
    letter stays.  Texts that are null or have no letter always go.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", "lang")
    model = fit(numbered)
    readable = docs.where(F.rlike("text", F.lit(r"\p{L}")))
    if not model.families:
        return readable
    found = predicted(model, F.col("text"))
    wanted = found["score"] >= least_score
    return readable.where(wanted if languages is None else wanted & found["lang"].isin(list(languages)))
