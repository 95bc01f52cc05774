"""Labels that are nearly spelt alike, joined without comparing every pair.

If few edits turn one text into another, cutting the second into one piece more than there are edits leaves a piece that
none of them touches.  The first text holds that piece at nearly the same place.  So labels are joined on short pieces,
and only those that share one are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_labels(labels: DataFrame, known: DataFrame) -> DataFrame:
    """``label, known, distance``: pairs whose edit distance is at most a fifth of the longer text's length.

    Both tables hold ``label`` and ``folded``, the form that is compared; empty forms match nothing.
    """
    # For a known text of length n, the other one has at most n / 4 characters more, hence at most n / 4 edits.
    length = F.char_length("folded")
    edits = F.floor(length / 4).cast("int")
    numbered = F.sequence(F.lit(0), F.col("edits"))
    cut = lambda i: F.floor(i * F.col("length") / (F.col("edits") + 1)).cast("int")
    piece = lambda i: F.struct(cut(i).alias("at"), F.substring("folded", cut(i) + 1, cut(i + 1) - cut(i)).alias("piece"))
    pieces = known.where(length > 0).select(F.col("label").alias("known"), F.col("folded").alias("known_folded"), "folded", length.alias("length"), edits.alias("edits"))
    pieces = pieces.select("known", "known_folded", "edits", F.explode(F.transform(numbered, piece)).alias("p"))
    # A piece has four characters at most.
    places = F.sequence(F.lit(0), length - 1)
    runs = F.flatten(F.transform(places, lambda at: F.transform(F.sequence(F.lit(1), F.least(F.lit(4), length - at)), lambda n: F.struct(at.alias("at"), F.substring("folded", at + 1, n).alias("piece")))))
    found = labels.where(length > 0).select("label", "folded", F.explode(runs).alias("q"))
    near = found.join(pieces, (F.col("q.piece") == F.col("p.piece")) & (F.abs(F.col("q.at") - F.col("p.at")) <= F.col("edits")))
    pairs = near.select("label", "folded", "known", "known_folded").distinct()
    measured = pairs.withColumn("distance", F.levenshtein("folded", "known_folded"))
    most = F.greatest(F.char_length("folded"), F.char_length("known_folded"))
    return measured.where(5 * F.col("distance") <= most).select("label", "known", "distance")
