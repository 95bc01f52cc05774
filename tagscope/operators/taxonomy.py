"""Topic taxonomy: validation and attaching clusters to topics.

A topic listed more than once cannot be attached without multiplying rows, so validation keeps only
topics that occur in exactly one taxonomy row and sends every row of a repeated topic to quarantine.
Topics are compared exactly: nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATED_TOPIC = "repeated topic"


def validate_taxonomy(taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, quarantined)``.

    ``valid`` has one row per topic listed once (``topic, cluster, subgroup``); ``quarantined`` holds
    every row of a repeated topic with ``reason``.  Together they are all taxonomy rows.
    """
    grouped = taxonomy.groupBy("topic").agg(
        F.count(F.lit(1)).alias("_n"),
        F.any_value("cluster").alias("cluster"),
        F.any_value("subgroup").alias("subgroup"),
    )
    valid = grouped.where(F.col("_n") == 1).select("topic", "cluster", "subgroup")
    repeated = grouped.where(F.col("_n") > 1).select("topic")
    quarantined = taxonomy.join(repeated, "topic", "left_semi").withColumn("reason", F.lit(REPEATED_TOPIC))
    return valid, quarantined


def valid_taxonomy(taxonomy: DataFrame) -> DataFrame:
    return validate_taxonomy(taxonomy)[0]


def attach_taxonomy(df: DataFrame, valid: DataFrame, key: str = "topic") -> DataFrame:
    """Left-join cluster and subgroup by exact topic; a validated taxonomy never multiplies rows.

    The taxonomy is a fixed-size dimension, so the planner broadcasts it by its size threshold; if it
    ever outgrew that threshold the same plan would run as a sort-merge join.
    """
    return df.join(valid.withColumnRenamed("topic", key), key, "left")
