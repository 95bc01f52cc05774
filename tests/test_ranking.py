"""The distributed whole-table rank equals a plain row_number, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagscope.operators.ranking import global_rank


@pytest.mark.parametrize("parts", [1, 7])
def test_global_rank_matches_row_number(spark, parts):
    # Made-up frequencies with many ties, spread over several partitions.
    df = spark.range(500).select(F.col("id").cast("string").alias("label"), (F.col("id") % 13).alias("frequency"))
    df = df.repartition(parts)
    order = [F.desc("frequency"), F.asc("label")]
    got = {r.label: r.rank for r in global_rank(df, order).collect()}
    expected = {r.label: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == expected


def test_global_rank_of_empty_table(spark):
    df = spark.range(0).select(F.col("id").cast("string").alias("label"))
    assert global_rank(df, [F.asc("label")]).count() == 0
