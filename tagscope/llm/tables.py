"""Helpers shared by the corpus operators: reading, storing intermediate tables, and running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir, shuffles_removed

# Blanks that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage: what follows survives lost executors without recomputing ``df``, and row
    numbers given before the write stay fixed.  The shuffle files of the write are not needed after it, so
    Spark removes them at once rather than when the driver next collects its garbage.  Stored texts stay until the
    job ends, so they are written with zstd, which makes them about a third smaller than Spark's default does.
    """
    path = new_run_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, to be handed to Python 1000 rows at a time from now on in this session.

    Texts can be long, and a worker holds a whole batch at once.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def bucket_count(rows: int) -> int:
    """Buckets for :func:`running_start`: they grow with the table, so that each holds a bounded share."""
    return 256 + rows // 50_000


def running_start(
    df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[Column], amount: Column, name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the earlier rows of the same group.

    Rows are ordered by ``bucket``, then by ``order``.  A group of any size is spread over its buckets: each
    bucket adds up its own rows, and one total per bucket gives where it starts.  ``group`` columns must not
    be null, and ``df`` should be a stored table, as it is read twice.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_amount", amount)
    before = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_before", F.coalesce(F.sum("_amount").over(before), F.lit(0)))
    totals = rows.groupBy(*group, "_bucket").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*group, "_bucket"])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_before")).cast("long").alias(name))


def number_rows(docs: DataFrame) -> DataFrame:
    """``row, doc``: every row of ``docs`` with a number of its own, stored so that the numbers stay.

    Decisions about documents name these numbers, so null or repeated ids can't confuse them.
    """
    return store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def keep_rows(numbered: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of ``numbered`` whose row number is a ``doc_id`` of ``kept``, with all their columns."""
    return numbered.join(kept.select("doc_id"), F.col("row") == F.col("doc_id"), "left_semi").select("doc.*")
