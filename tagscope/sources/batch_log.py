"""An append-only table written one micro-batch at a time, safe against replays.

Each batch is written to its own folder ``data/batch_id=<n>/attempt=<token>`` and then recorded in an
append-only ``log``.  A batch already in the log is skipped, so a micro-batch replayed after a restart
adds nothing twice; an attempt interrupted before its log entry is never read.  Nothing is deleted.

Batches are numbered by their stream, which counts from 0 again if it is given a new checkpoint folder.  So each
entry also names its stream, and a batch only counts as a replay of the same stream's.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .current_table import read_if_present

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("stream", T.StringType()),
    ]
)


class BatchLog:
    """``stream`` names who appends: the folder of a stream's checkpoint."""

    def __init__(self, spark: SparkSession, path: str, stream: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stream = stream.rstrip("/")

    def committed(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/log", LOG_SCHEMA)

    def has(self, batch_id: int) -> bool:
        log = self.committed()
        return log is not None and not log.where((F.col("batch_id") == batch_id) & (F.col("stream") == self.stream)).isEmpty()

    def has_other_streams(self) -> bool:
        log = self.committed()
        return log is not None and not log.where(F.col("stream") != self.stream).isEmpty()

    def append_alone(self, batch_id: int, df: DataFrame) -> bool:
        """As :meth:`append`, for results that build on each other: raises if another stream has written here."""
        if self.has_other_streams():
            raise RuntimeError(f"{self.path} holds the results of a stream with another checkpoint folder; start a new result folder")
        return self.append(batch_id, df)

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Write one batch unless it is already recorded; True when it was written now."""
        if self.has(batch_id):
            return False
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{self.path}/data/batch_id={batch_id}/attempt={attempt}")
        values = [F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"), F.lit(self.stream).alias("stream")]
        entry = self.spark.range(1).select(*values)
        entry.write.mode("append").parquet(f"{self.path}/log")
        return True

    def read(self, schema: T.StructType) -> DataFrame:
        """All committed rows, with their ``batch_id`` and ``stream``."""
        full = T.StructType([*schema.fields, *LOG_SCHEMA.fields[:2]])
        log = self.committed()
        data = None if log is None else read_if_present(self.spark, f"{self.path}/data", full)
        if log is None or data is None:
            return self.spark.createDataFrame([], T.StructType([*schema.fields, LOG_SCHEMA["batch_id"], LOG_SCHEMA["stream"]]))
        return data.join(log, ["batch_id", "attempt"]).drop("attempt")
