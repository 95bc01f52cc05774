"""An export folder whose content is replaced by publishing a new version.

Layout: ``versions/<time>-<token>/`` holds each published copy and ``log/`` is an append-only Parquet
table of (published_at, data_path, fmt).  Readers take the newest logged version, so publishing
replaces the export for every reader while nothing is ever deleted, and a publish interrupted before
its log row leaves the previous version in place.

Readers that know nothing of this layout open the export by a table name of the session's catalogue, whose location
follows the newest version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .current_table import read_if_present

LOG_SCHEMA = T.StructType(
    [
        T.StructField("published_at", T.LongType(), False),
        T.StructField("data_path", T.StringType(), False),
        T.StructField("fmt", T.StringType(), False),
    ]
)


class VersionedExport:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(self, df: DataFrame, fmt: str = "parquet", table: str | None = None) -> DataFrame:
        """Write ``df`` as the new current version, point ``table`` to it if given, and return the stored copy."""
        stamp = time.time_ns()
        data_path = f"{self.path}/versions/{stamp:020d}-{uuid.uuid4().hex[:8]}"
        df.write.format(fmt).mode("errorifexists").save(data_path)
        entry = self.spark.range(1).select(
            F.lit(stamp).cast("long").alias("published_at"), F.lit(data_path).alias("data_path"), F.lit(fmt).alias("fmt")
        )
        entry.write.mode("append").parquet(f"{self.path}/log")
        if table:
            self._point(table, data_path, fmt, df.schema)
        return self.spark.read.format(fmt).schema(df.schema).load(data_path)

    def _point(self, table: str, data_path: str, fmt: str, schema: T.StructType) -> None:
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(table, path=data_path, source=fmt, schema=schema)
            return
        location = data_path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")

    def latest_path(self) -> tuple[str, str] | None:
        log = read_if_present(self.spark, f"{self.path}/log", LOG_SCHEMA)
        if log is None:
            return None
        row = log.orderBy(F.desc("published_at"), F.desc("data_path")).limit(1).collect()
        return (row[0].data_path, row[0].fmt) if row else None

    def latest(self, schema: T.StructType) -> DataFrame | None:
        """The current version, or None before the first publish."""
        head = self.latest_path()
        return None if head is None else self.spark.read.format(head[1]).schema(schema).load(head[0])
