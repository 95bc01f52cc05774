"""Streaming jobs.

Every job is started with ``available_now=True`` by default: it processes whatever has landed, then
stops, which is how a scheduled job runs; with ``available_now=False`` it keeps running on a processing
-time trigger.  Restarting with the same checkpoint folder resumes exactly where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_day
from ..operators.bridges import TopicAliases, topic_mentions
from ..sources.batch_log import BatchLog
from ..sources.tables import AGENDA_SCHEMA
from ..sources.workbooks import date_columns, decode_workbooks, split_decoded, type_cells

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
INGESTED_SCHEMA = T.StructType([*AGENDA_SCHEMA.fields, T.StructField("_path", T.StringType())])
TOPIC_COUNT_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("frequency", T.LongType())]
)
DAILY_LOAD_SCHEMA = T.StructType(
    [T.StructField("unit", T.StringType()), T.StructField("load_day", T.DateType()), T.StructField("n_rows", T.LongType())]
)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, mode: str, interval: str = "1 minute") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_workbook_ingest(
    spark: SparkSession,
    watch_dir: str,
    table_dir: str,
    checkpoint: str,
    sheet: str = "Sheet1",
    max_bytes_per_batch: int = 128 << 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest workbooks as they land in ``watch_dir``: each file is read once (the source remembers
    the files it has seen in the checkpoint), rows are appended to ``<table_dir>/agenda`` and
    unreadable workbooks to ``<table_dir>/quarantine``.

    A batch has some fixed cost and holds its rows in memory, so it is limited by the size of its workbooks, not their number.

    With a new checkpoint folder the source starts over; files that an earlier stream has ingested are then left out."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .load(watch_dir)
    )
    typed = type_cells(decode_workbooks(files, sheet, AGENDA_SCHEMA.fieldNames(), date_columns(AGENDA_SCHEMA)), AGENDA_SCHEMA)
    rows_log, bad_log = (BatchLog(spark, f"{table_dir}/{name}", checkpoint) for name in ("agenda", "quarantine"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, quarantined = split_decoded(batch, INGESTED_SCHEMA)
        rows_log.append(batch_id, _not_ingested(rows, rows_log, "_path"))
        bad_log.append(batch_id, _not_ingested(quarantined, bad_log, "path"))
        batch.unpersist()

    return _start(typed, sink, checkpoint, available_now, "append")


def _not_ingested(rows: DataFrame, log: BatchLog, path: str) -> DataFrame:
    """``rows`` without those of files that another stream has brought into the log."""
    if not log.has_other_streams():
        return rows
    ingested = log.read(rows.schema).where(F.col("stream") != log.stream)
    return rows.join(ingested.select(path).distinct(), path, "left_anti").select(*rows.columns)


def read_ingested_agenda(spark: SparkSession, table_dir: str) -> DataFrame:
    return BatchLog(spark, f"{table_dir}/agenda").read(AGENDA_SCHEMA).select(*AGENDA_SCHEMA.fieldNames())


def agenda_stream(spark: SparkSession, source_dir: str, max_files_per_batch: int = 8) -> DataFrame:
    """Agenda rows arriving as Parquet files in ``source_dir``."""
    return spark.readStream.schema(AGENDA_SCHEMA).option("maxFilesPerTrigger", max_files_per_batch).parquet(source_dir)


def _latest_counts(log: BatchLog, schema: T.StructType, keys: list[str], value: str) -> DataFrame:
    """Each key's value from the last batch that updated it."""
    rows = log.read(schema)
    return rows.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def start_topic_frequency(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, aliases, available_now: bool = True
) -> StreamingQuery:
    """Running topic mention counts: the state store keeps one count per topic, and each batch
    appends the counts it changed (update mode)."""
    mentions = topic_mentions(agenda_stream(spark, source_dir), TopicAliases(aliases), carry=())
    counts = mentions.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("frequency"))
    log = BatchLog(spark, result_dir, checkpoint)
    return _start(counts, lambda df, batch_id: log.append_alone(batch_id, df), checkpoint, available_now, "update")


def read_topic_frequency(spark: SparkSession, result_dir: str) -> DataFrame:
    return _latest_counts(BatchLog(spark, result_dir), TOPIC_COUNT_SCHEMA, ["topic"], "frequency")


def start_daily_loads_by_unit(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows per unit and UTC load day.  There is no watermark on purpose: a late row, however old, still
    updates its own day; the state holds one count per (unit, day), bounded by units x calendar days."""
    rows = agenda_stream(spark, source_dir).where(F.col("unit").isNotNull())
    counts = rows.groupBy("unit", utc_day("loaded_at").alias("load_day")).agg(F.count(F.lit(1)).alias("n_rows"))
    log = BatchLog(spark, result_dir, checkpoint)
    return _start(counts, lambda df, batch_id: log.append_alone(batch_id, df), checkpoint, available_now, "update")


def read_daily_loads_by_unit(spark: SparkSession, result_dir: str) -> DataFrame:
    return _latest_counts(BatchLog(spark, result_dir), DAILY_LOAD_SCHEMA, ["unit", "load_day"], "n_rows")
