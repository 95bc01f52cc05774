"""Declared schemas of the catalogue tables and a reader for a folder holding them as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AGENDA_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("item_id", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("period_code", T.StringType()),
        T.StructField("period_label", T.StringType()),
        T.StructField("topics_raw", T.StringType()),
        T.StructField("gaps_raw", T.StringType()),
        T.StructField("sectors_raw", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("decalogue", T.StringType()),
        T.StructField("capabilities", T.StringType()),
        T.StructField("driver_sectors", T.StringType()),
        T.StructField("common_questions", T.StringType()),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet_row", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)
AGENDA_COLUMNS = [f.name for f in AGENDA_SCHEMA.fields]

PUBLICATIONS_SCHEMA = T.StructType(
    [
        T.StructField("pub_id", T.LongType(), False),
        T.StructField("uri", T.StringType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("topics_literal", T.StringType()),
    ]
)
PUBLICATION_COLUMNS = [f.name for f in PUBLICATIONS_SCHEMA.fields]

STUDY_DRAFTS_SCHEMA = T.StructType([f for f in AGENDA_SCHEMA.fields if f.name in ("row_id", "unit", "title", "detail")])

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("cluster", T.StringType()),
        T.StructField("subgroup", T.IntegerType()),
    ]
)

ALIASES_SCHEMA = T.StructType(
    [T.StructField("from_label", T.StringType(), False), T.StructField("to_label", T.StringType(), False)]
)

LEGEND_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType(), False), T.StructField("label", T.StringType(), False)]
)

SCHEMAS = {
    "agenda": AGENDA_SCHEMA,
    "publications": PUBLICATIONS_SCHEMA,
    "study_drafts": STUDY_DRAFTS_SCHEMA,
    "taxonomy": TAXONOMY_SCHEMA,
    "topic_aliases": ALIASES_SCHEMA,
    "gap_legend": LEGEND_SCHEMA,
    "sector_legend": LEGEND_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared column order.

    Only the declared columns are selected, so Catalyst prunes whatever a query does not use and
    pushes its filters into the Parquet scan.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the catalogue tables stored in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
