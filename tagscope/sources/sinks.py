"""Writing result tables.

Writers never delete anything by default (``mode="errorifexists"``); a job replaces an earlier export
only when its caller passes ``mode="overwrite"`` for a folder that job owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import shuffles_removed
from .versioned import VersionedExport

FORMATS = ("parquet", "json")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    df.write.format(fmt).mode(mode).save(path)
    return path


def read_written(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with the schema of the frame that produced it."""
    return spark.read.format(fmt).schema(like.schema).load(path)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Materialise ``df`` as a table and continue from the stored copy (this also cuts the lineage)."""
    with shuffles_removed(df.sparkSession):
        write_table(df, path, fmt, mode)
    return read_written(df.sparkSession, path, df, fmt)


def write_graph(nodes: DataFrame, edges: DataFrame, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Publish the node and edge tables of a graph under ``path/nodes`` and ``path/edges``.

    Each call publishes a new version that replaces the previous one for readers (see
    :class:`tagscope.sources.versioned.VersionedExport`); returns the stored copies.
    """
    spark = nodes.sparkSession
    stored_nodes = VersionedExport(spark, f"{path}/nodes").publish(nodes, fmt)
    stored_edges = VersionedExport(spark, f"{path}/edges").publish(edges, fmt)
    return stored_nodes, stored_edges
