"""How topic counts of the current agenda rose and fell, kept up to date with every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_day
from ..operators import bridges
from ..session import new_run_dir
from ..sources.current_table import CurrentTable
from ..sources.tables import Tables
from .sql_common import topic_mentions_cte

REVISION_COLUMNS = ["item_id", "row_id", "loaded_at", "topics_raw"]
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("change", T.LongType()),
    ]
)


def label_changes(revisions: DataFrame) -> DataFrame:
    """``bucket, label, day, change``: mentions that came with a revision, less those that went with the one before it.

    A study's mentions count from the day of a revision until that of the next.  Rows without an ``item_id`` stay.
    """
    study = [F.col("item_id"), F.when(F.col("item_id").isNull(), F.col("row_id"))]
    following = F.lead("loaded_at").over(Window.partitionBy(*study).orderBy("loaded_at", "row_id"))
    valid = revisions.select("bucket", "row_id", "topics_raw", utc_day("loaded_at").alias("since"), utc_day(following).alias("until"))
    valid = valid.where("topics_raw is not null and (until is null or since < until)")
    mentions = bridges.topic_mentions(valid, carry=("bucket", "since", "until"))
    turns = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))
    turned = mentions.select("bucket", F.col("topic").alias("label"), F.explode(turns).alias("turn")).where("turn.day is not null")
    return turned.groupBy("bucket", "label", F.col("turn.day").alias("day")).agg(F.sum("turn.n").alias("change")).where("change <> 0")


def merge_topic_history(spark: SparkSession, loads: DataFrame, table_dir: str) -> CurrentTable:
    """Add agenda rows to the stored revisions and renew the counts of the studies' buckets that they touch.

    Loads may come in any order and more than once: a row already stored changes nothing.
    """
    table = CurrentTable(spark, table_dir, summarise=label_changes)
    key = F.coalesce("item_id", F.concat(F.lit("row "), F.col("row_id")))
    table.merge(loads.select(*REVISION_COLUMNS), key, lambda rows: rows.dropDuplicates(["row_id"]))
    return table


def topic_frequency_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each topic's mentions in the current agenda at the end of every UTC day on which they changed.

    ``topic, day, frequency, change``.  The agenda is merged into the table at ``table_dir``; the counts stored there are
    all that is read afterwards.  Aliases apply when reading, so a new alias also holds for the past.
    """
    t = Tables(spark, base_dir)
    table = merge_topic_history(spark, t.agenda, table_dir or new_run_dir(spark, "topic-history"))
    labelled = bridges.TopicAliases(t.topic_aliases).apply(table.read_summaries(CHANGES_SCHEMA), "label", "topic")
    changes = labelled.groupBy("topic", "day").agg(F.sum("change").alias("change")).where("change <> 0")
    until_now = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("topic", "day", F.sum("change").over(until_now).alias("frequency"), "change")


# The state at the end of every day is built anew from all rows loaded until then.
TOPIC_FREQUENCY_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM agenda),
slim AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day FROM agenda),
{topic_mentions_cte("agenda")},
states AS (
  SELECT d.day, s.row_id,
         row_number() OVER (PARTITION BY d.day, coalesce(s.item_id, 'row ' || s.row_id) ORDER BY s.loaded_at DESC, s.row_id DESC) AS nth
  FROM days d JOIN slim s ON s.load_day <= d.day
),
per_row AS (SELECT row_id, topic, count(*) AS n FROM topic_mentions WHERE topic IS NOT NULL GROUP BY ALL),
counts AS (SELECT s.day, m.topic, sum(m.n) AS n FROM states s JOIN per_row m USING (row_id) WHERE s.nth = 1 GROUP BY ALL),
every_day AS (SELECT d.day, t.topic FROM days d, (SELECT DISTINCT topic FROM counts) t),
filled AS (SELECT e.topic, e.day, coalesce(c.n, 0) AS frequency FROM every_day e LEFT JOIN counts c USING (day, topic)),
compared AS (SELECT *, frequency - coalesce(lag(frequency) OVER (PARTITION BY topic ORDER BY day), 0) AS change FROM filled)
SELECT topic, day, CAST(frequency AS BIGINT) AS frequency, CAST(change AS BIGINT) AS change FROM compared WHERE change <> 0
"""
