"""How many studies every choice of unit, topic, gap and sector would give, under the other choices.

The counts come from an index instead of the agenda.  For each value on offer it holds bitmaps with a bit for every
study that has it, 32,768 studies to a bitmap.  Filters are combined by joining bitmaps of the same studies with AND and OR, so
any mix of choices is answered from the same stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_tags, strip_labels
from ..operators import bridges, selection
from ..session import new_run_dir
from ..sources.sinks import write_and_reload
from ..sources.tables import Tables
from .sql_common import GAP_MENTIONS_CTE, SECTOR_MENTIONS_CTE, TOPIC_MENTIONS_CTE

FACETS = ("unit", "topic", "gap", "sector")
DEFAULT_UNITS = ["DDE"]
DEFAULT_GAP = 3


def choice_bitmaps(agenda: DataFrame, aliases: DataFrame) -> DataFrame:
    """``facet, value, part, bits``: which studies have each value.

    Studies are numbered within the tasks that read them, which keeps bitmaps dense whatever the ids look like.
    """
    labelled = lambda facet, values: F.transform(values, lambda v: F.struct(F.lit(facet).alias("facet"), v.cast("string").alias("value")))
    none = F.array().cast("array<string>")
    values = F.concat(
        labelled("unit", F.array("unit")),
        labelled("topic", F.transform(F.coalesce(split_tags("topics_raw"), none), strip_labels)),
        labelled("gap", bridges.code_set_column("gaps_raw")),
        labelled("sector", bridges.code_set_column("sectors_raw")),
    )
    # Numbers come first: in one step with the explosion they would count values instead of studies.
    numbered = agenda.select(F.monotonically_increasing_id().alias("n"), values.alias("values"))
    exploded = numbered.select("n", F.explode("values").alias("v")).select("n", "v.facet", "v.value").where("value is not null")
    known = bridges.TopicAliases(aliases).apply(exploded, "value", "alias")
    value = F.when(F.col("facet") == "topic", F.col("alias")).otherwise(F.col("value"))
    grouped = known.groupBy("facet", value.alias("value"), F.bitmap_bucket_number("n").alias("part"))
    return grouped.agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits"))


def store_choice_index(spark: SparkSession, base_dir: str, index_dir: str) -> DataFrame:
    """Write the index of the agenda in ``base_dir`` to the new folder ``index_dir``."""
    t = Tables(spark, base_dir)
    return write_and_reload(choice_bitmaps(t.agenda, t.topic_aliases), index_dir)


def count_choices(index: DataFrame, units=None, topic: str | None = None, gap: int | None = None, sector: int | None = None) -> DataFrame:
    """``facet, value, n_studies`` from an index; see :func:`filter_choice_counts`."""
    chosen = {"topic": topic, "gap": gap, "sector": sector}
    wanted = {f: F.col("value") == F.lit(str(v)) for f, v in chosen.items() if v is not None}
    if units is not None and selection.ALL_UNITS not in (units := list(units)):
        wanted["unit"] = F.col("value").isin(units) if units else F.lit(False)
    passing = F.lit(False)
    for facet, condition in wanted.items():
        passing = passing | ((F.col("facet") == facet) & condition)
    filters = index.where(passing).groupBy("facet", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    # Each filter holds for the three other facets; studies pass if no filter is without them.
    others = F.explode(F.array_remove(F.array(*map(F.lit, FACETS)), F.col("facet"))).alias("other")
    needed = F.create_map(*[F.lit(x) for f in FACETS for x in (f, len(wanted.keys() - {f}))])
    allowed = filters.select(others, "part", "bits").groupBy("other", "part")
    allowed = allowed.agg(F.bitmap_and_agg("bits").alias("allowed"), F.count(F.lit(1)).alias("n"))
    allowed = allowed.where(F.col("n") == F.element_at(needed, F.col("other"))).select(F.col("other").alias("facet"), "part", "allowed")
    free = [f for f in FACETS if not wanted.keys() - {f}]
    limited = index.where(~F.col("facet").isin(free)).join(allowed, ["facet", "part"])
    both = limited.select("facet", "value", "part", F.explode(F.array("bits", "allowed")).alias("bits"))
    left = both.groupBy("facet", "value", "part").agg(F.bitmap_and_agg("bits").alias("bits"))
    counted = left.unionByName(index.where(F.col("facet").isin(free)))
    return counted.groupBy("facet", "value").agg(F.sum(F.bitmap_count("bits")).alias("n_studies")).where("n_studies > 0")


def filter_choice_counts(
    spark: SparkSession,
    base_dir: str,
    units=DEFAULT_UNITS,
    topic: str | None = None,
    gap: int | None = DEFAULT_GAP,
    sector: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """For every unit, topic, gap and sector, the studies that have it and pass the filters of the three other kinds.

    ``facet, value, n_studies``; a facet's own filter is ignored, so that the counts show what another choice would
    give.  ``index_dir`` names an index written by :func:`store_choice_index`; without it one is built for this call.
    """
    index = spark.read.parquet(index_dir) if index_dir else store_choice_index(spark, base_dir, new_run_dir(spark, "choice-index"))
    return count_choices(index, units, topic, gap, sector)


FILTER_CHOICE_COUNTS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}, {GAP_MENTIONS_CTE}, {SECTOR_MENTIONS_CTE},
in_unit AS (SELECT row_id FROM agenda WHERE unit = 'DDE'),
in_gap AS (SELECT DISTINCT row_id FROM gap_mentions WHERE gap = 3)
SELECT 'unit' AS facet, unit AS value, count(DISTINCT row_id) AS n_studies FROM agenda SEMI JOIN in_gap USING (row_id) WHERE unit IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'topic', topic, count(DISTINCT row_id) FROM topic_mentions SEMI JOIN in_unit USING (row_id) SEMI JOIN in_gap USING (row_id) WHERE topic IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gap', CAST(gap AS VARCHAR), count(DISTINCT row_id) FROM gap_mentions SEMI JOIN in_unit USING (row_id) GROUP BY ALL
UNION ALL SELECT 'sector', CAST(sector AS VARCHAR), count(DISTINCT row_id) FROM sector_mentions SEMI JOIN in_unit USING (row_id) SEMI JOIN in_gap USING (row_id) GROUP BY ALL
"""
