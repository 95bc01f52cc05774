"""Topic jobs: frequencies, taxonomy enrichment, rankings and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_whitespace, fold_accents
from ..operators import bridges, frequency, ranking, selection, taxonomy
from ..operators.spelling import similar_labels
from ..session import checkpoint_dir, new_run_dir
from ..sources.sinks import write_and_reload, write_table
from ..sources.tables import Tables
from .sql_common import TOPIC_MENTIONS_CTE, WS_CLASS, strip_sql



def by_frequency():
    """Frequency descending, then topic ascending in binary order."""
    return [F.desc("frequency"), F.asc("topic")]


def _mentions(t: Tables, units=None, carry=("unit", "item_id")) -> DataFrame:
    return bridges.topic_mentions(t.agenda, t.topic_aliases, units, carry)


def topic_frequency_table(t: Tables, units=None) -> DataFrame:
    """Mentions per non-null topic with cluster and subgroup of the validated taxonomy."""
    freq = frequency.mention_frequency(_mentions(t, units, carry=()), "topic")
    return taxonomy.attach_taxonomy(freq, taxonomy.valid_taxonomy(t.taxonomy))


def topic_cluster_frequency(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Which topics do the selected units work on most, and in which cluster?

    scan (unit filter pushed into Parquet) -> split/strip/alias in one projection -> partial count ->
    one shuffle -> final count -> taxonomy join (broadcast) -> distributed rank over one row per topic.
    """
    freq = topic_frequency_table(Tables(spark, base_dir), units)
    return ranking.global_rank(freq, by_frequency()).select("topic", "frequency", "cluster", "subgroup", "rank")


TOPIC_CLUSTER_FREQUENCY_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT topic, count(*) AS frequency FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic)
SELECT f.topic, f.frequency, v.cluster, v.subgroup,
       CAST(row_number() OVER (ORDER BY f.frequency DESC, f.topic) AS INTEGER) AS rank
FROM freq f LEFT JOIN valid_taxonomy v ON f.topic = v.topic
"""


def load_taxonomy(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the taxonomy: write the quarantined rows of repeated topics and the validated table."""
    valid, quarantined = taxonomy.validate_taxonomy(Tables(spark, base_dir).taxonomy)
    out_dir = out_dir or new_run_dir(spark, "taxonomy")
    write_table(quarantined, f"{out_dir}/quarantine")
    return write_and_reload(valid, f"{out_dir}/taxonomy")


LOAD_TAXONOMY_SQL = f"WITH {TOPIC_MENTIONS_CTE} SELECT topic, cluster, subgroup FROM valid_taxonomy"


def attach_clusters(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Every topic mention (null topics included) with its cluster and subgroup."""
    t = Tables(spark, base_dir)
    mentions = _mentions(t, units, carry=("unit",))
    out = taxonomy.attach_taxonomy(mentions, taxonomy.valid_taxonomy(t.taxonomy))
    return out.select("row_id", "pos", "topic", "unit", "cluster", "subgroup")


ATTACH_CLUSTERS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT m.row_id, CAST(m.pos AS INTEGER) AS pos, m.topic, m.unit, v.cluster, v.subgroup
FROM topic_mentions m LEFT JOIN valid_taxonomy v ON m.topic = v.topic
"""


def cluster_series(spark: SparkSession, base_dir: str, units=None, cluster: str | None = None) -> DataFrame:
    """Each cluster's topic points for plotting: subgroup, frequency, cluster and point numbers."""
    freq = topic_frequency_table(Tables(spark, base_dir), units).where(F.col("cluster").isNotNull())
    if cluster is not None:
        freq = freq.where(F.col("cluster") == F.lit(cluster))
    checkpoint_dir(spark)
    freq = freq.checkpoint()
    cluster_numbers = ranking.positions(freq, "cluster", name="cluster_no")
    numbered = freq.join(cluster_numbers, "cluster")
    numbered = ranking.with_rank(numbered, [F.asc("topic")], partition=["cluster"], name="point_no")
    return numbered.select("cluster", "topic", "subgroup", "frequency", "cluster_no", "point_no")


CLUSTER_SERIES_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT topic, count(*) AS frequency FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic)
SELECT v.cluster, f.topic, v.subgroup, f.frequency,
       CAST(dense_rank() OVER (ORDER BY v.cluster) AS INTEGER) AS cluster_no,
       CAST(row_number() OVER (PARTITION BY v.cluster ORDER BY f.topic) AS INTEGER) AS point_no
FROM freq f JOIN valid_taxonomy v ON f.topic = v.topic WHERE v.cluster IS NOT NULL
"""


def topic_captions(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Hover caption of each plotted topic point."""
    series = topic_frequency_table(Tables(spark, base_dir), units).where(F.col("cluster").isNotNull())
    caption = F.concat(F.lit("Subject: "), F.col("topic"), F.lit("<br>Publicaciones: "), F.col("frequency").cast("string"))
    return series.select("topic", caption.alias("caption"))


TOPIC_CAPTIONS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT topic, count(*) AS frequency FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic)
SELECT f.topic, 'Subject: ' || f.topic || '<br>Publicaciones: ' || CAST(f.frequency AS VARCHAR) AS caption
FROM freq f JOIN valid_taxonomy v ON f.topic = v.topic WHERE v.cluster IS NOT NULL
"""


def list_clusters(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Distinct clusters among the selection's topics, numbered, a null (unclassified) last."""
    return ranking.positions(topic_frequency_table(Tables(spark, base_dir), units), "cluster")


LIST_CLUSTERS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT DISTINCT topic FROM topic_mentions WHERE topic IS NOT NULL)
SELECT cluster, CAST(row_number() OVER (ORDER BY cluster ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT v.cluster FROM freq f LEFT JOIN valid_taxonomy v ON f.topic = v.topic)
"""


def distinct_topic_count(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    mentions = _mentions(Tables(spark, base_dir), units, carry=())
    return mentions.agg(F.count_distinct("topic").alias("n_topics"))


DISTINCT_TOPIC_COUNT_SQL = f"WITH {TOPIC_MENTIONS_CTE} SELECT count(DISTINCT topic) AS n_topics FROM topic_mentions"


def count_by_topic_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions carrying a study id per topic over the whole agenda (no selection)."""
    return frequency.item_count(_mentions(Tables(spark, base_dir)), "topic")


COUNT_BY_TOPIC_GLOBAL_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT topic, count(item_id) AS n_items FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic
"""


def topic_unit_frequency_table(t: Tables, units=None) -> DataFrame:
    return frequency.mention_frequency(_mentions(t, units, carry=("unit",)), ["topic", "unit"])


def topic_unit_frequency(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Mentions per (topic, unit), unclassified topics included."""
    return topic_unit_frequency_table(Tables(spark, base_dir), units)


TOPIC_UNIT_FREQUENCY_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT topic, unit, count(*) AS frequency FROM topic_mentions
WHERE topic IS NOT NULL AND unit IS NOT NULL GROUP BY topic, unit
"""


def modal_topic_table(t: Tables, units=None) -> DataFrame:
    freq = frequency.mention_frequency(_mentions(t, units, carry=()), "topic")
    return ranking.modal(freq, "topic")


def modal_topic(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """The most mentioned topic (ties to the least name); the default for topic drill-down."""
    return modal_topic_table(Tables(spark, base_dir), units)


MODAL_TOPIC_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT topic, count(*) AS frequency FROM topic_mentions WHERE topic IS NOT NULL
GROUP BY topic ORDER BY frequency DESC, topic LIMIT 1
"""


def items_by_topic(spark: SparkSession, base_dir: str, units=None, topic: str | None = None) -> DataFrame:
    """Studies behind a topic's count, one row per mention; defaults to the modal topic."""
    t = Tables(spark, base_dir)
    carry = ("title", "detail", "period_label", "unit")
    mentions = _mentions(t, units, carry=carry)
    wanted = F.lit(topic) if topic is not None else modal_topic_table(t, units).select("topic").scalar()
    out = mentions.where(F.col("topic") == wanted)
    return out.select("row_id", "pos", "title", "detail", "topic", "period_label", "unit")


ITEMS_BY_TOPIC_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
modal AS (SELECT topic FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1)
SELECT row_id, CAST(pos AS INTEGER) AS pos, title, detail, m.topic, period_label, unit
FROM topic_mentions m JOIN modal USING (topic)
"""


def top_topics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Answer 'what are the k main topics of the studies?' over the whole agenda."""
    freq = frequency.mention_frequency(_mentions(Tables(spark, base_dir), carry=()), "topic")
    return ranking.top_k(freq, by_frequency(), k).select("topic", "frequency", "rank")


TOP_TOPICS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT topic, count(*) AS frequency FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic)
SELECT * FROM (SELECT topic, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, topic) AS INTEGER) AS rank FROM freq)
WHERE rank <= 10
"""


def top_topics_by_unit(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each unit's k most mentioned topics."""
    freq = topic_unit_frequency_table(Tables(spark, base_dir))
    top = ranking.top_k_per_group(freq, ["unit"], by_frequency(), k)
    return top.select("unit", "topic", "frequency", "rank")


TOP_TOPICS_BY_UNIT_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT topic, unit, count(*) AS frequency FROM topic_mentions
         WHERE topic IS NOT NULL AND unit IS NOT NULL GROUP BY topic, unit)
SELECT * FROM (SELECT unit, topic, frequency,
  CAST(row_number() OVER (PARTITION BY unit ORDER BY frequency DESC, topic) AS INTEGER) AS rank FROM freq)
WHERE rank <= 5
"""


def top_topics_by_period(spark: SparkSession, base_dir: str, k: int = 15, units=None) -> DataFrame:
    """Top k topics of each period by mentions carrying a study id."""
    mentions = _mentions(Tables(spark, base_dir), units, carry=("period_code", "item_id"))
    counts = frequency.item_count(mentions, ["period_code", "topic"])
    top = ranking.top_k_per_group(counts, ["period_code"], [F.desc("n_items"), F.asc("topic")], k)
    return top.select("period_code", "topic", "n_items", "rank")


TOP_TOPICS_BY_PERIOD_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
c AS (SELECT period_code, topic, count(item_id) AS n_items FROM topic_mentions
      WHERE topic IS NOT NULL AND period_code IS NOT NULL GROUP BY period_code, topic)
SELECT * FROM (SELECT period_code, topic, n_items,
  CAST(row_number() OVER (PARTITION BY period_code ORDER BY n_items DESC, topic) AS INTEGER) AS rank FROM c)
WHERE rank <= 15
"""


def topic_rank_slice(spark: SparkSession, base_dir: str, start: int = 0, stop: int = 25, units=None) -> DataFrame:
    """Per-unit breakdown of the topics ranked ``start < rank <= stop`` by total mentions."""
    checkpoint_dir(spark)
    freq = topic_unit_frequency_table(Tables(spark, base_dir), units).checkpoint()
    totals = freq.groupBy("topic").agg(F.sum("frequency").alias("total"))
    ranked = ranking.global_rank(totals, [F.desc("total"), F.asc("topic")])
    chosen = ranked.where((F.col("rank") > start) & (F.col("rank") <= stop))
    return freq.join(chosen, "topic").select("topic", "unit", "frequency", "total", "rank")


TOPIC_RANK_SLICE_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT topic, unit, count(*) AS frequency FROM topic_mentions
         WHERE topic IS NOT NULL AND unit IS NOT NULL GROUP BY topic, unit),
tot AS (SELECT topic, sum(frequency)::BIGINT AS total,
        CAST(row_number() OVER (ORDER BY sum(frequency) DESC, topic) AS INTEGER) AS rank FROM freq GROUP BY topic)
SELECT f.topic, f.unit, f.frequency, t.total, t.rank FROM freq f JOIN tot t USING (topic)
WHERE t.rank > 0 AND t.rank <= 25
"""


def cluster_frequency_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's mix of clusters: mentions per (unit, cluster) and share within the unit."""
    t = Tables(spark, base_dir)
    mentions = _mentions(t, carry=("unit",)).where(F.col("unit").isNotNull() & F.col("topic").isNotNull())
    attached = taxonomy.attach_taxonomy(mentions, taxonomy.valid_taxonomy(t.taxonomy))
    counts = attached.groupBy("unit", "cluster").agg(F.count(F.lit(1)).alias("frequency"))
    return frequency.share_within(counts, "frequency", ["unit"]).select("unit", "cluster", "frequency", "share")


CLUSTER_FREQUENCY_BY_UNIT_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
c AS (SELECT m.unit, v.cluster, count(*) AS frequency FROM topic_mentions m
      LEFT JOIN valid_taxonomy v ON m.topic = v.topic
      WHERE m.unit IS NOT NULL AND m.topic IS NOT NULL GROUP BY m.unit, v.cluster)
SELECT unit, cluster, frequency, frequency / sum(frequency) OVER (PARTITION BY unit) AS share FROM c
"""


def topic_study_count(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Per topic: mentions, distinct studies (rows) and distinct study ids."""
    mentions = _mentions(Tables(spark, base_dir), units, carry=("item_id",))
    return frequency.mentions_and_studies(mentions, "topic").select("topic", "frequency", "n_studies", "n_item_ids")


TOPIC_STUDY_COUNT_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT topic, count(*) AS frequency, count(DISTINCT row_id) AS n_studies, count(DISTINCT item_id) AS n_item_ids
FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic
"""


def topic_frequency_by_period(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Mentions per (period_code, topic)."""
    mentions = _mentions(Tables(spark, base_dir), units, carry=("period_code",))
    return frequency.mention_frequency(mentions, ["period_code", "topic"])


TOPIC_FREQUENCY_BY_PERIOD_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT period_code, topic, count(*) AS frequency FROM topic_mentions
WHERE topic IS NOT NULL AND period_code IS NOT NULL GROUP BY period_code, topic
"""


def topic_period_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and period ('P' + number, in numeric order): mentions, previous period's, change.

    The topic x period grid is generated per topic from the list of periods (a scalar subquery), so no
    cross join is planned; missing cells count 0.
    """
    checkpoint_dir(spark)
    freq = topic_frequency_by_period(spark, base_dir).where(F.col("period_code").rlike("^P[0-9]+$")).checkpoint()
    periods = freq.select(
        F.sort_array(
            F.collect_set(F.struct(F.substring("period_code", 2, 64).cast("decimal(38,0)").alias("n"), "period_code"))
        )
    ).scalar()
    topics = freq.select("topic").distinct()
    grid = topics.select("topic", F.posexplode(periods).alias("period_no", "_p")).select(
        "topic", "period_no", F.col("_p.period_code").alias("period_code")
    )
    filled = grid.join(freq, ["topic", "period_code"], "left").withColumn(
        "frequency", F.coalesce(F.col("frequency"), F.lit(0).cast("bigint"))
    )
    prev = F.lag("frequency").over(Window.partitionBy("topic").orderBy("period_no"))
    out = filled.withColumn("previous_frequency", prev).withColumn(
        "change", F.col("frequency") - F.col("previous_frequency")
    )
    return out.select("topic", "period_code", "frequency", "previous_frequency", "change")


TOPIC_PERIOD_CHANGE_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
freq AS (SELECT period_code, topic, count(*) AS frequency FROM topic_mentions
         WHERE topic IS NOT NULL AND regexp_full_match(period_code, 'P[0-9]+') GROUP BY period_code, topic),
periods AS (SELECT DISTINCT period_code, CAST(substr(period_code, 2) AS HUGEINT) AS n FROM freq),
grid AS (SELECT t.topic, p.period_code, p.n FROM (SELECT DISTINCT topic FROM freq) t, periods p),
filled AS (SELECT g.topic, g.period_code, g.n, coalesce(f.frequency, 0) AS frequency
           FROM grid g LEFT JOIN freq f USING (topic, period_code))
SELECT topic, period_code, frequency,
       lag(frequency) OVER (PARTITION BY topic ORDER BY n) AS previous_frequency,
       frequency - lag(frequency) OVER (PARTITION BY topic ORDER BY n) AS change
FROM filled
"""


def unclassified_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentioned topics with no validated taxonomy row of exactly the same text, with mention counts."""
    t = Tables(spark, base_dir)
    freq = frequency.mention_frequency(_mentions(t, carry=()), "topic")
    return freq.join(taxonomy.valid_taxonomy(t.taxonomy), "topic", "left_anti").select("topic", "frequency")


UNCLASSIFIED_TOPICS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT topic, count(*) AS frequency FROM topic_mentions
WHERE topic IS NOT NULL AND topic NOT IN (SELECT topic FROM valid_taxonomy) GROUP BY topic
"""


def propose_topic_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each misspelt topic the taxonomy topic it most likely means: ``from_label, to_label, distance, frequency``.

    Labels are compared without case, accents and extra blanks, and at most one character in five may differ.  The
    nearest topic wins, then the least label.  Topics that the taxonomy lists more than once are not misspelt.
    """
    checkpoint_dir(spark)
    listed = Tables(spark, base_dir).taxonomy
    unknown = unclassified_topics(spark, base_dir).join(listed, "topic", "left_anti").checkpoint()
    folded = lambda df: df.select(F.col("topic").alias("label"), collapse_whitespace(fold_accents("topic")).alias("folded"))
    pairs = similar_labels(folded(unknown), folded(taxonomy.valid_taxonomy(listed)))
    best = pairs.groupBy(F.col("label").alias("topic")).agg(F.min(F.struct("distance", "known")).alias("best"))
    return best.join(unknown, "topic").select(F.col("topic").alias("from_label"), F.col("best.known").alias("to_label"), "best.distance", "frequency")


PROPOSE_TOPIC_ALIASES_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
folded AS (
  SELECT topic, trim(regexp_replace(strip_accents(lower(topic)), '{WS_CLASS}+', ' ', 'g'), ' ') AS folded, frequency, known
  FROM (SELECT topic, count(*) AS frequency, false AS known FROM topic_mentions
        WHERE topic IS NOT NULL AND topic NOT IN (SELECT topic FROM taxonomy) GROUP BY topic
        UNION ALL SELECT topic, 0, true FROM valid_taxonomy)
),
pairs AS (
  SELECT a.topic AS from_label, b.topic AS to_label, levenshtein(a.folded, b.folded) AS distance, a.frequency
  FROM folded a JOIN folded b ON NOT a.known AND b.known AND a.folded <> ''
  WHERE 5 * levenshtein(a.folded, b.folded) <= greatest(length(a.folded), length(b.folded))
)
SELECT from_label, to_label, CAST(distance AS INTEGER) AS distance, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY from_label ORDER BY distance, to_label) AS nth FROM pairs) WHERE nth = 1
"""


def unused_taxonomy_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated taxonomy topics that no study mentions."""
    t = Tables(spark, base_dir)
    mentioned = _mentions(t, carry=()).where(F.col("topic").isNotNull()).select("topic").distinct()
    return taxonomy.valid_taxonomy(t.taxonomy).join(mentioned, "topic", "left_anti")


UNUSED_TAXONOMY_TOPICS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE}
SELECT topic, cluster, subgroup FROM valid_taxonomy
WHERE topic NOT IN (SELECT topic FROM topic_mentions WHERE topic IS NOT NULL)
"""


def topic_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic labels that differ only in case, accents or blanks, grouped by their folded form."""
    freq = frequency.mention_frequency(_mentions(Tables(spark, base_dir), carry=()), "topic")
    folded = freq.withColumn("folded", collapse_whitespace(fold_accents("topic")))
    n_variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    out = folded.withColumn("_n", n_variants).where(F.col("_n") > 1)
    return out.select("folded", F.col("topic").alias("variant"), "frequency")


TOPIC_LABEL_VARIANTS_SQL = f"""
WITH {TOPIC_MENTIONS_CTE},
f AS (SELECT topic, count(*) AS frequency FROM topic_mentions WHERE topic IS NOT NULL GROUP BY topic),
v AS (SELECT trim(regexp_replace(strip_accents(lower(topic)), '{WS_CLASS}+', ' ', 'g'), ' ') AS folded,
             topic AS variant, frequency FROM f)
SELECT folded, variant, frequency FROM v
WHERE folded IN (SELECT folded FROM v GROUP BY folded HAVING count(*) > 1)
"""


def keyword_frequency(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Keyword mentions (stripped, non-empty tokens) and the number of studies naming each keyword."""
    agenda = selection.filter_units(Tables(spark, base_dir).agenda, units)
    mentions = bridges.keyword_mentions(agenda)
    per_row = mentions.groupBy("keyword", "row_id").agg(F.count(F.lit(1)).alias("_m"))
    return per_row.groupBy("keyword").agg(F.sum("_m").alias("frequency"), F.count(F.lit(1)).alias("n_studies"))


KEYWORD_FREQUENCY_SQL = f"""
WITH k AS (
  SELECT a.row_id, {strip_sql("string_split(a.keywords, ',')[r.i + 1]")} AS keyword
  FROM agenda a, range(0, len(string_split(a.keywords, ','))) r(i) WHERE a.keywords IS NOT NULL
)
SELECT keyword, count(*) AS frequency, count(DISTINCT row_id) AS n_studies FROM k WHERE keyword <> '' GROUP BY keyword
"""
