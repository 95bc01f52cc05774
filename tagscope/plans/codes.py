"""Gap and sector jobs: labelled frequencies, modal and first-seen codes, drill-downs, counts per unit
and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_tags
from ..operators import bridges, frequency, ranking, selection
from ..sources.tables import Tables
from .sql_common import GAP_MENTIONS_CTE, SECTOR_MENTIONS_CTE

_KINDS = {
    "gap": ("gaps_raw", "gap_legend"),
    "sector": ("sectors_raw", "sector_legend"),
}


def _code_mentions(t: Tables, kind: str, units=None, carry=("unit", "item_id")) -> DataFrame:
    column, _ = _KINDS[kind]
    return bridges.code_mentions(t.agenda, column, kind, units, carry)


def _legend_table(t: Tables, kind: str) -> DataFrame:
    return getattr(t, _KINDS[kind][1])


def code_overview(spark: SparkSession, base_dir: str, kind: str, units=None) -> DataFrame:
    """Mentions per code of the selected rows, labelled from the legend, in code order."""
    t = Tables(spark, base_dir)
    freq = frequency.mention_frequency(_code_mentions(t, kind, units, carry=()), kind)
    return frequency.label_codes(freq, _legend_table(t, kind), kind).select(kind, "label", "frequency").orderBy(kind)


def gap_overview(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return code_overview(spark, base_dir, "gap", units)


def sector_overview(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return code_overview(spark, base_dir, "sector", units)


GAP_OVERVIEW_SQL = f"""
WITH {GAP_MENTIONS_CTE}
SELECT m.gap, l.label, count(*) AS frequency FROM gap_mentions m LEFT JOIN gap_legend l ON l.code = m.gap
GROUP BY m.gap, l.label
"""

SECTOR_OVERVIEW_SQL = f"""
WITH {SECTOR_MENTIONS_CTE}
SELECT m.sector, l.label, count(*) AS frequency FROM sector_mentions m LEFT JOIN sector_legend l ON l.code = m.sector
GROUP BY m.sector, l.label
"""


def _modal_code(t: Tables, kind: str, units=None) -> DataFrame:
    freq = frequency.mention_frequency(_code_mentions(t, kind, units, carry=()), kind)
    return ranking.modal(freq, kind)


def modal_gap(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """The most mentioned gap code (ties to the lowest); the default for gap drill-down."""
    return _modal_code(Tables(spark, base_dir), "gap", units)


def modal_sector(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    return _modal_code(Tables(spark, base_dir), "sector", units)


MODAL_GAP_SQL = f"""
WITH {GAP_MENTIONS_CTE}
SELECT gap, count(*) AS frequency FROM gap_mentions GROUP BY gap ORDER BY frequency DESC, gap LIMIT 1
"""

MODAL_SECTOR_SQL = f"""
WITH {SECTOR_MENTIONS_CTE}
SELECT sector, count(*) AS frequency FROM sector_mentions GROUP BY sector ORDER BY frequency DESC, sector LIMIT 1
"""


def _first_seen(t: Tables, kind: str, units=None) -> DataFrame:
    out = ranking.first_seen(_code_mentions(t, kind, units, carry=()), kind)
    return out.select(kind, "first_row_id", "first_pos", "seen_order")


def gap_first_seen(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Distinct gap codes in order of first appearance (least row_id, then position)."""
    return _first_seen(Tables(spark, base_dir), "gap", units)


def sector_first_seen(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Distinct sector codes in order of first appearance; the first is the default sector."""
    return _first_seen(Tables(spark, base_dir), "sector", units)


def _first_seen_sql(kind: str, cte: str) -> str:
    return f"""
WITH {cte},
firsts AS (SELECT {kind}, min(row_id * 100000 + pos) AS k FROM {kind}_mentions GROUP BY {kind})
SELECT {kind}, k // 100000 AS first_row_id, CAST(k % 100000 AS INTEGER) AS first_pos,
       CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS seen_order FROM firsts
"""


GAP_FIRST_SEEN_SQL = _first_seen_sql("gap", GAP_MENTIONS_CTE)
SECTOR_FIRST_SEEN_SQL = _first_seen_sql("sector", SECTOR_MENTIONS_CTE)


def _items_by_code(t: Tables, kind: str, code_value, units=None) -> DataFrame:
    carry = ("unit", "title", "detail", "topics_raw")
    mentions = _code_mentions(t, kind, units, carry=carry)
    out = mentions.where(F.col(kind) == code_value)
    return out.select("row_id", "pos", "unit", "title", "detail", split_tags("topics_raw").alias("topics"))


def items_by_gap(spark: SparkSession, base_dir: str, units=None, gap: int | None = None) -> DataFrame:
    """Studies of one gap code with their topic lists split but not cleaned; defaults to the modal gap."""
    t = Tables(spark, base_dir)
    wanted = F.lit(gap) if gap is not None else _modal_code(t, "gap", units).select("gap").scalar()
    return _items_by_code(t, "gap", wanted, units)


def items_by_sector(spark: SparkSession, base_dir: str, units=None, sector: int | None = None) -> DataFrame:
    """Studies of one sector code; defaults to the first sector seen."""
    t = Tables(spark, base_dir)
    if sector is not None:
        wanted = F.lit(sector)
    else:
        seen = ranking.first_places(_code_mentions(t, "sector", units, carry=()), "sector")
        wanted = seen.orderBy("first_row_id", "first_pos").limit(1).select("sector").scalar()
    return _items_by_code(t, "sector", wanted, units)


ITEMS_BY_GAP_SQL = f"""
WITH {GAP_MENTIONS_CTE},
modal AS (SELECT gap FROM gap_mentions GROUP BY gap ORDER BY count(*) DESC, gap LIMIT 1)
SELECT row_id, CAST(pos AS INTEGER) AS pos, unit, title, detail, string_split(topics_raw, ',') AS topics
FROM gap_mentions JOIN modal USING (gap)
"""

ITEMS_BY_SECTOR_SQL = f"""
WITH {SECTOR_MENTIONS_CTE},
first AS (SELECT sector FROM sector_mentions ORDER BY row_id, pos LIMIT 1)
SELECT row_id, CAST(pos AS INTEGER) AS pos, unit, title, detail, string_split(topics_raw, ',') AS topics
FROM sector_mentions JOIN first USING (sector)
"""


def top_gaps(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Answer 'which gaps do the studies address most?' over the whole agenda."""
    t = Tables(spark, base_dir)
    freq = frequency.mention_frequency(_code_mentions(t, "gap", carry=()), "gap")
    top = ranking.top_k(freq, [F.desc("frequency"), F.asc("gap")], k)
    return frequency.label_codes(top, _legend_table(t, "gap"), "gap").select("gap", "label", "frequency", "rank")


TOP_GAPS_SQL = f"""
WITH {GAP_MENTIONS_CTE},
f AS (SELECT gap, count(*) AS frequency FROM gap_mentions GROUP BY gap),
r AS (SELECT gap, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, gap) AS INTEGER) AS rank FROM f)
SELECT r.gap, l.label, r.frequency, r.rank FROM r LEFT JOIN gap_legend l ON l.code = r.gap WHERE r.rank <= 3
"""


def count_by_period(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Rows carrying a study id per period code of the selected rows."""
    return frequency.item_count(selection.filter_units(Tables(spark, base_dir).agenda, units), "period_code")


COUNT_BY_PERIOD_SQL = """
SELECT period_code, count(item_id) AS n_items FROM agenda WHERE period_code IS NOT NULL GROUP BY period_code
"""


def unit_overview(spark: SparkSession, base_dir: str, units=None) -> DataFrame:
    """Per selected unit: rows with a study id, share of the total, and rank by ascending count."""
    counts = frequency.item_count(selection.filter_units(Tables(spark, base_dir).agenda, units), "unit")
    shared = frequency.share_within(counts, "n_items")
    return ranking.with_rank(shared, [F.asc("n_items"), F.asc("unit")]).select("unit", "n_items", "share", "rank")


UNIT_OVERVIEW_SQL = """
WITH c AS (SELECT unit, count(item_id) AS n_items FROM agenda WHERE unit IS NOT NULL GROUP BY unit)
SELECT unit, n_items, CASE WHEN sum(n_items) OVER () = 0 THEN NULL ELSE n_items / sum(n_items) OVER () END AS share,
       CAST(row_number() OVER (ORDER BY n_items, unit) AS INTEGER) AS rank FROM c
"""


def unit_period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows carrying a study id per (unit, period_code)."""
    return frequency.item_count(Tables(spark, base_dir).agenda, ["unit", "period_code"])


UNIT_PERIOD_COUNTS_SQL = """
SELECT unit, period_code, count(item_id) AS n_items FROM agenda
WHERE unit IS NOT NULL AND period_code IS NOT NULL GROUP BY unit, period_code
"""


def unit_code_profile(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Per unit: mentions of each code and the code's share of the unit's mentions."""
    t = Tables(spark, base_dir)
    mentions = _code_mentions(t, kind, carry=("unit",))
    counts = frequency.mention_frequency(mentions, ["unit", kind])
    shared = frequency.share_within(counts, "frequency", ["unit"])
    return frequency.label_codes(shared, _legend_table(t, kind), kind).select("unit", kind, "label", "frequency", "share")


def unit_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which development gaps each unit addresses: gap mentions per unit with their share in the unit."""
    return unit_code_profile(spark, base_dir, "gap")


def unit_sector_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sectors each unit addresses: sector mentions per unit with their share in the unit."""
    return unit_code_profile(spark, base_dir, "sector")


def _unit_profile_sql(kind: str, cte: str) -> str:
    return f"""
WITH {cte},
c AS (SELECT unit, {kind}, count(*) AS frequency FROM {kind}_mentions WHERE unit IS NOT NULL GROUP BY unit, {kind})
SELECT c.unit, c.{kind}, l.label, c.frequency, c.frequency / sum(c.frequency) OVER (PARTITION BY c.unit) AS share
FROM c LEFT JOIN {kind}_legend l ON l.code = c.{kind}
"""


UNIT_GAP_PROFILE_SQL = _unit_profile_sql("gap", GAP_MENTIONS_CTE)
UNIT_SECTOR_PROFILE_SQL = _unit_profile_sql("sector", SECTOR_MENTIONS_CTE)
