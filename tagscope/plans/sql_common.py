"""Common table expressions shared by the expected-result SQL of the jobs (DuckDB dialect).

The SQL is an independent statement of what a job returns, used to test the DataFrame plans.
"""

from ..functions.text import WHITESPACE

# One RE2 character class holding every Unicode white-space character.
WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def topic_mentions_cte(source: str = "agenda") -> str:
    """CTEs ``topic_tokens``, ``topic_mentions`` and ``valid_taxonomy`` over the rows of ``source``."""
    return f"""
topic_tokens AS (
  SELECT a.row_id, a.unit, a.item_id, a.period_code, a.period_label, a.title, a.detail,
         r.i AS pos, string_split(a.topics_raw, ',')[r.i + 1] AS token
  FROM {source} a, range(0, len(string_split(a.topics_raw, ','))) r(i)
  WHERE a.topics_raw IS NOT NULL
  UNION ALL
  SELECT a.row_id, a.unit, a.item_id, a.period_code, a.period_label, a.title, a.detail,
         0 AS pos, NULL AS token
  FROM {source} a WHERE a.topics_raw IS NULL
),
topic_mentions AS (
  SELECT t.row_id, t.pos, coalesce(al.to_label, t.label) AS topic, t.unit, t.item_id,
         t.period_code, t.period_label, t.title, t.detail
  FROM (SELECT *, {strip_sql('token')} AS label FROM topic_tokens) t
  LEFT JOIN topic_aliases al ON al.from_label = t.label
),
valid_taxonomy AS (
  SELECT topic, any_value(cluster) AS cluster, any_value(subgroup) AS subgroup
  FROM taxonomy GROUP BY topic HAVING count(*) = 1
)
"""


TOPIC_MENTIONS_CTE = topic_mentions_cte()


def code_mentions_cte(name: str, column: str) -> str:
    return f"""
{name}_tokens AS (
  SELECT a.row_id, a.unit, a.item_id, a.title, a.detail, a.topics_raw, r.i AS pos,
         {strip_sql(f"string_split(a.{column}, ',')[r.i + 1]")} AS stripped,
         string_split(a.{column}, ',')[r.i + 1] AS token
  FROM agenda a, range(0, len(string_split(a.{column}, ','))) r(i)
  WHERE a.{column} IS NOT NULL
),
{name}_mentions AS (
  SELECT row_id, pos, CAST(regexp_extract(stripped, '^([0-9]+)', 1) AS INTEGER) AS {name},
         unit, item_id, title, detail, topics_raw
  FROM {name}_tokens WHERE regexp_full_match(stripped, '[0-9]+(\\.0)?')
)
"""


GAP_MENTIONS_CTE = code_mentions_cte("gap", "gaps_raw")
SECTOR_MENTIONS_CTE = code_mentions_cte("sector", "sectors_raw")
