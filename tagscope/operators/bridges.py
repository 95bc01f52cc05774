"""Bridges: one row per tag mention.

Topic cells are split on every comma, each token is stripped of Unicode white space and then whole
labels are aliased (after the split, because an alias target may itself contain a comma).  Gap and
sector cells are split the same way and each token is parsed as an integer code; tokens that are not
codes are routed to a quarantine table instead of failing the job.

All bridges are generators and projections over the agenda; only the alias table is joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_value, split_tags, strip_labels
from .lookups import map_literal, replace_whole
from .selection import ALL, filter_units


class TopicAliases:
    """Whole-label replacements applied to stripped topic tokens.

    A stored alias table is joined, and the planner broadcasts it if it is small; a dict becomes an expression.
    """

    def __init__(self, aliases: DataFrame | dict | None):
        self._table = aliases.select("from_label", "to_label") if isinstance(aliases, DataFrame) else None
        self._map = map_literal((aliases or {}).items()) if self._table is None else None

    def apply(self, df: DataFrame, label_col: str, out_col: str) -> DataFrame:
        if self._table is None:
            return df.withColumn(out_col, replace_whole(F.col(label_col), self._map))
        joined = df.join(self._table, F.col(label_col) == F.col("from_label"), "left")
        return joined.withColumn(out_col, F.coalesce("to_label", label_col)).drop("from_label", "to_label")


def as_aliases(aliases) -> TopicAliases:
    return aliases if isinstance(aliases, TopicAliases) else TopicAliases(aliases)


def split_topic_tokens(agenda: DataFrame) -> DataFrame:
    """Raw tokens of every non-null topic cell, exactly as stored: ``row_id, pos, token``."""
    return agenda.where(F.col("topics_raw").isNotNull()).select(
        "row_id", F.posexplode(split_tags("topics_raw")).alias("pos", "token")
    )


def topic_mentions(
    agenda: DataFrame,
    aliases=None,
    units: Iterable[str] | None = ALL,
    carry: Sequence[str] = ("unit", "item_id"),
) -> DataFrame:
    """The topic bridge: ``row_id, pos, topic`` plus the ``carry`` columns.

    A null cell gives one row with ``pos`` 0 and a null topic; '' gives one empty topic; repeats stay.
    """
    aliases = as_aliases(aliases)
    sel = filter_units(agenda, units)
    exploded = sel.select(
        "row_id", F.posexplode_outer(split_tags("topics_raw")).alias("pos", "_token"), *carry
    )
    stripped = exploded.select(
        "row_id", F.coalesce(F.col("pos"), F.lit(0)).alias("pos"), strip_labels("_token").alias("_label"), *carry
    )
    mapped = aliases.apply(stripped, "_label", "topic")
    return mapped.select("row_id", "pos", "topic", *carry)


def topic_sets(agenda: DataFrame, aliases=None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per study: ``row_id``, the ``carry`` columns and ``topics``, its distinct topics in order."""
    mentions = topic_mentions(agenda, aliases, carry=carry)
    return mentions.groupBy("row_id", *carry).agg(F.array_sort(F.collect_set("topic")).alias("topics"))


def code_tokens(agenda: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """Every token of the non-null cells of a code column: ``row_id, pos, token, code`` (+ carry).

    ``code`` is null for tokens that are not valid codes (digits with an optional '.0', after white
    space is stripped; no range check).
    """
    exploded = agenda.where(F.col(column).isNotNull()).select(
        "row_id", F.posexplode(split_tags(column)).alias("pos", "token"), *carry
    )
    return exploded.withColumn("code", code_value(strip_labels("token")))


def code_mentions(
    agenda: DataFrame,
    column: str,
    name: str,
    units: Iterable[str] | None = ALL,
    carry: Sequence[str] = ("unit", "item_id"),
) -> DataFrame:
    """The gap or sector bridge: one row per valid code token, ``row_id, pos, <name>`` (+ carry)."""
    tokens = code_tokens(filter_units(agenda, units), column, carry)
    return tokens.where(F.col("code").isNotNull()).select("row_id", "pos", F.col("code").alias(name), *carry)


def gap_mentions(agenda: DataFrame, units=ALL, carry=("unit", "item_id")) -> DataFrame:
    return code_mentions(agenda, "gaps_raw", "gap", units, carry)


def sector_mentions(agenda: DataFrame, units=ALL, carry=("unit", "item_id")) -> DataFrame:
    return code_mentions(agenda, "sectors_raw", "sector", units, carry)


def bad_code_tokens(agenda: DataFrame, columns: Sequence[str] = ("gaps_raw", "sectors_raw")) -> DataFrame:
    """Quarantine rows: every token that is not a valid code, ``row_id, source_column, pos, token``."""
    parts = [
        code_tokens(agenda, c)
        .where(F.col("code").isNull())
        .select("row_id", F.lit(c).alias("source_column"), "pos", "token")
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_set_column(column: str) -> Column:
    """Per-row array of the distinct valid codes of a code cell (empty for a null cell)."""
    tokens = F.coalesce(split_tags(column), F.array().cast("array<string>"))
    codes = F.transform(tokens, lambda t: code_value(strip_labels(t)))
    return F.array_distinct(F.filter(codes, lambda c: c.isNotNull()))


def keyword_mentions(agenda: DataFrame, column: str = "keywords") -> DataFrame:
    """Stripped, non-empty keyword tokens of a comma-separated column: ``row_id, keyword``."""
    exploded = agenda.where(F.col(column).isNotNull()).select(
        "row_id", F.explode(split_tags(column)).alias("_token")
    )
    return exploded.select("row_id", strip_labels("_token").alias("keyword")).where(F.col("keyword") != "")
