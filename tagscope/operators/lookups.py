"""Fixed mappings of a few entries, such as display colours, as column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_literal(pairs) -> Column:
    """A MAP<string,string> literal built from key/value pairs (null keys are skipped)."""
    items = [(k, v) for k, v in pairs if k is not None]
    if not items:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in items))


def replace_whole(c: Column, mapping: Column) -> Column:
    """Replace a value found among the map keys by its mapped value; other values pass unchanged."""
    return F.coalesce(F.try_element_at(mapping, c), c)
