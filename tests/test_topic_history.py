"""Stored topic counts equal a full recount, however loads are split, ordered and repeated."""

import datetime as dt

import pytest

from tagscope.plans import history
from tagscope.sources.tables import AGENDA_SCHEMA, Tables

from .fixtures import agenda_row
from .helpers import duckdb_rows, rows_of


def test_any_batching_equals_a_full_recount(spark, small_dir, tmp_path):
    agenda = Tables(spark, small_dir).agenda
    for part in (2, 0, 1, 2):
        history.merge_topic_history(spark, agenda.where(f"row_id % 3 = {part}"), str(tmp_path / "table"))
    found = rows_of(history.topic_frequency_history(spark, small_dir, str(tmp_path / "table")))
    assert found == duckdb_rows(small_dir, history.TOPIC_FREQUENCY_HISTORY_SQL)


def test_a_late_revision_changes_the_past(spark, tmp_path):
    # Made-up revisions of one study on three days; the one in between arrives last.
    on = lambda day, row_id, topics: agenda_row(row_id, "S1", "U", topics_raw=topics, loaded_at=dt.datetime(2025, 1, day, 12))
    table = str(tmp_path / "table")
    for row in (on(1, 1, "A,B"), on(5, 3, "A"), on(3, 2, "A,A,C")):
        stored = history.merge_topic_history(spark, spark.createDataFrame([row], AGENDA_SCHEMA), table)
    found = {(r.label, r.day.day): r.change for r in stored.read_summaries(history.CHANGES_SCHEMA).collect()}
    assert found == {("A", 1): 1, ("B", 1): 1, ("A", 3): 1, ("B", 3): -1, ("C", 3): 1, ("A", 5): -1, ("C", 5): -1}
