"""Profiling the agenda table."""

import datetime as dt

from tagscope.plans import questions
from tagscope.sources.tables import AGENDA_SCHEMA

from .fixtures import agenda_row


def test_instants_in_a_repeated_hour_are_distinct(spark, tmp_path):
    utc = dt.timezone.utc
    times = [dt.datetime(2024, 11, 3, hour, 30, tzinfo=utc) for hour in (5, 6, 6)]
    rows = [agenda_row(i, "S", "U", loaded_at=t) for i, t in enumerate(times)]
    spark.createDataFrame(rows, AGENDA_SCHEMA).write.parquet(str(tmp_path / "agenda.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.column_name: r.n_distinct for r in questions.profile_table(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["loaded_at"] == 2 and found["row_id"] == 3
