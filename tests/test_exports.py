"""Whoever opens an export by its table name gets exactly the newest version."""

import pytest

from tagscope.sources.versioned import VersionedExport


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_table_follows_the_newest_version(spark, tmp_path, fmt):
    export = VersionedExport(spark, str(tmp_path / "it's an export"))
    for rows in ([1, 2, 3], [4], [5, 6]):
        export.publish(spark.createDataFrame([(r,) for r in rows], "id long"), fmt, f"newest_{fmt}")
        assert sorted(r.id for r in spark.table(f"newest_{fmt}").collect()) == rows
    assert sorted(r.id for r in export.latest(spark.table(f"newest_{fmt}").schema).collect()) == [5, 6]
