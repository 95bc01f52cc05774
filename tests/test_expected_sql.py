"""Every job that has expected-result SQL returns exactly the rows of that SQL, on the regular tables and on
the small tables with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from .helpers import duckdb_rows, rows_of

MODULES = ["agenda", "topics", "codes", "cooccurrence", "graph", "catalogue", "quality", "questions", "drilldown", "planning", "history", "choices"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tagscope.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper() and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=f"{m}.{fn.__name__}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", list(_cases()))
def test_job_matches_expected_sql(spark, data_root, folder, fn, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} tables not present")
    assert rows_of(fn(spark, base)) == duckdb_rows(base, sql)
