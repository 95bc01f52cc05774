"""Drill-down counts for given choices agree with the lists that they stand above."""

import os

from tagscope.plans import codes, topics
from tagscope.plans.drilldown import drilldown_counts


def test_counts_of_given_choices(spark, data_root):
    base, units = os.path.join(data_root, "sf0.001"), ["DDE"]
    found = drilldown_counts(spark, base, units, topic="EMPLEO", gap=2, sector=99).collect()
    assert {r.drilldown: (r.choice, r.n_rows) for r in found} == {
        "topic": ("EMPLEO", topics.items_by_topic(spark, base, units, "EMPLEO").count()),
        "gap": ("2", codes.items_by_gap(spark, base, units, 2).count()),
        "sector": ("99", 0),
    }


def test_nothing_selected_offers_no_choice(spark, data_root):
    found = drilldown_counts(spark, os.path.join(data_root, "sf0.001"), []).collect()
    assert [tuple(r) for r in found] == [("topic", None, 0), ("gap", None, 0), ("sector", None, 0)]
