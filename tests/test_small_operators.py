"""Small operators: year ranges, selection by a stored bridge, legend labels and rank slices."""

from pyspark.sql import functions as F

from tagscope.operators import bridges, catalogue, frequency, selection
from tagscope.plans import topics

from .fixtures import EDGE_ALIASES, edge_agenda, publications


def test_filter_year_range(spark):
    # Made-up records: pub_id, pub_year, doc_type, unit, topics_literal, uri.
    pubs = publications(spark, [(1, 2009, "L", "U", "A", "u"), (2, 2010, "L", "U", "A", "u"), (3, None, "L", "U", "A", "u"), (4, 2020, "L", "U", "A", "u")])
    assert sorted(r.pub_id for r in catalogue.filter_year_range(pubs, 2010, 2020).collect()) == [2, 4]


def test_restrict_to_selection(spark):
    agenda = edge_agenda(spark)
    bridge = bridges.topic_mentions(agenda, EDGE_ALIASES)
    chosen = selection.filter_units(agenda, ["POB"])
    restricted = selection.restrict_to_selection(bridge, chosen)
    assert sorted(map(tuple, restricted.collect())) == sorted(map(tuple, bridges.topic_mentions(chosen, EDGE_ALIASES).collect()))


def test_label_codes(spark):
    freq = spark.createDataFrame([(2, 5), (11, 1)], "gap int, frequency long")
    legend = spark.createDataFrame([(2, "Brecha 2")], "code int, label string")
    assert sorted(map(tuple, frequency.label_codes(freq, legend, "gap").collect())) == [(2, 5, "Brecha 2"), (11, 1, None)]


def test_rank_slice_keeps_only_the_chosen_ranks(spark, sf_dir):
    ranked = topics.topic_rank_slice(spark, sf_dir, start=1, stop=2)
    assert {r.rank for r in ranked.collect()} == {2}
    totals = topics.topic_unit_frequency(spark, sf_dir).groupBy("topic").agg(F.sum("frequency").alias("t"))
    second = totals.orderBy(F.desc("t"), F.asc("topic")).collect()[1]
    assert {r.topic for r in ranked.collect()} == {second.topic}
