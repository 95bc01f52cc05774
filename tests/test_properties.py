"""Laws that hold for any agenda: checked on generated tables (values are made up by hypothesis)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagscope.operators import bridges, frequency, graph, selection, taxonomy
from tagscope.sources.tables import AGENDA_SCHEMA, TAXONOMY_SCHEMA

from .fixtures import agenda_row

LABELS = ["AGUA", "EMPLEO", " EMPLEO", "CIENCIA TÉCNICA", "", "OTRO\t", "agua"]
UNITS = ["ECO", "POB", "AGUA", None, "ECO "]

cells = st.one_of(st.none(), st.lists(st.sampled_from(LABELS), min_size=1, max_size=4).map(",".join))
rows = st.lists(st.tuples(st.sampled_from(UNITS), cells), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _agenda(spark, generated):
    data = [agenda_row(i + 1, f"S{i}", unit, topics_raw=cell) for i, (unit, cell) in enumerate(generated)]
    return spark.createDataFrame(data, AGENDA_SCHEMA)


@pytest.fixture(scope="module")
def valid(spark):
    tax = spark.createDataFrame([("AGUA", "C1", 1), ("EMPLEO", "C2", 2), ("CIENCIA, TÉCNICA", "C3", 3)], TAXONOMY_SCHEMA)
    return taxonomy.valid_taxonomy(tax)


ALIASES = {"CIENCIA TÉCNICA": "CIENCIA, TÉCNICA"}


@SETTINGS
@given(generated=rows)
def test_mention_counts_and_filters(spark, valid, generated):
    agenda = _agenda(spark, generated)
    mentions = bridges.topic_mentions(agenda, ALIASES)
    expected_rows = sum(1 if cell is None else cell.count(",") + 1 for _, cell in generated)
    assert mentions.count() == expected_rows
    freq = frequency.mention_frequency(mentions, "topic")
    total = freq.agg(F.sum("frequency")).first()[0] or 0
    assert total == mentions.where(F.col("topic").isNotNull()).count()
    chosen = ["ECO", "AGUA"]
    before = bridges.topic_mentions(selection.filter_units(agenda, chosen), ALIASES)
    after = selection.filter_units(mentions, chosen)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    assert sorted(map(tuple, bridges.topic_mentions(agenda.repartition(3), ALIASES).collect())) == sorted(
        map(tuple, mentions.collect())
    )


@SETTINGS
@given(generated=rows)
def test_graph_laws(spark, valid, generated):
    mentions = bridges.topic_mentions(_agenda(spark, generated), ALIASES)
    edges = graph.graph_edges(mentions, valid)
    nodes = graph.graph_nodes(edges)
    kept = mentions.where(F.col("unit").isNotNull()).join(valid.where("cluster is not null"), "topic").count()
    assert (edges.agg(F.sum("weight")).first()[0] or 0) == kept
    ends = edges.select(F.lit("topic").alias("kind"), F.col("topic").alias("name")).union(
        edges.select(F.lit("unit"), F.col("unit"))
    )
    assert ends.join(nodes, ["kind", "name"], "left_anti").isEmpty()
    sizes = [r.size for r in nodes.where("kind = 'topic'").collect()]
    assert all(30.0 <= s <= 80.0 for s in sizes)
    shares = frequency.share_within(frequency.item_count(_agenda(spark, generated), "unit"), "n_items")
    total = shares.agg(F.sum("share")).first()[0]
    assert total is None or abs(total - 1.0) < 1e-9
