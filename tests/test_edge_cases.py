"""Operators on an eight-row agenda whose answers are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tagscope.operators import bridges, frequency, graph, ranking, selection, taxonomy
from tagscope.sources.tables import AGENDA_SCHEMA, TAXONOMY_SCHEMA

from .fixtures import EDGE_ALIASES, agenda_row, edge_agenda, edge_taxonomy


@pytest.fixture(scope="module")
def agenda(spark):
    return edge_agenda(spark)


@pytest.fixture(scope="module")
def valid(spark):
    return taxonomy.valid_taxonomy(edge_taxonomy(spark))


@pytest.fixture(scope="module")
def mentions(agenda):
    return bridges.topic_mentions(agenda, EDGE_ALIASES)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_unit_selection(agenda):
    assert selection.filter_units(agenda, None).count() == 8
    assert selection.filter_units(agenda, ["ECO", selection.ALL_UNITS]).count() == 8
    assert selection.filter_units(agenda, ["ECO"]).count() == 3
    assert selection.filter_units(agenda, []).count() == 0


def test_selection_is_empty(agenda):
    assert selection.selection_is_empty(selection.filter_units(agenda, [])).first()[0] is True
    assert selection.selection_is_empty(agenda).first()[0] is False


def test_topic_bridge_keeps_nulls_repeats_and_empty_labels(mentions):
    rows = mentions.collect()
    assert len(rows) == 13
    assert sum(r.topic is None for r in rows) == 1
    assert sorted(r.pos for r in rows if r.row_id == 8) == [0, 1]


def test_topic_frequency_counts_mentions(mentions):
    freq = as_dict(frequency.mention_frequency(mentions, "topic"))
    assert freq == {"COMERCIO": 4, "EMPLEO": 4, "AGUA": 1, "CIENCIA, TÉCNICA": 1, "OTRO": 1, "": 1}


def test_taxonomy_attaches_and_keeps_unclassified(mentions, valid):
    freq = taxonomy.attach_taxonomy(frequency.mention_frequency(mentions, "topic"), valid)
    rows = {r.topic: r.cluster for r in freq.collect()}
    assert len(rows) == 6
    assert rows["OTRO"] is None and rows[""] is None and rows["CIENCIA, TÉCNICA"] == "C4"


def test_item_counts_skip_null_ids_and_keys(agenda, mentions):
    assert as_dict(frequency.item_count(agenda, "unit")) == {"ECO": 3, "POB": 2, "AGUA": 1}
    assert as_dict(frequency.item_count(agenda, "period_code")) == {"P1": 4, "P2": 2}
    assert as_dict(frequency.item_count(mentions, "topic"))["COMERCIO"] == 3


def test_code_bridges(agenda):
    gaps = bridges.gap_mentions(agenda)
    sectors = bridges.sector_mentions(agenda)
    assert as_dict(frequency.mention_frequency(gaps, "gap")) == {2: 2, 6: 1, 10: 2}
    assert as_dict(frequency.mention_frequency(sectors, "sector")) == {3: 3, 9: 1, 15: 1}
    assert [r.gap for r in ranking.first_seen(gaps, "gap").orderBy("seen_order").collect()] == [10, 2, 6]
    assert [r.sector for r in ranking.first_seen(sectors, "sector").orderBy("seen_order").collect()] == [9, 3, 15]


def test_modal_values_break_ties_on_the_least_key(mentions, agenda):
    assert ranking.modal(frequency.mention_frequency(mentions, "topic"), "topic").first()[0] == "COMERCIO"
    gaps = frequency.mention_frequency(bridges.gap_mentions(agenda), "gap")
    assert ranking.modal(gaps, "gap").first()[0] == 2
    sectors = frequency.mention_frequency(bridges.sector_mentions(agenda), "sector")
    assert ranking.modal(sectors, "sector").first()[0] == 3


def test_unit_share(agenda):
    shares = as_dict(frequency.share_within(frequency.item_count(agenda, "unit"), "n_items").select("unit", "share"))
    assert shares == pytest.approx({"ECO": 0.5, "POB": 1 / 3, "AGUA": 1 / 6})


def test_gap_drilldown_shows_raw_split_topics(agenda):
    carry = ("unit", "title", "detail", "topics_raw")
    rows = bridges.gap_mentions(agenda, carry=carry).where(F.col("gap") == 6).collect()
    assert len(rows) == 1
    assert rows[0].topics_raw.split(",") == ["AGUA", " COMERCIO"]


def test_graph(mentions, valid):
    edges = graph.graph_edges(mentions.where(F.col("unit").isNotNull()), valid)
    weights = {(r.topic, r.unit): r.weight for r in edges.collect()}
    assert len(weights) == 7 and weights[("EMPLEO", "ECO")] == 3
    assert sorted(v for k, v in weights.items() if k != ("EMPLEO", "ECO")) == [1] * 6
    nodes = {(r.kind, r.name): r.size for r in graph.graph_nodes(edges).collect()}
    assert len(nodes) == 7 and ("topic", "AGUA") in nodes and ("unit", "AGUA") in nodes
    assert all(v == 30.0 for (k, _), v in nodes.items() if k == "topic")
    totals = {r.topic: r.size for r in graph.topic_sizes_by_total(edges).collect()}
    assert totals == pytest.approx({"EMPLEO": 80.0, "COMERCIO": 63.333333, "AGUA": 30.0, "CIENCIA, TÉCNICA": 30.0})
    sub = graph.subgraph_edges(edges, ["EMPLEO"])
    assert sub.count() == 2 and graph.endpoint_nodes(graph.graph_nodes(edges), sub).count() == 3
    degree = {r.topic: r.n_units for r in graph.topic_degree(edges).collect()}
    assert degree == {"COMERCIO": 3, "EMPLEO": 2, "AGUA": 1, "CIENCIA, TÉCNICA": 1}
    pairs = {(r.unit_a, r.unit_b): r.shared_topics for r in graph.unit_collaboration(edges).collect()}
    assert pairs == {("AGUA", "ECO"): 1, ("AGUA", "POB"): 1, ("ECO", "POB"): 2}


def test_equal_weights_scale_to_the_minimum(spark, mentions, valid):
    agua = mentions.where(F.col("unit") == "AGUA")
    nodes = graph.graph_nodes(graph.graph_edges(agua, valid)).where("kind = 'topic'")
    assert {r.size for r in nodes.collect()} == {30.0}


@pytest.mark.parametrize(
    "cell,codes,bad",
    [
        ("3.0, 3", [3, 3], []),
        ("1,", [1], [""]),
        ("x,1.6, 7\t", [7], ["x", "1.6"]),
        ("", [], [""]),
        ("11,16", [11, 16], []),
    ],
)
def test_code_tokens(spark, cell, codes, bad):
    df = spark.createDataFrame([agenda_row(1, "a", "U", "P1", None, cell, None)], AGENDA_SCHEMA)
    assert [r.gap for r in bridges.gap_mentions(df).orderBy("pos").collect()] == codes
    assert [r.token for r in bridges.bad_code_tokens(df).orderBy("pos").collect()] == bad


def test_repeated_taxonomy_topics_are_quarantined(spark):
    tax = spark.createDataFrame([("A", "C1", 1), ("A", "C2", 2), ("B", None, 3), ("B ", "C3", 4)], TAXONOMY_SCHEMA)
    valid, quarantined = taxonomy.validate_taxonomy(tax)
    assert sorted(r.topic for r in valid.collect()) == ["B", "B "]
    assert sorted((r.topic, r.reason) for r in quarantined.collect()) == [("A", "repeated topic")] * 2


def test_alias_tables_and_dicts_give_the_same_topics(spark, sf_dir):
    from tagscope.sources.tables import Tables

    t = Tables(spark, sf_dir)
    pairs = {r.from_label: r.to_label for r in t.topic_aliases.collect()}
    joined, mapped = (bridges.topic_mentions(t.agenda, aliases).collect() for aliases in (t.topic_aliases, pairs))
    assert sorted(map(tuple, joined), key=repr) == sorted(map(tuple, mapped), key=repr)
