"""List-literal topics, facet filters and the zero-filled type-year grid on made-up records."""

from tagscope.operators import catalogue
from tagscope.operators.selection import ALL_UNITS

from .fixtures import publications

# Made-up catalogue records: pub_id, pub_year, doc_type, unit, topics_literal, uri.
RECORDS = [
    (1, 2012, "Libro", "ECO", "['A, B', \"C\"]", "u1"),
    (2, 2012, "Libro", "ECO", "[]", "u2"),
    (3, 2015, "Serie", "POB", "A", None),
    (4, 2015, None, "POB", "['A', None]", "u4"),
    (5, 2019, "Serie", None, "['A',]", "u5"),
    (6, None, "Serie", "ECO", None, "u6"),
    (7, 2030, "Libro", "ECO", "[ 'X' ,'Y' ]", "u7"),
]


def test_list_literals(spark):
    rows, quarantined = catalogue.explode_list_literal(publications(spark, RECORDS))
    got = sorted((r.pub_id, r.pos, r.topic) for r in rows.collect())
    assert got == [
        (1, 0, "A, B"), (1, 1, "C"), (2, 0, None), (3, 0, "A"), (6, 0, None), (7, 0, "X"), (7, 1, "Y"),
    ]
    assert sorted((r.pub_id, r.value) for r in quarantined.collect()) == [(4, "['A', None]"), (5, "['A',]")]


def _ids(df):
    return sorted(r.pub_id for r in df.collect())


def test_facets(spark):
    pubs = publications(spark, RECORDS)

    assert _ids(catalogue.filter_facets(pubs, 2010, 2020)) == [1, 2, 3, 4, 5]
    assert _ids(catalogue.filter_facets(pubs, 2010, 2020, units=["ECO"])) == [1, 2]
    assert _ids(catalogue.filter_facets(pubs, 2010, 2020, doc_types=["Serie"])) == [3, 5]
    assert _ids(catalogue.filter_facets(pubs, 2010, 2020, units=[])) == []
    assert _ids(catalogue.filter_facets(pubs, 2010, 2020, units=["ECO", ALL_UNITS])) == [1, 2, 3, 4, 5]


def test_grid_is_full_and_zero_filled(spark):
    pubs = catalogue.filter_facets(publications(spark, RECORDS), 2012, 2015)
    grid = {(r.doc_type, r.pub_year): r.n_items for r in catalogue.type_year_grid(pubs, 2012, 2015).collect()}
    assert len(grid) == 2 * 4
    assert grid[("Libro", 2012)] == 2 and grid[("Serie", 2015)] == 0 and grid[("Libro", 2013)] == 0
