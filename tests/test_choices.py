"""Counts beside every choice under other filters, from one stored index, against plain counting."""

import pytest

from tagscope.operators.selection import ALL_UNITS
from tagscope.plans import choices

from .fixtures import EDGE_ALIASES, EDGE_ROWS, edge_agenda

STUDIES = [
    {
        "unit": {unit} - {None},
        "topic": {EDGE_ALIASES.get(x.strip(), x.strip()) for x in topics.split(",")} if topics is not None else set(),
        "gap": {x.strip() for x in (gaps or "").split(",")} - {""},
        "sector": {x.strip() for x in (sectors or "").split(",")} - {""},
    }
    for _, _, unit, _, topics, gaps, sectors in EDGE_ROWS
]


@pytest.mark.parametrize(
    "chosen", [{}, {"units": ["ECO", "POB"]}, {"units": []}, {"units": ["ECO", ALL_UNITS], "gap": 10}, {"topic": "EMPLEO", "sector": 3}, {"gap": 77}]
)
def test_counts_for_any_mix_of_choices(spark, chosen):
    aliases = spark.createDataFrame(list(EDGE_ALIASES.items()), "from_label string, to_label string")
    index = choices.choice_bitmaps(edge_agenda(spark), aliases)
    filters = {k: {str(v)} for k, v in chosen.items() if k != "units"}
    if ALL_UNITS not in chosen.get("units", [ALL_UNITS]):
        filters["unit"] = set(chosen["units"])
    expected = {}
    for facet in choices.FACETS:
        for study in STUDIES:
            if all(study[f] & wanted for f, wanted in filters.items() if f != facet):
                for value in study[facet]:
                    expected[facet, value] = expected.get((facet, value), 0) + 1
    assert {(r.facet, r.value): r.n_studies for r in choices.count_choices(index, **chosen).collect()} == expected
