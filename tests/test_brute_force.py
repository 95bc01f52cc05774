"""Bridges and list-literal parsing against plain-Python versions on generated cells (values are made
up by hypothesis, including odd ones: blanks, tabs, no-break spaces, empty tokens, bad codes)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagscope.operators import bridges, catalogue
from tagscope.sources.tables import AGENDA_SCHEMA

from .fixtures import agenda_row, publications

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
CODE_TOKENS = ["3", " 7", "3.0", "10", "x", "1.6", "", "11", "\t4 ", "007", "5.00", "-1"]
LABELS = ["AGUA", " EMPLEO ", "\tCIENCIA TÉCNICA", "", "agua", "OTRO ", "A, B"]
ALIASES = {"CIENCIA TÉCNICA": "CIENCIA, TÉCNICA", "agua": "AGUA"}


def _code(token):
    stripped = token.strip()
    return int(stripped.split(".")[0]) if re.fullmatch(r"[0-9]+(\.0)?", stripped) else None


@SETTINGS
@given(cells=st.lists(st.one_of(st.none(), st.lists(st.sampled_from(CODE_TOKENS), min_size=1, max_size=4).map(",".join)), min_size=1, max_size=12))
def test_code_bridge(spark, cells):
    df = spark.createDataFrame([agenda_row(i + 1, "S", "U", gaps_raw=c) for i, c in enumerate(cells)], AGENDA_SCHEMA)
    expected_good, expected_bad = [], []
    for i, cell in enumerate(cells):
        if cell is None:
            continue
        for pos, token in enumerate(cell.split(",")):
            code = _code(token)
            (expected_good if code is not None else expected_bad).append((i + 1, pos, code if code is not None else token))
    good = sorted((r.row_id, r.pos, r.gap) for r in bridges.gap_mentions(df).collect())
    bad = sorted((r.row_id, r.pos, r.token) for r in bridges.bad_code_tokens(df, ["gaps_raw"]).collect())
    assert good == sorted(expected_good) and bad == sorted(expected_bad)


@SETTINGS
@given(cells=st.lists(st.one_of(st.none(), st.lists(st.sampled_from(LABELS), min_size=1, max_size=4).map(",".join)), min_size=1, max_size=12))
def test_topic_bridge(spark, cells):
    df = spark.createDataFrame([agenda_row(i + 1, "S", "U", topics_raw=c) for i, c in enumerate(cells)], AGENDA_SCHEMA)
    expected = []
    for i, cell in enumerate(cells):
        if cell is None:
            expected.append((i + 1, 0, None))
            continue
        for pos, token in enumerate(cell.split(",")):
            label = token.strip()
            expected.append((i + 1, pos, ALIASES.get(label, label)))
    got = sorted((r.row_id, r.pos, r.topic) for r in bridges.topic_mentions(df, ALIASES).collect())
    assert got == sorted(expected, key=lambda r: (r[0], r[1]))


ITEM = st.sampled_from(["A", "B, C", "Ñandú", "x y", ""])


def _literal(items, quote, sep):
    return "[" + sep.join(f"{quote}{i}{quote}" for i in items) + "]"


def _parse(value):
    if value is None:
        return [None], False
    if not value.startswith("["):
        return [value], False
    item = r"""(?:'[^']*'|"[^"]*")"""
    if re.fullmatch(r"\[\s*\]", value):
        return [None], False
    if not re.fullmatch(rf"\[\s*(?:{item}(?:\s*,\s*{item})*)?\s*\]", value):
        return None, True
    return [m[1:-1] for m in re.findall(item, value)], False


literals = st.one_of(
    st.none(),
    ITEM.filter(bool),
    st.builds(_literal, st.lists(ITEM, max_size=3), st.sampled_from(["'", '"']), st.sampled_from([", ", ",", " , "])),
    st.sampled_from(["['A', None]", "['A',]", "[A]", "[]", "[ ]", "['A' 'B']"]),
)


@SETTINGS
@given(values=st.lists(literals, min_size=1, max_size=10))
def test_list_literals(spark, values):
    pubs = publications(spark, [(i + 1, 2020, "Libro", "U", v, "u") for i, v in enumerate(values)])
    rows, quarantined = catalogue.explode_list_literal(pubs)
    expected_rows, expected_bad = [], []
    for i, v in enumerate(values):
        items, malformed = _parse(v)
        if malformed:
            expected_bad.append(i + 1)
        else:
            expected_rows += [(i + 1, pos, t) for pos, t in enumerate(items)]
    assert sorted(((r.pub_id, r.pos, r.topic) for r in rows.collect()), key=repr) == sorted(expected_rows, key=repr)
    assert sorted(r.pub_id for r in quarantined.collect()) == expected_bad
