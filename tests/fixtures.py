"""Small hand-made tables with known answers (all values are made up for the tests)."""

import datetime as dt

from tagscope.sources.tables import AGENDA_SCHEMA, PUBLICATIONS_SCHEMA, TAXONOMY_SCHEMA

# row_id, item_id, unit, period_code, topics_raw, gaps_raw, sectors_raw
EDGE_ROWS = [
    (1, "a", "ECO", "P1", "EMPLEO, COMERCIO", "10, 2", "9,3"),
    (2, "b", "ECO", "P1", "EMPLEO,EMPLEO", "10", None),
    (3, "c", "POB", "P2", "\tEMPLEO , CIENCIA TÉCNICA", "2", "3"),
    (4, None, "POB", "P2", "COMERCIO", None, "3,15"),
    (5, "e", "AGUA", None, "AGUA, COMERCIO", "6", None),
    (6, "f", None, "P1", "COMERCIO", None, None),
    (7, "g", "ECO", "P2", None, None, None),
    (8, "h", "POB", "P1", "OTRO,", None, None),
]
EDGE_TAXONOMY = [
    ("COMERCIO", "C1", 1),
    ("EMPLEO", "C2", 2),
    ("AGUA", "C3", 3),
    ("CIENCIA, TÉCNICA", "C4", 4),
    ("GOBIERNO", "C5", 5),
]
EDGE_ALIASES = {"CIENCIA TÉCNICA": "CIENCIA, TÉCNICA"}


def agenda_row(row_id, item_id=None, unit=None, period_code=None, topics_raw=None, gaps_raw=None, sectors_raw=None, **extra):
    base = {c: None for c in AGENDA_SCHEMA.fieldNames()}
    base.update(
        row_id=row_id, item_id=item_id, unit=unit, period_code=period_code, topics_raw=topics_raw,
        gaps_raw=gaps_raw, sectors_raw=sectors_raw, title=f"Estudio {row_id}", detail=None,
        source_file="made_up.xlsx", sheet_row=row_id + 1,
        loaded_at=dt.datetime(2024, 1, 1) + dt.timedelta(hours=row_id),
    )
    base.update(extra)
    return tuple(base[c] for c in AGENDA_SCHEMA.fieldNames())


def edge_agenda(spark):
    return spark.createDataFrame([agenda_row(*r) for r in EDGE_ROWS], AGENDA_SCHEMA)


def edge_taxonomy(spark):
    return spark.createDataFrame(EDGE_TAXONOMY, TAXONOMY_SCHEMA)


def publications(spark, rows):
    """rows: (pub_id, pub_year, doc_type, unit, topics_literal, uri)."""
    full = [(p, uri, y, d, u, f"Título {p}", None, lit) for p, y, d, u, lit, uri in rows]
    return spark.createDataFrame(full, PUBLICATIONS_SCHEMA)
