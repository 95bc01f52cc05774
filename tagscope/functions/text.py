"""Column expressions for splitting tag cells, trimming labels, parsing codes and folding text.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python treats as white space (str.isspace): tab, line breaks, no-break space,
# the Unicode space separators and the like.  F.trim only removes the ASCII blank.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def _fold_table() -> tuple[str, str]:
    """Translation table of the Basic Multilingual Plane for case and accent folding, built by rule.

    Each character maps to its lower-case form with diacritics removed (Unicode NFD decomposition,
    combining marks dropped) when that is a single different character; combining marks themselves
    come last in the source string with no counterpart, which makes ``translate`` delete them.
    """
    src, dst, marks = [], [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch) in ("Mn", "Mc", "Me"):
            marks.append(ch)
            continue
        folded = "".join(c for c in unicodedata.normalize("NFD", ch.lower()) if not unicodedata.combining(c))
        if len(folded) == 1 and folded != ch:
            src.append(ch)
            dst.append(folded)
    return "".join(src) + "".join(marks), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tags(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty tokens ('' gives [''], 'a,' gives ['a', ''])."""
    return F.split(col_of(c), re.escape(sep), -1)


def strip_labels(c: str | Column) -> Column:
    """Remove surrounding Unicode white space; inner blanks stay."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_code_token(stripped: Column) -> Column:
    """A code token is ASCII digits with an optional '.0' suffix (after stripping white space)."""
    return stripped.rlike(r"^[0-9]+(\.0)?$")


def code_value(stripped: Column) -> Column:
    """Integer value of a valid code token; null when the token is invalid or does not fit an int."""
    digits = F.regexp_extract(stripped, r"^([0-9]+)(\.0)?$", 1)
    return F.when(is_code_token(stripped), digits.try_cast("int"))


def fold_accents(c: str | Column) -> Column:
    """Lower-case and drop accents and other diacritical marks (É, é -> e; ñ -> n).

    A single ``translate`` pass over :data:`FOLD_FROM` does both, so long texts are never lower-cased
    and then rewritten a second time.
    """
    return F.translate(col_of(c), FOLD_FROM, FOLD_TO)


def collapse_whitespace(c: str | Column) -> Column:
    """Turn runs of Unicode white space into one blank and remove surrounding blanks."""
    return F.btrim(F.regexp_replace(col_of(c), _WS_CLASS + "+", " "), F.lit(" "))
