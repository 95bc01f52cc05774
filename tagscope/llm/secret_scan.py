r"""Secrets in texts: known patterns, and strings whose letters look random.

Assignments to names like ``password`` or ``api_key``, access keys and long hexadecimal strings are found by
pattern.  Beyond those, every long run of key characters is a candidate.  A window slides over it, and the
Shannon entropy of the window is kept up to date from two counts per step: that of the character that leaves
and that of the one that enters.  A candidate is reported if a window reaches the threshold of its character
class, unless an allow-list names it as harmless.

Spans are counted in code points, the end exclusive.  Patterns only yield matches and the text between them;
their lengths are then added up along each document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import once, read_table, store

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
WINDOW = 24
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"

# Least entropy in bits per character, by what a candidate must look like; the first class that fits counts.
# Letters of one case with digits may follow a name and end in padding; 99 of 100 random keys reach their threshold.
ENTROPY_CLASSES = (
    (r"^[0-9A-F]*$|^[0-9a-f]*$", r"[0-9].*[A-Fa-f]|[A-Fa-f].*[0-9]", 3.0),  # hexadecimal
    (r"^([A-Za-z0-9_-]+=)?[0-9a-z]{24,}=*$", r"(^|=)(?=[a-z]*[0-9])[0-9]*[a-z][0-9a-z]*=*$", 3.6),  # base 36
    (r"^([A-Za-z0-9_-]+=)?[0-9A-Z]{24,}=*$", r"(^|=)(?=[A-Z]*[0-9])[0-9]*[A-Z][0-9A-Z]*=*$", 3.55),  # base 32
    (r"^[A-Za-z0-9]*$", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", 3.9),  # letters and digits
    (r"^[A-Za-z0-9+/_=-]*$", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", 4.0),  # base 64
)

# Names in front of a key or in the path to it that say nothing about the key itself; they are taken off before it is judged.
NAMES = r"(?i)(?<![A-Za-z0-9+])[a-z]*(?:example|sample|placeholder|changeme)[a-z]*(?:[/_=-]+|$)"

# Harmless strings that look random: UUIDs, integrity hashes, alphabets, placeholders, and paths of words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^sha(256|384|512)-"
    r"|(?i:abcdefghij|0123456789|example|sample|placeholder|changeme|xxxxxx)"
    r"|^/?([A-Za-z]+[/_-])+[A-Za-z]+$"
)


def _peak_entropy(candidate: Column, window: int) -> Column:
    """The highest Shannon entropy of any ``window`` successive characters."""
    return once(F.split(candidate, ""), lambda chars: _peak_entropy_of(chars, window))


def _peak_entropy_of(chars: Column, window: int) -> Column:
    part = lambda first: F.slice(chars, first, F.lit(window))
    count = lambda first, c: F.size(F.filter(part(first), lambda x: x == c)).cast("double")
    # A window's entropy is log2(window) - sum / window, with the sum over its characters c of n_c * log2(n_c).
    term = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    first_sum = F.aggregate(part(F.lit(1)), F.lit(0.0), lambda s, c: s + F.log2(count(F.lit(1), c)))

    def slide(state: Column, i: Column) -> Column:
        leaving, entering = F.get(chars, i - 1), F.get(chars, i + (window - 1))
        before, after = count(i, leaving), count(i + 1, entering)
        total = state["sum"] + term(before - 1) - term(before) + term(after) - term(after - 1)
        moved = F.when(leaving == entering, state["sum"]).otherwise(total)
        return F.struct(moved.alias("sum"), F.least(state["least"], moved).alias("least"))

    steps = F.sequence(F.lit(0), F.size(chars) - window)
    start = F.struct(first_sum.alias("sum"), first_sum.alias("least"))
    least = F.aggregate(steps, start, lambda s, i: F.when(i == 0, s).otherwise(slide(s, i)))["least"]
    return F.log2(F.lit(float(window))) - least / window


def _looks_random(candidate: Column) -> Column:
    """Whether the candidate holds a random string, whatever names stand around it."""
    return once(F.regexp_replace(candidate, NAMES, ""), _is_random)


def _is_random(candidate: Column) -> Column:
    threshold = F.coalesce(*[F.when(F.rlike(candidate, F.lit(all_)), F.when(F.rlike(candidate, F.lit(some)), least)) for all_, some, least in ENTROPY_CLASSES])
    return F.coalesce(
        F.when((F.char_length(candidate) >= WINDOW) & threshold.isNotNull() & ~F.rlike(candidate, F.lit(ALLOWED)), _peak_entropy(candidate, WINDOW) >= threshold), F.lit(False)
    )


# Pattern and test of each kind, in the order in which spans with the same start are listed.
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (ASSIGN, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
    "access": (ACCESS, lambda m: F.lit(True)),
    "hex": (HEX, lambda m: F.lit(True)),
    "entropy": (CANDIDATE, _looks_random),
}


def _describe(holds: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda match: F.struct(F.char_length(match).alias("length"), holds(match).alias("holds"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    ``spans`` lists the secrets as structs ``start, kind, end``, by start and then in the order of ``KINDS``;
    ``kind`` is the place there.  A null or empty text has none.  Repeated rows are searched one by one.
    """
    text = F.coalesce("text", F.lit(""))
    columns = {}
    for kind, (pattern, holds) in KINDS.items():
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        described = F.transform(matches, _describe(holds))
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        columns[kind] = F.when(F.size(matches) > 0, F.arrays_zip(gaps.alias("gap"), described.alias("match")))
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *[c.alias(k) for k, c in columns.items()]), "matches")
    found = None
    for place, kind in enumerate(KINDS):
        part = rows.where(F.col(kind).isNotNull()).select("row", F.lit(place).alias("kind"), F.posexplode(kind).alias("nth", "found"))
        found = part if found is None else found.unionByName(part)
    length = F.coalesce("found.match.length", F.lit(0))
    along = Window.partitionBy("row", "kind").orderBy("nth")
    ends = found.select("row", "kind", F.sum(F.col("found.gap") + length).over(along).alias("end"), length.alias("length"), "found.match.holds")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end")
    spans = ends.where("holds").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans as text, and a digest of those found by pattern."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))
    spans = F.col("spans")
    by_kind = lambda kind: F.filter(spans, lambda s: s["kind"] == list(KINDS).index(kind))
    return find_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        *[F.size(by_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] < list(KINDS).index("entropy"))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
