"""Rules that tell usable documents from menus, notices and other repeated matter.

Each text is measured on its own: words, symbols, repeated lines and repeated runs of eight words.  Then lines are
compared across documents.  A line's hash counts the different texts of the same source that have it, and a line in too
many of them is common matter such as a menu or a notice.  A document that loses most of its characters with its common
lines is depleted and rejected.

Exact copies of a text count once, so that copying a good document does not make its lines common.  All of it is built
from SQL functions; only hashes and lengths of lines are shuffled, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BLANKS, number_rows, once, read_table, store

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A line is common if more texts of its source have it than both of these allow.
MOST_TEXTS, MOST_TEXTS_SHARE = 20, 0.01
LEAST_LEFT_SHARE = 0.3
BLANK_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(words: Column, window: int) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(words) - window)
    runs = once(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i + 1, F.lit(window)))))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        same = lambda s, run, i: F.coalesce(F.get(s, i)["run"] == run["run"], F.lit(False))
        again = once(placed, lambda s: F.filter(s, lambda run, i: same(s, run, i - 1) | same(s, run, i + 1)))
        begin = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        add = lambda total, at: F.struct((total["words"] + F.least(F.lit(window), at - total["last"])).alias("words"), at.alias("last"))
        return F.aggregate(F.array_sort(F.transform(again, lambda run: run["at"])), begin, add)["words"]

    found = once(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) >= window, found).otherwise(0)


def _line_key(source: Column, line: Column) -> Column:
    """A hash of the line and its source; lines are equal without case and outer blanks."""
    return F.xxhash64(source.isNull(), source, F.lower(F.btrim(line, F.lit(BLANK_CHARACTERS))))


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARACTERS)) != "")


def measure_texts(docs: DataFrame) -> DataFrame:
    """A row for every row of ``docs``: ``row, doc_id, host, text_hash``, the measures and ``lines`` (``key, chars``).

    A null text is empty, and a null source is a source of its own.
    """
    text = F.coalesce("text", F.lit(""))
    measures = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words, WINDOW_WORDS).cast("long").alias("n_repeat_words"),
    )
    described = lambda lines: F.struct(
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(lines, lambda x: F.struct(_line_key(F.col("source"), x).alias("key"), F.char_length(x).alias("chars"))).alias("lines"),
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64(F.col("source").isNull(), "source").alias("host"),
        F.xxhash64(text).alias("text_hash"),
        once(F.array_remove(F.split(text, BLANKS), ""), measures).alias("of_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        once(_lines(text), described).alias("of_lines"),
    )
    return store(rows, "measures").select("row", "doc_id", "host", "text_hash", "of_words.*", "n_symbols", "of_lines.*")


def common_lines(measured: DataFrame, most_texts: int = MOST_TEXTS, most_share: float = MOST_TEXTS_SHARE) -> DataFrame:
    """``key`` of every line that more texts of its source have than both limits allow."""
    texts = measured.dropDuplicates(["host", "text_hash"])
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("n_texts"))
    lines = texts.select("host", F.explode(F.array_distinct("lines.key")).alias("key"))
    counts = lines.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_texts)
    return store(counts.join(sizes, "host").where(F.col("n") > most_share * F.col("n_texts")).select("key"), "common-lines")


def judge_documents(docs: DataFrame, least_left: float = LEAST_LEFT_SHARE) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id``, its measures, ``common_chars``, ``base_failed`` and ``kept``.

    ``base_failed`` tells that a text is too short or repeats itself too much.  ``kept`` is false for these and for
    texts with less than ``least_left`` of the characters in their lines left once common lines are gone.  Repeated rows
    are judged one by one.
    """
    measured = measure_texts(docs)
    lines = measured.select("row", F.explode("lines").alias("line")).select("row", "line.key", "line.chars")
    lost = lines.join(common_lines(measured), "key").groupBy("row").agg(F.sum("chars").alias("common_chars"))
    all_chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda total, n: total + n)
    judged = measured.withColumn("chars", all_chars).drop("lines", "host", "text_hash").join(lost, "row", "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    common = F.coalesce("common_chars", F.lit(0))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        common.alias("common_chars"),
        failed.alias("base_failed"),
        (~failed & (F.col("chars") - common >= least_left * F.col("chars"))).alias("kept"),
    )


def without_common_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the common lines cut out of every text; all other columns and rows stay as they are."""
    common = common_lines(measure_texts(docs)).select(F.col("key").alias("common"))
    numbered = number_rows(docs)
    keys = F.transform(_lines(F.col("doc.text")), lambda x: _line_key(F.col("doc.source"), x))
    found = numbered.select("row", F.explode(F.array_distinct(keys)).alias("key")).join(common, F.col("key") == F.col("common"))
    cut = found.groupBy(F.col("row").alias("cut_row")).agg(F.collect_set("key").alias("cut"))
    joined = numbered.join(cut, F.col("row") == F.col("cut_row"), "left")
    stays = lambda x: ~F.array_contains("cut", _line_key(F.col("doc.source"), x))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(F.filter(F.split("doc.text", "\n"), stays), "\n"))
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures, and whether it passes all rules."""
    return judge_documents(read_table(spark, base_dir, "documents"))
