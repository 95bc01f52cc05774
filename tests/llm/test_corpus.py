"""The corpus operators against brute force, on small made-up documents with nulls, ties and repeated rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagscope.llm import (
    exact_copies,
    fuzzy_lines,
    language,
    near_copies,
    packing,
    repeated_passages,
    secret_scan,
    sharding,
    tables,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, row string, size int, name string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_texts():
    """Invented documents: copies, near copies, shared passages, blanks only, one long text, nulls."""
    r = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in ("ar", "él", "in") for c in ("o", "us", "mat", "ß")]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    base, shared = text(120), text(30)
    near = base.split()
    near[60] = "changed"
    texts = [base, " ".join(near), base.replace(" ", "\n"), None, "", " \t\n", "one", text(9000), shared + " " + text(40)]
    return texts + [text(50) + "\n" + shared + "\n" + text(20), shared, shared.upper(), "12 34", *[text(n) for n in (3, 12, 13, 14, 80)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else "en", None if i % 7 == 3 else f"s{i % 3}", "x", 1, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_exact_copies(docs, empty):
    groups = collections.defaultdict(list)
    for i, t in texts_of(docs).items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    for size in (7, 4096):
        assert {r[0]: tuple(r[1:]) for r in exact_copies.exact_copies(docs, size).collect()} == expected
    assert exact_copies.exact_copies(empty).count() == 0
    kept = exact_copies.without_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(expected[r.doc_id][3] for r in kept.collect()) == sorted({e[3] for e in expected.values()})


def test_repeated_passages(docs, empty):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts_of(docs).items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    for r in repeated_passages.without_repeats(docs).collect():
        own, gone = words[r.doc_id], set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < r.doc_id:
                gone.update(range(k, k + 13))
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_repeated_passages_of_rows_with_one_id(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [(5, " ".join(words[:30])), (5, " ".join(words[10:])), (None, " ".join(words)), (7, " ".join(words[:13])), (2, "short")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = [(r.doc_id, r.n_words, r.n_removed) for r in repeated_passages.without_repeats(rows).collect()]
    assert sorted(found, key=repr) == sorted([(5, 30, 0), (5, 30, 20), (None, 40, 0), (7, 13, 13), (2, 1, 0)], key=repr)


def test_near_copies(docs, empty):
    sets = {}
    for i, t in texts_of(docs).items():
        w = t.split()
        sets[i] = frozenset(tuple(w[k : k + 5]) for k in range(len(w) - 4)) or frozenset([tuple(w)])
    found = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    assert set(found) == set(sets)
    for i, s in sets.items():
        near = {t for t in set(sets.values()) if t != s and len(s & t) >= 0.8 * len(s | t)}
        assert found[i].n_links == len(near)
        assert found[i].copy_of == min(j for j, t in sets.items() if t == s)
    assert found[1].class_id == 0
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_in_several_blocks(spark):
    r = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in r.sample(range(200), 200)] * 2
    rows = [(i, t + " end" * (i >= 200)) for i, t in enumerate(texts)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 399)}


def test_fuzzy_lines(spark, empty):
    line = "the quick brown fox jumps over the lazy dog near the old river bank on day"
    texts = [f"1 {line}\nother words here", f"2 {line}\n\n1 {line}", None, "Other Words Here\nonly once"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.removed) for r in fuzzy_lines.repeated_lines(rows).collect()}
    assert found == {0: (2, []), 1: (2, [0, 2]), 2: (0, []), 3: (2, [0])}
    assert fuzzy_lines.repeated_lines(empty).count() == 0


def test_fuzzy_lines_differ_late_in_their_words(spark):
    lines = ["2021-01-05", "2021-01-28", "https://one.example/a", "https://two.example/b", "東京都千代田区丸の内一丁目", "東京都千代田区丸の外二番地"]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert all(r.removed == [] for r in fuzzy_lines.repeated_lines(rows).collect())


def test_fuzzy_lines_against_all_pairs(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 9)))
    lines = [" ".join(word() for _ in range(r.choice([1, 4, 30, 60]))) for _ in range(30)]
    for _ in range(90):  # edits of earlier lines, near and far, so that some only hang together through others
        words = r.choice(lines).split()
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = word()
        lines.append(" ".join(words))
    sets = [{x[k : k + 8] for k in range(max(1, len(x) - 7))} for x in lines]
    first = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {x.doc_id: x.removed for x in fuzzy_lines.repeated_lines(rows).collect()}
    assert found == {i: [0] if x != i else [] for i, x in enumerate(first)}


def test_large_buckets_of_lines_are_dealt_without_losing_links(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    lines = []
    for _ in range(3):  # made-up notices that drift, so that their ends hang together only through the lines between
        notice = r.sample(words, 40)
        for _ in range(40):
            notice[r.randrange(40)] = r.choice(words)
            lines.append(" ".join(notice))
    rows = spark.createDataFrame([(i, i, x) for i, x in enumerate(lines)], "a long, b long, line string")
    groups = []
    for part_lines in (3, 256):
        found = collections.defaultdict(set)
        for x in fuzzy_lines.line_components(rows, part_lines=part_lines).collect():
            found[x.component].add(x.a)
        groups.append(sorted(map(sorted, found.values())))
    assert groups[0] == groups[1] and len(groups[0]) >= 3 and sum(map(len, groups[0])) >= 110


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_packing(docs, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    sequences = collections.defaultdict(list)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, t in texts_of(docs).items():
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4")
        own = [pieces.pop((i, n)) for n in range(-(-len(ids) // 1024))]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    assert not pieces
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for s in sequences.values():
        assert [o for o, _ in sorted(s)] == [0, *np.cumsum([n for _, n in sorted(s)])[:-1]] and sum(n for _, n in s) <= 1024
    assert len(sequences) == packing.fewest_sequences(np.array([r.length for r in rows]), 1024)
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_language_held_out(spark, sf_dir):
    found = language.document_languages(spark, sf_dir)
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    held = found.join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 0


def test_language_odd_texts(docs, empty):
    assert language.fit(empty).predict("some text") == ("und", 0.0)
    kept = language.in_wanted_language(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {3, 4, 5, 12}
    assert language.in_wanted_language(docs, ["fr"]).count() == 0


def test_language_stage_without_labels(docs):
    kept = language.in_wanted_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {3, 4, 5, 12}


def test_language_stage_drops_other_languages(spark):
    # Made-up sentences in two languages, and a row of signs and letters that is neither.
    english = ["the cat and the dog went with the man to the house", "there was nothing that they would not have thought of"]
    german = ["der hund und die katze sind mit dem mann nach hause gegangen", "es gibt nichts was sie nicht auch gedacht haben"]
    rows = [(None, f"{t} {n}", lang, "s") for n in range(9) for lang, texts in (("en", english), ("de", german)) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = language.in_wanted_language(docs, ["de"]).collect()
    assert len(kept) == 18 and {r.lang for r in kept} == {"de"}


def test_secrets(spark, empty):
    # Made-up credentials.
    texts = ['é password = "hunter22x" token: abc', "AKIA" + "Q7" * 8 + " deadbeef" * 2, "0123456789abcdef" * 2, None, "k=Zx81Qm4Lr7Tb2Vn9Kc5Wd3Hs6"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(rows).collect()}
    assert found == {0: [(2, 0, 23)], 1: [(0, 1, 20)], 2: [(0, 2, 32)], 3: [], 4: [(0, 3, 27)]}
    assert secret_scan.find_secrets(empty).count() == 0


def test_secrets_beside_harmless_words(spark):
    # Made-up keys behind names and in paths; the last texts are placeholders, a number of a known form and a path.
    key = "Zx81Qm4Lr7Tb2Vn9Kc5Wd3Hs6Yp0"
    secret = [f"sample_key={key}", f"https://host/example/{key}", f"{key}/example", f"Example={key}"]
    harmless = ["EXAMPLE" + key, "sample-550e8400-e29b-41d4-a716-446655440000", "example/of/a/path/that/goes/on/Placeholder"]
    rows = spark.createDataFrame(list(enumerate(secret + harmless)), "doc_id long, text string")
    found = {r.doc_id: bool(r.spans) for r in secret_scan.find_secrets(rows).collect()}
    assert found == {i: i < len(secret) for i in range(len(secret + harmless))}


def test_secrets_with_letters_of_one_case(spark):
    # Made-up keys, one of each class, alone and after a name; the last two texts hold none.
    lower, upper = "q7x2m9kd4vz8w1tr5hb3nj6yp0cguslf", "MZXW6YTBOI5GK3DPQ2HJ7RVNUA4SCLEF"
    texts = [lower, f"see {upper}==", f"id={lower}", "gggggggggggggggggggggggggzzzz1", "NUMBER1NUMBER1NUMBER1NUMBER1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(rows).collect()}
    assert found == {0: [(0, 3, 32)], 1: [(4, 3, 38)], 2: [(0, 3, 35)], 3: [], 4: []}


def test_shards(docs, empty):
    rows = sharding.shard_by_metadata(docs.where("doc_id <> 7"), 3).collect()
    sizes = collections.Counter()
    slots = collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() - 1 and set(sizes) == {0, 1, 2}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert sharding.shard_by_metadata(empty, 3).count() == 0


def test_shards_keep_sources_with_the_same_start_apart(spark):
    rows = [(i, "some text", "en", f"web_crawl_{'ab'[i % 2]}") for i in range(40)]
    shards = sharding.shard_by_metadata(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 2)
    assert len({(r.shard, r.doc_id % 2) for r in shards.collect()}) == 2


def test_vector_search(spark):
    r = np.random.default_rng(2)
    vectors = [[float(x) for x in r.normal(size=6)] for _ in range(900)] + [[0.5] * 6] * 400 + [None, [1.0, None], [float("nan")], []]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = vector_search.whole_vectors(rows)
    known = {v.vec_id: np.array([*v.vector, *[0] * (6 - len(v.vector))], int) for v in whole.collect()}
    queries = [q for q in known if q % 100 == 0]
    expected = []
    for q in queries:
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = vector_search.highest_products(whole, whole.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.highest_products(whole.limit(0), whole.limit(0)).count() == 0


def test_stored_texts_are_small(spark, tmp_path):
    # Made-up texts of random words.
    words = F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.concat(F.lit("word"), F.pmod(F.xxhash64("id", i), F.lit(1000))))
    texts = spark.range(0, 5000, 1, 1).select(F.array_join(words, " ").alias("text"))
    texts.write.option("compression", "snappy").parquet(str(tmp_path / "snappy"))
    size = lambda df: sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
    assert size(tables.store(texts, "texts")) < 0.8 * size(spark.read.parquet(str(tmp_path / "snappy")))
