"""Importance sampling, clustering and quality rules against brute force, on small made-up tables."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from tagscope.llm import clustering, importance, quality_rules

SCHEMA = "doc_id long, text string, source string, row string, key int"


def made_up_documents(spark):
    """Invented documents with nulls, ties, repeated rows, long texts and letters beyond ASCII."""
    r = random.Random(11)
    words = ["Alpha", "beta", "gamma-ray", "Ünder", "über", "x1", "日本", "a", "the", "#", "don't"]
    texts = [None, "", " \t\n", "one", *[" ".join(r.choice(words) for _ in range(r.choice([3, 19, 20, 45, 4000]))) for _ in range(60)]]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "x", 1) for i, t in enumerate(texts)]
    return rows + rows[:8]


def plain_words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_checksums_of_runs_from_prefixes():
    texts = ["Some words, and some MORE words", None, "", "é é x", "w" * 70000 + " end"]
    hashes, owners, counts = importance.feature_hashes([t and t.encode() for t in texts], 3)
    expected = []
    for n in (1, 2, 3):
        for i, t in enumerate(texts):
            w = plain_words(t)
            expected += [(i, zlib.crc32(" ".join(w[k : k + n]).encode())) for k in range(len(w) - n + 1)]
    assert list(zip(owners.tolist(), hashes.tolist())) == expected
    assert counts.tolist() == [len(plain_words(t)) for t in texts]


def test_importance_sample(spark):
    rows = made_up_documents(spark)
    target = ["alpha beta beta", None, "new words über all"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = importance.importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=2, buckets=50)
    features = lambda t: [" ".join(w[k : k + n]) for w in [plain_words(t)] for n in (1, 2) for k in range(len(w) - n + 1)]
    bucket = lambda f: zlib.crc32(f.encode()) % 50
    s = collections.Counter(bucket(f) for r in rows for f in features(r[1]))
    t = collections.Counter(bucket(f) for x in target for f in features(x))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
    expected, able = [], []
    for doc_id, text, *_ in rows:
        own = features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        (able if len(plain_words(text)) >= 20 else expected).append((doc_id, len(own), weight, score))
    able.sort(key=lambda r: (-r[3], r[0]))
    drawn = len(able) * 30 // 100
    expected = [(*r, None) for r in expected] + [(*r, n + 1 if n < drawn else None) for n, r in enumerate(able)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_importance_sample_of_odd_tables(spark):
    docs, nothing = spark.createDataFrame(made_up_documents(spark), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert importance.importance_sample(nothing, docs).count() == 0
    assert importance.importance_sample(docs, nothing).count() == docs.count()
    drawn = importance.resembling_documents(docs, docs, percent=50)
    able = sum(len(plain_words(r.text)) >= 20 for r in docs.collect())
    assert drawn.columns == docs.columns and drawn.count() == able // 2


def test_nearest_centroids_against_all_distances():
    r = np.random.default_rng(1)
    for clusters in (1, 2, 9, 40):
        centroids = r.integers(-4, 5, (clusters, 3))  # close together, so that there are ties and equal centroids
        points = r.integers(-6, 7, (500, 3))
        apart = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, least = clustering.nearest_centroids(points, centroids)
        assert (nearest == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def test_cluster_vectors(spark):
    r = np.random.default_rng(5)
    rows = [(i, [int(x) for x in r.integers(-50, 50, 4) + 100 * (i % 3)]) for i in range(200)]
    rows += rows[:50] + [(900, [1, 2]), (901, [])]
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5), 5, 4, 4)
    kept = [(i, v) for i, v in rows if len(v) == 4]
    first = sorted(kept, key=lambda x: (hashlib.sha256(f"3:{x[0]}".encode()).hexdigest(), x[1]))[:5]
    centres = [v for _, v in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(4):
        groups = collections.defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if groups[n] else c for n, c in enumerate(centres)]
    assert centroids.tolist() == centres
    assert sorted(map(tuple, found.collect())) == sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept)
    few, _ = clustering.cluster_vectors(spark.createDataFrame(rows[:2], "vec_id long, vector array<long>"), 5, 4, 4)
    assert few.count() == 2
    none, _ = clustering.cluster_vectors(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert none.count() == 0


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {p for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_measures(spark):
    r = random.Random(3)
    rows = made_up_documents(spark)
    phrase = "one two three four five six seven eight nine"
    rows += [(100, f"{phrase}\n{phrase}\n\n {phrase} ten\n" + " ".join(str(r.random()) for _ in range(90)), "s", "x", 1), (101, "a " * 50, None, "x", 1)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(tuple, found.select("doc_id", *measures).collect())) == sorted((r[0], *expected_measures(r[1])) for r in rows)
    assert quality_rules.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_lines(spark):
    text = lambda n: " ".join(f"word{n}x{k}" for k in range(25))
    menu = "Home | About | " + " ".join(f"link{k}" for k in range(20))
    # Thirty texts that are mostly menu, thirty copies of one good text, and good texts of another source with the menu.
    rows = [(i, f"{menu}\n{' '.join(f'own{i}x{k}' for k in range(3))}", "a", "x", 1) for i in range(30)]
    rows += [(100 + i, text(0), "a", "x", 1) for i in range(30)] + [(200 + i, f"{menu.upper()}\n{text(i)}", "b", "x", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert kept == {r[0]: r[0] >= 100 for r in rows}
    cut = quality_rules.without_common_lines(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {r[0]: r[1] if r[0] >= 100 else r[1].split("\n")[1] for r in rows}
