"""The join of nearly equal labels finds the same pairs as comparing all of them."""

import random

from tagscope.operators.spelling import similar_labels


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_labels_against_all_pairs(spark):
    r = random.Random(2)
    known = ["", "a", "ab", *["".join(r.choice("abñ ") for _ in range(r.randint(3, 24))) for _ in range(60)]]
    labels = []
    for text in known * 4:  # made-up misspellings, some of them too far off
        for _ in range(r.randint(0, 1 + len(text) // 4)):
            at = r.randint(0, len(text))
            text = text[:at] + r.choice(["", "a", "x"]) + text[at + r.randint(0, 1) :]
        labels.append(text)
    table = lambda texts: spark.createDataFrame([(f"<{t}>", t) for t in sorted(set(texts))], "label string, folded string")
    expected = {(f"<{a}>", f"<{b}>", distance(a, b)) for a in labels for b in known if a and b and 5 * distance(a, b) <= max(len(a), len(b))}
    assert {tuple(x) for x in similar_labels(table(labels), table(known)).collect()} == expected
