"""The chained stages on a small made-up corpus with a known result."""

import os

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
@pytest.mark.parametrize("lang", ["en", None])
@pytest.mark.parametrize("ids", ["own", "null", "same"])
def test_pipeline(spark, tmp_path, lang, ids):
    texts = [" ".join(f"{w}{n}" for w in "the quick brown fox jumps over some lazy dogs and cats".split() * 12) for n in "abcdef"]
    near = texts[0].rsplit(" ", 1)[0] + " birds"
    texts += [texts[1], texts[1].replace(" ", "  "), near, None, "12 34 --", ""]
    doc_id = {"own": lambda i: i, "null": lambda i: None, "same": lambda i: 5}[ids]
    rows = [(doc_id(i), t, lang, "s", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.start == 0 for r in packed) == 6  # one of each text; copies, near copies and texts without letters are gone
