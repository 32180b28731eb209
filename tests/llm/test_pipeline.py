"""The corpus pipeline from documents to token ids, on rows with repeated and missing ids."""

import os

from tokenizers import Tokenizer

import corpus_pipeline

SHARED = "this line stands in four rows of three documents"
# Made-up documents: (doc_id, text).
DOCS = [
    (1, f"{SHARED}\nalpha beta gamma delta"),
    (1, f"{SHARED}\nsomething quite different from it"),
    (2, f"{SHARED}\nthird text with words of its own"),
    (3, f"{SHARED}\nthe last one keeps the line"),
    (None, "a text without an id stays"),
    (None, "a text without an id stays"),
    (7, None),
    (8, ""),
]


def test_pipeline_on_odd_rows(spark, scratch):
    docs = [(i, t, "en", "a", None if t is None else len(t)) for i, t in DOCS]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, None), (3, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = sorted((r["doc_id"] or 0, tokenizer.decode(r["ids"], skip_special_tokens=False)) for r in out)
    # Too little trusted text to reject by; one row of each group of equal texts; one source, so each is taken once.
    assert got == sorted([
        (1, "alpha beta gamma delta"), (1, "something quite different from it"), (2, "third text with words of its own"),
        (3, DOCS[3][1]), (0, "a text without an id stays"), (7, "")])
    assert all(r["n_tokens"] == len(r["ids"]) for r in out)
