"""The corpus pipeline on a small table: stages take effect, and clean unique documents stay."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_documents(spark, sf_small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf_small).checkpoint()
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty(), name
        counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[1] > counts[2]
    assert docs.select("text").distinct().count() == docs.count()
    good = spark.read.parquet(f"{sf_small}/labels.parquet").where("quality = 1").select("doc_id")
    first = corpus_pipeline.keep_good_documents(spark, spark.read.parquet(f"{sf_small}/documents.parquet"), sf_small)
    assert good.join(first, "doc_id", "left_anti").count() <= 0.01 * good.count()
    assert corpus_pipeline.run(spark, sf_small).agg(F.min("n_tokens")).first()[0] >= 0


def test_missing_and_repeated_ids_lose_no_text(spark, sf_small):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    near = text("c").replace("c39", "other")
    rows = [(1, text("a")), (1, text("b")), (2, text("a")), (None, text("c")), (None, near), (None, text("d")), (3, None), (3, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, sf_small)
    assert sorted(r.text or "" for r in exact.collect()) == sorted(["", text("a"), text("b"), text("c"), near, text("d")])
    left = [r.text or "" for r in corpus_pipeline.drop_near_copies(spark, exact, sf_small).collect()]
    assert len(left) == 5 and {"", text("a"), text("b"), text("d")} < set(left)
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), sf_small).count() == 0
