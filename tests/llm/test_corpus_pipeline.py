"""The corpus stages on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_documents_without_any_label_are_kept_if_they_have_letters(spark):
    rows = [(1, "the river walks", None, "a", 15), (2, "12 !!", None, "a", 5), (3, None, None, "b", None),
            (4, "\u4e2d", None, "b", 1)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_documents_without_an_id_pass_through_all_stages(spark, tmp_path):
    texts = ["the river walks", "a green house", "a green house", "old stone song"]
    rows = [(7 if i == 3 else None, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.decoded for r in found} == set(texts)
    assert len({r.doc_id for r in found}) == 3 and 7 in {r.doc_id for r in found}
