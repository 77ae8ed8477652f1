"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline
from razao.llm import minhash


def test_near_copies_at_82_percent_are_dropped(spark):
    words = [f"w{k}" for k in range(204)]
    edited = [*words[:184], *(f"x{k}" for k in range(20))]      # 180 of 220 shingles are shared
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, "another text of more than five words")]
    kept = minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_stages_keep_rows_with_null_and_repeated_ids(spark, tmp_path):
    texts = [(None, "first text of a row without an id"), (None, "second and quite different words, also without one"),
             (7, "a row that was delivered twice"), (7, "a row that was delivered twice"),
             (7, "other words under the same id as before"), (8, "the only row with this id")]
    documents = spark.createDataFrame([(i, t, "en") for i, t in texts], "doc_id long, text string, lang string")
    spark.createDataFrame([(8, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, apply in corpus_pipeline.STAGES[:4]:
        found = [(r.doc_id, r.text) for r in apply(spark, documents, str(tmp_path)).collect()]
        assert set(found) == set(texts), name
        if name != "mixing":        # which may repeat documents
            assert len(found) == (5 if "deduplication" in name else 6), name
