from __future__ import annotations

import corpus_pipeline
from dayledger.llm.scratch import written


def test_encoded_documents_hold_the_training_order(spark):
    docs = spark.createDataFrame([(i, f"text of {i} words", "abc"[i % 3]) for i in range(60)], "doc_id int, text string, source string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = corpus_pipeline.mix_by_source(spark, docs, "")
        want = [r.doc_id for r in ordered.collect()]
        stored = written(ordered, "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(stored.inputFiles()) > 1
    rows = corpus_pipeline.encode(spark, stored, "").collect()
    assert len({r.position for r in rows}) == len(rows)
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.position)] == want


def run_on(spark, folder: str, docs: list[tuple]) -> list:
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(i, text, None, "a", None if text is None else len(text)) for i, text in docs]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_empty_tables(spark, tmp_root):
    assert run_on(spark, tmp_root, []) == []


def test_short_texts_and_near_copies_go(spark, tmp_root):
    text = " ".join(f"word{i}" for i in range(60))
    near = text.replace("word30", "changed")
    other = " ".join(f"other{i}" for i in range(60))
    rows = run_on(spark, tmp_root, [(1, text), (2, near), (3, "too short"), (4, other), (5, None), (6, text)])
    assert sorted(r.doc_id for r in rows) == [1, 4]
