from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from runwatch.storage.files import exists
from runwatch.storage.scratch import snapshot_to_parquet
from tests.builders import frame
from tests.comparison import values
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_corpus(spark, folder, docs_df, labels=(), items=()) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(spark, "item_id long, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_item = f"{generate_text(-1, 25)}? {generate_text(-2, 5)}."
    texts = [generate_text(10 + n, 120) for n in range(200)]
    toxic_ids = range(0, 40)
    duplicate_ids = range(40, 60)
    contaminated_ids = range(60, 70)
    for n in toxic_ids:
        # A made-up word used as a placeholder for a toxic term.
        texts[n] += " grumplewort"
    for n in duplicate_ids:
        texts[n] = apply_random_edits(texts[40], n, n % 2)
    for n in contaminated_ids:
        texts[n] += f" {benchmark_item}"
    docs_df = documents(
        spark, [(n, text, "aa", "abc"[n % 3]) for n, text in enumerate(texts)]
    )
    labels = [(n, int(n in toxic_ids)) for n in range(0, 200, 2)]
    folder = write_corpus(spark, tmp_path, docs_df, labels, [(0, benchmark_item)])

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].columns == docs_df.columns
        results.append(snapshot_to_parquet(stage(spark, results[-1], folder)))
    ids = [values(result_df, "doc_id") for result_df in results]
    assert [set(before) - set(after) for before, after in zip(ids[:3], ids[1:])] == [
        {*toxic_ids},
        {*duplicate_ids[1:]},
        {*contaminated_ids},
    ]
    assert set(ids[4]) < set(ids[3]) and ids[5] == ids[4]
    assert Counter(values(results[4], "source")) == {"a": 82, "b": 33, "c": 16}
    assert set(Counter(values(results[5], "shard")).values()) == {8, 9}


def test_edge_case_rows_and_extra_columns_pass_through(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    folder = write_corpus(
        spark, tmp_path, docs_df, [(0, 1), (3, None), (None, 0)], [(None, None)]
    )
    corpus_pipeline.main([folder, f"{folder}/shards"])
    result_df = spark.read.parquet(f"{folder}/shards")
    assert result_df.columns == [*docs_df.columns, "slot", "shard"]
    assert {3, 4, 5, 6, None} <= set(values(result_df, "doc_id"))


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []))
    ).isEmpty()


def test_deletes_intermediate_table_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def record_input(spark, docs_df, folder):
        input_files.append(docs_df.inputFiles()[0])
        exists_by_stage.append([exists(spark, file) for file in input_files])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_input) for name in "abcd"]
    )
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, ["one", "two"]))
    )
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [exists(spark, file) for file in input_files] == [True, False, False, False]
    assert values(result_df, "text") == ["one", "two"]


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    folder = write_corpus(spark, tmp_path, documents(spark, ["one", "two", "three"]))
    checkpoint_dir = f"{tmp_path}/work"

    def set_filter_stages(**conditions: str) -> None:
        stages = [
            (name, lambda _, docs_df, __, name=name: docs_df.filter(conditions[name]))
            for name in conditions
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    set_filter_stages(first="doc_id != 0", second=failing_condition)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, folder, checkpoint_dir)
    set_filter_stages(first=failing_condition, second="doc_id != 1")
    assert values(
        corpus_pipeline.run_with_checkpoints(spark, folder, checkpoint_dir), "text"
    ) == ["three"]
