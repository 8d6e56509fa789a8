import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def write_inputs(spark, input_dir, rows) -> str:
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(input_dir / "documents.parquet")
    )
    benchmark_df = table(
        spark, [(1, random_text(30, 500))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_drops_expected_rows_and_rerun_resumes(spark, tmp_path, monkeypatch):
    clean_rows = [(doc_id, random_text(100, doc_id), "en") for doc_id in range(20)]
    clean_rows += [
        (None, random_text(100, 20), None),
        (21, random_text(5000, 21), "en"),
    ]
    rows_to_drop = [
        (100, None, "en"),
        (101, "1234 !!!", None),
        (-1, random_text(100, 1).upper(), "en"),
        clean_rows[2],
        (102, random_text(100, 3) + " more", "en"),
        (103, f"{random_text(100, 103)} {random_text(30, 500)}", "en"),
    ]
    input_dir = write_inputs(spark, tmp_path, clean_rows + rows_to_drop)
    output_dir = tmp_path / "stages"

    chunks_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    stage_outputs = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [len(output) - len(clean_rows) for output in stage_outputs] == [4, 2, 1, 0]
    assert all(
        output.column_names == table(spark, [], DOCUMENTS_SCHEMA).columns
        for output in stage_outputs
    )
    assert {chunk.doc_id for chunk in chunks_df.collect()} == {
        row[0] for row in clean_rows
    }
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, input_dir, str(output_dir)).count()
        == chunks_df.count()
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).count() == 0
