import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from tests.llm.support import EDGE_CASE_ROWS, row_multiset, get_executed_plan, table
from ultralake.llm import jobs
from ultralake.llm.digest_index import DigestIndex, drop_exact_duplicates, text_digest

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_job_matches_reference_sql(spark, data_dir, tmp_path):
    sample_df = spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
    documents_df = sample_df.select("doc_id", "text").unionByName(
        table(spark, EDGE_CASE_ROWS), True
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )

    result_df = jobs.exact_duplicates(spark, str(tmp_path))

    assert row_multiset(result_df) == Counter(
        connection.sql(jobs.EXACT_DUPLICATES_SQL).fetchall()
    )


def test_digest_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    rows = [(1, "ÄB"), (2, "Äb"), (3, "äb"), (4, None), (5, ""), (None, "")]

    result_df = DigestIndex(spark).admit(table(spark, rows))

    assert set(row_multiset(result_df, *RESULT_COLUMNS)) == {
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 3, False),
        (5, 5, 3, True),
        (None, 5, 3, False),
    }
    digest = result_df.filter("doc_id = 1").first().text_sha256
    assert digest == hashlib.sha256("Äb".encode()).hexdigest()


def test_index_persists_after_drop_table_and_ingestion_is_idempotent(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.admit(table(spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)]))
    spark.sql(f"DROP TABLE {index.table}")
    reopened_index = DigestIndex(spark, str(tmp_path), buckets=7)
    batch_df = table(spark, [(30, "TEXT 1"), (31, "new"), (32, "new")])

    results = [
        row_multiset(reopened_index.admit(batch_df), *RESULT_COLUMNS) for _ in range(2)
    ]

    expected = Counter([(30, 1, 1, False), (31, 32, 2, False), (32, 32, 2, True)])
    assert results == [expected, expected]
    assert (reopened_index.buckets, reopened_index.entries().count()) == (2, 21)
    for file in tmp_path.rglob("*.parquet"):
        digests = pq.read_table(file)["text_sha256"].to_pylist()
        assert digests == sorted(digests)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark):
    digests_df = spark.range(9).selectExpr("string(id) AS text").select(text_digest())

    plan = get_executed_plan(
        DigestIndex(spark, buckets=4).merge(digests_df, "left_anti")
    )

    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_deduplication_handles_identical_rows_and_empty_input(spark):
    documents_df = table(spark, [(1, "a"), (2, "A"), (2, "A"), (2, "b")])

    deduplicated_df = drop_exact_duplicates(documents_df)

    assert deduplicated_df.columns == documents_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == {(2, "A"): 1, (2, "b"): 1}
    assert drop_exact_duplicates(table(spark, [])).count() == 0
