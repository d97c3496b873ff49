from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_tables_equal, run_sql
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, sort_expected_rows
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import exact_dedup, jobs, jobs_sql, sieve


def test_job_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.01"
    actual = jobs.exact_copies(spark, str(data_dir)).toArrow()
    assert_tables_equal(actual, run_sql(data_dir, jobs_sql.EXACT_COPIES))


@pytest.mark.parametrize("sieve_words", [sieve.SIEVE_WORDS, 1])
def test_groups_edge_case_rows_without_python_udfs_for_any_prefilter_size(
    spark, tmp_path, monkeypatch, capsys, nothing_is_small, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    extra_rows = [(100 + n, f"text {n // 2 if n < 200 else n}") for n in range(400)]
    create_documents_df(spark, EDGE_CASE_DOCS + extra_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    duplicates_df = jobs.exact_copies(spark, str(tmp_path))
    assert_tables_equal(
        duplicates_df.toArrow(), run_sql(tmp_path, jobs_sql.EXACT_COPIES)
    )
    duplicates_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    rows = [(1, "abcd-1"), (2, "ABCD-2"), (3, "xbcd-1"), (4, "abcd-longer")]
    digests_df = exact_dedup._with_digests(
        create_documents_df(spark, rows), col("doc_id"), prefix_length=4
    )
    assert collect_sorted_rows(
        digests_df.where("digest IS NOT NULL").select("row")
    ) == [(1,), (2,)]


def test_keeps_exactly_one_row_per_text(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    last_by_text = {
        plain.ascii_lower(text): (doc_id, text)
        for doc_id, text in sort_expected_rows(EDGE_CASE_DOCS)
    }
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == sort_expected_rows(last_by_text.values())


def test_empty_input_has_no_duplicates(spark):
    empty_df = create_documents_df(spark, [])
    assert collect_rows(exact_dedup.find_exact_duplicates(empty_df)) == []
    assert collect_rows(exact_dedup.drop_exact_duplicates(empty_df)) == []
