"""End-to-end pipeline tests on a synthetic corpus with injected toxic terms and duplicates."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    create_documents_df,
    generate_text,
    table,
)
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.sources.scratch import materialize


def write_corpus(spark, data_dir, docs, labels) -> str:
    create_documents_df(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean = [
        (n, generate_text(n, 150, language), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    clean += [(60, LONG_TEXT, None), (None, generate_text("no id"), "aa")]
    toxic = [
        (n, f"{generate_text(n, 30)} blorp {generate_text(-n, 30)} blorp", "aa")
        for n in range(100, 120)
    ]
    unknown_lang = [
        (200, None, "aa"),
        (201, "", None),
        (202, "Это совсем другой язык", None),
    ]
    exact_dups = [(-1, clean[0][1].upper(), "aa"), clean[1]]
    near_dups = [(300, LONG_TEXT + " the ing", "aa")]
    labels = [(n, int(n >= 100)) for n in (*range(60), *range(100, 116))]
    data_dir = write_corpus(
        spark, tmp_path, clean + toxic + unknown_lang + exact_dups + near_dups, labels
    )

    docs = jobs.read_table(spark, data_dir, "documents")
    drops_by_stage = [toxic, unknown_lang, exact_dups, near_dups]
    for stages_run, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
        expected_ids = [
            row[0]
            for row in sum(drops_by_stage[stages_run:], clean)
            if row[0] is not None
        ]
        assert collect_sorted_rows(docs.select("doc_id")) == [
            (None,),
            *zip(sorted(expected_ids)),
        ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    token_counts = dict(collect_rows(packed_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        n: len(plain.reference_token_ids(jobs.PACKING_TOKENIZER, t)) + 1
        for n, t, _ in clean
    }


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert "sequence_id" in packed_df.columns and collect_rows(packed_df) == []
