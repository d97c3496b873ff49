"""Check encoding, decoding and token counts against the `tokenizers` library."""

from __future__ import annotations

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_expected_rows,
    generate_text,
    table,
)
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import bpe, jobs, kernels, token_counts, tokenizer
from tillhouse.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER
from tillhouse.llm.tokenizer import Encoder, BroadcastTokenizer

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "'",
    "'s",
    "'ll",
    ".",
    ",",
]
EDGE_CASE_FRAGMENTS += [
    "!",
    "a",
    "The",
    "1",
    "é",
    "e\u0301",
    "Σ",
    "中",
    "🙂",
    "<|endoftext|>",
    "<|",
    "ing",
    "s",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=90
    ).map("".join)
)


@pytest.fixture(scope="module")
def encoders():
    return {
        f: Encoder(plain.library_tokenizer(f))
        for f in (BYTE_TOKENIZER, PACKING_TOKENIZER)
    }


@pytest.fixture(scope="module")
def byte_tokenizer(spark):
    return BroadcastTokenizer(spark, BYTE_TOKENIZER)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for file, encoder in encoders.items():
        assert encoder.splits_at_words
        encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert encoded == [plain.reference_token_ids(file, text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_chunked_encoding_with_boundary_repair_matches_full_text_encoding(
    encoders, texts
):
    texts = [text * 3 for text in texts]
    encoded = bpe.encode_from_chunks(
        encoders[BYTE_TOKENIZER], pa.array(texts, pa.string()), {}, 16
    )
    assert encoded.to_pylist() == [
        plain.reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    config = json.loads(plain.library_tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["use_regex"] = False
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = Encoder(reference_tokenizer)
    text = generate_text(1) + "it's  \n\n over"
    assert not encoder.splits_at_words
    encoded = bpe.encode_from_chunks(encoder, pa.array([text]), {}, 32)
    assert encoded.to_pylist() == [reference_tokenizer.encode(text).ids]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 20)
    encoder = Encoder(plain.library_tokenizer(BYTE_TOKENIZER))
    text = generate_text(2)
    for _ in range(2):
        (ids,) = encoder.encode(pa.array([text])).to_pylist()
        assert ids == plain.reference_token_ids(BYTE_TOKENIZER, text)
        assert len(encoder._remembered) == 20


def test_chunk_boundaries_are_independent_of_passage_offset():
    def get_boundaries_from_end(text: str) -> set[int]:
        data, bounds = kernels.to_bytes(pa.array([text]))
        return {
            offset
            for offset in len(data) - bpe.find_chunk_bounds(data, bounds, 64)
            if offset < 2_000
        }

    passage = generate_text("passage", 400)
    assert len(get_boundaries_from_end(passage)) > 10
    assert get_boundaries_from_end(passage) == get_boundaries_from_end(
        generate_text("lead", 7) + passage
    )


def test_shared_chunks_are_encoded_once_and_then_reused(
    spark, byte_tokenizer, monkeypatch
):
    texts = [
        generate_text(n, 20) + generate_text("passage", 600) + generate_text(-n, 20)
        for n in range(1, 7)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    docs = docs.select(struct("*").alias("row"), kernels.row_hash().alias("holder"))
    occurrences_df = bpe.find_shared_chunks(docs, 64)
    encoded_chunks = collect_rows(
        bpe.encode_shared_chunks(docs, occurrences_df, byte_tokenizer, 64)
    )
    assert (
        len(dict(encoded_chunks)) == len(encoded_chunks) <= occurrences_df.count() / 5
    )

    encoder = Encoder(plain.library_tokenizer(BYTE_TOKENIZER))
    input_sizes = []
    original_encode = encoder.encode
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda batch: input_sizes.append(batch.nbytes) or original_encode(batch),
    )
    expected = [plain.reference_token_ids(BYTE_TOKENIZER, text) for text in texts]
    chunk_cache = dict(encoded_chunks)
    text_array = pa.array(texts)
    assert (
        bpe.encode_from_chunks(encoder, text_array, chunk_cache, 64).to_pylist()
        == expected
    )
    assert sum(input_sizes) < text_array.nbytes / 2
    colliding_cache = dict.fromkeys(chunk_cache, [1, 2, 3])
    assert (
        bpe.encode_from_chunks(encoder, text_array, colliding_cache, 64).to_pylist()
        == expected
    )


def test_edge_case_documents_match_reference_encoding_and_round_trip(
    spark, byte_tokenizer
):
    encoded_df = bpe.encode(create_documents_df(spark, EDGE_CASE_DOCS), byte_tokenizer)
    decoded_col = bpe.decode(col("ids"), byte_tokenizer)
    assert collect_sorted_rows(
        encoded_df.select("doc_id", decoded_col, "ids", "holder")
    ) == sort_expected_rows(
        (doc_id, text or "", plain.reference_token_ids(BYTE_TOKENIZER, text), "mine")
        for doc_id, text in EDGE_CASE_DOCS
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, byte_tokenizer):
    id_lists = [
        [],
        [50256, 60_000],
        *np.random.default_rng(3).integers(0, 400, (30, 12)).tolist(),
    ]
    rows = [*enumerate(id_lists), (-2, None), (-1, [None, -5, 64])]
    ids_df = table(spark, rows, n=pa.int64(), ids=pa.list_(pa.int32()))
    reference_tokenizer = plain.library_tokenizer(BYTE_TOKENIZER)
    expected = [
        "",
        "a",
        *(
            reference_tokenizer.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
    ]
    decoded = collect_sorted_rows(
        ids_df.select("n", bpe.decode(col("ids"), byte_tokenizer))
    )
    assert [text for _, text in decoded] == expected


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            create_documents_df(spark, []), BroadcastTokenizer(spark, PACKING_TOKENIZER)
        )


def test_job_returns_digests_of_ids_and_decoded_texts(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    expected = []
    for doc_id, text in collect_rows(
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = plain.reference_token_ids(BYTE_TOKENIZER, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(jobs.bpe_digests(spark, data_dir)) == sorted(expected)


def test_histogram_yields_exact_quantiles_and_totals_for_every_context_limit(
    spark, byte_tokenizer
):
    histogram = token_counts.length_histogram(
        create_documents_df(spark, EDGE_CASE_DOCS), byte_tokenizer
    )
    lengths = np.array(
        [
            len(plain.reference_token_ids(BYTE_TOKENIZER, text))
            for _, text in EDGE_CASE_DOCS
        ]
    )

    def compute_expected_stats(limit: int) -> tuple:
        truncated_docs = (lengths > limit).sum()
        retained_tokens = np.minimum(lengths, limit).sum()
        doc_stats = (
            (lengths == limit).sum(),
            truncated_docs,
            (len(lengths) - truncated_docs) / len(lengths),
        )
        return (
            limit,
            *doc_stats,
            retained_tokens,
            lengths.sum() - retained_tokens,
            len(lengths),
            lengths.sum(),
        )

    all_stats = collect_sorted_rows(token_counts.context_limits(histogram))
    assert all_stats == [
        compute_expected_stats(limit) for limit in range(lengths.max() + 1)
    ]
    selected_stats = collect_sorted_rows(
        token_counts.context_limits(histogram, [2048, 10**9, 2048])
    )
    assert selected_stats == [
        compute_expected_stats(2048),
        compute_expected_stats(10**9),
    ]
    probabilities = [0, 0.1, 0.5, 0.9, 0.99, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(
        token_counts.length_quantiles(histogram, probabilities)
    ) == [*zip(probabilities, expected)]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_job_returns_exact_length_quantiles(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    lengths = [len(plain.reference_token_ids(BYTE_TOKENIZER, text)) for _, text in rows]
    percentiles = [25, 50, 75, 90, 99]
    expected = (
        [tuple(np.percentile(lengths, percentiles, method="inverted_cdf"))]
        if rows
        else []
    )
    stats_df = jobs.tokens_by_context_limit(spark, str(tmp_path))
    assert (
        collect_rows(stats_df.select([f"length_p{n}" for n in percentiles]).distinct())
        == expected
    )


def test_empty_corpus_returns_no_ids_or_statistics(spark, byte_tokenizer):
    empty_df = create_documents_df(spark, [])
    histogram = token_counts.length_histogram(empty_df, byte_tokenizer)
    assert collect_rows(bpe.encode(empty_df, byte_tokenizer)) == []
    assert collect_rows(token_counts.context_limits(histogram)) == []
    assert collect_rows(token_counts.length_quantiles(histogram, [0.5])) == []
