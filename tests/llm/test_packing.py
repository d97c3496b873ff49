from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, sort_expected_rows
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import jobs, packing
from tillhouse.llm.tokenizer import BroadcastTokenizer


def get_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sorted sequence lengths, asserting that the (sequence, offset, length) rows are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_batched_placement_matches_reference_best_fit(case):
    capacity, lengths = case
    lengths = lengths * 3 + lengths[::2]
    placements = []
    for run in packing.best_fit_decreasing(Counter(lengths), capacity):
        for rank in range(run.end_rank - run.first_rank):
            sequence_index, slot = divmod(rank, run.per_sequence)
            offset = run.first_offset + slot * run.length
            placements.append((run.first_sequence + sequence_index, offset, run.length))
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_sequence_lengths(placements) == plain.reference_bin_loads(
        lengths, capacity
    )


def test_edge_case_documents_are_split_packed_and_assembled_losslessly(spark):
    full_capacity_doc = (12, "a " * 511)
    rows = [*EDGE_CASE_DOCS, full_capacity_doc]
    tokenizer = BroadcastTokenizer(spark, jobs.PACKING_TOKENIZER)
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, rows), tokenizer, capacity=512
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "0 AS offset"), capacity=512
    )

    encoded_docs = [
        (doc_id, [*plain.reference_token_ids(jobs.PACKING_TOKENIZER, text), 0])
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        packed_df.select("doc_id", "piece", "start", "ids", "rank")
    ) == sort_expected_rows(
        (
            doc_id,
            piece,
            start,
            np.array(ids[start : start + 512], "<u4").tobytes(),
            "mine",
        )
        for doc_id, ids in encoded_docs
        for piece, start in enumerate(range(0, len(ids), 512))
    )
    placements = collect_rows(
        packed_df.select("sequence_id", "offset", "length", "ids")
    )
    lengths = [row[2] for row in placements]
    assert get_sequence_lengths(
        [row[:3] for row in placements]
    ) == plain.reference_bin_loads(lengths, 512)
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert all(
        sequences[n][4 * offset : 4 * (offset + size)] == ids
        for n, offset, size, ids in placements
    )


def test_ranking_skewed_lengths_is_balanced_and_independent_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    length_expr = "IF(id % 2 = 0, 7, 1 + id % 16) AS length"
    pieces_df = session.range(6_000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr
    )
    packed_rows = collect_sorted_rows(
        packing.pack_pieces(pieces_df, 16).selectExpr("*", "spark_partition_id()")
    )
    assert max(Counter(row[-1] for row in packed_rows).values()) < 0.25 * len(
        packed_rows
    )
    assert [row[:-1] for row in packed_rows] == collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(3), 16)
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            packing.pack_pieces(
                jobs.build_checksummed_pieces(create_documents_df(spark, []))
            )
        )
        == []
    )


def test_job_returns_each_piece_with_its_checksum(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    doc_rows = collect_rows(
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    ids_by_doc = {
        n: np.array([*plain.reference_token_ids(jobs.PACKING_TOKENIZER, t), 0], "<u4")
        for n, t in doc_rows
    }
    packed_rows = collect_rows(jobs.packed_pieces(spark, data_dir))
    assert all(
        zlib.crc32(ids_by_doc[n][start : start + size]) == crc
        for n, _, start, size, crc, *_ in packed_rows
    )
    sequence_lengths = get_sequence_lengths(
        [
            (sequence_id, offset, size)
            for *_, size, _, sequence_id, offset in packed_rows
        ]
    )
    assert (
        sum(sequence_lengths) == sum(map(len, ids_by_doc.values()))
        and max(sequence_lengths) <= 2048
    )
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 2048 + 1
