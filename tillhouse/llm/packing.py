"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces of equal length are interchangeable, so the packing plan is computed from
the length histogram, which has at most ``capacity`` rows. The result is equivalent to a single
best-fit pass over the whole corpus, regardless of its size or partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillhouse.llm.kernels import (
    SMALL_SLICE_SIZE,
    lengths_to_bounds,
    from_bytes,
    run_indices,
    map_arrow_slices,
    positions_in_runs,
    sanitize_text,
)
from tillhouse.llm.tokenizer import BroadcastTokenizer
from tillhouse.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 values). An empty text yields one single-token piece.
    """

    def split_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.RecordBatch:
        encoded = tokenizer.encoder.encode(texts)
        token_ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = run_indices(piece_counts)
        piece_idx = positions_in_runs(piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": from_bytes(
                    token_ids.astype("<u4"), lengths_to_bounds(lengths), pa.binary()
                ),
            }
        )

    return map_arrow_slices(
        docs.select(sanitize_text().alias("text"), col("doc_id").cast("bigint")),
        split_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        SMALL_SLICE_SIZE,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths
    raise ValueError. Pieces of equal length are ordered deterministically, based only on their ids.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    runs = [run._asdict() for run in best_fit_decreasing(histogram, capacity)]
    plan = pa.Table.from_pylist(
        runs, pa.schema((name, pa.int64()) for name in Run._fields)
    )

    ranked_df = _rank_within_lengths(
        pieces.selectExpr("struct(*) AS row", "length"), histogram
    )
    joined_df = ranked_df.join(broadcast(spark.createDataFrame(plan)), "length")
    return joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


class Run(NamedTuple):
    """Consecutively ranked pieces of one length, spread evenly over consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Iterator[Run]:
    """Yield runs that assign the histogram's pieces, longest first, to their best-fit sequences.

    A sequence remains the best fit as long as another piece fits, followed by sequences with the
    same free space, so one search places a whole run. Each length splits at most two ranges of
    sequences, and filling a range at least halves its free space, giving O(capacity log capacity)
    runs.
    """
    open_sequences = OpenSequences(capacity)
    open_sequences.put(capacity, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, sequences = open_sequences.take_tightest(length)
            per_sequence = min(free_space // length, count - num_placed)
            filled = sequences[: (count - num_placed) // per_sequence]
            end_rank = num_placed + per_sequence * len(filled)
            yield Run(
                length,
                num_placed,
                end_rank,
                filled.start,
                per_sequence,
                capacity - free_space,
            )
            open_sequences.put(free_space, sequences[len(filled) :])
            open_sequences.put(free_space - per_sequence * length, filled)
            num_placed = end_rank


class OpenSequences:
    """A segment tree over remaining capacities.

    Each leaf holds the ranges of sequences with a given amount of free space, and each node stores
    the maximum free space in its subtree. Insertion and removal take logarithmic time.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the best-fit range of sequences for ``length``; return its free space and the range."""
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        sequences = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def _rank_within_lengths(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``rank`` to the pieces of each length.

    The n pieces of a length are hashed into sqrt(n) buckets. Each bucket is ranked separately and
    offset by the sizes of the preceding buckets, so no window partition holds much more than
    sqrt(n) rows.
    """
    bucket_counts = pa.table(
        {
            "length": pa.array(histogram.keys(), pa.int64()),
            "width": pa.array(map(isqrt, histogram.values()), pa.int64()),
        }
    )
    bucketed_df = pieces.join(
        broadcast(pieces.sparkSession.createDataFrame(bucket_counts)), "length"
    )
    bucketed_df = bucketed_df.selectExpr(
        "row", "length", "pmod(xxhash64(row.doc_id, row.piece), width) AS group_no"
    )
    bucket_keys = ["length", "group_no"]
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY group_no) - count AS base"
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys).count().selectExpr(*bucket_keys, offset_expr)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("row.doc_id", "row.piece")
    )
    numbered_df = bucketed_df.withColumn("place", row_number).join(
        offsets_df.hint("merge"), bucket_keys
    )
    return numbered_df.selectExpr("row", "length", "base + place - 1 AS rank")
