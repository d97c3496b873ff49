"""Byte-level BPE encoding and decoding, with token reuse for passages shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any offset. A chunk that occurs more than once in the corpus is encoded once, and its
token ids are joined to the documents that contain it. Chunk boundaries can fall inside words, so a
window around each boundary is then re-encoded until it matches the tokens on both sides.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from tillhouse.llm import kernels
from tillhouse.llm.kernels import lengths_to_bounds, from_bytes, to_bytes, to_lists
from tillhouse.llm.sieve import flag_possible_matches
from tillhouse.llm.tokenizer import Encoder, BroadcastTokenizer, find_word_bounds
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

CHUNK_BYTES = 512
# Rolling hash window size. Cut points closer than this to the previous one are dropped.
WINDOW_BYTES = 16
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([n])) for n in range(256)], np.uint32
)
_ROLLING_HASH_BASE = 0x01000193


def encode(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column, identical to the result of tokenizing each whole document.

    Null or empty text has no ids. ``chunk_bytes`` is the average chunk size. Documents with no
    shared chunks are encoded without a shuffle. ``round_trip`` also adds a ``decoded`` text column,
    which avoids the second Python worker per task that a separate `decode` call would need.
    """
    _require_byte_level(tokenizer)
    hashed_docs = docs.select(
        struct("*").alias("row"), kernels.row_hash().alias("holder")
    )
    chunk_refs = find_shared_chunks(hashed_docs, chunk_bytes)
    encoded_chunks = encode_shared_chunks(
        hashed_docs, chunk_refs, tokenizer, chunk_bytes
    )
    chunks_by_doc = lookup(
        chunk_refs, encoded_chunks, "chunk_hash", "inner", spread_by=["holder"]
    ).groupBy("holder")
    chunks_by_doc = chunks_by_doc.agg(
        expr("collect_set(struct(chunk_hash, ids)) AS shared")
    )
    flagged_docs = flag_possible_matches(hashed_docs, chunk_refs, "holder")
    candidate_docs = flagged_docs.filter("may_match").join(
        chunks_by_doc.hint("merge"), "holder", "left"
    )
    enriched_docs = candidate_docs.unionByName(
        flagged_docs.filter("NOT may_match"), allowMissingColumns=True
    )

    def encode_batch(texts: pa.Array, shared_chunks: pa.ListArray) -> pa.StructArray:
        hashes, id_lists = shared_chunks.flatten().flatten()
        ids_by_hash = dict(
            zip(hashes.to_numpy().tolist(), id_lists.to_numpy(zero_copy_only=False))
        )
        ids = encode_from_chunks(tokenizer.encoder, texts, ids_by_hash, chunk_bytes)
        decoded = {"decoded": _decode(tokenizer.encoder, ids)} if round_trip else {}
        return kernels.to_struct(ids=ids, **decoded)

    result_type = "ids array<int>" + (", decoded string" if round_trip else "")
    result = kernels.apply_arrow_kernel(
        encode_batch, result_type, kernels.sanitize_text("row.text"), "shared"
    )
    return kernels.flatten_row_result(
        enriched_docs.select("row", result.alias("result"))
    )


def decode(ids: Column, tokenizer: BroadcastTokenizer) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes become replacement characters.
    """
    _require_byte_level(tokenizer)
    return kernels.apply_arrow_kernel(
        lambda id_lists: _decode(tokenizer.encoder, id_lists), "string", ids
    )


def _decode(encoder: Encoder, id_lists: pa.ListArray) -> pa.StringArray:
    byte_strings = _decode_to_bytes(encoder, id_lists).to_numpy(zero_copy_only=False)
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _require_byte_level(tokenizer: BroadcastTokenizer) -> None:
    if not tokenizer.encoder.is_byte_level:
        raise ValueError(
            "the tokenizer must be byte-level and leave its input unchanged"
        )


def _decode_to_bytes(encoder: Encoder, id_lists: pa.ListArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(encoder.spellings)))
    data, token_bounds = to_bytes(encoder.spellings.take(valid_ids))
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return from_bytes(data, token_bounds[lengths_to_bounds(lengths)], pa.binary())


def find_shared_chunks(hashed_docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``chunk_hash`` and ``holder`` (row hash) for each occurrence of a repeated chunk."""
    chunk_refs = materialize(
        _split_into_chunks(hashed_docs, chunk_bytes, with_text=False)
    )
    shared_hashes = (
        chunk_refs.groupBy("chunk_hash").count().filter("count > 1").drop("count")
    )
    shared_hashes = materialize(shared_hashes)
    candidates = (
        flag_possible_matches(chunk_refs, shared_hashes, "chunk_hash")
        .filter("may_match")
        .drop("may_match")
    )
    return materialize(
        lookup(
            candidates, shared_hashes, "chunk_hash", "left_semi", spread_by=["holder"]
        )
    )


def encode_shared_chunks(
    hashed_docs: DataFrame,
    chunk_refs: DataFrame,
    tokenizer: BroadcastTokenizer,
    chunk_bytes: int,
) -> DataFrame:
    """Return the ``ids`` of each shared ``chunk_hash``, encoded from one document containing it."""
    chunk_sources = chunk_refs.groupBy("chunk_hash").agg(expr("min(holder) AS holder"))
    candidate_chunks = _split_into_chunks(
        flag_possible_matches(hashed_docs, chunk_sources, "holder").filter("may_match"),
        chunk_bytes,
        with_text=True,
    )
    chunks = candidate_chunks.dropDuplicates(["chunk_hash"])
    chunks = chunks.join(chunk_sources.hint("merge"), "chunk_hash", "left_semi")
    ids = kernels.apply_arrow_kernel(
        lambda texts: tokenizer.encoder.encode(texts), "array<int>", "chunk"
    )
    return materialize(chunks.select("chunk_hash", ids.alias("ids")))


def _split_into_chunks(
    hashed_docs: DataFrame, chunk_bytes: int, with_text: bool
) -> DataFrame:
    def split_batch(texts: pa.Array, row_hashes: pa.Array) -> pa.RecordBatch:
        data, text_bounds = to_bytes(texts)
        chunk_bounds = find_chunk_bounds(data, text_bounds, chunk_bytes)
        columns = {
            "chunk_hash": _hash_chunks(data, chunk_bounds),
            "holder": row_hashes.take(
                np.searchsorted(text_bounds, chunk_bounds[:-1], "right") - 1
            ),
        }
        return pa.record_batch(
            columns | ({"chunk": from_bytes(data, chunk_bounds)} if with_text else {})
        )

    schema = "chunk_hash bigint, holder bigint" + (
        ", chunk string" if with_text else ""
    )
    texts = hashed_docs.select(
        kernels.sanitize_text("row.text").alias("text"), "holder"
    )
    return kernels.map_arrow_slices(texts, split_batch, schema)


def find_chunk_bounds(
    data: np.ndarray, text_bounds: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the UTF-8 text bounds plus the cut points chosen by a polynomial rolling hash.

    A cut point depends only on the bytes just before it, and never splits a character.
    """
    rolling_hashes, width = _BYTE_HASHES[data], 1
    while width < WINDOW_BYTES:
        rolling_hashes[width:] += rolling_hashes[:-width] * np.uint32(
            pow(_ROLLING_HASH_BASE, width, 2**32)
        )
        width *= 2
    cut_points = np.flatnonzero(rolling_hashes[:-1] < 2**32 // chunk_bytes) + 1
    cut_points = np.union1d(cut_points[data[cut_points] & 0xC0 != 0x80], text_bounds)
    return np.union1d(cut_points[1:][np.diff(cut_points) >= WINDOW_BYTES], text_bounds)


def _hash_chunks(data: np.ndarray, chunk_bounds: np.ndarray) -> np.ndarray:
    hashes = (
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in pairwise(chunk_bounds.tolist())
    )
    return np.fromiter(hashes, np.uint64).view(np.int64)


def encode_from_chunks(
    encoder: Encoder,
    texts: pa.Array,
    ids_by_hash: Mapping[int, np.ndarray],
    chunk_bytes: int,
) -> pa.ListArray:
    """Encode texts chunk by chunk, reusing the cached ids in ``ids_by_hash`` where available."""
    data, text_bounds = to_bytes(texts)
    chunk_bounds = find_chunk_bounds(data, text_bounds, chunk_bytes)
    chunks = from_bytes(data, chunk_bounds, pa.binary())
    cached_ids = pa.array(
        map(ids_by_hash.get, _hash_chunks(data, chunk_bounds).tolist()),
        pa.list_(pa.int32()),
    )
    # Reuse cached ids only if they decode to the chunk, so hash collisions are harmless.
    is_hit = pc.equal(_decode_to_bytes(encoder, cached_ids), chunks).to_numpy(
        zero_copy_only=False
    )

    # Each token id is stored at the offset of its first byte; all other offsets hold -1.
    token_at = np.full(len(data) + 1, -1, np.int32)
    _scatter_tokens(
        encoder, token_at, chunk_bounds[:-1][is_hit], cached_ids.filter(is_hit)
    )
    _scatter_tokens(
        encoder,
        token_at,
        chunk_bounds[:-1][~is_hit],
        encoder.encode(chunks.filter(~is_hit)),
    )
    _reencode_chunk_boundaries(
        encoder, token_at, data, text_bounds, np.setdiff1d(chunk_bounds, text_bounds)
    )
    starts = np.flatnonzero(token_at >= 0)
    return to_lists(token_at[starts], np.searchsorted(starts, text_bounds))


def _scatter_tokens(
    encoder: Encoder, token_at: np.ndarray, starts: np.ndarray, id_lists: pa.ListArray
) -> None:
    ids = id_lists.flatten().to_numpy()
    counts = id_lists.value_lengths().to_numpy()
    token_bounds = lengths_to_bounds(encoder.token_bytes[ids])
    token_at[
        token_bounds[:-1]
        + np.repeat(starts - token_bounds[lengths_to_bounds(counts)[:-1]], counts)
    ] = ids


def _reencode_chunk_boundaries(
    encoder: Encoder,
    token_at: np.ndarray,
    data: np.ndarray,
    text_bounds: np.ndarray,
    cut_points: np.ndarray,
) -> None:
    """Re-encode a window of whole words around each cut point, updating ``token_at`` in place.

    A window starts with the words adjacent to the cut point. It doubles until its first and last
    tokens match the existing ones, which shows that tokens outside the window are unaffected, or
    until it reaches the ends of its text.
    """
    if not len(cut_points):
        return
    word_bounds = find_word_bounds(data, text_bounds)
    text_idx = np.searchsorted(text_bounds, cut_points)
    word_idx = np.searchsorted(word_bounds, cut_points)
    radius = np.ones(len(cut_points), np.int64)
    while True:
        starts = np.maximum(
            word_bounds.take(word_idx - 1 - radius, mode="clip"),
            text_bounds[text_idx - 1],
        )
        ends = np.minimum(
            word_bounds.take(word_idx + radius, mode="clip"), text_bounds[text_idx]
        )
        starts, ends, window_idx = _merge_overlapping_windows(starts, ends)
        byte_idx = np.repeat(starts, ends - starts) + kernels.positions_in_runs(
            ends - starts
        )
        reencoded = encoder.encode(
            from_bytes(data[byte_idx], lengths_to_bounds(ends - starts))
        )
        ids = reencoded.values.to_numpy()
        offsets = reencoded.offsets.to_numpy()
        first_ids = ids[offsets[:-1]]
        last_ids = ids[offsets[1:] - 1]
        converged = (token_at[starts] == first_ids) | np.isin(starts, text_bounds)
        converged &= (
            token_at[ends - encoder.token_bytes[last_ids]] == last_ids
        ) | np.isin(ends, text_bounds)
        if converged.all():
            break
        radius[~converged[window_idx]] *= 2
    token_at[byte_idx] = -1
    _scatter_tokens(encoder, token_at, starts, reencoded)


def _merge_overlapping_windows(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge windows around sorted offsets; return starts, ends and each input's merged index."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    return (
        starts[np.r_[True, is_disjoint]],
        ends[np.r_[is_disjoint, True]],
        lengths_to_bounds(is_disjoint),
    )
