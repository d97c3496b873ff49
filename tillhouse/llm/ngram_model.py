"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training corpus is counted exactly under a 64-bit key and inserted with its
quantized count, without pruning. A filter within the size limit is broadcast, so texts are scored
without a shuffle. A larger filter stays sharded, and the lookup keys are shuffled to the shards.
Both strategies read the same bits and produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, sha2, unhex, xxhash64

from tillhouse.llm import kernels, log_bloom
from tillhouse.llm.kernels import lengths_to_bounds, from_bytes, to_bytes, sanitize_text
from tillhouse.llm.log_bloom import LogBloomFilter
from tillhouse.llm.unigrams import Vocabulary, count_words, score_words, tokens
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

NGRAM_ORDER = 2
# Maximum interpolation weight of an n-gram order against the lower orders.
CONTEXT_WEIGHT = 0.3
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Approximate maximum number of n-gram occurrences used to build one shard.
NGRAMS_PER_SHARD = 2_000_000
_MAX_BUILD_TASKS = 100_000
# When the filter is not broadcast, lookups are batched by blocks of about this many bytes of text.
BLOCK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class NgramModel:
    """The training vocabulary and the materialized filter (``shard``, ``size`` and ``words``)."""

    order: int
    vocabulary: Vocabulary
    shards: DataFrame
    shard_count: int


def fit(docs: DataFrame, order: int = NGRAM_ORDER) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in all documents and build the filter shards.

    Counts are pre-aggregated per slice before the shuffle, so frequent n-grams don't cause skew.
    """
    vocabulary = count_words(docs)
    shard_count = max(1, ceil(vocabulary.tokens * order / NGRAMS_PER_SHARD))

    def count_ngrams(texts: pa.Array) -> pa.RecordBatch:
        keys, counts = np.unique(Ngrams(texts, order).all_keys(), return_counts=True)
        shards, bounds = _split_by_shard(keys, shard_count)
        counts = from_bytes(counts.astype(np.uint32), bounds, pa.binary())
        keys = from_bytes(keys, bounds, pa.binary())
        return pa.record_batch({"shard": shards, "keys": keys, "counts": counts})

    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = kernels.map_arrow_slices(
        texts, count_ngrams, "shard int, keys binary, counts binary"
    )
    # Shards are equally sized, so assign them round-robin. Hash partitioning would cause skew.
    partitioned = partial_counts.repartitionById(
        min(shard_count, _MAX_BUILD_TASKS), "shard"
    )
    shards_df = partitioned.groupBy("shard").applyInArrow(
        _build_shard_batch, "shard int, size bigint, words binary"
    )
    return NgramModel(order, vocabulary, materialize(shards_df), shard_count)


def score(
    docs: DataFrame,
    model: NgramModel,
    context_weight: float = CONTEXT_WEIGHT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the `score_words` columns for each row, plus its log10 probability as ``score``.

    N-gram orders are interpolated, starting from add-one smoothed unigrams. An order's weight
    approaches ``context_weight`` as its context count grows, so every text has a finite score,
    including the empty string.
    """
    if not 0 <= context_weight < 1:
        raise ValueError("context_weight must lie in [0, 1)")
    order = model.order
    smoothed_total = model.vocabulary.tokens + model.vocabulary.distinct + 1

    def score_texts(
        texts: pa.Array, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        return pa.array(
            Ngrams(texts, order).log_probabilities(
                get_levels, smoothed_total, context_weight
            )
        )

    if (
        8 * model.shards.selectExpr("coalesce(sum(size), 0)").first()[0]
        <= max_broadcast_bytes
    ):
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            _collect_filter(model)
        )
        score_col = kernels.apply_arrow_kernel(
            lambda t: score_texts(t, broadcast_filter.value.levels),
            "double",
            sanitize_text(),
        )
        return score_words(docs, model.vocabulary, score=score_col)
    text_scores = materialize(_score_by_blocks(docs, model, score_texts))
    word_scores = materialize(
        score_words(docs, model.vocabulary, digest=_text_digest())
    )
    return lookup(
        word_scores, text_scores, "digest", "inner", spread_by=["doc_id"]
    ).drop("digest")


class Ngrams:
    """Hash keys of the n-grams ending at each token in a batch of texts, for orders 1 and up.

    Each text's first token follows an end-of-text token, which acts as the start-of-text context.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, self.bounds = tokens(texts)
        word_bytes = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        self.place = kernels.positions_in_runs(np.diff(self.bounds))
        self.keys = [hashes[words.indices.to_numpy()]]
        for _ in range(1, order):
            self.keys.append(
                log_bloom.splitmix64(np.roll(self.keys[-1], 1)) + self.keys[0]
            )

    def all_keys(self) -> np.ndarray:
        """Return the keys of all orders, excluding n-grams that extend into the previous text."""
        return np.concatenate(
            [keys[self.place >= n - 1] for n, keys in enumerate(self.keys)]
        )

    def log_probabilities(
        self,
        get_levels: Callable[[np.ndarray], np.ndarray],
        smoothed_total: int,
        context_weight: float,
    ) -> np.ndarray:
        prev_levels = probability = None
        for n, keys in enumerate(self.keys):
            in_bounds = self.place >= n - 1
            levels = np.zeros(len(keys), np.uint8)
            encoded = pa.array(keys[in_bounds]).dictionary_encode()
            levels[in_bounds] = get_levels(encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            if prev_levels is None:
                probability = np.minimum(
                    (log_bloom.level_to_count(levels) + 1) / smoothed_total, 1
                )
            else:
                # An n-gram cannot be more frequent than its prefix or suffix, so capping its level
                # removes most false positives.
                context_levels = np.roll(prev_levels, 1) * in_bounds
                levels = np.minimum(levels, np.minimum(prev_levels, context_levels))
                context_counts = log_bloom.level_to_count(context_levels)
                residual = (
                    log_bloom.level_to_count(levels) - context_counts * probability
                )
                probability += context_weight * residual / (context_counts + 1)
            prev_levels = levels
        return np.add.reduceat(np.log10(probability), self.bounds[:-1])


def _split_by_shard(
    keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard IDs of the sorted keys and the offsets of each shard's keys."""
    shard_ids = log_bloom.scale_to_range(keys, shard_count)
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    return shard_ids[bounds[:-1]].astype(np.int32), bounds


def _binary_to_numpy(values: pa.Array, dtype: type) -> np.ndarray:
    return to_bytes(values)[0].view(dtype)


def _build_shard_batch(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts = np.empty(0, np.uint64), np.empty(0)
    for batch in batches:
        merged = pa.array(
            np.r_[keys, _binary_to_numpy(batch["keys"], np.uint64)]
        ).dictionary_encode()
        counts = np.bincount(
            merged.indices, np.r_[counts, _binary_to_numpy(batch["counts"], np.uint32)]
        )
        keys = merged.dictionary.to_numpy()
    words = log_bloom.build_shard(keys, counts)
    yield pa.record_batch(
        {"shard": [shard[0]], "size": [len(words)], "words": [words.tobytes()]}
    )


def _collect_filter(model: NgramModel) -> LogBloomFilter:
    sizes = np.zeros(model.shard_count, np.int64)
    for shard, size in model.shards.select("shard", "size").collect():
        sizes[shard] = size
    words = np.empty(sizes.sum(), np.uint64)
    bounds = lengths_to_bounds(sizes)
    for shard, shard_words in model.shards.select("shard", "words").toLocalIterator():
        words[bounds[shard] : bounds[shard + 1]] = np.frombuffer(shard_words, np.uint64)
    return LogBloomFilter(words, bounds)


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _score_by_blocks(
    docs: DataFrame, model: NgramModel, score_texts: Callable
) -> DataFrame:
    """Return the ``digest`` and ``score`` of each distinct text, deduplicating before the shuffle.

    Each block of texts sends its distinct keys to their shards and is scored from the responses.
    """
    order = model.order
    shard_count = model.shard_count
    total_bytes = docs.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16), 1)"
    ).first()[0]
    block_id = pmod(xxhash64("text"), lit(ceil(total_bytes / BLOCK_BYTES)))
    distinct_texts = docs.select(sanitize_text().alias("text")).distinct()
    blocks = distinct_texts.withColumns(
        {"block": block_id, "digest": _text_digest()}
    ).groupBy("block")

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = np.unique(Ngrams(rows["text"].combine_chunks(), order).all_keys())
        shards, bounds = _split_by_shard(keys, shard_count)
        keys = from_bytes(keys, bounds, pa.binary())
        block_ids = pa.repeat(rows["block"][0], len(shards))
        return pa.table({"shard": shards, "block": block_ids, "keys": keys})

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks()
        requested_keys = np.unique(Ngrams(texts, order).all_keys())
        levels = _binary_to_numpy(
            responses.sort_by("shard")["levels"].combine_chunks(), np.uint8
        )
        scores = score_texts(
            texts, lambda keys: levels[requested_keys.searchsorted(keys)]
        )
        return pa.table({"digest": rows["digest"], "score": scores})

    requests = blocks.applyInArrow(
        build_requests, "shard int, block bigint, keys binary"
    )
    probe_input = requests.unionByName(
        model.shards.drop("size"), allowMissingColumns=True
    )
    probe_input = probe_input.repartition("shard").sortWithinPartitions(
        "shard", "block"
    )
    responses = probe_input.mapInArrow(
        _probe_shards, "block bigint, shard int, levels binary"
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, "digest binary, score double")


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe each shard for the requested keys. A shard's row must sort before its requests."""
    shard_cache: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.filter(batch["words"].is_valid()).to_pylist():
            shard_cache[row["shard"]] = np.frombuffer(row["words"], np.uint64)
        requests = batch.filter(batch["keys"].is_valid())
        shards, starts, counts = np.unique(
            requests["shard"], return_index=True, return_counts=True
        )
        for shard, start, count in zip(shards, starts, counts):
            shard_requests = requests.slice(start, count)
            words = shard_cache.get(shard, np.empty(0, np.uint64))
            keys, bounds = to_bytes(shard_requests["keys"])
            levels = LogBloomFilter(words, lengths_to_bounds([len(words)])).levels(
                keys.view(np.uint64)
            )
            levels = from_bytes(levels, bounds // 8, pa.binary())
            yield shard_requests.select(["block", "shard"]).append_column(
                "levels", levels
            )
        shard_cache = dict(list(shard_cache.items())[-1:])
