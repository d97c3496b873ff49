"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

With a single tree over all fingerprints, every probe would visit a constant fraction of the nodes.
Instead, the bits are split into blocks. Fingerprints within the Hamming radius differ in at most
``radius`` blocks, so each combination of matching blocks defines small buckets, each with its own
tree (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). The search has
no false negatives.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.bk_tree import BKForest
from tillhouse.llm.kernels import (
    apply_arrow_kernel,
    map_arrow_slices,
    row_hash,
    to_struct,
    sanitize_text,
)
from tillhouse.llm.sieve import flag_possible_matches
from tillhouse.operators.graph import union_find, with_component_roots
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import broadcast_limit
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
# Shards with more fingerprints than this are split into parts. The average shard is half this size.
PART_SIZE = 4_096
# Blocks are added until the expected bucket size for unrelated fingerprints is at most this.
BUCKET_SIZE = 256
_PROBE_BATCH_SIZE = 512
_SHINGLE_BATCH_SIZE = 65_535
_BYTES_PER_NODE = 24


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Shingles, including repeats,
    are joined with spaces and hashed using XXH64 with seed 42. A text with fewer than
    ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(
            *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42))
        bit_votes = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
        return np.packbits(bit_votes > 0).tobytes()

    def kernel(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            map(compute_simhash, texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return apply_arrow_kernel(kernel, "bigint", coalesce(text, lit("")))


def find_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``component_id`` is the
    smallest ``doc_id`` in the connected component, or null if all its ids are null. Texts with no
    words are linked like any other.
    """
    clustered_df = _assign_components(docs, shingle_words, radius)
    components_df = clustered_df.groupBy("leader").agg(
        expr("min(doc_id) AS component_id")
    )
    labeled_df = lookup(
        clustered_df, components_df, "leader", "inner", spread_by=["doc_id"]
    )
    return labeled_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id.

    All columns are preserved, and null ids sort last. Only candidate duplicates are shuffled.
    """
    clustered_df = _assign_components(docs, shingle_words, radius)
    groups_df = clustered_df.groupBy("leader").agg(
        expr("min(struct(doc_id IS NULL AS lacks_id, doc_id, row_hash)) AS first"),
        expr("count(*) AS size"),
    )
    groups_df = groups_df.filter("size > 1").selectExpr(
        "leader", "first.row_hash AS winner"
    )
    duplicates_df = lookup(
        clustered_df, groups_df, "leader", "inner", spread_by=["row_hash"]
    )
    duplicates_df = duplicates_df.selectExpr(
        "struct(doc_id, row_hash) AS key", "row_hash = winner AS stays"
    )
    duplicates_df = materialize(duplicates_df.distinct())

    rows_df = docs.select(struct("*").alias("row"), row_hash().alias("row_hash"))
    rows_df = flag_possible_matches(
        rows_df, duplicates_df.select("key.row_hash"), "row_hash"
    )
    candidates_df = rows_df.filter("may_match").selectExpr(
        "row", "struct(row.doc_id, row_hash) AS key"
    )
    flagged_df = candidates_df.dropDuplicates(["key"]).join(
        duplicates_df.hint("merge"), "key", "left"
    )
    deduplicated_df = flagged_df.filter("stays IS NOT false").select("row.*")
    return rows_df.filter("NOT may_match").select("row.*").union(deduplicated_df)


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, fingerprint (``node``) and component root (``leader``)."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "a shingle needs a word, and the radius must be from 0 to 63 bits"
        )
    node_col = fingerprint(sanitize_text(), shingle_words).alias("node")
    fingerprints_df = materialize(
        docs.select("doc_id", row_hash().alias("row_hash"), node_col)
    )
    # Materialize the edges so they don't share a stage with contraction, which needs its own worker.
    edges_df = materialize(
        links(materialize(fingerprints_df.select("node").distinct()), radius)
    )
    return with_component_roots(fingerprints_df, edges_df)


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    A larger ``count`` needs more and wider masks. Width is capped at about half the bits, beyond
    which the number of masks would grow faster than the buckets shrink.
    """
    num_blocks = radius + 1
    while count > BUCKET_SIZE * 2 ** (
        64 - 64 * radius / num_blocks
    ) and num_blocks < min(2 * radius, 10):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def links(nodes_df: DataFrame, radius: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the distinct ``node`` fingerprints within ``radius``.

    Each search reduces its matches to one star graph per component. This preserves connectivity
    without emitting every pair in a dense cluster.
    """
    count = nodes_df.count()
    masks = bucket_masks(count, radius)
    forests_df = _build_forests(
        nodes_df, masks, shards=max(1, ceil(2 * count * len(masks) / PART_SIZE))
    )
    can_broadcast = count * len(masks) * _BYTES_PER_NODE <= broadcast_limit(
        nodes_df.sparkSession
    )

    def search_tiles(*columns: pa.ListArray) -> pa.RecordBatch:
        tiles = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
        src, dst = np.hstack(
            [_find_star_edges(BKForest(*tile[:3]), *tile[3:], radius) for tile in tiles]
        )
        return pa.record_batch({"a": src, "b": dst})

    tiles_df = (
        _broadcast_tiles(forests_df) if can_broadcast else _shuffled_tiles(forests_df)
    )
    inputs_df = tiles_df.selectExpr(
        "forest.*", "probes.buckets AS keys", "probes.fingerprints AS bits"
    )
    return map_arrow_slices(inputs_df, search_tiles, "a bigint, b bigint")


def _build_forests(nodes_df: DataFrame, masks: list[int], shards: int) -> DataFrame:
    """Build one ``forest`` per ``shard`` and ``part``; ``parts`` is the shard's part count."""
    bucket_cols = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    entries_df = nodes_df.select("node", explode(array(*bucket_cols)).alias("bucket"))
    entries_df = entries_df.withColumn("shard", pmod("bucket", lit(shards)))
    part_counts_df = entries_df.groupBy("shard").agg(
        expr(f"ceil(count(*) / {PART_SIZE}) AS parts")
    )
    entries_df = lookup(
        entries_df,
        materialize(part_counts_df.filter("parts > 1")),
        "shard",
        spread_by=["node"],
    )
    salted_df = entries_df.fillna({"parts": 1}).withColumn(
        "part", expr("pmod(xxhash64(node), parts)")
    )
    members_df = salted_df.groupBy("shard", "parts", "part").agg(
        expr("collect_list(struct(bucket, node)) AS members")
    )

    def build_batch(*columns: pa.ListArray) -> pa.StructArray:
        forests = map(
            BKForest.grow,
            *(column.to_numpy(zero_copy_only=False) for column in columns),
        )
        return to_struct(**dict(zip(BKForest._fields, map(pa.array, zip(*forests)))))

    forest_schema = ", ".join(f"{name} array<bigint>" for name in BKForest._fields)
    forest_col = apply_arrow_kernel(
        build_batch, forest_schema, "members.bucket", "members.node"
    )
    return materialize(
        members_df.select("shard", "parts", "part", forest_col.alias("forest"))
    )


def _broadcast_tiles(forests_df: DataFrame) -> DataFrame:
    """Pair each part (``probes``) with its own ``forest`` and those of later parts in its shard."""
    probes_df = forests_df.selectExpr("shard", "part AS probe_part", "forest AS probes")
    return probes_df.join(broadcast(forests_df), "shard").filter("probe_part <= part")


def _shuffled_tiles(forests_df: DataFrame) -> DataFrame:
    """Build the same tiles as `_broadcast_tiles` when the forests are too large to broadcast.

    Each forest is shuffled only to the tasks that probe it.
    """
    join_keys = ["shard", "probe_part", "part"]
    probes_df = forests_df.filter("part < parts - 1").selectExpr(
        "shard",
        "part AS probe_part",
        "forest AS probes",
        "explode(sequence(part + 1, parts - 1)) AS later",
    )
    trees_df = forests_df.filter("part > 0").selectExpr(
        "*", "explode(sequence(0, part - 1)) probe_part"
    )
    cross_part_df = probes_df.withColumnRenamed("later", "part").join(
        trees_df.hint("merge"), join_keys
    )
    return forests_df.selectExpr("forest", "forest AS probes").union(
        cross_part_df.select("forest", "probes")
    )


def _find_star_edges(
    forest: BKForest, buckets: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Search the forest and link each matched fingerprint to the smallest in its local component."""
    nodes, node_ids = np.unique(np.r_[forest.fingerprints, probes], return_inverse=True)
    roots = np.arange(len(nodes))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        for probe_idx, node_idx in forest.search(buckets[batch], probes[batch], radius):
            roots = union_find(
                roots,
                node_ids[np.stack([len(forest.edges) + start + probe_idx, node_idx])],
            )
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
