"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance when some bit-flip variant lies within half
that distance of both. Each fingerprint emits all such variants (2,081 at distance 4), and a shuffle
co-locates equal ones. To keep the shuffle small, variants are partitioned by their suffix of
low-order bytes (the `stem` column). One row represents all variants of a fingerprint that share a
suffix, and the receiving task expands them.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.expressions import nested_literal
from countinghouse.llm.arrays import expand_indices, find_run_starts
from countinghouse.llm.batches import Batches, Texts, iter_chunks, rebatch_by_key
from countinghouse.llm.documents import select_document_texts, exclude_documents
from countinghouse.operators.graphs import connected_components
from countinghouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from countinghouse.sources.scratch import materialize, materialize_and_count

HASH_SEED = 42
# Suffixes with more variants than this are extended. A task needs about 100 MB to sort this many.
MAX_VARIANTS_PER_SUFFIX = 2_500_000

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Each connected
    component is identified by its smallest document id. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows with a null id are ignored, and rows that
    share an id are treated as one document.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_doc")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    members = components.withColumnRenamed("node", "fingerprint").join(
        distinct_fingerprints, "fingerprint"
    )
    members = materialize(members, "linked-fingerprints")
    min_doc_ids = members.groupBy("component").agg(
        F.min("first_doc").alias("first_doc")
    )
    labeled_members = lookup_join(
        members.drop("first_doc"), min_doc_ids, ["component"]
    ).drop("component")
    component_ids = (
        distinct_fingerprints.unionByName(labeled_members)
        .groupBy("fingerprint")
        .agg(F.min("first_doc").alias("component_id"))
    )
    return lookup_join(fingerprints, component_ids, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        documents, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's 64-bit `fingerprint` by bitwise majority of its XXH64 shingle hashes.

    Shingles are consecutive words, ASCII-lowercased and joined by spaces. Repeated shingles count
    each time. A text with fewer than `shingle_words` words forms a single shingle.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            fingerprints = _compute_simhashes(Texts.of(batch["text"]), shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_document_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    max_variants: int = MAX_VARIANTS_PER_SUFFIX,
) -> DataFrame:
    """Return (`source`, `target`) edges between near-duplicate fingerprints.

    The edges yield the same connected components as the full set of pairs within `max_distance`.
    """
    radius = math.ceil(max_distance / 2)

    def emit_edges(batches: Batches) -> Batches:
        mask_cache = {}
        for batch in rebatch_by_key(batches, "stem", max_variants // 8):
            variants, fingerprints = _expand_variants(batch, radius, mask_cache)
            sources, targets = _spanning_edges(
                *_find_verified_pairs(variants, fingerprints, max_distance)
            )
            yield pa.record_batch(
                {"source": sources.view(np.int64), "target": targets.view(np.int64)}
            )

    # Each row costs far more to process than its size suggests, so partitions must not be coalesced.
    return (
        _partition_variants_by_suffix(distinct_fingerprints, radius, max_variants)
        .repartition(get_shuffle_partitions(distinct_fingerprints), "stem")
        .sortWithinPartitions("stem")
        .mapInArrow(emit_edges, "source long, target long")
    )


def _compute_simhashes(texts: Texts, shingle_words: int) -> np.ndarray:
    texts = Texts.join([b" ".join(text.lower().split()) for text in texts])
    words = texts.words()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    doc_indices, offsets = expand_indices(shingle_counts)
    first_words = words.bounds[doc_indices] + offsets
    last_words = (
        np.minimum(first_words + shingle_words, words.bounds[doc_indices + 1]) - 1
    )
    shingles = texts.slices(words.starts[first_words], words.ends[last_words])
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        map(hash_fn, shingles, [HASH_SEED] * len(shingles)), "<u8", len(shingles)
    )
    bin_offsets = doc_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _partition_variants_by_suffix(
    distinct_fingerprints: DataFrame, radius: int, max_variants: int
) -> DataFrame:
    """Return one row per `fingerprint` and suffix (`stem`), representing `weight` variants.

    To limit skew, a suffix is extended one byte at a time while more than `max_variants` variants
    share it, so dense clusters are partitioned more finely. `variant` is the row's base variant,
    with no bits flipped outside the suffix.
    """
    variants = distinct_fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("variant")
    )
    remaining_flips = radius - F.bit_count(
        F.col("variant").bitwiseXOR(F.col("fingerprint"))
    )
    finalized = []
    for bits in range(8, 65, 8):
        masks = [
            _bit_flip_masks(bits - 8, bits, max_flips).view(np.int64).tolist()
            for max_flips in range(radius + 1)
        ]
        weights = np.cumsum(
            [math.comb(64 - bits, flip_count) for flip_count in range(radius + 1)]
        ).tolist()
        mask = F.explode(nested_literal(masks, "array<array<bigint>>")[remaining_flips])
        variants = (
            variants.select("fingerprint", "variant", mask.alias("flip"))
            .select(
                "fingerprint",
                F.col("variant").bitwiseXOR(F.col("flip")).alias("variant"),
            )
            .withColumns(
                {
                    "stem": F.shiftrightunsigned(
                        F.shiftleft("variant", 64 - bits), 64 - bits
                    ),
                    "stem_bits": F.lit(bits),
                    "weight": nested_literal(weights, "array<bigint>")[remaining_flips],
                }
            )
        )
        variant_counts = variants.groupBy("stem").agg(F.sum("weight").alias("load"))
        hot_keys = variant_counts.filter(F.col("load") > max_variants)
        hot_keys, hot_key_count = materialize_and_count(hot_keys, "crowded-stems")
        if not hot_key_count or bits == 64:
            break
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        finalized.append(lookup_join(variants, hot_keys, ["stem"], "left_anti"))
        variants = materialize(
            lookup_join(variants, hot_keys, ["stem"], "left_semi"), "crowded-variants"
        )
    return union_by_name([*finalized, variants])


def _bit_flip_masks(start_bit: int, end_bit: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most `max_flips` bits set in the range [start_bit, end_bit)."""
    bits = [1 << bit for bit in range(start_bit, end_bit)]
    masks = [
        sum(subset)
        for flip_count in range(max_flips + 1)
        for subset in combinations(bits, flip_count)
    ]
    return np.array(masks, np.uint64)


def _expand_variants(
    batch: pa.RecordBatch, radius: int, mask_cache: dict[tuple[int, int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand rows from `_partition_variants_by_suffix` into all variants and their fingerprints."""
    fingerprints, base_variants = (
        batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "variant")
    )
    suffix_bits = batch["stem_bits"].to_numpy()
    remaining_flips = radius - np.bitwise_count(fingerprints ^ base_variants)
    all_variants, all_fingerprints = [], []
    for bits, max_flips in set(
        zip(suffix_bits.tolist(), remaining_flips.tolist(), strict=True)
    ):
        if (bits, max_flips) not in mask_cache:
            mask_cache[bits, max_flips] = _bit_flip_masks(bits, 64, max_flips)
        masks = mask_cache[bits, max_flips]
        in_group = (suffix_bits == bits) & (remaining_flips == max_flips)
        all_variants.append((base_variants[in_group, None] ^ masks).ravel())
        all_fingerprints.append(np.repeat(fingerprints[in_group], len(masks)))
    return np.concatenate(all_variants), np.concatenate(all_fingerprints)


def _find_verified_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair fingerprints that share a variant with the fingerprint nearest to that variant.

    Only pairs within `max_distance` are returned. If two fingerprints are within that distance,
    both are also within it of the fingerprint nearest to their midpoint, so these pairs yield the
    same connected components as an all-pairs comparison.
    """
    order = np.argsort(variants)
    sorted_variants = variants[order]
    equals_next = sorted_variants[1:] == sorted_variants[:-1]
    colliding = order[np.append(equals_next, False) | np.append(False, equals_next)]
    variants = variants[colliding]
    fingerprints = fingerprints[colliding]
    fingerprints = fingerprints[
        np.lexsort((fingerprints, np.bitwise_count(fingerprints ^ variants), variants))
    ]
    starts = find_run_starts(variants)
    nearest = np.repeat(fingerprints[starts], np.diff(starts, append=len(fingerprints)))
    pair_order = np.lexsort((fingerprints, nearest))
    unique_indices = pair_order[
        find_run_starts(fingerprints[pair_order], nearest[pair_order])
    ]
    fingerprints = fingerprints[unique_indices]
    nearest = nearest[unique_indices]
    is_match = (fingerprints != nearest) & (
        np.bitwise_count(fingerprints ^ nearest) <= max_distance
    )
    return fingerprints[is_match], nearest[is_match]


def _spanning_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.append(sources, targets), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]
