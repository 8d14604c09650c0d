"""SimHash fingerprints and bit-sliced Hamming distance search over 64 candidates at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

BITS = 64

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PRUNE_INTERVAL_PLANES = 8
_QUERY_BATCH_SIZE = 2048
_HASH_BATCH_SIZE = (1 << 16) - 1


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def simhashes(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    majority_bits = np.zeros((len(texts), BITS), bool)
    for text_bits, text in zip(
        majority_bits, texts.cast(pa.large_binary()).to_pylist()
    ):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bit_counts += _unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        text_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[b, k]`` holds bit ``b`` of the ``k``-th block of 64."""
    padded = np.append(
        fingerprints, np.zeros(-len(fingerprints) % _LANES, fingerprints.dtype)
    )
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_end: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs ``i < j < bucket_end[i]`` with Hamming distance at most ``radius``."""
    planes = _to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(bucket_end > np.arange(len(fingerprints)) + 1)
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        # Compare each fingerprint once with every block of 64 that contains candidates for it.
        query_batch = query_indices[start : start + _QUERY_BATCH_SIZE]
        first_block = (query_batch + 1) // _LANES
        block_counts = (bucket_end[query_batch] - 1) // _LANES - first_block + 1
        query_idx = np.repeat(query_batch, block_counts)
        block_idx = np.arange(len(query_idx)) + np.repeat(
            first_block - np.cumsum(block_counts) + block_counts, block_counts
        )
        skip_low = np.maximum(query_idx + 1 - block_idx * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum(
            (block_idx + 1) * _LANES - bucket_end[query_idx], 0
        ).astype(np.uint64)
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)

        query_idx, block_idx, lane_masks = _filter_lanes_within_radius(
            radius, fingerprints, planes, query_idx, block_idx, lane_masks
        )
        comparison_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield query_idx[comparison_idx], block_idx[comparison_idx] * _LANES + lane_idx


def _filter_lanes_within_radius(
    radius: int,
    fingerprints: np.ndarray,
    planes: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute Hamming distances for all lanes in parallel and keep the lanes within ``radius``.

    ``counter[d]`` holds bit ``d`` of 64 distance counters. The counters are biased so that the
    first mismatch beyond the radius overflows the top bit, which clears the lane from its mask.
    """
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counter = [
        np.full(len(query_idx), _ALL_LANES * bool(bias >> d & 1))
        for d in range(counter_width)
    ]
    for bit in range(0, BITS, 2):
        queries = fingerprints[query_idx]
        diff_low, diff_high = (
            planes[b, block_idx] ^ (-(queries >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        # Add both planes with a carry-save adder, then ripple the carry through the higher bits.
        half_sum = diff_low ^ diff_high
        carry, counter[0] = (diff_low & diff_high) | (
            half_sum & counter[0]
        ), half_sum ^ counter[0]
        for d in range(1, counter_width):
            carry, counter[d] = carry & counter[d], carry ^ counter[d]
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PRUNE_INTERVAL_PLANES == 0:
            active_idx = np.flatnonzero(lane_masks)
            query_idx, block_idx, lane_masks, *counter = (
                a[active_idx] for a in (query_idx, block_idx, lane_masks, *counter)
            )
    return query_idx, block_idx, lane_masks


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return the root of every index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted (bucket, fingerprint) rows so that no bucket is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def spanning_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's pairs within ``radius``, at most one edge per row."""
    for buckets, fingerprints in _align_batches_to_buckets(batches):
        roots = np.arange(len(fingerprints))
        for pairs in find_pairs_within_radius(
            fingerprints, np.searchsorted(buckets, buckets, "right"), radius
        ):
            roots = _union_components(roots, *pairs)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )
