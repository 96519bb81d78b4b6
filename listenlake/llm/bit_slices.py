"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Each block of 64 fingerprints is stored as 64 bit planes: plane ``p`` is one word holding bit ``p``
of every fingerprint. One XOR compares a query bit with the whole block. The 64 distance counters
are also bit-sliced, with one word per counter bit.
"""

import numpy as np

LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)

# Unrelated fingerprints differ in half their bits, so most blocks are pruned in the first checks.
PLANES_PER_CHECK = 8
QUERY_BATCH_SIZE = 2048


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by plane and block, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    by_plane = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(by_plane, axis=1, bitorder="little").view(np.uint64)


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes; return each match's query index and lane.

    The counters are biased to overflow as soon as the distance exceeds the radius. A carry-save
    adder adds two planes at a time into the least significant bit, so only their combined carry
    propagates. A block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), ALL_LANES_MASK * (bias >> i & 1))
        for i in range(counter_bits)
    ]
    query_indices, signed_queries = np.arange(len(queries)), queries.view(np.int64)

    def xor_plane(plane: int) -> np.ndarray:
        return planes[plane][blocks] ^ (signed_queries << (63 - plane) >> 63).view(
            np.uint64
        )

    for plane in range(0, 64, 2):
        first_diff = xor_plane(plane)
        second_diff = xor_plane(plane + 1)
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            query_indices, signed_queries, blocks, lane_masks, *counters = (
                array[active]
                for array in (
                    query_indices,
                    signed_queries,
                    blocks,
                    lane_masks,
                    *counters,
                )
            )
    match_indices, match_lanes = np.nonzero(_unpack_bits(lane_masks))
    return query_indices[match_indices], match_lanes


def find_bucket_components(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component within its bucket.

    Buckets are contiguous, and ``bucket_ends`` holds the exclusive end of each fingerprint's bucket.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    rows_with_candidates = np.flatnonzero(roots + 1 < bucket_ends)
    for batch_start in range(0, len(rows_with_candidates), QUERY_BATCH_SIZE):
        rows = rows_with_candidates[batch_start : batch_start + QUERY_BATCH_SIZE]
        first_blocks = (rows + 1) // LANES
        block_counts = (bucket_ends[rows] - 1) // LANES - first_blocks + 1
        query_rows = np.repeat(rows, block_counts)
        blocks = np.arange(len(query_rows)) + np.repeat(
            first_blocks - (block_counts.cumsum() - block_counts), block_counts
        )
        block_starts = blocks * LANES
        candidate_masks = _low_bit_masks(
            bucket_ends[query_rows] - block_starts
        ) & ~_low_bit_masks(query_rows + 1 - block_starts)
        match_indices, match_lanes = find_lanes_within_radius(
            planes, fingerprints[query_rows], blocks, candidate_masks, radius
        )
        roots = _union_components(
            roots, query_rows[match_indices], block_starts[match_indices] + match_lanes
        )
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _low_bit_masks(bit_counts: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest ``bit_counts`` bits set."""
    shifts = (LANES - np.clip(bit_counts, 1, LANES)).astype(np.uint64)
    return np.where(bit_counts > 0, ALL_LANES_MASK >> shifts, np.uint64(0))


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each pair in ``a`` and ``b`` and return the updated ``roots``."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
