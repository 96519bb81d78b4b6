"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

When the bits are split into ``radius + 1`` blocks, two fingerprints within the radius match on at
least one block. They therefore share a bucket, where they are compared using bit slicing. Oversized
buckets are split recursively on their remaining bits. This loses no matches and bounds the work per
fingerprint, whether the overflow comes from a large corpus or from many near duplicates.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listenlake.llm.batches import map_texts
from listenlake.llm.bit_slices import find_bucket_components
from listenlake.llm.documents import select_keyed_texts, dedup_by_key, split_by_decision
from listenlake.operators.graph import find_component_roots
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize, materialize_with_metrics

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
BUCKET_KEYS = ["bits", "mask"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 4096
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    ID in the connected component, or null if all its IDs are null. Blank and null texts have
    fingerprint 0 and are matched like any other. ``bucket_size`` affects the plan, not the result.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    return lookup(
        fingerprints,
        _find_group_representatives(fingerprints, radius, bucket_size),
        "fingerprint",
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 4096
) -> DataFrame:
    """Drop near and exact duplicates, keeping one row per group (smallest ID, nulls last)."""
    fingerprints = compute_fingerprints(docs, shingle_words)
    key_counts = fingerprints.groupBy("key", "fingerprint").agg(
        F.count("*").alias("copies")
    )
    duplicate_keys = materialize(
        lookup(
            key_counts,
            _find_group_representatives(fingerprints, radius, bucket_size),
            "fingerprint",
        )
        .select("key", "copies", (F.col("key") == F.col("leader")).alias("leads"))
        .filter("copies > 1 OR NOT leads"),
        "surplus",
    )
    matched_docs, unmatched_docs = split_by_decision(docs, duplicate_keys)
    deduplicated = dedup_by_key(matched_docs).join(
        duplicate_keys.filter("NOT leads"), "key", "left_anti"
    )
    return deduplicated.select("row.*").union(unmatched_docs)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return np.packbits(bit_votes > 0).view(np.int64).item()


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's ``key`` and ``fingerprint``. This is the only pass over the texts."""

    def fingerprint_text(text: bytes) -> tuple[int]:
        return (fingerprint(text, shingle_words),)

    return map_texts(
        select_keyed_texts(docs),
        lambda: fingerprint_text,
        "fingerprint long",
        "fingerprints",
    )


def assign_buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Bucket distinct fingerprints so that every pair within ``radius`` shares a bucket.

    A bucket holds at most ``bucket_size`` fingerprints with the same ``bits`` under a ``mask``.
    """
    if bucket_size < 2**radius:
        raise ValueError(
            "buckets of under 2**radius fingerprints cannot always be reached"
        )
    fingerprint_col = F.col("fingerprint")
    finalized = []
    initial_masks = fingerprints.sparkSession.range(1).select(
        _extend_masks(F.lit(0).cast("long"), radius)
    )
    pending = fingerprints.select(
        fingerprint_col, F.lit(initial_masks.first()[0]).alias("masks")
    )
    while True:
        assignments = pending.select(
            fingerprint_col, F.explode("masks").alias("mask")
        ).withColumn("bits", fingerprint_col.bitwiseAND(F.col("mask")))
        sizes = assignments.groupBy(*BUCKET_KEYS).agg(F.count("*").alias("size"))
        oversized_buckets, metrics = materialize_with_metrics(
            sizes.filter(F.col("size") > bucket_size).select(
                *BUCKET_KEYS,
                _extend_masks(F.col("mask").cast("long"), radius).alias("masks"),
            ),
            "crowded-buckets",
            rows=F.count("*"),
        )
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, finalized, assignments)
        finalized.append(
            lookup(assignments, oversized_buckets, BUCKET_KEYS, "left_anti")
        )
        to_rebucket = lookup(
            assignments, oversized_buckets, BUCKET_KEYS, "inner"
        ).select(fingerprint_col, F.explode("masks"))
        masks = to_rebucket.groupBy(fingerprint_col).agg(
            F.collect_set("col").alias("masks")
        )
        pending = materialize(masks, "crowds")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be distinct. Each bucket emits at most one edge per member, regardless of
    how many of its pairs match.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_ends in _iter_complete_buckets(batches):
            roots = values[
                find_bucket_components(values.view(np.uint64), bucket_ends, radius)
            ]
            is_non_root = values != roots
            yield pa.record_batch({"a": values[is_non_root], "b": roots[is_non_root]})

    return (
        assign_buckets(fingerprints, radius, bucket_size)
        .select("fingerprint", *BUCKET_KEYS)
        .repartition(*BUCKET_KEYS)
        .sortWithinPartitions(*BUCKET_KEYS, "fingerprint")
        .mapInArrow(generate_edges, "a long, b long")
    )


def _find_group_representatives(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return the smallest key of each distinct fingerprint (``first``) and its group (``leader``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct-fingerprints",
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct_fingerprints, radius, bucket_size)
    ).toDF("fingerprint", "root")
    components = lookup(distinct_fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return lookup(
        components,
        components.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )


def _extend_masks(mask: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks, each adding one interleaved block of unset bits to ``mask``."""
    positions = F.sequence(F.lit(0), F.lit(63))
    bits = F.transform(
        positions, lambda p: F.call_function("shiftleft", F.lit(1).cast("long"), p)
    )
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block_index: Column) -> Column:
        block_bits = F.filter(unset_bits, lambda _, i: i % (radius + 1) == block_index)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to bucket boundaries, yielding fingerprints and their buckets' end offsets."""
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered_rows, [column.to_numpy() for column in batch.columns]]
        )
        ends = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
        if len(ends):
            yield rows[0, : ends[-1]].copy(), np.repeat(ends, np.diff(ends, prepend=0))
            rows = rows[:, ends[-1] :]
        buffered_rows = rows
    if count := buffered_rows.shape[1]:
        yield buffered_rows[0].copy(), np.full(count, count)
