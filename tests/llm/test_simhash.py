"""Test SimHash fingerprints, bit-sliced search and grouping against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listenlake.llm.bit_slices import (
    ALL_LANES_MASK,
    to_bit_planes,
    find_lanes_within_radius,
)
from listenlake.llm.simhash import (
    assign_buckets,
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from listenlake.session import overridden
from tests.comparison import assert_same_rows, final_plan, create_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    make_document_rows,
    sample_rows,
)


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts], np.uint64
    )
    return to_signed_int64(
        sum(1 << b for b in range(64) if 2 * (hashes >> b & 1).sum() > len(hashes))
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(component) for node, component in components.items()}


def brute_force_components(values, radius: int = 3) -> dict:
    edges = [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(values, edges)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks of 1-5 bit flips per step, creating chains and near misses."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(values))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_finds_exactly_the_lanes_within_hamming_radius(radius):
    values = np.array(generate_clustered_fingerprints(400)[:320], np.uint64)
    queries = np.repeat(np.arange(320), 5)
    blocks = np.tile(np.arange(5), 320)
    lane_masks = np.full(len(queries), ALL_LANES_MASK)
    hit_indices, hit_lanes = find_lanes_within_radius(
        to_bit_planes(values), values[queries], blocks, lane_masks, radius
    )
    expected = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)
    assert set(zip(queries[hit_indices], blocks[hit_indices] * 64 + hit_lanes)) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("radius, bucket_size", [(3, 4096), (3, 24), (5, 100), (0, 8)])
def test_edges_yield_the_same_components_as_brute_force(spark, radius, bucket_size):
    values = [to_signed_int64(value) for value in generate_clustered_fingerprints(700)]
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = find_near_duplicate_edges(
            fingerprints_df, radius, bucket_size
        ).collect()
    assert reference_connected_components(values, edges) == brute_force_components(
        values, radius
    )


def test_bucket_size_is_bounded_with_many_near_duplicates(spark):
    skewed_df = spark.range(4096).select(F.col("id").alias("fingerprint"))
    bucket_sizes_df = assign_buckets(skewed_df, 3, 128).groupBy("mask", "bits").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 128


def test_groups_match_brute_force(spark, sample_dir):
    edited_rows = [
        (2000 + n, generate_text("edited", 600 + 5 * n), "en", "web") for n in range(40)
    ]
    rows = sample_rows(sample_dir) + edge_case_rows() + edited_rows
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = brute_force_components({value for _, value in fingerprints})
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            doc_fingerprint,
            min(
                (
                    n
                    for n, value in fingerprints_with_id
                    if value in groups[doc_fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, doc_fingerprint in fingerprints
    ]
    assert any(len(group) > 1 for group in groups.values())
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_single_shingle_fingerprint_equals_its_xxhash64(spark):
    (expected,) = spark.range(1).select(F.xxhash64(F.lit("two Ünits"))).first()
    assert fingerprint(" TWO\tÜnits\n".encode(), 3) == expected


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (None, text, "en", "web"),
        *make_document_rows([f"{text} more", text, text.upper(), None, ""]) * 2,
    ]
    rows += [
        (None, other_text, "en", "b"),
        (None, other_text, "en", "a"),
        (0, generate_text(3, 50), "de", "web"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(0, "en", "web"), (3, "en", "web"), (None, "en", "a"), (0, "de", "web")]
    assert_same_rows(deduped_df.select("doc_id", "lang", "source"), expected)


def test_texts_are_shuffled_once(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(
            documents(spark, make_document_rows(["a", "b"]))
        )
        plan_above_window = final_plan(deduped_df).partition("Window")[0]
    assert "Join" in plan_above_window and "Exchange" not in plan_above_window


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
