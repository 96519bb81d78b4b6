"""Test source targets against a reference allocation and mixed text against the source documents."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from listenlake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    permute_index,
)
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpora import documents, edge_case_rows, generate_text

RECIPE = MixConfig(ratio=1.5, max_epochs=2, block_words=64, shard_blocks=40)
SOURCES = ["big"] * 6 + ["Zeta", "alpha", "été", "\U0001f600", "￿", None]
ROWS = [
    *[
        (n, generate_text(n, random.Random(n).randrange(900)), "en", SOURCES[n % 12])
        for n in range(240)
    ],
    *edge_case_rows(),
    (500, None, "en", "silent"),
]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source, w in uncapped_weights.items()
            if w * words_per_weight > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: w * words_per_weight for source, w in uncapped_weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = documents(spark, ROWS)
    mix = mix_sources(docs, assign_cyclic_weights(docs, [3, 1, 2]), RECIPE)
    return mix.usage().collect(), mix.texts(docs).collect()


def test_every_source_meets_its_target(mixed):
    usage, _ = mixed
    targets = reference_targets(ROWS)
    sampled_counts = Counter()
    expected = [
        (doc_id, len(split_words(text)), targets[source])
        for doc_id, text, _, source in ROWS
    ]
    assert_same_rows([(row.doc_id, row.size, row.target) for row in usage], expected)
    for row in usage:
        sampled_counts[row.source] += row.taken
        epochs = int(row.target // row.source_size) if row.size else 0
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_chunks_match_their_word_offsets_and_usage_counts(mixed):
    usage, chunks = mixed
    originals = defaultdict(list)
    sampled_counts = Counter()
    for doc_id, text, _, source in ROWS:
        originals[doc_id, source].append(split_words(text))
    for chunk in chunks:
        word_span = slice(chunk.first_word, chunk.first_word + chunk.n_words)
        assert split_words(chunk.text) in [
            words[word_span] for words in originals[chunk.doc_id, chunk.source]
        ]
        sampled_counts[chunk.doc_id] += len(split_words(chunk.text))
    for row in usage:
        sampled_counts[row.doc_id] -= row.taken
    assert not any(sampled_counts.values())


def test_blocks_are_contiguous_with_at_most_one_partial_per_source_epoch(mixed):
    blocks = defaultdict(list)
    for chunk in sorted(mixed[1], key=lambda chunk: chunk.position):
        block = blocks[chunk.shard, chunk.slot]
        assert chunk.position == sum(previous.n_words for previous in block)
        block.append(chunk)
    partial_block_counts = Counter()
    for block in blocks.values():
        (source_epoch,) = {(chunk.source, chunk.epoch) for chunk in block}
        length = sum(chunk.n_words for chunk in block)
        assert length <= RECIPE.block_words
        partial_block_counts[source_epoch] += length < RECIPE.block_words
    assert max(partial_block_counts.values()) == 1


def test_source_block_counts_per_shard_have_binomial_variance(mixed):
    source_by_slot = {(chunk.shard, chunk.slot): chunk.source for chunk in mixed[1]}
    counts = Counter(
        shard for (shard, _), source in source_by_slot.items() if source == "big"
    )
    fraction = counts.total() / len(source_by_slot)
    full_shard_counts = [counts[shard] for shard in range(max(source_by_slot)[0])]
    variance = RECIPE.shard_blocks * fraction * (1 - fraction)
    assert 0.6 * variance < statistics.variance(full_shard_counts) < 1.6 * variance


def test_mix_is_deterministic_regardless_of_row_order(spark, mixed):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    rerun_mix = mix_sources(docs, assign_cyclic_weights(docs, [3, 1, 2]), RECIPE)
    assert_same_rows(rerun_mix.texts(docs), mixed[1])


def test_many_duplicate_rows_are_mixed_as_separate_documents(spark):
    docs = documents(spark, [(None, "the same row", "en", "web")] * 30_000)
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]), MixConfig(ratio=1.5))
    totals = mix.usage().agg(F.count("*"), F.sum("taken"), F.max("taken")).first()
    assert totals == (30_000, 135_000, 6)
    assert (
        sum(len(split_words(chunk.text)) for chunk in mix.texts(docs).collect())
        == 135_000
    )


def test_skips_unweighted_sources_and_caps_others_at_max_epochs(spark):
    rows = [(n, generate_text(n, 100), "en", source) for n, source in enumerate("abcd")]
    weights_df = create_df(
        spark, [("a", 0.3), ("b", 0.0), ("c", None)], "source string, weight double"
    )
    usage_df = mix_sources(documents(spark, rows), weights_df, RECIPE).usage()
    assert_same_rows(
        usage_df.select("source", "taken"), [("a", 200), ("b", 0), ("c", 0), ("d", 0)]
    )


def test_permutations_are_bijections_that_differ_by_key(spark):
    cases = [(size, key) for size in (1, 2, 7, 1000) for key in (1, 2)]
    permuted_indices = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: permute_index(i, F.col("size"), F.col("key")),
    )
    rows = (
        create_df(spark, cases, "size long, key long")
        .select("size", permuted_indices)
        .collect()
    )
    assert all(sorted(permutation) == list(range(size)) for size, permutation in rows)
    first, second = (permutation for size, permutation in rows if size == 1000)
    assert abs(statistics.correlation(first, second)) < 0.1
    assert abs(statistics.correlation(first, range(1000))) < 0.1


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "web"), (2, "", "en", None)]])
def test_input_without_words_yields_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]), RECIPE)
    assert_same_rows(mix.usage(), [(row[0], 0, 0, 0.0, 0, row[3]) for row in rows])
    assert mix.texts(docs).collect() == []
