"""Test metrics against a Python reference, sketches against exact quantiles, and decisions against labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from listenlake.llm.quality import (
    SIGNALS,
    assess_quality,
    drop_low_quality,
    compute_text_metrics,
    compute_quartiles,
    build_sketches,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    make_document_rows,
    sample_rows,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def generate_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 120).replace("a ", "a& ").replace("e ", "e> ")


# The next two helpers deliberately inject synthetic quality defects into generated text.
def with_duplicate_lines(seed: int, num_duplicates: int) -> str:
    return generate_text(seed, 120).replace("\n", "\nmenu\n", num_duplicates + 1)


def with_repetition(seed: int, num_words: int) -> str:
    text = generate_text(seed, 120 - num_words)
    return " ".join([text, *text.split()[:num_words]])


def test_counts_match_reference(any_mode, sample_dir):
    rng = random.Random(0)
    fragments = ["a ", "A ", "ab ", "b\n", "é\U0001f600 ", "\n", " \n", "#|", "\v", " "]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)
    ]
    rows = (
        make_document_rows([*fuzz_texts, "la " * 50_000])
        + edge_case_rows()
        + sample_rows(sample_dir)
    )
    results = assess_quality(documents(any_mode, rows)).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(row[0], *reference_counts(row[1])) for row in rows],
    )
    assert all(
        row.kept is (not row.base_failed and not row.outliers) for row in results
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about twenty pairs collide on their 33-bit hash.
    text = " ".join(map(str, range(600_000)))
    metrics_df = compute_text_metrics(
        documents(spark, make_document_rows([text, f"{text} 5 6 7 8"]))
    )
    assert_same_rows(metrics_df.select("n_repeat_words"), [(0,), (8,)])


def test_merged_sketch_quartiles_are_within_one_percent(spark, sample_dir):
    rows = sample_rows(sample_dir)
    left_df, right_df = (
        build_sketches(compute_text_metrics(documents(spark, rows[n::2])), SIGNALS)
        for n in (0, 1)
    )
    merged_rows = compute_quartiles(left_df.union(right_df), ["lang"], 1).collect()
    assert len(merged_rows) == len({row[2] for row in rows})
    for (lang,), quartiles in merged_rows:
        counts = [
            reference_counts(text) for _, text, doc_lang, _ in rows if doc_lang == lang
        ]
        mean_word_lengths = [
            num_chars / max(num_words, 1) for num_words, num_chars, *_ in counts
        ]
        exact_quartiles = np.quantile(
            mean_word_lengths, [0.25, 0.5, 0.75], method="inverted_cdf"
        )
        assert quartiles["word_length"] == pytest.approx(exact_quartiles, rel=0.01)


def test_thresholds_are_per_source_with_language_fallback(spark):
    rows = [(n, generate_text(n, 120), "en", "web") for n in range(150)]
    rows += [(200 + n, generate_symbol_heavy_text(n), "en", None) for n in range(50)]
    rows += [
        (300 + n, generate_text(n, 120).replace(" ", "keit "), "de", str(n))
        for n in range(50)
    ]
    outlier_rows = [
        (400, generate_symbol_heavy_text(400), "en", "web"),
        (401, generate_symbol_heavy_text(401), "en", "tiny"),
        (402, generate_text(402, 120), "de", "tiny"),
        (403, generate_symbol_heavy_text(403), None, None),
    ]
    rejected_df = assess_quality(documents(spark, rows + outlier_rows)).filter(
        "NOT kept"
    )
    expected = [
        (400, "symbols"),
        (401, "symbols"),
        (402, "word_length"),
        (403, "symbols"),
    ]
    assert_same_rows(rejected_df.select("doc_id", "outliers"), expected)


def test_low_quality_duplicates_do_not_widen_thresholds(spark):
    docs = documents(
        spark,
        make_document_rows(
            [generate_text(n, 120) for n in range(100)]
            + [generate_symbol_heavy_text(0)] * 60
        ),
    )
    assert_same_rows(drop_low_quality(docs), docs.filter("doc_id < 100"))


def test_moderate_repetition_is_an_outlier_only_when_rare_in_its_source(spark):
    clean = [generate_text(n, 120) for n in range(100)]
    moderate_defects = [with_duplicate_lines(200, 6), with_repetition(201, 18)]
    minor_defects = [
        with_duplicate_lines(202, 1),
        with_repetition(203, 3),
        f"{generate_text(204, 120)} $5 & up",
    ]
    typical_defects = [with_duplicate_lines(n, 4) for n in range(300, 305)]
    typical_defects += [with_repetition(n, 12) for n in range(305, 310)]
    texts_by_source = {
        "web": moderate_defects,
        "books": minor_defects,
        "forum": moderate_defects + typical_defects,
    }
    rows = [
        (1000 * source_index + n, text, "en", source)
        for source_index, (source, texts) in enumerate(texts_by_source.items())
        for n, text in enumerate(texts + clean)
    ]
    rejected_df = assess_quality(documents(spark, rows)).filter("NOT kept")
    expected = [(0, "duplicate_lines"), (1, "repetition")]
    assert_same_rows(rejected_df.select("doc_id", "outliers"), expected)


def test_quality_decisions_match_labels(spark, sample_dir):
    labels = {
        doc_id: bool(is_good)
        for doc_id, is_good, _ in sample_rows(sample_dir, "labels")
    }
    assessed_df = assess_quality(documents(spark, sample_rows(sample_dir))).filter(
        "NOT base_failed"
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in assessed_df.collect()
        if row.doc_id in labels
    ]
    assert np.mean(label_matches) >= 0.99


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
