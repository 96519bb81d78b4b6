"""Test the lattice against exhaustive segmentation and document scores against a Python reference."""

import math
import os
import struct
from collections import Counter
from functools import cache
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlake.llm.lattice import END_TOKEN, WORD_START, Lattice, Vocabulary
from listenlake.llm.likelihood import DEFAULT_VOCABULARY, score_documents
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, sample_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()
    )


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def segmentations(vocabulary: Vocabulary, text: str):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in vocabulary.pieces:
            prefix_ids = [vocabulary.pieces[text[:length]]]
        elif length == 1:
            prefix_ids = [vocabulary.bytes[byte] for byte in text[0].encode()]
        else:
            continue
        yield from (
            prefix_ids + suffix_ids
            for suffix_ids in segmentations(vocabulary, text[length:])
        )


@pytest.mark.parametrize(
    "word", ["a", "the", "information", "überall,", "x\U00013000y", "<s>"]
)
def test_forward_algorithm_sums_over_all_segmentations(vocabulary, word):
    prior = vocabulary.prior()
    path_probs = [
        prior[path].prod() for path in segmentations(vocabulary, WORD_START + word)
    ]
    assert len(path_probs) > 1 and prior.sum() == pytest.approx(1)
    score = Lattice(vocabulary, prior).log10_probability(word.encode())
    assert score == pytest.approx(math.log10(sum(path_probs)), rel=1e-12)


def unigram_model(probabilities: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with the given pieces plus ``<unk>`` to protobuf."""

    def encode_piece(piece: str, score: float, kind: int) -> bytes:
        piece_bytes = piece.encode()
        fields = struct.pack(
            f"<BB{len(piece_bytes)}sBfBB",
            0x0A,
            len(piece_bytes),
            piece_bytes,
            0x15,
            score,
            0x18,
            kind,
        )
        return bytes([0x0A, len(fields)]) + fields

    normal_pieces = [
        encode_piece(piece, math.log(prob), kind=1)
        for piece, prob in probabilities.items()
    ]
    return b"".join([encode_piece("<unk>", 0, kind=2), *normal_pieces])


def test_segmentations_are_weighted_by_unigram_model_scores(spark, tmp_path):
    # Synthetic vocabulary. The unknown piece and the end token get its minimum probability.
    probabilities = {
        WORD_START: 0.1,
        "a": 0.2,
        "b": 0.3,
        "ab": 0.15,
        f"{WORD_START}a": 0.25,
    }
    (tmp_path / "unigram.model").write_bytes(unigram_model(probabilities))
    start, a, b, ab, start_a = np.array(list(probabilities.values())) / 1.2
    end = unknown = start
    expected = [start * a * b + start * ab + start_a * b, start * unknown]
    docs = documents(spark, [(0, "AB", "en", "web"), (1, "z", "en", "web")])
    scored_rows = score_documents(
        docs, F.lit(True), f"{tmp_path}/unigram.model"
    ).collect()
    assert [10**row.score / end for row in sorted(scored_rows)] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("frequent_tokens", [0, 300, 250_000])
def test_scores_match_reference(spark, sample_dir, vocabulary, frequent_tokens):
    rows = sample_rows(sample_dir)[:60] + edge_case_rows()
    tokenized_rows = [
        (n, n is not None and n % 3 == 0, tokens(text)) for n, text, *_ in rows
    ]
    counts = Counter(
        token
        for _, held_out, doc_tokens in tokenized_rows
        if not held_out
        for token in doc_tokens
    )
    piece_counts = vocabulary.piece_counts(
        list(counts), np.array(list(counts.values()))
    )
    weights = piece_counts + 10_000 * vocabulary.prior()
    total = counts.total()
    log_marginal = cache(Lattice(vocabulary, weights / weights.sum()).log10_probability)
    expected = [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
            sum(map(log_marginal, doc_tokens)),
        )
        for doc_id, held_out, doc_tokens in tokenized_rows
    ]
    assert all(-math.inf < row[-1] < 0 for row in expected)
    held_out = F.col("doc_id") % 3 == 0
    scored_df = score_documents(
        documents(spark, rows), held_out, frequent_tokens=frequent_tokens
    )
    assert_same_rows(scored_df, expected)


def test_held_out_score_beats_prior_only_and_reversed_text_scores(spark, sample_dir):
    rows = sample_rows(sample_dir)[:400]
    reversed_text_rows = [
        (-1 - doc_id, text[::-1], *rest) for doc_id, text, *rest in rows[:40]
    ]
    docs = documents(spark, rows + reversed_text_rows)

    def compute_mean_token_scores(held_out) -> tuple[float, float]:
        scored_rows = score_documents(docs, held_out).filter("doc_id < 40").collect()
        return tuple(
            mean(
                row.score / row.n_tokens
                for row in scored_rows
                if (row.doc_id < 0) == is_reversed
            )
            for is_reversed in (False, True)
        )

    trained_score, reversed_score = compute_mean_token_scores(F.col("doc_id") < 40)
    prior_score, _ = compute_mean_token_scores(F.lit(True))
    assert trained_score > prior_score + 1 and trained_score > reversed_score + 1


def test_empty_input(spark):
    assert score_documents(documents(spark, [])).collect() == []
