"""Score documents by their marginal probability under a subword unigram model.

A text can be segmented into vocabulary pieces in many ways, and its probability is the sum over
all segmentations (Kudo, "Subword Regularization", 2018). Pieces never span whitespace, so a
document's lattice is a chain of word lattices. The forward algorithm therefore runs once per
distinct word in the corpus, and the resulting log probabilities are summed per document.

The vocabulary is pretrained and fixed. Its scores define the prior over piece probabilities,
which is updated with the piece counts from all training documents.

Tokenization lowercases ASCII letters, splits on ASCII whitespace and appends an end token.
"""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.batches import (
    materialize_in_small_batches,
    map_texts,
    iter_utf8_bytes,
)
from listenlake.llm.documents import sanitized_text
from listenlake.llm.lattice import END_TOKEN, Lattice, Vocabulary
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
SUM_COLUMNS = ("n_known", "base_score", "score")

# A task flushes its partial counts once it holds more than this many distinct tokens.
TOKEN_COUNT_BATCH_SIZE = 400_000

# Longer tokens are never broadcast, so the token limit also bounds the broadcast size in bytes.
MAX_FREQUENT_TOKEN_BYTES = 32


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    vocabulary_path: str | None = None,
    prior_weight: float = 10_000,
    frequent_tokens: int = 250_000,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a word unigram model with add-one
    smoothing) and ``score`` (log10 probability under the lattice) for each row. Null or empty text
    yields only the end token. Rows where ``held_out`` is null are used for training, and duplicate
    rows are counted separately.

    ``vocabulary_path`` points to a SentencePiece model, by default one in ``$TOKENIZER_DIR``. Its
    scores contribute ``prior_weight`` pseudocounts in total, and fully determine the piece
    probabilities if all rows are held out. Up to ``frequent_tokens`` tokens are broadcast and the
    rest are joined, which affects the query plan but not the result.
    """
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    model = Path(path).read_bytes()
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), sanitized_text().alias("text")
    )

    counts = count_tokens(texts)
    train_count = F.col("trained")
    n_total, n_distinct = counts.agg(
        F.zeroifnull(F.sum(train_count)), F.count_if(train_count > 0)
    ).first()
    scored = with_lattice_score(
        counts, model, estimate_piece_probabilities(counts, model, prior_weight)
    )
    token_scores = materialize(scored, "token-scores").withColumns(
        {
            "n_known": (train_count > 0).cast("double"),
            "base_score": F.log10((train_count + 1) / (n_total + n_distinct + 1)),
        }
    )
    return _sum_token_scores(texts, token_scores, frequent_tokens).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(n_total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``token`` in all rows (``seen``) and training rows (``trained``)."""

    def flush_counts(counters: dict[bool, Counter]) -> Iterator[pa.RecordBatch]:
        for held_out, counter in counters.items():
            counts = np.fromiter(counter.values(), np.int64, len(counter))
            tokens = pa.array(list(counter), pa.binary())
            counter.clear()
            yield pa.record_batch(
                {"token": tokens, "seen": counts, "trained": counts * (not held_out)}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {False: Counter(), True: Counter()}
        for batch in batches:
            for held_out, text in zip(
                batch["held_out"].to_pylist(), iter_utf8_bytes(batch["text"])
            ):
                counters[held_out].update(_tokenize(text))
            if sum(map(len, counters.values())) > TOKEN_COUNT_BATCH_SIZE:
                yield from flush_counts(counters)
        yield from flush_counts(counters)

    return materialize_in_small_batches(
        texts.select("held_out", "text")
        .mapInArrow(count_partition, "token binary, seen long, trained long")
        .groupBy("token")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
        "token-counts",
    )


def estimate_piece_probabilities(
    counts: DataFrame, model: bytes, prior_weight: float
) -> np.ndarray:
    """Update the vocabulary prior with training counts. Collects one row per piece to the driver."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        piece_counts = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            piece_counts += vocabulary.piece_counts(
                batch["token"].to_pylist(), batch["trained"].to_numpy()
            )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    totals = (
        counts.filter("trained > 0")
        .select("token", "trained")
        .mapInArrow(count_pieces, "piece long, uses long")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    weights = prior_weight * Vocabulary(model).prior()
    weights[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    return weights / weights.sum()


def with_lattice_score(
    counts: DataFrame, model: bytes, probabilities: np.ndarray
) -> DataFrame:
    """Add each token's ``score``, the log10 of its probability over all segmentations."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(Vocabulary(model), probabilities)
        for batch in batches:
            scores = [
                lattice.log10_probability(token) for token in batch["token"].to_pylist()
            ]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return counts.mapInArrow(score_partition, f"{counts.schema.toDDL()}, score double")


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_TOKEN]


def _collect_frequent_tokens(token_scores: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent tokens, using a histogram of under 256 rows."""
    short_tokens = token_scores.filter(F.length("token") <= MAX_FREQUENT_TOKEN_BYTES)
    bucket = F.floor(4 * F.log2("seen"))
    top_buckets, running_count = [], 0
    for bucket_id, bucket_size in sorted(
        short_tokens.groupBy(bucket).count().collect(), reverse=True
    ):
        running_count += bucket_size
        if running_count <= limit:
            top_buckets.append(bucket_id)
    return (
        short_tokens.filter(bucket.isin(top_buckets))
        .select("token", *SUM_COLUMNS)
        .toArrow()
    )


def _sum_token_scores(
    texts: DataFrame, token_scores: DataFrame, frequent_tokens: int
) -> DataFrame:
    """Sum scores per document, using a map-side lookup for frequent tokens and a join for rare ones.

    This keeps most tokens, including all hot keys, out of the shuffle.
    """
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(token_scores, frequent_tokens)
    )

    def make_scorer() -> Callable[[bytes], tuple]:
        table = broadcast_scores.value
        token_to_index = dict(zip(table["token"].to_numpy(), range(len(table))))
        values = np.column_stack([table[name].to_numpy() for name in SUM_COLUMNS])

        def score_text(text: bytes) -> tuple:
            tokens = _tokenize(text)
            indices = np.fromiter(
                map(token_to_index.get, tokens, repeat(-1)), np.int64, len(tokens)
            )
            rare_tokens = [tokens[i] for i in np.flatnonzero(indices < 0).tolist()]
            return (
                len(tokens),
                rare_tokens,
                *values[indices[indices >= 0]].sum(axis=0).tolist(),
            )

        return score_text

    schema = "n_tokens long, rare array<binary>, " + ", ".join(
        f"{name} double" for name in SUM_COLUMNS
    )
    # Row IDs are only read from the materialized table, so recomputation cannot change them.
    texts_with_id = texts.withColumn("row", F.monotonically_increasing_id())
    frequent_sums = map_texts(texts_with_id, make_scorer, schema, "frequent-sums")
    rare_tokens = frequent_sums.select("row", F.explode("rare").alias("token"))
    rare_sums = (
        lookup(
            rare_tokens, token_scores.select("token", *SUM_COLUMNS), "token", "inner"
        )
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS])
    )
    return (
        frequent_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in SUM_COLUMNS}
        )
    )
