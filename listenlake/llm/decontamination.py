"""Detect benchmark text in a corpus using a prefix-filtered containment join.

A window is a sequence of consecutive words from a benchmark item. A document containing it must
have all of its shingles, so any one can serve as the join key, and the rarest gives the fewest
candidates (Chaudhuri et al., 2006; Xiao et al., "PPJoin", 2008). The shingle's offset in the window
determines the candidate's start position; in-bounds candidates are verified by exact comparison.

To avoid shuffling the whole corpus, the scan emits only passages whose shingles all appear in a
bounded-size hash filter. The filter has false positives but no false negatives, so results are
exact for any benchmark size; a saturated filter only makes the join larger.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from listenlake.llm.arrays import merge_spans, span, total_length
from listenlake.llm.batches import map_texts, iter_utf8_bytes
from listenlake.llm.documents import select_keyed_texts, sanitized_text, drop_rejected
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize

SHINGLE_WORDS = 3

# The filter uses one byte per cell. At maximum size it is selective up to about ten million shingles.
MAX_FILTER_CELLS = 2**24
CELLS_PER_SHINGLE = 16

# Longer passages are split into chunks, with enough overlap to keep windows intact, to bound row size.
PASSAGE_WORDS = 256

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_filter_cells: int = MAX_FILTER_CELLS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window_words`` words forms one
    window, and an item with no words has none. ``hits`` are the merged, zero-based word ranges that
    match a window; a row is contaminated if they cover at least ``min_percent`` percent of its words.
    Items that share an id count as one. An item with a null id produces hits but is omitted from
    ``item_ids``. Null or empty text has no words and is not contaminated.
    """
    contamination = _assess_contamination(
        docs, benchmark, window_words, min_percent, max_filter_cells
    )
    return contamination.select(
        "key.doc_id", "n_words", "n_hit", "hits", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated."""
    contamination = _assess_contamination(
        docs, benchmark, window_words, min_percent, MAX_FILTER_CELLS
    )
    return drop_rejected(docs, contamination.filter("contaminated"))


def build_item_windows(items: DataFrame) -> DataFrame:
    """Return every sliding ``window`` of each ``item_id`` as an array of words."""
    words, length = F.col("words"), F.col("length")
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    windows = F.transform(starts, lambda start: F.slice(words, start, length))
    return items.withColumn("words", F.split("spaced", " ")).select(
        "item_id", F.explode(windows).alias("window")
    )


def find_candidate_passages(
    docs: DataFrame, items: DataFrame, window_words: int, max_filter_cells: int
) -> DataFrame:
    """Return each row's ``key``, ``n_words`` and the ``passages`` that may contain a window."""
    max_shingles, sizes = items.agg(
        F.zeroifnull(F.sum("n_words")),
        F.collect_set(F.least("length", F.lit(SHINGLE_WORDS))),
    ).first()
    n_cells = min(CELLS_PER_SHINGLE * max_shingles + 1, max_filter_cells)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_shingle_filter(items, n_cells)
    )

    def make_extractor() -> Callable[[bytes], tuple]:
        return partial(
            _extract_passages,
            shortest=broadcast_filter.value,
            sizes=sizes,
            overlap=window_words - 1,
        )

    output_schema = (
        "n_words long, passages array<struct<size: int, start: int, spaced: string>>"
    )
    return map_texts(
        select_keyed_texts(docs), make_extractor, output_schema, "passages"
    )


def containment_join(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Find every ``start`` offset at which a distinct ``window`` occurs in a distinct ``passage``."""
    words, window = F.col("words"), F.col("window")
    postings = passages.select(
        "passage",
        F.size(words).alias("room"),
        F.posexplode(_hash_shingles(words, F.col("size"))),
    ).toDF("passage", "room", "position", "shingle")
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shingle_hashes = _hash_shingles(
        window, F.least(F.size(window), F.lit(SHINGLE_WORDS))
    )
    window_shingles = windows.select(
        "window_id", F.size(window), F.posexplode(shingle_hashes)
    ).toDF("window_id", "length", "offset", "shingle")
    rarest_shingle = F.min(
        F.struct(F.zeroifnull("frequency").alias("frequency"), "shingle", "offset")
    )
    prefixes = (
        lookup(window_shingles, frequencies, "shingle")
        .groupBy("window_id", "length")
        .agg(rarest_shingle.alias("rarest"))
        .filter("rarest.frequency > 0")
        .select("window_id", "length", "rarest.shingle", "rarest.offset")
    )
    start, length = F.col("start"), F.col("length")
    candidates = (
        lookup(postings, prefixes, "shingle", "inner")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(start.between(0, F.col("room") - length))
        .select("passage", "window_id", "start", "length")
    )
    with_words = lookup(candidates, windows, "window_id", "inner")
    with_words = lookup(with_words, passages, "passage", "inner")
    return with_words.filter(F.slice(words, start + 1, length) == window).select(
        *candidates.columns
    )


def _assess_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    max_cells: int,
) -> DataFrame:
    texts = benchmark.select("item_id", sanitized_text().alias("text"))
    items = (
        map_texts(
            texts, lambda: _normalize_words, "n_words int, spaced string", "items"
        )
        .filter("n_words > 0")
        .withColumn("length", F.least("n_words", F.lit(window_words)))
    )
    scanned_docs = find_candidate_passages(docs, items, window_words, max_cells)
    doc_passages = scanned_docs.select("key", F.inline("passages")).withColumn(
        "passage", _digest(F.concat_ws(" ", "size", "spaced"))
    )
    item_windows = build_item_windows(items).withColumn(
        "window_id", _digest(F.array_join("window", " "))
    )

    # Deduplicate passages and windows so each is matched only once.
    passages = doc_passages.select("passage", "size", "spaced").distinct()
    occurrences = containment_join(
        materialize(passages, "distinct-passages").select(
            "passage", "size", F.split("spaced", " ").alias("words")
        ),
        materialize(item_windows.select("window_id", "window").distinct(), "windows"),
    )
    start = F.col("start")
    hits_by_passage = (
        lookup(
            occurrences,
            item_windows.select("window_id", "item_id").distinct(),
            "window_id",
            "inner",
        )
        .groupBy("passage")
        .agg(
            merge_spans(F.collect_set(span(start, start + F.col("length")))).alias(
                "hits"
            ),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    absolute_hits = F.transform(
        "hits", lambda hit: span(hit["start"] + start, hit["end"] + start)
    )
    hits_by_document = (
        lookup(
            doc_passages.select("key", "passage", "start"),
            hits_by_passage,
            "passage",
            "inner",
        )
        .groupBy("key")
        .agg(
            merge_spans(F.flatten(F.collect_set(absolute_hits))).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = F.col("n_hit")
    return (
        lookup(scanned_docs.select("key", "n_words"), hits_by_document, "key")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hits", "item_ids")}
        )
        .withColumn("n_hit", total_length("hits"))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
        )
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _hash_shingles(words: Column, size: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, size)))


def _normalize_words(text: bytes) -> tuple[int, bytes]:
    words = text.translate(_NORMALIZATION_TABLE).split()
    return len(words), b" ".join(words)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _filter_cells(word_hashes: np.ndarray, size: int, n_cells: int) -> np.ndarray:
    """Return the filter cell index for each shingle of ``size`` words."""
    shingle_hashes = word_hashes
    for offset in range(1, size):
        shingle_hashes = shingle_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return (shingle_hashes % np.uint64(n_cells)).astype(np.int32)


def _build_shingle_filter(items: DataFrame, n_cells: int) -> np.ndarray:
    """Map each cell to the minimum length of the windows with a shingle hashed to it, or 0 if none."""

    def compute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_cells = [
                _filter_cells(
                    _hash_words(text.split()), min(length, SHINGLE_WORDS), n_cells
                )
                for text, length in zip(
                    iter_utf8_bytes(batch["spaced"]), batch["length"].to_pylist()
                )
            ]
            cell_lists = pa.array(item_cells, pa.list_(pa.int32()))
            yield pa.record_batch({"length": batch["length"], "cells": cell_lists})

    occupied_cells = (
        items.select("spaced", "length")
        .mapInArrow(compute_cells, "length int, cells array<int>")
        .select(
            F.explode("cells").alias("cell"),
            F.least("length", F.lit(127)).alias("length"),
        )
        .groupBy("cell")
        .agg(F.min("length").cast("byte").alias("length"))
        .toArrow()
    )
    min_lengths = np.zeros(n_cells, np.uint8)
    min_lengths[occupied_cells["cell"].to_numpy()] = occupied_cells["length"].to_numpy()
    return min_lengths


def _extract_passages(
    text: bytes, shortest: np.ndarray, sizes: list[int], overlap: int
) -> tuple:
    """Return the word count and the runs of filter-matching shingles long enough to hold a window."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    word_hashes = _hash_words(words)
    passages = []
    for size in sizes:
        min_lengths = shortest[_filter_cells(word_hashes, size, len(shortest))]
        match_positions = np.flatnonzero(min_lengths)
        if not len(match_positions):
            continue
        run_starts = np.flatnonzero(np.diff(match_positions, prepend=-2) > 1)
        run_lengths = np.diff(run_starts, append=len(match_positions)) + size - 1
        is_long_enough = run_lengths >= np.minimum.reduceat(
            min_lengths[match_positions], run_starts
        )
        for first, length in zip(
            match_positions[run_starts[is_long_enough]].tolist(),
            run_lengths[is_long_enough].tolist(),
        ):
            end = first + length
            for start in range(first, max(end - overlap, first + 1), PASSAGE_WORDS):
                chunk = words[start : min(start + PASSAGE_WORDS + overlap, end)]
                passages.append((size, start, b" ".join(chunk)))
    return len(words), passages
