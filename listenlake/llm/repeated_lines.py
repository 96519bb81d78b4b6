"""Corpus-wide deduplication of passages using sliding windows of consecutive lines.

Single lines often repeat legitimately, but three consecutive lines rarely do. The first occurrence
of each window is kept, ordered by document ID (nulls last) and then line number. All lines in later
occurrences are removed, even if they overlap the first, as when one line repeats many times.

Text is split on line feeds, and lines are trimmed before comparison. Windows skip blank lines,
which are removed only if they fall inside a removed window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.arrays import let, merge_spans, span, total_length
from listenlake.llm.documents import select_keyed_texts, stripped, join_decisions
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed`` per row.

    The ``removed`` line ranges are zero-based and end-exclusive. Null text stays null and has no
    lines. Rows with the same ID and text count as one document, not as duplicates of each other.
    """
    line_count = F.array_size(F.split(F.col("row.text"), "\n"))
    return _apply_line_removals(docs.select("doc_id", "text"), window_lines).select(
        "row.doc_id",
        F.col("remaining").alias("text"),
        F.zeroifnull(line_count).cast("long").alias("n_lines"),
        total_length("removed").alias("n_removed"),
        "removed",
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop rows that become blank as a result."""
    became_blank = (F.size("removed") > 0) & (stripped(F.col("remaining")) == "")
    updated_row = F.col("row").withField("text", F.col("remaining"))
    return (
        _apply_line_removals(docs, window_lines)
        .filter(~became_blank)
        .withColumn("row", updated_row)
        .select("row.*")
    )


def find_duplicate_line_ranges(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``key`` and merged ``removed`` line ranges of each document with duplicates.

    Windows are shuffled as hashes, not text. The first occurrence is found with ``min``, which is
    partially aggregated in each task, so a very common passage is never sorted in one partition.
    """
    windows = materialize(
        select_keyed_texts(docs).select(
            "key", F.inline(_hash_line_windows(F.col("text"), window_lines))
        ),
        "line-windows",
    )
    position = F.struct("key", "start")
    duplicate_windows = (
        windows.groupBy("low", "high")
        .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    line_ranges = F.collect_set(span(F.col("start"), F.col("end")))
    return (
        lookup(windows, duplicate_windows, ["low", "high"], "inner")
        .filter(position != F.col("first"))
        .groupBy("key")
        .agg(merge_spans(line_ranges).alias("removed"))
    )


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's line range and the ``low`` and ``high`` halves of its 128-bit hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashed_line = F.struct(
            line_number.alias("number"), F.xxhash64(line).alias("hash")
        )
        return F.when(line != "", hashed_line)

    def hash_window(lines: Column) -> Column:
        return F.struct(
            F.get(lines, 0)["number"].alias("start"),
            (F.get(lines, window_lines - 1)["number"] + 1).alias("end"),
            *[
                F.xxhash64(F.lit(half), lines["hash"]).alias(half)
                for half in ("low", "high")
            ],
        )

    def build_windows(lines: Column) -> Column:
        start_lines = F.slice(
            lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))
        )
        return F.transform(
            start_lines,
            lambda _, i: let(F.slice(lines, i + 1, window_lines), hash_window),
        )

    trimmed_lines = F.transform(F.split(text, "\n"), stripped)
    return let(F.array_compact(F.transform(trimmed_lines, hash_line)), build_windows)


def _apply_line_removals(docs: DataFrame, window_lines: int) -> DataFrame:
    removals = materialize(find_duplicate_line_ranges(docs, window_lines), "line-cuts")
    text = F.col("row.text")
    removed = F.col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    remaining = F.when(removed.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    return join_decisions(docs, removals, "left").select(
        "row",
        remaining.alias("remaining"),
        F.coalesce(removed, F.array()).alias("removed"),
    )
