"""Quality filtering with adaptive thresholds per language and source.

German words are longer than English ones, and source code is full of symbols, so one set of
thresholds cannot fit a mixed corpus. Each signal is summarized per language and source in a
quantile sketch with logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches are merged by
adding their counts, so they cover all rows and are independent of partitioning.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.columns import concat_true_flags
from listenlake.llm.arrays import let
from listenlake.llm.documents import (
    document_key,
    stripped,
    sanitized_text,
    drop_rejected,
    split_words,
)
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize

GROUP_KEYS = ("lang", "source")
SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Any array index fits in this many bits.
START_BITS = 31

# Bucket bounds grow by this factor, starting at the minimum value. This gives quantiles a relative
# error within 1% and keeps a sketch under 2,000 buckets.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4

# The percentile that defines a group's tail, and the factor that converts its distance from the
# median to a quartile distance, assuming a normal distribution.
TAIL_PERCENT = 99
TAIL_TO_SPREAD = NormalDist().inv_cdf(0.75) / NormalDist().inv_cdf(TAIL_PERCENT / 100)

# Chance repeats accumulate in long texts, so the count tolerance applies per this many words or lines.
SLIGHT_PER = 5_000


class QualitySignal(NamedTuple):
    """A ratio of two counts, flagged when unusually high or, if ``two_sided``, unusually low.

    The spread is floored at ``least_share`` times the median, and a text may exceed its threshold
    by a count of ``slight``, so minor differences are tolerated in a group of near-identical
    documents. A group's tail can add at most ``tail_allowance`` to the minimum spread.
    """

    name: str
    count: str
    per: str
    tail_allowance: float
    least_share: float = 0.1
    two_sided: bool = False
    slight: int = 0

    def value(self) -> Column:
        """Return the ratio, or 0 for a text without words."""
        return F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))

    def beyond(self, bounds: Column) -> Column:
        """Check whether the ratio is outside this signal's ``bounds`` from ``compute_thresholds``."""
        length = F.least(F.greatest(F.col(self.per), F.lit(1)), F.lit(SLIGHT_PER))
        high = bounds.high + self.slight / length
        return ~self.value().between(bounds.low, F.least(high, bounds.ceiling))


# The ``slight`` tolerances allow a few symbols, one duplicate line and one repeated n-gram.
SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", 0.0, least_share=0.05, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", 0.015, slight=7),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.075, slight=1),
    QualitySignal(
        "repetition", "n_repeat_words", "n_words", 0.055, slight=2 * NGRAM_SIZE
    ),
)


class QualityRules(NamedTuple):
    """Global length and repetition rules, plus settings for quartile-based group thresholds.

    A threshold lies ``spreads`` times the spread from the median, which for a symmetric signal is
    Tukey's outer fence. The spread is the distance to the nearer quartile. A signal that is zero
    for most texts has equal quartiles, so the spread is also floored at an estimate from the
    group's tail. The ceiling is the highest threshold a tail can set. Values above it are excluded
    from the tail, so extreme outliers cannot widen the thresholds until they make up half the
    group. Groups with fewer than ``min_group`` documents fall back to their language's thresholds,
    then to the corpus-wide ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 7.0
    min_group: int = 50
    signals: Sequence[QualitySignal] = SIGNALS


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and ``outliers``.

    ``base_failed`` marks rows that are too short or too repetitive for any group; they do not
    affect the thresholds. ``outliers`` lists the signals outside their bounds, which are inclusive.
    Null or empty text has counts of 0 and fails. A null language or source is treated as a regular
    value, and duplicate rows are counted separately.
    """
    return _evaluate_rules(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``."""
    return drop_rejected(
        docs, _evaluate_rules(docs, rules).filter(~F.col("kept")), GROUP_KEYS
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute each row's ``key`` and the counts used by the quality signals, without a shuffle."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("phrases")),
    }
    return (
        docs.select(document_key(GROUP_KEYS), sanitized_text().alias("text"))
        .withColumn("words", split_words(text))
        .withColumn("phrases", _sorted_ngram_hashes(words))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: stripped(line) != "")
        )
        .select(
            "key", *[count.cast("long").alias(name) for name, count in counts.items()]
        )
    )


def build_sketches(metrics: DataFrame, signals: Sequence[QualitySignal]) -> DataFrame:
    """Count documents (``n``) per language, source, ``signal`` and ``bucket``."""

    def bucketize(signal: QualitySignal) -> Column:
        log_value = F.log(
            F.greatest(signal.value(), F.lit(MIN_SKETCH_VALUE))
        ) / math.log(BUCKET_GROWTH)
        return F.struct(
            F.lit(signal.name).alias("signal"), F.floor(log_value + 0.5).alias("bucket")
        )

    entries = metrics.select(
        "key.lang", "key.source", F.inline(F.array(*map(bucketize, signals)))
    )
    return entries.groupBy(*GROUP_KEYS, "signal", "bucket").agg(F.count("*").alias("n"))


def compute_quartiles(
    sketches: DataFrame, group_cols: Sequence[str], min_documents: int
) -> DataFrame:
    """Merge sketches by ``group_cols`` and map each signal to its ``quartiles`` per ``group``.

    The input may be a union of sketches from several batches of documents.
    """
    quartile_buckets = [
        F.min(F.when(4 * F.col("rank") >= quartile * F.col("total"), F.col("bucket")))
        for quartile in (1, 2, 3)
    ]
    return _collect_quartiles_by_signal(
        _rank_buckets(_merged(sketches, group_cols))
        .filter(F.col("total") >= min_documents)
        .groupBy("group", "signal")
        .agg(
            F.array(
                *[F.pow(BUCKET_GROWTH, bucket) for bucket in quartile_buckets]
            ).alias("values")
        )
    )


def compute_thresholds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each signal's ``low``, ``high`` and ``ceiling`` per language and source ``group``."""
    corpus_quantiles = (
        _with_tail_quantiles(sketches, (), 0, rules).select("quartiles").scalar()
    )
    groups = (
        sketches.select(*GROUP_KEYS).distinct().withColumn("chosen", corpus_quantiles)
    )
    for group_cols in (GROUP_KEYS[:1], GROUP_KEYS):
        group_quantiles = _with_tail_quantiles(
            sketches, group_cols, rules.min_group, rules
        )
        groups = lookup(
            groups.withColumn("group", _group_key(group_cols)), group_quantiles, "group"
        ).select(*GROUP_KEYS, F.coalesce("quartiles", "chosen").alias("chosen"))

    def compute_bounds(signal: QualitySignal) -> Column:
        quantiles = F.col("chosen")[signal.name]
        median, tail = quantiles[1], quantiles[3]
        spread = _spread(quantiles, signal.least_share * median)
        low = median - rules.spreads * spread if signal.two_sided else F.lit(0.0)
        high = median + rules.spreads * F.greatest(
            spread, TAIL_TO_SPREAD * (tail - median)
        )
        ceiling = _ceiling(quantiles, signal, rules)
        return F.struct(
            low.alias("low"),
            F.least(high, ceiling).alias("high"),
            ceiling.alias("ceiling"),
        )

    return groups.select(
        _group_key(GROUP_KEYS).alias("group"),
        *[compute_bounds(signal).alias(signal.name) for signal in rules.signals],
    )


def _with_tail_quantiles(
    sketches: DataFrame,
    group_cols: Sequence[str],
    min_documents: int,
    rules: QualityRules,
) -> DataFrame:
    """Compute the ``quartiles`` and append the tail quantile of the values up to the ceiling.

    The tail rank is rounded down, so even in a small group the worst text never sets its own
    threshold.
    """
    quartiles = compute_quartiles(sketches, group_cols, min_documents).select(
        "group", F.explode("quartiles").alias("signal", "values")
    )
    value = F.pow(BUCKET_GROWTH, F.col("bucket"))
    ceilings = [
        F.when(F.col("signal") == signal.name, _ceiling(F.col("values"), signal, rules))
        for signal in rules.signals
    ]
    buckets = _merged(sketches, group_cols).join(quartiles, ["group", "signal"])
    tail = F.min(
        F.when(100 * (F.col("rank") + 1) > TAIL_PERCENT * F.col("total"), value)
    )
    return _collect_quartiles_by_signal(
        _rank_buckets(buckets.filter(value <= F.coalesce(*ceilings)))
        .groupBy("group", "signal")
        .agg(F.array_append(F.first("values"), tail).alias("values"))
    )


def _spread(quantiles: Column, min_spread: Column) -> Column:
    return F.greatest(
        F.least(quantiles[1] - quantiles[0], quantiles[2] - quantiles[1]), min_spread
    )


def _ceiling(quantiles: Column, signal: QualitySignal, rules: QualityRules) -> Column:
    max_tail_spread = signal.tail_allowance + signal.least_share * quantiles[1]
    return quantiles[1] + rules.spreads * _spread(quantiles, max_tail_spread)


def _merged(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    buckets = sketches.groupBy(
        _group_key(group_cols).alias("group"), "signal", "bucket"
    )
    return buckets.agg(F.sum("n").alias("n"))


def _rank_buckets(buckets: DataFrame) -> DataFrame:
    window = Window.partitionBy("group", "signal")
    return buckets.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )


def _collect_quartiles_by_signal(summaries: DataFrame) -> DataFrame:
    entries = F.collect_list(F.struct("signal", "values"))
    return summaries.groupBy("group").agg(
        F.map_from_entries(entries).alias("quartiles")
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    base_failed = F.col("base_failed")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = materialize(compute_text_metrics(docs), "signals").withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "group": _group_key([f"key.{name}" for name in GROUP_KEYS]),
        }
    )
    sketches = materialize(
        build_sketches(metrics.filter(~base_failed), rules.signals), "sketches"
    )
    outlier_flags = {
        signal.name: ~base_failed & signal.beyond(F.col(signal.name))
        for signal in rules.signals
    }
    return (
        lookup(
            metrics, materialize(compute_thresholds(sketches, rules), "limits"), "group"
        )
        .withColumn("outliers", concat_true_flags(outlier_flags))
        .withColumn("kept", ~base_failed & (F.col("outliers") == ""))
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the columns into a single null-safe join key."""
    return F.array(*[F.col(name).cast("string") for name in group_cols]).cast(
        "array<string>"
    )


def _sorted_ngram_hashes(words: Column) -> Column:
    """Pack each n-gram's hash (high bits) and start index (low bits) into a long, and sort them.

    Packing keeps the sort fast, since it only compares primitive values.
    """

    def pack_ngram(first_word: Column, start: Column) -> Column:
        next_words = [F.get(words, start + offset) for offset in range(1, NGRAM_SIZE)]
        return F.shiftleft(F.xxhash64(first_word, *next_words), START_BITS).bitwiseOR(
            start
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    )
    return F.sort_array(F.transform(first_words, pack_ngram))


def _count_repeated_words(words: Column, packed_ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Only n-grams with matching hashes are rebuilt as strings and compared exactly.
    """

    def has_duplicate_hash(packed: Column, i: Column) -> Column:
        adjacent_hashes = [
            F.shiftright(F.get(packed_ngrams, i + offset), START_BITS)
            for offset in (-1, 1)
        ]
        return F.shiftright(packed, START_BITS).isin(*adjacent_hashes)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**START_BITS - 1).cast("int")
        text = F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(NGRAM_SIZE)]
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    candidates = F.transform(F.filter(packed_ngrams, has_duplicate_hash), unpack_ngram)
    starts = let(F.sort_array(candidates), find_duplicate_starts)
    covered_indices = F.transform(
        starts, lambda start: F.sequence(start, start + NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_indices)))
