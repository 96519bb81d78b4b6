"""Test array expressions and regex match offsets against plain Python equivalents."""

import operator
import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from listenlake.llm.arrays import merge_spans, prefix_scan
from listenlake.llm.spans import find_matches
from tests.comparison import create_df


def test_prefix_scan_returns_running_totals_for_any_length(spark):
    arrays = [
        list(range(3, 3 + length)) for length in [*range(19), 255, 256, 257, 30_000]
    ]
    df = create_df(spark, [(array,) for array in arrays], "values array<int>")
    for values, totals in df.select(
        "values", prefix_scan(F.col("values"), operator.add)
    ).collect():
        assert totals == list(accumulate(values))


def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spark):
    rng = random.Random(1)
    start_lists = [
        [rng.randrange(60) for _ in range(count % 12)] for count in range(100)
    ]
    rows = [
        ([{"start": s, "end": s + rng.randint(1, 15)} for s in starts],)
        for starts in start_lists
    ]
    df = create_df(spark, rows, "spans array<struct<start: int, end: int>>")
    for original, merged in df.select("spans", merge_spans(F.col("spans"))).collect():
        covered = sorted({position for span in original for position in range(*span)})
        assert [position for span in merged for position in range(*span)] == covered
        assert all(a.end < b.start for a, b in zip(merged, merged[1:]))


def test_find_matches_returns_code_point_offsets(spark):
    texts = ["", "none", "12", "é1\U0001f600 22 x333", "1 " * 20_000]
    df = create_df(spark, [(text,) for text in texts], "text string")
    for text, matches in df.select(
        "text", find_matches(F.col("text"), "[0-9]+")
    ).collect():
        expected = [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        assert [(match.start, match.end, match.value) for match in matches] == expected
