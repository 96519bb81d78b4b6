"""Regex matches and their spans, as end-exclusive code point offsets."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName
from listenlake.llm.arrays import let, prefix_scan


class Detector(NamedTuple):
    """A rule that reports the leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    ``hints`` is an optional substring prefilter. Texts containing none of the hints are skipped, so
    every match must contain at least one.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    hints: Sequence[str] = ()


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value`` and ``before`` and ``after`` context.

    The context extends to the adjacent matches. The pattern must not match an empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.get(gaps, i).alias("before"),
                F.get(gaps, i + 1).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def make_finding(kind: Column, span: Column) -> Column:
    """Build a struct of ``kind``, ``start`` and ``end``."""
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def run_detectors(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the findings of all detectors, in detector order and then by position in the text."""

    def run_detector(detector: Detector) -> Column:
        valid_matches = F.filter(
            find_matches(text, detector.pattern), lambda m: detector.check(m["value"])
        )
        findings = F.transform(
            valid_matches, lambda match: make_finding(F.lit(detector.kind), match)
        )
        if not detector.hints:
            return findings
        has_hint = reduce(operator.or_, map(text.contains, detector.hints))
        return F.when(has_hint, findings).otherwise(F.array())

    return F.concat(*map(run_detector, detectors))


def filter_by_kind(findings: ColumnOrName, *kinds: str) -> Column:
    """Return the findings whose kind is in ``kinds``."""
    return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))


def format_findings(
    findings: ColumnOrName, kinds: Sequence[str], sort_by: Sequence[str]
) -> Column:
    """Format the distinct findings as comma-separated ``kind:start:end`` entries.

    ``sort_by`` lists the sort keys ``rank`` and ``start`` in order of precedence. The rank is the
    kind's position in ``kinds``; unlisted kinds sort last, alphabetically.
    """

    def add_sort_keys(finding: Column) -> Column:
        rank = F.array_position(
            F.array_append(F.lit(list(kinds)), finding["kind"]), finding["kind"]
        )
        sort_keys = {"rank": F.struct(rank, finding["kind"]), "start": finding["start"]}
        label = F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ).alias("label")
        return F.struct(
            *[sort_keys[name].alias(name) for name in sort_by], finding["end"], label
        )

    # Deduplicate the labels because Spark hashes strings but compares structs pairwise.
    labels = F.sort_array(F.transform(findings, add_sort_keys))["label"]
    return F.array_join(F.array_distinct(labels), ",")
