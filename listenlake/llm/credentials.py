"""Detect leaked credentials, including multi-part credentials.

A user name, short password, random-looking string or server address is weak evidence on its own.
Such weak candidates are reported only if an interval join finds a complementary finding in the
same scope, which is a paragraph or a section of a configuration file.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.numbers import integer_divide
from listenlake.llm.arrays import let, prefix_scan
from listenlake.llm.documents import select_keyed_texts
from listenlake.llm.spans import Detector, run_detectors, make_finding, filter_by_kind
from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize

_ASSIGNMENT_OPERATOR_PATTERN = r"""["']? *+[:=] *+["']?"""
_VALUE_PATTERN = r"""[^\s"',;&<>{}$][^\s"',;&<>]*+"""
_ASSIGNMENT_HINTS = (":", "=")
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 12


def _has_mixed_case_and_digit(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


# Strong findings are reported regardless of context.
STRONG_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, _has_long_value, _ASSIGNMENT_HINTS),
    Detector("access", "AKIA[A-Z0-9]{14,}", hints=["AKIA"]),
    Detector("hex", "[0-9a-f]{16,}"),
)
STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)

# Weak findings are reported only as part of a multi-part credential.
WEAK_DETECTORS = (
    Detector(
        "account",
        r"(?i:(?<![a-z])(?:user(?:_?name|[_ ]?id)?|uid|login|account(?:_?(?:name|sid|id))?"
        rf"|(?:client|app|key)_?id){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN})"
        r"|ASIA[A-Z0-9]{16}|(?<=://)[^\s:/@]++(?=:[^\s/@]++@)",
        hints=[*_ASSIGNMENT_HINTS, "ASIA"],
    ),
    Detector(
        "password",
        rf"(?i:(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN})"
        r"|(?<=:)(?<=://[^\s:/@]{1,128}:)[^\s/@]++(?=@)",
        lambda value: ~_has_long_value(value),
        _ASSIGNMENT_HINTS,
    ),
    Detector("opaque", r"(?<![\w+/-])[\w+/-]{24,}+={0,2}", _has_mixed_case_and_digit),
    Detector(
        "endpoint",
        r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"',;<>]++"""
        rf"|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN}",
        hints=_ASSIGNMENT_HINTS,
    ),
)

# A scope ends at a blank line, a [section] header or a line of dashes.
BOUNDARY_DETECTOR = Detector(
    "boundary", r"\n[ \t\r]*+(?:\[[^\]\n]*+\]|-{3,}+)?[ \t\r]*+(?=\n)"
)

ROLE_BY_KIND = {
    "access": "identifier",
    "account": "identifier",
    "assign": "secret",
    "password": "secret",
    "hex": "token",
    "opaque": "token",
    "endpoint": "endpoint",
}

# For each role, the alternative sets of neighbouring roles that form a credential with it. A bare
# token next to a URL is usually a checksum, so that pair also requires an identifier.
COMPLEMENTARY_ROLES = {
    "identifier": [["secret"], ["token"]],
    "secret": [["identifier"], ["endpoint"]],
    "token": [["identifier"]],
    "endpoint": [["secret"], ["identifier", "token"]],
}


def find_credentials(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Return each row's ``doc_id``, strong findings (``base``) and linked weak findings (``linked``).

    A finding has a ``kind``, ``start`` and ``end``; an assignment's span includes the variable name.
    All findings in a scope are neighbours, unless ``reach`` sets a maximum gap between them in
    code points. Null or empty text yields two empty arrays.
    """
    scoped_findings = _assign_scopes(
        run_detectors(
            F.col("text"), (*STRONG_DETECTORS, *WEAK_DETECTORS, BOUNDARY_DETECTOR)
        )
    )
    scanned_docs = materialize(
        select_keyed_texts(docs).select("key", scoped_findings.alias("parts")),
        "credential-parts",
    )
    link_candidates = (
        scanned_docs.filter(F.size("parts") > 1)
        .select("key", F.inline("parts"))
        .distinct()
    )
    finding_struct = make_finding(F.col("kind"), F.struct("start", "end"))
    linked_findings = (
        link_weak_findings(link_candidates, reach)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(finding_struct)).alias("linked"))
    )
    strong_findings = F.transform(
        filter_by_kind("parts", *STRONG_KINDS),
        lambda finding: make_finding(finding["kind"], finding),
    )
    return lookup(
        scanned_docs.select("key", strong_findings.alias("base")),
        linked_findings,
        "key",
    ).select("key.doc_id", "base", F.coalesce("linked", F.array()).alias("linked"))


def link_weak_findings(findings: DataFrame, reach: int | None = None) -> DataFrame:
    """Return the weak findings whose neighbours have the required complementary roles."""
    weak_findings = findings.filter(~F.col("kind").isin(*STRONG_KINDS))
    with_neighbours = (
        _with_roles_in_scope(weak_findings, findings)
        if reach is None
        else _with_roles_within_distance(weak_findings, findings, reach)
    )
    link_conditions = [
        (_role() == role)
        & (F.size(F.array_except(F.lit(required_roles), "neighbours")) == 0)
        for role, alternatives in COMPLEMENTARY_ROLES.items()
        for required_roles in alternatives
    ]
    return with_neighbours.filter(reduce(operator.or_, link_conditions))


def _role() -> Column:
    return F.create_map(
        *[F.lit(name) for pair in ROLE_BY_KIND.items() for name in pair]
    )[F.col("kind")]


def _with_roles_in_scope(weak_findings: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the roles in each weak finding's scope as ``neighbours``, joining one row per scope."""
    roles_by_scope = findings.groupBy("key", "scope").agg(
        F.collect_set(_role()).alias("neighbours")
    )
    return weak_findings.join(roles_by_scope, ["key", "scope"]).select(
        "key", "kind", "start", "end", "neighbours"
    )


def _with_roles_within_distance(
    weak_findings: DataFrame, findings: DataFrame, reach: int
) -> DataFrame:
    """Add the roles in each weak finding's scope and within ``reach`` as ``neighbours``.

    The interval join is an equi-join on bins of ``reach + 1`` positions. A finding's search range
    covers at least one edge of every bin it overlaps, so each role's min and max offsets per bin are
    enough to test proximity. The cost per finding is therefore independent of finding density.
    """
    start, end = F.col("start"), F.col("end")

    def explode_bins(first: Column, last: Column) -> Column:
        return F.explode(
            F.sequence(
                integer_divide(first, reach + 1), integer_divide(last, reach + 1)
            )
        )

    role_bounds = (
        findings.withColumn("cell", explode_bins(start, end))
        .groupBy("key", "scope", "cell", _role().alias("neighbour"))
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    search_bins = weak_findings.withColumn(
        "cell", explode_bins(F.greatest(start - reach, F.lit(0)), end + reach)
    )
    return (
        search_bins.join(role_bounds, ["key", "scope", "cell"])
        .filter((F.col("first") <= end + reach) & (F.col("last") >= start - reach))
        .groupBy("key", "kind", "start", "end")
        .agg(F.collect_set("neighbour").alias("neighbours"))
    )


def _assign_scopes(findings: Column) -> Column:
    """Add a ``scope`` index to each finding and drop the boundary markers."""

    def add_scope_ids(sorted_findings: Column) -> Column:
        boundary_flags = F.transform(
            sorted_findings,
            lambda finding: (finding["kind"] == BOUNDARY_DETECTOR.kind).cast("int"),
        )
        scope_ids = prefix_scan(boundary_flags, operator.add)
        scoped_findings = F.zip_with(
            sorted_findings,
            scope_ids,
            lambda finding, scope: finding.withField("scope", scope),
        )
        return F.filter(
            scoped_findings, lambda finding: finding["kind"] != BOUNDARY_DETECTOR.kind
        )

    def to_sortable_struct(finding: Column) -> Column:
        return F.struct(
            *[finding[name].alias(name) for name in ("start", "end", "kind")]
        )

    return let(F.sort_array(F.transform(findings, to_sortable_struct)), add_scope_ids)
