"""Detect personal data (PII) with strict format detectors and bootstrapped context patterns.

Values that match a strict format are seeds. Their surrounding words form patterns, such as
``call me _``. Patterns and identifier-like values make up a corpus-wide bipartite graph, in which
each side is iteratively scored from the other (Agichtein and Gravano, "Snowball", 2000). Reliable
patterns then find values the detectors miss, such as local phone numbers or obfuscated emails.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.arrays import let
from listenlake.llm.documents import select_keyed_texts
from listenlake.llm.spans import Detector, run_detectors, make_finding, find_matches
from listenlake.operators.joins import lookup, with_group_total
from listenlake.sources.workspace import materialize, materialize_with_metrics


def _digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return _digit_count(value).between(16, 19) & (checksum % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# The lookbehinds and possessive quantifiers do not affect what matches. Without them, a long run
# of letters takes quadratic time and a long run of digits overflows the stack.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hints=["@"],
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: _digit_count(v).between(8, 15),
        ["+"],
    ),
)
PII_KINDS = tuple(detector.kind for detector in PII_DETECTORS)

# Candidate identifiers: email addresses, including obfuscated ones; groups of hexadecimal digits;
# alphanumeric codes; six or more digits with separators; shorter dotted quads.
CANDIDATE_PATTERN = "|".join(
    [
        r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}",
        r"(?<![\w-])(?=[\w-]*[0-9])(?=[\w-]*[A-Za-z])[\w-]{6,}+",
        r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+",
        r"[0-9]{1,2}(?:\.[0-9]{1,2}){3}",
    ]
)
CANDIDATE_HINT = r"[0-9@\[(]"

# The relaxed regex that a discovered value of each built-in kind must still match.
PATTERN_BY_KIND = {
    "email": r"@|[\[(]at[\])]",
    "ip": r"^\p{XDigit}{1,4}(?:(?:\.|::?)\p{XDigit}{1,4}){2,7}$",
    "card": r"^[0-9Xx](?:[ .-]?[0-9Xx]){11,18}$",
    "phone": r"^[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,14}$",
}

# Context words are extracted from this many characters on either side of the value.
CONTEXT_CHARS = 48


class BootstrapConfig(NamedTuple):
    """Thresholds and weights for pattern bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its known values of that kind,
    divided by its value count plus one, where unknown values count as ``unknown_weight``. A pattern
    is used once it reaches ``min_confidence`` and has ``min_support`` distinct known values. A
    value gets its best pattern's confidence times ``decay``, so confidence decreases with distance
    from a seed.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    unknown_weight: float = 0.25
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, strict-format ``base`` findings and ``discovered`` findings.

    A finding has a ``kind``, ``start`` and ``end``. ``seeds`` can supply extra known values as
    ``kind`` and ``value``, including custom kinds such as employee IDs; these count as discovered.
    Every occurrence of a discovered value is reported. Duplicate texts add no evidence, and ties
    between kinds are broken alphabetically. Null or empty text yields two empty arrays.
    """
    text = F.col("text")
    scanned = materialize(
        select_keyed_texts(docs).select(
            "key",
            run_detectors(text, PII_DETECTORS).alias("base"),
            _extract_mentions(text).alias("mentions"),
        ),
        "mentions",
    )
    mentions = scanned.select("key", F.inline("mentions"))
    all_seeds = mentions.select("instance", F.col("format").alias("kind"))
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.dropna(subset="value").select(_hash_instance(F.col("value")), "kind")
        )
    instances = bootstrap_instances(mentions, all_seeds.dropna(), settings)
    span = F.struct("start", "end")
    discovered = (
        lookup(
            mentions.filter(F.col("format").isNull()), instances, "instance", "inner"
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(make_finding(F.col("kind"), span))).alias(
                "discovered"
            )
        )
    )
    return lookup(scanned.select("key", "base"), discovered, "key").select(
        "key.doc_id", "base", F.coalesce("discovered", F.array()).alias("discovered")
    )


def bootstrap_instances(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed or bootstrapped ``instance``."""
    edges = materialize(
        mentions.select(
            "instance", "unlike", F.explode("patterns").alias("pattern")
        ).distinct(),
        "pattern-graph",
    )
    seed_instances = seeds.groupBy("instance").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    known_instances = seed_instances = materialize(seed_instances, "seeds")
    previous_count = 0
    for _ in range(settings.iterations):
        scored = score_instances(
            edges, score_patterns(edges, known_instances, settings), settings
        )
        discovered, metrics = materialize_with_metrics(
            scored.join(seed_instances, "instance", "left_anti"),
            "instances",
            rows=F.count("*"),
        )
        known_instances = seed_instances.unionByName(discovered)
        if metrics["rows"] == previous_count:
            break
        previous_count = metrics["rows"]
    return known_instances


def score_patterns(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each ``pattern`` that meets the thresholds."""
    evidence = (
        lookup(edges, known_instances, "instance")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
    )
    weight = F.when(F.col("kind").isNull(), settings.unknown_weight).otherwise(
        1
    ) * F.col("support")
    weighted = evidence.withColumn("weight", weight)
    weighted = with_group_total(weighted, ["pattern"], "weight", "total")
    confidence = F.round(F.col("evidence") / (F.col("total") + 1), 9)
    return weighted.filter(
        (confidence >= settings.min_confidence)
        & (F.col("support") >= settings.min_support)
    ).select("pattern", "kind", confidence.alias("confidence"))


def score_instances(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Assign each ``instance`` a ``kind`` and ``confidence`` from its best compatible pattern."""
    best_match = F.min(F.struct((-F.col("confidence")).alias("doubt"), "kind"))
    return (
        lookup(edges, patterns, "pattern", "inner")
        .filter(~F.array_contains("unlike", F.col("kind")))
        .groupBy("instance")
        .agg(
            best_match["kind"].alias("kind"),
            (-best_match["doubt"] * settings.decay).alias("confidence"),
        )
    )


def _hash_instance(value: Column) -> Column:
    return F.xxhash64(F.lower(value))


def _extract_mentions(text: Column) -> Column:
    """Extract candidate identifiers, hashed to keep raw values out of scratch tables."""

    def build_mention(match: Column) -> Column:
        value = match["value"]
        matched_kinds = [
            F.when(
                value.rlike(f"^(?:{detector.pattern})$"),
                F.when(detector.check(value), detector.kind),
            )
            for detector in PII_DETECTORS
        ]
        excluded_kinds = [
            F.when(~value.rlike(regex), kind) for kind, regex in PATTERN_BY_KIND.items()
        ]
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            _hash_instance(value).alias("instance"),
            F.coalesce(*matched_kinds).alias("format"),
            F.array_compact(F.array(*excluded_kinds)).alias("unlike"),
            _context_patterns(match["before"], match["after"]).alias("patterns"),
        )

    mentions = F.transform(find_matches(text, CANDIDATE_PATTERN), build_mention)
    return F.when(text.rlike(CANDIDATE_HINT), mentions).otherwise(F.array())


def _context_patterns(before: Column, after: Column) -> Column:
    """Build the available context patterns: one or two words before, one on each side, two after."""

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)

    def build_patterns(context: Column) -> Column:
        left_1 = F.get(context[0], 0)
        left_2 = F.get(context[0], 1)
        right_1 = F.get(context[1], 0)
        right_2 = F.get(context[1], 1)
        return F.array(
            F.concat(left_1, F.lit(" _")),
            F.concat(left_2, F.lit(" "), left_1, F.lit(" _")),
            F.concat(left_1, F.lit(" _ "), right_1),
            F.concat(F.lit("_ "), right_1, F.lit(" "), right_2),
        )

    n_chars = F.lit(CONTEXT_CHARS)
    context_words = F.array(
        F.reverse(extract_words(F.right(before, n_chars))),
        extract_words(F.left(after, n_chars)),
    )
    return F.array_compact(let(context_words, build_patterns))
