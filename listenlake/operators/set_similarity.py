"""Exact Jaccard similarity joins over sets given as distinct ``(id, token)`` rows.

A naive self-join on token is quadratic in the frequency of the most common token. Both joins here
avoid that without false negatives, and never collect a whole set into one row.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.numbers import jaccard
from listenlake.operators.joins import lookup
from listenlake.operators.ranking import top_k
from listenlake.session import shuffle_partitions
from listenlake.sources.workspace import materialize

# The self-join salts each token's rows into tiles of this size, one task per tile. The other side
# is replicated to every tile, so the tile count is capped at the core count and tiles then grow.
TILE_ROWS = 1_000

# A token must occur in more sets than the threshold to count as hot. Hot tokens are also capped.
HOT_TOKEN_THRESHOLD = 200
MAX_HOT_TOKENS = 30

# A pair must match on this many prefix (rare) tokens before its remaining tokens are verified.
PREFIX_MATCHES = 2

# Sets up to this size get a bitmap of their hashed tokens, stored in these 64-bit words. A larger
# set would saturate the bitmap, making it useless for pruning candidates.
MAX_BITMAP_TOKENS = 128
BITMAP_WORDS = [f"word_{n}" for n in range(8)]

# Takes (overlap, size_a, size_b) and checks whether the overlap is sufficient for those set sizes.
OverlapPredicate = Callable[[Column, Column, Column], Column]


def set_fingerprint(token_col: str = "token") -> Column:
    """Aggregate distinct tokens into an order-independent 128-bit fingerprint."""
    hashes = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), token_col))) for seed in (1, 2)]
    return F.concat_ws("-", *hashes)


def _with_degree(memberships: DataFrame) -> DataFrame:
    return lookup(
        memberships,
        memberships.groupBy("token").agg(F.count("*").alias("degree")),
        "token",
    )


def _candidates_by_token(
    rows: DataFrame, tile_rows: int, left_filter: Column | None = None
) -> DataFrame:
    """Self-join prefiltered rows on their token, returning the sides as structs ``a`` and ``b``.

    If given, ``left_filter`` restricts the rows on side ``a``.
    """
    payload = F.struct(*[name for name in rows.columns if name != "token"])
    cores = F.lit(rows.sparkSession.sparkContext.defaultParallelism)
    tile_counts = (
        rows.groupBy("token")
        .agg(F.least(F.ceil(F.count("*") / tile_rows), cores).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    tiled = lookup(rows, tile_counts, "token").fillna({"tiles": 1})
    salt = F.pmod(F.xxhash64(payload), F.col("tiles"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    # The join outputs far more than it reads, so AQE must not coalesce partitions by input size.
    partitioning = (shuffle_partitions(rows.sparkSession), "token", "tile")
    left_rows = tiled if left_filter is None else tiled.filter(left_filter)
    left = left_rows.select(
        "token", salt.alias("tile"), payload.alias("a")
    ).repartition(*partitioning)
    right = tiled.select(
        "token", all_salts.alias("tile"), payload.alias("b")
    ).repartition(*partitioning)
    return left.join(right.hint("merge"), ["token", "tile"])


def similar_sets(
    memberships: DataFrame,
    threshold: float,
    min_overlap: int = 1,
    min_size: int = 1,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find pairs ``a < b`` with at least ``min_overlap`` shared tokens and ``threshold`` similarity.

    Uses prefix filtering with positional bounds (Xiao et al., "PPJoin", 2008). With tokens ordered
    from rarest to most frequent, two sets that must share n tokens first match while both have at
    least n remaining, and again while both have at least n - 1. Later matches are filtered out
    before the shuffle. The remaining tokens are then counted only for the few candidate pairs.

    Small sets match even on frequent tokens, nearly always as false positives. Bitmaps prune those
    during the join (Sandes et al., "Bitmap Filter", 2020), with no false negatives.
    """
    ranked_tokens = _rank_tokens(memberships, max(min_size, min_overlap))
    meets_threshold = _build_overlap_predicate(threshold, min_overlap)
    prefix_overlap = F.col("early")
    sizes = (F.col("a.size"), F.col("b.size"))
    candidates = _prefix_candidate_pairs(
        ranked_tokens, meets_threshold, tile_rows
    ).filter(
        (prefix_overlap >= PREFIX_MATCHES) | meets_threshold(prefix_overlap, *sizes)
    )
    a_tokens = ranked_tokens.select("id", "token", "tier")
    b_tokens = ranked_tokens.select("id", "token", F.lit(True).alias("found"))
    # Last-tier tokens are already counted; include them so pairs with no later tokens are retained.
    probes = (
        lookup(candidates.withColumn("id", F.col("a.id")), a_tokens, "id", "inner")
        .filter(F.col("tier") >= F.col("last_tier"))
        .withColumn("id", F.col("b.id"))
    )
    suffix_overlap = F.count_if(F.col("found") & (F.col("tier") > F.col("last_tier")))
    return (
        lookup(probes, b_tokens, ["id", "token"])
        .groupBy("a", "b", "early")
        .agg((prefix_overlap + suffix_overlap).alias("shared"))
        .filter(meets_threshold(F.col("shared"), *sizes))
        .select(
            F.least("a.id", "b.id").alias("a"),
            F.greatest("a.id", "b.id").alias("b"),
            "shared",
            jaccard(F.col("shared"), *sizes).alias("similarity"),
        )
    )


def _prefix_candidate_pairs(
    ranked_tokens: DataFrame, meets_threshold: OverlapPredicate, tile_rows: int
) -> DataFrame:
    """Return candidate pairs with their prefix overlap (``early``) up to ``last_tier``.

    ``a`` is the smaller set of each pair.
    """
    size = F.col("size")
    overlap_bound = F.least(F.col("rest") + (PREFIX_MATCHES - 1), size)
    rows = ranked_tokens.select(
        "id", "token", "tier", "size", overlap_bound.alias("at_most"), "bitmap"
    )
    max_overlap = F.col("at_most")
    a = F.col("a")
    b = F.col("b")
    # A set's best-case match is one of its subsets or, when it is the smaller side, an equal set.
    prefixes = rows.filter(meets_threshold(max_overlap, size, max_overlap))
    left_filter = meets_threshold(max_overlap, size, size)
    a_set, b_set = (
        F.struct(side["size"].alias("size"), side["id"].alias("id")) for side in (a, b)
    )
    return (
        _candidates_by_token(prefixes, tile_rows, left_filter)
        .filter(
            (a_set < b_set)
            & meets_threshold(F.least("a.at_most", "b.at_most"), a["size"], b["size"])
        )
        .filter(meets_threshold(_overlap_upper_bound(a, b), a["size"], b["size"]))
        .groupBy(a_set.alias("a"), b_set.alias("b"))
        .agg(F.count("*").alias("early"), F.max("a.tier").alias("last_tier"))
    )


def _token_bitmap() -> Column:
    """Aggregate a set's hashed tokens into a bitmap; null for sets above ``MAX_BITMAP_TOKENS``."""
    bit_index = F.pmod(F.hash("token"), F.lit(64 * len(BITMAP_WORDS)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    words = [
        F.bit_or(F.when(F.shiftright(bit_index, 6) == n, bit).otherwise(0)).alias(word)
        for n, word in enumerate(BITMAP_WORDS)
    ]
    return F.when(F.count("*") <= MAX_BITMAP_TOKENS, F.struct(*words))


def _overlap_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the overlap of two sets, based on their bitmaps.

    Each differing bit implies at least one token that is in only one of the sets.
    """
    hamming_distance = sum(
        F.bit_count(a["bitmap"][word].bitwiseXOR(b["bitmap"][word]))
        for word in BITMAP_WORDS
    )
    return F.shiftright(a["size"] + b["size"] - F.zeroifnull(hamming_distance), 1)


def _build_overlap_predicate(threshold: float, min_overlap: int) -> OverlapPredicate:
    ratio = Fraction(str(threshold))

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        return (overlap >= min_overlap) & (
            overlap * ratio.denominator >= union_size * ratio.numerator
        )

    return meets_threshold


def _rank_tokens(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add each token's frequency ``tier``, its set's ``size`` and ``bitmap``, and ``rest``.

    ``rest`` is the number of the set's tokens in the same or a later tier.
    """
    # Tokens are binned by frequency into a few thousand tiers, which avoids sorting whole sets.
    tier = F.floor(4 * F.log2("degree")) * 16 + F.pmod(F.xxhash64("token"), F.lit(16))
    tiered = materialize(
        _with_degree(memberships).select("id", "token", tier.alias("tier")), "tiers"
    )
    set_window = Window.partitionBy("id")
    tier_stats = (
        tiered.groupBy("id", "tier")
        .agg(F.count("*").alias("tokens"))
        .withColumn("size", F.sum("tokens").over(set_window))
        .withColumn("rest", F.sum("tokens").over(set_window.orderBy(F.desc("tier"))))
        .filter(F.col("size") >= min_size)
        .drop("tokens")
    )
    bitmaps = (
        tiered.groupBy("id").agg(_token_bitmap().alias("bitmap")).dropna().hint("merge")
    )
    ranked = lookup(tiered, tier_stats, ["id", "tier"], "inner")
    return materialize(lookup(ranked, bitmaps, "id"), "prefixes")


def nearest_sets(
    memberships: DataFrame,
    k: int,
    min_overlap: int = 1,
    hot_threshold: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Find each id's ``k`` nearest neighbours among sets sharing at least ``min_overlap`` tokens.

    Ties are broken by larger overlap, then by lower id. ``memberships`` is scanned several times,
    so it should be materialized.

    Candidate pairs come from a self-join on non-hot tokens. The few hot tokens, which may occur in
    most sets, are excluded from that join. They are encoded as a bitmask per id instead, from which
    their contribution to any pair's overlap is computed exactly.
    """
    hot_tokens = _select_hot_tokens(memberships, hot_threshold)
    token_bits = [
        F.when(F.col("token") == token, 1 << n) for n, token in enumerate(hot_tokens)
    ]
    hot_bit = F.coalesce(*token_bits, F.lit(0))
    profiles = materialize(
        memberships.groupBy("id")
        .agg(F.count("*").alias("size"), F.bit_or(hot_bit).alias("mask"))
        .filter(F.col("size") >= min_overlap),
        "set-profiles",
    )
    partners = profiles.toDF("partner", "partner_size", "partner_mask")
    pairs = _count_shared_tokens(
        lookup(memberships.filter(hot_bit == 0), profiles, "id", "left_semi")
    )
    overlap = F.col("shared")
    if hot_tokens:
        overlap += _mask_overlap()
        pairs = (
            _hot_token_candidates(profiles, partners, len(hot_tokens), k, min_overlap)
            .withColumn("shared", F.lit(0))
            .unionByName(pairs)
            .groupBy("id", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    scored = (
        pairs.transform(lookup, profiles, "id", "inner")
        .transform(lookup, partners, "partner", "inner")
        .withColumn("shared", overlap)
        .filter(F.col("shared") >= min_overlap)
        .withColumn(
            "similarity", jaccard(F.col("shared"), F.col("size"), F.col("partner_size"))
        )
    )
    nearest = top_k(
        scored, ["id"], [F.desc("similarity"), F.desc("shared"), F.asc("partner")], k
    )
    return nearest.select("id", "position", "partner", "shared", "similarity")


def _select_hot_tokens(memberships: DataFrame, hot_threshold: int) -> list:
    """Return the most frequent tokens, choosing how many to minimize the estimated join cost.

    A non-hot token costs the square of its id count. A hot token costs only the square of the
    number of masks containing it, but each additional hot token doubles the possible masks.
    """
    degrees = memberships.groupBy("token").agg(F.count("*").alias("degree"))
    frequent_tokens = degrees.filter(F.col("degree") > hot_threshold)
    top_tokens = frequent_tokens.orderBy(F.desc("degree"), "token").take(MAX_HOT_TOKENS)

    def estimate_cost(num_hot: int) -> int:
        mask_cost = sum(
            min(row.degree, 2 ** (num_hot - 1)) ** 2 for row in top_tokens[:num_hot]
        )
        return mask_cost + sum(row.degree**2 for row in top_tokens[num_hot:])

    return [
        row.token
        for row in top_tokens[: min(range(len(top_tokens) + 1), key=estimate_cost)]
    ]


def _count_shared_tokens(memberships: DataFrame) -> DataFrame:
    """Count the ``shared`` tokens of each overlapping ``(id, partner)`` pair.

    Tokens with identical id sets are deduplicated to one representative, weighted by their count.
    """
    memberships = materialize(memberships, "paired-members")
    weights = (
        memberships.groupBy("token")
        .agg(set_fingerprint("id").alias("ids"), F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
        .groupBy("ids")
        .agg(F.min("token").alias("token"), F.count("*").alias("weight"))
    )
    weighted = materialize(
        lookup(memberships, weights.drop("ids"), "token", "inner"), "weighted"
    )
    symmetric_pairs = F.array(
        F.struct(F.col("low").alias("id"), F.col("high").alias("partner")),
        F.struct(F.col("high").alias("id"), F.col("low").alias("partner")),
    )
    return (
        _candidates_by_token(weighted, TILE_ROWS)
        .filter(F.col("a.id") < F.col("b.id"))
        .groupBy(F.col("a.id").alias("low"), F.col("b.id").alias("high"))
        .agg(F.sum("a.weight").alias("shared"))
        .select(F.inline(symmetric_pairs), "shared")
    )


def _mask_overlap() -> Column:
    return F.bit_count(F.col("mask").bitwiseAND(F.col("partner_mask")))


def _hot_token_candidates(
    profiles: DataFrame, partners: DataFrame, num_hot: int, k: int, min_overlap: int
) -> DataFrame:
    """Return the ``(id, partner)`` pairs that could reach the top ``k`` on hot tokens alone.

    At equal overlap the smallest sets rank highest, so the first ``k`` suffice, plus one to allow
    for the self-match. All ids with the same mask have the same candidates.
    """
    size_order = [F.asc("partner_size"), F.asc("partner")]
    masks = (
        profiles.select("mask")
        .distinct()
        .withColumn("token", F.explode(F.lit([1 << n for n in range(num_hot)])))
        .filter(F.col("mask").bitwiseAND(F.col("token")) != 0)
    )
    overlaps = (
        _candidates_by_token(masks, TILE_ROWS)
        .select("a.mask", F.col("b.mask").alias("partner_mask"))
        .withColumn("overlap", _mask_overlap())
        .filter(F.col("overlap") >= min_overlap)
        .distinct()
    )
    smallest_per_mask = top_k(partners, ["partner_mask"], size_order, k + 1).drop(
        "position"
    )
    mask_candidates = (
        lookup(overlaps, smallest_per_mask, "partner_mask", "inner")
        .transform(top_k, ["mask", "overlap"], size_order, k + 1)
        .select("mask", "partner")
    )
    candidates = lookup(profiles, mask_candidates, "mask", "inner")
    return candidates.filter(F.col("id") != F.col("partner")).select("id", "partner")
