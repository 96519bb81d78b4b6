"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard allocates its
slots to sources by multinomial sampling. A source's slots are then filled from a pseudorandom
permutation of its blocks, reshuffled each epoch, so blocks are sampled without replacement within
an epoch. Planning uses only document sizes; the text is joined once, at the end.

Every draw is a hash of the seed and a position, so reruns and task retries are deterministic. A
null source is treated as a separate source. Each row counts as a document, including duplicates.
Null or empty text has size 0 and appears in no block.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.numbers import integer_divide
from listenlake.llm.arrays import let
from listenlake.llm.documents import (
    WORD_PATTERN,
    document_key,
    dedup_by_key,
    sanitized_text,
)
from listenlake.operators.joins import lookup, with_group_total
from listenlake.operators.running import (
    numbered,
    with_range_blocks,
    with_running_aggregates,
    sum_before,
)
from listenlake.operators.skew import hot_keys
from listenlake.sources.workspace import materialize, materialize_with_metrics

PERMUTATION_STEPS = 96
DRAWS_PER_TASK = 5_000_000


class MixConfig(NamedTuple):
    """Settings for a mix of ``ratio`` times the corpus word count, up to ``max_epochs`` per source."""

    ratio: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0


class MixPlan(NamedTuple):
    """A planned mix: source quotas, document offsets within each source, and the sampled pieces."""

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size``, source size, source ``target`` and words sampled (``taken``)."""
        join_keys = ["key", "offset"]
        sampled_words = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return lookup(
            lookup(self.documents, sampled_words, join_keys), self.sources, "stream"
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "key.source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus from the same ``docs`` that were used to plan the mix.

        Each row is the part of one document that falls in one block: ``n_words`` words starting
        at ``first_word``, with whitespace preserved. For training, order by ``shard``, ``slot``
        and ``position``.
        """
        fields = ["shard", "slot", "position", "epoch", "first_word", "n_words"]
        pieces_by_doc = self.pieces.groupBy("key", "offset", "size").agg(
            F.collect_list(F.struct(*fields)).alias("pieces")
        )
        texts = dedup_by_key(docs.select("doc_id", "text", "source"), ["source"])
        pieces_with_text = _with_text(F.col("pieces"), F.col("row.text"), F.col("size"))
        # A plain join avoids reshuffling the text. Heavily duplicated rows need a skew-aware join.
        skewed_keys = hot_keys(
            self.documents.select(F.xxhash64("key").alias("row")), "row"
        )
        joined = (
            lookup(pieces_by_doc, texts, "key", "inner")
            if skewed_keys
            else texts.join(pieces_by_doc, "key")
        )
        return joined.select("key.doc_id", "key.source", F.inline(pieces_with_text))


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from ``weights``, which has the columns ``source`` and ``weight``.

    Each source contributes its target, rounded to whole words. Sources without a positive weight
    contribute nothing.
    """
    size = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    # The row ID is only used to spread duplicate rows, which are interchangeable, across tasks.
    row_id = F.monotonically_increasing_id().alias("number")
    sizes = materialize(
        docs.select(
            document_key(["source"]), _source_join_key(), size.alias("size"), row_id
        ),
        "sizes",
    )
    sources = materialize(compute_source_quotas(sizes, weights, config), "quotas")
    documents = materialize(assign_word_offsets(sizes, config.seed), "packed")
    slots = fill_slots(sample_shard_sources(sources, config), sources, config)
    return MixPlan(
        sources, documents, _split_into_pieces(documents, slots, config.block_words)
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(w) for w in weights]), weight_index)
    ranked_sources = numbered(sources, ["unnamed", "source"], "place")
    return ranked_sources.select("source", weight.alias("weight"))


def compute_source_quotas(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` word count, number of ``slots`` and ``first_slot``.

    Uses water-filling: the shortfall of capped sources is redistributed so that all others share
    one level, in words per unit of weight. Sources are ordered by the level at which they reach
    their cap. Each yields a candidate level at which it and the later sources would cover the
    remaining words, and the highest candidate is the final level.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    block_words = config.block_words
    capacity = F.when(weight > 0, size * config.max_epochs).otherwise(0)
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(weight.cast("double")).alias("weight")
    )
    order_by = ["full_at", "stream"]
    block = F.col("block")
    sources = with_range_blocks(
        sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stream", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("full_at", F.try_divide(capacity, weight)),
        order_by,
    )
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum(size)), F.zeroifnull(F.sum(weight))
    ).first()
    running_totals = with_running_aggregates(
        sources,
        [],
        block,
        order_by,
        full=sum_before(capacity),
        spent=sum_before(weight),
    )
    candidate_level = F.try_divide(
        config.ratio * total_words - F.col("full"), total_weight - F.col("spent")
    )
    level = running_totals.agg(F.zeroifnull(F.max(candidate_level))).first()[0]

    quota = F.col("quota")
    n_blocks = integer_divide(size + block_words - 1, block_words)
    n_slots = integer_divide(quota, size) * n_blocks + integer_divide(
        quota % size + block_words - 1, block_words
    )
    quotas = (
        sources.withColumn("target", F.least(capacity.cast("double"), weight * level))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumns(
            {"blocks": n_blocks, "slots": F.when(size > 0, n_slots).otherwise(0)}
        )
    )
    return with_running_aggregates(
        quotas, [], block, order_by, first_slot=sum_before("slots")
    ).select(
        "stream", "source_size", "target", "quota", "blocks", "slots", "first_slot"
    )


def assign_word_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source, with documents in pseudorandom order.

    Running sums are computed over ranges of similar row count, so no task gets a whole source.
    """
    order_by = ["turn", "key", "number"]
    shuffled = sizes.withColumn("turn", F.xxhash64(F.lit(seed), "key"))
    bucketed = with_range_blocks(shuffled, ["stream", *order_by])
    offsets = with_running_aggregates(
        bucketed, ["stream"], F.col("block"), order_by, offset=sum_before("size")
    )
    return offsets.select("key", "stream", "size", "offset")


def sample_shard_sources(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample sources in proportion to their slots, and count the draws per ``shard`` as ``drawn``.

    Each draw picks a slot index uniformly and selects the source whose slot range contains it.
    The range join is binned into an equi-join on ``cell``, with about two candidate ranges per draw.
    """
    active_sources = sources.filter("slots > 0")
    n_sources, total_slots = active_sources.agg(
        F.count("*"), F.zeroifnull(F.sum("slots"))
    ).first()
    n_tasks = total_slots // DRAWS_PER_TASK + 1
    bin_width = total_slots // (n_sources + n_tasks) + 1
    first_slot = F.col("first_slot")
    last_slot = F.col("first_slot") + F.col("slots") - 1
    slot_ranges = active_sources.withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(first_slot, bin_width),
                integer_divide(last_slot, bin_width),
            )
        ),
    )

    def sample_slot(col_name: str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(config.seed), col_name), F.lit(max(total_slots, 1))
        )

    draws = (
        sources.sparkSession.range(0, total_slots, 1, n_tasks)
        .select(
            integer_divide("id", config.shard_blocks).alias("shard"),
            sample_slot("id").alias("ticket"),
        )
        .withColumn("cell", integer_divide("ticket", bin_width))
        .join(slot_ranges, "cell")
        .filter(F.col("ticket").between(first_slot, last_slot))
        .select("stream", "shard")
    )
    # Add one draw per source so that even the smallest source is assigned to a shard.
    guaranteed_draws = active_sources.select(
        "stream", integer_divide(sample_slot("stream"), config.shard_blocks)
    )
    return (
        draws.union(guaranteed_draws)
        .groupBy("stream", "shard")
        .agg(F.count("*").alias("drawn"))
    )


def fill_slots(draws: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source ``block`` and the number of ``words`` to take.

    Independent draws deviate from a quota by about its square root, which would push a capped
    source past its epoch limit. Each source's running count is therefore rescaled to end at its
    quota. Only the last block of an epoch or quota can be partial.
    """
    draws, shard_metrics = materialize_with_metrics(
        draws, "draws", last=F.zeroifnull(F.max("shard"))
    )
    shard_bucket = integer_divide("shard", math.isqrt(shard_metrics["last"]) + 1)
    draws_with_total = with_group_total(draws, ["stream"], "drawn", "all_drawn")
    running_counts = with_running_aggregates(
        draws_with_total,
        ["stream"],
        shard_bucket,
        ["shard"],
        earlier=sum_before("drawn"),
    )

    def scale_to_quota(count: Column) -> Column:
        return integer_divide(
            count.cast("decimal(19, 0)") * F.col("slots"), F.col("all_drawn")
        )

    start = scale_to_quota(F.col("earlier"))
    end = scale_to_quota(F.col("earlier") + F.col("drawn"))
    size = F.col("source_size")
    block_words = config.block_words
    seed = F.lit(config.seed)
    epoch = integer_divide("draw", F.col("blocks"))
    index_in_epoch = F.col("draw") % F.col("blocks")
    n_full_blocks = integer_divide(size, block_words)
    shuffled_index = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64(seed, "stream", epoch)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "stream", "draw"), "stream"
    )
    return (
        lookup(running_counts, sources, "stream", "inner")
        .filter(end > start)
        .withColumn("draw", F.explode(F.sequence(start, end - 1)))
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "stream",
            epoch.alias("epoch"),
            F.when(index_in_epoch < n_full_blocks, shuffled_index)
            .otherwise(index_in_epoch)
            .alias("block"),
            F.least(
                F.col("quota") - epoch * size - index_in_epoch * block_words,
                F.lit(block_words),
            ).alias("words"),
        )
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no table or sort.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - current, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    steps = F.sequence(F.lit(1), F.lit(PERMUTATION_STEPS))
    return F.aggregate(steps, index.cast("long"), swap_or_not)


def _source_join_key() -> Column:
    """Build a null-safe join key from the source column."""
    return F.array(F.col("source").cast("string")).alias("stream")


def _split_into_pieces(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    block_start = F.col("block") * block_words
    doc_blocks = documents.filter("size > 0").withColumn(
        "block",
        F.explode(
            F.sequence(
                integer_divide(doc_start, block_words),
                integer_divide(doc_end - 1, block_words),
            )
        ),
    )
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("words"))
    return (
        doc_blocks.join(slots, ["stream", "block"])
        .filter(end > start)
        .withColumns(
            {
                "position": start - block_start,
                "first_word": start - doc_start,
                "n_words": end - start,
            }
        )
    )


def _with_text(pieces: Column, text: Column, doc_size: Column) -> Column:
    """Add each piece's ``text``. A document is tokenized once, and only if it needs slicing."""

    def add_texts(words: Column) -> Column:
        def add_piece_text(piece: Column) -> Column:
            first_word = piece["first_word"].cast("int")
            n_words = piece["n_words"].cast("int")
            sliced_text = F.array_join(F.slice(words, first_word + 1, n_words), "")
            return piece.withField(
                "text", F.when(n_words == doc_size, text).otherwise(sliced_text)
            )

        return F.transform(pieces, add_piece_text)

    needs_slicing = F.exists(pieces, lambda piece: piece["n_words"] < doc_size)
    return let(
        F.when(
            needs_slicing,
            F.regexp_extract_all(text, F.lit(rf"\s*+{WORD_PATTERN}\s*+"), 0),
        ),
        add_texts,
    )
