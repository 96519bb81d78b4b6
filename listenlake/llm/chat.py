"""Convert logged conversations into training text.

A service that logs every request stores many snapshots of a conversation, each one exchange longer.
Only the longest is useful for training. Snapshots are matched by a rolling prefix hash of their
turns, so texts are never compared directly and are shuffled only for rendering.

The input has ``conv_id``, ``turn`` (a sequence number), ``role`` and ``text``; other columns are
ignored. Rows with a null ``conv_id`` are dropped. Null text is treated as empty, a null role becomes
``unknown``, and null turn numbers sort first. Duplicate rows count once. Distinct rows with the same
turn number are all kept, ordered by the MD5 of role and text. Empty input produces empty output.
"""

import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.numbers import integer_divide
from listenlake.llm.arrays import prefix_scan, span
from listenlake.llm.documents import sanitized_text
from listenlake.operators.joins import lookup
from listenlake.operators.running import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
    sum_before,
)
from listenlake.sources.workspace import materialize

# Two independent 64-bit hash lanes make collisions negligible at any practical scale.
LANES = ("low", "high")


class ChatTemplate(NamedTuple):
    """Delimiters placed before a turn's role, between role and text, and after the text."""

    opening: str
    separator: str
    closing: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated to the smallest ``conv_id`` and counted in ``n_copies``.
    Each conversation yields one row per ``turns_per_part`` turns, numbered by ``part``, so very
    long conversations still fit in rows and tasks. Concatenating the parts gives the full text.
    ``loss_spans`` are the code point ranges of ``text`` written by ``trained_role``, including
    closing delimiters.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    cleaned_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct("turn", role.alias("role"), sanitized_text().alias("text")).alias(
            "said"
        ),
    )
    prefixes = materialize(compute_prefix_hashes(cleaned_turns), "prefixes").withColumn(
        "part", integer_divide("position", turns_per_part)
    )
    parts = prefixes.filter(F.col("position") % turns_per_part == 0).select(
        "conv_id", "part"
    )
    retained_parts = lookup(
        parts, find_maximal_conversations(prefixes), "conv_id", "inner"
    )
    # Only the rare turns beyond the first part need a part lookup; the rest default to part 0.
    overflow_turns = materialize(
        prefixes.filter("part > 0").select("conv_id", "place", "part"), "parts"
    )
    turns_by_part = (
        lookup(
            cleaned_turns.withColumn("place", _turn_sort_key(F.col("said"))),
            overflow_turns,
            ["place", "conv_id"],
        )
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(_sort_turns(F.collect_set("said")).alias("turns"))
    )
    return turns_by_part.join(
        retained_parts.hint("shuffle_hash"), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(_render_turns(F.col("turns"), template), "").alias("text"),
        _loss_spans(F.col("turns"), template, trained_role).alias("loss_spans"),
    )


def compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's exclusive (``before``) and inclusive (``through``) prefix hash.

    A prefix hash is the XOR of its turns' hashes, each of which includes the turn's position. XOR is
    incremental and can be merged across blocks of rows, so no task needs a whole conversation.
    """
    distinct_turns = turns.select(
        "conv_id", _turn_sort_key(F.col("said")).alias("place")
    ).distinct()
    blocks = with_range_blocks(distinct_turns, ["conv_id", "place"])
    block = F.col("block")
    indexed_turns = with_running_aggregates(
        blocks, ["conv_id"], block, ["place"], position=sum_before(F.lit(1))
    )
    hashed_turns = indexed_turns.withColumns(
        {lane: F.xxhash64(F.lit(lane), "position", "place.digest") for lane in LANES}
    )
    running_xors = {
        f"{lane}_before": RunningAggregate(F.bit_xor, _xor, lane) for lane in LANES
    }
    return with_running_aggregates(
        hashed_turns, ["conv_id"], block, ["position"], **running_xors
    ).select(
        "conv_id",
        "place",
        "position",
        F.array(*running_xors).alias("before"),
        F.array(*[_xor(F.col(a), F.col(b)) for a, b in zip(running_xors, LANES)]).alias(
            "through"
        ),
    )


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` of distinct conversations that are not a prefix of another.

    Both sides of the anti-join have one row per hash, so common prefixes cause no skew.
    """
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        F.max_by("through", "position").alias("hash")
    )
    dedup_aggs = (F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    # Materialize, or Spark would join before aggregating and send all duplicates to one task.
    distinct_conversations = materialize(
        conversation_hashes.groupBy("hash").agg(*dedup_aggs), "conversations"
    )
    proper_prefixes = (
        prefixes.filter("position > 0").select(F.col("before").alias("hash")).distinct()
    )
    return distinct_conversations.join(proper_prefixes, "hash", "left_anti").drop(
        "hash"
    )


def _turn_sort_key(turn: Column) -> Column:
    """Build the key that identifies and orders a turn within its conversation."""
    content = F.concat_ws(":", F.length(turn["role"]), turn["role"], turn["text"])
    return F.struct(turn["turn"].alias("turn"), F.unhex(F.md5(content)).alias("digest"))


def _sort_turns(turns: Column) -> Column:
    keyed_turns = F.transform(
        turns, lambda turn: F.struct(_turn_sort_key(turn), turn.alias("said"))
    )
    return F.sort_array(keyed_turns)["said"]


def _xor(a: Column, b: Column) -> Column:
    return F.zeroifnull(a).bitwiseXOR(F.zeroifnull(b))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    opening, separator, closing = map(F.lit, template)
    return F.transform(
        turns, lambda t: F.concat(opening, t["role"], separator, t["text"], closing)
    )


def _loss_spans(turns: Column, template: ChatTemplate, role: str) -> Column:
    def turn_loss_span(turn: Column, end: Column) -> Column:
        start = end - len(template.closing) - F.length(turn["text"])
        return F.when(turn["role"] == role, span(start, end))

    lengths = F.transform(_render_turns(turns, template), lambda text: F.length(text))
    return F.array_compact(
        F.zip_with(turns, prefix_scan(lengths, operator.add), turn_loss_span)
    )
