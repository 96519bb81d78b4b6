"""Shared document helpers for word splitting, join keys and row filtering."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The bitmap of ids with a decision is broadcast. It is capped at 128 MB, which still keeps
# most texts out of the shuffle when half a billion documents have a decision.
MAX_BITMAP_BITS = 2**30
BITS_PER_DECISION = 64


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def stripped(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def document_key(extra_key_cols: Sequence[str] = ()) -> Column:
    """Build a compact, non-null join ``key`` from a row's id, text hash and ``extra_key_cols``.

    Results are joined back on this key, since the id alone may be null or shared by different texts.
    Keys sort by id, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64(sanitized_text()).alias("digest"),
        *extra_key_cols,
    ).alias("key")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each row's ``key``, non-null ``text`` and any ``extra_cols``."""
    return docs.select(document_key(), sanitized_text().alias("text"), *extra_cols)


def pack_rows(docs: DataFrame, extra_key_cols: Sequence[str] = ()) -> DataFrame:
    """Return each row's ``key`` with all its columns in a ``row`` struct to avoid name collisions."""
    rows = docs.select(document_key(extra_key_cols), F.struct("*").alias("row"))
    # Materialized keys have nullable fields. Casting to match during a join would add a shuffle.
    return rows.withColumn(
        "key", F.col("key").cast(rows.schema["key"].dataType.toNullable())
    )


def dedup_by_key(docs: DataFrame, extra_key_cols: Sequence[str] = ()) -> DataFrame:
    """Apply ``pack_rows`` and deterministically keep one row per key."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        pack_rows(docs, extra_key_cols)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def split_by_decision(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible ``key`` matches in materialized ``decisions`` and non-matches.

    Rows are checked map-side against a bitmap of hashed ids, so non-matches need no shuffle. The
    bitmap has false positives but no false negatives: saturation affects speed, not correctness.
    """
    n_bits = min(BITS_PER_DECISION * decisions.count() + 1, MAX_BITMAP_BITS)

    def bitmap_position(id_col: str) -> list[Column]:
        bit_index = F.pmod(F.xxhash64(id_col), F.lit(n_bits)) + 1
        bucket = F.bitmap_bucket_number(bit_index)
        bit = F.bitmap_bit_position(bit_index)
        return [bucket.alias("bucket"), bit.cast("int").alias("bit")]

    bitmaps = (
        decisions.select(*bitmap_position("key.doc_id"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    rows = docs.select(F.struct("*").alias("row"), *bitmap_position("doc_id"))
    with_bitmaps = rows.join(F.broadcast(bitmaps), "bucket", "left")
    byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright("bit", 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, F.col("bit") % 8).eqNullSafe(1)
    return with_bitmaps.filter(is_set).select("row.*"), with_bitmaps.filter(
        ~is_set
    ).select("row.*")


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: Literal["left", "left_anti"],
    extra_key_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the ``pack_rows`` output to materialized ``decisions`` (at most one small row per key).

    Decisions grow with the corpus, so they are never broadcast. A shuffle hash join builds a hash
    table of each partition's decisions and streams the candidate texts, which avoids sorting them.
    """
    candidate_docs, unmatched_docs = split_by_decision(docs, decisions)
    joined = lookup(
        pack_rows(candidate_docs, extra_key_cols),
        decisions.hint("shuffle_hash"),
        "key",
        how,
    )
    return joined.unionByName(
        pack_rows(unmatched_docs, extra_key_cols), allowMissingColumns=True
    )


def drop_rejected(
    docs: DataFrame, rejected: DataFrame, extra_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop the rows of ``docs`` whose key is in ``rejected``."""
    rejected_keys = materialize(rejected.select("key").distinct(), "rejected")
    return join_decisions(docs, rejected_keys, "left_anti", extra_key_cols).select(
        "row.*"
    )
