"""Fuzzy matching of texts at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return id pairs ``a < b`` whose texts differ by one insertion, deletion or substitution.

    ``texts`` has ``id``, ``text`` and ``scope``, with texts unique per scope; only texts in the
    same scope are compared. Two texts are one edit apart if and only if they match on both sides
    of a gap of at most one character. Each gap is hashed to a blocking key, so a key is shared by
    at most one text per letter of the alphabet. Candidates are verified by Levenshtein distance.
    """
    text, split_pos = F.col("text"), F.col("cut")

    def build_blocking_key(gap_width: int):
        prefix = F.substring(text, 1, split_pos)
        suffix = F.substr(text, split_pos + 1 + gap_width)
        return F.xxhash64("scope", split_pos, prefix, suffix)

    blocking_keys = texts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text)))
    ).select(
        "id",
        F.explode(F.array(build_blocking_key(0), build_blocking_key(1))).alias("gap"),
    )
    # Spark estimates the keys' size from the stored texts and would broadcast them, although there
    # are two per character. Sort-merge joins keep both the keys and the texts on the executors.
    text_lookup = texts.select("id", "text").hint("merge")
    return (
        blocking_keys.toDF("a", "gap")
        .join(blocking_keys.toDF("b", "gap").hint("merge"), "gap")
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
        .join(text_lookup.toDF("a", "text_a"), "a")
        .join(text_lookup.toDF("b", "text_b"), "b")
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select("a", "b")
    )
