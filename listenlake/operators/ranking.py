"""Top-k selection and deduplication per group.

Spark applies a limit on ``row_number`` inside every input task, before the shuffle. Even a heavily
skewed group therefore sends only a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from listenlake.functions.columns import named
from listenlake.operators.sizing import repartition_by_size, is_large
from listenlake.operators.skew import hot_keys


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``name``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).filter(F.col(name) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys`` deterministically, regardless of input order or partitioning.

    Rows are ranked by ``newest`` descending, then by ``order`` and the remaining atomic,
    non-variant columns ascending. Nulls always sort last. Null keys form a group like any other.
    """
    tiebreakers = [
        field.name
        for field in df.schema
        if field.name not in {*keys, *order, *newest}
        and isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    sort_order = [named(name).desc_nulls_last() for name in newest]
    sort_order += [named(name).asc_nulls_last() for name in (*order, *tiebreakers)]
    return top_k(df, keys, sort_order, 1, "_rank").drop("_rank")


def deduplicate_by_id(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate like ``keep_first`` on a mostly unique id, keeping task size bounded.

    The pre-shuffle limit makes every input task sort all its rows while dropping almost none. Large
    tables are therefore scanned for hot ids (including null) first, and only those use that limit.
    """
    if not is_large(df):
        return keep_first(df, [key], order)
    key_hash = F.xxhash64(key)
    hot_hashes = hot_keys(df.select(key_hash.alias(key)), key)
    if not hot_hashes:
        return keep_first(repartition_by_size(df, key), [key], order)
    non_hot_rows = keep_first(
        repartition_by_size(df.filter(~key_hash.isin(hot_hashes)), key), [key], order
    )
    return non_hot_rows.union(
        keep_first(df.filter(key_hash.isin(hot_hashes)), [key], order)
    )
