"""Level-wise frequent itemset mining using aggregations that combine map-side and spill to disk."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import lookup
from listenlake.session import shuffle_partitions
from listenlake.sources.workspace import materialize, materialize_with_metrics

# Baskets with more frequent items than the threshold are excluded from candidate generation,
# longest first, up to MAX_DEFERRED_BASKETS.
LONG_BASKET_THRESHOLD = 200
MAX_DEFERRED_BASKETS = 1_000

# Keep partitions small because candidate generation multiplies the row count.
ROWS_PER_TASK = 10_000

# Leading items per tile when generating pairs. Tiling spreads a long branch across partitions.
TILE_ITEMS = 64


def frequent_itemsets(
    basket_df: DataFrame, min_count: int, long_above: int = LONG_BASKET_THRESHOLD
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_count`` baskets.

    ``basket_df`` contains distinct ``(basket, item)`` rows. The result has the sorted ``items``
    and their support count in ``baskets``.

    Long baskets generate a quadratic number of candidates. If h of them are deferred, a frequent
    itemset still occurs in at least ``min_count - h`` of the rest. The rest are mined with that
    threshold, and the deferred baskets only add to the support of the resulting itemsets.
    """
    frequent_items = (
        basket_df.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    basket_df = materialize(
        lookup(basket_df, frequent_items, "item", "left_semi"), "baskets"
    )
    deferred = (
        basket_df.groupBy("basket")
        .count()
        .filter(F.col("count") > long_above)
        .orderBy(F.desc("count"), "basket")
        .limit(min(min_count // 2, MAX_DEFERRED_BASKETS))
    )
    deferred, metrics = materialize_with_metrics(
        deferred, "long-baskets", baskets=F.count("*")
    )
    if not metrics["baskets"]:
        return _mine_itemsets(basket_df, min_count)
    itemsets = _mine_itemsets(
        lookup(basket_df, deferred, "basket", "left_anti"),
        min_count - metrics["baskets"],
    )
    support_df = _add_basket_support(
        itemsets, lookup(basket_df, deferred, "basket", "left_semi")
    )
    return support_df.filter(F.col("baskets") >= min_count)


def _mine_itemsets(basket_df: DataFrame, min_count: int) -> DataFrame:
    """Extend frequent itemsets one item at a time within the baskets that contain them.

    A branch lists the suffix items (``endings``) that extend ``prefix`` to a frequent itemset in a
    basket. Each pair of suffixes forms a candidate for the next level. Suffixes are distinct
    frequent items, so their number is at most the ``basket_df`` row count divided by ``min_count``.
    """
    suffixes = F.sort_array(F.collect_list("item")).alias("endings")
    # Deduplicate identical baskets, such as those from a popular playlist, and weight by count.
    branches = (
        _repartition_by_row_count(
            basket_df.groupBy("basket").agg(suffixes), basket_df.count(), "endings"
        )
        .groupBy("endings")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("weight"))
        .withColumn("prefix", F.slice("endings", 1, 0))
    )
    levels = []
    while True:
        candidates = materialize(generate_candidates(branches), "candidates")
        level_itemsets, metrics = materialize_with_metrics(
            candidates.groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_count),
            "itemsets",
            sets=F.count("*"),
            occurrences=F.sum("baskets"),
        )
        levels.append(level_itemsets)
        # Apriori property: a frequent n-itemset requires n frequent subsets at the previous level.
        if metrics["sets"] < len(levels) + 2:
            break
        branches = (
            lookup(candidates, level_itemsets, ["item", "prefix"], "left_semi")
            .transform(
                _repartition_by_row_count, metrics["occurrences"], "basket", "prefix"
            )
            .groupBy("basket", "prefix", "weight")
            .agg(suffixes)
        )
    return reduce(DataFrame.unionByName, levels).select(
        F.concat("prefix", F.array("item")).alias("items"), "baskets"
    )


def _repartition_by_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    num_partitions = min(1 + rows // ROWS_PER_TASK, shuffle_partitions(df.sparkSession))
    return df.repartition(num_partitions, *keys)


def generate_candidates(branches: DataFrame) -> DataFrame:
    """Expand each pair of a branch's ``endings`` into a longer ``prefix`` and a final ``item``."""
    size, start = F.size("endings"), F.col("start")
    tiles = (
        branches.filter(size > 1)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size - 1, F.lit(TILE_ITEMS)))
        )
        .withColumn("endings", F.slice("endings", start, size))
        .repartition(
            shuffle_partitions(branches.sparkSession), "basket", "prefix", "start"
        )
    )
    leading_items = F.posexplode(F.slice("endings", 1, TILE_ITEMS)).alias(
        "index", "first"
    )
    remaining_items = F.slice("endings", F.col("index") + 2, size)
    return tiles.select("*", leading_items).select(
        "basket",
        "weight",
        F.concat("prefix", F.array("first")).alias("prefix"),
        F.explode(remaining_items).alias("item"),
    )


def _add_basket_support(itemsets: DataFrame, basket_df: DataFrame) -> DataFrame:
    """Increase each itemset's support by the number of baskets in ``basket_df`` that contain it."""
    supporting_baskets = (
        lookup(
            itemsets.select("items", F.explode("items").alias("item")),
            basket_df,
            "item",
            "inner",
        )
        .groupBy("items", "basket")
        .count()
        .filter(F.col("count") == F.size("items"))
        .select("items", F.lit(1).alias("baskets"))
    )
    return (
        itemsets.unionByName(supporting_baskets)
        .groupBy("items")
        .agg(F.sum("baskets").alias("baskets"))
    )
