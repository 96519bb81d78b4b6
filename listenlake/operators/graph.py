"""Graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import lookup, with_group_total
from listenlake.sources.workspace import (
    AlternatingCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Checkpoint interval. Iterations between checkpoints share one plan and one shuffle of the edges.
ITERATIONS_PER_PLAN = 5

# Maximum node count for broadcasting scores, which take at most 16 MB at this size.
MAX_BROADCAST_NODES = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to the minimum node in its component.

    Root nodes are excluded. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n nodes
    takes about log n iterations where label propagation would take n.
    """

    def with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
        min_roots = links.groupBy(F.col("node").alias(join_key)).agg(
            F.min("root").alias("least")
        )
        return lookup(links, min_roots, join_key)

    oriented_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    checkpointer = AlternatingCheckpointer(edges.sparkSession, "components")
    links = changed_links = checkpointer.store(oriented_edges)
    while changed_links.count():
        large_star = with_min_neighbour(links, join_key="root").select(
            "node",
            F.coalesce("least", "root").alias("root"),
            F.col("least").isNotNull().alias("moved"),
        )
        needs_relink = F.col("root") != F.col("least")
        small_star = (
            with_min_neighbour(large_star, join_key="node")
            .groupBy(
                F.when(needs_relink, F.col("root"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.col("least").alias("root"),
            )
            .agg(F.bool_or(needs_relink | F.col("moved")).alias("moved"))
        )
        links = checkpointer.store(small_star)
        changed_links = links.filter("moved")
    return links.select("node", "root")


def with_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the minimum key in the connected component) and ``component_size``."""
    roots = find_component_roots(edges).withColumnRenamed("node", key)
    labelled_nodes = lookup(nodes, roots, key).select(
        *nodes.columns,
        F.coalesce("root", key).alias("component"),
        F.lit(1).alias("one"),
    )
    with_sizes = with_group_total(
        labelled_nodes, ["component"], "one", "component_size"
    )
    return with_sizes.select(*nodes.columns, "component", "component_size")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank for each ``node`` over the edges ``(source, target, probability)``.

    Each score is the sum of incoming contributions plus a uniform base score from teleportation
    and dangling nodes. The base score is stored on a virtual hub node, so each iteration is a
    single join and sum, with no total to collect to the driver before planning the next.
    """
    degrees, metrics = materialize_with_metrics(
        _compute_degrees(nodes, edges),
        "degrees",
        nodes=F.count("*"),
        dead_ends=F.count_if(F.col("out_degree") == 0),
    )
    uniform = 1 / max(metrics["nodes"], 1)
    node = F.col("node")
    hub = F.lit(_find_unused_id(degrees)).cast("long")
    hub_row = nodes.sparkSession.range(0, 1, 1, 1)
    teleport_prob = F.when(F.col("out_degree") == 0, uniform).otherwise(
        (1 - damping) * uniform
    )
    total_teleport_prob = 1 - damping + damping * metrics["dead_ends"] * uniform
    links = materialize(
        edges.select("source", "target", damping * F.col("probability"))
        .union(degrees.select(node, hub, teleport_prob))
        .union(degrees.select(hub, node, damping * F.col("inflow")))
        .union(hub_row.select(hub, hub, F.lit(total_teleport_prob)))
        .toDF("node", "target", "weight"),
        "links",
    )
    checkpointer = AlternatingCheckpointer(nodes.sparkSession, "ranks")
    # Checkpoint first, because Spark plans a join on a constant as a nested loop join.
    ranks = checkpointer.store(
        hub_row.select(hub.alias("node"), F.lit(uniform).alias("value"))
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            _join_node_values(links, ranks, metrics["nodes"])
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
        )
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            ranks = checkpointer.store(ranks)
    base_score = ranks.filter(node == hub).agg(F.sum("value")).scalar()
    return degrees.join(ranks, "node", "left").select(
        "node",
        (F.zeroifnull("value") + base_score).alias("score"),
        "in_degree",
        "out_degree",
    )


def _join_node_values(links: DataFrame, ranks: DataFrame, nodes: int) -> DataFrame:
    if nodes <= MAX_BROADCAST_NODES:
        # Links are partitioned by the aggregation key, so iterations need no further shuffle.
        return links.repartition("target").join(F.broadcast(ranks), "node")
    # A shuffle hash join avoids sorting the links in every iteration.
    return lookup(links, ranks.hint("shuffle_hash"), "node", "inner")


def _find_unused_id(nodes: DataFrame) -> int:
    candidate_ids = nodes.select(F.try_subtract("node", F.lit(1)).alias("node"))
    return (
        candidate_ids.join(nodes, "node", "left_anti").agg(F.min("node")).first()[0]
        or 0
    )


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    out_edges = edges.select(
        F.col("source").alias("node"), F.col("probability").alias("leaves")
    )
    in_edges = edges.select(
        F.col("target").alias("node"), F.col("probability").alias("arrives")
    )
    return (
        nodes.select("node")
        .unionByName(out_edges, allowMissingColumns=True)
        .unionByName(in_edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count("arrives").alias("in_degree"),
            F.count("leaves").alias("out_degree"),
            F.zeroifnull(F.sum("arrives")).alias("inflow"),
        )
    )
