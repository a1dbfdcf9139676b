"""Connected components and PageRank on undirected edges ``(a, b)``, implemented as iterative joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.storage.scratch import checkpoint, materialize

# Approximate edges per adjacency list row in PageRank, so high-degree nodes are distributed across tasks.
EDGES_PER_ROW = 10_000
ITERATIONS_PER_CHECKPOINT = 5


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, preserving its other columns."""
    attribute_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", *attribute_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component`` (minimum node ID) and ``component_size``.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours,
    removing a constant fraction of the nodes on average. Even a long chain therefore converges in a
    logarithmic number of iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    remaining_edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in count():
        candidates = remaining_edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        representative = F.expr(
            f"min(struct(xxhash64(choice, {seed}), choice)).choice AS target"
        )
        mapping = materialize(candidates.groupBy("node").agg(representative))
        mappings.append(mapping)
        relabelled = lookup_join(
            remaining_edges,
            mapping.selectExpr("node AS a", "target AS new_a"),
            "a",
            "inner",
        )
        relabelled = lookup_join(
            relabelled,
            mapping.selectExpr("node AS b", "target AS new_b"),
            "b",
            "inner",
            key_source=remaining_edges,
        )
        remaining_edges = materialize(
            relabelled.filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) a", "greatest(new_a, new_b) b")
            .distinct()
        )
        if remaining_edges.isEmpty():
            break

    # Compose the mappings in reverse order so the smallest tables are joined first.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, roots.selectExpr("node AS target", "target AS root"), "target"
        )
        roots = materialize(
            joined.selectExpr("node", "coalesce(root, target) AS target")
        )
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, "target", "inner").drop("target")


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_row: int = EDGES_PER_ROW,
) -> DataFrame:
    """Compute PageRank weighted by edge ``weight``, returning ``links``, ``strength`` and ``score`` per ``node``.

    Each node's score is replicated once per row of its adjacency list, so an iteration needs only
    one join on an unskewed key and one aggregation.
    """
    directed_edges = symmetrise_edges(materialize(edges))
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(F.count("*").alias("links"), F.sum("weight").alias("strength"))
        .withColumn("rows", F.ceil(F.col("links") / links_per_row))
    )
    node_count = max(nodes.count(), 1)
    adjacency_lists = materialize(
        lookup_join(directed_edges, nodes, "node", "inner")
        .groupBy("node", F.pmod(F.xxhash64("neighbour"), "rows").alias("row_no"))
        .agg(
            F.expr(
                "collect_list(struct(neighbour, weight / strength AS share)) AS targets"
            )
        )
    )

    scores = nodes.select("node", "links", F.lit(1 / node_count).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            scores.selectExpr(
                "node",
                "score",
                f"explode(sequence(0, ceil(links / {links_per_row}) - 1)) AS row_no",
            )
            .join(adjacency_lists, ["node", "row_no"])
            .selectExpr("score", "inline(targets)")
            .groupBy(F.expr("neighbour AS node"))
            .agg(
                F.expr("count(*) AS links"),
                F.expr(
                    f"{(1 - damping) / node_count}D + {damping}D * sum(score * share) AS score"
                ),
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.select("node", "links", "strength").join(scores.drop("links"), "node")
