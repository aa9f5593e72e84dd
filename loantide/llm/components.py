"""Connected components using only DataFrame operations.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond"). Neither increases the edge count, and a chain converges in a logarithmic number of steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.execution import stage

SINGLE_TASK_MAX_BYTES = 16 << 20


def connected_components(
    edges: DataFrame, single_task_bytes: int = SINGLE_TASK_MAX_BYTES
) -> DataFrame:
    """Return each `node` and its `component` (smallest reachable node) for a two-column edge list.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored, and
    nodes with no other edges are omitted. Each step is materialized in the shared directory. Graphs
    of at most `single_task_bytes` run the same steps in a single partition to avoid shuffles.
    """
    oriented_edges = (
        edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    graph = stage(oriented_edges)
    steps = cycle([_large_star, _small_star])
    stable_steps = 0
    while graph.count and stable_steps < 2:
        is_small = graph.size <= single_task_bytes
        current = graph.rows.coalesce(1) if is_small else graph.rows
        smallest = current.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("smallest")
        )
        updated = next(steps)(current, smallest if is_small else stage(smallest).lookup)
        graph = stage(
            updated.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            moves="count_if(moved)",
        )
        stable_steps = 0 if graph.measures["moves"] else stable_steps + 1
    roots = graph.rows.selectExpr("low AS node", "low AS component").distinct()
    return graph.rows.selectExpr("high AS node", "low AS component").union(roots)


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    return edges.join(smallest, F.expr("low = node"), "left").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to the smallest of those neighbors."""
    return edges.join(smallest, F.expr("high = node")).selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "low <> smallest AS moved",
    )
