"""Connected components, by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.operators.skew import HotKeys


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, component) for every node connected to another node.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Odd iterations
    rank randomly, which shrinks any graph by a constant factor on average, so the iteration count is
    logarithmic even for long chains. Even iterations rank by id, which contracts a star centred on its
    smallest node in one step. No component has to fit in one task, and the edges of a high-degree node
    are spread across several tasks.
    """
    edges, edge_count = _materialize_distinct_edges(raw_edges)
    mappings = []
    for seed in itertools.count():
        directed_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (node, other)"
        )
        rank = f"xxhash64({{}}, {seed})" if seed % 2 else "0"
        representative = f"""least(min(struct({rank.format("other")} AS rank, other AS id)),
                           struct({rank.format("node")} AS rank, node AS id))"""
        mapping = scratch.materialize(
            directed_edges.groupBy("node").agg(
                F.expr(f"{representative}.id AS component")
            )
        )
        mappings.append((mapping, 2 * edge_count))
        hot_nodes = HotKeys.find(directed_edges, ["node"], at_most=edge_count)
        edges, edge_count = _materialize_distinct_edges(
            _relabel(_relabel(edges, "a", mapping, hot_nodes), "b", mapping, hot_nodes)
        )
        if not edge_count:
            break

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    components, _ = mappings.pop()
    for mapping, max_rows in reversed(mappings):
        hot_components = HotKeys.find(mapping, ["component"], at_most=max_rows)
        components = _relabel(mapping, "component", components, hot_components)
    return components


def _materialize_distinct_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    edges = raw_edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return scratch.materialize_counted(edges.distinct())


def _relabel(
    df: DataFrame, column: str, components: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the node ids in `column` with their component ids, leaving unmatched nodes unchanged."""
    lookup = components.selectExpr(f"node AS {column}", "component AS renamed")
    joined = replace(hot_keys, key=[column]).join(df, lookup, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
