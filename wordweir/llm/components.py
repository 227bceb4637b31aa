"""Connected components, computed over a distributed edge table or locally within a task."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by
from wordweir.scaling.joins import salted_join
from wordweir.session import run_with_metrics, write_and_read


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component_id``, its component's smallest ID.

    The smallest node of each component is omitted, and edges with a null endpoint are ignored. Uses
    the alternating large-star/small-star algorithm of Kiveris et al. (2014): the edge count never
    grows, a path converges in logarithmically many steps, and no step collects a node's neighbours.
    """
    edges = write_and_read(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = aggregate_by(
            next(steps)(edges), ["node", "parent"], has_moved="bool_or(has_moved)"
        )
        materialized, metrics = run_with_metrics(
            write_and_read, updated_edges, n_moved="count_if(has_moved)"
        )
        edges = materialized.drop("has_moved")
        unchanged_steps = 0 if metrics["n_moved"] else unchanged_steps + 1
    return edges.withColumnRenamed("parent", "component_id")


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``left[i]``-``right[i]``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Run a large-star step: connect each node to its parent's smallest parent."""
    grandparents = aggregate_by(
        edges, ["node"], lowest="min(parent)"
    ).withColumnRenamed("node", "parent")
    return salted_join(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS has_moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Run a small-star step: connect each node's other parents to its smallest parent."""
    min_parents = aggregate_by(edges, ["node"], lowest="min(parent)")
    return salted_join(edges, min_parents, ["node"], "left").selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "parent != lowest AS has_moved",
    )
