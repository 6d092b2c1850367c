"""Graph closures computed by iterative joins, with an iteration count logarithmic in the graph's size.

Each iteration is materialized to shared storage, which truncates lineage and limits executor loss to one task retry.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wayledger.operators.joins import lookup_join
from wayledger.operators.ordered import slice_rows
from wayledger.scratch import materialize

_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (node, neighbor) `edges` with its connected `component`.

    Nodes with only a self-loop are excluded. Each iteration relabels every node with its lowest-hashed
    neighbor, which contracts a constant fraction of the nodes, and drops the edges within a contracted
    node (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Overhead would dominate the last iterations, so one task runs union-find once the edges fit in a single slice.
    """
    label_maps = []
    edges = materialize(_to_undirected_edges(edges), "edges")
    for iteration in count():
        # A star graph contracts only if the same node ranks lowest twice, so each seed is used for two iterations.
        label_map = materialize(
            _lowest_neighbors(edges, seed=iteration // 2), "renaming"
        )
        label_maps.append(label_map)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", label_map), "neighbor", label_map
        )
        edges = materialize(_to_undirected_edges(relabelled), "edges")
        if edges.count() <= slice_rows(edges.sparkSession):
            break

    components = (
        edges.coalesce(1)
        .mapInArrow(_union_find, edges.schema)
        .toDF("node", "component")
    )
    for label_map in reversed(label_maps):
        components = _relabel_nodes(label_map, "component", components)
    return components


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve (node, parent, distance) `links`, one per node, to (node, root, distance).

    A root is a parent with no link of its own. Nodes that lead into a cycle are excluded. Uses pointer
    jumping over the previous iteration's paths, which multiplies the distance covered in each iteration.
    """
    first_hops = links.select(
        "node", col("parent").alias("root"), "distance", lit(False).alias("done")
    )
    paths = materialize(first_hops, "paths")
    n_unresolved = paths.count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        next_hops = paths.select(
            col("node").alias("root"), struct("root", "distance", "done").alias("next")
        )
        active_paths = paths.filter(~col("done"))
        for _ in range(_JUMPS_PER_PASS):
            active_paths = lookup_join(active_paths, next_hops, ["root"]).select(
                "node",
                coalesce("next.root", "root").alias("root"),
                (col("distance") + coalesce("next.distance", lit(0))).alias("distance"),
                coalesce("next.done", lit(True)).alias("done"),
            )
        paths = materialize(paths.filter("done").unionByName(active_paths), "paths")
        n_unresolved, prev_n_unresolved = (
            paths.filter(~col("done")).count(),
            n_unresolved,
        )
    return paths.filter("done").drop("done")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbor").alias("node"), greatest(
        "node", "neighbor"
    ).alias("neighbor")
    return edges.filter(col("node") != col("neighbor")).select(*endpoints).distinct()


def _lowest_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name")
        )

    min_endpoint = least(rank_key("node"), rank_key("neighbor")).alias("lower_end")
    endpoints = edges.select(
        min_endpoint, explode(array("node", "neighbor")).alias("end")
    )
    return endpoints.groupBy(col("end").alias("node")).agg(
        F.min("lower_end")["name"].alias("component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges and emit one (node, component root) pair per node."""
    parents, schema = {}, None

    def find_root(node: object) -> object:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for node, neighbor in zip(*batch.to_pydict().values()):
            parents[find_root(node)] = find_root(neighbor)
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema
        )


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_map.toDF(column, "_new_name"), [column])
    return joined.withColumn(column, coalesce("_new_name", column)).drop("_new_name")
