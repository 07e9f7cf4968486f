"""Build the lower levels of a k-means tree. Each node of bounded size is split down to its leaves in one task."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.operators.columns import to_struct_type
from martwright.session import written_out
from martwright.vectors.kernels import as_matrix, normalise_rows

MAX_BRANCHES = 64
ROWS_PER_BRANCH = 16
KMEANS_ITERATIONS = 1
# A node holding more than this fraction of its parent's members cannot be split by cosine similarity.
MAX_BRANCH_FRACTION = 0.9

_NODE_STATS_SCHEMA = "depth int, group bigint, is_leaf boolean, size bigint, mean array<float>, radius double"


def _cluster_by_direction(points: np.ndarray) -> np.ndarray:
    """Assign each point to a branch using spherical k-means, seeded with the first few points."""
    seeds = points[: min(math.ceil(len(points) / ROWS_PER_BRANCH) + 1, MAX_BRANCHES)]
    branches = (points @ normalise_rows(seeds).T).argmax(axis=1)
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.stack(
            [points[branches == branch].mean(axis=0) for branch in np.unique(branches)]
        )
        branches = (points @ normalise_rows(centroids).T).argmax(axis=1)
    return branches


def _child_node_id(parent: int, branch: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{parent}/{branch}".encode(), digest_size=8).digest(),
        "big",
        signed=True,
    )


def _build_subtree(members: pa.Table, leaf_size: int, schema: pa.Schema) -> pa.Table:
    """Return one row per descendant of the members' ``parent``, plus one per member with its leaf as ``node``."""
    members = members.sort_by("entry")
    vectors = as_matrix(members["query"])
    leaf_ids = np.empty(members.num_rows, np.int64)
    nodes = []
    nodes_to_split = [
        (
            *(members[name][0].as_py() for name in ("parent", "depth", "is_stuck")),
            np.arange(members.num_rows),
        )
    ]
    while nodes_to_split:
        parent, depth, is_stuck, rows = nodes_to_split.pop()
        branches = (
            np.arange(len(rows)) % MAX_BRANCHES
            if is_stuck
            else _cluster_by_direction(vectors[rows])
        )
        for branch in np.unique(branches):
            node = _child_node_id(parent, branch)
            child_rows = rows[branches == branch]
            points = vectors[child_rows]
            size = len(child_rows)
            mean = points.mean(axis=0)
            radius = math.sqrt(((points - mean) ** 2).sum() / max(size - 1, 1))
            node_fields = {
                "node": node,
                "depth": depth,
                "group": parent,
                "is_leaf": size <= leaf_size,
            }
            nodes.append(
                {
                    **node_fields,
                    "size": size,
                    "mean": mean.astype(np.float32),
                    "radius": radius,
                }
            )
            leaf_ids[child_rows] = node
            if size > leaf_size:
                nodes_to_split.append(
                    (
                        node,
                        depth + 1,
                        size > MAX_BRANCH_FRACTION * len(rows),
                        child_rows,
                    )
                )
    null_columns = [
        pa.nulls(members.num_rows, field.type) for field in list(schema)[3:]
    ]
    assignments = pa.table(
        [members["entry"], members["query"], pa.array(leaf_ids), *null_columns],
        schema=schema,
    )
    return pa.concat_tables([pa.Table.from_pylist(nodes, schema), assignments])


def grow_subtrees(members: DataFrame, leaf_size: int) -> tuple[DataFrame, DataFrame]:
    """Build subtrees under parents of bounded size. Return the nodes, and the members with their leaf as ``node``.

    ``members`` has the columns ``entry``, ``query`` (the vector), ``parent``, ``is_stuck`` (the parent cannot be split
    by clustering) and ``depth`` (of the parent's children). Vectors are shuffled and written once, regardless of depth.
    """
    schema = StructType(
        [
            *members.select("entry", "query").schema,
            *to_struct_type(f"node bigint, {_NODE_STATS_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema := schema.toNullable())
    subtrees = members.groupBy("parent").applyInArrow(
        lambda group: _build_subtree(group, leaf_size, arrow_schema), schema
    )
    materialised = written_out(subtrees)
    nodes = materialised.where("entry IS NULL").drop("entry", "query")
    return nodes, materialised.where("entry IS NOT NULL").select(
        "entry", "query", "node"
    )
