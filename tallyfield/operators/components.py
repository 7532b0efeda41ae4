"""Connected components of a graph with integer node ids, optionally within separate scopes such as states.

Following Kiveris et al. (2014), two steps alternate until every node points directly to the smallest node in its
component: star contraction of each node's edges, then pointer jumping to the grandparent. The same algorithm is used
at every scale. Each task holds one batch of edges at a time, and a high-degree node's children span many tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyfield.operators.lookups import salted_lookup_join, get_shuffle_partitions
from tallyfield.shared import checkpoint, scratch_table


def _factorise_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix in ascending order, and the index of each input row among them."""
    order = np.lexsort(rows.T[::-1])
    sorted_rows = rows[order]
    is_new = np.concatenate([[True], (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)])
    inverse = np.empty(len(rows), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_rows[is_new], inverse


def _compute_star_edges(links: np.ndarray) -> np.ndarray:
    """Convert (scope..., a, b) edges to (scope..., node, root) rows for non-root nodes.

    The root is the smallest node in each component.
    """
    if not len(links):
        return links
    nodes, inverse = _factorise_rows(
        np.concatenate([links[:, :-1], np.delete(links, -2, axis=1)])
    )
    a, b = inverse.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return np.column_stack([nodes, nodes[root, -1]])[root != np.arange(len(nodes))]


def _to_record_batch(pointers: np.ndarray, scope: Sequence[str]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.ascontiguousarray(pointers.T)), names=[*scope, "node", "parent"]
    )


def _contract_to_stars(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Contract edges into pointers from ``node`` to a smaller ``parent``, preserving connectivity."""

    def contract_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *key_columns, neighbours = batch.columns
            repeated_keys = np.repeat(
                np.column_stack(key_columns), neighbours.value_lengths(), axis=0
            )
            yield _to_record_batch(
                _compute_star_edges(
                    np.column_stack([repeated_keys, neighbours.flatten()])
                ),
                scope,
            )

    def contract_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over each batch's last node, since its pointers may continue in the next batch.
        carryover = np.empty((0, len(scope) + 2), np.int64)
        for batch in batches:
            pointers = _compute_star_edges(
                np.concatenate([carryover, np.column_stack(batch.columns)])
            )
            carryover = pointers[-1:]
            yield _to_record_batch(pointers[:-1], scope)
        yield _to_record_batch(carryover, scope)

    schema = ", ".join(f"{column} long" for column in (*scope, "node", "parent"))
    # Contracting before the shuffle leaves one pointer per node per batch, regardless of the node's degree.
    stars = links.mapInArrow(contract_local, schema).repartition(
        get_shuffle_partitions(links.sparkSession), *scope, "node"
    )
    return stars.sortWithinPartitions(*scope, "node").mapInArrow(
        contract_by_node, schema
    )


def _summarise_adjacency(pointers: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each node's smallest parent, parent count and child count, with the node id in the ``parent`` column."""
    as_child = struct(col("node").alias("parent"), col("parent").alias("above"))
    as_parent = struct("parent", lit(None).cast("long").alias("above"))
    endpoints = pointers.select(*scope, inline(array(as_child, as_parent)))
    return endpoints.groupBy(*scope, "parent").agg(
        F.min("above").alias("grandparent"),
        count("above").alias("parents"),
        count_if(isnull("above")).alias("children"),
    )


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. Component roots are omitted.

    ``links`` has the ``scope`` columns, ``node`` and the ``neighbours`` array, all of BIGINT. Nulls create no edges.
    """
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour != col("node")
    )
    links = links.select(*scope, "node", other_neighbours.alias("neighbours")).dropna()
    is_unconverged = (col("parents") > 1) | (
        (col("parents") > 0) & (col("children") > 0)
    )
    pointers = checkpoint(_contract_to_stars(links, scope))
    while True:
        with scratch_table(
            _summarise_adjacency(pointers, scope), "relatives"
        ) as adjacency:
            unconverged_count, edge_count = adjacency.agg(
                count_if(is_unconverged), F.sum("children")
            ).first()
            if not unconverged_count:
                return pointers.withColumnRenamed("parent", "component")
            joined = salted_lookup_join(
                pointers,
                adjacency,
                [*scope, "parent"],
                "children",
                edge_count,
                col("node"),
            )
            links = joined.select(
                *scope,
                "node",
                array(coalesce("grandparent", "parent")).alias("neighbours"),
            )
            pointers = checkpoint(_contract_to_stars(links, scope))
