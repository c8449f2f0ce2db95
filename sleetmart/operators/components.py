"""Connected components by randomised contraction.

Each iteration maps every node to the lowest-hash node it is known to be connected to, then relabels the edges.
Using only direct neighbours would already shrink the graph by a constant factor per iteration in expectation
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Here each task also runs
union-find on bounded batches of its edges, which eliminates most of the iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sleetmart.operators.checkpoints import Lookup, build_lookup, materialize_parquet

EDGES_PER_BATCH = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another. A component's ID is one of its nodes.

    ``edges`` has columns ``one`` and ``other`` of the same type. Direction and duplicates are ignored. No adjacency
    lists are built, so a high-degree node costs no more than any other.
    """
    mappings: list[Lookup] = []
    edges, edge_count = materialize_parquet(_normalize_edges(edges))
    while edge_count:
        mappings.append(
            build_lookup(
                _choose_targets(
                    edges.coalesce(-(-edge_count // EDGES_PER_BATCH)),
                    seed=len(mappings),
                )
            )
        )
        edges, edge_count = materialize_parquet(
            _normalize_edges(_relabel_edges(edges, mappings[-1].table))
        )

    components = (mappings.pop().table if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.stored.join(
            components.toDF("target", "component"), "target", "left"
        )
        components = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("one != other")
    return non_loop_edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    def contract_batch(batch: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array(batch["one"].chunks + batch["other"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        indices = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        hashes = np.empty(len(nodes), np.int64)
        hashes[indices] = np.concatenate(
            [batch["one_hash"].to_numpy(), batch["other_hash"].to_numpy()]
        )

        # Reindex nodes in hash order, so the lowest index in each tree is its contraction target.
        hash_order = np.argsort(hashes)
        src, dst = np.split(np.argsort(hash_order)[indices], 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes.take(hash_order), "target": nodes.take(hash_order[root])}
        )

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGES_PER_BATCH:
                yield contract_batch(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield contract_batch(pa.Table.from_batches(buffer))

    node_type = edges.schema["one"].dataType.simpleString()
    return (
        edges.selectExpr(
            "*",
            f"xxhash64({seed}, one) AS one_hash",
            f"xxhash64({seed}, other) AS other_hash",
        )
        .mapInArrow(contract_batches, f"node {node_type}, target {node_type}")
        .groupBy("node")
        .agg(expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )


def _relabel_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    src_relabelled = edges.join(targets.toDF("one", "target"), "one").selectExpr(
        "target AS one", "other"
    )
    return src_relabelled.join(targets.toDF("other", "target"), "other").selectExpr(
        "one", "target AS other"
    )
