"""PageRank and connected components over an undirected graph.

Both take ``edges`` as ``(a, b, weight)``, with no duplicate edges and no self-loops. Every
iteration is checkpointed to shared storage to survive executor loss, and joins use
:class:`~lexmill.relational.joins.SkewAwareLookup` so high-degree nodes do not cause stragglers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.relational.joins import SkewAwareLookup, lookup_join, with_merge_hint
from lexmill.storage.scratch import materialize, materialize_as_table

DAMPING = 0.85
TOLERANCE = 0.009
MAX_ITERATIONS = 1000

# Number of Arrow batches of edges that a task processes at a time, to bound its memory usage.
_BATCHES_PER_CHUNK = 200


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank as ``(node, degree, strength, score)``, within a relative ``tolerance``.

    The graph is undirected, so power iteration can use Chebyshev acceleration, which needs about
    a third of the iterations. The stopping criterion is a guaranteed error bound: a residual of
    at most ``e * (teleport + (1 - damping) * c * strength)`` at every node, where ``c`` is the
    minimum score per unit of strength, bounds every relative error by ``2 * e``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    nodes, edges = _index_nodes(edges)
    n_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not n_nodes:
        return nodes.select("node", "degree", "strength", F.lit(0.0).alias("score"))

    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (id, target)", "weight")
    # Partition by target so that map-side aggregation does most of the summing before the shuffle.
    directed_edges = materialize(directed_edges.repartitionByRange("target", "id"))
    teleport = (1 - damping) / n_nodes
    score = F.col("score")
    prev_score = F.col("earlier")
    strength = F.col("strength")
    initial_score = teleport + damping * strength / total_strength
    state = nodes.select(
        "id", "strength", initial_score.alias("score"), initial_score.alias("earlier")
    )
    outflow = (score / strength).alias("outflow")
    key_counts = nodes.select("id", F.col("degree").alias("n"))
    outflow_lookup = SkewAwareLookup(state.select("id", outflow), "id", key_counts)

    chebyshev_weight = 1.0
    for iteration in range(MAX_ITERATIONS):
        contributions = (
            outflow_lookup.with_values(state.select("id", outflow))
            .join(directed_edges)
            .select(
                F.col("target").alias("id"),
                (F.col("weight") * F.col("outflow")).alias("flow"),
            )
        )
        next_state = materialize(
            contributions.unionByName(state, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                *[F.max(name).alias(name) for name in ("strength", "score", "earlier")],
                (teleport + damping * F.sum("flow")).alias("next"),
            )
        )
        if _has_converged(next_state, teleport, damping, tolerance):
            scores = next_state.select("id", F.col("next").alias("score"))
            return nodes.join(with_merge_hint(scores), "id").drop("id")
        state = next_state.select(
            "id",
            "strength",
            (prev_score + chebyshev_weight * (F.col("next") - prev_score)).alias(
                "score"
            ),
            score.alias("earlier"),
        )
        chebyshev_weight = 1 / (
            1 - damping**2 * (chebyshev_weight / 4 if iteration else 1 / 2)
        )
    raise RuntimeError(f"PageRank did not settle within {MAX_ITERATIONS} iterations.")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, lowest, size)``: each node with its component's minimum node and size.

    Uses randomized contraction (Boegeholz et al., 2020): each node merges into the node with the
    smallest hash that it is known to reach, which shrinks any graph by a constant factor. This
    covers not only direct neighbours but all nodes connected to it within one partition.
    """
    nodes, edges = _index_nodes(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(contractions))
        contractions.append(representatives.drop("n"))
        edges = _relabel_endpoints(edges, representatives, "id", "into").filter(
            "a != b"
        )
        endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        edges = materialize_as_table(edges.select(*endpoints).distinct())

    members = materialize(
        nodes.select("node", "id").join(
            with_merge_hint(_compose_contractions(contractions)), "id"
        )
    )
    components = materialize(
        members.groupBy("into").agg(
            F.min("node").alias("lowest"), F.count("*").alias("n")
        )
    )
    return lookup_join(members, components, "into", traffic=components).select(
        "node", "lowest", F.col("n").alias("size")
    )


def _index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes as ``(node, degree, strength, id)`` and the edges relabeled with node ids."""
    edges = materialize(edges)
    nodes = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    return nodes, _relabel_endpoints(
        edges, nodes.withColumnRenamed("degree", "n"), "node", "id"
    )


def _relabel_endpoints(
    edges: DataFrame, names: DataFrame, old_col: str, new_col: str
) -> DataFrame:
    """Map both endpoints from ``old_col`` to ``new_col``. ``names`` holds node degrees in ``n``."""
    names = names.select(
        F.col(old_col).alias("_old"), F.col(new_col).alias("_new"), "n"
    )
    label_lookup = SkewAwareLookup(names.drop("n"), "_old", traffic=names)
    for endpoint in ("a", "b"):
        edges = label_lookup.join(edges.withColumnRenamed(endpoint, "_old"))
        edges = edges.drop("_old").withColumnRenamed("_new", endpoint)
    return edges


def _has_converged(
    state: DataFrame, teleport: float, damping: float, tolerance: float
) -> bool:
    """Check the residual bound, collecting one summary row per log2 bucket of node strength."""
    strength, score = F.col("strength"), F.col("next")
    buckets = (
        state.groupBy(F.floor(F.log2(strength)))
        .agg(
            F.max(F.abs(score - F.col("score"))).alias("residual"),
            F.min(strength).alias("strength"),
            F.min(score / strength).alias("density"),
        )
        .collect()
    )
    min_density = max(min(bucket.density for bucket in buckets), 0.0)
    error_bound = tolerance / (2 + tolerance)
    return all(
        bucket.residual
        <= error_bound * (teleport + (1 - damping) * min_density * bucket.strength)
        for bucket in buckets
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, into, n)``: each node, the representative it merges into, and its degree."""
    columns = ["id", "root", "hash", "n"]

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, *endpoint_hashes = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            hashes, first_idx, endpoints, degrees = np.unique(
                np.append(*endpoint_hashes),
                return_index=True,
                return_inverse=True,
                return_counts=True,
            )
            ids = np.append(a, b)[first_idx]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(hashes))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch(
                [ids, ids[root], hashes[root], degrees], names=columns
            )

    hash_cols = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}")
        for endpoint in ("a", "b")
    ]
    return materialize(
        edges.select("a", "b", *hash_cols)
        .mapInArrow(
            find_local_components, ", ".join(f"{name} long" for name in columns)
        )
        .groupBy("id")
        .agg(F.min_by("root", "hash").alias("into"), F.sum("n").alias("n"))
    )


def _compose_contractions(contractions: list[DataFrame]) -> DataFrame:
    """Map each node to its final representative, starting from the last (smallest) contraction."""
    composed = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        final_mapping = composed.select(
            F.col("id").alias("into"), F.col("into").alias("finally")
        )
        joined = lookup_join(contraction, final_mapping, "into", "left")
        composed = materialize(
            joined.select("id", F.coalesce("finally", "into").alias("into"))
        )
    return composed
