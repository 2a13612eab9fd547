"""Document clustering with spherical k-means over full TF-IDF vectors.

Centroids are per-term sums partitioned across tasks, so every weight is used regardless of
vocabulary size and the postings are not shuffled. A document is reassigned to the cluster where it
most increases the total cosine similarity (Dhillon et al., 2002). Plain cosine similarity would not
work: a document's own rare terms would bias it towards its current cluster.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from lexmill.functions.numeric import MILLION
from lexmill.functions.splits import SEED
from lexmill.operators.index import SearchIndex
from lexmill.operators.term_matrix import Block, TermMatrix
from lexmill.storage.scratch import materialize

CLUSTERS = 12
ITERATIONS = 15

# Reassigning all documents at once could make two similar documents swap clusters indefinitely.
_REASSIGN_PERCENT = 80


def cluster_documents(
    index: SearchIndex,
    k: int = CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(doc_id, cluster_id, similarity)`` for every document with a positive weight.

    ``similarity`` is the cosine similarity to the cluster's mean unit vector. Random choices depend
    only on the seed and the document's vector, so identical vectors share a cluster.
    """
    matrix = TermMatrix(index, k, seed)
    rows = matrix.with_blocks(k_means(matrix, iterations), _to_rows)
    return materialize(
        matrix.table(rows, "doc_id string, cluster_id int, similarity double")
    )


def k_means(matrix: TermMatrix, iterations: int = ITERATIONS) -> RDD:
    """Return per-document ``cluster`` and ``similarity`` by block, both undefined for zero norms."""
    matrix.add_up(
        matrix.with_blocks(_draw_random_state(matrix, iterations), _initialize_clusters)
    )
    for iteration in range(iterations):
        scored = matrix.visit(partial(_score_assignments, matrix.lengths))
        scored.persist(StorageLevel.MEMORY_AND_DISK)
        reports = scored.map(lambda item: item[1]["report"]).collect()
        if not any(n_to_reassign for n_to_reassign, _ in reports):
            return scored.unpersist()
        # Pin the document closest to each centroid so that no cluster becomes empty.
        exemplars = sorted(member for _, members in reports for member in members)
        anchors = list(
            {cluster: doc_hash for cluster, _, doc_hash in exemplars}.values()
        )
        matrix.add_up(
            matrix.with_blocks(scored, partial(_reassign_clusters, anchors, iteration))
        )
        scored.unpersist()
    return matrix.visit(partial(_score_assignments, matrix.lengths))


def _draw_random_state(matrix: TermMatrix, iterations: int) -> RDD:
    """Draw each document's tie-break ranks (``ties``) and reassignment schedule (``turns``)."""
    k = matrix.k
    doc_hashes = matrix.blocks().mapValues(lambda block: block.lots.tolist())
    per_doc_expr = (
        "flatten(transform(lots, lot -> transform(sequence(0, {}), i -> {})))".format
    )
    draws = matrix.spark.createDataFrame(
        doc_hashes, "block int, lots array<long>"
    ).selectExpr(
        "block",
        per_doc_expr(k - 1, "xxhash64(lot, i)"),
        per_doc_expr(iterations, f"pmod(xxhash64(lot, i), 100) < {_REASSIGN_PERCENT}"),
    )

    def to_block_state(row: Row) -> tuple[int, dict]:
        block, tie_hashes, schedule = row
        ranks = (
            np.reshape(tie_hashes, (-1, k))
            .argsort()
            .argsort()
            .astype(np.min_scalar_type(k))
        )
        return block, {"ties": ranks, "turns": np.reshape(schedule, (len(ranks), -1))}

    return draws.rdd.map(to_block_state)


def _initialize_clusters(block: Block, draws: dict) -> tuple:
    return _sum_cluster_vectors(
        block, draws | {"cluster": block.lots % draws["ties"].shape[1]}
    )


def _sum_cluster_vectors(block: Block, members: dict) -> tuple:
    """Return the assignments and the documents' unit vectors summed by term and cluster."""
    k = members["ties"].shape[1]
    bins = block.columns.astype(np.int64) * k + block.per_posting(members["cluster"])
    sums = np.bincount(
        bins,
        block.counts * block.per_posting(_inverse_norms(block)),
        len(block.idf) * k,
    )
    return members, block.numbers, sums.reshape(-1, k) * block.idf[:, None]


def _score_assignments(
    lengths: np.ndarray, block: Block, members: dict, centres: np.ndarray
) -> dict:
    """Add the ``similarity`` to the current cluster, the ``best`` cluster and a block ``report``.

    A cluster's total cosine similarity equals the norm of its summed unit vectors, so a document's
    gain is how much it increases that norm.
    """
    assigned = members["cluster"]
    k = len(lengths)
    has_weight = block.norms > 0
    dots = (
        block.document_sums(block.counts, centres * block.idf[:, None])
        * _inverse_norms(block)[:, None]
    )
    is_assigned = assigned[:, None] == np.arange(k)
    sign = np.where(is_assigned, -1, 1)
    new_lengths = np.sqrt(np.maximum(lengths * lengths + 2 * sign * dots + 1, 0))
    gain = np.rint(sign * (new_lengths - lengths) * MILLION)
    best = np.argmax(gain * (k + 1) + np.where(is_assigned, k, members["ties"]), 1)
    similarity = dots[is_assigned] / np.where(has_weight, lengths[assigned], 1)

    rounded, exemplars = similarity.round(9), []
    for cluster in np.unique(assigned[has_weight]):
        in_cluster = has_weight & (assigned == cluster)
        max_sim = rounded[in_cluster].max()
        exemplars.append(
            (cluster, max_sim, block.lots[in_cluster & (rounded == max_sim)].max())
        )
    report = np.count_nonzero(has_weight & (best != assigned)), exemplars
    return members | {"similarity": similarity, "best": best, "report": report}


def _reassign_clusters(
    anchors: list[int], iteration: int, block: Block, judged: dict
) -> tuple:
    tie_ranks = judged["ties"]
    schedule = judged["turns"]
    can_reassign = schedule[:, iteration] & ~np.isin(block.lots, anchors)
    cluster = np.where(can_reassign, judged["best"], judged["cluster"]).astype(
        tie_ranks.dtype
    )
    return _sum_cluster_vectors(
        block, {"cluster": cluster, "ties": tie_ranks, "turns": schedule}
    )


def _inverse_norms(block: Block) -> np.ndarray:
    """Return the factor that normalizes each document to unit length, or 0 for a zero vector."""
    return 1 / np.where(block.norms > 0, block.norms, np.inf)


def _to_rows(block: Block, members: dict) -> Iterable[tuple]:
    indices = np.flatnonzero(block.norms > 0)
    columns = (
        block.ids.take(indices),
        members["cluster"][indices],
        members["similarity"][indices],
    )
    return zip(*(column.tolist() for column in columns))
