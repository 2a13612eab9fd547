"""Approximate nearest neighbour index with one HNSW graph per shard.

Vectors are hash-partitioned by id, so clusters and duplicate vectors do not cause skew. Each shard
is stored as one row of flat arrays. A search sends blocks of queries to all shards and merges the
results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.common.words import sizes_to_offsets, segment_indices
from lexmill.llm.neighbours.graph import NO_NODE, SmallWorldGraph
from lexmill.relational.joins import with_join_hint
from lexmill.relational.ranking import top_per_group
from lexmill.storage.scratch import materialize, materialize_as_table


@dataclass(frozen=True)
class VectorIndex:
    """A Euclidean search index backed by ``shards``, a plain table that can be saved and reloaded.

    Both indexing and search skip vectors that are null, empty or zero, contain a null or non-finite
    component, or have a null id. Only vectors of the same dimension are compared. Rows with the
    same id and dimension are deduplicated to the lexicographically smallest vector. Other columns
    are ignored.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = 8192,
        degree: int = 24,
        beam: int = 96,
    ) -> VectorIndex:
        """Index ``(vec_id, embedding)`` rows in shards of about ``shard_size`` rows.

        Each new node gets up to ``degree`` edges, selected from ``beam`` candidates. Identical
        vectors share a node so that duplicates cannot displace edges between distinct vectors.
        """
        if shard_size < 1 or degree < 2 or beam < degree:
            raise ValueError("It takes shard_size >= 1 and beam >= degree >= 2.")
        vectors = _filter_valid_vectors(vectors)
        schema = (
            "dims int, shard int, degree int, neighbours array<int>, "
            f"vectors {dict(vectors.dtypes)['embedding']}, copies array<long>, ids array<long>"
        )
        sharded = _assign_partitions(
            vectors, _partition_counts(vectors, shard_size), "shard"
        )
        graphs = sharded.groupBy("dims", "shard").applyInArrow(
            lambda rows: _build_shard(rows, degree, beam), schema
        )
        return cls(materialize_as_table(graphs))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 192,
        block_size: int = 4096,
        skip_own_id: bool = False,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each ``(vec_id, embedding)`` query.

        Returns ``(query_id, rank, vec_id, score)``, where ``score`` is the Euclidean distance in
        double precision. ``rank`` starts at 1, with ties broken by ascending id. A wider ``beam``
        improves recall but takes longer.
        """
        min_embedding = F.min("embedding").alias("embedding")
        queries = materialize_as_table(
            _filter_valid_vectors(queries).groupBy("vec_id", "dims").agg(min_embedding)
        )
        block_counts = _partition_counts(queries, block_size)
        last_shards = materialize(
            self.shards.groupBy("dims").agg(F.max("shard").alias("last"))
        )
        replicated_queries = (
            _assign_partitions(queries, block_counts, "block")
            .join(with_join_hint(last_shards), "dims")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), "last")))
        )
        replicated_shards = self.shards.join(block_counts, "dims").withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        group_keys = ["dims", "shard", "block"]
        candidates = (
            replicated_shards.groupBy(*group_keys)
            .cogroup(replicated_queries.groupBy(*group_keys))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k + skip_own_id, beam),
                "query_id long, vec_id long, score double",
            )
        )
        if skip_own_id:
            candidates = candidates.filter("query_id != vec_id")
        top_k = top_per_group(
            candidates, "query_id", [F.col("score"), F.col("vec_id")], k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    ).selectExpr("bigint(vec_id) AS vec_id", "size(embedding) AS dims", "embedding")


def _partition_counts(vectors: DataFrame, partition_size: int) -> DataFrame:
    """Return ``(dims, parts)``, the number of partitions needed for each vector dimension."""
    n_partitions = F.ceil(F.count("*") / partition_size).cast("int")
    return with_join_hint(
        materialize(vectors.groupBy("dims").agg(n_partitions.alias("parts")))
    )


def _assign_partitions(
    vectors: DataFrame, counts: DataFrame, output_col: str
) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    return (
        vectors.join(counts, "dims").withColumn(output_col, partition_id).drop("parts")
    )


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build a shard as one row. Node ``i`` maps to the next ``copies[i]`` entries of ``ids``."""
    ids = rows["vec_id"].to_numpy()
    vectors = _flatten_to_numpy(rows["embedding"]).reshape(len(rows), -1)
    vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
    id_order = np.lexsort((nodes.ravel(), ids))
    ids, first_idx = np.unique(ids[id_order], return_index=True)
    used_nodes, nodes = np.unique(
        nodes.ravel()[id_order][first_idx], return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(used_nodes))
    vectors = vectors[used_nodes[order]]
    nodes = np.argsort(order)[nodes]

    arrays = {
        "neighbours": SmallWorldGraph.build(vectors, degree, beam).neighbours,
        "vectors": vectors.ravel(),
        "copies": np.bincount(nodes),
        "ids": ids[np.argsort(nodes, kind="stable")],
    }
    metadata = {
        "dims": rows["dims"][:1],
        "shard": rows["shard"][:1],
        "degree": np.int32([degree]),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
    }
    return pa.table(metadata | list_columns)


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    """Search one shard for the ``k`` nearest neighbours of each query in a block."""
    if not len(shard) or not len(block):
        return pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.zeros(0)}
        )
    ids = _flatten_to_numpy(shard["ids"])
    id_counts = _flatten_to_numpy(shard["copies"])
    offsets = sizes_to_offsets(id_counts)[:-1]
    vectors = _flatten_to_numpy(shard["vectors"]).reshape(len(id_counts), -1)
    graph = SmallWorldGraph(
        vectors, shard["degree"][0].as_py(), _flatten_to_numpy(shard["neighbours"])
    )
    nodes, squared_distances = graph.search(
        _flatten_to_numpy(block["embedding"]).reshape(len(block), -1), max(beam, k)
    )

    scores = np.sqrt(squared_distances)
    rows, cols = np.nonzero((nodes != NO_NODE) & (scores <= scores[:, k - 1 : k]))
    hit_idx, duplicate_idx = segment_indices(
        np.minimum(id_counts[nodes[rows, cols]], k)
    )
    rows, cols = rows[hit_idx], cols[hit_idx]
    vec_ids = ids[offsets[nodes[rows, cols]] + duplicate_idx]
    scores = scores[rows, cols]
    order = np.lexsort((vec_ids, scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    query_ids = block["vec_id"].to_numpy()[rows[top_k]]
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )
