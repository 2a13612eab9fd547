"""A block-partitioned document-term matrix for iterative models.

The postings are shuffled once into blocks of whole documents, co-located with the model's state
for those documents. In each iteration, a block emits one row of ``k`` partial sums per distinct
term, and Spark aggregates them by term. The totals reach the blocks in one of three ways: the most
frequent ("common") terms are broadcast, up to the broadcast size limit; single-document ("private")
terms stay in their block; and all other terms are shuffled only to the blocks that contain them.

Blocks are pair RDDs because these preserve their partitioner across a checkpoint, so joins do not
reshuffle them.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import total
from lexmill.limits import BROADCAST_BYTES, MODEL_BLOCK_POSTINGS
from lexmill.operators.index import SearchIndex, term_frequency, with_idf
from lexmill.operators.vocabulary import Vocabulary
from lexmill.relational.joins import with_merge_hint
from lexmill.relational.sparse import by_document, in_blocks


class Block(NamedTuple):
    """One partition's documents in CSR format. ``columns`` indexes into ``numbers`` and ``idf``.

    ``numbers`` holds the term IDs. ``lots`` holds a pseudorandom hash per document that depends
    only on its unit vector and the seed.
    """

    ids: pa.Array
    lots: np.ndarray
    norms: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    idf: np.ndarray

    def per_posting(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per posting."""
        return np.repeat(doc_values, np.diff(self.starts))

    def document_sums(self, weights: np.ndarray, term_values: np.ndarray) -> np.ndarray:
        """Sum the term rows for each document, weighted by the per-posting ``weights``."""
        products = (np.take(values, self.columns) * weights for values in term_values.T)
        return np.stack(
            [np.add.reduceat(values, self.starts[:-1]) for values in products], 1
        )

    def term_sums(self, weights: np.ndarray, doc_values: np.ndarray) -> np.ndarray:
        """Sum the document rows for each term, weighted by the per-posting ``weights``."""
        products = (self.per_posting(values) * weights for values in doc_values.T)
        return np.stack([np.bincount(self.columns, values) for values in products], 1)


class TermMatrix:
    """An index partitioned into blocks, with per-block state and ``k`` sums per term.

    After :meth:`add_up`, ``totals`` and ``lengths`` hold the sum and the L2 norm of each of the
    ``k`` columns over all ``n_terms`` terms. All RDDs are keyed by block ID.
    """

    def __init__(self, index: SearchIndex, k: int, seed: int):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.spark, self.k = index.counts.sparkSession, k
        term_stats = index.terms.agg(
            total("df"), F.count("*"), F.count_if(F.col("df") > 1)
        )
        n_postings, self.n_terms, n_shared = term_stats.first()
        n_cores = self.spark.sparkContext.defaultParallelism
        n_waves = math.ceil(
            n_postings / (n_cores * MODEL_BLOCK_POSTINGS.value(self.spark))
        )
        n_common = min(n_shared, max(BROADCAST_BYTES.value(self.spark), 0) // (8 * k))
        self._layout = _PartitionLayout(
            n_cores * max(n_waves, 1), n_common, n_shared, k
        )
        self._vocabulary = Vocabulary.from_index(index)
        self._blocks = self._merged(self._packed(index, seed))
        _checkpoint(self._blocks, RDD.count)
        self._held = self._common = self.totals = self.lengths = None

    def blocks(self) -> RDD:
        """Return an RDD of :class:`Block` values keyed by block ID."""
        return self._blocks.mapValues(lambda parts: Block(*parts["block"]))

    def with_blocks(self, values: RDD, func: Callable[[Block, Any], Any]) -> RDD:
        """Join ``values`` to the blocks and apply ``func(block, value)`` to each pair."""
        values = self._merged(values.mapValues(lambda value: {"value": value}))
        joined = self._merged(self._blocks, values)
        return joined.mapValues(
            lambda parts: func(Block(*parts["block"]), parts["value"])
        )

    def add_up(self, results: RDD) -> None:
        """Aggregate per-block ``(state, term_ids, sums)``, replacing the states and term sums."""
        layout = self._layout
        results = results.mapValues(layout.split).persist(StorageLevel.MEMORY_AND_DISK)
        shuffled = self._merged(results.flatMap(_key_by_target_block))
        sums = shuffled.mapPartitions(
            partial(map, layout.summed), preservesPartitioning=True
        )
        self._held = self._merged(results.mapValues(operator.itemgetter(0)), sums)
        summaries = _checkpoint(
            self._held, lambda rdd: rdd.map(layout.summary).collect()
        )
        shuffled.cleanShuffleDependencies()
        results.unpersist()

        common_sums = np.zeros((layout.n_common, self.k))
        moments = np.zeros((2, self.k))
        for term_ids, values, block_moments in summaries:
            common_sums[term_ids] = _to_dense(values)
            moments += block_moments
        self.totals, self.lengths = moments[0], np.sqrt(moments[1])
        if self._common is not None:
            self._common.destroy()
        self._common = self.spark.sparkContext.broadcast(_to_sparse(common_sums))

    def visit(self, func: Callable[[Block, Any, np.ndarray], Any]) -> RDD:
        """Apply ``func(block, state, term_sums)`` to each block.

        The returned RDD is only valid until :meth:`add_up` replaces the sums.
        """
        layout = self._layout
        common = self._common
        rdds = [self._blocks, self._held]
        if layout.n_common < layout.n_shared:
            rdds.append(self._merged(self._held.flatMap(layout.replies)))

        def map_block(parts: dict) -> Any:
            block = Block(*parts["block"])
            return func(
                block,
                parts["state"],
                layout.gathered(block.numbers, common.value, parts),
            )

        return (
            self._merged(*rdds)
            .filter(lambda item: "block" in item[1])
            .mapValues(map_block)
        )

    def states(self) -> RDD:
        """Return the model state of each block."""
        return self._held.flatMapValues(
            lambda parts: [parts["state"]] if "state" in parts else []
        )

    def terms(self) -> DataFrame:
        """Return the aggregated sums of every term as ``(term, by_term)``."""

        def to_rows(parts: dict) -> Iterator[tuple]:
            for term_ids, sums in _get_block_term_sums(parts):
                yield from zip(term_ids.tolist(), map(np.ndarray.tolist, sums))

        sums = self.table(
            self._held.mapValues(to_rows), "number int, by_term array<double>"
        )
        return sums.join(with_merge_hint(self._vocabulary.terms), "number").select(
            "term", "by_term"
        )

    def table(self, rows: RDD, schema: str) -> DataFrame:
        """Flatten the per-block ``rows`` into a single DataFrame."""
        return self.spark.createDataFrame(
            rows.values().flatMap(iter), schema, verifySchema=False
        )

    def _packed(self, index: SearchIndex, seed: int) -> RDD:
        postings = in_blocks(
            self._vocabulary.counts.drop("n_terms"),
            index.documents.select("doc_id", "n_terms", "norm"),
            self._layout.n_blocks,
        )
        weight = term_frequency() * F.col("idf")
        posting_hash = F.xxhash64(
            F.lit(seed), "term", F.round(weight / F.col("norm"), 9)
        )
        return (
            with_idf(postings, index.corpus.size)
            .withColumn("lot", F.when(weight > 0, posting_hash).otherwise(0))
            .select("doc_id", "number", "n", "idf", "lot")
            .mapInArrow(_build_block, "block binary")
            .select(F.spark_partition_id(), "block")
            .rdd.map(lambda row: (row[0], {"block": pickle.loads(row[1])}))
        )

    def _merged(self, *rdds: RDD) -> RDD:
        """Merge the dictionaries by block ID. Co-partitioned inputs are not shuffled."""
        return reduce(RDD.union, rdds).reduceByKey(operator.or_, self._layout.n_blocks)


class _PartitionLayout(NamedTuple):
    """The partitioning scheme for term sums.

    Terms with an ID below ``n_shared`` are aggregated in block ``term_id % n_blocks``.
    """

    n_blocks: int
    n_common: int
    n_shared: int
    k: int

    def split(self, result: tuple) -> tuple[dict, dict]:
        """Split a block's result into local data and partial sums keyed by target block."""
        state, term_ids, sums = result
        n = np.searchsorted(term_ids, self.n_shared)
        targets = term_ids[:n] % self.n_blocks
        groups = np.split(
            np.argsort(targets, kind="stable"), np.cumsum(np.bincount(targets))
        )
        outgoing = {
            i: (term_ids[ix], _to_sparse(sums[ix]))
            for i, ix in enumerate(groups)
            if len(ix)
        }
        return {
            "state": state,
            "private": (term_ids[n:], _to_sparse(sums[n:])),
        }, outgoing

    def summed(self, item: tuple[int, dict]) -> tuple[int, dict]:
        """Aggregate incoming partial sums and record the non-broadcast terms each source needs."""
        block_id, incoming = item
        assigned_ids = np.arange(block_id, self.n_shared, self.n_blocks, np.int32)
        sums = np.zeros((len(assigned_ids), self.k))
        requested_ids = {}
        for source, (term_ids, values) in sorted(incoming.items()):
            sums[term_ids // self.n_blocks] += _to_dense(values)
            requested_ids[source] = term_ids[term_ids >= self.n_common]
        return block_id, {
            "shared": (assigned_ids, _to_sparse(sums)),
            "wanted": requested_ids,
        }

    def summary(self, item: tuple[int, dict]) -> tuple:
        """Return a block's common-term IDs and sums, plus its column sums and sums of squares."""
        term_ids, sums = map(np.concatenate, zip(*_get_block_term_sums(item[1])))
        is_common = term_ids < self.n_common
        return (
            term_ids[is_common],
            _to_sparse(sums[is_common]),
            [sums.sum(0), (sums * sums).sum(0)],
        )

    def replies(self, item: tuple[int, dict]) -> Iterator[tuple[int, dict]]:
        block_id, parts = item
        if "shared" in parts:
            sums = _to_dense(parts["shared"][1])
            for requester, term_ids in parts["wanted"].items():
                yield requester, {
                    block_id: (term_ids, _to_sparse(sums[term_ids // self.n_blocks]))
                }

    def gathered(
        self, term_ids: np.ndarray, common_sums: tuple, parts: dict
    ) -> np.ndarray:
        """Assemble a block's term sums from the broadcast, local and shuffled values."""
        sums = np.empty((len(term_ids), self.k))
        n = np.searchsorted(term_ids, self.n_common)
        sums[:n] = _to_dense(common_sums)[term_ids[:n]]
        for source in parts.keys() & {"private", *range(self.n_blocks)}:
            source_term_ids, values = parts[source]
            sums[np.searchsorted(term_ids, source_term_ids)] = _to_dense(values)
        return sums


def _build_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if block := by_document(batches):
        ids, starts, postings = block
        term_ids, columns = np.unique(postings["number"], return_inverse=True)
        idf, n = np.empty(len(term_ids)), postings["n"]
        idf[columns] = postings["idf"]
        doc_hashes = np.bitwise_xor.reduceat(postings["lot"], starts[:-1])
        norms = np.sqrt(np.add.reduceat((n * postings["idf"]) ** 2, starts[:-1]))
        counts = n.astype(np.min_scalar_type(n.max()))
        fields = (
            ids,
            doc_hashes,
            norms,
            starts,
            columns.astype(np.int32),
            counts,
            term_ids,
            idf,
        )
        yield pa.record_batch([[pickle.dumps(fields)]], names=["block"])


def _key_by_target_block(item: tuple[int, tuple]) -> list[tuple[int, dict]]:
    source, (_, outgoing) = item
    return [(target, {source: sums}) for target, sums in outgoing.items()]


def _get_block_term_sums(parts: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the IDs and sums of the terms aggregated in a block."""
    sparse_sums = [parts[kind] for kind in ("shared", "private") if kind in parts]
    return [(term_ids, _to_dense(sums)) for term_ids, sums in sparse_sums]


def _to_sparse(values: np.ndarray) -> tuple:
    """Encode an array as a bitmask and its nonzero values, as rare terms occur in few clusters."""
    is_nonzero = values != 0
    return values.shape, np.packbits(is_nonzero), values[is_nonzero]


def _to_dense(sparse: tuple) -> np.ndarray:
    shape, bitmask, nonzero_values = sparse
    values = np.zeros(shape)
    values[np.unpackbits(bitmask, count=values.size).view(bool).reshape(shape)] = (
        nonzero_values
    )
    return values


def _checkpoint(rdd: RDD, action: Callable[[RDD], Any]) -> Any:
    """Run an action and checkpoint the RDD, persisting it temporarily to avoid recomputation."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    result = action(rdd)
    rdd.unpersist()
    return result
