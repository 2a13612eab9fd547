"""Best-fit bin packing of token pieces into sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can assign them in bulk
(following Krell et al., 2021). The histogram and plan sizes are bounded by sequence capacity rather
than corpus size, and the packing is as dense as running best fit over all pieces at once. Each
piece is then assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.common.totals import hash_range, with_exclusive_cumsum
from lexmill.relational.joins import lookup_join
from lexmill.storage.scratch import materialize, materialize_as_table


class PackingRun(NamedTuple):
    """An assignment of ``n_pieces`` equal-length pieces to consecutive sequences.

    Piece ranks start at ``first_rank`` and sequence ids start at ``first_sequence``. Every sequence
    receives ``each`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    each: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` pieces of each length."""
    # Each entry groups identically filled sequences: (free space, first sequence id, count).
    open_bins: list[tuple[int, int, int]] = []
    runs, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            best_fit_index = bisect_left(open_bins, (length,))
            if best_fit_index < len(open_bins):
                free_space, first_id, n_available = open_bins.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = n_sequences
                n_available = max(n_remaining // (capacity // length), 1)
                n_sequences += n_available
            # Once a sequence receives a piece, it remains the best fit until no more pieces fit.
            n_per_bin = min(free_space // length, n_remaining)
            n_used = min(n_available, n_remaining // n_per_bin)
            runs.append(
                PackingRun(
                    length,
                    rank,
                    n_used * n_per_bin,
                    first_id,
                    n_per_bin,
                    capacity - free_space,
                )
            )
            rank += n_used * n_per_bin
            if n_used < n_available:
                insort(open_bins, (free_space, first_id + n_used, n_available - n_used))
            if free_space > n_per_bin * length:
                insort(open_bins, (free_space - n_per_bin * length, first_id, n_used))
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    ``pieces`` must have ``(doc_id, piece, length)``; other columns are preserved. Sequences are
    numbered from 0 and filled without gaps. Pieces of equal length are ordered by a hash of their
    ids, so the result is deterministic. Duplicate rows and rows with a null id each get their own
    position. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64("doc_id", "piece").alias("lot")
    hashed = materialize_as_table(
        pieces.select("length", piece_hash, F.struct("*").alias("row"))
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    counts = materialize(hashed.groupBy(valid_length).agg(F.count("*").alias("n")))
    histogram = dict(counts.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    schema = pa.schema([(name, pa.int64()) for name in PackingRun._fields])
    runs = [run._asdict() for run in plan_best_fit(histogram, capacity)]
    plan = spark.createDataFrame(pa.Table.from_pylist(runs, schema))

    range_id = hash_range(spark, F.col("lot"))
    order_by = ["lot", "row.doc_id", "row.piece"]
    ranked = with_exclusive_cumsum(
        hashed, "rank", F.lit(1), "length", range_id, order_by
    )
    return (
        lookup_join(ranked, plan, "length", traffic=counts)
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, length, ids, offsets)`` rows.

    ``offsets`` contains the start position of each piece in the sequence.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
