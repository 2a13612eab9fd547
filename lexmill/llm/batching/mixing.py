"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a
fixed word count. Each source is assigned a range (``arc``) of a ring, proportional to its target.
Output slots are mapped onto the ring with a golden-ratio stride. A slot belongs to the source whose
arc contains it, and a source's n-th slot receives its n-th block. As a result, every contiguous
range of slots approximates the target proportions.

Spark shuffles only ids and sizes. Sources stay in a DataFrame regardless of cardinality and are
never collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import total
from lexmill.llm.common.tables import deduplicate_by_id
from lexmill.llm.common.totals import hash_range, range_count, with_exclusive_cumsum
from lexmill.relational.joins import SkewAwareLookup, with_merge_hint, with_join_hint
from lexmill.relational.ranking import with_rank, with_running_total
from lexmill.storage.scratch import materialize, materialize_as_table

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 64


@dataclass(frozen=True)
class Corpus:
    """Documents with word counts per document (``sizes``) and per source (``sources``).

    Words are delimited by ASCII whitespace, and null text has zero words. A null source is treated
    as its own source. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the row whose text sorts last.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def measure(cls, docs: DataFrame) -> Corpus:
        """Count the words in the full text of each ``(doc_id, text, source)`` row, in one pass."""
        docs = deduplicate_by_id(docs, "text", "source")
        word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast(
            "long"
        )
        sizes = materialize_as_table(
            docs.select("doc_id", "source", word_count.alias("size"))
        )
        totals = F.sum("size").alias("source_size"), F.count("*").alias("n")
        return cls(docs, sizes, materialize(sizes.groupBy("source").agg(*totals)))

    def cyclic_weights(self, pattern: Sequence[float]) -> DataFrame:
        """Return ``(source, weight)``, cycling through the weights in ``pattern``.

        Sources are ordered by code point, with nulls last.
        """
        ranked = with_rank(
            self.sources.select("source"), [F.col("source").asc_nulls_last()]
        )
        index = ((F.col("rank") - 1) % len(pattern)).cast("int")
        return ranked.select(
            "source", F.lit(list(map(float, pattern)))[index].alias("weight")
        )


class Mixture:
    """A mixture of ``volume`` times the corpus word count, allocated by ``(source, weight)``.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed to the
    others by weight. Sources without a positive weight contribute nothing, and multiple weights for
    a source are summed. Each source meets its target to the nearest word, which may truncate its
    last document. The result is deterministic for a given ``seed``, regardless of partitioning.

    ``schedule`` has columns ``(slot, offset, doc_id, epoch, start, length, size)``: words ``start``
    to ``start + length`` of a document are placed at ``offset`` within a slot. Slots are numbered
    from 0 and contain ``block_size`` words, except that each source's last slot may be shorter.
    """

    def __init__(
        self,
        corpus: Corpus,
        weights: DataFrame,
        volume: float = 1.0,
        max_epochs: float = 2.0,
        block_size: int = 2048,
        seed: int = 0,
    ):
        if volume < 0 or max_epochs <= 0 or block_size < 1:
            raise ValueError(
                "It takes volume >= 0, max_epochs > 0 and block_size >= 1."
            )
        self._corpus = corpus
        self.targets = _with_block_offsets(
            _targets(corpus.sources, weights, volume, max_epochs), block_size
        )
        keyed_targets = self.targets.withColumn("source", _source_key())
        self._by_source = SkewAwareLookup(
            keyed_targets.drop("n"), "source", traffic=keyed_targets
        )
        blocks = _blocks(self._with_targets(corpus.sizes), block_size, seed)
        self.schedule = blocks.join(
            with_merge_hint(_assign_slots(self.targets)), "block"
        ).select("slot", "offset", "doc_id", "epoch", "start", "length", "size")

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, first_slot)`` for every document."""
        doc_usage = self.schedule.groupBy("doc_id").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self._with_targets(self._corpus.sizes)
            .join(with_merge_hint(doc_usage), "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot")
            .fillna({"taken": 0})
        )

    def documents(self, slot: str | None = None) -> DataFrame:
        """Return each whole document once per epoch in which at least half of it is sampled.

        All input columns are preserved. If set, ``slot`` names a column to add with each row's
        starting slot.
        """
        samples = materialize_as_table(
            self.schedule.groupBy("doc_id", "size", "epoch")
            .agg(F.sum("length").alias("taken"), F.min("slot").alias("slot"))
            .filter("2 * taken >= size")
            .select("doc_id", "slot")
        )
        docs = self._corpus.docs.select("doc_id", F.struct("*").alias("row"))
        row = F.col("row").withField(slot, F.col("slot")) if slot else F.col("row")
        return (
            docs.join(with_join_hint(samples), "doc_id")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _with_targets(self, sizes: DataFrame) -> DataFrame:
        return self._by_source.join(sizes.withColumn("source", _source_key()))


def golden_stride(n_slots: int) -> int:
    """Return a stride near the golden section of ``n_slots`` that visits each ring position once.

    Among nearby strides coprime with ``n_slots``, choose the one with the smallest sum of continued
    fraction terms, because that sum bounds the discrepancy.
    """

    def continued_fraction_sum(stride: int) -> float:
        a, b, term_sum = n_slots, stride, 0
        while b:
            a, b, term_sum = b, a % b, term_sum + a // b
        return term_sum if a == 1 else math.inf

    ideal = round(n_slots * _GOLDEN_SECTION)
    candidates = range(
        max(ideal - _MAX_STRIDE_CANDIDATES, 1), ideal + _MAX_STRIDE_CANDIDATES
    )
    return min(
        candidates,
        key=lambda stride: (continued_fraction_sum(stride), abs(stride - ideal)),
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _targets(
    sources: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count and ``quota``, the target rounded within its cap."""
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size").cast("double")
    source_weights = weights.filter(weight > 0).groupBy(
        F.col("source").alias("weighted")
    )
    source_weights = source_weights.agg(F.sum(weight.cast("double")).alias("weight"))
    join_condition = F.col("source").eqNullSafe(F.col("weighted"))
    sources = materialize(
        sources.join(with_merge_hint(source_weights), join_condition, "left")
        .drop("weighted")
        .fillna({"weight": 0.0})
    )

    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = scale * weight >= cap
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (volume * n_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped
    target = F.least(scale * weight, cap)
    return sources.withColumns(
        {"target": target, "quota": F.floor(F.least(target + 0.5, cap))}
    )


def _with_block_offsets(targets: DataFrame, block_size: int) -> DataFrame:
    """Add each source's ``n_blocks`` and ``arc``, the total block count of preceding sources."""
    n_blocks = F.col("n_blocks")
    targets = targets.withColumn(
        "n_blocks", F.expr(f"(quota + {block_size - 1}) div {block_size}")
    )
    end_offsets = with_running_total(targets, [F.col("source")], n_blocks, "arc")
    return materialize(end_offsets.withColumn("arc", F.col("arc") - n_blocks))


def _assign_slots(targets: DataFrame) -> DataFrame:
    """Assign a block to each slot and return ``(slot, block)``."""
    spark = targets.sparkSession
    arcs = targets.filter("n_blocks > 0").select("arc", "n_blocks")
    n_sources, n_slots = arcs.agg(F.count("*"), total("n_blocks")).first()
    # Bucket the ring into about one sector per arc to turn the range join into an equi-join.
    sector_size = max(n_slots // max(n_sources, 1), 1)
    sectors = arcs.selectExpr(
        "*",
        f"explode(sequence(arc div {sector_size}, (arc + n_blocks - 1) div {sector_size})) AS sector",
    )
    point_sql = f"bigint(CAST(id AS decimal(18)) * {golden_stride(n_slots)} % {max(n_slots, 1)})"
    assigned_slots = (
        spark.range(n_slots)
        .selectExpr(
            "id AS slot",
            f"{point_sql} AS point",
            f"{point_sql} div {sector_size} AS sector",
        )
        .join(with_join_hint(sectors), "sector")
        .filter("point >= arc AND point < arc + n_blocks")
        .select("slot", "arc")
    )
    range_id = F.expr(f"slot div {n_slots // range_count(spark) + 1}")
    ranked = with_exclusive_cumsum(
        assigned_slots, "rank", F.lit(1), "arc", range_id, ["slot"]
    )
    return ranked.selectExpr("slot", "arc + rank AS block")


def _blocks(sizes: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Split documents into the spans that make up each ``block``, up to each source's quota."""
    doc_epochs = sizes.filter("size > 0 AND quota > 0").selectExpr(
        "doc_id",
        "size",
        "arc",
        "quota",
        "explode(sequence(0, (quota - 1) div source_size)) epoch",
    )
    doc_epochs = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    spark = sizes.sparkSession
    range_id = F.col("epoch") * range_count(spark) + hash_range(spark, F.col("lot"))
    order_by = ["epoch", "lot", "doc_id"]
    doc_offsets = with_exclusive_cumsum(
        doc_epochs, "first", F.col("size"), "arc", range_id, order_by
    )

    doc_start = F.col("first")
    doc_end = F.col("stop")
    block_start = F.col("number") * block_size
    block_numbers = F.expr(
        f"explode(sequence(first div {block_size}, (stop - 1) div {block_size}))"
    )
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + block_size)
    return (
        doc_offsets.filter("first < quota")
        .withColumn("stop", F.least(doc_start + F.col("size"), "quota"))
        .withColumn("number", block_numbers)
        .withColumns(
            {
                "block": F.col("arc") + F.col("number"),
                "offset": span_start - block_start,
                "start": span_start - doc_start,
                "length": span_end - span_start,
            }
        )
    )
