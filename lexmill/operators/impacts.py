"""Top-k cosine search that scans only the highest-weight postings of each query term.

Implements the three-phase threshold algorithm (Cao and Wang, 2004) as joins over a query batch:

1. The ``k``-th highest posting weight of any query term gives a lower bound on the score at rank
   ``k``. Half of it is split into per-term thresholds, and postings below them are skipped.
2. A document remains a candidate if its partial score, plus the thresholds of its unseen terms,
   reaches the ``k``-th highest partial score.
3. Only the candidates' missing postings are fetched, to compute their exact scores.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.numeric import MILLION, stable_sum
from lexmill.functions.text import is_one_of
from lexmill.operators.index import StoredIndex, term_frequency
from lexmill.relational.joins import (
    lookup_join,
    prefilter_by_keys,
    with_merge_hint,
    with_join_hint,
)
from lexmill.relational.ranking import top_per_group
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore

# Maximum number of terms or documents to push down as a scan filter. Larger sets are only joined.
MAX_PUSHED_KEYS = 2_000

_LEVELS_PER_DOUBLING = 4
# Scores within this margin may tie after rounding.
_MARGIN = 2 / MILLION


@dataclass(frozen=True)
class ImpactLists:
    """Impact-ordered posting lists for retrieving each query's top ``k`` documents.

    ``postings`` is ``(term, doc_id, unit, norm)``, where ``unit`` is the L2-normalized weight in
    the document. ``bounds`` is ``(term, kth)``, each term's ``k``-th highest ``unit``, if any.
    """

    index: StoredIndex
    postings: DataFrame
    bounds: DataFrame
    k: int

    @classmethod
    def stored(cls, index: StoredIndex, store: TableStore, k: int) -> ImpactLists:
        """Load the stored lists, rebuilding them unless they match the index version and ``k``."""
        metadata = {"index": index.version, "k": k}
        if store.facts != metadata:
            norms = index.documents.filter("norm > 0").select("doc_id", "norm")
            postings = lookup_join(
                index.postings, norms, "doc_id", traffic=index.postings_per_document
            )
            postings = postings.selectExpr(
                "term", "doc_id", "weight / norm AS unit", "norm"
            )
            with store.replacing(**metadata) as write:
                postings = write(
                    "postings", postings.sortWithinPartitions("term", F.desc("unit"))
                )
                write("bounds", _kth_best(postings, "term", "unit", k))
        return cls(index, store.read("postings"), store.read("bounds"), k)

    def search(
        self, query_vectors: DataFrame, pruning_factor: float = 1.0
    ) -> PrunedSearch:
        """Score the top-k candidates for a batch of ``query_vectors``.

        The search is exact by default. A ``pruning_factor`` (greed) above 1 raises the thresholds
        and discounts the postings below them, trading recall for speed.
        """
        if pruning_factor < 1:
            raise ValueError(f"greed must be at least 1, not {pruning_factor}")
        thresholds = self._bars(query_vectors, pruning_factor)
        top_postings = _filter_by_thresholds(self.postings, thresholds)
        candidates = self._contenders(top_postings, thresholds, pruning_factor)
        missing_terms = materialize(
            lookup_join(candidates, thresholds.filter("bar > 0"), "query_id")
            .filter(~F.array_contains("seen", F.col("term")))
            .selectExpr("query_id", "doc_id", "term", "share * idf / norm AS factor")
        )
        fetched = _push_down_in_filter(
            _push_down_in_filter(self.index.counts, missing_terms, "term"),
            missing_terms,
            "doc_id",
        )
        remaining_scores = fetched.join(
            with_join_hint(missing_terms), ["doc_id", "term"]
        ).select(
            "query_id", "doc_id", (term_frequency() * F.col("factor")).alias("score")
        )
        partial_scores = candidates.select(*remaining_scores.columns).unionByName(
            remaining_scores
        )
        scores = partial_scores.groupBy("query_id", "doc_id").agg(
            stable_sum(F.col("score")).alias("score")
        )
        return PrunedSearch(scores, top_postings, fetched)

    def _bars(self, query_vectors: DataFrame, pruning_factor: float) -> DataFrame:
        """Compute per-term thresholds as ``(query_id, term, idf, share, bar, slack)``.

        ``bar`` is the threshold, and ``slack`` bounds the score that skipped postings can add.
        The longest posting lists get the highest thresholds. Each is capped at its term's ``k``-th
        highest weight, so aggressive pruning never leaves a query without results.
        """
        query_window = Window.partitionBy("query_id")
        query_weight = F.col("share")
        kth = F.zeroifnull("kth")
        lower_bound = F.greatest(
            F.max(query_weight * kth).over(query_window) - _MARGIN, F.lit(0.0)
        )
        term_budget = (
            pruning_factor
            * lower_bound
            / 2
            * F.col("df")
            / F.sum("df").over(query_window)
        )
        return materialize(
            query_vectors.filter("query_norm > 0")
            .withColumn("share", F.col("weight") / F.col("query_norm"))
            .join(
                with_merge_hint(prefilter_by_keys(self.bounds, query_vectors, "term")),
                "term",
                "left",
            )
            .withColumn("bar", F.least(F.try_divide(term_budget, query_weight), kth))
            .withColumn("slack", F.sum(query_weight * F.col("bar")).over(query_window))
            .select("query_id", "term", "idf", "share", "bar", "slack")
        )

    def _contenders(
        self, top_postings: DataFrame, thresholds: DataFrame, pruning_factor: float
    ) -> DataFrame:
        """Return candidates ``(query_id, doc_id, norm, score, seen)``, scored on ``seen`` terms."""
        query_weight = F.col("share")
        partial_scores = materialize(
            lookup_join(top_postings, thresholds, "term")
            .filter("unit >= bar")
            .groupBy("query_id", "doc_id", "norm")
            .agg(
                stable_sum(query_weight * F.col("unit")).alias("score"),
                (F.max("slack") - F.sum(query_weight * F.col("bar"))).alias("hidden"),
                F.collect_list("term").alias("seen"),
            )
        )
        kth_scores = materialize(_kth_best(partial_scores, "query_id", "score", self.k))
        # Divide by the factor twice: to undo the raised thresholds, then to discount unseen terms.
        upper_bound = F.col("score") + F.col("hidden") / pruning_factor**2
        return (
            lookup_join(partial_scores, kth_scores, "query_id", "left")
            .filter(upper_bound >= F.zeroifnull("kth") - _MARGIN)
            .drop("hidden", "kth")
        )


@dataclass(frozen=True)
class PrunedSearch:
    """The result of a pruned top-k search.

    ``scores`` is ``(query_id, doc_id, score)``, the exact cosine similarity of each candidate.
    ``heads`` and ``fetched`` are the postings that pass the scan filters on the impact lists and
    the index, respectively.
    """

    scores: DataFrame
    heads: DataFrame
    fetched: DataFrame


def _kth_best(rows: DataFrame, group_col: str, value_col: str, k: int) -> DataFrame:
    top_k = top_per_group(
        rows.select(group_col, value_col), group_col, [F.desc(value_col)], k
    )
    return top_k.filter(F.col("rank") == k).select(
        group_col, F.col(value_col).alias("kth")
    )


def _filter_by_thresholds(postings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Push each term's minimum threshold down to the scan, rounded down to a log-scale level."""
    level = F.floor(_LEVELS_PER_DOUBLING * F.log2(F.min("bar") - _MARGIN))
    cutoffs = thresholds.groupBy("term").agg(
        F.zeroifnull(F.pow(2.0, level / _LEVELS_PER_DOUBLING))
    )
    cutoffs = dict(cutoffs.take(MAX_PUSHED_KEYS + 1))
    if len(cutoffs) > MAX_PUSHED_KEYS:
        return postings
    predicates = [
        is_one_of("term", [term for term in cutoffs if cutoffs[term] == cutoff])
        & (F.col("unit") >= cutoff)
        for cutoff in sorted(set(cutoffs.values()))
    ]
    return postings.filter(reduce(operator.or_, predicates, F.lit(False)))


def _push_down_in_filter(
    table: DataFrame, filter_keys: DataFrame, column: str
) -> DataFrame:
    """Push down an IN filter on a string column if there are at most ``MAX_PUSHED_KEYS`` keys."""
    keys = [
        row[0]
        for row in filter_keys.select(column).distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    can_push_down = len(keys) <= MAX_PUSHED_KEYS and all(
        isinstance(key, str) for key in keys
    )
    return table.filter(is_one_of(column, keys)) if can_push_down else table
