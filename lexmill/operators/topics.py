"""Topic modeling with latent Dirichlet allocation (LDA), fitted by expectation maximization.

The model consists of the expected term-topic and document-topic counts (Asuncion et al., 2009).
Each iteration sends the term counts to the blocks that hold the postings and document counts, then
re-aggregates both, so training uses every term and document regardless of corpus size. Initializing
from document clusters saves the many iterations that random initialization needs to break symmetry.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import ranking_order
from lexmill.functions.splits import SEED
from lexmill.operators.clustering import k_means
from lexmill.operators.index import SearchIndex
from lexmill.operators.term_matrix import Block, TermMatrix
from lexmill.relational.joins import with_merge_hint
from lexmill.relational.ranking import top_per_group
from lexmill.storage.scratch import materialize

NUM_TOPICS = 12
NUM_TOP_TERMS = 10
ITERATIONS = 8

# Dirichlet priors: pseudocounts added to every document-topic and term-topic count.
_DOCUMENT_PRIOR = 0.5
_TERM_PRIOR = 0.01

# Penalty on a term's corpus frequency when ranking a topic's top terms (Sievert and Shirley,
# "LDAvis", 2014). At 0, the most frequent words would rank first in every topic.
_FREQUENCY_PENALTY = 0.4


def fit_topic_mixtures(
    index: SearchIndex,
    k: int = NUM_TOPICS,
    n_top_terms: int = NUM_TOP_TERMS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit LDA and return ``(doc_id, topic_id, share, leading_terms)`` per document and topic.

    A document's shares sum to 1. A document with no terms gets the uniform prior.
    """
    term_topics, doc_topics = _fit(TermMatrix(index, k, seed), iterations)
    top_terms = materialize(_get_top_terms(term_topics, n_top_terms))

    counts = F.coalesce("by_document", F.array_repeat(F.lit(0.0), k))
    share = (F.col("count") + _DOCUMENT_PRIOR) / (
        F.col("n_terms") + k * _DOCUMENT_PRIOR
    )
    return (
        index.documents.join(with_merge_hint(doc_topics), "doc_id", "left")
        .select("doc_id", "n_terms", F.posexplode(counts).alias("topic_id", "count"))
        .join(F.broadcast(top_terms), "topic_id", "left")
        .withColumns(
            {"share": share, "leading_terms": F.coalesce("leading_terms", F.array())}
        )
        .select("doc_id", "topic_id", "share", "leading_terms")
    )


def _fit(matrix: TermMatrix, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Return the expected topic counts as ``(term, by_term)`` and ``(doc_id, by_document)``."""
    matrix.add_up(
        matrix.with_blocks(k_means(matrix), partial(_init_from_clusters, matrix.k))
    )
    for _ in range(iterations):
        totals = matrix.totals + matrix.n_terms * _TERM_PRIOR
        matrix.add_up(matrix.visit(partial(_compute_expected_counts, totals)))
    rows = matrix.with_blocks(matrix.states(), _to_document_rows)
    return matrix.terms(), matrix.table(
        rows, "doc_id string, by_document array<double>"
    )


def _init_from_clusters(k: int, block: Block, members: dict) -> tuple:
    """Assign each document's counts to its cluster's topic.

    Term counts are split across topics by the document's smoothed topic distribution.
    """
    n_terms = np.add.reduceat(block.counts, block.starts[:-1], dtype=float)
    by_document = (members["cluster"][:, None] == np.arange(k)) * n_terms[:, None]
    by_document[block.norms == 0] = 0
    gamma = by_document + _DOCUMENT_PRIOR
    return (
        by_document,
        block.numbers,
        block.term_sums(block.counts, gamma / gamma.sum(1)[:, None]),
    )


def _compute_expected_counts(
    totals: np.ndarray, block: Block, by_document: np.ndarray, by_term: np.ndarray
) -> tuple:
    """Split each count by its posterior topic probabilities, then sum by document and by term."""
    doc_weights = by_document + _DOCUMENT_PRIOR
    term_probs = (by_term + _TERM_PRIOR) / totals
    scaled_counts = block.counts / sum(
        block.per_posting(doc_weight) * np.take(term_prob, block.columns)
        for doc_weight, term_prob in zip(doc_weights.T, term_probs.T)
    )
    by_document = doc_weights * block.document_sums(scaled_counts, term_probs)
    return (
        by_document,
        block.numbers,
        term_probs * block.term_sums(scaled_counts, doc_weights),
    )


def _to_document_rows(block: Block, by_document: np.ndarray) -> Iterable[tuple]:
    return zip(block.ids.tolist(), map(np.ndarray.tolist, by_document))


def _get_top_terms(term_topics: DataFrame, n: int) -> DataFrame:
    """Return ``(topic_id, leading_terms)`` with each topic's top ``n`` terms in relevance order."""
    corpus_count = F.aggregate("by_term", F.lit(0.0), lambda acc, x: acc + x).alias(
        "overall"
    )
    relevance = F.log(F.col("count") + _TERM_PRIOR) - _FREQUENCY_PENALTY * F.log(
        "overall"
    )
    counts = term_topics.select("term", "by_term", corpus_count).select(
        "term", "overall", F.posexplode("by_term").alias("topic_id", "count")
    )
    scored = counts.withColumn("relevance", relevance)
    top_terms = top_per_group(scored, "topic_id", ranking_order("relevance", "term"), n)
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_id").agg(sorted_terms.alias("leading_terms"))
