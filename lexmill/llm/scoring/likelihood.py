"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context. A document's score is
the sum of those log-probabilities. Tokens are whitespace-separated words, with no normalization.

The model uses the full corpus for both word counts and training. Each task trains a local copy of
the network on its partition, and Spark averages the weights (federated averaging, McMahan et al.,
2017). The word counts grow with the corpus and stay in a distributed table. The data collected to
the driver is bounded in size.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import stable_sum
from lexmill.llm.common.tables import limit_arrow_batch_size
from lexmill.llm.common.words import (
    EncodedWords,
    flat_bytes,
    hash_strings,
    sizes_to_offsets,
    segment_indices,
    slice_bounds,
    text_slices,
)
from lexmill.llm.scoring.adam import Adam
from lexmill.llm.scoring.window_network import CELLS, WindowNetwork
from lexmill.relational.joins import with_merge_hint
from lexmill.storage.scratch import materialize_as_table

_DEDICATED_CELLS = CELLS // 2
_LEARNING_RATE = 0.01
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Tokens:
    """The encoded tokens of a batch of texts, in order. ``counts`` is the token count per text."""

    cells: np.ndarray
    log_shares: np.ndarray
    hashes: np.ndarray
    is_unlisted: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Maps any word, seen or not, to a cell (word class) and a probability within that cell.

    The most frequent words get dedicated cells. The rest are sorted by word shape, which reflects
    punctuation, case and language, and split at ``shape_bounds`` into equal-frequency cells. A
    listed word's probability uses its corpus count, while unlisted words use a count of one.
    """

    hashes: np.ndarray
    cells: np.ndarray
    word_counts: np.ndarray
    shape_bounds: np.ndarray
    cell_counts: np.ndarray

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts and look up each token in the vocabulary."""
        words = EncodedWords.of(texts)
        hashes = hash_strings(words.distinct)
        cells = _shared_cells(_word_shapes(words.distinct), self.shape_bounds)
        vocab_idx = np.searchsorted(self.hashes, hashes)
        listed = np.flatnonzero(vocab_idx < len(self.hashes))
        listed = listed[self.hashes[vocab_idx[listed]] == hashes[listed]]
        cells[listed] = self.cells[vocab_idx[listed]]
        n = np.zeros(len(hashes))
        n[listed] = self.word_counts[vocab_idx[listed]]
        log_shares = np.log(np.maximum(n, 1) / self.cell_counts[cells])
        word_features = (cells, log_shares, hashes, n == 0)
        return Tokens(*(values[words.codes] for values in word_features), words.counts)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary, a network over its cells, and a ``(hash, n)`` table of corpus word counts."""

    vocabulary: Vocabulary
    network: WindowNetwork
    word_counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        reach: int = 2,
        epochs: int = 1,
        merges: int = 4,
        batch_size: int = 1000,
        listed_words: int = 2**17,
        seed: int = 0,
    ) -> MaskedLanguageModel:
        """Train on the ``text`` column with ``reach`` tokens of context on each side.

        Each epoch processes the corpus in ``merges`` disjoint splits and averages the tasks'
        networks after each, so the weights depend slightly on partitioning. Duplicate rows count
        every time. An empty corpus yields a uniform distribution over words.

        Tasks hold the counts of up to ``listed_words`` frequent words in memory, and always those
        of words with dedicated cells. All other counts are joined in, so this limit does not affect
        scores.
        """
        if min(reach, merges, batch_size, listed_words) < 1:
            raise ValueError(
                "reach, merges, batch_size and listed_words must be at least 1."
            )
        texts = limit_arrow_batch_size(docs).select("text")
        counts = materialize_as_table(
            texts.mapInArrow(_word_counts, "hash long, shape long, n long")
            .groupBy("hash", "shape")
            .agg(F.sum("n").alias("n"))
        )
        vocabulary = _vocabulary(counts, listed_words)
        network = WindowNetwork(vocabulary.cell_counts, reach, seed)
        for epoch in range(epochs):
            split_id = F.pmod(
                F.xxhash64(F.lit(seed), F.lit(epoch), "text"), F.lit(merges)
            )
            for split in range(merges):
                _train_and_merge(
                    texts.filter(split_id == split), vocabulary, network, batch_size
                )
        return cls(vocabulary, network, counts.select("hash", "n"))

    def score(self, docs: DataFrame, keep_text: bool = True) -> DataFrame:
        """Add or replace the ``n_tokens``, ``log_likelihood`` and ``perplexity`` columns.

        Scores use natural logarithms, and texts are never truncated. Every row, including
        duplicates, is scored independently and keeps its other columns, including nulls. A null or
        blank text has no tokens, a log-likelihood of 0 and a null perplexity. Unseen words get a
        count of one. If ``keep_text`` is false, ``text`` is dropped before any write or shuffle.
        """
        rows = docs.withColumn("n_tokens", self._local_scores(F.col("text")))
        rows = (rows if keep_text else rows.drop("text")).select(
            F.struct("*").alias("row")
        )
        rows = materialize_as_table(
            rows.withColumn("place", F.monotonically_increasing_id())
        )
        local_scores = F.col("row.n_tokens")
        # Unlisted words are rare in the training corpus, so none is a hot key there. If one is
        # frequent in other documents, AQE splits the skewed partition of this inner join.
        corrections = (
            rows.select("place", F.explode(local_scores["unlisted"]).alias("hash"))
            .join(with_merge_hint(self.word_counts.filter("n > 1")), "hash")
            .groupBy("place")
            .agg(stable_sum(F.log("n")).alias("gain"))
        )
        n_tokens = local_scores["n_tokens"]
        total = local_scores["total"] + F.zeroifnull("gain")
        scored_row = (
            F.col("row")
            .withField("n_tokens", n_tokens)
            .withField("log_likelihood", total)
            .withField("perplexity", F.exp(-F.try_divide(total, n_tokens)))
        )
        pruned = rows.withColumn("row", F.col("row").dropFields("n_tokens.unlisted"))
        joined = pruned.join(with_merge_hint(corrections), "place", "left")
        return joined.select(scored_row.alias("row")).select("row.*")

    def _local_scores(self, text: Column) -> Column:
        """Score a text assuming a count of one for unlisted tokens, and return their hashes too."""
        vocabulary = self.vocabulary
        network = self.network

        @F.arrow_udf("n_tokens long, total double, unlisted array<long>")
        def pseudo_likelihood(texts: pa.Array) -> pa.Array:
            n_tokens, n_unlisted = np.zeros((2, len(texts)), np.int64)
            totals = np.zeros(len(texts))
            hashes = [np.int64([])]
            for start, length in slice_bounds(texts):
                tokens = vocabulary.encode(texts.slice(start, length))
                cell_log_probs = network.log_probabilities(tokens.cells, tokens.counts)
                text_idx = segment_indices(tokens.counts)[0]
                rows = slice(start, start + length)
                n_tokens[rows] = tokens.counts
                totals[rows] = np.bincount(
                    text_idx, cell_log_probs + tokens.log_shares, length
                )
                n_unlisted[rows] = np.bincount(
                    text_idx[tokens.is_unlisted], minlength=length
                )
                hashes.append(tokens.hashes[tokens.is_unlisted])
            unlisted = pa.ListArray.from_arrays(
                sizes_to_offsets(n_unlisted), np.concatenate(hashes)
            )
            columns = {"n_tokens": n_tokens, "total": totals, "unlisted": unlisted}
            return pa.record_batch(columns).to_struct_array()

        return pseudo_likelihood(text)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Compute a shape code below one million from each word's last, first and second bytes."""
    data, offsets = flat_bytes(words)
    data = np.append(data, 0).astype(np.int64)
    starts, ends = offsets[:-1], offsets[1:] - 1
    return (data[ends] * 256 + data[starts]) * 13 + data[
        np.minimum(starts + 1, ends)
    ] % 13


def _shared_cells(shapes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _DEDICATED_CELLS + np.searchsorted(bounds, shapes)


def _shape_bounds(shapes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the shape boundaries that balance token counts across the shared cells."""
    cumulative = np.cumsum(np.bincount(shapes, counts, 1))
    return np.searchsorted(
        cumulative, np.linspace(0, cumulative[-1], CELLS - _DEDICATED_CELLS + 1)[1:-1]
    )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = EncodedWords.of(batch["text"])
        hashes = hash_strings(words.distinct)
        shapes = _word_shapes(words.distinct)
        n = np.bincount(words.codes, minlength=len(hashes))
        yield pa.record_batch({"hash": hashes, "shape": shapes, "n": n}).filter(n > 0)


def _common_words(counts: DataFrame, n_words: int) -> pa.Table:
    """Collect words with dedicated cells and up to ``n_words`` frequent words, by descending count.

    The cutoff comes from a histogram of a few hundred frequency levels, which avoids a large sort
    in any task.
    """
    level = F.floor(_LEVELS_PER_DOUBLING * F.log2("n"))
    sizes = dict(sorted(counts.groupBy(level).count().collect(), reverse=True))
    top_levels = [
        key for key, total in zip(sizes, accumulate(sizes.values())) if total <= n_words
    ]
    top_words = counts.orderBy(F.desc("n"), "hash").limit(_DEDICATED_CELLS)
    words = counts.filter(level.isin(top_levels)).union(top_words).distinct()
    return words.toArrow().sort_by([("n", "descending"), ("hash", "ascending")])


def _vocabulary(counts: DataFrame, listed_words: int) -> Vocabulary:
    listed = _common_words(counts, listed_words)
    by_shape = counts.groupBy("shape").sum("n")
    hashes, shapes, n = (column.to_numpy() for column in listed.columns)
    all_shapes, shape_counts = (
        column.to_numpy() for column in by_shape.toArrow().columns
    )
    bounds = _shape_bounds(
        np.append(all_shapes, shapes[:_DEDICATED_CELLS]),
        np.append(shape_counts, -n[:_DEDICATED_CELLS]),
    )
    shape_cells = _shared_cells(all_shapes, bounds)
    shared_cells = _shared_cells(shapes, bounds)
    unlisted = np.bincount(shape_cells, shape_counts, CELLS) - np.bincount(
        shared_cells, n, CELLS
    )

    ranks = np.arange(len(n))
    order = np.argsort(hashes)
    cells = np.where(ranks < _DEDICATED_CELLS, ranks, shared_cells)
    # Add a pseudocount of one to each shared cell for unseen words.
    cell_counts = (
        unlisted + np.bincount(cells, n, CELLS) + (np.arange(CELLS) >= _DEDICATED_CELLS)
    )
    return Vocabulary(hashes[order], cells[order], n[order], bounds, cell_counts)


def _train_and_merge(
    texts: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, batch_size: int
) -> None:
    """Train a copy of the network per partition, then update it to their token-weighted mean."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = copy.deepcopy(network), 0
        optimizer = Adam(replica.weights)
        for batch in text_slices(batches):
            tokens = vocabulary.encode(batch["text"])
            replica.train(
                tokens.cells, tokens.counts, optimizer, _LEARNING_RATE, batch_size
            )
            n_tokens += len(tokens.cells)
        if n_tokens:
            values = np.concatenate(
                [weights.ravel() for weights in replica.weights.values()]
            )
            weight_idx = np.arange(len(values))
            n = np.full(len(values), n_tokens)
            yield pa.record_batch(
                {"place": weight_idx, "value": values.astype(float), "n": n}
            )

    averaged = (
        texts.mapInArrow(train_partition, "place long, value double, n long")
        .groupBy("place")
        .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"))
        .toArrow()
    )
    if len(averaged):
        values = averaged.sort_by("place")["value"].to_numpy()
        offset = 0
        for weights in network.weights.values():
            weights.flat, offset = (
                values[offset : offset + weights.size],
                offset + weights.size,
            )
