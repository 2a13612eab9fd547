"""Hash-based deduplication of lines and passages across a corpus.

Texts are split into segments, which are normalized and hashed map-side. Only digests and offsets
are shuffled to find duplicates. The earliest occurrence of each digest is kept, and all others are
removed from their texts.

A segment is a whole text, a line or a paragraph. To catch passages embedded in the middle of one,
selected word windows are also treated as segments. Winnowing (Schleimer et al., 2003) selects them
by content, so every copy of a passage yields the same windows. A second pass compares all windows
around each match to extend it to the passage boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.llm.common.spans import replace_spans
from lexmill.llm.common.tables import (
    column_names,
    limit_arrow_batch_size,
    join_digests,
    deduplicate_by_id,
)
from lexmill.llm.common.words import (
    RollingHasher,
    EncodedWords,
    flat_bytes,
    hash_strings,
    segment_indices,
    text_slices,
)
from lexmill.relational.joins import with_join_hint
from lexmill.storage.scratch import ScratchFolder, materialize_as_table

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n[ \t\r]*\n"


@dataclass(frozen=True)
class TextSegmenter:
    """Splits texts into hashed segments for duplicate detection.

    ``separator`` is the delimiter regex, such as :data:`LINE_SEPARATOR` or
    :data:`PARAGRAPH_SEPARATOR`. Delimited segments with fewer than ``min_words`` words are skipped.
    At least one of every ``window_gap`` consecutive windows of ``window_words`` words is also a
    segment, which guarantees that any duplicate of ``window_words + window_gap - 1`` words is
    detected. Set ``window_gap`` to 0 to disable windows.

    Matching ignores case, punctuation, whitespace and Unicode compatibility forms. Only whole texts
    are compared verbatim, so an exact duplicate's separators and standalone symbols are removed too.
    """

    separator: str = LINE_SEPARATOR
    min_words: int = 1
    window_gap: int = 16
    window_words: int = 25

    def __post_init__(self):
        if self.min_words < 1 or self.window_gap < 0:
            raise ValueError("min_words must be at least 1, and window_gap at least 0.")
        if self.window_words < 1:
            raise ValueError("window_words must be at least 1.")

    def of(self, docs: DataFrame) -> DataFrame:
        """Segment ``(doc_id, rank, text)`` into ``(doc_id, rank, digest, start, end, n_words)``."""
        return limit_arrow_batch_size(docs).mapInArrow(self._cut, _unit_schema(docs))

    def around(self, docs: DataFrame) -> DataFrame:
        """Return all windows that extend fewer than ``window_gap`` words beyond a match.

        The output schema is the same as :meth:`of`. ``docs`` must also list its matched spans in
        ``shared``. Windows inside a ``copied`` span are skipped because that span is already marked
        for removal and the original contains the same windows.
        """
        return limit_arrow_batch_size(docs).mapInArrow(
            self._cut_around, _unit_schema(docs)
        )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text_bytes, text_starts = flat_bytes(_append_space(batch["text"]))
            words, hashes, starts, ends = _normalized_words(batch["text"], text_bytes)
            hasher = RollingHasher(hashes)

            separator_ends = [
                match.end()
                for match in re.finditer(self.separator.encode(), text_bytes)
            ]
            bounds = np.union1d(np.searchsorted(starts, separator_ends), words.offsets)
            has_min_words = np.diff(bounds) >= self.min_words
            window_starts = self._windows(words, hasher)
            start_idx = np.append(bounds[:-1][has_min_words], window_starts)
            end_idx = np.append(
                bounds[1:][has_min_words], window_starts + self.window_words
            )

            order = np.argsort(start_idx, kind="stable")
            start_idx = start_idx[order]
            end_idx = end_idx[order]
            row_idx = np.searchsorted(words.offsets, start_idx, "right") - 1
            text_offset, start, end = _to_code_point_offsets(
                text_bytes,
                np.stack([text_starts[row_idx], starts[start_idx], ends[end_idx - 1]]),
            )
            digests = hasher(start_idx, end_idx)
            yield _unit_batch(
                batch,
                row_idx,
                digests,
                start - text_offset,
                end - text_offset,
                end_idx - start_idx,
            )
            yield self._whole_texts(batch, words)

    def _cut_around(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text_bytes, text_starts = flat_bytes(_append_space(batch["text"]))
            words, hashes, starts, ends = _normalized_words(batch["text"], text_bytes)
            text_offsets, starts, ends = (
                _to_code_point_offsets(text_bytes, pos)
                for pos in (text_starts, starts, ends)
            )

            is_near_match = self._within(
                batch["shared"], self.window_gap - 1, text_offsets, starts
            )
            start_idx = np.flatnonzero(
                is_near_match & ~self._within(batch["copied"], 0, text_offsets, starts)
            )
            end_idx = start_idx + self.window_words
            row_idx = np.searchsorted(words.offsets, start_idx, "right") - 1
            start = starts[start_idx] - text_offsets[row_idx]
            end = ends[end_idx - 1] - text_offsets[row_idx]
            digests = RollingHasher(hashes)(start_idx, end_idx)
            yield _unit_batch(batch, row_idx, digests, start, end, end_idx - start_idx)

    def _within(
        self,
        spans: pa.Array,
        margin: int,
        text_offsets: np.ndarray,
        word_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the words that start a window inside a span padded by ``margin`` words.

        ``text_offsets`` and ``word_offsets`` are start offsets relative to the whole batch.
        """
        row_idx, _ = segment_indices(
            pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        start, end = (
            text_offsets[row_idx] + field.to_numpy()
            for field in spans.flatten().flatten()
        )
        bounds = np.searchsorted(word_offsets, text_offsets)
        start_idx = np.maximum(
            np.searchsorted(word_offsets, start) - margin, bounds[row_idx]
        )
        end_idx = np.minimum(
            np.searchsorted(word_offsets, end) + margin, bounds[row_idx + 1]
        )
        span_idx, positions = segment_indices(
            end_idx - start_idx - self.window_words + 1
        )
        is_within = np.zeros(len(word_offsets), bool)
        is_within[start_idx[span_idx] + positions] = True
        return is_within

    def _whole_texts(
        self, batch: pa.RecordBatch, words: EncodedWords
    ) -> pa.RecordBatch:
        """Return each non-empty text as one segment, subject to ``min_words``.

        A text with no words counts as one word for that threshold.
        """
        lengths = pc.utf8_length(batch["text"]).fill_null(0).to_numpy()
        row_idx = np.flatnonzero(
            (lengths > 0) & (np.maximum(words.counts, 1) >= self.min_words)
        )
        digests = hash_strings(batch["text"].take(row_idx))
        start = np.zeros_like(row_idx)
        return _unit_batch(
            batch, row_idx, digests, start, lengths[row_idx], words.counts[row_idx]
        )

    def _windows(self, words: EncodedWords, hasher: RollingHasher) -> np.ndarray:
        """Return the starting word index of each window selected by winnowing.

        A window is selected if it has the minimum digest among ``window_gap`` consecutive windows.
        """
        gap = self.window_gap
        n_windows = len(words.codes) - self.window_words + 1
        if not 0 < gap <= n_windows:
            return np.zeros(0, np.int64)
        start_idx = np.arange(n_windows)
        digests = hasher(start_idx, start_idx + self.window_words)
        width = 1
        while width < gap:
            step = min(width, gap - width)
            is_right_smaller = digests[step:] < digests[:-step]
            digests = np.minimum(digests[step:], digests[:-step])
            start_idx = np.where(is_right_smaller, start_idx[step:], start_idx[:-step])
            width = width + step
        row_idx, positions = segment_indices(
            np.maximum(words.counts - self.window_words - gap + 2, 0)
        )
        selected = start_idx[words.offsets[row_idx] + positions]
        return selected[np.diff(selected, prepend=-1) > 0]


def repeated_spans(
    docs: DataFrame,
    segmenter: TextSegmenter = TextSegmenter(),
    rank_col: str = "doc_id",
) -> DataFrame:
    """Return ``(doc_id, removed)``, listing the ``(start, end)`` spans that duplicate earlier text.

    Occurrences are ordered by ``rank_col`` with nulls first, then by ``doc_id``, which must be
    unique, then by offset. Offsets are in code points, and ends are exclusive.
    """
    texts = docs.select("doc_id", F.col(rank_col).alias("rank"), "text")
    with ScratchFolder(docs.sparkSession) as scratch:
        matches = _matches(segmenter.of(texts), scratch)
        if segmenter.window_gap > 1:
            matches = scratch.table(matches)
            shared = matches.filter(F.col("n_words") >= segmenter.window_words)
            copied = matches.filter(
                F.col("is_later") & (F.col("n_words") > segmenter.window_words)
            )
            spans = _merged(shared, "shared").join(
                _merged(copied, "copied"), "doc_id", "left"
            )
            windows = segmenter.around(
                texts.join(with_join_hint(scratch.table(spans)), "doc_id")
            )
            matches = matches.unionByName(_matches(windows, scratch))
        return materialize_as_table(_merged(matches.filter("is_later"), "removed"))


def remove_repeats(
    docs: DataFrame,
    segmenter: TextSegmenter = TextSegmenter(),
    rank_col: str = "doc_id",
) -> DataFrame:
    """Remove the :func:`repeated_spans` from ``text`` and list them in ``removed``.

    Documents are retained even if all their text is removed. Other columns are preserved, except
    that an existing ``removed`` column is replaced. Null and empty texts are unchanged, and there
    is no limit on text length. Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the
    row with the greatest text. Segments are compared by 64-bit digest.
    """
    docs = deduplicate_by_id(docs.drop("removed"), "text", rank_col)
    annotated = docs.join(
        with_join_hint(repeated_spans(docs, segmenter, rank_col)), "doc_id", "left"
    )
    annotated = annotated.select(
        *column_names(docs), F.coalesce("removed", F.array()).alias("removed")
    )
    cleaned_text = replace_spans(F.col("text"), F.col("removed"), lambda _: F.lit(""))
    return annotated.withColumn("text", cleaned_text)


def _unit_schema(docs: DataFrame) -> StructType:
    schema = docs.select("doc_id", "rank").schema.add("digest", "long")
    return (
        schema.add("start", "integer").add("end", "integer").add("n_words", "integer")
    )


def _unit_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    digests: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    n_words: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "rank": batch["rank"].take(row_idx),
            "digest": digests,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "n_words": n_words.astype(np.int32),
        }
    )


def _matches(segments: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return segments with duplicate digests, flagging all but the earliest as ``is_later``."""
    materialized_segments = scratch.table(segments)
    sort_key = F.struct("rank", "doc_id", "start")
    duplicate_digests = scratch.table(
        materialized_segments.groupBy("digest")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_digests(materialized_segments, duplicate_digests, "digest").select(
        "doc_id",
        "start",
        "end",
        "n_words",
        (sort_key != F.col("earliest")).alias("is_later"),
    )


def _merged(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge each document's overlapping spans into a sorted array named ``output_col``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.select("doc_id", "start", "end", merged_start.alias("opening"))
        .select("doc_id", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_col))
    )


def _append_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that words do not merge when texts are concatenated."""
    empty, space = pa.array(["", " "], texts.type)
    return pc.binary_join_element_wise(texts, empty, space)


def _normalized_words(
    texts: pa.Array, text_bytes: np.ndarray
) -> tuple[EncodedWords, np.ndarray, np.ndarray, np.ndarray]:
    """Return words containing a letter or number, with normalized hashes and byte start/end offsets."""
    words = EncodedWords.of(texts)
    is_space = (text_bytes == ord(" ")) | (
        (text_bytes >= ord("\t")) & (text_bytes <= ord("\r"))
    )
    bounds = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
    normalized = pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKD"))
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pN\pM]+", "")
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[words.codes]
    words = words.without(np.flatnonzero(~is_word))
    return (
        words,
        hash_strings(normalized)[words.codes],
        bounds[::2][is_word],
        bounds[1::2][is_word],
    )


def _to_code_point_offsets(
    text_bytes: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
