"""Convert documents to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lexmill.llm.common.tables import limit_arrow_batch_size
from lexmill.llm.common.words import (
    RollingHasher,
    EncodedWords,
    hash_strings,
    sizes_to_offsets,
    segment_indices,
    text_slices,
)


def shingle_sets(docs: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Compute each document's distinct shingles as sorted 64-bit hashes.

    Returns ``(doc_id, size, digest, shingles)``. ``size`` and ``digest`` describe the full set,
    while ``shingles`` contains only the hashes in the lowest ``share`` of the hash range.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    max_hash = min(int(share * 2**64), 2**64) - 2**63 - 1

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, offsets = _deduplicate_segments(
                *_hash_shingles(batch["text"], width)
            )
            digests = [
                xxhash.xxh3_128_digest(segment)
                for segment in np.split(hashes, offsets[1:-1])
            ]
            sampled_indices = np.flatnonzero(hashes <= max_hash)
            sampled_offsets = np.searchsorted(sampled_indices, offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets).astype(np.int32),
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.ListArray.from_arrays(
                        sampled_offsets, hashes[sampled_indices]
                    ),
                }
            )

    texts = limit_arrow_batch_size(docs).selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        shingle_batches, "doc_id long, size int, digest binary, shingles array<long>"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = EncodedWords.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    shingle_counts = words.counts - widths + (widths > 0)
    rows, positions = segment_indices(shingle_counts)
    starts = words.offsets[rows] + positions
    hasher = RollingHasher(hash_strings(words.distinct)[words.codes])
    return hasher(starts, starts + widths[rows]), sizes_to_offsets(shingle_counts)


def _deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
