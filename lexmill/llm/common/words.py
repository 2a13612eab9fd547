"""The words of an Arrow batch of texts as flat arrays, for use inside tasks.

A word is a run of anything but ASCII white space. Python only ever sees a batch's distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Batches are cut to about this much text, which bounds the memory of a task. No text is cut.
SLICE_BYTES = 2**20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``n_bytes`` of their ``text`` column."""
    for batch in batches:
        for start, length in slice_bounds(batch["text"], n_bytes):
            yield batch.slice(start, length)


def slice_bounds(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """The start and length of each run of rows that holds about ``n_bytes`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // n_bytes, prepend=-1)
    )
    return list(zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist()))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets between them. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of the segments of these sizes starts, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For segments of these sizes laid end to end: each element's segment, and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)


@dataclass(frozen=True)
class EncodedWords:
    """Text ``i`` consists of the words ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts. A null text has no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = pieces.flatten().dictionary_encode()
        words = cls(
            coded.dictionary, coded.indices.to_numpy(), pieces.offsets.to_numpy()
        )
        blank = pc.index(coded.dictionary, "").as_py()
        return words.without(np.flatnonzero(words.codes == blank))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def without(self, positions: np.ndarray) -> EncodedWords:
        """The same texts without the words at these ascending positions."""
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        return EncodedWords(self.distinct, np.delete(self.codes, positions), offsets)


class RollingHasher:
    """Hashes any run of a sequence of word hashes in constant time, wherever the run lies."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes.view(np.uint64) * _powers(_MULTIPLIER, len(hashes)),
            out=self._sums[1:],
        )
        self._undo = _powers(_INVERSE, len(hashes) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each run from a start up to an end."""
        hashed = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(_MULTIPLIER)
        return hashed.view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
