"""Document tokenization and chunking into pieces that fit within a sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from lexmill.llm.common.tables import limit_arrow_batch_size
from lexmill.llm.common.words import (
    EncodedWords,
    flat_bytes,
    sizes_to_offsets,
    segment_indices,
    text_slices,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
_SLICE_BYTES = 4 * 2**20
_WORD_CACHE_SIZE = 2**19
_WORDS_PER_RUN = 256
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_PROBE_TEXT = f" It's 12 O'Clock,\tÉlan.\r\nSay  so{_TRAILING_PUNCTUATION} (twice) 3.5 a.b '橋灯' I\n"


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize texts into ``(doc_id, piece, start, length, ids)`` pieces of ``capacity`` tokens.

    Each text is tokenized in full, without special tokens, and ``eos_id`` is appended, so null or
    empty text yields a single one-token piece. Only a document's last piece may be shorter than
    ``capacity``. ``ids`` contains little-endian unsigned 32-bit integers, and ``start`` is the
    piece's token offset in the document. Rows are processed independently, including duplicates and
    rows with a null id. Other columns are ignored.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library and defaults to
    :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``. It only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = _Encoder(tokenizer_bc.value["json"])
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            row_indices, piece_indices = segment_indices(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": _as_binary(ids, sizes_to_offsets(lengths)),
                }
            )

    schema = docs.select("doc_id").schema.add("piece", "integer").add("start", "long")
    schema = schema.add("length", "long").add("ids", "binary")
    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_and_chunk, schema)
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word where possible.

    Caching is enabled when per-word and full-text encoding give the same ids for a probe text. This
    holds for tokenizers that lowercase, discard whitespace and use an end-of-word suffix. Other
    tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab() if suffix else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        self._is_wordwise = bool(suffix) and self._by_words(probe).equals(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        return _flat_ids(
            self._by_words(texts) if self._is_wordwise else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.fill_null("").to_pylist()
        ]
        return _as_binary(
            np.fromiter(chain(*id_lists), ID_TYPE),
            sizes_to_offsets(list(map(len, id_lists))),
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        pair_offsets = np.arange(0, len(parts) + 1, 2)
        ids_per_word = _concat_encoded(
            self._remembered(parts.dictionary).take(parts.indices), pair_offsets
        )
        return _concat_encoded(ids_per_word.take(words.codes), words.offsets)

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        """Encode words using the cache.

        A full cache accepts no new entries and is cleared when the miss rate exceeds 50%.
        """
        cache = self._known
        words = _to_object_array(distinct_words)
        encoded = np.fromiter(map(cache.get, words), object, len(words))
        is_miss = ~encoded.astype(bool)
        is_alpha = _to_object_array(pc.utf8_is_alpha(distinct_words))
        for mask, encode in (
            (is_miss & is_alpha, self._plain),
            (is_miss & ~is_alpha, self._whole),
        ):
            encoded[mask] = _to_object_array(encode(distinct_words.filter(mask)))
        if len(cache) < _WORD_CACHE_SIZE:
            cache.update(zip(words[is_miss], encoded[is_miss]))
        elif 2 * is_miss.sum() > len(words):
            cache.clear()
        return pa.array(encoded, pa.binary())

    def _plain(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in batches, then split the ids at end-of-word tokens."""
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_RUN):
            batch = words.slice(start, _WORDS_PER_RUN)
            ids, _ = _flat_ids(
                self._whole(pa.array([" ".join(_to_object_array(batch))]))
            )
            encoded = _as_binary(
                ids, np.flatnonzero(np.append(True, self._ends_word[ids]))
            )
            parts.append(encoded if len(encoded) == len(batch) else self._whole(batch))
        return pa.concat_arrays(parts)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: the base word and any punctuation after its last letter.

    Only ASCII characters are affected, and a base word is lowercased only if it is all letters.
    """
    data, offsets = flat_bytes(words)
    split_offsets = (
        offsets[:-1]
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    last_byte = np.append(data, np.uint8(0))[split_offsets - 1] | 0x20
    ends_with_letter = (
        (split_offsets > offsets[:-1])
        & (last_byte >= ord("a"))
        & (last_byte <= ord("z"))
    )
    part_offsets = np.repeat(offsets, 2)[1:]
    part_offsets[1::2] = np.where(ends_with_letter, split_offsets, offsets[1:])
    buffers = [None, pa.py_buffer(part_offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), 2 * len(words), buffers)
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _concat_encoded(encoded: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the encoded strings in each group delimited by ``group_offsets``."""
    ids, offsets = _flat_ids(encoded)
    return _as_binary(ids, offsets[group_offsets])


def _flat_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(encoded)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
