"""Tests for sequence packing, validated against whole-text tokenization and per-piece best fit."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexmill.llm import queries
from lexmill.llm.batching.packing import pack, plan_best_fit
from lexmill.llm.batching.tokens import DEFAULT_TOKENIZER, token_pieces
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

# Synthetic texts that could be split incorrectly on whitespace or punctuation.
EDGE_CASE_TEXTS = [
    "it's 's ' s don'T ΟΔΟΣ Σ İ x\u0301 \u0301y 12.5, a.,!b end. 'd.",
    "a<|endoftext|>b. <|ENDOFTEXT|> <|startoftext|>, <|end oftext|>",
    "a\x1cb\x85c\u2003d\u200be\x0bf g=\u0338 h.\u0301 x...",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_pieces(rows, capacity, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def assert_packing_matches_best_fit(rows, capacity):
    loads = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == compute_best_fit_loads(
        [row.length for row in rows], capacity
    )


def test_packing_matches_reference_on_sample_documents(spark, medium):
    texts = corpora.read_column_by_id(medium, "documents", "text")
    rows = queries.packed_pieces(spark, medium).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(texts.items(), 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert_packing_matches_best_fit(rows, 2048)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_match_whole_text_tokenization(spark, name):
    rows = [
        *corpora.EDGE_CASE_ROWS,
        *[(20 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    docs = documents(spark, rows).withColumns({"piece": F.lit("x"), "ids": F.lit("x")})
    actual = collect_sorted_rows(token_pieces(docs, 4, get_tokenizer_path(name)))
    assert Counter(actual) == Counter(compute_expected_pieces(rows, 4, name))


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_per_piece_best_fit(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), 8), k=200)
    loads = Counter()
    for run in plan_best_fit(Counter(lengths), 40):
        for i in range(run.n_pieces):
            loads[run.first_sequence + i // run.each] += run.length
    assert sorted(loads.values()) == compute_best_fit_loads(lengths, 40)


def test_plan_size_is_bounded_for_large_counts():
    runs = plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
    assert len(runs) < 20_000


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(
            spark.range(1, 6).selectExpr("id AS doc_id", "0 AS piece", "id AS length"),
            4,
        )
