"""Tests that estimates stay within their error bounds and validation persists its findings."""

from collections import Counter

import numpy as np
import pytest

from lexmill.plans import profiling, profiling_sql
from lexmill.plans.job import Job
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_frequent_terms(spark, folder):
    counts = (
        run_sql(profiling_sql.BOOK_TERM_COUNTS, folder)
        .to_pandas()
        .groupby("term")
        .n.sum()
    )
    total = counts.sum()
    estimates = profiling.approx_frequent_terms(spark, folder).collect()
    terms = {row.term for row in estimates}
    assert set(counts.index[counts >= 0.001 * total]) <= terms
    assert terms <= set(counts.index[counts >= 0.0005 * total])
    assert all(
        abs(row.n_estimate - counts[row.term]) <= 0.0002 * total for row in estimates
    )
    assert all(row.total == total for row in estimates)


def test_vocabulary_sizes(spark, folder):
    counts = run_sql(profiling_sql.BOOK_TERM_COUNTS, folder).to_pandas()
    book_stats = counts.groupby("book_id").n.agg(["sum", "size"])
    n_distinct = counts.term.nunique()
    estimates = profiling.approx_vocabulary_size(spark, folder).collect()
    assert {row.book_id: row.n_terms for row in estimates} == book_stats[
        "sum"
    ].to_dict()
    for row in estimates:
        assert row.vocab_estimate == pytest.approx(
            book_stats["size"][row.book_id], rel=0.05
        )
        assert row.library_estimate == pytest.approx(n_distinct, rel=0.05)


def test_length_quantiles(spark, folder):
    documents = run_sql(profiling_sql.DOCUMENT_LENGTHS, folder).to_pandas()
    estimates = profiling.approx_length_quantiles(spark, folder).collect()
    assert len(estimates) == documents.corpus.nunique() * len(profiling.PERCENTILES)
    for corpus, percentile, n_docs, estimate in estimates:
        lengths = documents.length[documents.corpus == corpus].to_numpy()
        assert n_docs == len(lengths) and estimate in lengths
        assert 100 * np.mean(lengths < estimate) <= percentile + 0.5
        assert 100 * np.mean(lengths <= estimate) >= percentile - 0.5


def test_validation_persists_all_findings(spark, awkward_data, tmp_path):
    counts = collect_sorted_rows(
        profiling.validate_inputs(spark, awkward_data, output=tmp_path)
    )
    findings = Job(spark, {}, tmp_path).store("findings").read("findings").collect()
    stored_counts = Counter((row.source, row.outcome) for row in findings)
    assert stored_counts == {
        (source, outcome): n for source, outcome, n in counts if outcome != "ok"
    }
    assert {row.record_id for row in findings if row.outcome == "no_body"} == {5, 7}
