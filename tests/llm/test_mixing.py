"""Tests for source mixing: target sizes, sampled word counts and even interleaving of sources."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lexmill.llm import queries
from lexmill.llm.batching.mixing import Corpus, Mixture, golden_stride
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.support import get_physical_plan, collect_sorted_rows, settings


def compute_redistributed_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped = [name for name in names if name not in capped]
        targets = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_usage_matches_targets(usage, texts, sources):
    source_sizes = Counter()
    sampled_counts = Counter()
    for doc_id, text in texts.items():
        source_sizes[sources[doc_id]] += len(corpora.split_words(text))
    targets = compute_redistributed_targets(source_sizes)
    rows = usage.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        source = sources[row.doc_id]
        n_words = len(corpora.split_words(texts[row.doc_id]))
        assert row[1:4] == (
            n_words,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * n_words
        sampled_counts[source] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.501)


def test_usage_matches_targets_on_sample_documents(spark, medium):
    texts, sources = (
        corpora.read_column_by_id(medium, "documents", c) for c in ("text", "source")
    )
    usage = queries.source_mix(spark, medium)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(usage))
    assert_usage_matches_targets(usage, texts, sources)


def test_handles_edge_case_rows(spark):
    mixture = queries.training_mixture(corpora.create_edge_case_documents(spark))
    assert_usage_matches_targets(
        mixture.usage(),
        corpora.EDGE_CASE_TEXTS,
        {r[0]: r[2] for r in corpora.EDGE_CASE_ROWS},
    )
    rows = mixture.documents(slot="slot").collect()
    assert all(row.text == corpora.EDGE_CASE_TEXTS[row.doc_id] for row in rows)
    assert Counter(row.doc_id for row in rows) == {4: 1, 5: 2, 6: 2, 7: 2, -(2**62): 2}
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS) - {
        "slot"
    }


def test_corpus_without_words_has_zero_usage(spark):
    usage = queries.source_mix(spark, {"documents": documents(spark, [None, " "])})
    assert collect_sorted_rows(usage) == [
        (0, 0, 0, 0.0, 0, None),
        (1, 0, 0, 0.0, 0, None),
    ]


def test_every_schedule_prefix_matches_target_shares(spark):
    rng = random.Random(0)
    shares = {"hot": 0.5, "b": 0.3, None: 0.2}
    sources = rng.choices([*shares, "unweighted"], [4, 2, 2, 1], k=400)
    rows = [
        (i, prose(i, rng.randint(1, 50)), source) for i, source in enumerate(sources)
    ]
    corpus = Corpus.measure(documents(spark, rows))
    weights = spark.createDataFrame(
        list(shares.items()), "source string, weight double"
    )
    segments = sorted(Mixture(corpus, weights, block_size=16).schedule.collect())
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.lexmill.broadcastBytes": 0}
    ):
        assert (
            sorted(Mixture(corpus, weights, block_size=16).schedule.collect())
            == segments
        )

    slot_sizes = Counter()
    slot_sources = defaultdict(set)
    read_offsets = Counter()
    for segment in segments:
        assert (segment.offset, segment.start) == (
            slot_sizes[segment.slot],
            read_offsets[segment.doc_id, segment.epoch],
        )
        slot_sizes[segment.slot] += segment.length
        read_offsets[segment.doc_id, segment.epoch] += segment.length
        slot_sources[segment.slot].add(sources[segment.doc_id])
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(n != 16 for n in slot_sizes.values()) <= len(shares)

    running_counts = Counter()
    for (source,) in slot_sources.values():
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - share * running_counts.total()) < 4
            for s, share in shares.items()
        )
    hot_doc_ids = [
        doc_id
        for doc_id, epoch in read_offsets
        if sources[doc_id] == "hot" and not epoch
    ]
    assert hot_doc_ids != sorted(hot_doc_ids)


@pytest.mark.parametrize("n_slots", [1, 2, 6, 89, 30_030])
def test_golden_stride_visits_each_slot_once(n_slots):
    stride = golden_stride(n_slots)
    assert sorted(i * stride % n_slots for i in range(n_slots)) == list(range(n_slots))
