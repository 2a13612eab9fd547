"""Tests for line and passage deduplication, validated against an in-memory set of seen lines."""

import random
import re

import pytest

from lexmill.llm import queries
from lexmill.llm.dedup.repeats import PARAGRAPH_SEPARATOR, TextSegmenter, remove_repeats
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.support import settings


def collect_cleaned_texts(docs, *options):
    return {row.doc_id: row.text for row in remove_repeats(docs, *options).collect()}


@pytest.mark.parametrize("limits", [{}])
def test_keeps_first_occurrence_of_each_line(spark, limits):
    rng = random.Random(0)
    lines = [prose(i, rng.randint(1, 6)) for i in range(150)] + [prose("hot", 5)] * 75
    formatters = [
        str,
        str.upper,
        "🙂{}.".format,
        lambda line: line.replace(" ", ",\t "),
    ]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=5))
        for _ in range(100)
    ]
    seen = set()
    expected = {doc_id: [] for doc_id in range(len(texts))}
    for doc_id, text in enumerate(texts):
        for line in re.finditer(".+", text):
            words = tuple(re.findall(r"\w+", line[0].lower()))
            if len(words) >= 3 and words in seen:
                expected[doc_id].append(line.span())
            seen.add(words)

    with settings(spark, limits):
        rows = remove_repeats(
            documents(spark, texts), TextSegmenter(min_words=3, window_gap=0)
        ).collect()
    assert {row.doc_id: list(map(tuple, row.removed)) for row in rows} == expected
    for row in rows:
        removed_offsets = {i for start, end in row.removed for i in range(start, end)}
        assert row.text == "".join(
            c for i, c in enumerate(texts[row.doc_id]) if i not in removed_offsets
        )


def test_removes_duplicate_passages_within_lines_and_preserves_other_text(spark):
    passages = [prose(f"passage {i}", 40) for i in range(30)]
    texts = [
        f"{prose(i, 30)} x{i} {passages[i % 30]} y{i} {prose(-1 - i, 30)}"
        for i in range(90)
    ]
    texts += [
        f"A short notice that all of these share.\n{prose(i, 90)}"
        for i in range(90, 99)
    ]
    inputs = {"documents": documents(spark, texts)}
    rows = sorted(queries.repeated_passages(spark, inputs).collect())

    changed_ids = [row.doc_id for row in rows if row.text != texts[row.doc_id]]
    assert changed_ids == [*range(30, 90), *range(91, 99)]
    assert [row.text for row in rows[91:]] == [
        f"\n{prose(i, 90)}" for i in range(91, 99)
    ]
    for row in rows[30:90]:
        ((start, end),) = row.removed
        assert texts[row.doc_id][start:end] == passages[row.doc_id % 30]
        assert (row.n_removed, row.removed_chars) == (
            1,
            len(texts[row.doc_id]) - len(row.text),
        )


def test_exact_duplicate_text_is_emptied_regardless_of_length(spark):
    texts = [prose(n_words, n_words) for n_words in (1, 2, 9, 24, 25, 26, 39, 40, 200)]
    texts += [
        f"{prose('a', 20)}\n{prose('b', 17)}",
        f"# {prose('c', 3)} 🙂\n\n---\n",
        "* * *",
    ]
    inputs = {"documents": documents(spark, texts * 2)}
    rows = sorted(queries.repeated_passages(spark, inputs).collect())

    expected = [(0, 0, text) for text in texts] + [(1, len(text), "") for text in texts]
    assert [(row.n_removed, row.removed_chars, row.text) for row in rows] == expected


@pytest.mark.parametrize("limits", [{}])
def test_removes_entire_duplicate_passage_regardless_of_line_breaks(spark, limits):
    rng, texts, expected = random.Random(0), [], []
    for i in range(20):
        words = prose(f"passage {i}", 120).split()
        for copy_index, (start, end) in enumerate(
            [(0, 120), (0, 120), (i, i + 40), (69 - i, 120 - i)]
        ):
            passage = "".join(
                w + rng.choice(" " * 30 + "\n") for w in words[start:end]
            ).strip()
            prefix = f"🙂 x{i}v{copy_index} " * (i % 3)
            suffix = f" y{i}v{copy_index}" * (i % 4)
            texts.append(prefix + passage + suffix)
            expected.append(prefix + suffix if copy_index else texts[-1])

    with settings(spark, limits):
        assert collect_cleaned_texts(documents(spark, texts)) == dict(
            enumerate(expected)
        )


def test_extends_passage_match_against_any_earlier_occurrence(spark):
    line, tail = prose("line", 60), prose("tail", 5)
    texts = [line, f"{line}\n{tail} x", f"y {line} {tail} z"]
    assert collect_cleaned_texts(documents(spark, texts)) == {
        0: line,
        1: f"\n{tail} x",
        2: "y  z",
    }


def test_keeps_paragraph_in_top_ranked_document_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, "a b\nc\n\nd", "z"),
        (2, "e\n \na b c", "y"),
        (3, "A B C\n\na b c", "y"),
    ]
    segmenter = TextSegmenter(PARAGRAPH_SEPARATOR, min_words=2, window_gap=0)
    actual = collect_cleaned_texts(documents(spark, rows), segmenter, "source")
    assert actual == {1: "\n\nd", 2: rows[1][1], 3: "\n\n"}


def test_self_repeating_text_keeps_first_occurrence(spark):
    assert collect_cleaned_texts(documents(spark, ["la " * 500])) == {0: "la " + " "}


def test_handles_edge_case_rows(spark):
    docs = corpora.create_edge_case_documents(spark)
    rows = remove_repeats(docs.withColumn("removed", docs.source)).collect()
    assert sorted((r.doc_id, r.text, r.removed) for r in rows) == sorted(
        (doc_id, text, []) for doc_id, text in corpora.EDGE_CASE_TEXTS.items()
    )
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS)
    assert collect_cleaned_texts(documents(spark, [])) == {}
    assert (
        collect_cleaned_texts(
            documents(spark, [None, corpora.LONG_TEXT, corpora.LONG_TEXT])
        )[2]
        == ""
    )
