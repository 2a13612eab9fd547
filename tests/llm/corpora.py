"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "n size rank score row slot start end length digest lot _range _salt pii a.b".split()

_SYLLABLES = "ka lo mi ré tu sen dor fi".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]]


def prose(seed: object, n_words: int) -> str:
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    return " ".join(random.Random(str(seed)).choices(_WORDS, k=n_words))


LONG_TEXT = prose("long", 60_000)

# ``(doc_id, text, source)`` with nulls, blanks, a long text, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, LONG_TEXT, "books"),
    (5, "\ufeff🙂 橋灯\xa0e\u0301 \0 𝒜", None),
    (6, "twice the same", "web"),
    (6, "twice the same", "web"),
    (7, "a first version", "web"),
    (7, "the second version", "web"),
    (None, "no id", "web"),
    (-(2**62), "one", ""),
]
# Expected texts after dropping null ids and deduplicating by ``doc_id``.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a ``documents`` table from ``(doc_id, text, source)`` rows or auto-numbered texts."""
    rows = [
        row if isinstance(row, tuple) else (i, row, "web") for i, row in enumerate(rows)
    ]
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of :data:`EDGE_CASE_ROWS` with :data:`CONFLICTING_COLUMNS` added."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("kept") for name in CONFLICTING_COLUMNS}
    )


def get_preserved_columns(rows: list) -> set[str]:
    """Return the conflicting columns whose values are unchanged in every row."""
    return {
        name
        for name in CONFLICTING_COLUMNS
        if all(row.asDict().get(name) == "kept" for row in rows)
    }


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(folder) / f"{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
