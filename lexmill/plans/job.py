"""Shared job context: input loading, common preprocessing and output storage."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.splits import SEED, TRAIN_PERCENT, is_training
from lexmill.operators import names, search, spam
from lexmill.operators.bayes import NaiveBayes
from lexmill.operators.corpus import Corpus
from lexmill.operators.index import SearchIndex, StoredIndex
from lexmill.relational.partitions import ensure_parallelism
from lexmill.session import run_concurrently
from lexmill.sources import mail, movies, tables
from lexmill.sources.tables import Data
from lexmill.storage.scratch import materialize, new_scratch_path
from lexmill.storage.store import TableStore

Output = str | os.PathLike | None

TOP_K = 10

INDEX = "index"
SPAM_MODEL = "spam_model"


class Job:
    """The inputs and outputs of a single job run.

    ``data`` specifies the inputs; see :func:`lexmill.sources.tables.resolve_source`. Tables, models
    and quarantined rows are written under ``output`` and shared by runs with the same ``output``.
    If it is omitted, the run uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data: Data, output: Output = None):
        self.spark = spark
        self.data = data
        self._output = output
        self._tables: dict[str, DataFrame] = {}

    # Inputs

    @cached_property
    def stop_words(self) -> frozenset[str]:
        """The stop words excluded from terms and names."""
        return tables.load_stop_words(self.spark, self.data)

    def table(self, name: str) -> DataFrame:
        """Load an input table, reusing the DataFrame on later calls."""
        if name not in self._tables:
            self._tables[name] = tables.load(self.spark, self.data, name)
        return self._tables[name]

    def has_table(self, name: str) -> bool:
        """Return whether an optional input was provided."""
        return tables.is_given(self.spark, self.data, name)

    def spread_table(self, name: str) -> DataFrame:
        """Load an input table for expensive per-row work, repartitioning small Parquet tables."""
        if not tables.is_parquet(tables.resolve_source(self.data, name)):
            return self.table(name)
        return ensure_parallelism(self.table(name), *tables.KEYS.get(name, []))

    # Outputs

    def folder(self, name: str) -> str:
        """Return the path of a subdirectory of the output directory."""
        if self._output is None:
            self._output = new_scratch_path(self.spark)
        return f"{os.fspath(self._output).rstrip('/')}/{name}"

    def store(self, name: str) -> TableStore:
        """Return the table store with the given name."""
        return TableStore(self.spark, self.folder(name))

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine this run's rejected rows. Read them back with :meth:`quarantined`."""
        self.store(f"quarantine/{name}").replace(rows=rejected_df)

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined by the latest run with this output directory."""
        return self.store(f"quarantine/{name}").read("rows")

    # Books

    def body(self, header: int, footer: int, reused: bool = False) -> DataFrame:
        """Return every book's body lines. Set ``reused`` if they will be read more than once."""
        return names.trim_boilerplate(
            self.spread_table("book_lines"), header, footer, reused
        )

    # Movies

    def set_aside_bad_plot_lines(self) -> None:
        """Quarantine the plot lines that have no movie ID."""
        parsed = movies.parse_plot_lines(self.table("plot_lines"))
        self.set_aside("plot_lines", movies.filter_invalid_lines(parsed))

    def plot_corpus(self) -> Corpus:
        """Build a corpus of term counts from all movie plots."""
        return Corpus.from_texts(
            movies.extract_plot_texts(self.table("plot_lines")), self.stop_words
        )

    def plot_index(self) -> SearchIndex:
        """Build a search index of all movie plots for this run only."""
        return SearchIndex(self.plot_corpus())

    def stored_plot_index(self, rebuild: bool = False) -> StoredIndex:
        """Return the stored index, reading plots only if it is missing or ``rebuild`` is set."""
        store = self.store(INDEX)
        if rebuild or store.is_empty:
            index, _ = run_concurrently(
                self.spark, self.plot_index, self.set_aside_bad_plot_lines
            )
            return index.save(store)
        return StoredIndex(store)

    def titles(self) -> DataFrame:
        """Return ``(doc_id, title)`` for every movie in the metadata file."""
        titles = movies.get_latest_titles(self.table("title_lines"))
        return titles.select(F.col("movie_id").alias("doc_id"), "title")

    def queries(self) -> DataFrame:
        """Return the cleaned and classified search queries."""
        return search.route_queries(self.table("search_queries"), self.stop_words)

    def plot_queries(self) -> search.QueryBatch:
        """Return the batch of search queries to run against :meth:`plot_index`."""
        return search.QueryBatch(self.plot_index(), self.queries())

    # Mail

    def mail_words(self, emails: DataFrame) -> DataFrame:
        """Tokenize the emails, replacing their text with a ``words`` column."""
        return spam.mail_words(emails, self.stop_words)

    def labeled_mail(self) -> DataFrame:
        """Return ``(email_id, label, words)`` for every email labeled spam or ham."""
        return self.mail_words(mail.filter_labeled(self.spread_table("emails")))

    def training_mail(
        self, train_percent: int = TRAIN_PERCENT, seed: int = SEED
    ) -> DataFrame:
        """Return the training split of :meth:`labeled_mail`."""
        return self.labeled_mail().filter(
            is_training(F.col("email_id"), train_percent, seed)
        )

    def held_out_mail(
        self, train_percent: int = TRAIN_PERCENT, seed: int = SEED
    ) -> DataFrame:
        """Return the test split, materialized because it is smaller and scoring reads it twice."""
        is_held_out = ~is_training(F.col("email_id"), train_percent, seed)
        return materialize(self.labeled_mail().filter(is_held_out))

    def spam_model(
        self, train_percent: int = TRAIN_PERCENT, seed: int = SEED
    ) -> NaiveBayes:
        """Train a spam model for this run only."""
        return NaiveBayes.fit(self.training_mail(train_percent, seed))

    def stored_spam_model(
        self,
        train_percent: int = TRAIN_PERCENT,
        seed: int = SEED,
        retrain: bool = False,
    ) -> NaiveBayes:
        """Return the stored spam model, training it only if it is missing or ``retrain`` is set."""
        store = self.store(SPAM_MODEL)
        if retrain or store.is_empty:
            return self.spam_model(train_percent, seed).save(store)
        return NaiveBayes.load(store)


def rename_to_movie_id(df: DataFrame) -> DataFrame:
    """Rename an operator's ``doc_id`` column to ``movie_id``."""
    return df.withColumnRenamed("doc_id", "movie_id")


def split_into_batches(df: DataFrame, key: str, n_batches: int) -> list[DataFrame]:
    """Split rows into batches by the hash of ``key``, to be merged and committed separately."""
    if n_batches < 1:
        raise ValueError(f"batches must be at least 1, not {n_batches}")
    batch_id = F.pmod(F.xxhash64(key), F.lit(n_batches))
    return [df.filter(batch_id == i) for i in range(n_batches)]
