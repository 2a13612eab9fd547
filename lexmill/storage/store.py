"""Atomic multi-table Parquet commits, so that an interrupted job never exposes a partial result.

A commit writes each table to a new folder, ``<store>/<table>/<commit>``, and then a small manifest,
``<store>/_commits/<commit>.json``. Readers only see data referenced by a manifest. Nothing is
overwritten or deleted, so readers keep a consistent snapshot during concurrent writes.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.session import run_concurrently
from lexmill.storage import files

MergeFn = Callable[[DataFrame], DataFrame]
WriteFn = Callable[[str, DataFrame], DataFrame]

COMPACT_EVERY = 16

# A bucketed table has this many buckets for each batch that a commit covers, up to _MAX_BUCKETS.
BUCKETS_PER_BATCH = 16
_MAX_BUCKETS = 2**16

_MANIFEST_NAME_PATTERN = re.compile(r"(?P<name>(?P<first>\d+)-(?P<last>\d+)-\w+)\.json")


class EmptyStoreError(LookupError):
    """Raised when a store is read before anything has been committed to it."""


@dataclass
class _Commit:
    """Metadata for a commit that covers batches ``first`` through ``last``."""

    name: str
    first: int
    last: int
    facts: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)

    @property
    def n_buckets(self) -> int:
        return min(
            BUCKETS_PER_BATCH << (self.last - self.first).bit_length(), _MAX_BUCKETS
        )


class TableStore:
    """A folder of named tables that supports one writer at a time.

    Either :meth:`replace` all tables, or :meth:`append` numbered batches. ``merges`` maps a table
    to the function that combines its rows across batches. That function must preserve the columns
    and be associative, like a sum or a maximum. A table without one is the union of its batches.

    ``keys`` maps a table to the column it is hash-bucketed by, which lets :meth:`read_for` prune
    buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merges: Mapping[str, MergeFn] | None = None,
        keys: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._merges = dict(merges or {})
        self._keys = dict(keys or {})
        self._live = [
            self._with_manifest(commit)
            for commit in _select_covering_commits(self._list_commits())
        ]

    @property
    def is_empty(self) -> bool:
        """Whether the store has no completed commits."""
        return not self._live

    @property
    def next_batch(self) -> int:
        """The id of the next batch to commit."""
        return self._live[-1].last + 1 if self._live else 0

    @property
    def version(self) -> str | None:
        """The unique name of the latest commit."""
        return self._live[-1].name if self._live else None

    @property
    def facts(self) -> dict[str, Any]:
        """The custom metadata stored with the latest commit."""
        return self._live[-1].facts if self._live else {}

    @property
    def tables(self) -> list[str]:
        """The names of the current tables."""
        return list(self._live[-1].schemas) if self._live else []

    def read(self, table: str) -> DataFrame:
        """Read a table's current contents, merged across all active commits."""
        return self._merged(table, self._live)

    def read_latest(self, table: str) -> DataFrame:
        """Read only the latest commit, for a table that every commit rewrites in full."""
        return self._scan(table, self._live[-1:])

    def read_appended(self, table: str) -> DataFrame:
        """Read the unmerged rows appended after the oldest active commit."""
        return self._scan(table, self._live[1:])

    def read_for(self, table: str, wanted: DataFrame) -> DataFrame:
        """Read all unmerged rows from the buckets that the keys in ``wanted`` hash to."""
        bucket_rows = (
            wanted.select(self._bucket(table, _MAX_BUCKETS)).distinct().collect()
        )
        folders = []
        for commit in self._live:
            folder = self._folder(table, commit)
            names = {f"bucket={row.bucket % commit.n_buckets}" for row in bucket_rows}
            existing = (
                names.intersection(files.list_names(self.spark, folder))
                if names
                else ()
            )
            folders += [f"{folder}/{name}" for name in sorted(existing)]
        return self._scan(table, self._live, folders)

    def folders(self, table: str) -> list[str]:
        """Return the table's folder for each active commit."""
        return [self._folder(table, commit) for commit in self._live]

    def superseded_folders(self) -> list[str]:
        """Return the folders that no new reader will open, for a retention job to delete.

        Folders without a manifest are excluded, because a write may still be in progress.
        """
        commits = self._list_commits()
        active = {commit.name for commit in _select_covering_commits(commits)}
        stale = [
            self._with_manifest(commit)
            for commit in commits
            if commit.name not in active
        ]
        return [
            self._folder(table, commit) for commit in stale for table in commit.schemas
        ]

    def replace(self, **tables: DataFrame) -> None:
        """Atomically replace the store's entire contents with the given tables."""
        with self.replacing() as write:
            self._write_side_by_side(write, tables)

    def replacing(self, **facts: Any) -> AbstractContextManager[WriteFn]:
        """Like :meth:`replace`, but as a context manager that yields ``write(table, df)``.

        ``write`` returns the stored DataFrame. If the block raises, nothing is committed.
        """
        return self._committing(0, self.next_batch, facts)

    def appending(self, **facts: Any) -> AbstractContextManager[WriteFn]:
        """Like :meth:`replacing`, but append the tables as the next batch, without compaction."""
        return self._committing(self.next_batch, self.next_batch, facts)

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Append one batch idempotently: a batch id that is already committed is ignored."""
        if batch_id < self.next_batch:
            return
        with self._committing(batch_id, batch_id, self.facts) as write:
            self._write_side_by_side(write, tables)
        self._compact()

    def _compact(self) -> None:
        """Compact commits with equal batch counts to keep read and rewrite costs logarithmic."""
        while len(tier := self._live[-COMPACT_EVERY:]) == COMPACT_EVERY:
            oldest, newest = tier[0], tier[-1]
            if oldest.last - oldest.first > newest.last - newest.first:
                return
            with self._committing(oldest.first, newest.last, self.facts) as write:
                self._write_side_by_side(
                    write, {t: self._merged(t, tier) for t in newest.schemas}
                )

    def _write_side_by_side(
        self, write: WriteFn, tables: Mapping[str, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark, *[partial(write, *table) for table in tables.items()]
        )

    @contextmanager
    def _committing(
        self, first: int, last: int, facts: dict[str, Any]
    ) -> Iterator[WriteFn]:
        commit = _Commit(
            f"{first:08d}-{last:08d}-{uuid.uuid4().hex[:12]}", first, last, facts
        )

        def write(table: str, df: DataFrame) -> DataFrame:
            writer = df.write
            if table in self._keys:
                bucketed_df = df.select("*", self._bucket(table, commit.n_buckets))
                writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
                    "bucket"
                )
            writer.parquet(self._folder(table, commit))
            commit.schemas[table] = df.schema.jsonValue()
            return self._scan(table, [commit])

        yield write
        manifest = json.dumps({"facts": commit.facts, "schemas": commit.schemas})
        files.publish_text(self.spark, self._manifest_path(commit.name), manifest)
        self._live = [previous for previous in self._live if previous.last < first] + [
            commit
        ]

    def _list_commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, f"{self.folder}/_commits")
        matches = filter(None, map(_MANIFEST_NAME_PATTERN.fullmatch, names))
        return [_Commit(m["name"], int(m["first"]), int(m["last"])) for m in matches]

    def _with_manifest(self, commit: _Commit) -> _Commit:
        manifest = files.read_text(self.spark, self._manifest_path(commit.name))
        return _Commit(commit.name, commit.first, commit.last, **json.loads(manifest))

    def _merged(self, table: str, commits: list[_Commit]) -> DataFrame:
        df = self._scan(table, commits)
        return self._merges[table](df) if table in self._merges else df

    def _scan(
        self, table: str, commits: list[_Commit], folders: list[str] | None = None
    ) -> DataFrame:
        if not commits:
            raise EmptyStoreError(f"Nothing has been committed to {self.folder} yet.")
        schema = StructType.fromJson(commits[-1].schemas[table])
        if folders is None:
            folders = [
                self._folder(table, commit)
                for commit in commits
                if table in commit.schemas
            ]
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _bucket(self, table: str, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._keys[table]), F.lit(n_buckets)).alias("bucket")

    def _folder(self, table: str, commit: _Commit) -> str:
        return f"{self.folder}/{table}/{commit.name}"

    def _manifest_path(self, name: str) -> str:
        return f"{self.folder}/_commits/{name}.json"


def sum_by_keys(*keys: str) -> MergeFn:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return merge


def _select_covering_commits(commits: list[_Commit]) -> list[_Commit]:
    """Select commits that cover each batch once, preferring the newest, then the largest range."""
    active: list[_Commit] = []
    for commit in sorted(
        commits, key=lambda c: (c.last, -c.first, c.name), reverse=True
    ):
        if not active or commit.last < active[0].first:
            active.insert(0, commit)
    return active
