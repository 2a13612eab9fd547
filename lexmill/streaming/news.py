"""Streaming jobs over the pages of the news feed.

None of them uses a watermark: a page that arrives days late is still processed, and results do not
depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import total
from lexmill.functions.text import null_to_empty, search_terms
from lexmill.functions.times import HOUR_MICROS, utc_date, utc_hour
from lexmill.operators import articles, names
from lexmill.operators.articles import KEYWORD, LANGUAGE
from lexmill.relational.joins import (
    SkewAwareLookup,
    lookup_join,
    with_merge_hint,
    with_join_hint,
)
from lexmill.sources import feed
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore, sum_by_keys
from lexmill.streaming.base import StreamJob, adaptive_like, deduplicate_stream

MAX_DELAY_HOURS = 48
WINDOW_HOURS = 6

_ARTICLE_DAY_KEYS = ["article_id", "day"]


@dataclass(kw_only=True)
class NewsStream(StreamJob):
    """Base class for streaming jobs that process articles in a single language."""

    stop_words: Collection[str]
    language: str = LANGUAGE

    def _deliveries(self, pages: DataFrame) -> DataFrame:
        return articles.filter_by_language(
            feed.extract_deliveries(feed.parse_pages(pages)), self.language
        )

    def _new_texts(self, pages: DataFrame) -> DataFrame:
        """Deduplicate texts per article. The streaming state stores digests, not full texts."""
        texts = self._deliveries(pages).filter(F.col("text").isNotNull())
        digests = texts.select("article_id", _hash_text().alias("digest"), "text")
        return deduplicate_stream(digests, ["article_id", "digest"]).select("text")


@dataclass(kw_only=True)
class ArticleIngest(NewsStream):
    """Writes deliveries matching a keyword to ``articles`` and invalid pages to ``bad_pages``."""

    keyword: str = KEYWORD

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Null out non-matching articles before deduplicating to avoid shuffling their texts."""

        def keep_if_matching(article: Column) -> Column:
            has_keyword = articles.mentions_keyword(
                article.text, self.keyword, self.stop_words
            )
            return F.when((article.lang == self.language) & has_keyword, article)

        pages = feed.clear_valid_bodies(feed.parse_pages(stream))
        pages = pages.withColumn("articles", F.transform("articles", keep_if_matching))
        return deduplicate_stream(pages, ["page_id"])

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "articles": feed.extract_deliveries(batch),
            "bad_pages": feed.bad_pages(batch),
        }

    def result(self) -> DataFrame:
        return self.store.read("articles")


class TermCounts(NewsStream):
    """Maintains ``(term, n)`` counts over all distinct article texts."""

    merges = {"counts": sum_by_keys("term")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._new_texts(stream)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        terms = batch.select(
            F.explode(search_terms("text", self.stop_words)).alias("term")
        )
        return {"counts": names.count_terms(terms)}

    def result(self) -> DataFrame:
        return self.store.read("counts")


@dataclass(kw_only=True)
class TopNames(NewsStream):
    """Maintains the ``k`` most frequent proper nouns over all distinct article texts.

    All spellings are counted, because later texts can change whether a word is a proper noun. Each
    batch reclassifies only the words it contains and writes the count deltas to ``proper``.
    """

    k: int

    merges = {"spellings": sum_by_keys("word", "term"), "proper": sum_by_keys("term")}
    keys = {"spellings": "word"}

    @cached_property
    def _top(self) -> TableStore:
        return TableStore(self.spark, f"{self.folder}/top")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._new_texts(stream)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        batch_counts = materialize(
            names.count_spellings(batch).select(F.lower("term").alias("word"), "*")
        )
        prior_counts = batch_counts.limit(0)
        merge_counts = self.merges["spellings"]
        if not self.store.is_empty:
            stored = self.store.read_for("spellings", batch_counts)
            prior_counts = materialize(
                merge_counts(
                    stored.join(
                        with_join_hint(batch_counts.select("word")), "word", "semi"
                    )
                )
            )
        retractions = names.proper_nouns(prior_counts, self.stop_words).withColumn(
            "n", -F.col("n")
        )
        updated_nouns = names.proper_nouns(
            merge_counts(prior_counts.unionByName(batch_counts)), self.stop_words
        )
        deltas = self.merges["proper"](updated_nouns.unionByName(retractions)).filter(
            "n != 0"
        )
        return {"spellings": batch_counts, "proper": deltas}

    def publish(self) -> None:
        proper_nouns = self.store.read("proper").filter("n > 0")
        self._top.replace(names=names.top_terms(proper_nouns, self.k))

    def result(self) -> DataFrame:
        return self._top.read("names")


@dataclass(kw_only=True)
class DailyTermCounts(NewsStream):
    """Maintains ``(day, term, n_articles)`` by publication date.

    A delivery is counted if it was fetched between 0 and ``max_delay_hours`` hours after
    publication. All others are written to the ``not_on_time`` table.

    The streaming state has one key per distinct text, plus a marker key per article and day.
    Previously counted terms are looked up in the ``counted`` table only for revised articles.
    Each row of that table holds either the space-separated ``terms`` of an article's first text or
    a single ``term`` of a revised article.
    """

    max_delay_hours: int = MAX_DELAY_HOURS

    merges = {"counts": sum_by_keys("day", "term")}
    keys = {"counted": "article_id"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit distinct ``text`` and ``mark`` rows for on-time deliveries, ``stray`` for others."""
        delay = F.unix_micros("fetched_at") - F.unix_micros("published_at")
        is_on_time = delay.between(0, self.max_delay_hours * HOUR_MICROS).eqNullSafe(
            True
        )
        kinds = F.when(is_on_time, F.lit(["text", "mark"])).otherwise(F.lit(["stray"]))
        is_text = F.col("kind") == "text"
        events = self._deliveries(stream).withColumn("kind", F.explode(kinds))
        events = events.select(
            "kind",
            "article_id",
            utc_date("published_at").alias("day"),
            F.when(is_text, _hash_text()).alias("digest"),
            F.when(is_text, F.col("text")).alias("text"),
            F.when(~is_on_time, F.concat_ws("/", "page_id", "pos")).alias("stray_id"),
            F.when(~is_on_time, F.struct(*feed.DELIVERY_COLUMNS)).alias("stray"),
        )
        return deduplicate_stream(
            events, ["kind", *_ARTICLE_DAY_KEYS, "digest", "stray_id"]
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Count new terms. Only revised articles can repeat terms, so only those are checked."""
        texts = batch.filter("kind = 'text'").select(*_ARTICLE_DAY_KEYS, "text")
        terms = F.array_distinct(search_terms("text", self.stop_words))
        revised_keys = materialize(_get_revised_articles(batch))
        revised_lookup = SkewAwareLookup(revised_keys, _ARTICLE_DAY_KEYS)
        first_versions = revised_lookup.join(texts, "anti")
        revisions = revised_lookup.join(texts, "semi")
        first_versions = first_versions.select(
            *_ARTICLE_DAY_KEYS, F.concat_ws(" ", terms).alias("terms")
        )
        added_terms = revisions.select(
            *_ARTICLE_DAY_KEYS, F.explode(terms).alias("term")
        ).distinct()
        if not self.store.is_empty:
            counted = lookup_join(
                self.store.read_for("counted", revised_keys),
                revised_keys,
                _ARTICLE_DAY_KEYS,
                "semi",
            )
            added_terms = materialize(added_terms).join(
                with_merge_hint(_explode_terms(counted)), added_terms.columns, "anti"
            )
        newly_counted = materialize(
            first_versions.unionByName(added_terms, allowMissingColumns=True)
        )
        return {
            "counts": _explode_terms(newly_counted)
            .groupBy("day", "term")
            .agg(F.count("*").alias("n_articles")),
            "counted": newly_counted,
            "not_on_time": batch.filter("kind = 'stray'").select("stray.*"),
        }

    def result(self) -> DataFrame:
        return self.store.read("counts")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Without adaptive execution, every task would write a file to every bucket of ``counted``.
        with adaptive_like(self.spark, batch.sparkSession):
            super()._apply(batch, batch_id)


def _get_revised_articles(batch: DataFrame) -> DataFrame:
    """Return the ``(article_id, day)`` keys with a revision. Only a first text emits a marker."""
    return (
        batch.filter("kind != 'stray'")
        .groupBy(*_ARTICLE_DAY_KEYS)
        .agg(F.expr("count_if(kind = 'text') > count_if(kind = 'mark') AS is_revised"))
        .filter("is_revised")
        .select(*_ARTICLE_DAY_KEYS)
    )


def _explode_terms(counted: DataFrame) -> DataFrame:
    """Explode ``counted`` to ``(article_id, day, term)``. Older stores have no ``terms`` column."""
    if "terms" not in counted.columns:
        return counted
    terms = F.split(F.coalesce("terms", "term"), " ")
    return counted.select(*_ARTICLE_DAY_KEYS, F.explode(terms).alias("term")).filter(
        "term != ''"
    )


@dataclass(kw_only=True)
class KeywordVolume(NewsStream):
    """Counts total and keyword-matching deliveries per source in windows that slide hourly."""

    keyword: str = KEYWORD
    window_hours: int = WINDOW_HOURS

    merges = {"windows": sum_by_keys("window_start", "source")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = self._deliveries(stream).select(
            "page_id",
            "pos",
            "fetched_at",
            null_to_empty("source").alias("source"),
            articles.mentions_keyword("text", self.keyword, self.stop_words).alias(
                "matches"
            ),
        )
        return deduplicate_stream(deliveries, ["page_id", "pos"])

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        windows = (
            batch.groupBy(
                F.window("fetched_at", f"{self.window_hours} hours", "1 hour"), "source"
            )
            .agg(
                F.count("*").alias("n_deliveries"),
                F.count_if("matches").alias("n_matching"),
            )
            .select(F.col("window.start").alias("window_start"), "*")
        )
        return {"windows": windows.drop("window")}

    def result(self) -> DataFrame:
        return self.store.read("windows")


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("query_id", "article_id").agg(
        F.min("first_fetched_at").alias("first_fetched_at")
    )


@dataclass(kw_only=True)
class SearchAlerts(NewsStream):
    """Maintains one alert per standing query and article containing all of the query's terms.

    Queries are joined to candidate articles on their longest term, which tends to be the most
    selective. Keeping the earliest fetch time is idempotent, so the stream is stateless.
    """

    queries: DataFrame

    merges = {"alerts": _get_earliest_alerts}

    @cached_property
    def _anchored_queries(self) -> SkewAwareLookup:
        required_terms = F.array_distinct(search_terms("query", self.stop_words))
        terms_with_length = F.transform(
            "required", lambda t: F.struct(F.length(t), t.alias("term"))
        )
        keyed_queries = (
            self.queries.select("query_id", required_terms.alias("required"))
            .withColumn("term", F.array_max(terms_with_length)["term"])
            .filter(F.array_size("required") > 0)
        )
        return SkewAwareLookup(materialize(keyed_queries), "term")

    def prepare(self, stream: DataFrame) -> DataFrame:
        terms = F.array_distinct(search_terms("text", self.stop_words))
        return self._deliveries(stream).select(
            "article_id", "fetched_at", terms.alias("terms")
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        matches = (
            self._anchored_queries.join(batch.withColumn("term", F.explode("terms")))
            .filter(F.array_size(F.array_except("required", "terms")) == 0)
            .select(
                "query_id", "article_id", F.col("fetched_at").alias("first_fetched_at")
            )
        )
        return {"alerts": _get_earliest_alerts(matches)}

    def result(self) -> DataFrame:
        return self.store.read("alerts")


class FeedHealth(StreamJob):
    """Maintains counts of good, failed and unreadable pages, and of deliveries, per UTC hour."""

    merges = {"hours": sum_by_keys("hour_start")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Project each page to its metrics before the deduplication shuffle."""
        n_articles_with_id = F.array_size(F.array_compact(F.col("articles.article_id")))
        page_metrics = feed.parse_pages(stream).select(
            "page_id",
            utc_hour("fetched_at").alias("hour_start"),
            "readable",
            "good",
            F.when(F.col("good"), n_articles_with_id).alias("n_deliveries"),
        )
        return deduplicate_stream(page_metrics, ["page_id"])

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        is_readable = F.col("readable")
        is_good = F.col("good")
        hourly_counts = batch.groupBy("hour_start").agg(
            F.count("*").alias("n_pages"),
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_readable & ~is_good).alias("n_failed"),
            F.count_if(~is_readable).alias("n_unreadable"),
            total("n_deliveries").alias("n_deliveries"),
        )
        return {"hours": hourly_counts}

    def result(self) -> DataFrame:
        return self.store.read("hours")


def _hash_text() -> Column:
    return F.unhex(F.sha2("text", 256))
