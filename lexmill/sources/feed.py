"""Readers and parsers for saved responses from a news search API.

A *page* is one fetch, ``(page_id, fetched_at, body)``. It is *readable* if its body is exactly one
complete JSON object, and *valid* (the ``good`` column) if it also has status ``ok`` and an array of
articles. A *delivery* is an article with an id on a valid page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lexmill.functions.times import parse_utc

ARTICLE_SCHEMA = (
    "struct<article_id: bigint, lang: string, source: string, title: string,"
    " publishedAt: string, text: string>"
)
RESPONSE_SCHEMA = (
    f"struct<status: string, totalResults: bigint, articles: array<{ARTICLE_SCHEMA}>>"
)

ARTICLE_FIELDS = ["lang", "source", "title", "published_at", "text"]
DELIVERY_COLUMNS = ["page_id", "pos", "fetched_at", "article_id", *ARTICLE_FIELDS]

_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)

# Spark's JSON parser ignores anything after the first value. To detect trailing content, the body
# is parsed in an array between two sentinels, which are only adjacent to it if it is exactly one
# value. Each sentinel contains the hash of the body, so the body cannot forge its own sentinels.
_ENVELOPE_SCHEMA = f"values array<{RESPONSE_SCHEMA}>, misfit string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from a folder that contains one response per file.

    ``page_id`` is the number in a file name like ``17.json``, or otherwise a hash of the path.
    ``fetched_at`` is the file's modification time.
    """
    return _files_to_pages(spark.read.format("binaryFile").load(folder))


def stream_responses(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream pages as files arrive in the folder. See :func:`read_responses`."""
    return _files_to_pages(
        reader.format("binaryFile").schema(_FILE_SCHEMA).load(folder)
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages by ``page_id``."""
    return pages.dropDuplicates(["page_id"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``readable``, ``good``, ``status``, ``total_results`` and ``articles`` to the pages.

    The last three are null for unreadable pages. Supports batch and streaming DataFrames.
    """
    digest = F.xxhash64("body")
    sentinel = F.concat(F.lit('{"totalResults":'), digest, F.lit("}"))
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        "body",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    # Wrap from_json in a generator so that downstream filters do not parse the body again.
    parsed = pages.select(
        "*",
        digest.alias("digest"),
        F.inline(F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON))),
    )
    start_sentinel, response, end_sentinel = (F.get("values", i) for i in range(3))
    sentinels_match = (start_sentinel.totalResults == F.col("digest")) & (
        end_sentinel.totalResults == F.col("digest")
    )
    well_formed = F.col("misfit").isNull() | F.try_parse_json("body").isNotNull()
    is_single_value = (
        sentinels_match & (F.array_size("values") == 3) & response.isNotNull()
    )
    readable = (is_single_value & well_formed).eqNullSafe(True)
    has_articles = (
        response["status"].eqNullSafe("ok") & response["articles"].isNotNull()
    )
    return parsed.select(
        *pages.columns,
        readable.alias("readable"),
        (readable & has_articles).alias("good"),
        F.when(readable, response["status"]).alias("status"),
        F.when(readable, response["totalResults"]).alias("total_results"),
        F.when(readable, response["articles"]).alias("articles"),
    )


def clear_valid_bodies(parsed_pages: DataFrame) -> DataFrame:
    """Null out ``body`` on valid pages to halve checkpoint size. Only quarantined pages need it."""
    return parsed_pages.withColumn("body", F.when(~F.col("good"), F.col("body")))


def extract_deliveries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per delivery, with ``pos`` as its 1-based position in the page's articles."""
    return _explode_articles(parsed_pages).filter(F.col("article_id").isNotNull())


def get_articles_without_id(parsed_pages: DataFrame) -> DataFrame:
    """Return the articles on valid pages that have no id and so do not count as deliveries."""
    return (
        _explode_articles(parsed_pages)
        .filter(F.col("article_id").isNull())
        .drop("article_id")
    )


def bad_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the invalid pages with their raw body and rejection ``reason``."""
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("status") == "ok", "no_articles")
        .otherwise("error_status")
    )
    return parsed_pages.filter(~F.col("good")).select(
        "page_id", "fetched_at", reason.alias("reason"), "body"
    )


def summarize_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return each page's raw top-level JSON keys, status and article counts."""
    keys = F.when(F.col("readable"), F.json_object_keys("body"))
    return parsed_pages.withColumn("top_keys", keys).select(
        "page_id",
        "readable",
        "top_keys",
        F.array_size("top_keys").alias("n_keys"),
        "status",
        "total_results",
        F.array_size("articles").alias("n_articles"),
    )


def _files_to_pages(files: DataFrame) -> DataFrame:
    file_number = F.regexp_extract("path", r"/(0|-?[1-9][0-9]*)\.json$", 1).try_cast(
        "long"
    )
    return files.select(
        F.coalesce(file_number, F.xxhash64("path")).alias("page_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def _explode_articles(parsed_pages: DataFrame) -> DataFrame:
    exploded = F.posexplode(F.when(F.col("good"), F.col("articles"))).alias(
        "index", "article"
    )
    return parsed_pages.select("page_id", "fetched_at", exploded).select(
        "page_id",
        (F.col("index") + 1).alias("pos"),
        "fetched_at",
        "article.article_id",
        "article.lang",
        "article.source",
        "article.title",
        parse_utc(F.col("article.publishedAt")).alias("published_at"),
        "article.text",
    )
