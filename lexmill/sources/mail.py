"""CSV reader and label helpers for labeled emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.relational.joins import lookup_join
from lexmill.relational.ranking import with_running_total
from lexmill.storage.scratch import materialize

SPAM = "spam"
HAM = "ham"

# Files have a header, multi-line fields, and quotes escaped by doubling. Setting lineSep stops the
# parser from normalizing line endings inside fields, and setting charToEscapeQuoteEscaping stops
# it from treating NUL as that escape character.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
CSV_SCHEMA = "label string, text string, email_id string"


def read_mail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(email_id, label, text)`` from CSV files with positional fields label, text and id.

    Empty fields become null. To keep identical messages distinct, a missing id is filled with the
    record's position across all files (in name order), offset by the highest existing id.
    Records end in LF or CRLF, so a trailing CR is always stripped from the last field.
    Multi-line CSV is not splittable, so store a large mailbox as many files.
    """
    records = materialize(
        spark.read.csv(path, schema=CSV_SCHEMA, **CSV_OPTIONS).select(
            F.col("email_id").try_cast("long").alias("email_id"),
            _strip_line_ending("label", "text", "email_id"),
            _strip_line_ending("text", "email_id"),
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    n_missing, max_id = records.agg(
        F.count_if(F.isnull("email_id")), F.max("email_id")
    ).first()
    if n_missing:
        records = _with_position(records).withColumn(
            "email_id", F.coalesce("email_id", F.col("position") + (max_id or 0))
        )
    return records.select("email_id", "label", "text")


def normalize_label(label: Column | str = "label") -> Column:
    """Return the lowercased label if it is ``spam`` or ``ham``, else null. Does not trim."""
    lowercased = F.lower(label)
    return F.when(lowercased.isin(SPAM, HAM), lowercased)


def filter_labeled(emails: DataFrame) -> DataFrame:
    """Return the emails labeled spam or ham, with the label lowercased."""
    return emails.filter(normalize_label().isNotNull()).withColumn(
        "label", F.lower("label")
    )


def filter_unlabeled(emails: DataFrame) -> DataFrame:
    """Return the emails with a missing or unrecognized label, unchanged."""
    return emails.filter(normalize_label().isNull())


def _strip_line_ending(field: str, *later_fields: str) -> Column:
    is_last = F.coalesce(*later_fields).isNull()
    stripped = F.nullif(F.regexp_replace(field, r"\r\z", ""), F.lit(""))
    return F.when(is_last, stripped).otherwise(F.col(field)).alias(field)


def _with_position(records: DataFrame) -> DataFrame:
    file_stats = records.groupBy("file").agg(
        F.count("*").alias("n"), F.max("serial").alias("last_serial")
    )
    file_stats = materialize(
        with_running_total(file_stats, [F.col("file")], F.col("n"), "last_position")
    )
    position = F.col("last_position") - (F.col("last_serial") - F.col("serial"))
    return lookup_join(records, file_stats, "file", traffic=file_stats).withColumn(
        "position", position
    )
