"""Homomorphic fingerprints over paragraph multisets, where addition corresponds to union.

Each paragraph is hashed to a vector of signed 16-bit values, and a fingerprint is the sum of those
vectors modulo ``2 ** 32`` (based on Bellare and Micciancio, 1997). Paragraph order therefore does
not matter, edits only rehash the changed paragraphs, and a corpus can be aggregated in any order.

The 32-bit lanes are wider than the values added to them, so unrelated paragraphs produce nearly
orthogonal vectors whose sums almost never overflow. The cosine of two fingerprints therefore also
estimates paragraph overlap. Fingerprints detect accidental changes, not deliberate tampering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
LINE_BREAK = r"\r\n?|\n"

_MODULUS = 2**32
_VALUE_BITS = 16


def fingerprint(text: Column, separator: str = LINE_BREAK) -> Column:
    """Split ``text`` on the ``separator`` regex and fingerprint its non-empty paragraphs.

    Duplicate paragraphs count once per occurrence. Null and empty texts return all zeros.
    """

    def add_digest(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda total, i: total
            + F.shiftright(F.xxhash64(i, digest), 64 - _VALUE_BITS),
        )

    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.transform(
        F.aggregate(digests, F.array_repeat(_to_long(F.lit(0)), LANES), add_digest),
        _wrap_int32,
    )


def with_fingerprint(docs: DataFrame, separator: str = LINE_BREAK) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``.

    Rows are processed independently. Duplicate rows and all other columns, including nulls, are
    preserved.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), separator))


def add_fingerprint(base: Column, delta: Column) -> Column:
    """Return the ``base`` fingerprint after adding paragraphs with fingerprint ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_int32(_to_long(a) + b))


def subtract_fingerprint(base: Column, delta: Column) -> Column:
    """Return the ``base`` fingerprint after removing paragraphs with fingerprint ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_int32(_to_long(a) - b))


def sum_fingerprints(fingerprints: Column) -> Column:
    """Aggregate the fingerprints of a group, such as a source or corpus, into one fingerprint."""
    sums = [F.sum(fingerprints[lane].cast("decimal(20)")) for lane in range(LANES)]
    return F.transform(
        F.array(*sums), lambda total: _wrap_int32(F.coalesce(total, F.lit(0)))
    )


def estimate_similarity(a: Column, b: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is in ``[0, 1]``, with a standard error of at most ``LANES ** -0.5``. Equal
    fingerprints score 1, and an empty text scores 0 against any non-empty text.
    """

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda u, v: u.cast("double") * v)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))
    return F.when(a == b, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def as_hex(fingerprints: Column) -> Column:
    """Format a fingerprint as a string of eight hexadecimal digits per lane."""
    digits = F.transform(
        fingerprints, lambda lane: F.substring(F.hex(lane + 2 * _MODULUS), -8, 8)
    )
    return F.array_join(digits, "")


def _to_long(lane: Column) -> Column:
    return lane.cast("long")


def _wrap_int32(total: Column) -> Column:
    """Reduce a sum modulo ``2 ** 32`` to a signed 32-bit integer."""
    return (F.pmod(total + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")
