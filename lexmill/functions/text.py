"""Text normalization and tokenization.

There are three profiles. ``entity`` preserves case for entity extraction. ``search`` lowercases.
``classify`` also removes non-ASCII characters before stemming. All three remove punctuation
instead of replacing it, so ``sci-fi`` becomes ``scifi``, and all three treat null as empty.
"""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII and Latin-1 whitespace control characters plus all Unicode separators, first as literal
# characters and then as the body of a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Java matches a list of single characters with one table lookup. Excluding the most common ones
# first skips their Unicode property checks and makes tokenization about three times as fast.
_NOT_ASCII_LETTER_OR_SPACE = f"[^{string.ascii_letters} ]"
_PUNCTUATION = rf"[{_NOT_ASCII_LETTER_OR_SPACE}&&[^\p{{L}}\p{{N}}_{SPACE_CLASS}]]"
_OTHER_SPACE = rf"[{_NOT_ASCII_LETTER_OR_SPACE}&&[{SPACE_CLASS}]]"
_NOT_ASCII_WORD_OR_SPACE = rf"[{_NOT_ASCII_LETTER_OR_SPACE}&&[^0-9_\t-\r\x1c-\x1f]]"
_NOT_ASCII = r"[^\x00-\x7f]"
_CAPITALIZED_WORD = r"^\p{Lu}\p{L}+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(f"[^{SPACE_CLASS}]")


def is_ascii(text: Column | str) -> Column:
    """Return whether the text contains only ASCII characters."""
    return F.octet_length(text) == F.length(text)


def is_capitalized_word(token: Column) -> Column:
    """Return whether the token consists of an uppercase letter followed by one or more letters."""
    return token.rlike(_CAPITALIZED_WORD)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def delete_punctuation(text: Column | str) -> Column:
    """Remove everything except Unicode letters and numbers, underscores and whitespace."""
    return F.regexp_replace(text, _PUNCTUATION, "")


def entity_text(text: Column | str) -> Column:
    """Trim whitespace, then remove punctuation."""
    return delete_punctuation(strip(null_to_empty(text)))


def search_text(text: Column | str) -> Column:
    """Lowercase, trim whitespace, then remove punctuation."""
    return entity_text(F.lower(text))


def classify_text(text: Column | str, line_feed: str = "") -> Column:
    """Replace newlines, remove punctuation, lowercase, trim, then remove non-ASCII characters.

    With the default ``line_feed``, words separated only by a newline are concatenated.
    """
    cleaned = strip(F.lower(delete_punctuation(_replace_newlines(text, line_feed))))
    return F.regexp_replace(cleaned, _NOT_ASCII, "")


def entity_tokens(text: Column | str) -> Column:
    """Return the tokens of :func:`entity_text`, in order."""
    return _split(delete_punctuation(null_to_empty(text)))


def search_tokens(text: Column | str) -> Column:
    """Return the tokens of :func:`search_text`, in order."""
    return entity_tokens(F.lower(text))


def classify_tokens(text: Column | str, line_feed: str = "") -> Column:
    """Return the tokens of :func:`classify_text`, in order.

    Punctuation and non-ASCII characters are removed in a single pass.
    """
    lowercased = F.lower(_replace_newlines(text, line_feed))
    return _split(F.regexp_replace(lowercased, _NOT_ASCII_WORD_OR_SPACE, ""))


def is_one_of(expression: str, words: Collection[str]) -> Column:
    """Return whether a column or SQL expression exactly matches one of the words."""
    return F.expr(_in_list_sql(expression, words))


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    predicate = F.expr(f"token -> NOT ({_in_list_sql('token', stop_words)})")
    return F.call_function("filter", tokens, predicate)


def search_terms(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the terms used for indexing and querying: search tokens with stop words removed."""
    return remove_stop_words(search_tokens(text), stop_words)


def _in_list_sql(expression: str, words: Collection[str]) -> str:
    """Build a SQL IN predicate, which needs one JVM call whereas ``isin`` needs several per word.

    Words are encoded as hex literals to avoid escaping quotes and backslashes.
    """
    literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in sorted(words))
    return f"{expression} IN ({literals})" if words else "false"


def _replace_newlines(text: Column | str, line_feed: str) -> Column:
    return F.replace(null_to_empty(text), F.lit("\n"), F.lit(line_feed))


def _split(text: Column) -> Column:
    """Split on whitespace. Splitting on a literal space bypasses the regex engine."""
    return F.array_remove(F.split(F.regexp_replace(text, _OTHER_SPACE, " "), " "), "")
