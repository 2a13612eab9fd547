"""The Porter stemmer as a Spark expression.

Implements the rules in M. F. Porter, "An algorithm for suffix stripping" (1980), without later
amendments. They run as a chain of replacements on the reversed word, so suffix matches become
prefix matches and non-matching rules fail fast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.text import is_ascii

# During stemming, a "y" that acts as a consonant is encoded as "Y".
_V = "[aeiouy]"
_C = "[^aeiouy]"

# Porter's conditions, matched against the reversed stem. Possessive quantifiers ensure linear time.
_HAS_VOWEL = f"{_C}*+{_V}"
_MEASURE_ABOVE_0 = f"{_V}*+{_C}++{_V}"
_MEASURE_ABOVE_1 = f"{_V}*+{_C}++{_V}++{_C}++{_V}"
_ONE_SHORT_SYLLABLE = f"[^aeiouywxY]{_V}{_C}++$"

# The suffix tables of steps 2, 3 and 4, in the paper's order.
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def porter_stem(word: Column) -> Column:
    """Return the stem of a lowercase ASCII word.

    Digits and underscores count as consonants, and words of up to two characters stay unchanged.
    """
    stem_sql = _regexp_replace_sql("word", f"(^|{_V})y", "$1Y")
    stem_sql = _strip_inflection(f"reverse({stem_sql})")
    stem_sql = _replace_suffix(stem_sql, STEP_2)
    stem_sql = _replace_suffix(stem_sql, STEP_3)
    stem_sql = _normalize_ending(_drop_suffix(stem_sql))
    stem_fn = F.expr(
        f"word -> if(length(word) <= 2, word, replace(reverse({stem_sql}), 'Y', 'y'))"
    )
    return F.call_function("transform", F.array(word), stem_fn)[0]


def stem_if_ascii(word: Column) -> Column:
    """Stem the word if it is all ASCII; otherwise return it unchanged."""
    return F.when(is_ascii(word), porter_stem(word)).otherwise(word)


def identity_stemmer(word: Column) -> Column:
    """Return the word unchanged. Pass this as the stemmer to disable stemming."""
    return word


def _strip_inflection(expr: str) -> str:
    """Apply step 1: handle plurals, -ed, -ing and a final y. "#" marks a removed -ed or -ing."""
    expr = _regexp_replace_sql(expr, f"^(?:{_suffix_pattern('es')}(?=ss|i)|s(?!s))", "")
    expr = _regexp_replace_sql(
        expr,
        f"^(?!{_suffix_pattern('eed')}){_suffix_pattern('ed', 'ing')}(?={_HAS_VOWEL})",
        "#",
    )
    expr = _regexp_replace_sql(
        expr, f"^{_suffix_pattern('eed')}(?={_MEASURE_ABOVE_0})", "ee"
    )
    expr = _regexp_replace_sql(
        expr, f"^#(?={_suffix_pattern('at', 'bl', 'iz')}|{_ONE_SHORT_SYLLABLE})", "e"
    )
    expr = _regexp_replace_sql(expr, r"^#(?:([^aeiouylsz])(?=\1))?", "")
    return _regexp_replace_sql(expr, f"^[yY](?={_HAS_VOWEL})", "i")


def _replace_suffix(expr: str, rules: Mapping[str, str]) -> str:
    """Apply step 2 or 3: mark the matching suffix with angle brackets, then replace it."""
    expr = _regexp_replace_sql(
        expr, f"^{_suffix_pattern(*rules)}(?={_MEASURE_ABOVE_0})", "<$0>"
    )
    for suffix, replacement in rules.items():
        expr = f"replace({expr}, '<{suffix[::-1]}>', '{replacement[::-1]}')"
    return expr


def _drop_suffix(expr: str) -> str:
    """Apply step 4: remove the suffix. The suffix -ion is removed only after s or t."""
    return _regexp_replace_sql(
        expr,
        f"^(?!{_suffix_pattern('ion')}[^st]){_suffix_pattern(*STEP_4)}(?={_MEASURE_ABOVE_1})",
        "",
    )


def _normalize_ending(expr: str) -> str:
    """Apply step 5: remove a final e and collapse a final double l."""
    expr = _regexp_replace_sql(
        expr, f"^e(?={_MEASURE_ABOVE_0})(?!{_ONE_SHORT_SYLLABLE})", ""
    )
    return _regexp_replace_sql(expr, f"^l(?=l)(?={_MEASURE_ABOVE_1})", "")


def _suffix_pattern(*suffixes: str) -> str:
    """Build a regex that finds the longest matching suffix in a reversed word.

    The atomic group prevents backtracking to a shorter suffix when the stem fails a condition.
    """
    longest_first = sorted(suffixes, key=len, reverse=True)
    return f"(?>{'|'.join(suffix[::-1] for suffix in longest_first)})"


def _regexp_replace_sql(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, r'{pattern}', '{replacement}')"
