"""A part-of-speech tagger that is trained, stored and applied as tables.

This is a back-off model. Each token generates patterns of increasing specificity: a default that
matches any token, its word shape, its suffixes, and finally its exact spelling combined with
whether it starts the sentence. The token gets the tag of the most specific pattern seen in
training. Context rules then correct words whose tag depends on the previous word, such as a noun
that becomes a verb after "to".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import null_to_empty
from lexmill.relational.joins import lookup_join
from lexmill.storage.scratch import materialize
from lexmill.storage.store import TableStore

PROPER_NOUN = "NNP"

MAX_SUFFIX_LENGTH = 4

# Minimum support, to filter out noise: the number of distinct words for a suffix pattern, and the
# gain in correctly tagged occurrences over the initial tag for a context rule.
MIN_SUFFIX_WORDS = 3
MIN_CONTEXT_GAIN = 2

_FORM_KEYS = ["term", "opens"]
_CONTEXT_KEYS = ["term", "cue"]
_FIRST_SUFFIX_LEVEL = 2
_FIRST_WORD_LEVEL = _FIRST_SUFFIX_LEVEL + MAX_SUFFIX_LENGTH


def explode_tagged_tokens(sentences: DataFrame) -> DataFrame:
    """Return ``(sentence_id, pos, term, tag, before)`` for each non-null token in tagged sentences."""
    index = F.col("index")
    return (
        sentences.select(
            "sentence_id", "tokens", F.posexplode("tokens").alias("index", "element")
        )
        .filter(F.col("element.token").isNotNull())
        .select(
            "sentence_id",
            (index + 1).alias("pos"),
            F.col("element.token").alias("term"),
            "element.tag",
            F.get("tokens", index - 1)["token"].alias("before"),
        )
    )


def filter_by_tag(
    tokens: DataFrame, tag: str = PROPER_NOUN, column: str = "tag"
) -> DataFrame:
    """Return the tokens whose ``column`` equals ``tag``. Works with the output of any tagger."""
    return tokens.filter(F.col(column) == tag)


@dataclass(frozen=True)
class Tagger:
    """A back-off tagger with context rules.

    ``patterns`` has columns ``(level, pattern, guess)``; ``contexts`` has ``(term, cue, correction)``.
    """

    patterns: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, tokens: DataFrame) -> Tagger:
        """Train on rows of ``term``, ``tag`` and ``before``, ignoring rows with a null tag."""
        counts = materialize(
            _with_context(tokens.filter(F.col("tag").isNotNull()))
            .groupBy(*_FORM_KEYS, "cue", "tag")
            .agg(F.count("*").alias("n"))
        )
        patterns = materialize(_learn_patterns(counts))
        return cls(
            patterns,
            materialize(_learn_context_rules(_with_initial_tag(counts, patterns))),
        )

    @classmethod
    def load(cls, store: TableStore) -> Tagger:
        """Load a tagger from ``store``."""
        return cls(store.read("patterns"), store.read("contexts"))

    def save(self, store: TableStore) -> Tagger:
        """Overwrite the tagger in ``store`` and return the saved copy."""
        store.replace(patterns=self.patterns, contexts=self.contexts)
        return self.load(store)

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Add a ``predicted`` tag to rows of ``term`` and ``before`` (null at sentence start)."""
        initial_tags = _with_initial_tag(_with_context(tokens), self.patterns)
        with_corrections = lookup_join(
            initial_tags, self.contexts, _CONTEXT_KEYS, "left"
        )
        predicted = F.coalesce("correction", "guess")
        return with_corrections.select(*tokens.columns, predicted.alias("predicted"))


def _with_context(tokens: DataFrame) -> DataFrame:
    return tokens.withColumns(
        {"opens": F.isnull("before"), "cue": F.lower(null_to_empty("before"))}
    )


def _generate_patterns() -> Column:
    """Generate a word form's ``(level, pattern)`` rows, from most general to most specific."""
    term, lower_term = F.col("term"), F.lower("term")
    position_marker = F.when(F.col("opens"), "^").otherwise("-")
    shape = (
        F.when(term.rlike(r"^\p{N}"), "9")
        .when(term.rlike(r"^\p{Lu}\P{Ll}+\z"), "A")
        .when(term.rlike(r"^\p{Lu}"), F.concat(F.lit("C"), position_marker))
        .otherwise("a")
    )
    suffixes = [
        F.concat(shape, F.right(lower_term, F.lit(n)))
        for n in range(1, MAX_SUFFIX_LENGTH + 1)
    ]
    # Capitalization marks a different word mid-sentence, but is ambiguous at the start.
    normalized_term = F.concat(F.when(shape == "C-", "C").otherwise("a"), lower_term)
    patterns = F.array(
        F.lit(""),
        shape,
        *suffixes,
        normalized_term,
        term,
        F.concat(position_marker, term),
    )
    return F.posexplode(patterns).alias("level", "pattern")


def _learn_patterns(counts: DataFrame) -> DataFrame:
    """Return the most likely tag for each pattern.

    General patterns apply to unseen words, which resemble rare words more than frequent ones. At
    those levels each word therefore gets one vote, for its most common tag, regardless of frequency.
    """
    most_common = F.min(F.struct((-F.col("n")).alias("negated"), "tag"))
    forms = (
        counts.groupBy(*_FORM_KEYS, "tag")
        .agg(F.sum("n").alias("n"))
        .groupBy(*_FORM_KEYS)
        .agg(most_common["tag"].alias("tag"), F.max("n").alias("n"))
    )
    level, votes = F.col("level"), F.col("votes")
    is_suffix = level.between(_FIRST_SUFFIX_LEVEL, _FIRST_WORD_LEVEL - 1)
    return (
        forms.select("tag", "n", _generate_patterns())
        .groupBy("level", "pattern", "tag")
        .agg(
            F.sum(F.when(level < _FIRST_WORD_LEVEL, 1).otherwise(F.col("n"))).alias(
                "votes"
            )
        )
        .groupBy("level", "pattern")
        .agg(
            F.min(F.struct(-votes, "tag"))["tag"].alias("guess"),
            F.sum(votes).alias("votes"),
        )
        .filter(~is_suffix | (votes >= MIN_SUFFIX_WORDS))
        .drop("votes")
    )


def _learn_context_rules(tagged_counts: DataFrame) -> DataFrame:
    n = F.col("n")
    gain = F.max(n) - F.sum(F.when(F.col("tag") == F.col("guess"), n).otherwise(0))
    return (
        tagged_counts.groupBy(*_CONTEXT_KEYS)
        .agg(F.min(F.struct(-n, "tag"))["tag"].alias("correction"), gain.alias("gain"))
        .filter(F.col("gain") >= MIN_CONTEXT_GAIN)
        .drop("gain")
    )


def _with_initial_tag(tokens: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match the patterns once per distinct word form and join the result back to the tokens."""
    forms = tokens.groupBy(*_FORM_KEYS).agg(F.count("*").alias("n"))
    matches = lookup_join(
        materialize(forms).select("*", _generate_patterns()),
        patterns,
        ["level", "pattern"],
    )
    initial_tags = materialize(
        matches.groupBy(*_FORM_KEYS, "n").agg(F.max_by("guess", "level").alias("guess"))
    )
    return lookup_join(
        tokens, initial_tags.drop("n"), _FORM_KEYS, "left", traffic=initial_tags
    )
