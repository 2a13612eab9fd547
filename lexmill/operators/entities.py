"""Classify named entities as person, place or organization using features learned from the corpus.

Seed labels come from a gazetteer, or from a title or head word in the name. A *cue* is a feature
(an adjacent word or the name's suffix) that is significantly associated with the seed labels under
a chi-square test. The remaining names are classified by Naive Bayes over their cues.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import stable_sum, total
from lexmill.functions.text import strip
from lexmill.relational.joins import lookup_join, with_merge_hint
from lexmill.storage.scratch import materialize, materialize_as_table

# English titles and head words that determine a name's entity type.
HEAD_WORDS = {
    "organization": "academy agency association bank club college committee company corporation"
    " council department foundation guild inc institute league ltd ministry party press society"
    " union university",
    "place": "avenue bay bridge castle city county forest harbour hill island lake lane mount"
    " mountain park port river road sea square street town valley village",
    "person": "aunt captain colonel doctor dr king lady lord madame miss mr mrs ms prince princess"
    " professor queen sir uncle",
}
TYPES = list(HEAD_WORDS)

# Chi-square critical value for p = 0.05 with two degrees of freedom.
_SIGNIFICANCE_THRESHOLD = 6.0
# Pseudocount that smooths a cue's counts towards the overall type distribution.
_SMOOTHING = 3.0


def gazetteer_types(entries: DataFrame) -> DataFrame:
    """Return ``(name, listed)``: each name's most frequent type in a ``(name, label)`` gazetteer."""
    entries = entries.select(
        strip("name").alias("name"), F.lower(strip("label")).alias("label")
    )
    valid_entries = entries.filter(
        F.col("name").isNotNull() & F.col("label").isin(TYPES)
    )
    return valid_entries.groupBy("name").agg(
        F.mode("label", deterministic=True).alias("listed")
    )


def classify_entities(
    mentions: DataFrame, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Return ``(entity, entity_type, evidence, confidence)`` for every name.

    ``mentions`` comes from :func:`lexmill.operators.names.merge_adjacent_mentions`, plus each
    book's ``shelf``; context cues are learned per shelf. ``evidence`` is the source of the type:
    ``list`` (gazetteer), ``name`` (head word), ``context`` (cues), or ``default`` (the most
    frequent type, used when a name has no cues).
    """
    features = materialize_as_table(
        mentions.select("name", F.explode(_mention_features()).alias("cue")).distinct()
    )
    names = features.groupBy("name").agg(F.count("*").alias("n"))
    if gazetteer is None:
        names = names.withColumn("listed", F.lit(None).cast("string"))
    else:
        names = names.join(with_merge_hint(gazetteer), "name", "left")
    head_word_labels = [F.when(_has_head_word(label), label) for label in TYPES]
    names = materialize(
        names.withColumn("known", F.coalesce("listed", *head_word_labels))
    )

    seed_labels = names.filter("known IS NOT NULL").select("name", "known")
    cues = _learn_cues(lookup_join(features, seed_labels, "name", traffic=names))
    sums = [stable_sum(F.col(label)).alias(label) for label in TYPES]
    cue_scores = lookup_join(features, cues, "cue").groupBy("name").agg(*sums)
    label_counts = seed_labels.agg(*_type_counts()).first()
    scores = [
        F.zeroifnull(label) + math.log(label_counts[label] + 1) for label in TYPES
    ]
    # Ties go to the last type, so names default to "person" when there is no evidence at all.
    best = F.array_max(
        F.array(*[F.array(score, F.lit(i)) for i, score in enumerate(scores)])
    )
    is_known = F.col("known").isNotNull()
    confidence = 1 / sum(F.exp(score - best[0]) for score in scores)
    return names.join(with_merge_hint(cue_scores), "name", "left").select(
        F.col("name").alias("entity"),
        F.coalesce("known", F.lit(TYPES)[best[1].cast("int")]).alias("entity_type"),
        F.when(F.col("listed").isNotNull(), "list")
        .when(is_known, "name")
        .when(F.col(TYPES[0]).isNotNull(), "context")
        .otherwise("default")
        .alias("evidence"),
        F.when(is_known, 1.0).otherwise(confidence).alias("confidence"),
    )


def with_frequencies(entities: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add the mention count ``n`` and ``n_books``, dropping entities absent from ``mentions``."""
    frequencies = (
        mentions.groupBy(F.col("name").alias("entity"), "book_id")
        .agg(F.count("*").alias("n"))
        .groupBy("entity")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_books"))
    )
    return entities.join(with_merge_hint(frequencies), "entity")


def _mention_features() -> Column:
    """Return a mention's candidate cues: its adjacent words and the name's suffix."""
    sides = ("before", "after")
    neighbours = [
        F.concat("shelf", F.lit(f" {side} "), F.lower(side)) for side in sides
    ]
    suffix = F.concat(F.lit("ending "), F.substring("name", -3, 3))
    return F.array_compact(F.array(*neighbours, suffix))


def _has_head_word(label: str) -> Column:
    return F.arrays_overlap(
        F.split(F.lower("name"), " "), F.split(F.lit(HEAD_WORDS[label]), " ")
    )


def _type_counts() -> list[Column]:
    return [F.count_if(F.col("known") == label).alias(label) for label in TYPES]


def _learn_cues(seed_features: DataFrame) -> DataFrame:
    """Return each statistically significant ``cue`` with its log lift for every entity type."""
    counts = materialize(
        seed_features.groupBy("cue").agg(F.count("*").alias("n"), *_type_counts())
    )
    totals = counts.agg(*[total(label) + 1 for label in TYPES]).first()
    priors = {label: count / sum(totals) for label, count in zip(TYPES, totals)}
    n = F.col("n")
    chi_square = sum(
        (F.col(label) - n * prior) ** 2 / (n * prior) for label, prior in priors.items()
    )
    log_lifts = [
        F.log((F.col(label) / prior + _SMOOTHING) / (n + _SMOOTHING)).alias(label)
        for label, prior in priors.items()
    ]
    return materialize(
        counts.filter(chi_square >= _SIGNIFICANCE_THRESHOLD).select("cue", *log_lifts)
    )
