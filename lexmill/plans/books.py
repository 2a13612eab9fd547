"""Jobs that compute name frequencies, positions and co-occurrences in a corpus of books.

They read ``book_lines``, given as a table or a directory of book files. Only each book's body is
processed: the first ``header`` lines and the last ``footer`` lines are skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.metrics import confusion_counts, ratios
from lexmill.functions.splits import SEED, TRAIN_PERCENT, is_training
from lexmill.operators import entities, graph, names, tagger
from lexmill.operators.names import FOOTER_LINES, HEADER_LINES
from lexmill.operators.tagger import PROPER_NOUN, Tagger
from lexmill.plans.job import TOP_K, Data, Job, Output
from lexmill.relational.joins import lookup_join, with_merge_hint
from lexmill.storage.scratch import materialize, materialize_as_table

MENTION_COLUMNS = ["book_id", "line_no", "pos", "term"]


def top_proper_nouns(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    k: int = TOP_K,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
    refresh: bool = False,
) -> DataFrame:
    """Return the ``k`` most frequent proper nouns, counted from the materialized mentions."""
    mentions = materialize_mentions(
        spark, data, output=output, header=header, footer=footer, refresh=refresh
    )
    return names.top_terms(names.count_terms(mentions), k)


def materialize_mentions(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
    refresh: bool = False,
) -> DataFrame:
    """Extract and save every mention of a proper noun, and return the saved rows.

    A committed table written with the same settings is reused unless ``refresh`` is set.
    """
    job = Job(spark, data, output)
    store = job.store("mentions")
    stop_words_hash = hashlib.sha256(
        "\n".join(sorted(job.stop_words)).encode()
    ).hexdigest()
    settings = {"header": header, "footer": footer, "stop_list": stop_words_hash}
    if refresh or store.facts != settings:
        with store.replacing(**settings) as write:
            write(
                "mentions",
                _extract_mentions(job, header, footer).select(*MENTION_COLUMNS),
            )
    return store.read("mentions")


def count_mention_files(
    spark: SparkSession, data: Data, *, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent tokens in the ``mentions`` file or directory (one per line)."""
    return names.top_terms(names.count_terms(Job(spark, data).table("mentions")), k)


def trim_boilerplate(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Remove the archive's header and footer lines from every book."""
    return names.trim_boilerplate(Job(spark, data).table("book_lines"), header, footer)


def tag_proper_nouns(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Count every distinct spelling in the corpus and flag the proper nouns."""
    job = Job(spark, data)
    return names.flag_proper_nouns(
        names.count_spellings(job.body(header, footer)), job.stop_words
    )


def term_counts(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Return all proper nouns ranked by frequency."""
    job = Job(spark, data)
    return names.frequency_list(
        names.names_by_book(job.body(header, footer), job.stop_words)
    )


def book_name_index(
    spark: SparkSession,
    data: Data,
    *,
    k: int = TOP_K,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Return each book's top ``k`` names, with the lines on which they first and last appear."""
    job = Job(spark, data)
    ranked = names.top_names_per_book(
        names.names_by_book(job.body(header, footer), job.stop_words), k
    )
    return ranked.select("book_id", "rank", "term", "n", "first_line", "last_line")


def multiword_names(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Count multiword names, which are spans of adjacent proper nouns."""
    return names.full_names(_extract_mentions(Job(spark, data), header, footer))


def typed_named_entities(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Classify every named entity in the corpus as a person, place or organization.

    Cues are learned from names labeled by their head word and from ``name_types``, if provided.
    The optional ``annal_lines`` input is an additional training corpus.
    """
    job = Job(spark, data)
    spans = _materialize_name_spans(job, "book_lines", header, footer)
    all_spans = spans
    if job.has_table("annal_lines"):
        all_spans = spans.unionByName(
            _materialize_name_spans(job, "annal_lines", header, footer)
        )
    labels = (
        entities.gazetteer_types(job.table("name_types"))
        if job.has_table("name_types")
        else None
    )
    return entities.with_frequencies(
        entities.classify_entities(all_spans, labels), spans
    )


def predict_held_out_entity_types(
    spark: SparkSession,
    data: Data,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Classify every entity in ``annal_lines`` using the training split of ``name_types``.

    For evaluation, ``label`` holds the gazetteer type of held-out names and is null otherwise.
    """
    job = Job(spark, data)
    spans = _materialize_name_spans(job, "annal_lines", header, footer)
    labels = entities.gazetteer_types(job.table("name_types"))
    is_train = is_training(F.col("name"), train_percent, seed)
    preds = entities.with_frequencies(
        entities.classify_entities(spans, labels.filter(is_train)), spans
    )
    return preds.join(
        with_merge_hint(labels.filter(~is_train).toDF("entity", "label")),
        "entity",
        "left",
    )


def name_cooccurrence(
    spark: SparkSession,
    data: Data,
    *,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Return every pair of names that co-occur on a line, with line and book counts."""
    return names.cooccurrence(_extract_mentions(Job(spark, data), header, footer))


def name_centrality(
    spark: SparkSession,
    data: Data,
    *,
    damping: float = graph.DAMPING,
    tolerance: float = graph.TOLERANCE,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Compute each name's weighted PageRank in the co-occurrence graph."""
    edges = _build_cooccurrence_edges(Job(spark, data), header, footer)
    return graph.page_rank(edges, damping, tolerance).withColumnRenamed("node", "term")


def name_groups(
    spark: SparkSession,
    data: Data,
    *,
    min_lines: int = 2,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Find connected components of names that co-occur on at least ``min_lines`` lines."""
    edges = _build_cooccurrence_edges(Job(spark, data), header, footer).filter(
        F.col("weight") >= min_lines
    )
    return graph.connected_components(edges).toDF("term", "group_term", "group_size")


def filter_by_tag(
    spark: SparkSession, data: Data, *, tag: str = PROPER_NOUN
) -> DataFrame:
    """Return the tokens in ``tagged_sentences`` whose tag exactly matches ``tag``."""
    tokens = tagger.explode_tagged_tokens(Job(spark, data).table("tagged_sentences"))
    return tagger.filter_by_tag(tokens, tag).select("sentence_id", "pos", "term")


def evaluate_proper_noun_rule(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the capitalization rule against the proper noun tags in ``tagged_sentences``."""
    job = Job(spark, data)
    tokens = tagger.explode_tagged_tokens(job.table("tagged_sentences"))
    spellings = materialize(
        names.flag_proper_nouns(names.count_terms(tokens), job.stop_words)
    )
    preds = lookup_join(
        tokens, spellings.select("term", "is_proper"), "term", traffic=spellings
    )
    confusion = preds.agg(
        *confusion_counts(F.col("tag") == PROPER_NOUN, F.col("is_proper"))
    )
    return confusion.select("*", *ratios("precision", "recall", "f1"))


def train_pos_tagger(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Train and save a part-of-speech tagger, then tag held-out sentences with the saved model."""
    job = Job(spark, data, output)
    tokens = tagger.explode_tagged_tokens(job.spread_table("tagged_sentences"))
    is_train = is_training(F.col("sentence_id"), train_percent, seed)
    model = Tagger.fit(tokens.filter(is_train)).save(job.store("held_out_tagger"))
    return model.tag(tokens.filter(~is_train)).select(
        "sentence_id", "pos", F.col("term").alias("token"), "tag", "predicted"
    )


def tagger_proper_nouns(
    spark: SparkSession,
    data: Data,
    *,
    output: Output = None,
    k: int = TOP_K,
    header: int = HEADER_LINES,
    footer: int = FOOTER_LINES,
) -> DataFrame:
    """Return the top ``k`` proper nouns predicted by a tagger trained on ``tagged_sentences``."""
    job = Job(spark, data, output)
    model = Tagger.fit(
        tagger.explode_tagged_tokens(job.spread_table("tagged_sentences"))
    )
    tagged = model.tag(names.positioned_tokens(job.body(header, footer, reused=True)))
    mentions = tagger.filter_by_tag(tagged, column="predicted")
    store = job.store("tagged_mentions")
    store.replace(mentions=mentions.select(*MENTION_COLUMNS))
    return names.top_terms(names.count_terms(store.read("mentions")), k)


def _extract_mentions(job: Job, header: int, footer: int) -> DataFrame:
    return names.find_mentions(job.body(header, footer, reused=True), job.stop_words)


def _materialize_name_spans(
    job: Job, table_name: str, header: int, footer: int
) -> DataFrame:
    body = names.trim_boilerplate(
        job.spread_table(table_name), header, footer, reused=True
    )
    spans = names.merge_adjacent_mentions(names.find_mentions(body, job.stop_words))
    return materialize_as_table(spans.withColumn("shelf", F.lit(table_name)))


def _build_cooccurrence_edges(job: Job, header: int, footer: int) -> DataFrame:
    return names.line_cooccurrence(_extract_mentions(job, header, footer)).toDF(
        "a", "b", "weight"
    )
