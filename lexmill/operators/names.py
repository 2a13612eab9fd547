"""Proper noun detection, frequency counts and co-occurrence for books.

A token is a proper noun if it is a capitalized word, is not a stop word, and has that casing in
more than half of the word's occurrences. The rule uses corpus-wide counts, so no model is needed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.text import entity_tokens, is_capitalized_word, is_one_of
from lexmill.relational.joins import SkewAwareLookup, lookup_join
from lexmill.relational.ranking import top_overall, top_per_group, with_rank
from lexmill.storage.scratch import materialize

# Number of archive boilerplate lines at the start and end of every book.
HEADER_LINES = 26
FOOTER_LINES = 351

# Lines with more names than this are split into tiles to distribute pair generation.
NAMES_PER_TILE = 128

LINE_KEY = ["book_id", "line_no"]


def trim_boilerplate(
    lines: DataFrame,
    header_lines: int = HEADER_LINES,
    footer_lines: int = FOOTER_LINES,
    reused: bool = False,
) -> DataFrame:
    """Remove the header and footer lines of every book, by line number.

    Finding each book's last line reads only ``book_id`` and ``line_no``. The text is shuffled only
    if that lookup is too large to broadcast. Set ``reused`` to materialize the result in that case,
    so the shuffle runs only once.
    """
    book_stats = materialize(
        lines.groupBy("book_id").agg(
            F.max("line_no").alias("last_line"), F.count("*").alias("n")
        )
    )
    last_line_lookup = SkewAwareLookup(
        book_stats.drop("n"), "book_id", traffic=book_stats
    )
    body = (
        last_line_lookup.join(lines.filter(F.col("line_no") > header_lines))
        .filter(F.col("line_no") <= F.col("last_line") - footer_lines)
        .select(*lines.columns)
    )
    return materialize(body) if reused and not last_line_lookup.fits else body


def positioned_tokens(lines: DataFrame) -> DataFrame:
    """Return each token as ``term``, with its ``pos`` and the tokens ``before`` and ``after``."""
    index = F.col("index")
    return (
        lines.withColumn("tokens", entity_tokens("text"))
        .select(
            *LINE_KEY, "tokens", F.posexplode_outer("tokens").alias("index", "term")
        )
        .filter(F.col("term").isNotNull())
        .select(
            *LINE_KEY,
            (index + 1).alias("pos"),
            "term",
            F.get("tokens", index - 1).alias("before"),
            F.get("tokens", index + 1).alias("after"),
        )
    )


def count_terms(occurrences: DataFrame) -> DataFrame:
    """Return case-sensitive ``(term, n)`` counts of tokens or mentions."""
    return occurrences.groupBy("term").agg(F.count("*").alias("n"))


def count_spellings(texts: DataFrame) -> DataFrame:
    """Tokenize the ``text`` column and return case-sensitive ``(term, n)`` counts."""
    return count_terms(texts.select(F.explode(entity_tokens("text")).alias("term")))


def flag_proper_nouns(counts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add ``n_any_case`` and ``is_proper`` to corpus-wide, case-sensitive ``(term, n)`` counts."""
    lowercase_term = F.lower("term")
    is_proper = (
        (2 * F.col("n") > F.col("n_any_case"))
        & is_capitalized_word(F.col("term"))
        & ~is_one_of("lower(term)", stop_words)
    )
    return counts.withColumn(
        "n_any_case", F.sum("n").over(Window.partitionBy(lowercase_term))
    ).withColumn("is_proper", is_proper)


def proper_nouns(counts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Filter ``(term, n)`` counts to proper nouns."""
    return flag_proper_nouns(counts, stop_words).filter("is_proper").select("term", "n")


def find_mentions(body: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the rows of :func:`positioned_tokens` that are proper nouns."""
    term_counts = flag_proper_nouns(count_spellings(body), stop_words)
    term_counts = materialize(term_counts.filter(_may_be_name()))
    names = term_counts.filter("is_proper").select("term")
    candidates = positioned_tokens(body).filter(_may_be_name())
    return lookup_join(candidates, names, "term", "semi", traffic=term_counts)


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return ``(rank, term, n)`` for the ``k`` most frequent terms."""
    return top_overall(counts, _most_frequent_first(), k).select("rank", "term", "n")


def names_by_book(body: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return ``(book_id, term, n, first_line, last_line)`` for each proper noun in each book.

    A single scan feeds both the per-book counts and proper noun detection. Tokens that cannot be
    names are only needed for detection, so they are aggregated under a null ``book_id``.
    """
    counts = materialize(
        body.select(*LINE_KEY, F.explode(entity_tokens("text")).alias("term"))
        .groupBy(F.when(_may_be_name(), F.col("book_id")).alias("book_id"), "term")
        .agg(
            F.count("*").alias("n"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    term_counts = counts.groupBy("term").agg(F.sum("n").alias("n"))
    names = materialize(proper_nouns(term_counts, stop_words).select("term"))
    return lookup_join(
        counts.filter(F.col("book_id").isNotNull()), names, "term", "semi"
    )


def frequency_list(counts_by_book: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`names_by_book` into ``(term, n, n_books, rank)``."""
    totals = counts_by_book.groupBy("term").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_books")
    )
    return with_rank(totals, _most_frequent_first())


def top_names_per_book(counts_by_book: DataFrame, k: int) -> DataFrame:
    """Return each book's ``k`` most frequent names from :func:`names_by_book`, with ``rank``."""
    return top_per_group(counts_by_book, "book_id", _most_frequent_first(), k)


def merge_adjacent_mentions(mentions: DataFrame) -> DataFrame:
    """Merge consecutive mentions on a line into ``(book_id, name, n_words, before, after)``."""
    line_window = Window.partitionBy(*LINE_KEY).orderBy("pos")
    words = F.sort_array(F.collect_list(F.struct("pos", "term")))["term"]
    return (
        mentions.withColumn("run", F.col("pos") - F.row_number().over(line_window))
        .groupBy(*LINE_KEY, "run")
        .agg(
            F.array_join(words, " ").alias("name"),
            F.count("*").cast("int").alias("n_words"),
            F.min_by("before", "pos").alias("before"),
            F.max_by("after", "pos").alias("after"),
        )
        .drop("line_no", "run")
    )


def full_names(mentions: DataFrame) -> DataFrame:
    """Return ``(name, n_words, n, n_books)`` for sequences of two or more proper nouns."""
    has_capitalized_neighbour = is_capitalized_word(
        F.col("before")
    ) | is_capitalized_word(F.col("after"))
    multiword_names = merge_adjacent_mentions(
        mentions.filter(has_capitalized_neighbour)
    ).filter(F.col("n_words") > 1)
    return _count_with_books(multiword_names, ["name", "n_words"], "n")


def cooccurrence(mentions: DataFrame) -> DataFrame:
    """Return ``(term_a, term_b, n_lines, n_books)`` for pairs of names on the same line."""
    return _count_with_books(
        _line_pairs(mentions), ["term_a", "term_b"], "n_lines", "copies"
    )


def line_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Compute :func:`cooccurrence` without ``n_books``, which saves a shuffle."""
    pairs = _line_pairs(mentions)
    return pairs.groupBy("term_a", "term_b").agg(F.sum("copies").alias("n_lines"))


def _may_be_name() -> Column:
    """Cheaply filter out most tokens: those that start with a lowercase ASCII letter."""
    return F.expr("term < 'a' OR term >= '{'")


def _line_pairs(mentions: DataFrame) -> DataFrame:
    """Return ``(book_id, term_a, term_b, copies)`` for pairs of names on the same line.

    Lines of a book with the same names are deduplicated and counted in ``copies``. Lines with many
    names are tiled and repartitioned, so no row yields more than ``NAMES_PER_TILE`` squared pairs.
    """
    n_names = F.size("names")
    name_sets = materialize(
        mentions.groupBy(*LINE_KEY)
        .agg(F.sort_array(F.collect_set("term")).alias("names"))
        .filter(n_names > 1)
        .groupBy("book_id", "names")
        .agg(F.count("*").alias("copies"))
    )
    small_sets = name_sets.filter(n_names <= NAMES_PER_TILE).select(
        "book_id", "copies", F.col("names").alias("left"), F.col("names").alias("right")
    )
    tile_size = F.lit(NAMES_PER_TILE)
    tiles = (
        name_sets.filter(n_names > NAMES_PER_TILE)
        .withColumn("i", F.explode(F.sequence(F.lit(1), n_names, tile_size)))
        .withColumn("j", F.explode(F.sequence("i", n_names, tile_size)))
        .select(
            "book_id",
            "copies",
            F.slice("names", "i", tile_size).alias("left"),
            F.slice("names", "j", tile_size).alias("right"),
        )
        .repartition(mentions.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        small_sets.unionByName(tiles)
        .withColumn("term_a", F.explode("left"))
        .withColumn("term_b", F.explode("right"))
        .filter(F.col("term_a") < F.col("term_b"))
        .drop("left", "right")
    )


def _count_with_books(
    rows: DataFrame, keys: list[str], count_col: str, weight_col: str | None = None
) -> DataFrame:
    count_expr = F.count("*") if weight_col is None else F.sum(weight_col)
    return (
        rows.groupBy(*keys, "book_id")
        .agg(count_expr.alias(count_col))
        .groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col), F.count("*").alias("n_books"))
    )


def _most_frequent_first() -> list[Column]:
    return [F.col("n").desc(), F.col("term").asc()]
