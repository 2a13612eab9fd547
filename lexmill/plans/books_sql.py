"""DuckDB reference queries that define the exact results of :mod:`lexmill.plans.books`."""

from lexmill.plans.common_sql import (
    METRIC_COLUMNS,
    confusion_counts,
    rank,
    spellings_cte,
    build_query,
    token_rows,
)

BODY = """body AS (
    SELECT book_id, line_no, text FROM book_lines
    QUALIFY line_no > 26 AND line_no <= max(line_no) OVER (PARTITION BY book_id) - 351)"""

_MENTIONS = (
    BODY,
    f"body_tokens AS ({token_rows('body', 'book_id, line_no', 'text')})",
    spellings_cte("body_tokens"),
    "mentions AS (FROM body_tokens WHERE term IN (SELECT term FROM spellings WHERE is_proper))",
)

_PAIRS = (
    *_MENTIONS,
    "line_names AS (SELECT DISTINCT book_id, line_no, term FROM mentions)",
    """pairs AS (
    SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_lines,
           count(DISTINCT book_id) AS n_books
    FROM line_names a JOIN line_names b USING (book_id, line_no)
    WHERE a.term < b.term GROUP BY ALL)""",
)

_TAGGED = """tagged AS (
    SELECT sentence_id, pos::INT AS pos, element.token AS term, element.tag
    FROM (SELECT sentence_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS element
          FROM tagged_sentences)
    WHERE term IS NOT NULL)"""

BODY_LINES = build_query(BODY, "FROM body")

SPELLINGS = build_query(*_MENTIONS, "FROM spellings")

MENTIONS = build_query(
    *_MENTIONS, "SELECT book_id, line_no, pos::INT AS pos, term FROM mentions"
)

TOP_PROPER_NOUNS = build_query(
    *_MENTIONS,
    f"SELECT {rank('', 'n DESC, term')}, term, n FROM spellings WHERE is_proper QUALIFY rank <= 10",
)

NAME_FREQUENCIES = build_query(
    *_MENTIONS,
    """SELECT term, count(*) AS n, count(DISTINCT book_id) AS n_books,
       row_number() OVER (ORDER BY count(*) DESC, term) AS rank
FROM mentions GROUP BY term""",
)

TOP_NAMES_PER_BOOK = build_query(
    *_MENTIONS,
    f"""SELECT book_id, {rank("book_id", "count(*) DESC, term")}, term, count(*) AS n,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM mentions GROUP BY book_id, term QUALIFY rank <= 10""",
)

FULL_NAMES = build_query(
    *_MENTIONS,
    """runs AS (
    SELECT book_id, string_agg(term, ' ' ORDER BY pos) AS name, count(*)::INT AS n_words
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY book_id, line_no ORDER BY pos) AS run
          FROM mentions)
    GROUP BY book_id, line_no, run)""",
    """SELECT name, n_words, count(*) AS n, count(DISTINCT book_id) AS n_books
FROM runs WHERE n_words > 1 GROUP BY ALL""",
)

NAME_PAIRS = build_query(*_PAIRS, "FROM pairs")

NAME_GROUPS = build_query(
    *_PAIRS,
    """links AS (
    SELECT term_a AS a, term_b AS b FROM pairs WHERE n_lines >= 2
    UNION ALL SELECT term_b, term_a FROM pairs WHERE n_lines >= 2)""",
    """reached(origin, term) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN links ON a = term WHERE b > origin)""",
    """SELECT term, group_term, count(*) OVER (PARTITION BY group_term) AS group_size
FROM (SELECT term, min(origin) AS group_term FROM reached GROUP BY term)""",
)

TAGGED_PROPER_NOUNS = build_query(
    _TAGGED, "SELECT sentence_id, pos, term FROM tagged WHERE tag = 'NNP'"
)

RULE_METRICS = build_query(
    _TAGGED,
    spellings_cte("tagged"),
    f"""counted AS (
    SELECT {confusion_counts("tag = 'NNP'", "is_proper")} FROM tagged JOIN spellings USING (term))""",
    f"SELECT * EXCLUDE (accuracy) FROM (SELECT *, {METRIC_COLUMNS} FROM counted)",
)
