"""DuckDB reference queries that reproduce the results of :mod:`lexmill.plans.search` exactly."""

from lexmill.operators.search import MISSING_TITLE
from lexmill.plans.books_sql import BODY
from lexmill.plans.common_sql import rank, build_query, stems_cte, strip, term_rows
from lexmill.plans.movies_sql import INDEX, OCCURRENCES, PLOTS, TITLES, WEIGHTS

QUERIES = f"""queries AS (
    SELECT query_id, text, CASE WHEN contains(text, ' ') THEN 'cosine' ELSE 'term' END AS mode
    FROM (SELECT query_id, {strip("lower(coalesce(query, ''))")} AS text FROM search_queries))"""

QUERY_TERMS = f"query_terms AS ({term_rows('queries', 'query_id')})"

QUERY_COSINES = """query_counts AS (
    SELECT query_id, term, count(*) / sum(count(*)) OVER (PARTITION BY query_id) AS tf
    FROM query_terms GROUP BY query_id, term),
vectors AS (
    SELECT query_id, term, tf, tf * idf AS weight,
           sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY query_id)) AS query_norm
    FROM query_counts JOIN terms USING (term)),
dots AS (
    SELECT query_id, movie_id, query_norm, count(*) AS n_shared, sum(v.weight * p.weight) AS dot
    FROM vectors v JOIN postings p USING (term) GROUP BY ALL),
cosines AS (
    SELECT query_id, movie_id, n_shared, dot, dot / (norm * query_norm) AS score
    FROM dots JOIN norms USING (movie_id) WHERE norm * query_norm > 0)"""

SCORING = (*INDEX, QUERIES, QUERY_TERMS, QUERY_COSINES)

_RANK = rank("query_id", "round(score, 6) DESC, movie_id")

_TOP_HITS = f"SELECT query_id, {_RANK}, movie_id, score FROM cosines QUALIFY rank <= 10"

ROUTED_SCORES = f"""lookups AS (
    SELECT query_id, min(term) AS term FROM query_terms GROUP BY query_id HAVING count(*) = 1),
routed AS (
    SELECT query_id, mode, {_RANK}, movie_id, score
    FROM (SELECT query_id, 'cosine' AS mode, movie_id, score FROM cosines
          UNION ALL SELECT query_id, 'term', movie_id, weight
          FROM lookups JOIN postings USING (term))
    JOIN queries USING (query_id, mode))"""

HITS = f"{ROUTED_SCORES},\nhits AS (FROM routed WHERE rank <= 10)"

TITLE = f"coalesce(title, '{MISSING_TITLE}' || movie_id) AS title"

TITLED_HITS = build_query(
    *SCORING,
    HITS,
    TITLES,
    f"SELECT hits.*, {TITLE} FROM hits LEFT JOIN titles USING (movie_id)",
)

POSTINGS = build_query(*INDEX, "FROM postings")

EDITED_POSTINGS = build_query(
    f"unedited AS ({build_query(PLOTS, 'SELECT movie_id, text FROM movies')})",
    """edits AS (
    FROM plot_edits WHERE movie_id IS NOT NULL AND kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC, edit_id DESC) = 1)""",
    """movies AS (
    FROM unedited ANTI JOIN edits USING (movie_id)
    UNION ALL SELECT movie_id, summary FROM edits WHERE kind = 'put')""",
    OCCURRENCES,
    WEIGHTS,
    "FROM postings",
)

COSINE_HITS = build_query(*SCORING, _TOP_HITS)

TERM_HITS = build_query(
    *INDEX,
    f"""SELECT term, {rank("term", "round(weight, 6) DESC, movie_id")}, movie_id, weight AS score
FROM postings QUALIFY rank <= 10""",
)

STEMMED_HITS = build_query(
    PLOTS,
    QUERIES,
    f"plot_words AS ({term_rows('movies', 'movie_id')})",
    f"query_words AS ({term_rows('queries', 'query_id')})",
    stems_cte("(SELECT term FROM plot_words UNION ALL SELECT term FROM query_words)"),
    "occurrences AS (SELECT movie_id, stem AS term FROM plot_words JOIN stems USING (term))",
    "query_terms AS (SELECT query_id, stem AS term FROM query_words JOIN stems USING (term))",
    WEIGHTS,
    QUERY_COSINES,
    _TOP_HITS,
)

BOOK_HITS = build_query(
    BODY,
    "movies AS (SELECT DISTINCT book_id AS movie_id FROM book_lines)",
    f"occurrences AS (SELECT book_id AS movie_id, term FROM ({term_rows('body', 'book_id')}))",
    WEIGHTS,
    QUERIES,
    QUERY_TERMS,
    QUERY_COSINES,
    f"SELECT query_id, rank, movie_id AS book_id, score FROM ({_TOP_HITS})",
)

ROUTED_QUERIES = build_query(
    QUERIES,
    QUERY_TERMS,
    """SELECT query_id, text AS query, mode,
       coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS terms
FROM queries LEFT JOIN query_terms USING (query_id) GROUP BY query_id, text, mode""",
)

QUERY_VECTORS = build_query(*SCORING, "FROM vectors")

COSINES = build_query(*SCORING, "FROM cosines")

COVERAGE = build_query(
    *SCORING,
    """asked AS (
    SELECT query_id, count(DISTINCT term)::INT AS n_terms,
           list_sort(list(DISTINCT term) FILTER (term IS NOT NULL AND df IS NULL)) AS unknown
    FROM queries LEFT JOIN query_terms USING (query_id) LEFT JOIN terms USING (term)
    GROUP BY query_id)""",
    """SELECT query_id, n_terms, coalesce(unknown, []) AS unknown_terms, count(movie_id) AS n_any,
       count(*) FILTER (n_shared = n_terms) AS n_all
FROM asked LEFT JOIN dots USING (query_id) GROUP BY query_id, n_terms, unknown""",
)
