"""DuckDB reference queries for the exact results of :mod:`lexmill.plans.movies`."""

from lexmill.plans.common_sql import (
    bucket,
    rank,
    build_query,
    strip,
    term_rows,
    tokenize,
)

PLOTS = f"""plots AS (
    SELECT line_no, line, nullif(regexp_extract(stripped, '^[0-9]+'), '') AS movie_id,
           {strip("regexp_replace(stripped, '^[0-9]+', '')")} AS summary
    FROM (SELECT *, {strip("line")} AS stripped FROM plot_lines)),
movies AS (
    SELECT movie_id, coalesce(string_agg(nullif(summary, ''), ' ' ORDER BY line_no), '') AS text,
           count(*) AS n_lines
    FROM plots WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

TITLES = """title_fields AS (
    SELECT line_no, line, string_split(line, chr(9)) AS fields, nullif(fields[1], '') AS movie_id
    FROM title_lines),
titles AS (
    SELECT movie_id, nullif(fields[3], '') AS title, nullif(fields[6], '') AS genre, line_no
    FROM title_fields WHERE movie_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id))"""

OCCURRENCES = f"occurrences AS ({term_rows('movies', 'movie_id')})"

# TF-IDF index CTEs. The enclosing query must define "movies" and "occurrences".
WEIGHTS = """counts AS (SELECT movie_id, term, count(*) AS n FROM occurrences GROUP BY ALL),
terms AS (
    SELECT term, count(*) AS df, ln((SELECT count(*) FROM movies) / count(*)) AS idf
    FROM counts GROUP BY term),
postings AS (
    SELECT movie_id, term, n, n / sum(n) OVER (PARTITION BY movie_id) AS tf, tf * idf AS weight
    FROM counts JOIN terms USING (term)),
norms AS (
    SELECT movie_id, coalesce(sum(n), 0)::BIGINT AS n_terms, count(n) AS n_distinct,
           sqrt(sum(weight * weight)) AS norm
    FROM movies LEFT JOIN postings USING (movie_id) GROUP BY movie_id)"""

INDEX = (PLOTS, OCCURRENCES, WEIGHTS)

_RELATED = """units AS (
    SELECT movie_id, term, weight / norm AS unit FROM postings JOIN norms USING (movie_id)
    WHERE norm > 0),
related AS (
    SELECT a.movie_id, b.movie_id AS other_id, sum(a.unit * b.unit) AS score
    FROM units a JOIN units b ON a.term = b.term AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING round(score, 6) >= 0.2)"""

MOVIES = build_query(PLOTS, "FROM movies")

LATEST_TITLES = build_query(TITLES, "SELECT movie_id, title, line_no FROM titles")

MOVIE_TERMS = build_query(
    PLOTS,
    OCCURRENCES,
    "lists AS (SELECT movie_id, list(term ORDER BY pos) AS listed FROM occurrences GROUP BY ALL)",
    f"""SELECT movie_id, coalesce(listed, []) AS terms, len({tokenize("lower(text)")}) AS n_tokens,
       len(terms) AS n_terms
FROM movies LEFT JOIN lists USING (movie_id)""",
)

CORPUS_STATISTICS = build_query(
    *INDEX,
    """SELECT count(*) AS n_movies, count(*) FILTER (n_terms = 0) AS n_termless,
       coalesce(sum(n_terms), 0)::BIGINT AS n_terms, (SELECT count(*) FROM terms) AS vocab_size,
       (SELECT count(*) FROM counts) AS n_postings, coalesce(max(n_terms), 0) AS max_terms
FROM norms""",
)

TERM_STATISTICS = build_query(*INDEX, "FROM terms")

NORMS = build_query(*INDEX, "FROM norms")

KEYWORDS = build_query(
    *INDEX,
    f"""SELECT movie_id, {rank("movie_id", "round(weight, 6) DESC, term")}, term, weight
FROM postings QUALIFY rank <= 10""",
)

RELATED_PAIRS = build_query(*INDEX, _RELATED, "FROM related WHERE movie_id < other_id")

NEAREST_NEIGHBORS = build_query(
    *INDEX,
    _RELATED,
    f"""SELECT movie_id, {rank("movie_id", "round(score, 6) DESC, other_id")}, other_id, score
FROM related QUALIFY rank <= 10""",
)

PREDICTED_GENRES = build_query(
    PLOTS,
    OCCURRENCES,
    TITLES,
    f"""catalogue AS (
    SELECT movie_id, genre, genre IS NOT NULL AND {bucket("movie_id")} < 80 AS trains
    FROM movies LEFT JOIN titles USING (movie_id))""",
    """counts AS (
    SELECT genre AS label, term, count(*) AS n
    FROM occurrences JOIN catalogue USING (movie_id) WHERE trains GROUP BY ALL)""",
    """classes AS (
    SELECT genre AS label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
           (SELECT coalesce(sum(n), 0) FROM counts WHERE counts.label = genre)
               + (SELECT count(DISTINCT term) FROM counts) AS divisor
    FROM catalogue WHERE trains GROUP BY genre)""",
    """scores AS (
    SELECT movie_id, genre, label AS predicted,
           log_prior + coalesce(sum(ln((coalesce(n, 0) + 1) / divisor))
                                FILTER (term IS NOT NULL), 0) AS score
    FROM catalogue JOIN classes ON NOT trains LEFT JOIN occurrences USING (movie_id)
    LEFT JOIN counts USING (label, term) GROUP BY movie_id, genre, label, log_prior)""",
    """FROM scores
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 6) DESC, predicted) = 1""",
)
