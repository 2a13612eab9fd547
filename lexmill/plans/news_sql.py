"""DuckDB reference queries for the exact results of :mod:`lexmill.plans.news`."""

from lexmill.plans.common_sql import rank, build_query, term_rows
from lexmill.plans.movies_sql import OCCURRENCES, WEIGHTS
from lexmill.plans.search_sql import QUERIES, QUERY_COSINES, QUERY_TERMS, ROUTED_SCORES

DELIVERIES = r"""responses AS MATERIALIZED (
    SELECT DISTINCT page_id, fetched_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS response
    FROM feed_pages),
parsed AS MATERIALIZED (
    SELECT *, response IS NOT NULL AS readable, response ->> 'status' AS status,
           CASE WHEN json_type(response, '$.articles') = 'ARRAY'
                THEN json_extract(response, '$.articles[*]') END AS elements,
           coalesce(status = 'ok' AND elements IS NOT NULL, false) AS good
    FROM responses),
deliveries AS MATERIALIZED (
    SELECT page_id, pos::INT AS pos, fetched_at, (a ->> 'article_id')::BIGINT AS article_id,
           a ->> 'lang' AS lang, a ->> 'source' AS source, a ->> 'title' AS title,
           CASE WHEN regexp_full_match(a ->> 'publishedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN timezone('UTC', try_strptime(a ->> 'publishedAt', '%Y-%m-%dT%H:%M:%SZ'))
           END AS published_at,
           a ->> 'text' AS text
    FROM (SELECT page_id, fetched_at, generate_subscripts(elements, 1) AS pos, unnest(elements) AS a
          FROM parsed WHERE good)
    WHERE article_id IS NOT NULL)"""

_LATEST = """latest AS (
    FROM deliveries QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1)"""

_ENGLISH = (
    DELIVERIES,
    _LATEST,
    """english AS (
    SELECT *, timezone('UTC', published_at)::DATE AS day FROM latest WHERE lang = 'en')""",
    f"occurrences AS ({term_rows('english', 'article_id, day')})",
)

_MATCHES = """shares AS (
    SELECT article_id, count(*) FILTER (term = 'government') / count(*) AS tf
    FROM occurrences GROUP BY article_id HAVING tf > 0),
matches AS (
    SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, article_id) AS rank
    FROM (SELECT *, tf * ln((SELECT count(*) FROM english) / count(*) OVER ()) AS score
          FROM english JOIN shares USING (article_id)))"""

SNAPSHOT = build_query(
    *_ENGLISH,
    _MATCHES,
    """SELECT rank::INT AS rank, article_id, score, source, title, published_at, text
FROM matches WHERE rank <= 100""",
)

RESULT_PAGES = build_query(
    *_ENGLISH,
    _MATCHES,
    "SELECT article_id, (rank + 99) // 100 AS page, rank, score, title FROM matches",
)

SEARCH_PAGES = build_query(
    DELIVERIES,
    _LATEST,
    "movies AS (SELECT article_id AS movie_id, title, text FROM latest WHERE lang = 'en')",
    OCCURRENCES,
    WEIGHTS,
    QUERIES,
    QUERY_TERMS,
    QUERY_COSINES,
    ROUTED_SCORES,
    """SELECT query_id, mode, movie_id AS article_id, (rank::BIGINT + 99) // 100 AS page,
       rank::BIGINT AS rank, score, title
FROM routed JOIN movies USING (movie_id)""",
)

ALL_DELIVERIES = build_query(DELIVERIES, "FROM deliveries")

PAGE_SUMMARY = build_query(
    DELIVERIES,
    """SELECT page_id, readable, json_keys(response) AS top_keys, len(top_keys)::INT AS n_keys,
       status, (response ->> 'totalResults')::BIGINT AS total_results,
       len(elements)::INT AS n_articles
FROM parsed""",
)

CURRENT_ARTICLES = build_query(
    DELIVERIES,
    _LATEST,
    """history AS (
    SELECT article_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           count(*) AS n_deliveries
    FROM deliveries GROUP BY article_id)""",
    "SELECT * EXCLUDE (page_id, pos, fetched_at) FROM latest JOIN history USING (article_id)",
)

TRENDS = build_query(
    *_ENGLISH,
    """daily AS (
    SELECT day, term, count(DISTINCT article_id) AS n FROM occurrences WHERE day IS NOT NULL
    GROUP BY ALL)""",
    """compared AS (
    SELECT today.day, today.term, today.n AS n_articles, coalesce(earlier.n, 0) AS n_before
    FROM daily today
    LEFT JOIN daily earlier ON earlier.term = today.term AND earlier.day = today.day - 1)""",
    f"""SELECT day, {rank("day", "n_articles - n_before DESC, term")}, term, n_articles, n_before
FROM compared WHERE n_articles > n_before QUALIFY rank <= 10""",
)
