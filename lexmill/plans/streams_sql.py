"""DuckDB batch queries that reproduce the final tables of :mod:`lexmill.plans.streams`."""

from lexmill.plans import mail_sql
from lexmill.plans.common_sql import (
    rank,
    spellings_cte,
    build_query,
    term_rows,
    token_rows,
)
from lexmill.plans.movies_sql import INDEX
from lexmill.plans.news_sql import DELIVERIES
from lexmill.plans.search_sql import QUERIES, QUERY_TERMS

_ENGLISH = (
    DELIVERIES,
    "english AS (FROM deliveries WHERE lang = 'en')",
    f"""held AS (SELECT DISTINCT page_id, place AS pos, term FROM (
    {term_rows("(SELECT page_id, pos AS place, text FROM english)", "page_id, place")}))""",
    "texts AS (SELECT DISTINCT article_id, text FROM english)",
)

_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at)))"

KEYWORD_DELIVERIES = build_query(
    *_ENGLISH,
    "FROM english SEMI JOIN (FROM held WHERE term = 'government') USING (page_id, pos)",
)

TERM_COUNTS = build_query(
    *_ENGLISH,
    f"SELECT term, count(*) AS n FROM ({term_rows('texts', 'article_id')}) GROUP BY term",
)

DAILY_TERM_COUNTS = build_query(
    *_ENGLISH,
    """SELECT timezone('UTC', published_at)::DATE AS day, term,
       count(DISTINCT article_id) AS n_articles
FROM english JOIN held USING (page_id, pos)
WHERE fetched_at BETWEEN published_at AND published_at + INTERVAL 48 HOUR GROUP BY ALL""",
)

KEYWORD_WINDOWS = build_query(
    *_ENGLISH,
    f"""SELECT {_HOUR} - to_hours(back) AS window_start, coalesce(source, '') AS source,
       count(*) AS n_deliveries, count(term) AS n_matching
FROM (SELECT *, unnest(range(6)) AS back FROM english)
LEFT JOIN (FROM held WHERE term = 'government') USING (page_id, pos) GROUP BY 1, 2""",
)

TOP_NAMES = build_query(
    *_ENGLISH,
    spellings_cte(f"({token_rows('texts', 'article_id', 'text')})"),
    f"SELECT {rank('', 'n DESC, term')}, term, n FROM spellings WHERE is_proper QUALIFY rank <= 10",
)

ALERTS = build_query(
    *_ENGLISH,
    QUERIES,
    QUERY_TERMS,
    """required AS (
    SELECT query_id, term, count(*) OVER (PARTITION BY query_id) AS n_required
    FROM query_terms GROUP BY query_id, term)""",
    """matches AS (
    SELECT query_id, page_id, pos FROM required JOIN held USING (term)
    GROUP BY query_id, page_id, pos, n_required HAVING count(*) = n_required)""",
    """SELECT query_id, article_id, min(fetched_at) AS first_fetched_at
FROM matches JOIN english USING (page_id, pos) GROUP BY ALL""",
)

FEED_HOURS = build_query(
    DELIVERIES,
    "delivered AS (SELECT page_id, count(*) AS n FROM deliveries GROUP BY page_id)",
    f"""SELECT {_HOUR} AS hour_start, count(*) AS n_pages, count(*) FILTER (good) AS n_good,
       count(*) FILTER (readable AND NOT good) AS n_failed,
       count(*) FILTER (NOT readable) AS n_unreadable, coalesce(sum(n), 0)::BIGINT AS n_deliveries
FROM parsed LEFT JOIN delivered USING (page_id) GROUP BY 1""",
)

PLOT_TERM_STATISTICS = build_query(
    *INDEX,
    """SELECT term, sum(n)::BIGINT AS n, df, idf FROM counts JOIN terms USING (term)
GROUP BY term, df, idf""",
)

CLASSIFIED_MAIL = build_query(
    *mail_sql.MODEL,
    "SELECT email_id, coalesce(prediction, 'ham') AS folder, spam_score, ham_score FROM scored",
)

FULL_CORPUS_MODEL = build_query(
    mail_sql.corpus(),
    mail_sql.model(mail_sql.training_query("true")),
    """SELECT label, stem, n::BIGINT AS n, log_likelihood, ln(prior) AS log_prior
FROM likelihoods JOIN classes USING (label) WHERE n > 0""",
)
