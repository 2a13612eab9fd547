"""DuckDB reference queries that reproduce the results of :mod:`lexmill.plans.stages` exactly."""

from lexmill.plans.common_sql import rank, build_query, term_rows, tokenize
from lexmill.plans.mail_sql import HELD_OUT, MODEL, REPORT
from lexmill.plans.movies_sql import INDEX, PLOTS, TITLES
from lexmill.plans.search_sql import HITS, SCORING, TITLE

DOCUMENT_TERMS = build_query(
    f"""lists AS (
    SELECT doc_id, list(term ORDER BY pos) AS listed FROM ({term_rows("documents", "doc_id")})
    GROUP BY doc_id)""",
    f"""SELECT doc_id, coalesce(listed, []) AS terms,
       (len({tokenize("lower(text)")}) - len(terms))::INT AS n_removed
FROM documents LEFT JOIN lists USING (doc_id)""",
)

MOVIE_COUNT = build_query(PLOTS, "SELECT count(*) AS n_movies FROM movies")

MOVIE_LENGTHS = build_query(*INDEX, "SELECT movie_id, n_terms FROM norms")

MOVIE_TERM_COUNTS = build_query(*INDEX, "FROM counts")

TERM_FREQUENCIES = build_query(*INDEX, "SELECT movie_id, term, tf FROM postings")

DOCUMENT_FREQUENCIES = build_query(*INDEX, "SELECT term, df FROM terms")

TERM_WEIGHTS = build_query(*INDEX, "SELECT movie_id, term, weight FROM postings")

TOP_PLOT_TERMS = build_query(
    *INDEX,
    f"""SELECT {rank("", "count(*) DESC, term")}, term, count(*) AS n FROM occurrences
GROUP BY term QUALIFY rank <= 10""",
)

DOT_PRODUCTS = build_query(
    *SCORING, "SELECT query_id, movie_id, n_shared, dot FROM dots"
)

UNTITLED_HITS = build_query(*SCORING, HITS, "FROM hits")

DISPLAY_TITLES = build_query(
    PLOTS,
    TITLES,
    f"SELECT movie_id, {TITLE} FROM movies LEFT JOIN titles USING (movie_id)",
)

CLASS_SIZES = build_query(
    *MODEL, "SELECT label, n_emails::BIGINT AS n_emails FROM classes"
)

CLASS_STEM_COUNTS = build_query(
    *MODEL, "SELECT label, stem, n::BIGINT AS n FROM counts"
)

CLASS_STEM_TOTALS = build_query(
    *MODEL, "SELECT label, n_stems::BIGINT AS n_stems FROM classes"
)

VOCABULARY = build_query(*MODEL, "SELECT DISTINCT stem FROM counts")

HELD_OUT_LIKELIHOODS = build_query(
    *MODEL,
    f"""SELECT label, stem, n::BIGINT AS n, log_likelihood FROM likelihoods
WHERE stem IN (SELECT stem FROM features WHERE email_id IN (SELECT email_id FROM {HELD_OUT}))""",
)

HELD_OUT_SCORES = build_query(
    *MODEL,
    f"""FROM (SELECT email_id, unnest(['spam', 'ham']) AS label,
             unnest([spam_score, ham_score]) AS score
      FROM {HELD_OUT})
WHERE score IS NOT NULL""",
)

CONFUSION_MATRIX = f"SELECT tp, fp, tn, fn FROM ({REPORT})"

METRICS = f'SELECT accuracy, "precision", recall, f1 FROM ({REPORT})'
