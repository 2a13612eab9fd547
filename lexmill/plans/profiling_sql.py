"""Reference queries for :mod:`lexmill.plans.profiling`, with exact baselines for its estimates."""

from lexmill.plans import mail_sql
from lexmill.plans.books_sql import BODY
from lexmill.plans.common_sql import remove_punctuation, build_query, strip, term_rows
from lexmill.plans.movies_sql import INDEX, PLOTS, TITLES

_TEXT = "coalesce(text, '')"
_CLASSIFIER_TEXT = remove_punctuation(f"replace({_TEXT}, chr(10), '')")
_IS_BLANK = f"coalesce({strip('line')}, '') = ''"

OUTCOME_COUNTS = build_query(
    BODY,
    PLOTS,
    TITLES,
    f"""checked(source, outcome) AS (
    SELECT 'book_lines', CASE WHEN book_id NOT IN (SELECT book_id FROM body) THEN 'no_body' END
    FROM (SELECT DISTINCT book_id FROM book_lines)
    UNION ALL
    SELECT 'plot_lines',
           CASE WHEN {_IS_BLANK} THEN 'blank' WHEN movie_id IS NULL THEN 'no_id'
                WHEN p.line_no > min(p.line_no) OVER (PARTITION BY movie_id) THEN 'repeated_id'
                WHEN title IS NULL THEN 'no_title' END
    FROM plots p LEFT JOIN titles USING (movie_id)
    UNION ALL
    SELECT 'title_lines',
           CASE WHEN {_IS_BLANK} THEN 'blank' WHEN movie_id IS NULL THEN 'no_id'
                WHEN len(fields) < 3 THEN 'short'
                WHEN line_no < max(line_no) OVER (PARTITION BY movie_id) THEN 'superseded' END
    FROM title_fields
    UNION ALL
    SELECT 'emails',
           CASE WHEN label IS NULL THEN 'no_label'
                WHEN lower(label) NOT IN ('spam', 'ham') THEN 'bad_label'
                WHEN {_TEXT} = '' THEN 'no_text' END
    FROM emails)""",
    "SELECT source, coalesce(outcome, 'ok') AS outcome, count(*) AS n FROM checked GROUP BY 1, 2",
)

CLEANED_TEXTS = rf"""SELECT doc_id, {remove_punctuation(strip(_TEXT))} AS entity_text,
       {remove_punctuation(strip(f"lower({_TEXT})"))} AS search_text,
       regexp_replace({strip(f"lower({_CLASSIFIER_TEXT})")}, '[^\x00-\x7f]', '', 'g') AS classify_text
FROM documents"""

BOOK_TERM_COUNTS = build_query(
    BODY,
    f"SELECT book_id, term, count(*) AS n FROM ({term_rows('body', 'book_id')}) GROUP BY ALL",
)

DOCUMENT_LENGTHS = build_query(
    *INDEX,
    f"""SELECT 'plots' AS corpus, n_terms AS length FROM norms
UNION ALL SELECT label, len(stems) FROM ({mail_sql.LABELED_STEMS})""",
)
