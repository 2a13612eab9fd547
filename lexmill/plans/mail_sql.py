"""DuckDB reference queries for the exact results of :mod:`lexmill.plans.mail`."""

from lexmill.plans.common_sql import (
    NOT_STOP_WORD,
    METRIC_COLUMNS,
    bucket,
    remove_punctuation,
    confusion_counts,
    rank,
    build_query,
    stems_cte,
    token_rows,
)

MAIL = f"""mail AS (
    SELECT email_id, text, {bucket("email_id")} AS bucket,
           CASE WHEN lower(label) IN ('spam', 'ham') THEN lower(label) END AS label
    FROM emails)"""


def corpus(
    line_feed: str = "", drop_stop_words: bool = True, stem: str = "stem"
) -> str:
    """Build the CTEs for each email's tokens (``words``) and model inputs (``features``)."""
    lowered = "lower({})".format(
        remove_punctuation(f"replace(text, chr(10), '{line_feed}')")
    )
    tokens = token_rows(
        "mail", "email_id", rf"regexp_replace({lowered}, '[^\x00-\x7f]', '', 'g')"
    )
    return f"""{MAIL},
words AS (FROM ({tokens}) {f"WHERE term {NOT_STOP_WORD}" if drop_stop_words else ""}),
{stems_cte("words")},
features AS MATERIALIZED (
    SELECT email_id, pos, {stem} AS stem FROM words JOIN stems USING (term))"""


def training_query(condition: str = "bucket < 80") -> str:
    """Build a SELECT of the training emails, each with a weight (``share``) of 1 in its class."""
    return f"""SELECT email_id, label, 1::DOUBLE AS share FROM mail
    WHERE label IS NOT NULL AND {condition}"""


def model(training_sql: str = training_query(), alpha: float = 1, tag: str = "") -> str:
    """Build CTEs ``counts``, ``classes``, ``likelihoods`` and ``scored``, suffixed with ``tag``."""
    return f"""members{tag} AS MATERIALIZED ({training_sql}),
counts{tag} AS MATERIALIZED (
    SELECT label, stem, sum(share) AS n FROM members{tag} JOIN features USING (email_id)
    GROUP BY ALL),
classes{tag} AS MATERIALIZED (
    SELECT label, n_emails, coalesce(sum(n), 0) AS n_stems, count(stem) AS n_distinct,
           (SELECT count(DISTINCT stem) FROM counts{tag}) AS vocab_size,
           n_emails / (SELECT sum(share) FROM members{tag}) AS prior
    FROM (SELECT label, sum(share) AS n_emails FROM members{tag} GROUP BY label)
    LEFT JOIN counts{tag} USING (label) GROUP BY label, n_emails),
likelihoods{tag} AS (
    SELECT label, stem, coalesce(c.n, 0) AS n,
           ln((coalesce(c.n, 0) + {alpha}) / (n_stems + {alpha} * vocab_size)) AS log_likelihood
    FROM (SELECT DISTINCT stem FROM features) JOIN classes{tag} ON vocab_size > 0
    LEFT JOIN counts{tag} c USING (label, stem)),
sums{tag} AS (
    SELECT email_id, mail.label, bucket,
           (SELECT ln(prior) FROM classes{tag} k WHERE k.label = 'spam')
               + coalesce(sum(log_likelihood) FILTER (l.label = 'spam'), 0) AS spam_score,
           (SELECT ln(prior) FROM classes{tag} k WHERE k.label = 'ham')
               + coalesce(sum(log_likelihood) FILTER (l.label = 'ham'), 0) AS ham_score
    FROM mail LEFT JOIN features USING (email_id) LEFT JOIN likelihoods{tag} l USING (stem)
    GROUP BY email_id, mail.label, bucket),
scored{tag} AS MATERIALIZED (
    SELECT *, round(spam_score - ham_score, 6) AS margin,
           CASE WHEN coalesce(margin > 0, spam_score IS NOT NULL) THEN 'spam'
                WHEN ham_score IS NOT NULL THEN 'ham' END AS prediction
    FROM sums{tag})"""


def _report_query(test_filter: str = "bucket >= 80", tag: str = "") -> str:
    """Build a single-row SELECT of all the counts, priors and metrics used by the reports."""
    return f"""SELECT (SELECT count(*) FROM members{tag}) AS n_train,
    (SELECT count(DISTINCT stem) FROM counts{tag}) AS vocab_size,
    (SELECT avg((label = 'spam')::INT) FROM members{tag}) AS spam_prior,
    (SELECT avg((label = 'ham')::INT) FROM members{tag}) AS ham_prior, *, {METRIC_COLUMNS}
FROM (SELECT count(*) AS n_test, {confusion_counts("label = 'spam'", "prediction = 'spam'")}
      FROM scored{tag} WHERE label IS NOT NULL AND {test_filter})"""


def _experiment_query(
    key: str, columns: str, trials: dict[str, tuple[str, str, float]]
) -> str:
    """Build a query with one report row per trial, given as (train filter, test filter, alpha)."""
    models, rows = [], []
    for i, (name, (train_filter, test_filter, alpha)) in enumerate(trials.items()):
        models.append(model(training_query(train_filter), alpha, f"_{i}"))
        rows.append(
            f"SELECT {name} AS {key}, {columns} FROM ({_report_query(test_filter, f'_{i}')})"
        )
    return build_query(corpus(), *models, "\nUNION ALL ".join(rows))


def _self_training_step(iteration: int) -> str:
    training_sql = f"""{training_query()} UNION ALL
    SELECT email_id, unnest(['spam', 'ham']),
           unnest([1 / (1 + exp(ham_score - spam_score)), 1 / (1 + exp(spam_score - ham_score))])
    FROM scored_{iteration - 1} WHERE label IS NULL AND margin IS NOT NULL"""
    return model(training_sql, tag=f"_{iteration}")


MODEL = (corpus(), model())

HELD_OUT = "scored WHERE label IS NOT NULL AND bucket >= 80"

_CONFUSION_COLUMNS = "tp, fp, tn, fn"

REPORT = build_query(
    *MODEL,
    f"""SELECT n_train, n_test, spam_prior, ham_prior, {_CONFUSION_COLUMNS},
       accuracy, "precision", recall, f1
FROM ({_report_query()})""",
)

LIKELIHOODS = build_query(
    *MODEL,
    """SELECT label, stem, n::BIGINT AS n, log_likelihood FROM likelihoods
WHERE stem IN (SELECT stem FROM counts)""",
)

PREDICTIONS = build_query(
    *MODEL, "SELECT email_id, spam_score, ham_score, prediction FROM scored"
)

WORD_STEMS = build_query(
    corpus(),
    """SELECT term AS word, stem, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY stem))::BIGINT AS n_stem
FROM words JOIN stems USING (term) GROUP BY term, stem""",
)

LABELED_STEMS = build_query(
    corpus(),
    """SELECT email_id, label,
       coalesce(list(stem ORDER BY pos) FILTER (stem IS NOT NULL), []) AS stems
FROM mail LEFT JOIN features USING (email_id) WHERE label IS NOT NULL GROUP BY email_id, label""",
)

SPLIT = build_query(
    MAIL,
    """SELECT email_id, label, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM mail WHERE label IS NOT NULL""",
)

CLASSES = build_query(
    *MODEL,
    """SELECT label, n_emails::BIGINT AS n_emails, n_stems::BIGINT AS n_stems, n_distinct,
       vocab_size, prior, ln(prior) AS log_prior
FROM classes""",
)

INDICATORS = build_query(
    *MODEL,
    """ratios AS (
    SELECT a.label, stem, a.log_likelihood - b.log_likelihood AS log_ratio, a.n::BIGINT AS n,
           b.n::BIGINT AS n_other
    FROM likelihoods a JOIN likelihoods b USING (stem)
    WHERE a.label <> b.label AND a.n + b.n > 0)""",
    f"""SELECT label, {rank("label", "round(log_ratio, 6) DESC, stem")}, stem, log_ratio, n, n_other
FROM ratios QUALIFY rank <= 10""",
)

ERRORS = build_query(
    *MODEL,
    f"wrong AS (FROM {HELD_OUT} AND prediction <> label)",
    """pulls AS (
    SELECT email_id, stem,
           round(sum(CASE WHEN l.label = prediction THEN 1 ELSE -1 END * log_likelihood), 6) AS pull
    FROM wrong JOIN features USING (email_id) JOIN likelihoods l USING (stem)
    WHERE margin IS NOT NULL GROUP BY email_id, stem)""",
    """SELECT email_id, CASE label WHEN 'ham' THEN 'FP' ELSE 'FN' END AS outcome,
       (SELECT count(*) FROM features f WHERE f.email_id = wrong.email_id) AS n_stems,
       (SELECT first(stem ORDER BY pull DESC, stem) FROM pulls p
        WHERE p.email_id = wrong.email_id) AS top_stem
FROM wrong""",
)

THRESHOLD_CURVE = build_query(
    *MODEL,
    f"tested AS (FROM {HELD_OUT})",
    f"""counted AS (
    SELECT threshold::INT AS threshold, {confusion_counts("label = 'spam'", "margin > threshold")}
    FROM range(-20, 21) thresholds(threshold) LEFT JOIN tested ON true
    WHERE (SELECT count(*) FROM classes) = 2 GROUP BY threshold)""",
    f"""SELECT * EXCLUDE (accuracy, f1),
       (SELECT avg((sign(s.margin - h.margin) + 1) / 2)
        FROM tested s JOIN tested h ON s.label = 'spam' AND h.label = 'ham') AS auc
FROM (SELECT *, {METRIC_COLUMNS} FROM counted)""",
)

FOLDS = _experiment_query(
    "fold",
    f'n_train, n_test, vocab_size, {_CONFUSION_COLUMNS}, accuracy, "precision", recall, f1',
    {
        str(fold): (f"bucket // 20 <> {fold}", f"bucket // 20 = {fold}", 1)
        for fold in range(5)
    },
)

SMOOTHING_SWEEP = _experiment_query(
    "alpha",
    f"{_CONFUSION_COLUMNS}, accuracy, f1",
    {
        f"{a}::DOUBLE": ("bucket < 80", "bucket >= 80", a)
        for a in (0.125, 0.25, 0.5, 1, 2, 4)
    },
)

LEARNING_CURVE = _experiment_query(
    "train_percent",
    f"n_train, vocab_size, {_CONFUSION_COLUMNS}, accuracy, f1",
    {
        str(percent): (f"bucket < {percent}", "bucket >= 80", 1)
        for percent in (10, 20, 40, 60, 80)
    },
)

PREPROCESSING_VARIANTS = "\nUNION ALL ".join(
    f"""SELECT '{variant}' AS variant, vocab_size, {_CONFUSION_COLUMNS}, accuracy, f1
FROM ({build_query(corpus_ctes, model(), _report_query())})"""
    for variant, corpus_ctes in {
        "standard": corpus(),
        "no_stemming": corpus(stem="term"),
        "keep_stop_words": corpus(drop_stop_words=False),
        "line_feed_as_space": corpus(line_feed=" "),
    }.items()
)

SELF_TRAINED_PREDICTIONS = build_query(
    corpus(),
    model(tag="_0"),
    *map(_self_training_step, range(1, 6)),
    """SELECT email_id, spam_score, ham_score, prediction FROM scored_5
WHERE label IS NULL AND margin IS NOT NULL""",
)

COMPACT_PREDICTIONS = build_query(
    MAIL,
    f"all_features AS ({build_query(corpus(), 'FROM features')})",
    f"trained AS ({training_query()})",
    """presence AS (
    SELECT stem, (count(DISTINCT email_id) FILTER (label = 'spam'))::DOUBLE AS a,
           (count(DISTINCT email_id) FILTER (label = 'ham'))::DOUBLE AS b
    FROM all_features JOIN trained USING (email_id) GROUP BY stem)""",
    """chosen AS (
    SELECT stem
    FROM (SELECT *, (SELECT count(*) FROM trained WHERE label = 'spam') - a AS c,
                 (SELECT count(*) FROM trained WHERE label = 'ham') - b AS d FROM presence)
    ORDER BY round(coalesce((a + b + c + d) * (a * d - b * c) ** 2
                            / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0), 6) DESC, stem
    LIMIT 1000)""",
    "features AS (FROM all_features SEMI JOIN chosen USING (stem))",
    model(),
    f"SELECT email_id, label, spam_score, ham_score, prediction FROM {HELD_OUT}",
)
