"""DuckDB SQL fragments shared by the reference queries.

The helpers return an expression or one or more common table expressions (CTEs). Use
:func:`build_query` to combine CTEs into a query.
"""

from __future__ import annotations

from lexmill.functions.stemming import STEP_2, STEP_3, STEP_4
from lexmill.functions.text import SPACE_CLASS

NOT_STOP_WORD = "NOT IN (SELECT word FROM stop_words)"

METRIC_COLUMNS = """(tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs and a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def strip(text: str) -> str:
    """Return an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$', '', 'g')"


def remove_punctuation(text: str) -> str:
    """Return an expression that keeps only letters, numbers, underscores and whitespace."""
    return rf"regexp_replace({text}, '[^\p{{L}}\p{{N}}_{SPACE_CLASS}]', '', 'g')"


def tokenize(text: str) -> str:
    """Return an expression that splits text into a list of tokens, preserving case."""
    cleaned = remove_punctuation(f"coalesce({text}, '')")
    return f"regexp_extract_all({cleaned}, '[^{SPACE_CLASS}]+')"


def token_rows(table: str, keys: str, text: str) -> str:
    """Return a SELECT of the keys, ``pos`` and ``term`` for every token in a table."""
    return f"""SELECT {keys}, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS term
    FROM (SELECT {keys}, {tokenize(text)} AS tokens FROM {table})"""


def term_rows(table: str, keys: str, text: str = "text") -> str:
    """Return :func:`token_rows` for search terms: lowercased, with stop words removed."""
    return f"SELECT * FROM ({token_rows(table, keys, f'lower({text})')}) WHERE term {NOT_STOP_WORD}"


def bucket(key: str) -> str:
    """Return an expression for a key's hash bucket in the default train/test split."""
    return f"(('0x' || left(md5('56:' || {key}), 8))::BIGINT % 100)::INT"


def confusion_counts(actual: str, predicted: str) -> str:
    """Return the confusion matrix aggregates ``tp``, ``fp``, ``tn`` and ``fn``."""
    return f"""count(*) FILTER (({actual}) AND ({predicted})) AS tp,
    count(*) FILTER (NOT ({actual}) AND ({predicted})) AS fp,
    count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS tn,
    count(*) FILTER (({actual}) AND NOT ({predicted})) AS fn"""


def rank(partition_by: str, order_by: str) -> str:
    """Return a row number column named ``rank``, which is global if ``partition_by`` is empty."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS rank"


def spellings_cte(token_table: str) -> str:
    """Return the ``spellings(term, n, n_any_case, is_proper)`` CTE for a table of tokens."""
    return rf"""spellings AS (
    SELECT term, n, (sum(n) OVER (PARTITION BY lower(term)))::BIGINT AS n_any_case,
           regexp_full_match(term, '\p{{Lu}}\p{{L}}+') AND 2 * n > n_any_case
               AND lower(term) {NOT_STOP_WORD} AS is_proper
    FROM (SELECT term, count(*) AS n FROM {token_table} GROUP BY term))"""


def stems_cte(token_table: str) -> str:
    """Return CTEs that Porter-stem a table's distinct terms, ending in ``stems(term, stem)``."""
    step_4 = dict.fromkeys(STEP_4, "")
    ends_with_cvc = "regexp_matches({}, '[^aeiouy][aeiouy][^aeiouywxY]$')".format
    steps = [
        "regexp_replace(w, '(^|[aeiouy])y', '\\1Y', 'g') AS w",
        """CASE WHEN w LIKE '%sses' OR w LIKE '%ies' THEN w[:-3]
                WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN w[:-2] ELSE w END AS w""",
        f"""w NOT LIKE '%eed' AND regexp_matches(w, '[aeiouy].*(ed|ing)$') AS was_cut,
            CASE WHEN was_cut THEN regexp_replace(w, '(ed|ing)$', '')
                 WHEN w LIKE '%eed' AND {_measure("w[:-4]")} > 0 THEN w[:-2] ELSE w END AS w""",
        f"""CASE WHEN NOT was_cut THEN w WHEN regexp_matches(w, '(at|bl|iz)$') THEN w || 'e'
                 WHEN w[-1] = w[-2] AND NOT contains('aeiouylsz', w[-1]) THEN w[:-2]
                 WHEN {_measure("w")} = 1 AND {ends_with_cvc("w")} THEN w || 'e' ELSE w END AS w""",
        "CASE WHEN regexp_matches(w, '[aeiouy].*[yY]$') THEN w[:-2] || 'i' ELSE w END AS w",
        _suffix_step(STEP_2, f"{_measure('base')} > 0"),
        _suffix_step(STEP_3, f"{_measure('base')} > 0"),
        _suffix_step(
            step_4,
            f"{_measure('base')} > 1 AND (tail <> 'ion' OR base[-1] IN ('s', 't'))",
        ),
        f"""{_measure("w[:-2]")} AS m,
            CASE WHEN w LIKE '%e' AND (m > 1 OR m = 1 AND NOT {ends_with_cvc("w[:-2]")}) THEN w[:-2]
                 ELSE w END AS w""",
        f"CASE WHEN w LIKE '%ll' AND {_measure('w')} > 1 THEN w[:-2] ELSE w END AS w",
    ]
    ctes = [f"porter_0 AS (SELECT DISTINCT term, term AS w FROM {token_table})"]
    for i, step in enumerate(steps):
        query = f"SELECT COLUMNS('^(term|w|was_cut)$') FROM (SELECT term, {step} FROM porter_{i})"
        ctes.append(f"porter_{i + 1} AS MATERIALIZED ({query})")
    ctes.append(f"""stems AS (
    SELECT term, CASE WHEN length(term) <= 2 OR strlen(term) > length(term) THEN term
                      ELSE replace(w, 'Y', 'y') END AS stem
    FROM porter_{len(steps)})""")
    return ",\n".join(ctes)


def _measure(stem: str) -> str:
    return f"len(regexp_extract_all({stem}, '[aeiouy][^aeiouy]'))"


def _suffix_step(rules: dict[str, str], condition: str) -> str:
    replacement = f"{list(rules.values())}[list_position({list(rules)}, tail)]"
    return f"""regexp_extract(w, '({"|".join(rules)})$') AS tail,
        left(w, length(w) - length(tail)) AS base,
        CASE WHEN tail <> '' AND {condition} THEN base || {replacement} ELSE w END AS w"""
