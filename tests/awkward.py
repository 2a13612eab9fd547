"""Small input tables with edge cases and skew: one hot key holds about a third of each table.

All texts, messages and malformed JSON bodies are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "book_lines": {"book_id": _ID, "line_no": _ID, "text": _TEXT},
    "tagged_sentences": {
        "sentence_id": _ID,
        "tokens": pa.list_(pa.struct({"token": _TEXT, "tag": _TEXT})),
    },
    "plot_lines": {"line_no": _ID, "line": _TEXT},
    "title_lines": {"line_no": _ID, "line": _TEXT},
    "plot_edits": {
        "edit_id": _ID,
        "edited_at": _TIME,
        "movie_id": _TEXT,
        "kind": _TEXT,
        "summary": _TEXT,
    },
    "search_queries": {"query_id": _ID, "query": _TEXT},
    "stop_words": {"word": _TEXT},
    "emails": {"email_id": _ID, "label": _TEXT, "text": _TEXT},
    "feed_pages": {"page_id": _ID, "fetched_at": _TIME, "body": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT},
}

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
STOP_WORDS = "the a of and in to was don't i".split()
WORDS = (
    "government storm storms storming pony ponies relate relational cash lunch offer plan running"
    " governments sci-fi don't café 1984 a_b ½ 橋灯 𠀀𠀁 𝒜bc co\u00adop e\u0301cole being"
).split()
PROPER_NOUNS = "Mara Tobin Velden Émile Ωmega Storm MARA Mara's The X Jo".split()
SEPARATORS = [" "] * 12 + [
    "  ",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "\x85",
    ", ",
    " 🙂 ",
    "\u200b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\xa0\t",
    "???",
    "the of and",
    "橋灯 雲",
    '"quoted", back\\slash\\',
]
SPAM_CAMPAIGN_TEXT = "Win cash now, cash offer!"
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>",
    '{"status":"ok"}',
    '{"status":"ok","articles":null}',
    '{"status":"OK","articles":[{"article_id":1}]}',
    '{"Status":"ok","articles":[{"article_id":1}]}',
    '{"status":"error","articles":[{"article_id":1}]}',
    '{"status":"ok","articles":[{"article_id":1}]',
    '{"status":"ok","articles":[{"article_id":1}]} trailing',
    '{"status":"ok","articles":[]}{"status":"ok"}',
    '{"status":"ok","articles":[]},{"status":"ok"}',
    '[{"status":"ok","articles":[{"article_id":1}]}]',
    '{"status":"ok","articles":[{"article_id":1}]}],"x":[1',
    '{}],"values":[{},{"status":"ok","articles":[{"article_id":1}]}',
    "{'status':'ok','articles':[{'article_id':1}]}",
    '{"status":"ok","articles":[{"article_id":1,"text":"raw\ttab"}]}',
    ' \n{"status":"ok","articles":[null,{},{"article_id":9007199254740993}]}\n',
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01 10:00:00",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    queries = [
        *EDGE_CASE_TEXTS,
        "STORM",
        " storm\t",
        "the storm",
        "storm\tpony",
        "storm storm",
    ]
    queries += ["zzz pony", "storm\xa0storm", "sci-fi", "zzz"]
    queries += [_generate_text(rng, 3) for _ in range(12)]
    return {
        "book_lines": _generate_book_lines(rng),
        "tagged_sentences": _generate_tagged_sentences(rng),
        "plot_lines": _assign_random_line_numbers(rng, _generate_plot_lines(rng)),
        "title_lines": _assign_random_line_numbers(rng, _generate_title_lines(rng)),
        "plot_edits": _edits(rng),
        "search_queries": list(enumerate(queries, 1)),
        "stop_words": [(word,) for word in STOP_WORDS],
        "emails": _generate_emails(rng),
        "feed_pages": _generate_pages(rng),
        "documents": list(enumerate(_generate_text(rng, 12, "\n") for _ in range(60))),
    }


def write(rows_by_table: dict[str, list[tuple]], folder: Path) -> str:
    """Write the tables as Parquet files and return their folder."""
    for name, rows in rows_by_table.items():
        records = [dict(zip(SCHEMAS[name], row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_rare_word(rng: random.Random) -> str:
    syllables = rng.choices(["ba", "do", "ki", "lu", "mey"], k=rng.randint(1, 3))
    return "".join(syllables) + rng.choice(["", "s", "ting", "tation", "ly"])


def _generate_text(
    rng: random.Random, max_words: int, *extra_separators: str
) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_TEXTS)
    pools = [WORDS[:3], WORDS, PROPER_NOUNS, STOP_WORDS, None, None]
    words = [
        rng.choice(pool) if pool else _generate_rare_word(rng)
        for pool in rng.choices(pools, k=rng.randint(1, max_words))
    ]
    return "".join(
        word + rng.choice([*SEPARATORS, *extra_separators]) for word in words
    )


def _assign_random_line_numbers(rng: random.Random, lines: list) -> list[tuple]:
    return list(zip(rng.sample(range(1, 10 * len(lines)), len(lines)), lines))


def _generate_book_lines(rng: random.Random) -> list[tuple]:
    lengths = {2**40: 1200, -3: 460, 5: 377, 6: 378, 7: 20, 8: 500, 9: 440}
    lines = {
        (book_id, line_no): _generate_text(rng, 8)
        for book_id, length in lengths.items()
        for line_no in range(1, length + 1)
        if line_no == length or rng.random() < 0.95
    }
    names = [f"Crowd{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmnopqrst"]
    lines[8, 30] = " ".join(names)
    for i, (first, second) in enumerate(zip(names[:40], names[1:])):
        lines[8, 40 + i] = f"{first} and {second}"
    return [(*key, text) for key, text in lines.items()]


def _generate_tagged_sentences(rng: random.Random) -> list[tuple]:
    word_classes = [
        (WORDS, "NN"),
        (PROPER_NOUNS, "NNP"),
        (STOP_WORDS, "DT"),
        ([None], "NNP"),
    ]

    def generate_token():
        pool, tag = rng.choice(word_classes)
        tag = rng.choice([tag] * 8 + [None, "nnp", "NNPS"])
        return None if rng.random() < 0.03 else {"token": rng.choice(pool), "tag": tag}

    sentences = [
        [generate_token() for _ in range(rng.randint(0, 9))] for _ in range(80)
    ]
    return list(enumerate([None, [{"token": "Mara\n", "tag": "NNP"}], *sentences]))


def _generate_plot_lines(rng: random.Random) -> list:
    lines = [
        *EDGE_CASE_TEXTS,
        "7\t1984 was cold",
        "007 spy",
        " 8",
        "9\tthe of",
        "x10 no id",
        "٣ digit",
    ]
    lines += [f"42\t{_generate_text(rng, 10)}" for _ in range(70)]
    lines += [
        f"{movie_id}\tthe same storm and pony plan" for movie_id in range(300, 330)
    ]
    lines += [
        f"{movie_id}\tcash offer lunch code{movie_id}" for movie_id in range(400, 415)
    ]
    return lines + [
        f"\xa0{rng.randint(100, 190)} {_generate_text(rng, 14)}" for _ in range(100)
    ]


def _generate_title_lines(rng: random.Random) -> list:
    lines = [None, "", " ", " \tx\tBlank id", "\tx\tNo id", "7\tx", "007\tx\t"]
    lines += ['8\tx\t"Far" Orbit"']
    genres = ["drama", "drama", "comedy", "Drama", ""]
    ids = (
        [42] * 60 + [rng.randint(100, 200) for _ in range(110)] + list(range(300, 320))
    )
    return lines + [
        f"{i}\tc\t{_generate_rare_word(rng)}\t1999\t90\t{rng.choice(genres)}"
        for i in ids
    ]


def _edits(rng: random.Random) -> list[tuple]:
    movie_ids = ["42"] * 12 + [
        None,
        "7",
        "007",
        "999",
        "new",
        *map(str, range(100, 120)),
    ]
    kinds = ["put"] * 5 + ["delete", "delete", "PUT", None]
    edits = [
        (
            edit_id,
            START_TIME + timedelta(hours=rng.randint(0, 4)),
            rng.choice(movie_ids),
            rng.choice(kinds),
            _generate_text(rng, 8),
        )
        for edit_id in range(70)
    ]
    return edits + edits[:10]


def _generate_emails(rng: random.Random) -> list[tuple]:
    labels = ["Spam", "Ham", "ham", "SPAM", "Ham", None, " spam", "", "unsure"]
    messages = [
        (rng.choice(labels), _generate_text(rng, 14, "\n", "\r\n")) for _ in range(200)
    ]
    messages += [("Spam", SPAM_CAMPAIGN_TEXT)] * 100
    return [(i * 7 - 50, *message) for i, message in enumerate(messages)]


def _generate_pages(rng: random.Random) -> list[tuple]:
    def generate_article(fetched_at: datetime) -> dict:
        published_at = fetched_at - timedelta(
            seconds=rng.choice([-1, 0, 9000, 172800, 172801])
        )
        fields = {
            "article_id": rng.choice([None, 5, 5, 5, 5] + rng.sample(range(400), 8)),
            "lang": rng.choice(["en"] * 7 + ["EN", "fr", None]),
            "source": rng.choice(["a.example", "b.example", "", None]),
            "title": _generate_text(rng, 3),
            "publishedAt": rng.choice(
                [f"{published_at:%Y-%m-%dT%H:%M:%SZ}"] * 30 + EDGE_CASE_TIMESTAMPS
            ),
            "text": rng.choice(
                [_generate_text(rng, 16, "\n")] * 4 + ["Government, the government!"]
            ),
            "extra": {"nested": [1]},
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.97}

    pages = [
        (-1 - i, START_TIME + timedelta(minutes=40 * i), b)
        for i, b in enumerate(MALFORMED_BODIES)
    ]
    for page_id in range(110):
        fetched_at = START_TIME + timedelta(minutes=30 * rng.randint(0, 200))
        response = {
            "totalResults": page_id,
            "status": "ok",
            "articles": [
                generate_article(fetched_at) for _ in range(rng.randint(0, 12))
            ],
        }
        body = json.dumps(
            response, ensure_ascii=page_id < 50, indent=rng.choice([None, 1])
        )
        pages.append((page_id, fetched_at, body))
    return pages + pages[:30] + [pages[-1]] * 70
