"""Tests that source readers load raw files without dropping, splitting or reordering records."""

import csv

import pytest

from lexmill.plans import books, news
from lexmill.plans.job import Job
from lexmill.sources import mail, tables, text_files
from tests.support import (
    assert_rows,
    create_input_tables,
    collect_sorted_rows,
    settings,
)

SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
}


def write_csv(path, records, line_terminator="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(
            file, quoting=csv.QUOTE_ALL, lineterminator=line_terminator
        ).writerows(records)


def test_book_lines_are_numbered_across_splits(spark, tmp_path):
    lines_by_book = {
        12: [f" líne {i}\t" if i % 5 else "" for i in range(900)],
        -3: ["\ufeffsecond mark", "same", "same", "\u2028\x85\x0b", ""],
    }
    (tmp_path / "pg12.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines_by_book[12]).encode()
    )
    (tmp_path / "-3.txt").write_bytes(
        ("\ufeff" + "\n".join(lines_by_book[-3]) + "\n").encode()
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert_rows(
            text_files.read_books(spark, str(tmp_path)),
            [
                (book_id, n, line)
                for book_id, lines in lines_by_book.items()
                for n, line in enumerate(lines, 1)
            ],
        )


def test_volumes_are_concatenated_and_unnumbered_books_get_distinct_ids(
    spark, tmp_path
):
    for name in ("7-a", "7-b", "first", "second"):
        (tmp_path / f"{name}.txt").write_text(name)
    rows_by_text = {
        row.text: row for row in text_files.read_books(spark, str(tmp_path)).collect()
    }
    assert (rows_by_text["7-a"][:2], rows_by_text["7-b"][:2]) == ((7, 1), (7, 2))
    assert rows_by_text["first"].book_id != rows_by_text["second"].book_id


def test_lines_are_numbered_consecutively_across_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(400)]
    (tmp_path / "part-1").write_text("\n".join(lines[:300]) + "\n")
    (tmp_path / "part-2").write_text("\n".join(lines[300:]))
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert_rows(
            text_files.read_lines(spark, str(tmp_path)), list(enumerate(lines, 1))
        )


def test_csv_fields_round_trip(spark, tmp_path):
    texts = [
        ' a, "b"\r\nc\rd\n ',
        '\\"\\',
        '"',
        "#no comment",
        "é🙂",
        '\0"',
        "x" * 100_000,
    ]
    records = [("Spam", text, i) for i, text in enumerate(texts)]
    write_csv(
        tmp_path / "a.csv", [("any", "other", "names"), *records[:3], ("", "", -1)]
    )
    write_csv(tmp_path / "b.csv", [("label", "text", "id"), *records[3:]])
    expected = [(i, label, text) for label, text, i in records] + [(-1, None, None)]
    assert_rows(mail.read_mail_csv(spark, str(tmp_path)), expected)


def test_csv_records_without_ids_are_numbered(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        [("label", "text"), ("Ham", "x\r\ny"), ("Ham", "x\r\ny")],
        "\r\n",
    )
    write_csv(tmp_path / "b.csv", [("label", "text"), ("Spam", "z")])
    expected = [(1, "Ham", "x\r\ny"), (2, "Ham", "x\r\ny"), (3, "Spam", "z")]
    assert_rows(mail.read_mail_csv(spark, str(tmp_path)), expected)


def test_strips_trailing_carriage_return_from_unquoted_csv_fields(spark, tmp_path):
    (tmp_path / "a").write_bytes(
        b'label,text\r\nSpam,win cash\r\nHam,\r\nHam\r\nHam,"a\r",0\r\n'
    )
    expected = [
        (1, "Spam", "win cash"),
        (2, "Ham", None),
        (3, "Ham", None),
        (0, "Ham", "a\r"),
    ]
    assert_rows(mail.read_mail_csv(spark, str(tmp_path)), expected)


def test_mention_files_are_counted_line_by_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b'Mara\r\n mara\r\n\r\n"Jo,"\r\n')
    (tmp_path / "b.txt").write_bytes("\xa0Mara\t\n \nMara".encode())
    top_df = books.count_mention_files(spark, {"mentions": tmp_path}, k=3)
    assert collect_sorted_rows(top_df) == [(1, "Mara", 3), (2, "", 2), (3, '"Jo,"', 1)]
    top_df = books.count_mention_files(spark, {"mentions": tmp_path / "b.txt"})
    assert collect_sorted_rows(top_df) == [(1, "Mara", 2), (2, "", 1)]


def test_reads_saved_responses_and_quarantines_invalid_records(spark, tmp_path):
    # Synthetic responses; the last one is intentionally truncated.
    bodies = [
        '{"status": "ok",\n "articles": [{"title": "No id"}, {"article_id": 4, "text": "é"}]}',
        '{"status": "error"}',
        '{"status": "ok", "articles": "none"}',
        '{"status": "ok", "arti',
    ]
    (tmp_path / "feed").mkdir()
    for page_id, body in enumerate(bodies):
        (tmp_path / "feed" / f"{page_id}.json").write_text(body, encoding="utf-8")
    job = Job(spark, {"feed_pages": tmp_path / "feed"}, tmp_path / "out")

    articles_df = news.read_articles(spark, job.data, output=tmp_path / "out")
    assert collect_sorted_rows(
        articles_df.select("page_id", "pos", "article_id", "text")
    ) == [(0, 2, 4, "é")]
    assert collect_sorted_rows(job.quarantined("articles").select("pos", "title")) == [
        (1, "No id")
    ]
    assert collect_sorted_rows(job.quarantined("feed_pages").drop("fetched_at")) == [
        (1, "error_status", bodies[1]),
        (2, "no_articles", bodies[2]),
        (3, "unreadable", bodies[3]),
    ]


def test_response_files_with_same_prefix_get_distinct_page_ids(spark, tmp_path):
    filenames = [
        "2025.03.01.json",
        "2025.03.02.json",
        "2025.json",
        "02025.json",
        "2025.txt",
    ]
    for article_id, filename in enumerate(filenames):
        # Synthetic response.
        (tmp_path / filename).write_text(
            f'{{"status":"ok","articles":[{{"article_id":{article_id}}}]}}'
        )
    articles_df = news.read_articles(spark, {"feed_pages": tmp_path})
    page_id_by_article = dict(articles_df.select("article_id", "page_id").collect())
    assert len(set(page_id_by_article.values())) == len(filenames)
    assert page_id_by_article[2] == 2025


def test_stop_words_default_to_english_and_have_size_limit(
    spark, tmp_path, monkeypatch
):
    assert "the" in tables.load_stop_words(spark, {})
    assert "the" in tables.load_stop_words(spark, tmp_path)
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 1)
    with pytest.raises(ValueError):
        tables.load_stop_words(spark, create_input_tables(spark, stop_words=["a", "b"]))


def test_missing_input_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="plot_lines"):
        tables.load(spark, {}, "plot_lines")
