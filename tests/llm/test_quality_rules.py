"""Tests for text statistics and per-host boilerplate line removal."""

from __future__ import annotations

from collections import Counter

import duckdb

from postweir.catalog import get_reference_sql
from postweir.llm.frequent_lines import BoilerplateThresholds, remove_frequent_lines
from postweir.llm.queries import line_quality
from postweir.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def test_statistics_match_reference(spark):
    rows = make_edge_case_rows() + [(1, "x x x x x"), (2, "x x x x x x y")]
    actual = with_text_statistics(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [tuple(row[name] for name in stat_columns) for row in actual] == [
        reference_statistics(text) for _, text, *_ in rows
    ]
    assert {row.result for row in actual} == {"mine"}


def test_removes_only_lines_above_per_host_threshold(spark):
    notices = [
        "Accept all cookies!",
        "accept  ALL cookies",
        "Accept all cookies.\r",
    ] * 2
    rows = [
        (n, f"{notices[n]}\n{generate_prose(n)}\n\n---", None, "four") for n in range(4)
    ]
    rows += [
        (n, f"{generate_prose(n)}\n{notices[0]}\n{notices[0]}", None, "three")
        for n in range(10, 13)
    ]
    rows += [
        rows[-1],
        *((n, f"{generate_prose(n)}\n{notices[0]}") for n in range(20, 24)),
    ]
    actual = remove_frequent_lines(documents(spark, rows)).collect()
    texts = {row.doc_id: row.text for row in actual}
    assert len(actual) == len(rows) and all(row.kept for row in actual)
    assert all(texts[n] == f"{generate_prose(n)}\n\n---" for n in range(4))
    assert all(texts[n].count("cookies") == 2 for n in range(10, 13))
    assert all(texts[n] == generate_prose(n) for n in range(20, 24))


def test_rejects_documents_with_too_little_remaining_text(spark):
    short_line = generate_prose(100, 5)
    long_line = generate_prose(101, 70)
    cases = {
        (short_line, 9): False,
        (short_line, 10): True,
        (long_line, 29): False,
        (long_line, 30): True,
    }
    rows = [
        (n, f"{boilerplate}\n{generate_prose(n, n_words)}")
        for n, (boilerplate, n_words) in enumerate(cases)
    ]
    result_df = remove_frequent_lines(
        documents(spark, rows), limits=BoilerplateThresholds(always_allowed=1)
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    actual = remove_frequent_lines(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert Counter((row.doc_id, row.text, row.kept) for row in actual) == Counter(
        (doc_id, text or "", bool(split_words(text)))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert {(row.key, row.key_hash, row["a.b"]) for row in actual} == {("mine",) * 3}


def test_line_quality_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_reference_sql(line_quality)).fetchall()
    assert sorted(map(tuple, line_quality(spark, sample_dir).collect())) == sorted(
        expected
    )
