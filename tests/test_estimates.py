"""Tests that estimates stay within their error bounds, even when sketches reach capacity."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import pytest

from postweir.plans.estimates import audiences
from tests.support.compare import as_tuples, run_duckdb_query
from tests.support.records import START, captured, post, write_tables

POSTERS_BY_DAY_SQL = """
    SELECT capture_date AS day, list("user".id_str) AS posters FROM captures GROUP BY day
"""
AUDIENCES_SQL = """
    SELECT retweeted_status."user".id_str AS author, list(DISTINCT "user".id_str) AS audience
    FROM captures WHERE author <> "user".id_str
    GROUP BY author ORDER BY len(audience) DESC, author LIMIT 50
"""
FOLLOWERS_SQL = """
    SELECT capture_date, coalesce(lang, 'und'), list_sort(list("user".followers_count))
    FROM captures WHERE "user".followers_count IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write a dataset whose account cardinality exceeds the capacity of every sketch."""
    folder = tmp_path_factory.mktemp("crowd")
    spark.range(400_000).selectExpr(
        "date_add(DATE '2022-06-01', int(id % 7) * 2) AS capture_date",
        "string(NULL) AS lang",
        "struct(string(hash(id) % 80000) AS id_str, id * id % 99991 AS followers_count) AS user",
        "struct(struct(concat('author', id % 3) AS id_str) AS user) AS retweeted_status",
    ).write.parquet(str(folder / "captures.parquet"))
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_accounts(spark, data_dir):
    posters = {
        row["day"]: row["posters"]
        for row in run_duckdb_query(POSTERS_BY_DAY_SQL, data_dir)
    }
    rows = as_tuples(audiences.approx_rolling_accounts(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (day, len(posters[day])) for day in sorted(posters)
    ]
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 10_000), estimates):
            window = (
                posters[date]
                for date in posters
                if 0 <= (day - date).days < window_days
            )
            assert estimate == pytest.approx(
                len(set().union(*window) - {None}), rel=0.05, abs=2
            )


def test_follower_quantiles(spark, data_dir):
    rows = as_tuples(audiences.approx_follower_quantiles(spark, data_dir))
    groups = map(dict.values, run_duckdb_query(FOLLOWERS_SQL, data_dir))
    for row, (day, lang, values) in zip(rows, groups, strict=True):
        count = len(values)
        assert row[:4] == (day, lang, count, values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_audience_overlap(spark, data_dir):
    top_audiences = {
        row["author"]: set(row["audience"])
        for row in run_duckdb_query(AUDIENCES_SQL, data_dir)
    }
    rows = as_tuples(audiences.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(top_audiences), 2))
    for author_a, author_b, size_a, size_b, jaccard in rows:
        a = top_audiences[author_a]
        b = top_audiences[author_b]
        true_jaccard = len(a & b) / len(a | b)
        assert (size_a, size_b) == (len(a), len(b))
        assert abs(jaccard - true_jaccard) <= 0.01 + true_jaccard / 10


def test_reuses_persisted_sketches_without_source_captures(spark, tmp_path, out):
    for day_offset, accounts in enumerate(["abc", "cd"]):
        captured_at = START + timedelta(day_offset)
        captures = captured(
            post("1", account, captured_at=captured_at) for account in accounts
        )
        data_dir = write_tables(tmp_path, captures=captures)
        estimates = audiences.approx_rolling_accounts(spark, data_dir, out=out)
    assert as_tuples(estimates, "total_accounts", "day_accounts") == [(3, 3), (4, 2)]
