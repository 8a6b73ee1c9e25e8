"""Tests for the models, using held-out rows and synthetic data with known structure."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from postweir.plans.models import (
    automation,
    forecast,
    recommendations,
    segments,
    topics,
)
from postweir.sources.tables import read_table
from tests.support.compare import as_tuples, assert_same_rows, run_duckdb_query
from tests.support.records import captured, make_dataframe, post, table
from tests.support.traffic import measured_traffic

POSTING_ACCOUNTS_SQL = """
    SELECT "user".id_str AS user_id, count(DISTINCT id_str) AS posts,
           any_value(is_automated) AS label
    FROM captures LEFT JOIN account_labels ON account_labels.user_id = "user".id_str
    WHERE "user".id_str IS NOT NULL GROUP BY 1 ORDER BY 1
"""
TRACKED_POSTS_SQL = """
    SELECT post_id, arg_min(reposts, capture_id) AS first_count,
           arg_max(reposts, capture_id) AS last_count
    FROM (
        SELECT *, if(retweeted_status IS NULL, id_str, retweeted_status.id_str) AS post_id,
               if(retweeted_status IS NULL, retweet_count, retweeted_status.retweet_count)
                   AS reposts
        FROM captures
    )
    WHERE post_id IS NOT NULL AND reposts >= 0
    GROUP BY post_id
    HAVING arg_min(captured_at, capture_id) >= DATE '2022-07-01'
       AND abs(epoch(arg_max(captured_at, capture_id) - arg_min(captured_at, capture_id))) >= 21600
"""


@pytest.mark.parametrize(
    ("folder", "min_auc"), [("sample_dir", 0.8), ("odd_dir", None)]
)
def test_automation_scores(spark, request, folder, min_auc):
    data_dir = request.getfixturevalue(folder)
    rows = as_tuples(automation.automated_account_scores(spark, data_dir))
    test_scores = defaultdict(list)
    for row, account in zip(
        rows, run_duckdb_query(POSTING_ACCOUNTS_SQL, data_dir), strict=True
    ):
        user_id, post_count, label = account.values()
        split = (
            "unlabelled"
            if label is None
            else "test" if user_id[-1] in "012" else "train"
        )
        assert row[:3] == (user_id, post_count, split) and 0 <= row[3] <= 1
        if split == "test":
            test_scores[label].append(row[3])
    if min_auc:
        pairwise_signs = np.sign(
            np.subtract.outer(test_scores[True], test_scores[False])
        )
        assert (pairwise_signs.mean() + 1) / 2 >= min_auc


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    captures_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("captures", "account_labels")
    )
    flipped_df = labels_df.withColumn(
        "is_automated", expr("is_automated != (user_id RLIKE '[012]$')")
    )
    assert_same_rows(
        *(
            automation.predict_automation_scores(captures_df, df)
            for df in (labels_df, flipped_df)
        )
    )


@pytest.mark.parametrize(
    ("folder", "error_share"), [("sample_dir", 0.5), ("odd_dir", None)]
)
def test_forecast(spark, request, folder, error_share):
    data_dir = request.getfixturevalue(folder)
    forecast_df = forecast.repost_count_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("predicted"), run_duckdb_query(TRACKED_POSTS_SQL, data_dir)
    )
    baseline, actual, predicted = np.log1p(
        np.array(forecast_df.drop("post_id").collect())
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if error_share:
        assert np.linalg.norm(predicted - actual) <= error_share * np.linalg.norm(
            baseline - actual
        )


def test_segments_are_compact_and_ordered_by_follower_count(spark, sample_dir):
    rows = np.array(
        segments.account_segments(spark, sample_dir).drop("user_id").collect()
    )
    points = np.log1p(rows[:, :3])
    labels = rows[:, 3] - 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * len(points) * points.var(
        axis=0
    ).sum()
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95


@pytest.mark.parametrize("followers", [[4], [0, 9], [0, 1, 2, 3, 10**12]], ids=len)
def test_up_to_k_distinct_profiles_get_separate_segments(spark, followers):
    counts = [*followers, *[followers[0]] * 200, -1, None]
    users = (
        {
            "id_str": str(i),
            "followers_count": count,
            "friends_count": 1,
            "favourites_count": 2,
        }
        for i, count in enumerate(counts)
    )
    captures_df = table(
        spark, "captures", captured(post("1", user=user) for user in users)
    )
    segments_df = (
        segments.segment_accounts(captures_df, 5)
        .select("followers_count", "segment")
        .distinct()
    )
    assert as_tuples(segments_df) == [
        (count, segment) for segment, count in enumerate(followers, 1)
    ]


def test_topics_cluster_by_theme_not_language(spark):
    rng = Random(4)
    posts = [("blank", "und", "")]
    for i in range(600):
        theme, lang = rng.choice(["sport", "food", "music"]), rng.choice(["pt", "en"])
        words = [f"{theme}{rng.randrange(20)}" for _ in range(4)]
        words += [f"{lang}{rng.randrange(30)}" for _ in range(8)]
        posts.append((f"{theme}-{i}", lang, " ".join(words)))
    topics_df = topics.find_topics(
        make_dataframe(spark, "post_id string, lang string, text string", posts), 6
    )
    assert topics_df.count() == len(posts)
    assert as_tuples(topics_df.select("topic").distinct()) == [(1,), (2,), (3,)]
    for row in topics_df.filter("post_id != 'blank'").collect():
        theme = row.post_id.partition("-")[0]
        assert len(row.topic_words) == 10
        assert all(word.startswith(theme) for word in row.topic_words)


def test_rare_language_topics_are_recovered_among_70000_words_and_41_languages(spark):
    rng, posts = Random(4), []
    for i in range(20_000):
        theme = rng.choice(["sport", "food"])
        lang = "small" if i < 20 else f"lang{i % 40}"
        words = [f"{theme}{n}" for n in rng.sample(range(20), 4)]
        words += [f"{lang}x{n}" for n in rng.sample(range(30), 3)]
        words += [f"rare{(7 * i + n) % 70_000}" for n in range(7)]
        posts.append((f"{theme}-{lang}-{i}", lang, " ".join(words)))
    assignments = topics.find_topics(
        make_dataframe(spark, "post_id string, lang string, text string", posts), 2
    )
    assignments = assignments.drop("topic_words").collect()
    assert {row.words_used for row in assignments if "lang" in row.post_id} == {14}
    rare_lang_topics = {
        (row.post_id.split("-")[0], row.topic)
        for row in assignments
        if "small" in row.post_id
    }
    assert len(rare_lang_topics) == len({topic for _, topic in rare_lang_topics}) == 2


def make_topic_posts(spark, num_posts, extra_posts=()):
    """Posts of 16 words that are made up for the tests, on three themes."""
    rng, posts = Random(4), list(extra_posts)
    for i in range(num_posts):
        theme = rng.choice(["sport", "sport", "sport", "food", "food", "music"])
        words = [f"{theme}{n}" for n in rng.sample(range(20), 6)]
        words += [f"filler{n}" for n in rng.sample(range(30), 10)]
        posts.append((f"{theme}-{i}", "en", " ".join(words)))
    return make_dataframe(spark, "post_id string, lang string, text string", posts)


def test_topic_fitting_does_not_shuffle_full_corpus_on_every_iteration(spark, tmp_path):
    with measured_traffic(spark, tmp_path) as metrics:
        rows = topics.find_topics(make_topic_posts(spark, 4000), 6).collect()
    assert [row.words_used for row in rows] == [16] * 4000
    theme_topics = {(row.post_id.partition("-")[0], row.topic) for row in rows}
    assert theme_topics == {("sport", 1), ("food", 2), ("music", 3)}
    assert 0 < metrics.shuffled_bytes / (16 * 4000) < 50


def test_topics_are_independent_of_broadcast_limit(spark, monkeypatch):
    edge_cases = [
        (None, "en", "music1 sport1"),
        ("twice", "en", "music2"),
        ("twice", "pt", "music2"),
    ]
    posts_df = make_topic_posts(
        spark, 300, [*edge_cases, ("no language", None, "food1 food2")]
    )
    columns = ("post_id", "topic", "topic_words", "words_used", "probability")
    expected = as_tuples(topics.find_topics(posts_df, 3), *columns)
    for num_broadcast_words in (55, 0):
        monkeypatch.setattr(topics, "BROADCAST_ROWS", 3 * num_broadcast_words)
        actual = as_tuples(topics.find_topics(posts_df, 3), *columns)
        assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
        assert [row[-1] for row in actual] == pytest.approx(
            [row[-1] for row in expected], rel=1e-9
        )


def test_every_edge_case_post_is_assigned_a_topic(spark, odd_dir):
    rows = topics.post_topics(spark, odd_dir, topics=4).collect()
    assert len({row.post_id for row in rows}) == len(rows) > 200
    assert all(1 <= row.topic <= 4 and 0.25 <= row.probability <= 1 for row in rows)


def test_recommendations_beat_popularity_baseline_on_held_out_reposts(spark):
    rng, edges, held_out = Random(5), set(), {}
    for i in range(300):
        user, community = f"fan{i}", i % 6
        held_out[user], *train_authors = (
            f"author{community}-{n}" for n in rng.sample(range(8), 4)
        )
        edges |= {(user, author) for author in [*train_authors, "star"]}
    accounts_df = make_dataframe(
        spark, "user_id string", zip([*held_out, "star", "newcomer"])
    )
    reposts_df = make_dataframe(spark, "src string, dst string", edges)
    recommendations_df = recommendations.recommend_authors(reposts_df, accounts_df, 5)
    recommended = defaultdict(list)
    for account, _, author, _ in as_tuples(recommendations_df):
        assert account != author and (account, author) not in edges
        recommended[account].append(author)

    assert len(recommended) == 302 and all(
        len(authors) == 5 for authors in recommended.values()
    )
    assert recommended["newcomer"][0] == "star"
    popular_authors = dict(Counter(author for _, author in edges).most_common(9))
    hits = sum(author in recommended[user] for user, author in held_out.items())
    assert (
        hits >= 270 > 3 * sum(author in popular_authors for author in held_out.values())
    )


def test_recommendations_do_not_broadcast_accounts_or_reposts(spark, tmp_path):
    edges = [(f"fan{n}", f"author{n % 3}") for n in range(60)]
    accounts_df = make_dataframe(
        spark, "user_id string", [(user,) for user, _ in edges]
    )
    reposts_df = make_dataframe(spark, "src string, dst string", edges)
    with measured_traffic(spark, tmp_path) as metrics:
        recommendations_df = recommendations.recommend_authors(
            reposts_df, accounts_df, 5
        )
        recommended_pairs = as_tuples(recommendations_df, "user_id", "author_id")
    all_pairs = {(user, author) for user, _ in edges for _, author in edges}
    assert recommended_pairs == sorted(all_pairs - set(edges))
    # Allow three community totals and four ranking lengths (one per community, one overall).
    assert metrics.broadcast_rows <= 3 + 4
