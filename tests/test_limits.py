"""Boundary tests for reports, with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from postweir.plans.reports.activity import compute_hourly_volume
from postweir.plans.reports.places import infer_home_locations
from tests.support.compare import as_tuples
from tests.support.records import START, captured, post, table, time_text


@pytest.mark.parametrize(("last_hour", "is_spike"), [(30, False), (31, True)])
def test_spike_requires_more_than_three_times_trailing_24h_baseline(
    spark, last_hour, is_spike
):
    posts = (
        post(f"{hour}-{i}", created_at=time_text(START + timedelta(hours=hour)))
        for hour, count in enumerate([10] * 24 + [last_hour])
        for i in range(count)
    )
    hourly_df = compute_hourly_volume(table(spark, "captures", captured(posts))).filter(
        "baseline IS NOT NULL"
    )
    assert as_tuples(hourly_df, "posts", "baseline", "is_spike") == [
        (last_hour, 10.0, is_spike)
    ]


def test_home_location_ties_break_lexicographically(spark):
    records = [
        post("1", "7", place={"full_name": "Évora"}),
        post("2", "7", place={"full_name": " Zurich "}),
        post("3", user={"id_str": "8", "location": "ÉVORA"}),
        post("4", user={"id_str": "9", "location": "Evora"}),
    ]
    assert as_tuples(
        infer_home_locations(table(spark, "captures", captured(records)))
    ) == [
        ("7", "zurich", "posts", 2),
        ("8", "évora", "profile", 0),
        ("9", None, "unknown", 0),
    ]
