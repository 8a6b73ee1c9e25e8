"""Tests for column expressions over timestamps, text and values stored as strings."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from postweir.functions import stored_text, text, times
from tests.support.records import make_dataframe

CASES = {
    times.parse_time: {
        "Mon Jun 13 09:30:00 +0000 2022": datetime(2022, 6, 13, 9, 30),
        "Sun Jun 13 23:30:00 -0300 2022": datetime(2022, 6, 14, 2, 30),
        "Sat Jan 01 00:00:00 +0530 2022": datetime(2021, 12, 31, 18, 30),
        "Sat Jan 01 00:00:00 -0030 2022": datetime(2022, 1, 1, 0, 30),
        "Sun Mar 13 02:30:00 +0000 2022": datetime(2022, 3, 13, 2, 30),
        "Thu Feb 29 00:00:00 +0000 2024": datetime(2024, 2, 29),
        "Wed Dec 31 23:59:59 +0000 1969": datetime(1969, 12, 31, 23, 59, 59),
        "Tue Feb 29 00:00:00 +0000 2022": None,
        "Mon Jun 00 09:30:00 +0000 2022": None,
        "Mon Jun 13 24:00:00 +0000 2022": None,
        "Mon Jun 13 09:30:60 +0000 2022": None,
        "Mon Jun 13 09:30:00 +0060 2022": None,
        "Mon Xyz 13 09:30:00 +0000 2022": None,
        "Mon Jun 13 09:30:00 +0000 2022\n": None,
        "Mon Jun 13 09:30:00 +0000 202": None,
        "2022-06-13 09:30:00": None,
        "": None,
        None: None,
    },
    times.parse_request_stamp: {
        "2022-06-01_03-04-05": datetime(2022, 6, 1, 3, 4, 5),
        "2022-06-31_03-04-05": None,
        "2022-06-01 03:04:05": None,
    },
    times.write_stamp_day: {
        "2022_06_01-03_00_00": date(2022, 6, 1),
        "2022_13_01": None,
        "": None,
    },
    text.words: {" A\tb,\x0bÉ\u00a0c\r\n": ["a", "b,", "é\u00a0c"], "": []},
    text.plain_message: {"Hi  HTTP://x\nyou(https://y) https://": "hi you(https://y)"},
    text.content_words: {
        "Olá &amp; #Fc22 @me https://x.example olá 42": ["olá", "#fc22"]
    },
    text.mentioned_handles: {"@A, a@b.c @a@x é@Zé_1 @": ["a", "z"]},
    text.app_name: {
        "<a> A &amp;amp; B </a>": "A &amp; B",
        "<a></a>": "unknown",
        "a>b": "a>b",
    },
    text.has_content: {" \t\r\x0b\x0c": False, "": False, "\u00a0": True},
    stored_text.to_count: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "-1": None,
        "5\n": None,
    },
    stored_text.to_flag: {"True": True, "False": False, "true": None},
    stored_text.is_digits: {"12": True, "": False, "12\n": False, "١٢": False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    df = make_dataframe(spark, "value string", [(value,) for value in CASES[function]])
    assert dict(df.select("value", function("value")).collect()) == CASES[function]


def test_epoch_seconds_round_down(spark):
    timestamps = zip(
        [datetime(1969, 12, 31, 23, 59, 59, 500), datetime(1970, 1, 1, 0, 0, 1, 999999)]
    )
    df = make_dataframe(spark, "time timestamp_ntz", timestamps).select(
        times.to_epoch_seconds("time")
    )
    assert [seconds for (seconds,) in df.collect()] == [-1, 1]
