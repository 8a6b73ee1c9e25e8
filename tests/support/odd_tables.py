"""Input tables full of nulls, ties, repeats, hot keys and damage, all made up for the tests."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random
from typing import Any

from postweir.schema import COUNT_COLUMNS, DATASETS, FLAG_COLUMNS, STAGED_COLUMNS
from postweir.sources.tables import TABLE_SCHEMAS
from tests.support.records import START, Record, time_text

# IDs vary in length so that lexicographic and numeric ordering differ.
ACCOUNTS = [str(7**power) for power in range(1, 22)]
NAMES = ["Ana", "ana", "bo_b", "Zé", " Ana", "", None]
TEXTS = [
    "Viva o BRASIL",
    'brasileiro, "aspas" e \\ barra\\',
    "linha\numa\r\nduas\r #Brasil ",
    "Same  long message, pasted\tagain https://a.example/1",
    "same long MESSAGE, pasted again http://b.example/2\n",
    "@Ana @ana mail@bo_b.example @@bo_b é@Zé",
    "50% \\o/ 🔥 cafe\u0301\u00a0café",
    "None",
    " ",
    "",
    None,
]
TAGS = ["Brasil", "brasil", "É", "é", "z", "🔥", "\uff5a", " z", "", None]
URLS = [
    "https://a.example/1",
    "https://a.example/None",
    "https://A.example/1",
    "",
    None,
]
SOURCES = [
    '<a href="x">App</a>',
    "<a> App </a>",
    "<a>A&amp;amp;B</a>",
    "<a></a>",
    "a>b",
    "",
    None,
]
POINTS = [
    [-41.5, -9.25],
    [-9.5, -41.25],
    [0.0, 0.0],
    [170.0, 0.0],
    [1.0],
    [1.0, None],
    [],
    None,
]
BAD_TIMES = [
    "",
    "Tue Jun 14",
    "Thu Feb 30 10:00:00 +0000 2022",
    "2022-06-27 09:30:00",
    None,
]
COUNT_TEXTS = ["7", "10", "007", "-1", " 5", "5\n", "100+", "9" * 19, "", None]
FLAG_TEXTS = ["True", "False", "true", "", None]
POINT_TEXTS = [
    "{'type': 'Point', 'coordinates': [-41.5, -9.25]}",
    "[1e-05, 2]",
    "[1]",
    "[1, 2, 3]",
]
BAD_LINES = [
    '{"id_str": "1"}{"id_str": "2"}',
    '{"id_str": "1", "full_text": "torn',
    '{"id_str": "1", "retweet_count": "100+"}',
    '{"id_str": "1", "retweeted_status": {"user": "gone"}}',
    '{"errors": [{"code": 88}]}',
    '{"id_str": null}',
    "{}",
    "[]",
    "null",
    "<html>",
    " \t",
]


class _EdgeCaseGenerator(Random):
    def pick(self, *values: Any) -> Any:
        return self.choice(values)

    def mostly(self, value: Any) -> Any:
        return value if self.random() < 0.92 else None

    def account_id(self) -> str:
        return ACCOUNTS[0] if self.random() < 0.3 else self.choice(ACCOUNTS)

    def time(self) -> datetime:
        day = self.pick(0, 0, 0, 1, 2, 8, 22)
        minutes = self.pick(0, 0, 0, 0, 30, 60, 150)
        return START + timedelta(
            days=day, minutes=minutes, seconds=self.pick(0, 0, 1, 10, 11)
        )

    def time_text(self, time: datetime) -> str | None:
        if self.random() < 0.08:
            return self.choice(BAD_TIMES)
        return time_text(time, self.pick(0, 0, -3, 14))

    def list_of(self, field: str, values: list[Any]) -> list[Record | None] | None:
        sampled = self.choices(values, k=self.randrange(5))
        return self.mostly([self.mostly({field: value}) for value in sampled])

    def user(self) -> Record | None:
        account = self.account_id()
        profile_rng = Random(f"{account}-{self.pick(0, 0, 0, 0, 1)}")
        profile = {
            name: profile_rng.choice(NAMES)
            for name in ("name", "screen_name", "location")
        }
        profile |= {
            "id_str": self.mostly(account),
            "description": profile_rng.choice(TEXTS),
            "verified": profile_rng.choice([False] * 12 + [None, True]),
            "created_at": self.time_text(
                START - timedelta(days=self.pick(-1, 0, 89, 90, 365))
            ),
            "profile_link_color": profile_rng.choice(["000000", "2F7FB5"]),
        }
        for count_field in ("followers_count", "friends_count", "favourites_count"):
            profile[count_field] = self.pick(0, 3, 3, 50, 2**40, -2, None)
        return self.mostly(profile)

    def post(self, post_id: str | None, time: datetime) -> Record:
        entities = {
            "urls": self.list_of("url", URLS),
            "hashtags": self.list_of("text", TAGS),
        }
        return {
            "id_str": post_id,
            "full_text": self.choice(TEXTS),
            "lang": self.pick("pt", "PT", "und", "ALL", "", None),
            "source": self.choice(SOURCES),
            "created_at": self.time_text(time),
            "geo": self.mostly({"type": "Point", "coordinates": self.choice(POINTS)}),
            "coordinates": self.mostly(
                {"type": None, "coordinates": self.choice(POINTS)}
            ),
            "contributors": self.pick("[1,2]", None, None),
            "place": self.mostly(
                {"full_name": self.pick("Lis, Zo", "ALL", "None", "", None)}
            ),
            "retweet_count": self.pick(0, 1, 5, 80, -1, None),
            "favorite_count": self.pick(0, 2, 900, None),
            "is_quote_status": self.pick(True, False, None),
            "favorited": self.pick(True, False, None),
            "retweeted": self.pick(True, False, None),
            "entities": self.mostly(entities),
            "user": self.user(),
        }

    def record(self, record_id: int) -> Record:
        original_id = self.mostly(
            str(self.pick(9, 9, 9, 10, 11, 100, self.randrange(400)))
        )
        original = self.post(original_id, self.pick(START, START, self.time()))
        return self.post(str(record_id), self.time()) | {
            "retweeted_status": original if self.random() < 0.65 else None
        }

    def captures(self) -> Iterator[Record]:
        for capture_id in self.sample(range(-(2**40), 2**60), 900):
            time = self.time() + self.pick(
                timedelta(0), timedelta(1), timedelta(1, 0, 1)
            )
            metadata = {
                "capture_id": capture_id,
                "capture_date": time.date(),
                "captured_at": time,
            }
            yield metadata | self.record(
                9 if self.random() < 0.1 else self.randrange(1500)
            )

    def log_lines(self) -> Iterator[Record]:
        file_names = [
            "output_json_tweets_2022-07-08.txt",
            "output_json_tweets_2022-07-09.txt",
            "output_json_error_2022-07-09.txt",
            "output_json_error_2022-07-10.txt",
            "output_json_tweets_2022-02-30.txt",
            "output_json_tweets_2022-07-08.txt.bak",
            "_notes.TXT",
        ]
        for folder in ("007", "7", "a b/c=d%20+", "_hidden", ""):
            for file_name in self.sample(file_names, 5):
                for line_no in self.sample(range(30), 20):
                    record = self.record(self.randrange(40))
                    for post in filter(None, (record, record["retweeted_status"])):
                        post["contributors"] = self.pick([1, 2], {"id": 3}, None)
                        post.pop(self.pick("lang", "entities", "user", "geo"))
                    text = json.dumps(
                        record | self.pick({}, {"edit": None}, {"Lang": {"x": 1}})
                    )
                    line = self.pick(
                        text, text, f" {text}\r", "", self.choice(BAD_LINES)
                    )
                    yield dict(
                        folder=folder, file_name=file_name, line_no=line_no, line=line
                    )

    def stored_text(self, column: str) -> str | None:
        if column.endswith("id"):
            return self.pick(
                *(self.account_id() for _ in range(8)), "torn", "7\n", "", None
            )
        if column == "request_datetime":
            timestamps = ["2022-06-01_03-00-00", "2022-06-02_03-00-00"]
            return self.pick(
                *timestamps * 4, "2022-06-31_03-00-00", "2022-06-01_24-00-00", "", None
            )
        pools = dict.fromkeys(COUNT_COLUMNS, COUNT_TEXTS) | dict.fromkeys(
            FLAG_COLUMNS, FLAG_TEXTS
        )
        pools |= {
            "coordinates": [*POINT_TEXTS, None],
            "urls": [*URLS, "None", f"{URLS[0]}, {URLS[2]}, "],
            "created_at": [time_text(START, -3), *BAD_TIMES],
        }
        return self.choice(pools.get(column, TEXTS))

    def lake_rows(self, table_name: str) -> list[Record]:
        timestamps = [
            "2022_06_01-03_00_05",
            "2022_06_01-03_00_09",
            "2022_06_28-03_00_00",
            "a/b",
            "",
        ]
        rows = [
            {
                column: self.stored_text(column)
                for column in TABLE_SCHEMAS[table_name].names
            }
            | {"created_at": self.choice(timestamps)}
            for _ in range(120)
        ]
        return rows + self.choices(rows[:5], k=30)

    def staging_files(self) -> Iterator[Record]:
        for collector in range(30):
            dataset = DATASETS[collector % 3]
            header = STAGED_COLUMNS[dataset]
            rows = [[self.stored_text(column) for column in header] for _ in range(6)]
            rows += [rows[0], rows[1][:-1], [*rows[2], "extra"], []]
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="\n").writerows(
                [header, *self.sample(rows, len(rows))]
            )
            text = buffer.getvalue()
            truncated = text[: self.randrange(len(text))]
            unclosed_quote = f'{text}1,"a\n'
            day = self.pick(*["2022-06-09"] * 8, "2022-06-31", "latest")
            yield {
                "path": f"c{collector}/{dataset}/dataset_{dataset}_{day}.csv",
                "modified_at": START,
                "content": self.pick(
                    text, text, text[:-1], truncated, unclosed_quote, f",{text}", ""
                ),
            }


def make_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate rows for every input table, enforcing only the real tables' guarantees."""
    gen = _EdgeCaseGenerator(seed)
    index = [
        {"id": post_id, "created_at": gen.mostly(gen.time()), "text": gen.choice(TEXTS)}
        for post_id in range(900)
    ]
    terms = [
        "Brasil",
        "BRASIL",
        "50%",
        "\\o/",
        "_",
        ".",
        " ",
        "🔥",
        "café",
        "nowhere",
        "",
        None,
    ]
    return {
        "captures": list(gen.captures()),
        "log_lines": list(gen.log_lines()),
        "staging_files": list(gen.staging_files()),
        **{f"lake_{name}": gen.lake_rows(f"lake_{name}") for name in DATASETS},
        "search_index": index + gen.choices(index[:40], k=200),
        "statuses": [{"id": i} | gen.record(i) for i in gen.sample(range(900), 700)],
        "account_labels": [
            {"user_id": account, "is_automated": gen.pick(True, False, False, None)}
            for account in [*ACCOUNTS[2:], "5"]
        ],
        "erasure_requests": [
            {
                "request_id": n,
                "user_id": account,
                "requested_at": gen.mostly(gen.time()),
            }
            for n, account in enumerate([*ACCOUNTS[1::4], ACCOUNTS[1], "404", None])
        ],
        "search_terms": [
            {"term_id": n, "term": term} for n, term in enumerate(terms, -1)
        ],
    }
