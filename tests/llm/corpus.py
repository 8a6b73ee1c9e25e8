"""Small corpora for the tests. All words, texts and insults here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ID = pa.int64()
_TEXT = pa.string()
_MARK = pa.int32()
SCHEMAS = {
    "documents": pa.schema(
        dict(doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_ID)
    ),
    "labels": pa.schema(dict(doc_id=_ID, quality=_MARK, toxic=_MARK)),
    "pages": pa.schema(dict(page_id=_ID, url=_TEXT, html=_TEXT)),
}
_SYLLABLES = {
    "en": "th ing er on st ly wh ble".split(),
    "de": "sch ung keit ü ei ch ver tz".split(),
    "es": "ción ñ ado ll rr as ja ue".split(),
}
_STOP_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "mit"],
    "es": ["el", "que", "los"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *"key key_hash row result score size count offset pool span block weight words".split(),
    *"line host draw document language merit entries KEPT n_words ids a.b".split(),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 -- !!",
    "  Leading and trailing  \n\n",
    "no\N{NO-BREAK SPACE}break \x1c\x85 NUL\x00 É İ 😀 𝒳 日本語のテキスト ▁mark </s> <#*$%&|>",
    "a b c d e a b c d e\nsame line\nsame line\n \n \nsame line\r\n",
    "a" * 30_000,
    " ".join(f"w{i % 997}x{i % 89}" for i in range(30_000)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the language's stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if i % 9 == 8 else "") for i in range(n_words)
    )


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table("documents", rows))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge-case texts, a duplicate row, an ID with two texts, and nulls in every column."""
    rows = [(first_id + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (first_id - 1, generate_prose(-1001), "en", "odd")
    same_id = (first_id - 1, generate_prose(-1002), None, None)
    return [
        *rows,
        duplicate,
        duplicate,
        same_id,
        (None, generate_prose(-1003), "en", None),
        (None,) * 4,
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def runs_python(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
