"""End-to-end tests for the LLM queries and the corpus pipeline."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from postweir.llm import queries
from postweir.llm.corpus import read_corpus
from postweir.llm.sentence_pieces import decode
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)

ALL = [
    queries.line_quality,
    queries.source_mix,
    queries.lattice_scores,
    queries.page_texts,
    queries.document_languages,
    queries.piece_digests,
    queries.quality_scores,
    queries.duplicate_classes,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


@pytest.mark.usefixtures("vocabulary")
@pytest.mark.parametrize("query", ALL)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "fold"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", (3, 1)),
        (queries.quality_scores, "labels", "predicted = quality", (4, 2)),
        (queries.toxicity_scores, "labels", "predicted = toxic", (5, 0)),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, truth, is_right, fold
):
    joined_df = query(spark, sample_dir).join(
        read_corpus(spark, sample_dir, truth), "doc_id"
    )
    rows = joined_df.select(
        "doc_id", "held_out", expr(is_right).alias("is_right")
    ).collect()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
    is_correct = [row.is_right for row in rows if row.held_out]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, vocabulary):
    languages = ("en", "de", "es")
    clean = [
        (n, generate_prose(n, 90, languages[n % 3]), languages[n % 3], "ab"[n % 2])
        for n in range(90)
    ]
    low_quality = [
        (n, generate_prose(n).replace(" ", "### "), "en", "a") for n in range(100, 130)
    ]
    multilingual = (
        200,
        " ".join(generate_prose(200, 36, lang) for lang in languages),
        None,
        "a",
    )
    duplicates = [
        (300, *clean[0][1:]),
        (301, f"{clean[1][1]} more", "de", "b"),
        clean[2],
    ]
    labels = [(n, 1) for n in range(90)] + [(n, 0) for n in range(100, 120)]
    data_dir = write_corpus(tmp_path, labels=labels)

    docs = with_conflicting_columns(
        documents(
            spark,
            [*clean, *low_quality, multilingual, *duplicates, *make_edge_case_rows()],
        )
    )
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(docs)
    assert {tuple(df.columns) for df in results[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }

    ids = [
        sorted(row.doc_id for row in df.filter("doc_id < 999").collect())
        for df in results
    ]
    assert ids[0] == sorted([*range(90), 2, 200, 300, 301])
    assert ids[1] == sorted([*range(90), 2, 300, 301])
    assert ids[2] == list(range(90))
    chars_by_source = dict(results[3].groupBy("source").sum("n_chars").collect())
    assert chars_by_source["b"] == pytest.approx(2 * chars_by_source["a"], rel=0.1)
    decoded = decode(results[4], vocabulary).collect()
    assert sorted(row.decoded for row in decoded) == sorted(
        r.text for r in results[3].collect()
    )
