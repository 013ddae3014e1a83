"""End-to-end tests for the corpus pipeline. The email address in this file is fictitious."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, prose, with_conflicting_columns
from tidelog.llm.privacy.detector import PiiDetector
from tidelog.llm.tables import SCHEMAS


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a factory that writes documents and their labels to a corpus directory."""

    def write_corpus(rows, labels=()) -> str:
        docs = documents(spark, rows).selectExpr(
            "doc_id",
            "text",
            "string(NULL) AS lang",
            "source",
            "bigint(length(text)) AS n_chars",
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(list(labels), SCHEMAS["labels"])
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage(spark, corpus, output):
    clean_rows = [(n, prose(n), "rare" if n < 4 else "web") for n in range(60)]
    low_quality_rows = [
        (100 + n, prose(100 + n).replace(" ", " | "), "web") for n in range(3)
    ]
    duplicate_rows = [(200, prose(1), "web"), (201, f"{prose(2)} Read more.", "web")]
    pii_row = (300, f"{prose(300)} Ask jo@example.com today.", "rare")
    labels = [(100, 0, 0), *((n, 1, 0) for n in range(30))]
    corpus_dir = corpus(
        [
            *clean_rows,
            *low_quality_rows,
            (110, "Too short.", "web"),
            *duplicate_rows,
            pii_row,
        ],
        labels,
    )

    pieces = corpus_pipeline.run(spark, corpus_dir, output).collect()
    filtered, deduped, redacted, mixed = (
        spark.read.parquet(f"{output}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert sorted(row.doc_id for row in filtered) == [*range(60), 200, 201, 300]
    assert sorted(row.doc_id for row in deduped) == [*range(60), 300]
    (changed,) = set(redacted) - set(deduped)
    assert changed.text.endswith("Ask [EMAIL] today.") and changed.n_chars == len(
        changed.text
    )
    assert set(mixed) < set(redacted)
    rare_doc_counts = Counter(row.doc_id for row in mixed if row.source == "rare")
    assert rare_doc_counts == dict.fromkeys([0, 1, 2, 3, 300], 3)
    packed_doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_every_stage_handles_edge_case_rows(spark, corpus):
    corpus_dir = corpus(edge_case_rows(), [(None, 1, 0), (4, None, None)])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    *preprocessing_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in preprocessing_stages:
        result_df = stage(spark, docs, corpus_dir)
        assert result_df.dtypes == docs.dtypes
        assert (
            set()
            < {row[:2] for row in result_df.collect()}
            <= {row[:2] for row in edge_case_rows()}
        )
    assert packing_stage(spark, docs, corpus_dir).where("start = 0").count() == len(
        edge_case_rows()
    )


def test_handles_empty_input(spark, corpus, output):
    assert corpus_pipeline.run(spark, corpus([]), output).collect() == []


def test_task_code_unpickles_without_tidelog_installed():
    script = "import pickle, sys; sys.modules['tidelog'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(PiiDetector), check=True
    )
