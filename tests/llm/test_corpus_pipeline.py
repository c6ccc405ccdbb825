from __future__ import annotations

import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, random_text
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, f"s{doc_id % 2}" if doc_id else None, len(text or "")


def test_pipeline_applies_every_stage(spark, frame, tmp_path, tokenizer):
    first_text = random_text(1, 300)
    second_text = random_text(2, 200)
    passage = random_text(3, 60)
    expected = {
        1: f"{first_text}\n\n{passage}",
        2: second_text,
        6: f"{random_text(4, 100)}\n{random_text(5, 100)}",
        None: random_text(6, 50),
    }
    texts = expected | {
        0: first_text.upper(),
        3: expected[1],
        4: apply_random_edits(second_text, 1, 2),
        5: "too short",
        6: f"{random_text(4, 100)}\n{passage}\n{random_text(5, 100)}",
        7: passage,
        8: None,
    }
    rows = [make_document(*row) for row in [*texts.items(), (2, second_text)]]
    frame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


def test_passage_dedup_updates_lengths_and_preserves_edge_cases_and_conflicting_columns(
    spark, frame
):
    passage = random_text(1, 50)
    extra_values = ("mine", 7)
    unchanged_rows = [
        (*make_document(*row), *extra_values) for row in [*EDGE_CASE_ROWS, (1, passage)]
    ]
    rows = [*unchanged_rows, (*make_document(2, f"é😀 {passage}"), *extra_values)]
    documents_df = frame(rows, f"{SCHEMA}, n_removed string, row int")
    deduplicated_df = corpus_pipeline.remove_duplicate_passages(spark, documents_df, "")
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df, [*unchanged_rows, (*make_document(2, "é😀"), *extra_values)]
    )


def test_empty_input_preserves_schema_between_stages(spark, frame):
    df = empty_df = frame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == empty_df.dtypes
        df = stage(spark, df, "")
    assert df.collect() == []


def test_runs_without_library_installed_on_executors(frame, tmp_path):
    rows = [
        make_document(n, apply_random_edits(random_text(1, 200), n, 1))
        for n in range(2)
    ]
    frame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    script = Path(corpus_pipeline.__file__).resolve()
    submit_args = (
        "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    result = subprocess.run(
        [sys.executable, script, tmp_path, tmp_path / "pieces"],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert set(pq.read_table(tmp_path / "pieces")["doc_id"].to_pylist()) == {0}
