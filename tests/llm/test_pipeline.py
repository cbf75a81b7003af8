"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from tripledger.workspace import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"
NOTICE = "All rights reserved by the made-up company of this test"


def prose(seed):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=120))


def written(spark, df):
    path = new_run_dir(spark, "test-stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_stages_do_their_work_and_keep_the_rest(spark):
    rows = [(i, f"{prose(i)}\n{NOTICE}", "en", f"s{i % 2}", 0, "mine", 1) for i in range(12)]
    rows += [rows[0], (50, rows[3][1], None, None, None, None, None), (51, "too short", "en", "s0", 9, "", 0), (None,) * 7]
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    docs = written(spark, stages["quality rules"](spark, docs, ""))
    assert sorted(r.doc_id for r in docs.collect()) == [0, *range(12), 50]
    docs = written(spark, stages["line dedup"](spark, docs, ""))
    assert {r.doc_id for r in docs.collect() if NOTICE in r.text} == {50}
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    docs = written(spark, stages["near duplicates"](spark, docs, ""))
    assert sorted(r.doc_id for r in docs.collect()) == list(range(12))
    before = docs.columns
    docs = written(spark, stages["source mix"](spark, docs, ""))
    assert docs.columns == before and docs.count() >= 6
    packed = written(spark, stages["packing"](spark, docs, "")).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("rows", [[], [(None,) * 7] * 2])
def test_stages_pass_empty_and_null_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        found = written(spark, stage(spark, docs, ""))
        assert name == "packing" or found.columns == docs.columns
        assert found.count() == (0 if name == "quality rules" else len(rows))
