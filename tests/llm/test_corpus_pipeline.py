"""The stages of the corpus pipeline on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from odd_texts import ODD, documents, prose
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Documents with labels; the junk is damaged on purpose for the test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(99, 60)
    good = [prose(k, 120) for k in range(100, 160)]
    junk = [" ".join(w + "###" for w in prose(k, 80).split()) for k in range(40)]
    passages = [f"{prose(k, 80)} {shared} {prose(k + 500, 80)}" for k in range(200, 205)]
    texts = [*good, *junk, *passages, good[0], good[1] + " end", *ODD]
    documents(spark, texts).drop("size").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 60), 0) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def table(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_all_stages(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & set(range(60, 100))  # junk
    assert len(kept & {0, 105}) == 1 and len(kept & {1, 106}) == 1  # copies
    assert set(range(100, 105)) <= kept  # without their shared passage
    assert all(prose(99, 60) not in r.text for r in rows)
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in rows)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_keeps_columns_and_takes_an_empty_table(spark, data_dir, name, stage):
    clashing = ["p_top", "expected_grade", "n_words", "n_removed", "kept_text", "kept", "component_id"]
    docs = table(spark, data_dir).withColumns({c: F.lit(c) for c in clashing})
    out = stage(spark, docs, data_dir)
    assert out.columns[:len(docs.columns)] == docs.columns
    assert out.filter(" AND ".join(f"{c} = '{c}'" for c in clashing)).count() == out.count() > 0
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_unique_texts_that_share_an_id_stay(spark, data_dir):
    docs = table(spark, data_dir).filter("doc_id IN (2, 3)")
    other = docs.filter("doc_id = 3").withColumn("doc_id", F.lit(2).cast("long"))  # a copy of 3 under the id of 2
    assert ids(corpus_pipeline.keep_one_of_each(spark, docs.unionAll(other), data_dir)) in ([2, 3], [2, 2])
