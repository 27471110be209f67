"""The corpus pipeline, stage by stage, on made-up documents with odd rows and columns."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

#: Names that the stages use for columns of their own.
CLASHING = ["hits", "hits_words", "gone", "gone_id", "gone_digest", "id_key", "digest_key", "token_ids", "quality_score",
            "group", "node", "row", "size", "first", "component", "keep_id", "id", "digest", "features", "label"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    words = [f"word{i}" for i in range(3000)]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [draw(80) for _ in range(200)]
    passage = draw(15)
    texts[10] = texts[3]                                    # an exact copy
    texts[11] = texts[4].replace(" ", "\n")
    texts[12] = texts[5] + " more"                          # a near copy
    texts[13] = f"{draw(30)} {passage} {draw(30)}"          # a benchmark passage
    for i in range(150, 200):
        texts[i] = texts[i].upper()                         # what the labels call bad
    rows = [(i, t) for i, t in enumerate(texts)] + [(200, None), (201, ""), (None, draw(50)), (20, texts[20])]
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *[f"{k} AS {name}" for k, name in enumerate(CLASHING)]).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)], "doc_id long, quality int"
                          ).write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(
        f"{out}/benchmark.parquet")
    return out


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = {(r.doc_id, r.text) for r in docs.collect()}
        out = stage(spark, docs, folder)
        rows = out.collect()
        own = [f"{c}" for c in docs.columns]
        assert out.columns[:len(own)] == own, name
        assert all(r[c] == k for r in rows for k, c in enumerate(CLASHING)), name
        if name != "tokens":
            assert {(r.doc_id, r.text) for r in rows} <= before
        docs = spark.createDataFrame(rows, out.schema) if name != "tokens" else docs
    ids = [r.doc_id for r in rows]
    kept = set(range(150)) - {10, 11, 12, 13}
    assert sorted(kept - set(ids)) == []
    assert not {10, 11, 12, 13, *range(152, 200)} & set(ids)
    assert ids.count(20) == 1 and None in ids


def test_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
