"""The stages keep clean documents and act on the others; the texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_stages_act_on_planted_documents(spark, tmp_path):
    rng = random.Random(1)
    pool = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    docs = [(i, text(60)) for i in range(300)]
    toxic = {i for i in range(0, 300, 3)}
    docs = [(i, t + " idiot " + text(5) + " stupid" if i in toxic else t) for i, t in docs]
    clean, passage = docs[1][1], text(40)
    docs += [(400, clean + " more"), (401, text(30) + " " + passage), (402, text(30) + " password=hunter22 " + text(9)), (403, None), (404, ""), (405, "")]
    table = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in docs], COLUMNS)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r for r in out.collect()}
    assert all(r.exact for r in kept.values())
    assert not {400, 401} & set(kept) and {402, 403, 404, 405} <= set(kept)
    wrong = (set(range(300)) - toxic) ^ {i for i in kept if i < 300}
    assert len(wrong) <= 15
    masked = corpus_pipeline.mask_secrets(spark, table, "").where("doc_id = 402").first()
    assert "hunter22" not in masked.text and "[secret]" in masked.text and masked.n_chars == len(masked.text)


def test_stages_take_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, str(tmp_path)).select(*none.columns).where(F.col("doc_id") > 0).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_stages_keep_extra_columns(spark, tmp_path):
    extra = {name: name for name in ("toxicity", "spans", "id", "text_hash", "doc", "masked", "ids", "decoded", "component_id", "label", "matches")}
    docs = spark.createDataFrame([(i, f"some words {i} password=abcdef{i}", None, "s", 9) for i in range(5)], COLUMNS).withColumns({c: F.lit(v) for c, v in extra.items()})
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nothing of it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert all(r[c] == v for r in out.collect() for c, v in extra.items())
    assert corpus_pipeline.tokenize(spark, docs, "").where("exact").count() == 5
