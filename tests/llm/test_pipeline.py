"""The corpus pipeline from raw documents to token ids, on small made-up tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import bpe


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and poor texts with labels, copies, near copies, benchmark passages, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8)))
    text = lambda good, n: "\n".join(" ".join(word() + ("" if good else rng.choice(["***", "###"])) for _ in range(15)) + "." for _ in range(n))
    good = [text(True, rng.randint(3, 9)) for _ in range(240)]
    near = good[0].split(" ")
    rows = [(k, t, 1) for k, t in enumerate(good)] + [(500 + k, text(False, 6), 0) for k in range(80)]
    rows += [(900, good[1], None), (901, good[1], None), (902, " ".join([*near[:20], "other", *near[21:]]), None), (903, good[2].split("\n")[0], None)]
    rows += [(904, None, None), (905, "", None), (906, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.length("text").cast("long").alias("n_chars")).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, q, 0) for k, _, q in rows if q is not None], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", good[3]), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, {k: t for k, t, _ in rows}


def test_every_stage_takes_effect(spark, folder):
    path, texts = folder
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns
        docs = docs.checkpoint()
        left[name] = {r.doc_id for r in docs.collect()}
    rejected, one, clean = left["quality classifier"], left["n-gram Jaccard join"], left["benchmark decontamination"]
    assert len([k for k in rejected if 500 <= k < 580]) < 8 and len([k for k in rejected if k < 240]) > 230
    assert not {900, 901} & {r.doc_id for r in docs.where("text <> ''").collect()}
    assert {r.n_chars == len(r.text or "") for r in docs.collect() if r.text is not None} == {True}
    assert 902 not in one and one - clean == {3} & one


def test_the_whole_pipeline_ends_in_token_ids(spark, folder):
    path, texts = folder
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    found = bpe.decode(corpus_pipeline.run(spark, path), ranks).collect()
    assert len(found) > 200 and all(r.n_tokens == len(r.token_ids) for r in found)
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in found if 4 < r.doc_id < 240)
