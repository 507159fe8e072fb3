"""The stages from documents to sequences, run one after the other on a small table."""

import os

import numpy as np

import corpus_pipeline
from applens.llm.common import read_table


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents").cache()
    columns, size = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0 < docs.count() <= size
        size = docs.count()
    assert docs.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_what_each_stage_leaves(spark):
    draw = np.random.default_rng(8)  # all texts are made up
    words = lambda n: " ".join(f"w{k}" for k in draw.integers(0, 50_000, n))
    copied, long, passage = words(80), words(6000), words(50)
    fronts, alone = [words(70), words(70)], words(90)
    texts = {1: copied, 2: copied, 3: long, 4: f"{long} end", 5: f"{fronts[0]} {passage}", 6: f"{fronts[1]} {passage}", 7: alone}
    docs = spark.createDataFrame([(k, t, f"s{k}", len(t)) for k, t in texts.items()], "doc_id long, text string, source string, n_chars long")
    left = lambda df: {r.doc_id: r.text for r in df.collect()}

    docs = corpus_pipeline.exact_dedup(spark, docs, "")
    assert left(docs) == {k: t for k, t in texts.items() if k != 1}
    docs = corpus_pipeline.near_dedup(spark, docs, "")
    kept = left(docs)
    assert len({3, 4} & set(kept)) == 1 and set(kept) - {3, 4} == {2, 5, 6, 7}
    docs = corpus_pipeline.passage_dedup(spark, docs, "")
    assert left(docs) == kept | {5: fronts[0], 6: fronts[1]}
    packed = corpus_pipeline.pack(spark, docs, "")
    assert packed.groupBy().sum("n_words").first()[0] == sum(len(t.split()) for t in left(docs).values())
