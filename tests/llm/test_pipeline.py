"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

VOCABULARY = [f"word{i}" for i in range(400)]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def _folder(spark, docs, labels, items) -> str:
    root = tempfile.mkdtemp(prefix="tillsight-corpus-")
    for name, rows, schema in (
            ("documents", [(i, t, "en", "web", len(t or "")) for i, t in docs],
             "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int"),
            ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_stage_takes_out_its_own_documents(spark):
    rng = random.Random(21)
    good = {i: _prose(rng, 120) for i in range(1, 240, 2)}
    junk = {i: f"{rng.choice(VOCABULARY)} " * 120 for i in range(0, 240, 2)}
    labels = [(i, i % 2) for i in range(200)] + [(220, None), (None, 1)]
    item = _prose(rng, 20)
    extra = [(1000, good[1].upper()), (1001, good[3]), (1001, good[3]),  # copies; the larger id stays
             (1002, f"{good[5]} more"),  # a near copy; the smaller id stays
             (1003, f"{_prose(rng, 60)} {item} {_prose(rng, 60)}"), (None, _prose(rng, 120))]
    root = _folder(spark, [*good.items(), *junk.items(), *extra], labels, [(1, item), (2, None)])
    pieces = corpus_pipeline.run(spark, root)
    kept = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert kept == set(good) - {1, 3} | {1000, 1001, None}


def test_stages_keep_columns_and_odd_rows(spark):
    docs = [(1, None), (2, ""), (2, ""), (3, "One"), (None, "one two"), (4, "É " * 3000)]
    root = _folder(spark, docs, [], [])
    table = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, root).columns == table.columns
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()]
    # The texts without words are one; the others differ.
    assert sorted(ids, key=str) == [2, 3, 4, None]
    empty = _folder(spark, [], [], [])
    assert corpus_pipeline.run(spark, empty).count() == 0
