"""Documents that share an id but not a text: none is lost or changed for the other's sake."""

from __future__ import annotations

from tillsight.llm import line_dedup, simhash

COPY = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
THIRD = " ".join(f"third{i}" for i in range(60))


def test_near_duplicates_go_by_id_and_text(spark):
    rows = [(1, COPY), (2, COPY), (2, OTHER), (3, THIRD), (3, OTHER), (None, COPY)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, COPY), (2, OTHER), (3, THIRD), (None, COPY)], key=str)
    groups = {(r["doc_id"], r["component"]) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(1, 1), (2, 1), (2, 2), (3, 3), (3, 2), (None, None)}


def test_repeated_lines_go_by_id_and_text(spark):
    rows = [(1, "a line that many share\nfirst of its kind"), (2, "a line that many share\nsecond"),
            (2, "stands nowhere else\na line that many share")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted(r["text"] for r in line_dedup.drop_repeated_lines(docs).collect())
    assert texts == ["a line that many share\nfirst of its kind", "second", "stands nowhere else"]
