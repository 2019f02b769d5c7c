"""The job that lists benchmark items in documents bears items without an id."""

from __future__ import annotations

from rowtrail.llm import jobs
from rowtrail.workspace import new_folder

KNOWN = "which planet of the solar system has the shortest year and the fastest orbit"
UNNAMED = "how many moons does the largest planet have when counted from a small telescope"


def test_items_without_an_id(spark):
    folder = new_folder(spark, "tables")
    docs = [(1, f"so {KNOWN} then"), (2, f"so {UNNAMED} then"), (3, "nothing of the kind"), (4, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    items = [(7, KNOWN), (None, UNNAMED), (8, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert found == {(1, 7), (2, None)}
