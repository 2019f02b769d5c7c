"""Bounded samples of labelled documents, to learn small models from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that models are judged on and never learn from.

    A null doc_id is in no fold: it is neither held out nor learned from.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(labels: DataFrame, docs: DataFrame, per_label: int) -> pd.DataFrame:
    """Texts of about ``per_label`` documents of each label that are not held out.

    ``labels`` has (doc_id, label) and ``docs`` (doc_id, text). The sample is picked by a
    hash of the doc_id, so it is the same in every run, and its ids are few enough to send to
    every task that reads the texts. Null labels and ids are left out. Returns text and
    label, in the order of the hash.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.select("doc_id", "label")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "label": []})
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))])
    picked = known.where(place < share[F.col("label")]).withColumn("place", place).dropDuplicates(["doc_id"])
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("place", "doc_id", "text", "label")
    return found.toPandas().sort_values(["place", "doc_id"])[["text", "label"]].reset_index(drop=True)
