"""From raw documents to a training mix.

Each stage works on the documents (doc_id, text, lang, source, n_chars) that the one
before kept. Between stages the documents are written to the session's shared folder and
read again, so a lost executor costs a stage's unfinished tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.llm import decontamination, mixing, quality, simhash, target_ratio
from rowtrail.llm.jobs import quality_model
from rowtrail.sources.tables import read_table
from rowtrail.workspace import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a model of the quality labels in ``base_dir`` rates low."""
    model = quality_model(read_table(spark, base_dir, "labels"), docs)
    return docs.where(quality.grade(model, "text")["kept"])


def keep_well_formed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the surface rules or read unlike trusted text."""
    return target_ratio.apply_rules(docs).where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark in ``base_dir``."""
    return docs.where(F.size(decontamination.leaked_items(read_table(spark, base_dir, "benchmark"), "text")) == 0)


def take_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut or repeat the sources to their weights; ``taken`` says how many words to read."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_well_formed),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", take_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "documents")
        stage(spark, docs, base_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
