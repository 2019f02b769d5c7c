"""The text preparation operators over a folder of tables, as (spark, base_dir) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.llm import (
    decontamination,
    html_text,
    language,
    lm_scoring,
    mixing,
    quality,
    samples,
    simhash,
    target_ratio,
    token_alignment,
    toxicity,
    warc,
)
from rowtrail.sources.tables import read_table
from rowtrail.workspace import new_folder


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near copies among all documents by fingerprints at most 3 bits apart."""
    return simhash.near_copies(read_table(spark, base_dir, "documents"))


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page with each payload stored once, and list the records read back."""
    folder = new_folder(spark, "archive")
    warc.write_archive(read_table(spark, base_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    model = language.train(samples.labelled_sample(labels, docs, language.PER_LANGUAGE))
    found = docs.select("doc_id", samples.held_out().alias("held_out"), language.predict(model, "text").alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"), F.col("found.accepted")
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(samples.labelled_sample(labels, docs, toxicity.PER_LABEL))
    scored = docs.select("doc_id", samples.held_out().alias("held_out"), toxicity.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every document by the quality labels that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = quality_model(read_table(spark, base_dir, "labels"), docs)
    found = docs.select("doc_id", samples.held_out().alias("held_out"), quality.grade(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def quality_model(labels: DataFrame, docs: DataFrame) -> quality.QualityModel:
    """Learn quality from the labels (doc_id, quality) of a bounded sample of the documents."""
    graded = labels.select("doc_id", F.col("quality").alias("label"))
    return quality.train(samples.labelled_sample(graded, docs, quality.PER_GRADE))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by surface rules and by how much it reads like trusted text."""
    judged = target_ratio.apply_rules(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "score")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages")
    found = pages.select("page_id", "url", html_text.main_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def target_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by how much more it reads like well-rated text than like all text.

    The target corpus is every document labelled as good and not toxic.
    """
    docs = read_table(spark, base_dir, "documents")
    good = read_table(spark, base_dir, "labels").where("quality = 1 AND toxic = 0")
    return lm_scoring.likeness(docs, good.select("doc_id", F.lit(True).alias("is_target")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds; an item without an id has a null one."""
    docs = read_table(spark, base_dir, "documents")
    found = decontamination.leaked_items(read_table(spark, base_dir, "benchmark"), "text")
    return docs.select("doc_id", F.explode(found).alias("item_id")).withColumn("item_id", F.col("item_id").try_cast("long"))


def tokenizer_agreement(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two public vocabularies cut every document, and how usual its pairs of tokens are.

    ``tokenizers`` is the folder of the vocabulary files, by default that of TOKENIZER_DIR.
    A document without tokens has zeros and an empty ``groups_sha256``.
    """
    known = token_alignment.vocabularies(tokenizers)
    tokens = token_alignment.tokenize(read_table(spark, base_dir, "documents"), known)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = token_alignment.align(tokens, known).select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    counts = token_alignment.pair_counts(tokens, known)
    return aligned.join(token_alignment.link_support(tokens, counts, known), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
