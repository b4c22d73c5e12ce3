"""The operators applied to the tables of a data folder.  Each job reads its tables whole and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import byte_bpe, collocations, decontaminate, fingerprints, language, mixing, near_texts, near_vectors, quality, repeats, toxicity, url_filter

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that flattens the natural sizes of the sources."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


def multilingual_ranks(spark: SparkSession) -> dict[bytes, int]:
    return byte_bpe.read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokens = byte_bpe.tokenize(table(spark, data_dir, "documents"), multilingual_ranks(spark))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, grade): 0 for documents marked as poor, 1 for good but toxic ones, 2 for the rest."""
    marks = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))
    return docs.select("doc_id", "text").join(marks, "doc_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document (0 to 2), and whether it is likely to reach grade 1."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(graded_documents(docs, table(spark, data_dir, "labels")), levels=3)
    found = quality.grade(docs, model)
    return found.select("doc_id", "expected_grade", F.col("at_least")[0].alias("p_acceptable"), F.col("at_least")[1].alias("p_good"), (F.col("at_least")[0] >= 0.5).alias("accepted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, judged by labelled examples from four fifths of the ids."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    index = toxicity.train(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").where(~held_out), "doc_id"))
    return toxicity.score(docs, index).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def fingerprint_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edit_trial(table(spark, data_dir, "documents"))


def near_vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and class of every embedding; the smallest id of each class stays."""
    found = near_vectors.near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-equal texts of every document; the smallest id of each class stays."""
    found = near_texts.near_texts(table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by URL_RULES and by the links between hosts."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, with a digest of the items' ids."""
    found = decontaminate.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that hold together best, for every language."""
    return collocations.collocations(table(spark, data_dir, "documents"))
