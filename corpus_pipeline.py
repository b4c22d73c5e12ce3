"""Prepare a training corpus: drop poor texts, near copies and repeated passages, mix the sources, tokenize.

``run(spark, data_dir)`` applies STAGES to the documents table.  Each stage is written and read again before
the next one starts, so a lost executor never repeats finished stages.  The tokens come in the order of the
mixture, and writing them keeps it; after reading them again, sort by (slot, doc_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import byte_bpe, mixing, near_texts, quality, queries, repeats
from sparkmine.session import cut_lineage


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that more likely than not reach grade 1; null and empty texts go."""
    model = quality.train(queries.graded_documents(docs, queries.table(spark, data_dir, "labels")), levels=3)
    good = quality.grade(docs, model).where(F.col("at_least")[0] >= 0.5).select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-equal texts."""
    return docs.join(near_texts.near_texts(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that one with a smaller id has; halves of characters go too."""
    whole = F.pandas_udf(lambda kept: kept.map(lambda b: b.decode("utf-8", "ignore")), "string")
    kept = repeats.remove_repeats(docs).select("doc_id", whole("kept").alias("text"))
    others = docs.drop("text", "n_chars")
    return others.join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def in_mixture(docs: DataFrame) -> DataFrame:
    """Every document with its ``slot`` in the mixture, in that order.  Slots depend only on ids and sources."""
    slots = cut_lineage(mixing.mix_sources(docs, mixing.smoothed_weights(docs)).select("doc_id", "slot"))
    return docs.join(slots, "doc_id").orderBy("slot", "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, in the order of the mixture: readers that take rows or files in order see each source at its weight."""
    return in_mixture(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(slot, doc_id, n_tokens, ids, decoded_sha256): the token ids of every text, in the order of the mixture.

    Spark doesn't read files in order, so the slots are worked out again here.  Texts are sorted before they are
    encoded, as a sort reads its input twice.
    """
    placed = in_mixture(docs).select(F.struct("slot", "doc_id").alias("place"), "text")
    tokens = byte_bpe.tokenize(placed, queries.multilingual_ranks(spark), doc_id="place")
    return tokens.select("doc_id.slot", "doc_id.doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), batch_bytes="4m")
    # Reading the last result again would lose its order.
    return STAGES[-1][1](spark, docs, data_dir)
