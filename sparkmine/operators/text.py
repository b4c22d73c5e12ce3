"""Text mining over token arrays: vocabularies, id sequences, word lexicons, lexicon
sentiment and term association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .relational import global_positions


def vocabulary(docs: DataFrame, id_col: str, tokens: str = "tokens") -> DataFrame:
    """(term, count, docs, term_id): occurrences, posts containing the term, and the rank by
    count descending then term — numbered without a single-partition window."""
    occ = docs.select(id_col, F.explode(tokens).alias("term"))
    per = occ.groupBy("term").agg(F.count(F.lit(1)).alias("count"), F.count_distinct(id_col).alias("docs"))
    ranked = global_positions(per, [F.col("count").desc(), F.col("term")], "term_id")
    return ranked.select("term", "count", "docs", F.col("term_id").cast("int"))


def to_sequences(docs: DataFrame, id_col: str, vocab: DataFrame, length: int, tokens: str = "tokens") -> DataFrame:
    """Token arrays mapped to term ids in order, unknown terms dropped, cut to the last ``length``
    ids and left-padded with zeros.  Returns (id, sequence, n_known)."""
    pos = docs.select(id_col, F.posexplode(tokens).alias("pos", "term"))
    known = pos.join(vocab.select("term", "term_id"), "term")
    seq = known.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("pos", "term_id"))).alias("_s"))
    ids = F.transform(F.coalesce(F.col("_s"), F.array()), lambda s: s["term_id"])
    out = docs.select(id_col).join(seq, id_col, "left").withColumn("_ids", ids)
    n = F.size("_ids")
    tail = F.when(n > length, F.slice("_ids", n - length + 1, length)).otherwise(F.col("_ids"))
    pad = F.concat(F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(tail), F.lit(0))), tail)
    return out.select(id_col, pad.cast("array<int>").alias("sequence"), n.cast("int").alias("n_known"))


def word_lexicon(senses: DataFrame) -> DataFrame:
    """Word-level lexicon from sense rows (terms 'word#sense' separated by blanks).

    Per word: senses (rows containing it once), mean positive, negative and objective
    scores, and the most frequent sense label (ties: 'neutral' if tied in, else the
    alphabetically first)."""
    label = (F.when(F.col("pos_score") > F.col("neg_score"), "positive")
             .when(F.col("pos_score") < F.col("neg_score"), "negative").otherwise("neutral"))
    words = F.array_distinct(F.transform(F.filter(F.split(F.col("terms"), " "), lambda t: t != ""),
                                         lambda t: F.lower(F.substring_index(t, "#", 1))))
    rows = senses.select("synset_id", "pos_score", "neg_score", label.alias("label"), F.explode(words).alias("word"))
    agg = rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("senses"), F.avg("pos_score").alias("pos_mean"), F.avg("neg_score").alias("neg_mean"),
        F.avg(1 - F.col("pos_score") - F.col("neg_score")).alias("obj_mean"),
        F.count_if(F.col("label") == "positive").alias("_p"), F.count_if(F.col("label") == "negative").alias("_n"),
        F.count_if(F.col("label") == "neutral").alias("_u"))
    top = F.greatest("_p", "_n", "_u")
    best = (F.when(F.col("_u") == top, "neutral").when(F.col("_n") == top, "negative").otherwise("positive"))
    return agg.select("word", "senses", "pos_mean", "neg_mean", "obj_mean", best.alias("label"))


def lexicon_counts(docs: DataFrame, id_col: str, lexicon: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Positive and negative token occurrences per document and the majority label."""
    occ = docs.select(id_col, F.explode(tokens).alias("word"))
    lab = occ.join(lexicon.select("word", "label"), "word")
    cnt = lab.groupBy(id_col).agg(F.count_if(F.col("label") == "positive").alias("n_pos"),
                                  F.count_if(F.col("label") == "negative").alias("n_neg"))
    out = docs.select(id_col).join(cnt, id_col, "left").fillna(0, ["n_pos", "n_neg"])
    lbl = (F.when(F.col("n_pos") > F.col("n_neg"), "positive").when(F.col("n_neg") > F.col("n_pos"), "negative")
           .otherwise("neutral"))
    return out.select(id_col, F.col("n_pos").cast("int"), F.col("n_neg").cast("int"), lbl.alias("label"))
