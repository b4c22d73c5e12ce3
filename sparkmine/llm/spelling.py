"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word gets a mark at its end and is turned through all rotations.  Two words that differ in one letter have
rotations that agree up to that letter, which then stands last.  Sorted by what comes before the last letter,
the neighbours of a word therefore lie next to each other: those with another letter there, and the shorter word
that ends before it.  Such a run has at most one word for each letter and the shorter one, however many words
there are, so a scan of the runs finds all neighbours without comparing pairs.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage, release

END = "$"
LETTERS = r"[a-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in every text, with A to Z in lower case.  Null texts have none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def neighbours(counts: DataFrame) -> DataFrame:
    """(word, n_near, nearest): how many words lie within one letter of each word that has any, and the most frequent one.

    ``counts`` has (word, n) without repeats; words don't contain the end mark.  ``nearest`` is a struct
    (rank, word), smallest first by descending ``n`` and then by code points.
    """
    marked = F.concat("word", F.lit(END))
    places = F.sequence(F.lit(1), F.length(marked))
    turned = counts.select("word", "n", F.explode(F.transform(places, lambda at: F.concat(F.substring(marked, at + 1, F.length(marked)), F.substring(marked, F.lit(1), at)))).alias("turned"))
    last = F.right("turned", F.lit(1))
    # A rotation ends a run as the shorter word, and belongs to another one by its last letter.
    shorter = turned.select("word", "n", F.col("turned").alias("run"), F.lit(None).cast("string").alias("letter"))
    longer = turned.where(last != END).select("word", "n", F.expr("left(turned, length(turned) - 1)").alias("run"), last.alias("letter"))
    run = Window.partitionBy("run")
    best = run.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Of equal letters in a row only the last one counts as inserted, or the same two words would meet twice.
    inserted = F.col("letter") != F.left("run", F.lit(1))
    entries = shorter.unionByName(longer).select("word", "run", "letter", F.struct((-F.col("n")).alias("rank"), "word").alias("rank"), F.coalesce(inserted, F.lit(False)).alias("inserted"))
    scanned = entries.select("word", "letter", "inserted", "rank", F.count("letter").over(run).alias("letters"), F.count_if("inserted").over(run).alias("insertions"),
                             (F.count("*").over(run) - F.count("letter").over(run)).alias("shorter"), F.first("rank").over(best).alias("first"), F.nth_value("rank", 2).over(best).alias("second"))
    near = F.when(F.col("letter").isNull(), F.col("insertions")).otherwise(F.col("letters") - 1 + F.when(F.col("inserted"), F.col("shorter")).otherwise(0))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.where("letters + shorter > 1").groupBy("word").agg(F.sum(near).alias("n_near"), F.min(other).alias("nearest"))


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the likely right form of every word, from the words of a corpus.

    ``words`` has one row for each occurrence, in column ``word``.  Those of ``shortest`` letters or more that occur
    ``least`` times are compared.  ``form`` is the most frequent word within one letter, if it is ``ratio`` times
    as frequent as the word itself; ties go to the first by code points.  ``root`` is the end of the chain of forms, the word itself if it has none.

    Null words are left out, an empty table gives no rows, and other columns are ignored.
    """
    counts = cut_lineage(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    near = neighbours(counts)
    form = F.when(-F.col("nearest.rank") >= ratio * F.col("n"), F.col("nearest"))
    found = cut_lineage(counts.join(near, "word", "left").select("word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-form["rank"]).alias("form_n")))

    # Every step of a chain is ``ratio`` times as frequent, so chains are short.
    forms = found.where("form is not null").select(F.col("word").alias("end"), F.col("form").alias("next"))
    ends, moving = [], cut_lineage(forms.select(F.col("end").alias("word"), F.col("next").alias("end")))
    while moving.take(1):
        step = moving.join(forms, "end", "left")
        ends.append(cut_lineage(step.where("next is null").select("word", F.col("end").alias("root"))))
        moving = cut_lineage(step.where("next is not null").select("word", F.col("next").alias("end")), replaces=[moving])
    release(moving)
    roots = found.where("form is null").select("word", F.col("word").alias("root"))
    for done in ends:
        roots = roots.unionByName(done)
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
