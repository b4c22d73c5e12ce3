"""Find passages of benchmark items in documents by a set join on word shingles.

An item is cut into windows of consecutive words.  A window occurs in a document only if all its shingles do,
so it is enough to look where its rarest one is.  A document is scanned once for shingles that any item has;
these are few, and every later step works on them alone: they are counted, the rarest one of each window gives
the places where the window could lie, places that would cross the ends of the document go, and at the others
the shingles that cover the window are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5
#: Shingles of the benchmark are sent to every executor up to this number (some 100 MB); beyond it, Spark shuffles both sides.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """Letters and digits between ASCII signs and blanks, with A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window, shingles): the distinct windows of every item; ``shingles`` has their texts in order of place."""
    length, width = F.least(F.size("words"), F.lit(window_words)), F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    cut = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.slice("words", at, length))).alias("window"))
    shingles = F.transform(F.sequence(F.lit(1), F.size("window") - width + 1), lambda at: F.array_join(F.slice("window", at, width), " "))
    return cut.distinct().select("item_id", "window", shingles.alias("shingles"))


def known_shingles(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(row, doc_id, n_words, place, shingle, head): where the documents have shingles that ``known`` (shingle, width) lists.

    Every document has one more row, marked as ``head``, so that it isn't lost when it has none of them.
    """
    widths = sorted(r.width for r in known.select("width").distinct().collect()) or [SHINGLE_WORDS]  # five at most
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    following = F.arrays_zip(*[F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(widths[-1])])
    placed = split.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer(following).alias("place", "next"))
    shingle = [F.when(F.col("place") + w <= F.col("n_words"), F.concat_ws(" ", *[F.col("next")[f"w{k}"] for k in range(w)])) for w in widths]
    every = placed.select("row", "doc_id", "n_words", "place", F.posexplode(F.array(*shingle)).alias("nth", "shingle")) if len(widths) > 1 else \
        placed.select("row", "doc_id", "n_words", "place", F.lit(0).alias("nth"), shingle[0].alias("shingle"))
    head = (F.coalesce("place", F.lit(0)) == 0) & (F.col("nth") == 0)
    return every.join(known, "shingle", "left").where(F.col("width").isNotNull() | head).select(
        "row", "doc_id", "n_words", "place", F.when(F.col("width").isNotNull(), F.col("shingle")).alias("shingle"), head.alias("head"))


def find_passages(found: DataFrame, windows: DataFrame) -> DataFrame:
    """(row, start, length, window): every occurrence of a window among the ``found`` shingles."""
    present = found.where("shingle is not null")
    counts = present.groupBy("shingle").agg(F.count("*").alias("n"))
    # Shingles that cover the window side by side; the last one may overlap the one before.
    last = F.size("shingles") - 1
    cover = F.filter(F.transform("shingles", lambda s, at: F.struct(at.alias("at"), s.alias("shingle"))), lambda s: (s["at"] % SHINGLE_WORDS == 0) | (s["at"] == last))
    distinct = windows.select("window", "shingles").distinct()
    rarest = distinct.select("window", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle")).join(counts, "shingle").groupBy("window").agg(
        F.min(F.struct("n", "at", "shingle")).alias("rarest"), (F.count("*") == F.first("size")).alias("complete")).where("complete")
    sought = distinct.select("window", cover.alias("cover")).join(rarest, "window").select("window", "cover", "rarest.at", "rarest.shingle")
    possible = present.join(sought, "shingle").select("row", (F.col("place") - F.col("at")).alias("start"), "n_words", "window", "cover").where(
        (F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words")))
    parts = possible.select("row", "start", "window", F.size("cover").alias("needed"), F.explode("cover").alias("part")).select(
        "row", "start", "window", "needed", (F.col("start") + F.col("part.at")).alias("place"), "part.shingle")
    return parts.join(present.select("row", "place", "shingle"), ["row", "place", "shingle"]).groupBy("row", "start", "window").agg(
        (F.count("*") == F.first("needed")).alias("whole")).where("whole").select("row", "start", F.size("window").alias("length"), "window")


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items): how many words of each document lie in passages of the items, and whose they are.

    A passage is a window of ``window_words`` consecutive words of an item, or a whole item of fewer words.
    ``items`` are the sorted ids, as strings, of the items with such passages in the document.

    Null and empty texts have no words and match nothing.  Every row of ``docs`` gives a row, also if its id is
    null or repeated.  Rows of ``items`` that share an id are one item; an item without an id marks words but
    isn't listed.  Without items nothing is hit, an empty table gives no rows, and other columns are ignored.
    """
    windows = cut_lineage(item_windows(items.select("item_id", "text"), window_words))
    width = F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("width")
    known = windows.select(F.explode("shingles").alias("shingle"), width).distinct()
    found = cut_lineage(known_shingles(docs.select("doc_id", "text"), known))
    passages = cut_lineage(find_passages(found, windows))

    end = F.col("start") + F.col("length")
    reached = F.max(end).over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    hits = passages.groupBy("row", "start").agg(F.max("length").alias("length")).withColumn(
        "new", end - F.least(end, F.greatest(F.col("start"), F.coalesce(reached, F.lit(0))))).groupBy("row").agg(F.sum("new").alias("n_hit"))

    # Documents with the same windows have the same items; these are looked up once for all of them.
    pairs = passages.select("row", "window").distinct()
    same = F.struct(F.count("*"), F.bit_xor(F.xxhash64("window")), F.bit_xor(F.xxhash64("window", F.lit(1)))).alias("same")
    alike = pairs.groupBy("row").agg(same)
    listed = alike.groupBy("same").agg(F.min("row").alias("row")).join(pairs, "row").join(windows.select("window", "item_id"), "window").groupBy("same").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    none = F.array().cast("array<string>")
    named = alike.join(listed, "same").select("row", "items")
    return found.where("head").select("row", "doc_id", "n_words").join(hits, "row", "left").join(named, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
