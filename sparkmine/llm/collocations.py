"""Phrases whose words belong together, from all phrases of up to three words that occur often enough.

Most phrases are rare, and counting them all exactly would move more data than the texts have.  So the first
pass counts 32-bit prints of phrases, dealt into ranges of a hash.  Each range merges its counts into a
Misra-Gries summary: whenever more prints than its capacity are left, the count of the largest one beyond it is
taken off all.  As the capacity is the mass of the range divided by ``least``, no print loses ``least`` or more,
and every frequent phrase survives.  The survivors mark bits of a table of fixed size.  The second pass counts
the texts of marked phrases exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.near_texts import mix
from sparkmine.session import cut_lineage

LONGEST = 3
#: Ranges of hashes.  There are more when a range would get over RANGE_PHRASES phrases, repeats included.
RANGES, RANGE_PHRASES = 4096, 50_000_000
#: Bits of the table of survivors (16 MB).  More frequent phrases than bits make the second pass slower, not wrong.
TABLE_BITS = 2**27
#: Texts are counted together until they have about this many bytes.
CHUNK_BYTES = 8_000_000

BREAKS = b".,;:!?\n\x0b\x0c\r"
_one_break = bytes.maketrans(BREAKS, b"." * len(BREAKS))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, distinct words, number of each word in order of place) for texts of one language; word 0 is a break."""
    waiting: dict[str, list[bytes]] = {}

    def numbered() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, texts in waiting.items():
            numbers, found = _Numbers({b".": 0}), b" . ".join(texts).split()
            at = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
            yield lang, list(numbers), at
        waiting.clear()

    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            waiting.setdefault(lang, []).append(text.lower().translate(_one_break).replace(b".", b" . "))
            size += len(text)
            if size > CHUNK_BYTES:
                yield from numbered()
                size = 0
    yield from numbered()


def _hash(values: list) -> np.ndarray:
    return pd.util.hash_array(np.array(values, object), categorize=False)


def _phrases(lang: str, known: list[bytes], at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, places, hashes) of all phrases of one, two and three words that no break cuts."""
    of_word = _hash(known)[at]
    hashes, whole = mix(of_word + _hash([lang])), at != 0
    for size in range(1, LONGEST + 1):
        if size > 1:
            hashes = mix(hashes[:-1] * np.uint64(31) + of_word[size - 1 :])
            whole = whole[:-1] & (at[size - 1 :] != 0)
        yield size, np.flatnonzero(whole), hashes[whole]


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def merge_summaries(parts: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One summary (prints, counts) of at most ``capacity`` prints, and how much each count may have lost."""
    prints, counts = np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.diff(prints.astype(np.int64), prepend=-1))
    prints, counts = prints[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(prints) <= capacity:
        return prints, counts, 0
    lost = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    left = counts > lost
    return prints[left], counts[left] - lost, lost


def frequent_table(texts: DataFrame, ranges: int, least: int) -> np.ndarray:
    """The table of bits: set wherever a phrase of (lang, text) may occur ``least`` times or more."""
    bits = -(-TABLE_BITS // ranges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, known, at in _chunks(batches):
            hashes = np.concatenate([h for _, _, h in _phrases(lang, known, at)])
            keys, counts = np.unique((_range_of(hashes, ranges) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF)), return_counts=True)
            if not len(keys):
                continue
            part = (keys >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            slices = lambda values: pa.array([values[i:j].astype("<u4").tobytes() for i, j in zip(first, [*first[1:], len(part)], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(np.add.reduceat(counts, first)), slices(keys), slices(counts)], ["part", "mass", "prints", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(part: int, waiting: list, capacity: int, lost: int) -> pa.RecordBatch:
            prints, counts, more = merge_summaries(waiting, capacity)
            table = np.zeros(bits, bool)
            table[prints[counts + lost + more >= least].astype(np.uint64) * np.uint64(bits) >> np.uint64(32)] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([np.packbits(table).tobytes()], pa.binary())], ["part", "bits"])

        now, waiting, size, capacity, lost = None, [], 0, 0, 0
        for batch in batches:
            for part, mass, prints, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now:
                    if now is not None:
                        yield marked(now, waiting, capacity, lost)
                    now, waiting, size, capacity, lost = part, [], 0, mass // least, 0
                waiting.append((np.frombuffer(prints, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64)))
                size += len(waiting[-1][0])
                if size > 2 * capacity + 100_000:
                    prints, counts, more = merge_summaries(waiting, capacity)
                    waiting, size, lost = [(prints, counts)], len(prints), lost + more
        if now is not None:
            yield marked(now, waiting, capacity, lost)

    parts = texts.mapInArrow(count, "part long, mass long, prints binary, counts binary")
    # The mass of a range has to be known before its first summaries are merged.
    ready = parts.withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
    table = np.zeros((ranges, -(-bits // 8)), np.uint8)
    for row in ready.mapInArrow(merge, "part long, bits binary").collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table


def count_marked(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """(lang, phrase, size, n): exact counts of all phrases that the table marks."""
    ranges, bits = len(table), -(-TABLE_BITS // len(table))
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, known, at in _chunks(batches):
            for size, places, hashes in _phrases(lang, known, at):
                bit = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(bits) >> np.uint64(32)
                places = places[shared.value[_range_of(hashes, ranges), bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1 == 1]
                same = at[places]
                for k in range(1, size):  # numbers of words, so equal keys are equal phrases
                    same = np.unique(same, return_inverse=True)[1] * len(known) + at[places + k]
                _, first, counts = np.unique(same, return_index=True, return_counts=True)
                texts = [b" ".join([known[w] for w in at[p : p + size].tolist()]) for p in places[first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(texts), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                                                  pa.array([size] * len(texts), pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """(lang, phrase, size, n): every phrase of one to three words with ``least`` occurrences or more in a language.

    Texts are cut into pieces at ``.,;:!?`` and line breaks and those into words at blanks and tabs; only A to Z are
    lower-cased.  Overlapping occurrences count.  Null texts are empty, and a null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(RANGES, size // 2 // RANGE_PHRASES)  # texts have about one phrase for two bytes
    counts = count_marked(texts, frequent_table(texts, ranges, least))
    return counts.where(F.col("n") >= least)


def score_phrases(counts: DataFrame, absorbed: float = 0.5) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of two words or more, from the counts of all frequent phrases.

    A phrase with ``a`` occurrences is cut in two where that explains it best: ``l`` and ``r`` are the counts of
    the parts and ``score`` is a * a / (l * r) in millionths, rounded down, the lowest over the cuts.  Phrases that
    lie in a longer one with at least ``absorbed`` times their count are left out.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = phrases.select("lang", "phrase", "size", "a", words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "size", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice("w", F.col("k") + 1, F.col("size")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals have 38 digits, enough for counts up to a quadrillion.
    score = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000BD) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    pairs = F.array(*[F.array_join(F.slice(words, at, 2), " ") for at in range(1, LONGEST)])
    inner = phrases.where(F.col("size") == LONGEST).select("lang", F.col("a").alias("longer"), F.explode(pairs).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < absorbed * F.col("a"))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, absorbed: float = 0.5) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of two or three words of every language.

    ``n`` is the number of words of the language.  Ties go to the more frequent phrase, then to the first one in
    byte order.  See ``frequent_phrases`` for words, nulls and breaks, and ``score_phrases`` for the score.
    Repeated rows count as often as they occur, an empty table gives no rows, and other columns are ignored.
    """
    counts = cut_lineage(frequent_phrases(docs, least))
    totals = docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(count_words(F.coalesce("text", F.lit("")))).alias("n"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]

    def first(rows: DataFrame, *group: Column | str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)

    # The best of each share of a language's phrases come first, so that no task sorts them all.
    shares = first(score_phrases(counts, absorbed), "lang", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    return first(shares, "lang").join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def count_words(text: Column) -> Column:
    """The number of words between blanks, tabs and breaks."""
    return F.regexp_count(text, F.lit(r"[^ \t.,;:!?\x0A-\x0D]+")).cast("long")
