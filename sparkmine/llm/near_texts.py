"""Near-duplicate texts by weighted MinHash over five-word shingles.

A text is a bag: each shingle weighs as much as it occurs.  Every shingle runs Poisson processes over its
weight, cut at 1, 2, 4, 8 and so on; points arrive in order of time and each falls on one place of the
signature, which keeps its earliest point.  Two bags agree on a place with a probability equal to their
weighted Jaccard similarity.  Only points earlier than the latest one in the signature are ever drawn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators import graph
from sparkmine.session import cut_lineage, release

WORDS = 5
#: Bands of places that must agree as a whole.  Pairs of similarity 0.8 are missed once in 20,000 times.
BANDS, ROWS = 25, 5
#: Texts of a band that are compared with as many others at a time, and the shingles that are looked at together.
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 20_000
#: Texts are signed together until they have about this many bytes.
SIGNED_BYTES = 1_000_000

words = re.compile(r"\w+").findall


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of some texts: the place of the text, the hash, and how often it occurs there.

    Texts of fewer words are one shingle, those without words none.
    """
    found = [words(t.lower()) for t in texts]
    sizes = np.array([len(f) for f in found], int)
    if not sizes.sum():
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    h = pd.util.hash_array(np.array([w for f in found for w in f], object))
    width = np.minimum(sizes, WORDS)
    owner = np.repeat(np.arange(len(texts)), sizes - width + (sizes > 0))
    edges = np.concatenate([[0], np.cumsum(sizes - width + (sizes > 0))])
    at = np.arange(len(owner)) + (np.cumsum(sizes) - sizes - edges[:-1])[owner]
    n = width[owner]
    joined = n.astype(np.uint64)
    for k in range(WORDS):
        joined = np.where(k < n, mix(joined * np.uint64(31) + h[np.minimum(at + k, len(h) - 1)]), joined)
    for i, j in zip(edges, edges[1:], strict=False):
        joined[i:j].sort()
    first = np.flatnonzero((np.diff(joined, prepend=~joined[:1]) != 0) | (np.diff(owner, prepend=-1) != 0))
    return owner[first], joined[first], np.diff(first, append=len(joined))


def signatures(texts: int, owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the earliest arrival at each of BANDS * ROWS places.  ``owner`` rises."""
    best = np.full((texts, BANDS * ROWS), np.inf)
    last = np.full(texts, np.inf)
    levels = np.ceil(np.log2(counts)).astype(int) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    owner, seed, count = np.repeat(owner, levels), np.repeat(hashes, levels), np.repeat(counts, levels)
    start = np.where(level == 0, 0, 2.0 ** (level - 1))
    length = np.where(level == 0, 1, start)
    seed = mix(seed + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time, point = np.zeros(len(seed)), 0
    while len(seed):
        point += 1
        draw = mix(seed + np.uint64(point * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) / 2.0**53) / length
        live = time < last[owner]
        owner, seed, time, start, length, count = owner[live], seed[live], time[live], start[live], length[live], count[live]
        where = mix(draw[live])
        inside = start + (where >> np.uint64(32)).astype(float) / 2.0**32 * length < count
        place = ((where & np.uint64(0xFFFFFFFF)) % np.uint64(BANDS * ROWS)).astype(int)
        np.minimum.at(best.reshape(-1), (owner * BANDS * ROWS + place)[inside], time[inside])
        open_texts = owner[np.diff(owner, prepend=-1) != 0]
        last[open_texts] = best[open_texts].max(axis=1)
    return best


def band_keys(texts: list[str]) -> list[np.ndarray]:
    """One key for each band of each text; a text without words has none."""
    owner, hashes, counts = shingles(texts)
    places = mix(signatures(len(texts), owner, hashes, counts).view(np.uint64)).reshape(len(texts), BANDS, ROWS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + places[:, :, k])
    some = np.bincount(owner, minlength=len(texts)) > 0
    return [k if s else k[:0] for k, s in zip(key.view(np.int64), some, strict=True)]


def bag(text: str) -> np.ndarray:
    """Sorted hashes of (shingle, occurrence): the overlap of two such sets is the overlap of the bags."""
    _, hashes, counts = shingles([text])
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mix(np.repeat(hashes, counts) + nth.astype(np.uint64))).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common / max(1, len(both) - common)


def near_texts(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id): documents linked by equal texts or by similarity of ``least`` or more share the smallest id.

    Texts that agree on a band are candidates.  Shingles that no other candidate has bound the overlap that a
    text can reach, which rules out most texts without a comparison.  The others are compared with the most
    typical text of each of their bands, the one with the fewest shingles of its own; that joins most copies.
    Bands whose texts are still in several classes are compared block by block, which gives one row for each pair
    of classes that a link joins, not for each pair of texts.

    Null and empty texts are equal to each other.  Texts without words only match equal texts.  Ids must not
    repeat.  An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = cut_lineage(rows.select("doc_id", F.unhex(F.md5("text")).alias("digest"), "text").mapInArrow(_sign, "doc_id long, digest binary, keys array<long>"), batch_bytes="4m")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    entries = copies.select("id", "keys", F.explode("keys").alias("key"))
    met = entries.select("id", "key").join(entries.groupBy("key").count().where("count > 1"), "key").select("id").distinct()
    bags = cut_lineage(rows.join(met, rows["doc_id"] == met["id"]).select("id", "text").mapInArrow(_bags, "id long, bag array<long>"), batch_bytes="4m")

    alone = bags.select("id", F.explode("bag").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    common = F.col("size") - F.coalesce("alone", F.lit(0))
    able = bags.select("id", F.size("bag").alias("size")).join(alone, "id", "left").select("id", "size", common.alias("common")).where(F.col("common") >= least * F.col("size") - 1e-6)
    bands = cut_lineage(entries.join(able, "id"))

    typical = bands.groupBy("key").agg(F.max_by("id", F.struct(F.col("common") / F.col("size"), "id")).alias("typical"))
    pairs = bands.join(typical, "key").where("id <> typical").select(F.least("id", "typical").alias("first"), F.greatest("id", "typical").alias("id")).distinct()
    ids = bands.select(F.col("id").alias("node")).distinct()
    tied = cut_lineage(graph.components(_links(pairs, bags, least), ids))

    grouped = bands.join(tied.withColumnRenamed("node", "id"), "id")
    split = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = grouped.join(split.select("key"), "key").select("key", "id", "component")
    stars = tied.select(F.col("node").alias("a"), F.col("component").alias("b"))
    tied = graph.components(stars.unionByName(_links_in_bands(rest, bags, least)), ids)
    release(bags)  # components() has read the links

    classes = copies.select("digest", "id").join(tied.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy()
        turn = np.cumsum(sizes, dtype=np.int64) // SIGNED_BYTES
        edges = [*np.flatnonzero(np.diff(turn, prepend=-1)).tolist(), len(turn)]
        for i, j in zip(edges, edges[1:], strict=False):
            part = batch.slice(i, j - i)
            keys = pa.array(band_keys(part.column(2).to_pylist()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), keys], ["doc_id", "digest", "keys"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array([bag(t.as_py()) for t in b.column(1)], pa.list_(pa.int64()))], ["id", "bag"])


def linked_classes(classes: np.ndarray, bags: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Pairs of classes that some link between their texts joins; pairs that follow from others are left out."""
    sizes = np.array([len(b) for b in bags])
    shingles, at = np.unique(np.concatenate(bags), return_inverse=True)
    owner = np.repeat(np.arange(len(bags)), sizes)
    shared = np.bincount(at, minlength=len(shingles)) > 1
    at, owner = (np.cumsum(shared) - 1)[at[shared[at]]], owner[shared[at]]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common = np.zeros((len(bags), len(bags)))
    for low in range(0, int(shared.sum()), BLOCK_SHINGLES):
        i, j = np.searchsorted(at, (low, low + BLOCK_SHINGLES))
        has = np.zeros((len(bags), min(BLOCK_SHINGLES, int(shared.sum()) - low)), np.float32)
        has[owner[i:j], at[i:j] - low] = 1
        common += has @ has.T
    near = (common / np.maximum(1, sizes[:, None] + sizes - common) >= least) & (classes[:, None] < classes)
    root: dict[int, int] = {}
    found = []
    for a, b in np.unique(np.column_stack([classes[side] for side in np.nonzero(near)]), axis=0).tolist():
        ends = []
        for end in (a, b):
            while end in root:
                end = root[end]
            ends.append(end)
        if ends[0] != ends[1]:
            root[max(ends)] = min(ends)
            found.append((a, b))
    return found


def _links_in_bands(rest: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """(a, b): classes that are joined by links between texts of the same band.  ``rest`` has (key, id, component)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            found = linked_classes(np.array([c for c, _ in group]), [b for _, b in group], least) if group else []
            return pa.RecordBatch.from_arrays([pa.array([p[side] for p in found], pa.int64()) for side in (0, 1)], ["a", "b"])

        now, group = None, []
        for batch in batches:
            at = batch.column(4).offsets.to_numpy()
            values = batch.column(4).values.to_numpy()
            for k, place in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)):
                if place != now:
                    yield links(group)
                    now, group = place, []
                group.append((batch.column(3)[k].as_py(), values[at[k] : at[k + 1]].copy()))
        yield links(group)

    sizes = rest.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = rest.join(sizes, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = met.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "component", "id").join(bags, "id")
    return placed.select("key", "low", "high", "component", "bag").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """(a, b): those of the pairs (first, id) whose bags have a similarity of ``least`` or more."""
    def lists(column: pa.ListArray) -> list[np.ndarray]:
        at = column.offsets.to_numpy()
        return np.split(column.values.to_numpy()[: at[-1]], at[:-1])[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = pa.array([similarity(x, y) >= least for x, y in zip(lists(b.column(2)), lists(b.column(3)), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column(0).filter(near), b.column(1).filter(near)], ["a", "b"])

    both = pairs.join(bags, "id").join(bags.select(F.col("id").alias("first"), F.col("bag").alias("other")), "first")
    return both.select("first", "id", "bag", "other").mapInArrow(run, "a long, b long")
