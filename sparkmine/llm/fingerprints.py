"""Positional text fingerprints from closed syncmers.

A string of K characters is an anchor if the smallest hash among its inner strings of S characters lies
at its first or last place.  That depends on the K characters alone, so an edit elsewhere leaves an
anchor as it is.  A fingerprint keeps the anchors with the smallest hashes, each with its position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K, S = 12, 4
#: Anchors in a fingerprint.  Likeness has a standard error of about 0.06 at this size.
ANCHORS = 64

_PAIR = np.dtype([("hash", ">u4"), ("position", ">u4")])


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def fingerprint(text: str) -> str:
    """Hex digits of up to ANCHORS pairs of hash and position, by rising hash.

    A text without an anchor (always so below K characters) has one: the hash of the whole text.
    """
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    at = np.zeros(0, int)
    if len(c) >= K:
        h = mix(((c[:-3] * np.uint64(0x1F123BB5) + c[1:-2]) * np.uint64(0x1F123BB5) + c[2:-1]) * np.uint64(0x1F123BB5) + c[3:])
        two = np.minimum(h[:-1], h[1:])
        four = np.minimum(two[:-2], two[2:])
        eight = np.minimum(four[:-4], four[4:])
        least, first, last = np.minimum(eight[:-1], h[K - S :]), h[: len(c) - K + 1], h[K - S :]
        at = np.flatnonzero((first == least) | (last == least))
    if not len(at):
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()[:8] + "00000000"
    whole = (mix(h[at] * np.uint64(3) + h[at + 4] * np.uint64(5) + h[at + 8]) >> np.uint64(32)).astype(np.uint32)
    kept, where = np.unique(whole, return_index=True)
    pairs = np.empty(min(len(kept), ANCHORS), _PAIR)
    pairs["hash"], pairs["position"] = kept[:ANCHORS], at[where[:ANCHORS]]
    return pairs.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of anchors that both texts have in the same order of places, from 0 to 1; 1 for equal fingerprints.

    Both samples are cut at the smaller of their largest hashes, below which both are complete.  A shared anchor
    counts if another one is shifted by as many characters, or if it's the only one on either side.
    """
    if a == b:
        return 1.0
    x, y = np.frombuffer(bytes.fromhex(a), _PAIR), np.frombuffer(bytes.fromhex(b), _PAIR)
    top = min([s["hash"][-1] for s in (x, y) if len(s) == ANCHORS], default=0xFFFFFFFF)
    x, y = x[x["hash"] <= top], y[y["hash"] <= top]
    _, i, j = np.intersect1d(x["hash"], y["hash"], assume_unique=True, return_indices=True)
    _, counts = np.unique(x["position"][i].astype(np.int64) - y["position"][j], return_counts=True)
    most = max(len(x), len(y))
    return float(counts[counts > 1].sum() / most) if most > 1 else float(len(i))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every whole text; null counts as empty.  Repeated ids give a row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([fingerprint(t.as_py() or "") for t in batch.column(1)], pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def edit_trial(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react to an edit: each text against itself with its last quarter replaced, and against the next text.

    The last ``floor(n_chars / 4)`` characters give way to as many first characters of the document with the
    next higher id, or to all it has; the last document is followed by the first.  Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).

    Null texts count as empty.  Equal ids follow one another by text.  A single document is its own successor.
    An empty table gives no rows; other columns are ignored.  Texts move once, into ranges of ids; the first
    document of each range is also sent to the range before it, where it's the successor of the last one.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    bins = Bucketizer(splits=[float("-inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")], inputCol="place", outputCol="range")
    ranged = bins.transform(rows.withColumn("place", place)).drop("place").withColumn("range", F.col("range").cast("int"))

    firsts = sorted((r["range"], r["doc_id"]) for r in ranged.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))["doc_id"].alias("doc_id")).collect())
    before = {r: firsts[i - 1][0] for i, (r, _) in enumerate(firsts)}
    heads = ranged.where(F.col("doc_id").isin([d for _, d in firsts if d is not None]) | F.col("doc_id").isNull())
    heads = heads.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text")).alias("head"))
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0), F.lit(0))
    both = ranged.select("range", F.lit(False).alias("borrowed"), "doc_id", "text").unionByName(
        heads.select(previous[F.col("range")].alias("range"), F.lit(True).alias("borrowed"), "head.doc_id", "head.text"))
    return both.repartition(n, "range").sortWithinPartitions("range", "borrowed", "doc_id", "text").mapInArrow(
        _compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its range; the borrowed last row of a range gives no result of its own."""
    last = None
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            own = fingerprint(r["text"])
            if last:
                old, text = last[1], last[0]["text"]
                cut = len(text) // 4
                edited = text[: len(text) - cut] + r["text"][:cut]
                changed = fingerprint(edited)
                out.append({"doc_id": last[0]["doc_id"], "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(), "fingerprint": old,
                            "edited_fingerprint": changed, "near_edited": likeness(old, changed), "near_next": likeness(old, own)})
            last = None if r["borrowed"] else (r, own)
        yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64())]))
