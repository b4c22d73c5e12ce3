"""Remove byte strings that an earlier document has already, by sorting suffixes bucket by bucket.

Matches of ``length`` bytes count, so suffixes only need to be told apart to that depth.  Texts are packed
into blocks.  Two rounds compare blocks, each with names (hashes) dealt into buckets by value and sorted one
bucket at a time, so that no task holds more than its share:

1. A difference cover picks positions in such a way that any two equal strings have a picked position at
   the same distance from their starts.  The strings that start there get names; positions whose name occurs
   once can't belong to a repeat.
2. The suffixes left are named by their first ``length`` bytes, and each name finds its first document.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage

#: Every difference modulo 21 occurs between two of these places.
PERIOD, COVER = 21, np.array([3, 6, 7, 12, 14])
#: Most names that a bucket gets, if they are dealt evenly.
BUCKET_NAMES = 4_000_000


def string_hashes(b: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, built from strings of 1, 2, 4, ... bytes."""
    out = np.empty(len(b), np.uint64)
    for start in range(0, len(b), 16384):  # pieces that fit a processor's cache
        out[start : start + 16384] = _hashes(b[start : start + 16384 + length - 1], length)[:16384]
    return out


def _hashes(b: np.ndarray, length: int) -> np.ndarray:
    power = (b.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    power ^= power >> np.uint64(29)
    out, done, size = np.zeros(len(b), np.uint64), 0, 1
    while True:
        if length & size:
            out *= np.uint64(0xD6E8FEB86659FD93)
            out ^= out >> np.uint64(32)
            out[: max(0, len(b) - done)] += power[done:]
            done += size
        if done == length:
            return out
        longer = power * np.uint64(0xC2B2AE3D27D4EB4F)
        longer ^= longer >> np.uint64(31)
        longer[: max(0, len(b) - size)] += power[size:]
        power, size = longer, size * 2


def pack(x: np.ndarray) -> bytes:
    """Numbers as eight planes of bytes, each compressed by itself, so that high bytes of few values take little space."""
    planes = np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    parts = [zstandard.compress(p.tobytes(), 1) if p.any() else b"" for p in planes]
    return np.array([len(x), *map(len, parts)], "<u4").tobytes() + b"".join(parts)


def unpack(data: bytes) -> np.ndarray:
    count, *sizes = np.frombuffer(data, "<u4", 9).tolist()
    planes, start = np.zeros((8, count), np.uint8), 36
    for plane, size in zip(planes, sizes, strict=True):
        if size:
            plane[:] = np.frombuffer(zstandard.decompress(data[start : start + size]), np.uint8)
        start += size
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as the smallest one and the distances from it, which are short where tables are written in the order of ids."""
    least = ids.min()
    return pack(np.append(least, ids - least))


def unpack_ids(data: bytes) -> np.ndarray:
    ids = unpack(data).view(np.int64)
    return ids[1:] + ids[0]


def stable_order(names: np.ndarray) -> np.ndarray:
    """The places that sort ``names``, equal ones by place.

    Sorting plain numbers is many times faster than sorting places, so places replace the low bits of the names.
    """
    if not len(names):
        return np.zeros(0, np.int64)
    names = names - names.min()
    names <<= np.uint64(64 - int(names.max()).bit_length() if names.any() else 0)
    low = np.uint64((1 << (len(names) - 1).bit_length()) - 1)
    packed = names & ~low
    packed |= np.arange(len(names), dtype=np.uint64)
    packed.sort()
    order = (packed & low).astype(np.int64)
    # The few names that differ only in their low bits are still in the order of their places.
    ranked = names[order]
    for high in np.unique(ranked[1:][ranked[1:] < ranked[:-1]] & ~low):
        a, b = np.searchsorted(packed, high), np.searchsorted(packed, high | low, side="right")
        order[a:b] = order[a:b][np.argsort(ranked[a:b], kind="stable")]
    return order


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct names, where each occurs first, and the place of each name among them."""
    order = stable_order(names)
    ranked = names[order]
    new = np.ones(len(names), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], order[new], place


def bucket_edges(bits: int, buckets: int) -> np.ndarray:
    return np.array([(i << bits) // buckets for i in range(buckets)], np.uint64)


class Block:
    """Texts one after another, by rising id, with the end of its text at each position."""

    def __init__(self, row: dict, length: int):
        self.length, self.bytes = length, np.frombuffer(row["data"], np.uint8)
        self.ids, self.sizes = np.array(row["ids"], np.int64), np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def cover(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct names at covered positions, the positions, and the place of each one's name."""
        size = self.length - PERIOD + 1
        spans = [(s + np.arange(0, n - size + 1, PERIOD)[:, None] + COVER).ravel() for s, n in zip(self.starts, self.sizes, strict=True) if n >= size]
        ends = [np.full(-(-(n - size + 1) // PERIOD) * len(COVER), s + n) for s, n in zip(self.starts, self.sizes, strict=True) if n >= size]
        at = np.concatenate(spans) if spans else np.zeros(0, np.int64)
        at = at[at + size <= np.concatenate(ends)] if spans else at
        names, _, place = distinct(string_hashes(self.bytes, size)[at] >> np.uint64(64 - bits))
        return names, at, place

    def suffixes(self, bits: int, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct names of suffixes that may repeat, the first document of each, the suffixes and their names' places."""
        names, at, place = self.cover(bits)
        repeated = elsewhere | (np.bincount(place, minlength=len(names)) > 1)
        hits = at[repeated[place]]
        may = self.within(np.maximum(hits - PERIOD + 1, 0), hits + 1)
        for s, n in zip(self.starts, self.sizes, strict=True):
            may[s + max(0, n - self.length + 1) : s + n] = False
        at = np.flatnonzero(may)
        names, first, place = distinct(string_hashes(self.bytes, self.length)[at])
        return names, self.document(at[first]), at, place

    def document(self, at: np.ndarray) -> np.ndarray:
        return np.repeat(self.ids, self.sizes)[at]

    def within(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each byte whether any of the given runs holds it."""
        size = len(self.bytes) + 1
        return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size))[:-1] > 0


def deal(block: int, names: np.ndarray, edges: np.ndarray, documents: np.ndarray | None = None) -> Iterator[dict]:
    """Rows (bucket, block, names, documents) with the differences of sorted names."""
    cuts = [*np.searchsorted(names, edges).tolist(), len(names)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if b > a:
            yield {"bucket": k, "block": block, "names": pack(np.diff(names[a:b], prepend=edges[k])), "documents": None if documents is None else pack_ids(documents[a:b])}


def find_shared(bucket: pa.Table) -> pa.Table:
    """For each block of a bucket one bit a name: whether another block has it, in an earlier document if documents are given."""
    parts = [np.cumsum(unpack(x.as_py())) for x in bucket["names"]]
    names, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    order = stable_order(names)
    start = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]))
    group = np.repeat(np.arange(len(start)), np.diff(start, append=len(names)))
    shared = np.empty(len(names), bool)
    if bucket["documents"].null_count:
        shared[order] = np.diff(start, append=len(names))[group] > 1
    else:
        documents = np.concatenate([unpack_ids(x.as_py()) for x in bucket["documents"]])[order]
        shared[order] = np.minimum.reduceat(documents, start)[group] < documents
    bits = [np.packbits(shared[owner == k]).tobytes() for k in range(len(parts))]
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "size": pa.array([len(p) for p in parts], pa.int32()), "bits": pa.array(bits, pa.binary())})


def flags(found: list[dict] | None) -> np.ndarray:
    """The bits of a block's names in the order of the names."""
    parts = [np.unpackbits(np.frombuffer(f["bits"], np.uint8), count=f["size"]).astype(bool) for f in found or []]
    return np.concatenate(parts) if parts else np.zeros(0, bool)


def pack_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Gather (doc_id, text) rows into blocks of about ``block_bytes``; a longer text has a block of its own."""
    rows, size, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        return pa.RecordBatch.from_pylist([{"block": number, "ids": [r[0] for r in rows], "sizes": [len(r[1]) for r in rows], "data": b"".join(r[1] for r in rows)}], _BLOCKS)

    for batch in batches:
        for i, t in zip(batch.column(0), batch.column(1), strict=True):
            data = t.as_py()
            if rows and size + len(data) > block_bytes:
                yield block()
                rows, size, number = [], 0, number + 1
            rows.append((i.as_py(), data))
            size += len(data)
    if rows:
        yield block()


_BLOCKS = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])


def remove_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 4_000_000) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text without the bytes that lie in a string of ``length`` bytes
    which also starts in a document with a smaller id.

    Texts are UTF-8; null counts as empty.  Matches lie within single documents and may overlap; they're judged
    on the input.  ``removed`` lists the maximal runs (start, stop) in bytes, ``kept`` is the rest.  Ids must be
    whole numbers from 0 and not repeat.  An empty table gives no rows; other columns are ignored.

    A task holds one block at a time, with about 40 bytes for each of its ``block_bytes``.
    Blocks are kept in a table of the warehouse, bucketed so that joins don't move texts.  It stays until the
    result has been read; tables named ``text_blocks_*`` may be dropped after that.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # Tasks get two or three blocks and buckets a few million names, however large the table is.
    tasks = max(partitions, math.ceil(total / (2.5 * block_bytes)))
    buckets = max(4 * partitions, math.ceil(total / BUCKET_NAMES))
    rows.mapInArrow(lambda batches: pack_blocks(batches, block_bytes), "block long, ids array<long>, sizes array<long>, data binary").write.option("compression", "zstd").bucketBy(tasks, "block").saveAsTable(name)
    blocks = spark.table(name)
    # Names of covered strings only sift, so they're as short as keeps chance matches near one in a hundred.
    bits = min(64, math.ceil(math.log2(total)) + 6)

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pylist(list(deal(row["block"], Block(row, length).cover(bits)[0], bucket_edges(bits, buckets))), _DEALT)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            names, documents, _, _ = Block(row, length).suffixes(bits, flags(row["covered"]))
            yield pa.RecordBatch.from_pylist(list(deal(row["block"], names, bucket_edges(64, buckets), documents)), _DEALT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _cut(Block(row, length), bits, flags(row["covered"]), flags(row["earlier"]))

    dealt = "bucket int, block long, names binary, documents binary"
    covered = _per_block(blocks.mapInArrow(cover, dealt), "covered")
    known = blocks.join(covered, "block", "left")
    earlier = _per_block(known.mapInArrow(suffixes, dealt), "earlier")
    return known.join(earlier, "block", "left").mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")


_DEALT = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("names", pa.binary()), ("documents", pa.binary())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time; a batch may hold many."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _per_block(dealt: DataFrame, column: str) -> DataFrame:
    """Compare blocks bucket by bucket and bring the bits of each block together."""
    found = cut_lineage(dealt.groupBy("bucket").applyInArrow(find_shared, "block long, bucket int, size int, bits binary"))
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "size", "bits"))).alias(column))


def _cut(block: Block, bits: int, covered: np.ndarray, earlier: np.ndarray) -> pa.RecordBatch:
    names, first, at, place = block.suffixes(bits, covered)
    at = at[earlier[place] | (first[place] < block.document(at))] if len(at) else at
    gone = block.within(at, at + block.length)
    removed, kept = [], []
    for s, n in zip(block.starts, block.sizes, strict=True):
        own = gone[s : s + n]
        turns = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
        removed.append([{"start": int(a), "stop": int(b)} for a, b in turns.reshape(-1, 2)])
        kept.append(block.bytes[s : s + n][~own].tobytes())
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(block.sizes), pa.array(removed, spans), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
