"""Byte-level BPE: texts to token ids and back, with a recursive DuckDB query inside each Spark task.

A split pattern cuts a text into pieces, and each piece is encoded by itself: one token per byte, then
the leftmost of the lowest-ranked neighbouring pairs becomes one token, until no pair is in the merge
table.  Pieces repeat a lot, so a worker runs the queries on pieces it hasn't met and keeps the answers.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token, and the rank of pairs that don't merge.  Lists of ids begin and end with it, so every pair has neighbours.
NONE = 2**31 - 1

#: ``ranks[i]`` is the token that ids[i] and ids[i + 1] make.  A merge changes only the ranks of the pairs beside it.
ENCODE_SQL = f"""
WITH RECURSIVE state(piece, ids, ranks, best) AS (
    SELECT piece, ids, ranks, list_min(ranks) FROM fresh
    UNION ALL
    SELECT piece, ids[:place - 1] || [best] || ids[place + 2:], changed, list_min(changed)
    FROM (
        SELECT piece, ids, place, best,
               ranks[:place - 2] || [coalesce(l.id, {NONE}::UINTEGER), coalesce(r.id, {NONE}::UINTEGER)] || ranks[place + 2:] AS changed
        FROM (SELECT *, list_position(ranks, best) AS place FROM state WHERE best < {NONE}) s
        LEFT JOIN merges l ON l.pair = (ids[place - 1]::BIGINT << 32) | best
        LEFT JOIN merges r ON r.pair = (best::BIGINT << 32) | ids[place + 2]))
SELECT ids[2:-2] AS ids FROM state WHERE best = {NONE} ORDER BY piece
"""
#: Keeps only the last state of each piece: slower, but long pieces go through too many states to keep them all.
ENCODE_LONG_SQL = ENCODE_SQL.replace(" AS (", " USING KEY (piece) AS (", 1)
LONG = 300

#: Token bytes are kept as Latin-1 text, one character a byte, because string_agg doesn't take binary values.
DECODE_SQL = """
SELECT coalesce(string_agg(vocabulary.bytes, '' ORDER BY place), '') AS text
FROM (SELECT piece, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM encoded)
JOIN vocabulary USING (id)
GROUP BY piece ORDER BY piece
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and its rank on each line."""
    lines = spark.read.text(path).where("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


class Codec:
    """Encodes and decodes pieces with two queries; ``known`` maps a piece to its (ids as bytes, decoded bytes)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, most_known: int = 800_000):
        self.ranks, self.split, self.most_known = ranks, regex.compile(pattern).findall, most_known
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self.of_pair = np.array([[ranks.get(bytes([a, b]), NONE) for b in range(256)] for a in range(256)], np.uint32)
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pair, merged = zip(*(((a << 32) | b, rank) for a, b, rank in halves if a is not None and b is not None), strict=True)
        self._store("merges", pair=pa.array(pair, pa.int64()), id=pa.array(merged, pa.uint32()))
        self._store("vocabulary", id=pa.array(ranks.values(), pa.uint32()), bytes=pa.array([t.decode("latin-1") for t in ranks]))

    def _store(self, name: str, **columns: pa.Array) -> None:
        given = pa.table(columns)
        self.db.register("given", given)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def learn(self, pieces: Iterable[str]) -> None:
        """Run the queries on pieces that aren't known yet."""
        if len(self.known) > self.most_known:
            self.known.clear()
        fresh = sorted((p for p in pieces if p not in self.known), key=len)
        long = bisect_left(fresh, LONG, key=len)
        self._learn(fresh[:long], ENCODE_SQL)
        self._learn(fresh[long:], ENCODE_LONG_SQL)

    def _learn(self, fresh: list[str], encode: str) -> None:
        for start in range(0, len(fresh), 50_000):
            part = fresh[start : start + 50_000]
            raw = [p.encode() for p in part]
            self.db.register("fresh", self._start(raw))
            ids = self.db.sql(encode).to_arrow_table()["ids"].combine_chunks()
            self.db.register("encoded", pa.table({"piece": np.arange(len(part)), "ids": ids}))
            texts = self.db.sql(DECODE_SQL).to_arrow_table()["text"].to_pylist()
            flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), (np.cumsum(ids.value_lengths().to_numpy()) * 4).tolist()
            self.known.update(zip(part, zip((flat[a:b] for a, b in zip([0, *ends], ends, strict=False)), (t.encode("latin-1") for t in texts), strict=True), strict=True))

    def _start(self, raw: list[bytes]) -> pa.Table:
        """Every piece as one token a byte, between two of NONE; a piece that is itself a token needs no merging."""
        whole = np.array([self.ranks.get(r, NONE) for r in raw], np.uint32)
        sizes = np.where(whole < NONE, 1, np.fromiter(map(len, raw), np.int64, len(raw))) + 2
        stops = np.cumsum(sizes)
        b = np.frombuffer(b"".join(b"\0%b\0" % (r if w == NONE else b"\0") for r, w in zip(raw, whole, strict=True)), np.uint8)
        ids, ranks = self.of_byte[b], self.of_pair[b, np.append(b[1:], 0)]
        ids[stops - 1] = ids[stops - sizes] = ranks[stops - 1] = ranks[stops - 2] = ranks[stops - sizes] = NONE
        ids[(stops - 2)[whole < NONE]] = whole[whole < NONE]
        offsets = pa.array(np.append(0, stops), pa.int32())
        return pa.table({"piece": np.arange(len(raw)), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)), "ranks": pa.ListArray.from_arrays(offsets, pa.array(ranks))})

    def encode_decode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """For each text its ids (little-endian, 4 bytes each) and the bytes that these ids stand for."""
        split = [self.split(t or "") for t in texts]
        self.learn(set().union(*split))
        both = [list(map(self.known.__getitem__, pieces)) for pieces in split]
        return [b"".join(map(itemgetter(0), b)) for b in both], [b"".join(map(itemgetter(1), b)) for b in both]


_codecs: dict[tuple[int, str], Codec] = {}


def tokenize(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): ``ids`` holds 4 little-endian bytes for each token, ``decoded`` the bytes they stand for.

    Whole texts are encoded, without special tokens.  A null or empty text has no tokens.  Repeated ids and
    texts give a row each; an empty table gives no rows; other columns are ignored.  The vocabulary must
    hold all 256 single bytes.  The vocabulary is broadcast; its size doesn't depend on the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = (hash(frozenset(ranks.items())), pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = Codec(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids, decoded = _codecs[key].encode_decode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")
