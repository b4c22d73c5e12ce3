"""Language identification by a convolutional network over bytes, trained and applied with numpy.

Filters of several widths slide over windows of fixed length; each filter's strongest response in a
window goes through one dense layer to a probability for every language.  A text's probabilities are
the means over all of its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.samples import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8


@dataclass
class ByteNetwork:
    """``taps[w]`` holds a weight for each place in a filter of width w, byte value and filter."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, x: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter at each place of each window, summed from tables of byte pairs."""
        t, places = self.taps[width], x.shape[1] - width + 1
        pairs = (x[:, :-1].astype(np.uint16) << 8) | x[:, 1:]
        out = np.take((t[0][:, None] + t[1][None]).reshape(65536, -1), pairs[:, :places], axis=0)
        if width == 3:
            out += np.take(t[2], x[:, 2:], axis=0)
        elif width == 4:
            out += np.take((t[2][:, None] + t[3][None]).reshape(65536, -1), pairs[:, 2:], axis=0)
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """A row of probabilities for each window of ``x`` (windows, WINDOW) in uint8."""
        parts = []
        for start in range(0, len(x), 1024):
            pooled = [self.responses(x[start : start + 1024], w).max(axis=1) for w in WIDTHS]
            parts.append(softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of every text, padded with zeros at the text's end; the text each belongs to; its bytes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    x = np.frombuffer(b"".join([t.ljust(int(c) * WINDOW, b"\0") for t, c in zip(texts, counts, strict=True)]), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), WINDOW, np.float64)
    filled[np.cumsum(counts)[counts > 0] - 1] = (sizes - (counts - 1) * WINDOW)[counts > 0]
    return x, owner, filled


def fit(texts: list[bytes], labels: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Adam on the cross-entropy over windows.  Only a filter's strongest place in a window gets its gradient."""
    if not texts:
        return ByteNetwork(["und"], {w: np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS}, np.zeros((FILTERS * len(WIDTHS), 1), np.float32), np.zeros(1, np.float32))
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    x, owner, _ = windows_of(texts)
    y = np.searchsorted(languages, np.array(labels))[owner]
    net = ByteNetwork(languages, {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [*net.taps.values(), net.dense, net.bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            part, places, pooled = x[rows], [], []
            for w in WIDTHS:
                r = net.responses(part, w)
                places.append(r.argmax(axis=1))
                pooled.append(r.max(axis=1))
            h = np.concatenate(pooled, axis=1)
            error = softmax(np.maximum(h, 0) @ net.dense + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (h > 0)
            gradients = []
            for k, w in enumerate(WIDTHS):
                g = np.zeros_like(net.taps[w])
                for j in range(w):
                    seen = np.take_along_axis(part, places[k] + j, axis=1)
                    np.add.at(g[j], (seen, np.arange(FILTERS)[None]), back[:, k * FILTERS : (k + 1) * FILTERS])
                gradients.append(g)
            gradients += [np.maximum(h, 0).T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang", most: int = 1500, passage: int = 512) -> ByteNetwork:
    """Fit a network on a passage of up to ``passage`` characters from about ``most`` documents of each language.

    Rows whose text or language is null or empty teach nothing.  Without any other row, every text is ``und``.
    """
    known = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(language).alias("language"))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - passage + 1, F.lit(1))).cast("int") + 1
    sample = labelled_sample(known, "language", "doc_id", most).select(F.substring("text", start, F.lit(passage)).alias("t"), "language").collect()
    return fit([r.t.encode() for r in sample], [r.language for r in sample])


def identify(docs: DataFrame, network: ByteNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, language, score): the likeliest language of every whole text and its probability.

    A text that is null or has no letter gets ``und`` and score 0.  Equal probabilities go to the language
    that sorts first.  Repeated ids give a row each; an empty table gives no rows; other columns are ignored.
    The network is a few thousand numbers and goes to the tasks with the plan.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                x, owner, filled = windows_of([t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()])
                p = network.probabilities(x).astype(np.float64) * filled[:, None]
                total = np.stack([np.bincount(owner, p[:, k], minlength=part.num_rows) for k in range(p.shape[1])], axis=1).astype(np.float64)
                total /= np.maximum(np.bincount(owner, filled, minlength=part.num_rows), 1)[:, None]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([network.languages[k] for k in total.argmax(axis=1)]), pa.array(np.minimum(total.max(axis=1), 1.0)), part.column(2)], ["doc_id", "language", "score", "letters"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, language string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("language")).otherwise("und").alias("language"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
