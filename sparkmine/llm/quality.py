"""Graded text quality by ordinal regression: one weight vector over hashed text, ordered thresholds between grades.

With ``s`` the weighted sum of a text's features, grade ``k`` or lower has probability
``sigmoid(threshold[k] - s)``.  The shared weights rank texts; the thresholds turn a place in that
ranking into an expected grade and into the probability of each grade or better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.samples import labelled_sample

BUCKETS = 1 << 15


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the hashed four-byte strings of a text and their weights: square roots of their shares, so squares sum to 1."""
    b = np.frombuffer(b" " + text + b"  ", np.uint8).astype(np.uint32)
    h = ((b[:-3] | (b[1:-2] << 8) | (b[2:-1] << 16) | (b[3:] << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(17)
    counts = np.bincount(h, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, np.sqrt(counts[at] / len(h))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, s: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or better, 2 or better and so on, a row for each sum."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - s[:, None], -500, 500)))


def fit(texts: list[bytes], grades: np.ndarray, levels: int, steps: int = 150, rate: float = 0.3, ridge: float = 1e-5) -> GradeModel:
    """Adam on the mean log-likelihood.  Grades are whole numbers from 0 to levels - 1; each grade counts alike in all."""
    if not texts:
        return GradeModel(np.zeros(BUCKETS), np.zeros(levels - 1))
    # Buckets fit 16 bits; sums over a few hundred texts at a time keep what they need in between small.
    found = [(at.astype(np.uint16), value) for at, value in map(features, texts)]
    parts = []
    for start in range(0, len(found), 256):
        some, found[start : start + 256] = found[start : start + 256], [None] * len(found[start : start + 256])
        parts.append((slice(start, start + len(some)), np.concatenate([f[0] for f in some]), np.concatenate([f[1] for f in some]), np.array([len(f[0]) for f in some])))
    share = 1 / np.maximum(np.bincount(grades, minlength=levels), 1)[grades]
    share /= share.sum()
    # Thresholds are a first one and the logs of the gaps after it, which keeps them in order.
    w, cut = np.zeros(BUCKETS), np.r_[-1.0, np.zeros(levels - 2)]
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(cut), np.zeros_like(cut)]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    for step in range(1, steps + 1):
        thresholds = cut[0] + np.r_[0, np.cumsum(np.exp(cut[1:]))]
        s = np.concatenate([np.bincount(np.repeat(np.arange(len(n)), n), value * w[at], minlength=len(n)) for _, at, value, n in parts])
        up, low = sigmoid(np.r_[thresholds, np.inf][grades] - s), sigmoid(np.r_[-np.inf, thresholds][grades] - s)
        p = np.maximum(up - low, 1e-12)
        pull = share * (1 - up - low)
        gw = sum(np.bincount(at, value * np.repeat(pull[rows], n), minlength=BUCKETS) for rows, at, value, n in parts) + ridge * w
        gt = -(np.bincount(grades, share * up * (1 - up) / p, minlength=levels)[:-1] - np.bincount(grades, share * low * (1 - low) / p, minlength=levels)[1:])
        gc = np.r_[gt.sum(), np.cumsum(gt[::-1])[::-1][1:] * np.exp(cut[1:])]
        for x, g, m, v in ((w, gw, *moments[:2]), (cut, gc, *moments[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return GradeModel(w, cut[0] + np.r_[0, np.cumsum(np.exp(cut[1:]))])


def train(graded: DataFrame, levels: int, doc_id: str = "doc_id", text: str = "text", grade: str = "grade", most: int = 2000) -> GradeModel:
    """Fit on about ``most`` whole texts of each grade.  Rows with a null text or grade, or a grade out of range, teach nothing.

    Without any graded text, every text is as likely as not to reach each grade.
    """
    rows = graded.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(grade).cast("int").alias("grade"))
    sample = labelled_sample(rows.where(F.col("grade").between(0, levels - 1) & F.col("text").isNotNull()), "grade", "doc_id", most).collect()
    return fit([r.text.encode() for r in sample], np.array([r.grade for r in sample], int), levels)


def grade(docs: DataFrame, model: GradeModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, expected_grade, at_least): the mean grade of every whole text, and the probability of grade 1, 2, ... or better.

    A null or empty text gets grade 0 for certain.  Equal texts get equal results; repeated ids give a row
    each; an empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = [t.as_buffer() if t.is_valid else None for t in batch.column(1).cast(pa.binary())]
            s = np.array([m.weights[at] @ value if t else -np.inf for t in texts for at, value in [features(bytes(t or b""))]], np.float64)
            p = m.at_least(np.nan_to_num(s, neginf=0)) * np.isfinite(s)[:, None]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p.sum(axis=1)), pa.array(list(p), pa.list_(pa.float64()))], ["doc_id", "expected_grade", "at_least"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, expected_grade double, at_least array<double>")
