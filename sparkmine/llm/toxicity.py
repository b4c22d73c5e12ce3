"""Toxicity by nearest labelled examples: exact TF-IDF cosine over an inverted index with block maxima.

The index holds a bounded sample of labelled texts, each as a unit vector over the words, and beginnings
of words, that tell the labels apart.  Examples lie in blocks, and each word keeps its largest weight in
each block, which bounds the cosine of anything in the block.  A search visits blocks from the highest
bound down and stops when no bound reaches the worst neighbour found so far, so it returns the same
neighbours as a full comparison.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.samples import labelled_sample

words = re.compile(r"\w+").findall
BLOCK = 64


def terms(counts: Counter[str]) -> Iterator[tuple[str, int]]:
    """Words with their counts, and the first four and five letters of longer words, which stand for their endings."""
    for w, n in counts.items():
        yield w, n
        if len(w) > 4:
            yield w[:4] + "-", n
        if len(w) > 5:
            yield w[:5] + "-", n


@dataclass
class ExampleIndex:
    """``postings[word]`` has, for each block with the word: its number, the places in it and their weights."""

    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    prior: float
    idf: dict[str, float] = field(default_factory=dict)
    postings: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = field(default_factory=dict)
    maxima: dict[str, np.ndarray] = field(default_factory=dict)

    def vector(self, text: str) -> dict[str, float]:
        """Unit TF-IDF vector of a text over the index's words; empty if it has none of them."""
        counts: Counter[str] = Counter()
        for w, n in terms(Counter(words(text.lower()))):
            if w in self.idf:
                counts[w] += n
        v = {w: (1 + np.log(n)) * self.idf[w] for w, n in counts.items()}
        norm = sum(x * x for x in v.values()) ** 0.5
        return {w: x / norm for w, x in sorted(v.items())}

    def nearest(self, v: dict[str, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples with a cosine above 0; ties go to the lower place."""
        bounds = sum((x * self.maxima[w] for w, x in v.items()), np.zeros(-(-len(self.ids) // BLOCK)))
        found = np.zeros(0, int), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(found[0]) == k and bounds[b] < found[1][-1] - 1e-9:
                break
            cosine = np.zeros(BLOCK)
            for w, x in v.items():
                if b in self.postings[w]:
                    at, weight = self.postings[w][b]
                    cosine[at] += x * weight
            at = np.flatnonzero(cosine)
            place, cosine = np.r_[found[0], at + b * BLOCK], np.r_[found[1], np.round(cosine[at], 12)]
            best = np.lexsort((place, -cosine))[:k]
            found = place[best], cosine[best]
        return found

    def score(self, text: str | None, k: int) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic votes among the nearest examples; the prior counts as a weak vote of its own."""
        v = self.vector(text or "")
        at, cosine = self.nearest(v, k) if v else (np.zeros(0, int), np.zeros(0))
        votes, weak = self.votes[at] * cosine, 0.05 * self.votes.min()
        return float((votes[self.toxic[at]].sum() + weak * self.prior) / (votes.sum() + weak)), at, cosine


def build_index(ids: list, texts: list[str], toxic: np.ndarray, share: float, least_effect: float = 0.02) -> ExampleIndex:
    """Index labelled texts.  ``share`` is the share of toxic texts where the sample comes from; votes are weighted to match it.

    Words are kept if they occur in 5 texts or more and their squared correlation with the label is at least
    ``least_effect``; chance and groups of copies rarely reach that.
    """
    toxic = np.asarray(toxic, bool)
    seen = [{w for w, _ in terms(Counter(words(t.lower())))} for t in texts]
    n, n1 = len(texts), int(toxic.sum())
    everywhere, among = Counter(w for s in seen for w in s), Counter(w for s, y in zip(seen, toxic, strict=True) if y for w in s)

    def effect(w: str) -> float:
        m = everywhere[w]
        return (n * among[w] - m * n1) ** 2 / max(1, m * (n - m) * n1 * (n - n1))

    idf = {w: float(np.log(1 + n / m)) for w, m in everywhere.items() if m >= 5 and effect(w) >= least_effect}
    # The sample holds both labels alike; weights bring back how common they are.
    weight = np.where(toxic, share / max(n1, 1), (1 - share) / max(n - n1, 1))
    index = ExampleIndex(np.asarray(ids), toxic, weight, share, idf)
    vectors = [index.vector(t) for t in texts]
    # Texts with the same leading word lie together, which keeps the maxima of blocks tight.
    order = sorted((j for j in range(n) if vectors[j]), key=lambda j: (max(vectors[j], key=lambda w: (vectors[j][w], w)), ids[j]))
    without = [j for j in range(n) if not vectors[j]]
    blank = float(weight[without].sum())
    if blank:
        index.prior = float(weight[without][toxic[without]].sum() / blank)
    index.ids, index.toxic, index.votes = index.ids[order], toxic[order], weight[order] if order else np.ones(1)
    index.maxima = {w: np.zeros(-(-len(order) // BLOCK)) for w in idf}
    lists: dict[str, dict[int, list[tuple[int, float]]]] = {w: {} for w in idf}
    for place, j in enumerate(order):
        for w, x in vectors[j].items():
            lists[w].setdefault(place // BLOCK, []).append((place % BLOCK, x))
            index.maxima[w][place // BLOCK] = max(index.maxima[w][place // BLOCK], x)
    index.postings = {w: {b: (np.array([p for p, _ in x]), np.array([v for _, v in x])) for b, x in blocks.items()} for w, blocks in lists.items()}
    return index


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 3000) -> ExampleIndex:
    """Index about ``most`` whole texts of each label (0 or 1).  Rows with a null text or another label teach nothing.

    Without any labelled text the index is empty and every score is 0.
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1) and text is not null")
    share = rows.agg(F.avg("label")).scalar()
    sample = labelled_sample(rows, "label", "doc_id", most).withColumn("share", share).collect()
    return build_index([r.doc_id for r in sample], [r.text for r in sample], np.array([r.label for r in sample], bool), sample[0].share if sample else 0.0)


def score(docs: DataFrame, index: ExampleIndex, k: int = 25, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, evidence): how likely each whole text is toxic, and the labelled examples that say so.

    ``evidence`` lists up to ``k`` nearest examples with their label and cosine, nearest first.  A text that is
    null, empty or has none of the index's words has no evidence; its score is the toxic share of such examples.
    Equal texts get equal scores; repeated ids give a row each; an empty table gives no rows; other columns are
    ignored.  The index is bounded by the sample and broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = pa.list_(pa.struct([("example", pa.string()), ("toxic", pa.bool_()), ("cosine", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = shared.value
        for batch in batches:
            found = [x.score(t.as_py(), k) for t in batch.column(1)]
            evidence = [[{"example": str(x.ids[i]), "toxic": bool(x.toxic[i]), "cosine": float(c)} for i, c in zip(at, cosine, strict=True)] for _, at, cosine in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array(evidence, kind)], ["doc_id", "score", "evidence"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, evidence array<struct<example: string, toxic: boolean, cosine: double>>")
