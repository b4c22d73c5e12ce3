"""Benchmark passages in documents, against a plain search for every window."""

import re

import numpy as np
import pytest

from sparkmine.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size):
    rows = []
    for doc_id, text in docs:
        have, hit, names = split(text), set(), set()
        for item_id, item in items:
            want = split(item)
            length = min(size, len(want))
            for i in range(len(want) - length + 1) if want else []:
                for at in range(len(have) - length + 1):
                    if have[at : at + length] == want[i : i + length]:
                        hit.update(range(at, at + length))
                        names.add(item_id)
        rows.append((doc_id, len(have), len(hit), sorted(str(n) for n in names if n is not None)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_passages_match_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", broadcast)
    rng = np.random.default_rng(3)
    prose = lambda n: " ".join(rng.choice(["Ab", "b1", "çé", "d", "É", "ff", "g", "hh"], n))
    long_item, other = prose(30), prose(14)
    items = [(10, long_item), (9, other), (9, "same id, another text"), (8, "two words"), (7, "Solo"), (6, None), (5, ""), (4, "!?"), (None, "nobody's item has no name"), (3, long_item), (2, "x y x y x y x y x y x y")]
    cut = long_item.split()
    docs = [(1, None), (2, ""), (3, f"{prose(9)} {' '.join(cut[4:17])}, {prose(5)}"), (4, " ".join(cut[:9])), (5, "TWO - words; solo"), (5, "two words two words"),
            (None, other.upper().replace("É", "É")), (7, "x y " * 40), (8, f"{other} {other} {long_item}"), (9, "nobody s item has no name"), (10, prose(3000)), (11, "two wordsolo")]
    frame = spark.createDataFrame([(d, t, "x", "y") for d, t in docs], "doc_id long, text string, item_id string, window string").repartition(3)
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = decontaminate.find_contamination(frame, bench).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr) == expected(docs, items, 10)
    assert decontaminate.find_contamination(frame.limit(0), bench).count() == 0
    assert {(r.n_hit, len(r["items"])) for r in decontaminate.find_contamination(frame, bench.limit(0)).collect()} == {(0, 0)}
