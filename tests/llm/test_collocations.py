"""Frequent phrases and their scores, against plain counts of everything."""

import re
from collections import Counter

import numpy as np
import pytest

from sparkmine.llm import collocations


def expected(docs, least, most):
    count, totals = Counter(), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                count.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    rows = []
    for (lang, p), a in count.items():
        if a < least or len(p) == 1 or len(p) == 2 and any(100 * n >= 50 * a and n >= least for (g, q), n in count.items() if g == lang and len(q) == 3 and p in (q[:2], q[1:])):
            continue
        score, _, l, r = min((10**6 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k, count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
        rows.append((lang, -score, -a, " ".join(p).encode(), l, r, totals[lang]))
    found = []
    for lang in totals:
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (_, s, a, p, l, r, n) in enumerate(sorted(x for x in rows if x[0] == lang)[:most])]
    return sorted(found)


@pytest.mark.parametrize("chunk", [300, 8_000_000])
def test_phrases_match_plain_counts(spark, monkeypatch, chunk):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    rng = np.random.default_rng(4)
    words = ["The", "of", "new", "york", "É", "é", "\x1c", "日本", "x" * 300, "a-b", "city\t", "end.", "stop;", "line\n", "new york city"]
    weights = np.arange(1, len(words) + 1) / np.arange(1, len(words) + 1).sum()
    docs = [(["en", "de", None][i % 3], " ".join(rng.choice(words, int(rng.integers(0, 120)), p=weights))) for i in range(90)]
    docs += [("en", None), (None, ""), ("fr", "once only"), ("en", "to be " * 40), ("", "?!"), ("de", "to be " * 9)] + [("en", "same row again, same row again")] * 7
    frame = spark.createDataFrame([(g, t, 1, "n") for g, t in docs], "lang string, text string, n int, phrase string").repartition(4)
    got = collocations.collocations(frame, most=25).collect()
    assert sorted(map(tuple, got)) == expected(docs, 10, 25)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_summaries_lose_less_than_the_threshold():
    rng = np.random.default_rng(5)
    true = Counter(rng.zipf(1.3, 40_000).clip(max=9_000).tolist())
    stream = rng.permutation([k for k, n in true.items() for _ in range(n)]).astype(np.uint32)
    capacity, merged, lost = len(stream) // 50, (np.zeros(0, np.uint32), np.zeros(0, np.int64)), 0
    for part in np.split(stream, range(1500, len(stream), 1500)):
        prints, counts, more = collocations.merge_summaries([merged, np.unique(part, return_counts=True)], capacity)
        merged, lost = (prints, counts), lost + more
        assert len(prints) <= capacity
    kept = dict(zip(*merged, strict=True))
    assert 0 < lost < 50 and all(kept[k] <= n <= kept[k] + lost for k, n in true.items() if n >= 50)
