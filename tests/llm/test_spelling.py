"""Spelling variants, against a comparison of all pairs of words."""

from collections import Counter

import numpy as np

from sparkmine.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, shortest, least):
    count = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= least}
    near = {w: sorted((-count[o], o) for o in count if one_apart(w, o)) for w in count}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None for w, n in count.items()}
    rows = []
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), count.get(form[w])))
    return sorted(rows)


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    letters = list("aabé")
    words = ["".join(rng.choice(letters, int(rng.integers(2, 6)))) for _ in range(1500)]
    words += ["letter"] * 200 + ["leter"] * 20 + ["letterr"] * 20 + ["lettr"] * 2 + ["leterr"] * 2 + ["aaaa"] * 300 + ["aaaaa"] * 30 + ["aaaaaa"] * 3 + [None, "", "solo", "solo"]
    frame = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, run string").repartition(3)
    got = spelling.spelling_variants(frame, shortest=3).collect()
    assert sorted(map(tuple, got)) == expected(words, 3, 2)
    assert any(r.form and r.root != r.form for r in got)
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÉCOLE x2y"), (2, None), (None, "Łódź"), (4, "")], "doc_id long, text string")
    assert sorted(spelling.letter_runs(docs).collect(), key=str) == sorted([(1, "Été"), (1, "École"), (1, "x"), (1, "y"), (None, "ód")], key=str)
