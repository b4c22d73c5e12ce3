"""Operators on small made-up rows: against plain computations, round trips and held-out rows, with odd input."""

import hashlib
import os
import tracemalloc

import numpy as np
import pytest
import tiktoken

from sparkmine.llm import byte_bpe, fingerprints, language, mixing, near_texts, near_vectors, quality, repeats, toxicity, url_filter

rng = np.random.default_rng(5)
WORDS = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(400)]


def prose(n, seed):
    """Made-up text of n words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, texts):
    """Documents with a clashing extra column."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, score long")


def test_mixture_stays_within_one_block_and_keeps_every_document(spark):
    rows = [(i, s) for i, s in enumerate(["a"] * 500 + ["b"] * 300 + ["c"] * 200 + [None] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = spark.createDataFrame([("a", 2), ("b", 5), ("c", 3), (None, 1), ("absent", 2)], "source string, weight int")
    got = mixing.mix_sources(docs, weights, block_rows=4).toPandas()
    assert sorted(got.doc_id) == list(range(len(rows)))
    blocks = got.drop_duplicates("slot").set_index("slot").source
    share = {"a": 2, "b": 5, "c": 3}
    for slots in range(1, 130):  # b runs out after that
        for s, w in share.items():
            assert abs((blocks[blocks.index < slots] == s).sum() - slots * w / 13) < 1
    assert (got.groupby("slot").size() <= 4).all() and (got.groupby("slot").source.nunique(dropna=False) == 1).all()
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
    assert {r.source: r.weight for r in mixing.smoothed_weights(docs).collect()} == {"a": 100, "b": 77, "c": 63, None: 28}


def test_shares_are_weights_too(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(800)], "doc_id long, source string")
    shares = spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, weight double")
    blocks = mixing.mix_sources(docs, shares, block_rows=4).toPandas().drop_duplicates("slot").set_index("slot").source
    for slots in range(1, 110):  # a runs out after that
        assert abs((blocks[blocks.index < slots] == "a").sum() - 0.9 * slots) < 1
    whole = mixing.whole_weights(spark.createDataFrame([("a", 1 / 3), ("b", 2 / 3), ("c", None), ("d", -1.0)], "source string, weight double"))
    assert {r.source: r.weight for r in whole.collect()} == {"a": 200, "b": 400, "c": 200, "d": 200}


def test_models_without_examples(spark):
    none, some = frame(spark, []), frame(spark, ["a text", None])
    graded = quality.grade(some, quality.train(none.withColumn("grade", none.score), levels=3)).toPandas()
    assert graded.expected_grade.tolist() == [1, 0]
    found = language.identify(some, language.train(none.withColumn("lang", none.id))).toPandas()
    assert found.language.tolist() == ["und", "und"]


def test_quality_is_fitted_in_little_memory():
    words = np.random.default_rng(1).integers(97, 123, (3000, 1000), np.uint8)
    tracemalloc.start()
    try:
        quality.fit([w.tobytes() for w in words], np.arange(3000) % 3, 3, steps=1)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_bpe_encodes_like_the_tokenizer_library_and_decodes_to_the_text(spark):
    ranks = byte_bpe.read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [None, "", " ", "a\n\n  b", "Ünïcödé  text's 日本語 123 %%%!", prose(3000, 1), "aaaaaaaaaaaaaaaaaaaaaaab" * 20, "<|endoftext|>", " \t "]
    got = byte_bpe.tokenize(frame(spark, texts), ranks).toPandas().set_index("doc_id")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, t in enumerate(texts):
        assert np.frombuffer(got.ids[i], "<u4").tolist() == library.encode_ordinary(t or "")
        assert got.decoded[i] == (t or "").encode() and got.n_tokens[i] * 4 == len(got.ids[i])
    assert byte_bpe.tokenize(frame(spark, []), ranks).count() == 0


@pytest.mark.parametrize("block_bytes", [300, 10_000_000])
def test_repeated_strings_match_brute_force(spark, block_bytes):
    shared = prose(12, 2)
    texts = [None, "", "short", shared, f"é{prose(20, 3)}{shared} {prose(9, 4)}", shared, prose(30, 5) + shared[:49], prose(30, 5)[10:] + shared[3:60], "ab" * 60, "ab" * 60, "x" * 200]
    rows = frame(spark, texts).repartition(3)
    got = repeats.remove_repeats(rows, block_bytes=block_bytes).toPandas().set_index("doc_id")
    seen = set()
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        strings = [b[k : k + 50] for k in range(len(b) - 49)]
        for k, x in enumerate(strings):
            if x in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        assert got.kept[i] == np.frombuffer(b, np.uint8)[~gone].tobytes() and got.n_bytes[i] == len(b)
        assert sum(r["stop"] - r["start"] for r in got.removed[i]) == gone.sum()
        assert len(got.removed[i]) == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


@pytest.mark.parametrize("high", [5, 3000, 2**20, 2**63])
def test_names_are_ordered_like_a_stable_sort(high):
    names = np.random.default_rng(4).integers(0, high, 20_000).astype(np.uint64)
    names[::7] ^= np.uint64(1)  # differ in the lowest bit only
    assert (repeats.stable_order(names) == np.argsort(names, kind="stable")).all()
    for got, want in zip(repeats.distinct(names), np.unique(names, return_index=True, return_inverse=True), strict=True):
        assert (got == want).all()
    assert [len(x) for x in repeats.distinct(names[:0])] == [0, 0, 0]


@pytest.mark.parametrize("numbers", [[], [0], [0, 0, 0], [1, 256, 2**40, 2**64 - 1], range(1000)])
def test_packed_numbers_come_back(numbers):
    assert repeats.unpack(repeats.pack(np.array(numbers, np.uint64))).tolist() == list(numbers)


def test_difference_cover_has_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_signatures_estimate_weighted_jaccard_without_bias():
    a = rng.integers(1, 20, 300)
    b = np.where(rng.random(300) < 0.4, rng.integers(1, 20, 300), a)
    h = rng.integers(0, 2**63, 300).astype(np.uint64)
    one = np.zeros(300, int)
    agree = [(near_texts.signatures(1, one, near_texts.mix(h + np.uint64(i)), a) == near_texts.signatures(1, one, near_texts.mix(h + np.uint64(i)), b)).mean() for i in range(60)]
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_near_texts_group_like_brute_force(spark):
    base = prose(200, 6).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 200, 9)]
    rim = [" ".join(base[: 170 - 4 * k] + prose(30 + 4 * k, 50 + k).split()) for k in range(8)]
    texts = [prose(80, 7), *copies, None, "", "one two", "One, two!", *rim, prose(80, 7), prose(300, 8), "!!!", "..."]
    got = near_texts.near_texts(frame(spark, texts)).toPandas().set_index("doc_id").class_id
    bags = [near_texts.bag(t or "") for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if (texts[i] or "") == (texts[j] or "") or near_texts.similarity(bags[i], bags[j]) >= 0.8:
                    label[i] = label[j] = min(label[i], label[j])
    assert got.sort_index().tolist() == label
    assert near_texts.near_texts(frame(spark, [])).count() == 0


@pytest.mark.parametrize("block", [7, 500])
def test_near_texts_of_a_large_group_with_recurring_edits(spark, monkeypatch, block):
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", block)
    own = np.random.default_rng(12)
    base, edits = prose(150, 60).split(), [own.choice(150, 7, replace=False) for _ in range(9)]
    texts = []
    for i in range(120):  # most are farther than 0.8 from the typical text, and near those with the same edits
        changed = base.copy()
        for e in own.choice(edits[i % 9], int(own.integers(5, 8)), replace=False):
            changed[e] = f"edit{e}"
        texts.append(" ".join(changed))
    got = near_texts.near_texts(frame(spark, texts)).toPandas().set_index("doc_id").class_id.sort_index()
    bags = [near_texts.bag(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and near_texts.similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if k == high else k for k in label]
    assert 1 < len(set(label)) < 60 and got.tolist() == label


def test_near_vectors_link_like_brute_force(spark):
    centres = rng.normal(size=(30, 16))
    v = np.repeat(centres, 10, axis=0) + rng.normal(size=(300, 16)) * 0.12
    v[5] = v[4]
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(v)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, v[0].tolist(), None), (305, [], 1), (306, [1.0, 2.0], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(docs, pivots=16).toPandas().set_index("vec_id").sort_index()
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (u @ u.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300)[None] % 2) & ~np.eye(300, dtype=bool)
    assert len(got) == 307 and (got.n_links[300:] == 0).all() and (got.component_id[300:] == got.index[300:]).all()
    assert (got.n_links[:300].to_numpy() <= near.sum(axis=1)).all()
    assert got.n_links.sum() >= 0.9 * near.sum() > 0
    assert near_vectors.near_vectors(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.33, 0.6])
def test_near_vectors_find_the_links_of_a_dense_group(spark, share):
    own = np.random.default_rng(8)
    v = own.normal(size=(3000, 64))
    dense = int(share * len(v))
    v[:dense] = own.normal(size=64) + own.normal(size=(dense, 64)) * 0.14
    v[dense:dense + 200] = v[-200:] + own.normal(size=(200, 64)) * 0.15
    docs = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(docs).toPandas().set_index("vec_id").sort_index()
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (u @ u.T >= 0.98).sum(axis=1) - 1
    assert 0.2 * dense < links[:dense].mean() < 0.8 * dense and links[dense:].sum() > 200
    assert got.n_links[:dense].tolist() == links[:dense].tolist()
    assert got.n_links[dense:].sum() >= 0.99 * links[dense:].sum()


def test_languages_of_held_out_texts(spark):
    letters = {"one": "abcdefgh", "two": "efghijkl", "three": "éèàçôûïa"}
    make = lambda k, s: " ".join("".join(np.random.default_rng(s * 100 + j).choice(list(letters[k]), 5)) for j in range(60))
    rows = [(i, make(k, i), k) for i, k in enumerate(list(letters) * 60)]
    network = language.train(spark.createDataFrame(rows[:120] + [(900, None, "one"), (901, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None, "one"), (1001, "", None), (1002, "123 !?", "two"), (1003, make("two", 7) * 300, "two")]
    got = language.identify(spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string"), network).toPandas().set_index("doc_id")
    assert np.mean([got.language[i] == k for i, _, k in rows[120:]]) > 0.95 and got.score.between(0, 1).all()
    assert got.language[[1000, 1001, 1002, 1003]].tolist() == ["und", "und", "und", "two"]


def test_quality_grades_keep_their_order(spark):
    # Made-up grades: noise marks in all words, in half of them, in none.
    make = lambda g, s: " ".join(w + ("%%" if (g == 0 or g == 1 and j % 2) else "") for j, w in enumerate(prose(60, s).split()))
    rows = [(i, make(i % 3, i), i % 3) for i in range(240)]
    model = quality.train(spark.createDataFrame(rows[:180], "doc_id long, text string, grade int"), levels=3)
    assert (np.diff(model.thresholds) > 0).all()
    got = quality.grade(spark.createDataFrame(rows[180:] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, grade int"), model).toPandas().set_index("doc_id")
    assert np.mean([round(got.expected_grade[i]) == g for i, _, g in rows[180:]]) > 0.9
    assert all(p[0] >= p[1] for p in got.at_least) and got.expected_grade[[900, 901]].tolist() == [0, 0]


def test_toxicity_search_is_exact_and_catches_held_out_texts(spark):
    # "vile" words are made up for the test.
    vile = ["grumox", "blarfe", "snorvik"]
    rows = [(i, prose(50, i) + (" " + vile[i % 3] + "!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    index = toxicity.train(spark.createDataFrame([*rows[:300], (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int"))
    for text in (rows[0][1], " ".join(vile), "grumox blarfe grumox"):
        v = index.vector(text)
        cosine = np.zeros(len(index.ids))
        for w, x in v.items():
            for b, (at, weight) in index.postings[w].items():
                cosine[at + b * toxicity.BLOCK] += x * weight
        best = np.lexsort((np.arange(len(cosine)), -np.round(cosine, 12)))[:10]
        assert index.nearest(v, 10)[0].tolist() == [i for i in best if cosine[i] > 0]
    got = toxicity.score(spark.createDataFrame([*rows[300:], (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int"), index).toPandas().set_index("doc_id")
    assert all((got.score[i] >= 0.5) == bool(y) for i, _, y in rows[300:]) and got.score[[900, 901]].max() < 0.5
    assert got.evidence[300][0]["toxic"] and len(got.evidence[900]) == 0


def test_fingerprints_follow_edits_and_successors(spark):
    texts = [prose(200, 1), prose(220, 2), None, "", "ab", prose(5, 3), prose(200, 1), "日本語のテキスト" * 9]
    docs = spark.createDataFrame([(i * 7, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = fingerprints.edit_trial(docs).toPandas().set_index("doc_id").sort_index()
    plain = [t or "" for t in texts]
    for r, t, after in zip(got.itertuples(), plain, plain[1:] + plain[:1], strict=True):
        cut = len(t) // 4
        edited = t[: len(t) - cut] + after[:cut]
        assert r.n_chars == len(t) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fingerprints.fingerprint(t) and r.edited_fingerprint == fingerprints.fingerprint(edited)
    assert got.fingerprint[0] == got.fingerprint[42] and 0.5 < got.near_edited[0] < 1 and got.near_next[0] < 0.1
    assert fingerprints.edit_trial(docs.limit(0)).count() == 0 and fingerprints.edit_trial(docs.where("doc_id = 0")).count() == 1


def test_urls_by_rules_and_links(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    pages = [(1, "http://good.org/fr/x", '<a href="http://a.com/">'), (2, "http://a.com/", '<a class=x HREF=https://b.com/q>'), (3, "http://b.com?x#y", None),
             (4, "http://evil.com/", "<a href='//bad.net/1'>"), (5, None, None), (6, "no address", ""), (7, "HTTP://X.Org?://y/", ""), (8, "http://bad.net/zz", ""), (9, "https://www.example.net/en/1?q", ""), (10, "http://planet/", "")]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).toPandas().set_index("page_id")
    assert got.verdict.sort_index().tolist() == ["allow", "allow", "allow", "block", "allow", "allow", "allow", "block", "allow", "allow"]
    assert got.host[[3, 5, 6, 7]].tolist() == ["b.com", "", "", "x.org"] and got.path[[1, 3, 9]].tolist() == ["/fr/x", "", "/en/1"]
    assert got.rule[9] == "example.net/en/" and got.rule.isna()[10]
    assert 0 < got.trust[3] < got.trust[2]


def test_string_hashes_end_anywhere():
    text = np.random.default_rng(3).integers(0, 4, 16384 + 60).astype(np.uint8)
    whole = repeats.string_hashes(text, 50)
    for size in range(16384 + 1, len(text)):
        assert (repeats.string_hashes(text[:size], 50)[: size - 49] == whole[: size - 49]).all()
