"""Format readers by exact round trip, and column helpers on small made-up strings and arrays."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.functions import strings as S
from sparkmine.operators.relational import lag_frame, matmul, transpose
from sparkmine.sources import formats as fmt


def _keel_text(rows):
    head = ["@relation cars", "@attribute Weight integer [1600, 5200]", "@attribute Mpg real [9.0, 46.6]",
            "@attribute Origin {usa, europe, japan}", "@inputs Weight, Origin", "@outputs Mpg", "@data"]
    body = [f"{w}, {m if m is not None else '?'}, {o}" for w, m, o in rows]
    return "\n".join(head + body) + "\n"


# Made-up car rows for the round trip, one with a missing value.
ROWS = [(3504, 18.0, "usa"), (1835, None, "japan"), (2372, 24.0, "europe"), (2672, 27.5, "japan")]


def test_keel_round_trip(spark):
    d = tempfile.mkdtemp(prefix="keel-")
    path = os.path.join(d, "cars.dat")
    with open(path, "w") as fh:
        fh.write(_keel_text(ROWS))
    df, header = fmt.read_keel(spark, path)
    assert [a.name for a in header.attributes] == ["Weight", "Mpg", "Origin"]
    assert header.outputs == ["Mpg"] and header.attributes[2].levels == ["usa", "europe", "japan"]
    got = [tuple(r) for r in df.collect()]
    assert got == [(w, m, o) for w, m, o in ROWS]
    enc = fmt.encode_declared(df, header).collect()
    assert enc[0]["Weight"] == pytest.approx((3504 - 1600) / 3600)
    assert enc[1]["Mpg"] == -1.0 and enc[2]["Origin"] == 0.5


def test_arff_and_folds(spark):
    d = tempfile.mkdtemp(prefix="arff-")
    arff = os.path.join(d, "esl.arff")
    with open(arff, "w") as fh:
        fh.write("% comment\n@relation esl\n@attribute in1 real\n@attribute out1 real\n@data\n1.5,2\n3,?\n")
    df, header = fmt.read_arff(spark, arff)
    assert [tuple(r) for r in df.collect()] == [(1.5, 2.0), (3.0, None)]
    for k in (1, 2):
        for role in ("tra", "tst"):
            with open(os.path.join(d, f"cars-5-{k}{role}.dat"), "w") as fh:
                fh.write(_keel_text(ROWS[:2] if role == "tra" else ROWS[2:]))
    folds = fmt.read_folds(spark, os.path.join(d, "cars-5-*.dat")).collect()
    assert {(r["fold"], r["role"]) for r in folds} == {(1, "tra"), (1, "tst"), (2, "tra"), (2, "tst")}
    assert len(folds) == 8


def test_file_catalog_lists_without_content(spark):
    d = tempfile.mkdtemp(prefix="catalog-")
    os.makedirs(os.path.join(d, "train", "pedestrian"))
    with open(os.path.join(d, "train", "pedestrian", "37.1_-3.3_000001.png"), "wb") as fh:
        fh.write(b"\x89PNG made-up bytes for the test")
    cat = fmt.file_catalog(spark, d, "*.png")
    assert cat.columns == ["path", "length", "modificationTime"]
    assert cat.count() == 1


def test_string_helpers(spark):
    # Made-up words for the string helpers.
    df = spark.createDataFrame([("Anna level", "naan"), ("Bookkeeper", "keeper")], "a string, b string")
    counts = df.select(*[v.alias(k) for k, v in S.text_counts("a", "e").items()]).collect()
    assert counts[1]["occurrences"] == 3 and counts[0]["position"] == 6 and counts[1]["vowels"] == 5
    flags = df.select(*[v.alias(k) for k, v in S.text_flags("a").items()]).collect()
    assert flags[1]["three_doubles"] and not flags[0]["palindrome"]
    comp = df.select(*[v.alias(k) for k, v in S.text_compare("a", "b").items()]).collect()
    assert not comp[0]["anagram"]
    hist = df.select(S.char_histogram("b").alias("h")).collect()
    assert hist[0]["h"] == {"n": 2, "a": 2}
    sp = spark.createDataFrame([([0.0, 2.0, 0.0, 5.0],)], "x array<double>").select(S.to_sparse("x").alias("s")).first()
    assert [(e["index"], e["value"]) for e in sp["s"]] == [(1, 2.0), (3, 5.0)]


def test_matmul_and_lag_frame(spark):
    a = np.arange(6, dtype=float).reshape(2, 3)
    b = np.arange(12, dtype=float).reshape(3, 4)

    def long(m):
        return spark.createDataFrame([(i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])],
                                     "i int, j int, value double")

    got = {(r["i"], r["j"]): r["value"] for r in matmul(long(a), long(b)).collect()}
    prod = a @ b
    assert all(got[(i, j)] == prod[i, j] for i in range(2) for j in range(4))
    assert transpose(long(a)).filter("i = 2 AND j = 1").first()["value"] == a[1, 2]
    s = spark.createDataFrame([(t, float(t * t)) for t in range(5)], "t int, v double")
    rows = lag_frame(s, "v", "t", 2).orderBy("t").collect()
    assert rows[2]["v_lag1"] == 1.0 and rows[2]["v_lag2"] == 0.0 and rows[2]["v_next"] == 9.0
