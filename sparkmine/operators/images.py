"""Image collections as pixel tables (image_id, y, x, r, g, b).

Per-pixel work is column arithmetic; neighbourhood work (gradients) uses windows over
one image row or column; per-image statistics are grouped aggregates.  Images are small
and many, so grouping by image spreads evenly over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def grey(r="r", g="g", b="b") -> Column:
    return 0.299 * F.col(r).cast("double") + 0.587 * F.col(g).cast("double") + 0.114 * F.col(b).cast("double")


def hsv(df: DataFrame) -> DataFrame:
    """Hue (half degrees, [0, 180)), saturation and value on the 0-255 scale."""
    r, g, b = (F.col(c).cast("double") for c in ("r", "g", "b"))
    mx, mn = F.greatest(r, g, b), F.least(r, g, b)
    span = mx - mn
    angle = (F.when(span == 0, F.lit(0.0))
             .when(mx == r, 60.0 * F.pmod((g - b) / span, F.lit(6.0)))
             .when(mx == g, 60.0 * ((b - r) / span + 2))
             .otherwise(60.0 * ((r - g) / span + 4)))
    return df.withColumn("hue", angle / 2).withColumn(
        "saturation", F.when(mx == 0, F.lit(0.0)).otherwise(255.0 * span / mx)).withColumn("value", mx)


def hog(pixels: DataFrame, cell: int = 8, bins: int = 10, clip: float = 0.2, eps: float = 1e-10) -> DataFrame:
    """Histogram-of-oriented-gradient features: (image_id, block_y, block_x, cell, bin, value).

    Signed central differences (0 on the border), unsigned orientation split linearly
    between the two nearest of ``bins`` centres, ``cell`` x ``cell`` cells, 2 x 2 blocks at
    every cell offset, L2 normalisation clipped at ``clip`` and normalised again.
    """
    width = 180.0 / bins
    p = pixels.select("image_id", F.col("y").cast("int").alias("y"), F.col("x").cast("int").alias("x"),
                      grey().alias("grey"))
    row = Window.partitionBy("image_id", "y").orderBy("x")
    col = Window.partitionBy("image_id", "x").orderBy("y")
    g = p.select("image_id", "y", "x",
                 F.coalesce(F.lead("grey").over(row) - F.lag("grey").over(row), F.lit(0.0)).alias("gx"))
    h = p.select("image_id", "y", "x",
                 F.coalesce(F.lead("grey").over(col) - F.lag("grey").over(col), F.lit(0.0)).alias("gy"))
    dims = p.groupBy("image_id").agg(F.max("y").alias("ymax"), F.max("x").alias("xmax"))
    grad = g.join(h, ["image_id", "y", "x"]).join(dims, "image_id")
    ncy, ncx = F.floor((F.col("ymax") + 1) / cell), F.floor((F.col("xmax") + 1) / cell)
    grad = grad.withColumn("ncy", ncy).withColumn("ncx", ncx).filter(
        (F.floor(F.col("y") / cell) < F.col("ncy")) & (F.floor(F.col("x") / cell) < F.col("ncx")))
    mag = F.sqrt(F.col("gx") * F.col("gx") + F.col("gy") * F.col("gy"))
    theta = F.pmod(F.degrees(F.atan2(F.col("gy"), F.col("gx"))), F.lit(180.0))
    pos = (theta - width / 2) / width
    k0 = F.pmod(F.floor(pos), F.lit(bins))
    frac = pos - F.floor(pos)
    contrib = grad.select("image_id", F.floor(F.col("y") / cell).alias("cy"), F.floor(F.col("x") / cell).alias("cx"),
                          "ncy", "ncx", mag.alias("m"), k0.alias("k0"), frac.alias("f"))
    sums = [(F.sum(F.when(F.col("k0") == k, F.col("m") * (1 - F.col("f"))).otherwise(0.0))
             + F.sum(F.when(F.pmod(F.col("k0") + 1, F.lit(bins)) == k, F.col("m") * F.col("f")).otherwise(0.0)))
            for k in range(bins)]
    cells = contrib.groupBy("image_id", "cy", "cx", "ncy", "ncx").agg(F.array(*sums).alias("hist"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (0, 1) for dx in (0, 1)])
    blocks = (cells.select("image_id", "cy", "cx", "ncy", "ncx", "hist", F.explode(offsets).alias("o"))
              .select("image_id", (F.col("cy") - F.col("o.dy")).alias("block_y"), (F.col("cx") - F.col("o.dx")).alias("block_x"),
                      (F.col("o.dy") * 2 + F.col("o.dx")).alias("cell"), "ncy", "ncx", "hist")
              .filter((F.col("block_y") >= 0) & (F.col("block_x") >= 0) & (F.col("block_y") < F.col("ncy") - 1)
                      & (F.col("block_x") < F.col("ncx") - 1)))
    vals = blocks.select("image_id", "block_y", "block_x", "cell", F.posexplode("hist").alias("bin", "v"))
    bw = Window.partitionBy("image_id", "block_y", "block_x")
    n1 = vals.withColumn("v", F.least(F.col("v") / F.sqrt(F.sum(F.col("v") * F.col("v")).over(bw) + eps), F.lit(clip)))
    n2 = n1.withColumn("value", F.col("v") / F.sqrt(F.sum(F.col("v") * F.col("v")).over(bw) + eps))
    return n2.select("image_id", F.col("block_y").cast("int"), F.col("block_x").cast("int"), F.col("cell").cast("int"),
                     F.col("bin").cast("int"), "value")


_PCA_OUT = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("component", T.IntegerType()),
    T.StructField("eigenvalue", T.DoubleType()), T.StructField("explained", T.DoubleType()),
    T.StructField("loading_r", T.DoubleType()), T.StructField("loading_g", T.DoubleType()),
    T.StructField("loading_b", T.DoubleType()), T.StructField("residual", T.DoubleType()),
])


def _eig3(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, row in pdf.iterrows():
        c = np.array(row["cov"], dtype="float64").reshape(3, 3)
        vals, vecs = np.linalg.eigh(c)
        order = np.argsort(-vals, kind="stable")
        vals, vecs = vals[order], vecs[:, order]
        trace = float(np.trace(c))
        acc = 0.0
        for i in range(3):
            v = vecs[:, i]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            acc += float(vals[i])
            out.append((int(row["image_id"]), i + 1, float(vals[i]), float(vals[i]) / trace if trace != 0 else None,
                        float(v[0]), float(v[1]), float(v[2]), trace - acc))
    return pd.DataFrame(out, columns=[f.name for f in _PCA_OUT.fields])


def band_pca(pixels: DataFrame) -> DataFrame:
    """Principal components of the (r, g, b) bands of each image from its 3 x 3 sample covariance.

    The covariance is a grouped aggregate; only the nine numbers per image reach Python,
    where the eigen-decomposition runs in Arrow batches.
    """
    ch = ["r", "g", "b"]
    cov = pixels.groupBy("image_id").agg(
        F.array(*[F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")) for a in ch for b in ch]).alias("cov"))
    return cov.mapInPandas(lambda it: (_eig3(p) for p in it), _PCA_OUT)
