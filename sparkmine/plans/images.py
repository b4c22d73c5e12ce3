"""Image-collection jobs on pixel tables: catalogue parsing, colour features, threshold
segmentation quality, region histograms, contrast stretch and PSNR, HOG features with a
linear SVM, band PCA, training-set augmentation and chroma-key composites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import hash_uniform
from ..operators import images as im
from ..operators.relational import global_positions
from ..sources.sinks import replace_table
from ..sources.tables import load
from ..session import cut_lineage


def read_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "pixels")


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "image_files")


#: Each part of a file name like latitude_longitude_number.extension is found without the others.
LATITUDE = r"^([+-]?[0-9]+(?:\.[0-9]+)?)_"
LONGITUDE = r"^[^_]*_([+-]?[0-9]+(?:\.[0-9]+)?)(?:_|\.[A-Za-z]|$)"
NUMBER = r"^[^_]*_[^_]*_([0-9]+)(?:\.|$)"
EXTENSION = r"\.([A-Za-z0-9]+)$"


def parse_catalogue(files: DataFrame) -> DataFrame:
    """Split, class, coordinates, number and extension parsed from 'split/class/lat_lon_number.ext' paths.

    A part that does not parse is null; the others keep their values.
    """
    parts = F.split("path", "/")
    name = F.element_at(parts, -1)

    def part(pattern):
        return F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))

    return files.select(
        "image_id", F.when(F.size(parts) >= 2, parts[0]).alias("split"),
        F.when(F.size(parts) >= 3, parts[1]).alias("class"),
        part(LATITUDE).cast("double").alias("latitude"), part(LONGITUDE).cast("double").alias("longitude"),
        part(NUMBER).try_cast("int").alias("number"), F.lower(part(EXTENSION)).alias("extension"))


def catalogue_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image catalogue built from file paths (the listing never reads image content)."""
    return parse_catalogue(read_files(spark, data_dir))


CATALOGUE_PARSE_SQL = f"""
SELECT image_id, CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[1] END AS split,
  CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[2] END AS class,
  CAST(nullif(regexp_extract(string_split(path, '/')[-1], '{LATITUDE}', 1), '') AS DOUBLE) AS latitude,
  CAST(nullif(regexp_extract(string_split(path, '/')[-1], '{LONGITUDE}', 1), '') AS DOUBLE) AS longitude,
  TRY_CAST(nullif(regexp_extract(string_split(path, '/')[-1], '{NUMBER}', 1), '') AS INTEGER) AS number,
  lower(nullif(regexp_extract(string_split(path, '/')[-1], '{EXTENSION}', 1), '')) AS extension
FROM image_files
"""


def color_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey level and hue, saturation, value for every pixel."""
    p = im.hsv(read_pixels(spark, data_dir)).withColumn("grey", im.grey())
    return p.select("image_id", "y", "x", "grey", "hue", "saturation", "value")


COLOR_FEATURES_SQL = """
WITH p AS (SELECT image_id, y, x, r::DOUBLE AS r, g::DOUBLE AS g, b::DOUBLE AS b,
                  greatest(r, g, b)::DOUBLE AS mx, least(r, g, b)::DOUBLE AS mn FROM pixels)
SELECT image_id, y, x, 0.299 * r + 0.587 * g + 0.114 * b AS grey,
  (CASE WHEN mx = mn THEN 0.0 WHEN mx = r THEN 60 * (((g - b) / (mx - mn)) - 6 * floor(((g - b) / (mx - mn)) / 6))
        WHEN mx = g THEN 60 * ((b - r) / (mx - mn) + 2) ELSE 60 * ((r - g) / (mx - mn) + 4) END) / 2 AS hue,
  CASE WHEN mx = 0 THEN 0.0 ELSE 255 * (mx - mn) / mx END AS saturation, mx AS value
FROM p
"""


def segment_iou(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold segmentation (|grey - mean| > sd) of every image against its true mask: accuracy and IoU."""
    p = read_pixels(spark, data_dir).withColumn("grey", im.grey())
    st = p.groupBy("image_id").agg(F.avg("grey").alias("m"), F.stddev_pop("grey").alias("s"))
    pr = p.join(st, "image_id").withColumn("pred", (F.abs(F.col("grey") - F.col("m")) > F.col("s")).cast("int"))
    t, q = F.col("mask") == 1, F.col("pred") == 1
    agg = pr.groupBy("image_id").agg(
        F.avg((F.col("pred") == F.col("mask")).cast("double")).alias("accuracy"),
        F.count_if(t & q).alias("i1"), F.count_if(t | q).alias("u1"),
        F.count_if(~t & ~q).alias("i0"), F.count_if(~t | ~q).alias("u0"))
    iou1 = F.when(F.col("u1") > 0, F.col("i1") / F.col("u1"))
    iou0 = F.when(F.col("u0") > 0, F.col("i0") / F.col("u0"))
    mean = (F.coalesce(iou1, F.lit(0.0)) + F.coalesce(iou0, F.lit(0.0))) / (
        iou1.isNotNull().cast("int") + iou0.isNotNull().cast("int"))
    return agg.select("image_id", "accuracy", iou1.alias("iou_1"), iou0.alias("iou_0"), mean.alias("mean_iou"))


SEGMENT_IOU_SQL = """
WITH p AS (SELECT *, 0.299 * r::DOUBLE + 0.587 * g::DOUBLE + 0.114 * b::DOUBLE AS grey FROM pixels),
s AS (SELECT image_id, avg(grey) AS m, stddev_pop(grey) AS sd FROM p GROUP BY 1),
q AS (SELECT p.image_id, mask, CASE WHEN abs(grey - m) > sd THEN 1 ELSE 0 END AS pred FROM p JOIN s USING (image_id)),
a AS (SELECT image_id, avg(CASE WHEN pred = mask THEN 1.0 ELSE 0.0 END) AS accuracy,
  count(*) FILTER (WHERE mask = 1 AND pred = 1) AS i1, count(*) FILTER (WHERE mask = 1 OR pred = 1) AS u1,
  count(*) FILTER (WHERE mask <> 1 AND pred <> 1) AS i0, count(*) FILTER (WHERE mask <> 1 OR pred <> 1) AS u0
  FROM q GROUP BY 1)
SELECT image_id, accuracy, CASE WHEN u1 > 0 THEN i1 / u1 END AS iou_1, CASE WHEN u0 > 0 THEN i0 / u0 END AS iou_0,
  (coalesce(CASE WHEN u1 > 0 THEN i1 / u1 END, 0) + coalesce(CASE WHEN u0 > 0 THEN i0 / u0 END, 0))
  / ((u1 > 0)::INT + (u0 > 0)::INT) AS mean_iou FROM a
"""


def region_histograms(spark: SparkSession, data_dir: str, split_row: int = 32) -> DataFrame:
    """256-level colour histograms of the upper and lower half of every image, per channel."""
    p = read_pixels(spark, data_dir)
    region = F.when(F.col("y") < split_row, "upper").otherwise("lower")
    long = p.select("image_id", region.alias("region"),
                    F.expr("stack(3, 'r', CAST(r AS INT), 'g', CAST(g AS INT), 'b', CAST(b AS INT)) AS (channel, level)"))
    return long.groupBy("image_id", "region", "channel", "level").agg(F.count(F.lit(1)).alias("count"))


REGION_HISTOGRAMS_SQL = """
WITH l AS (SELECT image_id, CASE WHEN y < 32 THEN 'upper' ELSE 'lower' END AS region, 'r' AS channel, r::INTEGER AS level FROM pixels
  UNION ALL SELECT image_id, CASE WHEN y < 32 THEN 'upper' ELSE 'lower' END, 'g', g::INTEGER FROM pixels
  UNION ALL SELECT image_id, CASE WHEN y < 32 THEN 'upper' ELSE 'lower' END, 'b', b::INTEGER FROM pixels)
SELECT image_id, region, channel, level, count(*) AS count FROM l GROUP BY ALL
"""


def stretch_psnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-image min-max contrast stretch of the grey image and the PSNR between stretched and original."""
    p = read_pixels(spark, data_dir).withColumn("g0", F.floor(im.grey() + 0.5))
    w = Window.partitionBy("image_id")
    lo, hi = F.min("g0").over(w), F.max("g0").over(w)
    s = p.withColumn("lo", lo).withColumn("hi", hi).withColumn(
        "st", F.when(F.col("hi") == F.col("lo"), F.col("g0")).otherwise(
            F.floor(255.0 * (F.col("g0") - F.col("lo")) / (F.col("hi") - F.col("lo")) + 0.5)))
    agg = s.groupBy("image_id", "lo", "hi").agg(F.avg(F.pow(F.col("st") - F.col("g0"), 2)).alias("mse"))
    psnr = F.when(F.col("mse") == 0, F.lit(1000.0)).otherwise(10 * F.log10(F.lit(255.0 ** 2) / F.col("mse")))
    return agg.select("image_id", F.col("lo").cast("int"), F.col("hi").cast("int"), "mse", psnr.alias("psnr"))


STRETCH_PSNR_SQL = """
WITH p AS (SELECT image_id, floor(0.299 * r::DOUBLE + 0.587 * g::DOUBLE + 0.114 * b::DOUBLE + 0.5) AS g0 FROM pixels),
e AS (SELECT image_id, min(g0) AS lo, max(g0) AS hi FROM p GROUP BY 1),
s AS (SELECT p.image_id, lo, hi, g0, CASE WHEN hi = lo THEN g0 ELSE floor(255.0 * (g0 - lo) / (hi - lo) + 0.5) END AS st
      FROM p JOIN e USING (image_id)),
m AS (SELECT image_id, lo, hi, avg(pow(st - g0, 2)) AS mse FROM s GROUP BY ALL)
SELECT image_id, lo::INTEGER AS lo, hi::INTEGER AS hi, mse,
       CASE WHEN mse = 0 THEN 1000.0 ELSE 10 * log10(255.0 * 255.0 / mse) END AS psnr FROM m
"""


def hog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """HOG features of every image: 8-pixel cells, 10 bins, 2 x 2 blocks, clipped L2 norm."""
    return im.hog(read_pixels(spark, data_dir))


def hog_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted linear SVM on HOG vectors of training crops; labels and margins for test crops.
    Accuracy and F1 on the test crops are written to the table ``pedestrian_hog_svm_metrics``."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector, vector_to_array
    feats = (im.hog(read_pixels(spark, data_dir))
             .groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct("block_y", "block_x", "cell", "bin", "value")))
                                      .alias("_v"))
             .select("image_id", array_to_vector(F.transform("_v", lambda s: s["value"])).alias("features")))
    cat = parse_catalogue(read_files(spark, data_dir)).select("image_id", "split", "class")
    data = feats.join(cat, "image_id").withColumn("label", (F.col("class") == "pedestrian").cast("double"))
    train = data.filter(F.col("split") == "train")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    wexpr = F.lit(1.0)
    for lab, n in counts.items():
        wexpr = F.when(F.col("label") == lab, F.lit(total / (len(counts) * n))).otherwise(wexpr)
    model = LinearSVC(maxIter=200, regParam=0.01, weightCol="w").fit(train.withColumn("w", wexpr))
    test = model.transform(data.filter(F.col("split") == "test"))
    out = test.select("image_id", "class",
                      F.when(F.col("prediction") == 1, "pedestrian").otherwise("background").alias("predicted"),
                      vector_to_array("rawPrediction")[1].alias("margin")).transform(cut_lineage)
    tp = F.count_if((F.col("class") == "pedestrian") & (F.col("predicted") == "pedestrian"))
    fp = F.count_if((F.col("class") != "pedestrian") & (F.col("predicted") == "pedestrian"))
    fn = F.count_if((F.col("class") == "pedestrian") & (F.col("predicted") != "pedestrian"))
    metrics = out.agg(F.avg((F.col("class") == F.col("predicted")).cast("double")).alias("accuracy"),
                      F.try_divide(2 * tp, 2 * tp + fp + fn).cast("double").alias("f1"))
    replace_table(metrics, "pedestrian_hog_svm_metrics")
    return out


def band_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components across the three colour bands of each image."""
    return im.band_pca(read_pixels(spark, data_dir))


def augment(spark: SparkSession, data_dir: str, pad: int = 4) -> DataFrame:
    """Training-set augmentation: for each training crop a horizontal flip, a padded random crop (shift up to
    ``pad`` pixels, zeros outside) and a small rotation (up to 15 degrees) resampled by nearest neighbour.

    Each variant is a target grid joined back to the source pixels on mapped coordinates;
    shifts and angles are hashed from the image id, so reruns give the same crops.
    """
    px = read_pixels(spark, data_dir)
    cat = parse_catalogue(read_files(spark, data_dir)).filter(F.col("split") == "train").select("image_id")
    px = px.join(cat, "image_id", "left_semi")
    dims = px.groupBy("image_id").agg((F.max("y") + 1).alias("h"), (F.max("x") + 1).alias("w"))
    grid = px.select("image_id", F.col("y").cast("int").alias("y"), F.col("x").cast("int").alias("x")).join(dims, "image_id")
    dy = (F.floor(hash_uniform("image_id", 3) * (2 * pad + 1)) - pad).cast("int")
    dx = (F.floor(hash_uniform("image_id", 4) * (2 * pad + 1)) - pad).cast("int")
    ang = (hash_uniform("image_id", 5) * 30 - 15) * math.pi / 180
    cy, cx = (F.col("h") - 1) / 2.0, (F.col("w") - 1) / 2.0
    ry = F.round(cy + (F.col("y") - cy) * F.cos(ang) - (F.col("x") - cx) * F.sin(ang)).cast("int")
    rx = F.round(cx + (F.col("y") - cy) * F.sin(ang) + (F.col("x") - cx) * F.cos(ang)).cast("int")
    maps = F.array(
        F.struct(F.lit("flip").alias("variant"), F.col("y").alias("sy"), (F.col("w") - 1 - F.col("x")).alias("sx")),
        F.struct(F.lit("crop").alias("variant"), (F.col("y") + dy).alias("sy"), (F.col("x") + dx).alias("sx")),
        F.struct(F.lit("rotate").alias("variant"), ry.alias("sy"), rx.alias("sx")))
    targets = grid.select("image_id", "y", "x", F.explode(maps).alias("m")).select(
        "image_id", "y", "x", F.col("m.variant").alias("variant"), F.col("m.sy").alias("sy"), F.col("m.sx").alias("sx"))
    src = px.select("image_id", F.col("y").cast("int").alias("sy"), F.col("x").cast("int").alias("sx"), "r", "g", "b")
    out = targets.join(src, ["image_id", "sy", "sx"], "left")
    return out.select("image_id", "variant", F.col("y").cast("smallint"), F.col("x").cast("smallint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("smallint").alias(c) for c in ("r", "g", "b")])


def pair_in_turn(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pair the ids of two one-column tables in their order; the shorter one starts again until the longer ends."""
    (left,), (right,) = a.columns, b.columns
    na, nb = a.count(), b.count()
    if not na or not nb:
        return a.join(b, F.lit(False))
    turns = a.sparkSession.range(1, max(na, nb) + 1).select(((F.col("id") - 1) % na + 1).alias("ka"), ((F.col("id") - 1) % nb + 1).alias("kb"))
    return (turns.join(global_positions(a, [F.col(left)], "ka"), "ka")
            .join(global_positions(b, [F.col(right)], "kb"), "kb").select(left, right))


def composite(spark: SparkSession, data_dir: str, dy: int = 0, dx: int = 0) -> DataFrame:
    """Chroma-key overlay: each pedestrian crop laid over a background crop (paired in id order, the rarer kind reused in turn), pixels of
    the foreground whose colour is close to pure green (hue 35-85, saturation and value at least 60) treated
    as transparent, the foreground shifted by (dy, dx)."""
    px = read_pixels(spark, data_dir)
    cat = parse_catalogue(read_files(spark, data_dir))
    fg_ids = cat.filter(F.col("class") == "pedestrian").select(F.col("image_id").alias("fg_id"))
    bg_ids = cat.filter(F.col("class") == "background").select(F.col("image_id").alias("bg_id"))
    pairs = pair_in_turn(fg_ids, bg_ids)
    key = im.hsv(px).withColumn("keyed", F.col("hue").between(35, 85) & (F.col("saturation") >= 60) & (F.col("value") >= 60))
    fg = key.select(F.col("image_id").alias("fg_id"), (F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"),
                    F.col("r").alias("fr"), F.col("g").alias("fgc"), F.col("b").alias("fb"), "keyed")
    bg = px.select(F.col("image_id").alias("bg_id"), "y", "x", "r", "g", "b")
    out = bg.join(pairs, "bg_id").join(fg, ["fg_id", "y", "x"], "left")
    use_fg = F.col("fr").isNotNull() & ~F.col("keyed")
    return out.select("fg_id", "bg_id", "y", "x",
                      F.when(use_fg, F.col("fr")).otherwise(F.col("r")).alias("r"),
                      F.when(use_fg, F.col("fgc")).otherwise(F.col("g")).alias("g"),
                      F.when(use_fg, F.col("fb")).otherwise(F.col("b")).alias("b"))


SQL_CHECKS = [
    (catalogue_parse, CATALOGUE_PARSE_SQL),
    (color_features, COLOR_FEATURES_SQL),
    (segment_iou, SEGMENT_IOU_SQL),
    (region_histograms, REGION_HISTOGRAMS_SQL),
    (stretch_psnr, STRETCH_PSNR_SQL),
]


#: Weights of linear red, green and blue in X, Y and Z, and the white point.
XYZ = ((0.412453, 0.357580, 0.180423), (0.212671, 0.715160, 0.072169), (0.019334, 0.119193, 0.950227))
WHITE = (0.950456, 1.0, 1.088754)


def lab_channels(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """CIE L*, a* and b* of an sRGB colour with channels from 0 to 1."""
    linear = [F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4)) for c in (r, g, b)]
    x, y, z = (sum((c * w for c, w in zip(linear, row)), F.lit(0.0)) / white for row, white in zip(XYZ, WHITE))
    f = [F.when(t > (6 / 29) ** 3, F.cbrt(t)).otherwise(t * (29 / 6) ** 2 / 3 + 4 / 29) for t in (x, y, z)]
    return 116 * f[1] - 16, 500 * (f[0] - f[1]), 200 * (f[1] - f[2])


def gamma_separation(spark: SparkSession, data_dir: str, gammas: tuple[float, ...] = (0.5, 1.0, 2.0)) -> DataFrame:
    """Lightness of figure and background under each gamma correction, and which one sets them most apart in Lab colour."""
    pixels = read_pixels(spark, data_dir)
    ends = pixels.groupBy("image_id").agg(F.min(F.least("r", "g", "b")).alias("mn"), F.max(F.greatest("r", "g", "b")).alias("mx"))
    unit = lambda c: F.when(F.col("mx") > F.col("mn"), F.pow((F.col(c) - F.col("mn")) / (F.col("mx") - F.col("mn")), F.col("gamma"))).otherwise(F.col(c) / 255)
    corrected = pixels.join(ends, "image_id").withColumn("gamma", F.explode(F.array(*[F.lit(g) for g in gammas]))).select(
        "image_id", "gamma", "mask", *[unit(c).alias(c) for c in ("r", "g", "b")])
    lab = corrected.select("image_id", "gamma", "mask", *[c.alias(n) for c, n in zip(lab_channels(F.col("r"), F.col("g"), F.col("b")), ("l", "a", "bb"))])
    means = lab.groupBy("image_id", "gamma").agg(*[F.avg(F.when(F.col("mask") == m, F.col(c))).alias(f"{c}{m}") for c in ("l", "a", "bb") for m in (0, 1)])
    difference = F.sqrt(sum((F.pow(F.col(f"{c}1") - F.col(f"{c}0"), 2) for c in ("l", "a", "bb")), F.lit(0.0)))
    found = means.select("image_id", "gamma", F.col("l1").alias("figure_lightness"), F.col("l0").alias("background_lightness"), difference.alias("difference"))
    first = F.row_number().over(Window.partitionBy("image_id").orderBy(F.desc_nulls_last("difference"), "gamma")) == 1
    return found.withColumn("best", first & F.col("difference").isNotNull())
