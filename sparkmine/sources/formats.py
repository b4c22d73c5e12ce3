"""Readers for dataset formats with their own headers: KEEL, dense ARFF and ready-made fold files,
and a file catalogue that lists files without loading their content.

Only the header lines ('@' lines) are collected to the driver — a handful of declarations;
the body is parsed by Spark with ``split``, ``trim`` and ``try_cast``, so unreadable values
become NULL instead of failing the job.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Attribute:
    name: str
    kind: str                       # 'real', 'integer' or 'nominal'
    low: float | None = None
    high: float | None = None
    levels: list[str] = field(default_factory=list)


@dataclass
class Header:
    relation: str
    attributes: list[Attribute]
    inputs: list[str]
    outputs: list[str]


_ATTR = re.compile(r"@attribute\s+('?[^'\s{\[]+'?|'[^']+')\s*(.*)$", re.I)


def parse_header(lines: list[str]) -> Header:
    """Declarations of a KEEL or ARFF header: attributes with declared ranges or levels, inputs and outputs."""
    relation, attrs, inputs, outputs = "", [], [], []
    for raw in lines:
        line = raw.strip()
        low = line.lower()
        if low.startswith("@relation"):
            relation = line.split(None, 1)[1].strip() if " " in line else ""
        elif low.startswith("@attribute"):
            m = _ATTR.match(line)
            if not m:
                continue
            name, rest = m.group(1).strip("'"), m.group(2).strip()
            if rest.startswith("{"):
                levels = [v.strip().strip("'") for v in rest.strip("{}").split(",")]
                attrs.append(Attribute(name, "nominal", levels=levels))
            else:
                kind = "integer" if rest.lower().startswith("integer") else "real"
                rng = re.search(r"\[\s*([^,\]]+)\s*,\s*([^\]]+)\s*\]", rest)
                lo, hi = (float(rng.group(1)), float(rng.group(2))) if rng else (None, None)
                attrs.append(Attribute(name, kind, lo, hi))
        elif low.startswith("@inputs"):
            inputs = [v.strip() for v in line.split(None, 1)[1].split(",")]
        elif low.startswith("@output"):
            outputs = [v.strip() for v in line.split(None, 1)[1].split(",")]
    names = [a.name for a in attrs]
    if not outputs and names:
        outputs = [names[-1]]
    if not inputs:
        inputs = [n for n in names if n not in outputs]
    return Header(relation, attrs, inputs, outputs)


def _header_lines(spark: SparkSession, path: str) -> list[str]:
    txt = spark.read.text(path)
    return [r[0] for r in txt.filter(F.trim("value").startswith("@")).collect()]


def _typed_body(spark: SparkSession, path: str, header: Header, sep: str = ",") -> DataFrame:
    txt = spark.read.text(path).select(F.trim("value").alias("line"))
    body = txt.filter((F.col("line") != "") & ~F.col("line").startswith("@") & ~F.col("line").startswith("%"))
    parts = F.split("line", sep)
    cols = []
    for i, a in enumerate(header.attributes):
        v = F.trim(F.get(parts, i))
        v = F.when(v != "?", v)
        if a.kind == "nominal":
            cols.append(v.alias(a.name))
        else:
            cols.append(v.try_cast("int" if a.kind == "integer" else "double").alias(a.name))
    return body.select(*cols)


def read_keel(spark: SparkSession, path: str, header_path: str | None = None) -> tuple[DataFrame, Header]:
    """A KEEL dataset as a typed table, with its header (declared ranges, levels, inputs and output).
    Blanks around values are trimmed; '?' and unreadable values become NULL."""
    header = parse_header(_header_lines(spark, header_path or path))
    return _typed_body(spark, path, header), header


def read_arff(spark: SparkSession, path: str) -> tuple[DataFrame, Header]:
    """A dense ARFF file as a typed table; '%' comment lines are skipped."""
    header = parse_header(_header_lines(spark, path))
    return _typed_body(spark, path, header), header


def read_folds(spark: SparkSession, pattern: str, header_path: str | None = None) -> DataFrame:
    """Ready-made 'name-k-Ntra.dat' / 'name-k-Ntst.dat' fold files in one scan, with fold and role columns
    parsed from each row's file name."""
    first = spark.read.text(pattern).select(F.input_file_name().alias("f")).first()
    header = parse_header(_header_lines(spark, header_path or first["f"]))
    txt = spark.read.text(pattern).select(F.trim("value").alias("line"), F.col("_metadata.file_name").alias("file"))
    body = txt.filter((F.col("line") != "") & ~F.col("line").startswith("@"))
    parts = F.split("line", ",")
    cols = []
    for i, a in enumerate(header.attributes):
        v = F.when(F.trim(F.get(parts, i)) != "?", F.trim(F.get(parts, i)))
        cols.append(v.alias(a.name) if a.kind == "nominal" else
                    v.try_cast("int" if a.kind == "integer" else "double").alias(a.name))
    fold = F.regexp_extract("file", r"-(\d+)-(\d+)(tra|tst)\.dat$", 2).try_cast("int")
    role = F.regexp_extract("file", r"(tra|tst)\.dat$", 1)
    return body.select(fold.alias("fold"), role.alias("role"), *cols)


def encode_declared(df: DataFrame, header: Header) -> DataFrame:
    """Header-driven encoding: numeric inputs scaled by their declared range (a zero-width range gives 0),
    nominal level i of n coded i / (n - 1), the output coded by its level index; missing values give -1."""
    cols = []
    for a in header.attributes:
        c = F.col(a.name)
        if a.kind == "nominal":
            pos = F.array_position(F.array(*[F.lit(v) for v in a.levels]), c) - 1
            code = pos.cast("double") if a.name in header.outputs else pos / F.lit(max(1, len(a.levels) - 1))
            cols.append(F.when(c.isNull() | (pos < 0), F.lit(-1.0)).otherwise(code).alias(a.name))
        else:
            width = (a.high - a.low) if a.low is not None and a.high is not None else None
            scaled = (c - F.lit(a.low)) / F.lit(width) if width else F.lit(0.0)
            cols.append(F.when(c.isNull(), F.lit(-1.0)).otherwise(scaled).alias(a.name))
    return df.select(*cols)


def file_catalog(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files below ``root`` (recursive) with path, size and modification time; content is never selected,
    so only file metadata is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .load(root))
    return files.select("path", "length", "modificationTime")
