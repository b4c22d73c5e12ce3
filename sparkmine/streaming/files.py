"""File streams over stored tables, and the folders where streaming jobs keep their output and progress."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import output_root


def file_stream(spark: SparkSession, schema: T.StructType, source: str, max_files: int | None = None) -> DataFrame:
    """Parquet files of ``source``, a folder, a glob or one file, as a stream with a declared schema."""
    r = spark.readStream.schema(schema)
    if os.path.isfile(source):
        # A single file becomes a one-file glob, so the stream's base path is its folder.
        source = source[:-1] + f"[{source[-1]}]"
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def stream_folders(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of a stream, one pair per input folder so reruns resume, not mix.

    They lie side by side: progress without its output, or the reverse, would lose or repeat records.
    """
    key = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    home = os.path.join(output_root(spark), "streams", name, key)
    return os.path.join(home, "rows"), os.path.join(home, "progress")
