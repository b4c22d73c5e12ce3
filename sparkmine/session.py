"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sparkmine") -> SparkSession:
    """A session tuned for this library: AQE on, UTC clock, Arrow batches, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "12g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; set a private one only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    local = tempfile.mkdtemp(prefix="sparkmine-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result files: a folder under the session's warehouse location."""
    wh = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if wh.startswith("file:"):
        wh = wh[len("file:"):]
    return os.path.join(wh, "sparkmine_out")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def cut_lineage(df, replaces=(), batch_bytes=None):
    """Materialise ``df`` as Parquet under the shared checkpoint folder and return a scan of it.

    Iterative jobs call this every round: the next round's plan starts from the written
    files, so plans stay small and a lost executor never replays earlier rounds.  Each call
    writes a fresh folder inside the job's own checkpoint area.  ``replaces`` names results of
    earlier calls that nothing reads any more; their folders are deleted once the new one is written.
    The shuffle files behind the result go as soon as it is written, so rounds don't add up on disk.
    With ``batch_bytes``, Python functions get batches of about that size, however long their texts are.
    """
    spark = df.sparkSession
    path = "/".join([checkpoint_dir(spark).rstrip("/"), "cuts", uuid.uuid4().hex])
    settings = {_DROP_SHUFFLES: "true"} | ({_BATCH_BYTES: batch_bytes} if batch_bytes else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    for old in replaces:
        release(old)
    cut = spark.read.schema(df.schema).parquet(path)
    cut._cut_folder = path
    return cut


def release(df) -> None:
    """Delete the folder that ``cut_lineage`` wrote for ``df``; anything else is left alone."""
    path = df.__dict__.pop("_cut_folder", None)
    if path:
        where = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(where, True)
