"""Table and file sinks: replace a named table, write delimited files, read results back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import output_root, unique_name


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), "tables", name)


def _register(spark: SparkSession, name: str, path: str) -> DataFrame:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the named Parquet table's contents with ``df`` and return a scan of it.

    Reading the stored table back cuts the lineage: later stages start from the
    written files, so a lost executor never recomputes the upstream plan.  Every write has
    a folder of its own: what was returned for other data, or by another job, stays as it was.
    """
    spark = df.sparkSession
    path = table_location(spark, unique_name(name))
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return _register(spark, name, path)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append rows to the named Parquet table, creating it on first use."""
    spark = df.sparkSession
    path = table_location(spark, name)
    df.write.mode("append").format("parquet").save(path)
    return _register(spark, name, path)


def write_delimited(df: DataFrame, name: str, sep: str = ",", header: bool = True, path: str | None = None) -> str:
    """Write ``df`` as a delimited-text folder (one file per partition) and return its path."""
    target = path or os.path.join(output_root(df.sparkSession), name)
    df.write.mode("overwrite").option("header", header).option("sep", sep).csv(target)
    return target


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True) -> DataFrame:
    """Typed scan of delimited text; unreadable fields become NULL instead of failing the job."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
