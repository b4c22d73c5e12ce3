"""Relational building blocks: grouped top-k, busiest-key lookups, crosstabs, shares,
duplicate groups and check tables.

All of them are declarative DataFrame plans: partial aggregation happens map-side,
top-k uses ``TakeOrderedAndProject``, and only one-row or top-k results are ever
broadcast, so nothing grows with the data on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def top_groups(df: DataFrame, key: str | Sequence[str], k: int, order: Sequence[Column], **aggs: Column) -> DataFrame:
    """Group by ``key``, aggregate, and keep the first ``k`` groups in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    out = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return out.orderBy(*order).limit(k)


def busiest_key(df: DataFrame, key: str) -> DataFrame:
    """One-row frame holding the key with most rows; ties go to the smallest key."""
    return df.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key).asc()).limit(1).select(key)


def rows_of_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """All rows of ``df`` whose ``on`` value is in ``keys``, a frame of known small size (top-k)."""
    return df.join(F.broadcast(keys), on=on, how="left_semi")


def crosstab_counts(df: DataFrame, row: str, col: str, levels: Sequence[str], names: Sequence[str] | None = None,
                    totals: bool = True) -> DataFrame:
    """Contingency counts of ``row`` by fixed ``levels`` of ``col`` with a row total and a totals row.

    Values outside ``levels`` count only in ``total``.  Cells with no rows are 0.
    """
    names = list(names or levels)
    cells = [F.count_if(F.col(col) == F.lit(lv)).alias(nm) for lv, nm in zip(levels, names)]
    per = df.groupBy(row).agg(*cells, F.count(F.lit(1)).alias("total"))
    if not totals:
        return per
    tot = per.agg(*[F.sum(n).alias(n) for n in names + ["total"]]).select(
        F.lit(None).cast(df.schema[row].dataType).alias(row), *names, "total")
    return per.unionByName(tot)


def shares(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Counts per (outer, inner) with the share within ``outer`` and over all rows."""
    pair = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("n"))
    w_outer = Window.partitionBy(outer)
    total = df.agg(F.count(F.lit(1))).scalar()
    return pair.select(outer, inner, "n",
                       (F.col("n") / F.sum("n").over(w_outer)).alias("share_in_port"),
                       (F.col("n") / total).alias("share_overall"))


def duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring on several rows: number of copies and whether all copies are equal.

    Rows are first collapsed to distinct full rows (NULLs compare equal), so each key's
    group shrinks to its distinct versions before the second shuffle.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
            .filter(F.col("copies") > 1))


def check_table(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One aggregate pass computing every check, returned as (check, violations) rows."""
    row = df.agg(*[c.cast("bigint").alias(f"c{i}") for i, c in enumerate(checks.values())])
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    return row.selectExpr(f"stack({len(checks)}, {stack}) as (check, violations)")


def running_total(df: DataFrame, value: str, order: str, by: str) -> Column:
    w = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", by: Sequence[str] = (),
                     partitions: int | None = None) -> DataFrame:
    """Positions 1..n in a total order (within each ``by`` group), without funnelling a
    whole group through one task.

    Rows are range-partitioned on (by, order), numbered inside each range, and shifted by
    the row counts of the same group in earlier ranges (a table with one row per range
    and group).  ``order`` must end with a unique key so ties never straddle ranges.
    """
    by = list(by)
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(b) for b in by] + list(order)
    # Materialised once: range boundaries are sampled from the input, so two evaluations could disagree.
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).transform(cut_lineage)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order)))
    sizes = local.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (local.join(offsets.select("_pid", *by, "_offset"), ["_pid", *by])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two matrices stored as (i, j, value) tables: a join on the inner index and a sum."""
    return (a.select("i", F.col("j").alias("k"), F.col("value").alias("va"))
            .join(b.select(F.col("i").alias("k"), "j", F.col("value").alias("vb")), "k")
            .groupBy("i", "j").agg(F.sum(F.col("va") * F.col("vb")).alias("value")))


def transpose(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def lag_frame(df: DataFrame, value: str, order: str, lags: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """A series as supervised rows: the previous ``lags`` values and the next value of each row."""
    w = Window.partitionBy(*by).orderBy(order)
    out = df
    for k in range(1, lags + 1):
        out = out.withColumn(f"{value}_lag{k}", F.lag(value, k).over(w))
    return out.withColumn(f"{value}_next", F.lead(value).over(w))


def prefix_sum_before(df: DataFrame, value: str | dict[str, str], order: Sequence[Column], by: Sequence[str] = (), name: str = "_before",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over rows strictly earlier in ``order`` within each ``by`` group.

    For several sums at once, ``value`` maps their names to columns.  Like ``global_positions``, rows are
    range-partitioned on (by, order); a window inside each range gives the local running sum and the totals of
    earlier ranges of the same group complete it, so no group is ever gathered into a single task.  ``order`` must
    be a total order within the group.
    """
    by, sums = list(by), value if isinstance(value, dict) else {name: value}
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(b) for b in by] + list(order)
    # Materialised once: range boundaries are sampled from the input, so two evaluations could disagree.
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).transform(cut_lineage)
    zero = lambda c: F.coalesce(c, F.lit(0))
    w = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[zero(F.sum(v).over(w)).alias(f"_local{i}") for i, v in enumerate(sums.values())])
    sizes = local.groupBy("_pid", *by).agg(*[F.sum(v).alias(f"_size{i}") for i, v in enumerate(sums.values())])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *by, *[zero(F.sum(f"_size{i}").over(before)).alias(f"_offset{i}") for i in range(len(sums))])
    return local.join(offsets, ["_pid", *by]).select(*df.columns, *[(F.col(f"_offset{i}") + F.col(f"_local{i}")).alias(c) for i, c in enumerate(sums)])
