"""Interleave document sources so that every prefix of the corpus follows target weights.

Each source is cut into blocks of equally many documents.  Block ``i`` (from 0) of a source with
share ``w`` may not run before slot ``floor(i / w)`` and must run before slot ``ceil((i + 1) / w)``.
Serving, slot by slot, the released block with the earliest deadline keeps every source within one
block of ``w * slots`` at all times.  With whole-number weights that sum to ``W`` the schedule repeats
after ``W`` slots, so one period is planned and every block finds its slot by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hash ranges into which each source's documents fall while they are numbered; no task numbers a whole source.
RANGES = 4096


def smoothed_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5, resolution: int = 100) -> DataFrame:
    """Weights (source, weight) that flatten natural sizes: (documents ** exponent), the largest source at ``resolution``."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    largest = sizes.select(F.max("n")).scalar()
    return sizes.select("source", F.greatest(F.lit(1), F.round(resolution * F.pow(F.col("n") / largest, exponent)).cast("int")).alias("weight"))


def whole_weights(weights: DataFrame) -> DataFrame:
    """(source, weight) in whole numbers with the ratios of the given weights, which may be shares such as 0.9 and 0.1.

    Weights with up to three decimals keep their ratios exactly, others to a thousandth of their sum.  Weights that
    are null or not above 0 count as the smallest one that is.
    """
    least = weights.agg(F.min(F.when(F.col("weight") > 0, F.col("weight").cast("double")))).scalar()
    table = weights.select("source", F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(F.coalesce(least, F.lit(1.0))).alias("weight"))
    whole = [F.when(F.max(F.abs(F.col("weight") * s - F.round(F.col("weight") * s))) < 1e-6, float(s)) for s in (1, 10, 100, 1000)]
    scale = table.agg(F.coalesce(*whole, 1000 / F.sum("weight"))).scalar()
    return table.select("source", F.greatest(F.lit(1), F.round(F.col("weight") * scale).cast("int")).alias("weight"))


def plan_period(weights: DataFrame) -> DataFrame:
    """One period of the schedule: (source, weight, nth, slot, period), ``nth`` counting the source's blocks from 0.

    ``weights`` has (source, weight).  The whole period is one row while it is planned, so the sum of whole
    weights should stay in the thousands.
    """
    table = whole_weights(weights)
    one = table.agg(F.sort_array(F.collect_list(F.struct("source", "weight"))).alias("s"), F.sum("weight").cast("int").alias("period"))
    planned = one.where("period > 0").withColumn("picks", F.expr("""
        aggregate(sequence(0, period - 1),
            named_struct('done', transform(s, x -> 0), 'picks', cast(array() as array<int>)),
            (state, slot) -> transform(array(array_min(transform(
                    filter(sequence(0, size(s) - 1), i -> state.done[i] < s[i].weight
                        and (cast(state.done[i] as bigint) * period) div s[i].weight <= slot),
                    i -> struct(-((-(cast(state.done[i] as bigint) + 1) * period) div s[i].weight) as deadline, i as i))).i),
                chosen -> named_struct(
                    'done', transform(state.done, (n, i) -> if(i = chosen, n + 1, n)),
                    'picks', concat(state.picks, array(chosen))))[0],
            state -> state.picks)"""))
    slots = planned.select("s", "period", F.posexplode("picks").alias("slot", "chosen")).select(
        F.expr("s[chosen].source").alias("source"), F.expr("s[chosen].weight").alias("weight"), "slot", "period")
    return slots.withColumn("nth", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1)


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", block_rows: int = 16) -> DataFrame:
    """(doc_id, source, block, slot): where the schedule puts each document.  Sorting by (slot, doc_id) gives the mixture.

    Every document keeps exactly one row.  Within a source the order is a hash of ``doc_id``, so blocks are
    random samples.  When a source runs out its slots stay empty and the others keep their mutual proportions.

    Null is a source of its own.  Sources that ``weights`` leaves out get the smallest weight; listed sources without
    documents leave their slots empty.  Repeated ids are separate documents.  An empty table gives no rows;
    other columns, whatever their names, are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source")).withColumn("h", F.xxhash64("doc_id"))
    rows = rows.withColumn("range", F.shiftrightunsigned("h", 64 - (RANGES - 1).bit_length()).cast("int"))
    counts = rows.groupBy("source", "range").agg(F.count("*").alias("n"))
    before = counts.select("source", "range", (F.sum("n").over(Window.partitionBy("source").orderBy("range")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("source", "range").orderBy("h", "doc_id"))
    numbered = rows.withColumn("k", within).alias("r").join(
        before.alias("b"), F.expr("r.source <=> b.source and r.range = b.range")).select(
        "r.doc_id", "r.source", F.floor((F.col("before") + F.col("k") - 1) / block_rows).alias("block"))

    listed = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    present = docs.select(F.col(source).alias("source")).distinct()
    unlisted = present.alias("p").join(listed.alias("l"), F.expr("p.source <=> l.source"), "left_anti").select("source", F.lit(None).cast("double").alias("weight"))
    period = plan_period(listed.unionByName(unlisted)).groupBy("source", "weight", "period").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("nth", "slot"))), lambda x: x["slot"]).alias("slots"))
    return numbered.alias("d").join(F.broadcast(period).alias("p"), F.expr("d.source <=> p.source")).select(
        "d.doc_id", "d.source", "block",
        F.expr("block div weight * period + slots[cast(block % weight as int)]").alias("slot"))
