"""Bounded samples of labelled rows that small models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, doc_id: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of the id, and never more than twice ``most`` a label in all.

    Rows without a label are left out.  The same rows come out whatever their order or partitioning.
    """
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chance = F.xxhash64(F.lit("sample"), F.col(doc_id)) / 2.0**64 + 0.5
    wanted = [(F.col(label) == F.lit(k)) & (chance < most / n) for k, n in sorted(sizes.items())]
    picked = F.lit(False)
    for one in wanted:
        picked = picked | one
    return rows.where(picked).orderBy(chance, doc_id).limit(2 * most * max(1, len(sizes)))
