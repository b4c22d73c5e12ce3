"""Column expressions for statistics.

Quantiles use Spark's exact ``percentile`` (linear interpolation between order
statistics, position (n - 1)p + 1).  Its buffer is a value-to-count map, built
map-side, so the shuffle carries distinct values, not rows.  Tail probabilities
are Arrow-batched pandas UDFs over already-aggregated statistics.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from . import distributions as D


def quantile(col, p: float, accuracy: int | None = None) -> Column:
    """p-quantile: exact with linear interpolation (R type 7) by default; with ``accuracy`` set,
    the bounded-memory ``percentile_approx`` sketch (relative rank error about 1 / accuracy)
    for groups whose distinct values would not fit one task."""
    c = F.col(col).cast("double") if isinstance(col, str) else col.cast("double")
    if accuracy:
        return F.percentile_approx(c, F.lit(p), F.lit(accuracy)).cast("double")
    return F.percentile(c, F.lit(p))


def hash_uniform(id_col, seed: int = 42) -> Column:
    """Deterministic uniform in [0, 1): first 8 hex digits of md5('seed:id') over 2^32.

    It depends only on the id, never on partitioning or task retries.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    txt = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(txt), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def _vec(fn):
    def run(*cols: pd.Series) -> pd.Series:
        out = []
        for vals in zip(*cols):
            if any(v is None or (isinstance(v, float) and v != v) for v in vals):
                out.append(None)
            else:
                r = fn(*[float(v) for v in vals])
                out.append(None if r is None else float(r))
        return pd.Series(out, dtype="float64")
    return run


@pandas_udf(T.DoubleType())
def normal_sf_udf(z: pd.Series) -> pd.Series:
    return _vec(D.normal_sf)(z)


@pandas_udf(T.DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _vec(lambda v: min(1.0, 2.0 * D.normal_sf(abs(v))))(z)


@pandas_udf(T.DoubleType())
def normal_cdf_udf(z: pd.Series) -> pd.Series:
    return _vec(D.normal_cdf)(z)


@pandas_udf(T.DoubleType())
def normal_ppf_udf(p: pd.Series) -> pd.Series:
    return _vec(D.normal_ppf)(p)


@pandas_udf(T.DoubleType())
def normal_scores_udf(p: pd.Series) -> pd.Series:
    """Normal quantiles of many probabilities strictly between 0 and 1."""
    return pd.Series(D.normal_ppf_array(p.to_numpy()))


@pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(D.chi2_sf)(x, df)


@pandas_udf(T.DoubleType())
def f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vec(D.f_sf)(f, d1, d2)


@pandas_udf(T.DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(D.t_two_sided)(t, df)


@pandas_udf(T.DoubleType())
def t_isf_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(D.t_isf)(p, df)


def epoch_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86400000000)).cast("int"))


def utc_floor(ts, unit_us: int) -> Column:
    """Timestamp truncated to a multiple of ``unit_us`` microseconds since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(unit_us)) * F.lit(unit_us))
