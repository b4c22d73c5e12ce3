"""Streaming jobs on made-up firewall records split over several files, run batch by batch."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmine.sources.tables import FIREWALL_SCHEMA
from sparkmine.streaming.firewall import ingest, port_windows


def _records(spark, folder):
    # Made-up sessions: a repeated record, a late record (3.5 h) and a slightly late one (1 h).
    base = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1, 41):
        end = base + dt.timedelta(minutes=7 * i)
        rows.append((i, end + dt.timedelta(seconds=5), end, 1000 + i, 443 if i % 2 else 80, None, None, "allow",
                     100 * i, 60 * i, 40 * i, 2, 10, 1, 1))
    rows.append(rows[5])
    late = base + dt.timedelta(minutes=7 * 40)
    rows.append((41, late + dt.timedelta(minutes=1), late - dt.timedelta(hours=3, minutes=30), 5, 443, 0, 0, "deny",
                 7, 7, 0, 1, 1, 1, 0))
    rows.append((42, late + dt.timedelta(minutes=2), late - dt.timedelta(hours=1), 6, 443, 0, 0, "deny",
                 9, 9, 0, 1, 1, 1, 0))
    df = spark.createDataFrame(rows, FIREWALL_SCHEMA)
    pdf = df.toPandas().sort_values("received_at")
    for k, chunk in enumerate([pdf.iloc[:15], pdf.iloc[15:30], pdf.iloc[30:]]):
        spark.createDataFrame(chunk, FIREWALL_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return pdf


def test_ingest_is_exactly_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="fw-stream-")
    src = os.path.join(root, "in")
    pdf = _records(spark, src)
    glob = os.path.join(src, "part*")
    sink, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    first = ingest(spark, glob, sink, ckpt, max_files=1)
    again = ingest(spark, glob, sink, ckpt, max_files=1)
    assert first.count() == again.count() == pdf["seq_no"].nunique()
    assert again.groupBy("seq_no").count().filter("count > 1").count() == 0


def test_port_windows_drop_only_late_rows(spark):
    root = tempfile.mkdtemp(prefix="fw-windows-")
    src = os.path.join(root, "in")
    pdf = _records(spark, src).drop_duplicates("seq_no")
    out = port_windows(spark, os.path.join(src, "part*"), os.path.join(root, "out"), os.path.join(root, "ckpt"),
                       max_files=1).toPandas()
    rows = pdf.sort_values(["received_at", "seq_no"])
    seen, kept = None, []
    for _, r in rows.iterrows():
        if seen is None or r["session_end"] >= seen - pd.Timedelta(hours=2):
            kept.append(r)
        seen = r["session_end"] if seen is None else max(seen, r["session_end"])
    want = pd.DataFrame(kept)
    assert out["sessions"].sum() == len(want)
    assert 41 not in set(want["seq_no"]) and 42 in set(want["seq_no"])
