"""The case status stream, stopped and restarted in new processes."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from sparkmine.plans.purchases import STREAM_CASE_STATUS_SQL
from sparkmine.sources.tables import PURCHASE_SCHEMA
from sparkmine.streaming.purchases import case_status
from tests.helpers import assert_same

RUN = """
import sys
from sparkmine.session import build_session
from sparkmine.streaming.purchases import update_case_status
root = sys.argv[1]
spark = build_session("local[4]", shuffle_partitions=4)
update_case_status(spark, f"{root}/in/*", f"{root}/out", f"{root}/progress", max_files=1)
"""


def test_status_survives_restarts_in_new_processes(spark, small, tmp_path):
    log = spark.read.schema(PURCHASE_SCHEMA).parquet(os.path.join(small, "purchase_log.parquet"))
    # Files in an order of their own, so cases are spread over them and many events come late.
    parts = log.withColumn("part", F.pmod(F.hash("event_id"), F.lit(4)))
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    seen = []
    for arrived in (2, 4, 4):  # the last run finds nothing new
        for k in range(len(os.listdir(tmp_path / "in")) if (tmp_path / "in").exists() else 0, arrived):
            parts.filter(F.col("part") == k).drop("part").coalesce(1).write.parquet(str(tmp_path / "in" / f"part{k}"))
        subprocess.run([sys.executable, "-c", RUN, str(tmp_path)], check=True, cwd=here, env=os.environ | {"PYTHONPATH": here}, capture_output=True)
        seen.append(case_status(spark, str(tmp_path / "out")).agg(F.sum("events")).first()[0])
    assert seen[0] < seen[1] == seen[2] == log.select("event_id").distinct().count()
    assert_same(case_status(spark, str(tmp_path / "out")), small, STREAM_CASE_STATUS_SQL)
