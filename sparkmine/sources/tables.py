"""Declared schemas of the input tables and a typed loader.

Every reader binds the declared schema instead of trusting the file's own, so a
column that changes type upstream fails loudly at the scan rather than deep in a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIREWALL_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("source_port", T.IntegerType()),
    T.StructField("destination_port", T.IntegerType()),
    T.StructField("nat_source_port", T.IntegerType()),
    T.StructField("nat_destination_port", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("bytes_received", T.LongType()),
    T.StructField("packets", T.LongType()),
    T.StructField("elapsed_time", T.IntegerType()),
    T.StructField("pkts_sent", T.LongType()),
    T.StructField("pkts_received", T.LongType()),
])

GRADE = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("grade", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

RESTAURANT_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("building", T.StringType()),
        T.StructField("coord", T.ArrayType(T.DoubleType())),
        T.StructField("street", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ])),
    T.StructField("grades", T.ArrayType(GRADE)),
])

PARTICLE_FEATURES = [
    "lepton_1_pt", "lepton_1_eta", "lepton_1_phi", "lepton_2_pt", "lepton_2_eta", "lepton_2_phi",
    "missing_energy_magnitude", "missing_energy_phi", "met_rel", "axial_met", "m_r", "m_tr_2", "r",
    "mt2", "s_r", "m_delta_r", "dphi_r_b", "cos_theta_r1",
]

PARTICLE_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("role", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PARTICLE_FEATURES]
    + [T.StructField("class", T.IntegerType())]
)

TWEET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("target", T.IntegerType()),
])

PURCHASE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

VEHICLE_COLUMNS = ["displacement", "horse_power", "weight", "acceleration", "model_year", "mpg"]

BUILDING_CATEGORICALS = [
    "land_surface_condition", "foundation_type", "roof_type", "ground_floor_type",
    "other_floor_type", "position", "plan_configuration", "legal_ownership_status",
]
BUILDING_NUMERIC = [
    "geo_level_1_id", "geo_level_2_id", "geo_level_3_id", "count_floors_pre_eq", "age",
    "area_percentage", "height_percentage", "count_families",
]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def load(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table from ``base``; with ``schema`` the declared types are bound at the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
