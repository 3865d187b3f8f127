"""Declared schemas of the tables the library reads and writes.

Readers always pass these schemas instead of inferring types, so a scan never
needs an extra pass over the data and a malformed file cannot change a type.
"""

from pyspark.sql import types as T

# Column order of the per-zone reading files, as written in their header line.
LANDED_HEADER_FIELDS = [
    "datetime_utc",
    "country",
    "zone_name",
    "zone_id",
    "co2_direct_g_per_kwh",
    "co2_lca_g_per_kwh",
    "carbon_free_pct",
    "renewable_pct",
    "data_source",
    "is_estimated",
    "estimation_method",
]
LANDED_HEADER = ",".join(LANDED_HEADER_FIELDS)

# Our column names for the eleven fields of a reading line, in file order.
READING_FIELDS = [
    "datetime_utc",
    "country",
    "zone_name",
    "zone_id",
    "co2_intensity_direct",
    "co2_intensity_lca",
    "cfe_pct",
    "renewable_pct",
    "data_source",
    "is_estimated",
    "estimation_method",
]
MEASURE_FIELDS = ["co2_intensity_direct", "co2_intensity_lca", "cfe_pct", "renewable_pct"]

READINGS = T.StructType(
    [
        T.StructField("datetime_utc", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("co2_intensity_direct", T.DoubleType()),
        T.StructField("co2_intensity_lca", T.DoubleType()),
        T.StructField("cfe_pct", T.DoubleType()),
        T.StructField("renewable_pct", T.DoubleType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("is_estimated", T.BooleanType()),
        T.StructField("estimation_method", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Current readings: one row per zone and parsed hour.
CURRENT_READINGS = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("co2_intensity_direct", T.DoubleType()),
        T.StructField("co2_intensity_lca", T.DoubleType()),
        T.StructField("cfe_pct", T.DoubleType()),
        T.StructField("renewable_pct", T.DoubleType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("is_estimated", T.BooleanType()),
        T.StructField("estimation_method", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LANDED_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("field", T.StringType()),
        T.StructField("value_double", T.DoubleType()),
        T.StructField("value_long", T.LongType()),
        T.StructField("value_string", T.StringType()),
    ]
)

JOB_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("workers", T.IntegerType()),
        T.StructField("datanodes", T.IntegerType()),
        T.StructField("run_num", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("job_time", T.DoubleType()),
    ]
)

# Table name -> schema, for reading a folder of named tables.
TABLES = {
    "grid_readings": READINGS,
    "landed_lines": LANDED_LINES,
    "grid_zones": ZONES,
    "series_points": POINTS,
    "job_runs": JOB_RUNS,
}
