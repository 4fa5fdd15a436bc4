"""Fixed schemas of the tables the jobs read and write.

Reading with a declared schema avoids inference passes over large inputs and
makes a drifted file fail loudly instead of silently changing types.
"""

from pyspark.sql import types as T

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("body", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("node", T.LongType()),
    T.StructField("hpa", T.LongType()),
    T.StructField("hum", T.LongType()),
    T.StructField("temp", T.LongType()),
    T.StructField("iaq", T.DecimalType(10, 1)),
    T.StructField("eco2", T.LongType()),
    T.StructField("voc", T.DecimalType(10, 2)),
])

# The stored table adds the partition column.
STORED_READINGS = T.StructType(READINGS.fields + [T.StructField("local_date", T.DateType())])

SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sampled_at", T.TimestampType()),
    T.StructField("node", T.LongType()),
    T.StructField("boot_id", T.LongType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("static_iaq", T.DoubleType()),
    T.StructField("co2_equivalent", T.DoubleType()),
    T.StructField("breath_voc", T.DoubleType()),
    T.StructField("iaq_accuracy", T.IntegerType()),
    T.StructField("library_status", T.IntegerType()),
    T.StructField("sensor_status", T.IntegerType()),
])

NODES = T.StructType([
    T.StructField("node", T.LongType()),
    T.StructField("node_lbl", T.StringType()),
    T.StructField("floor", T.IntegerType()),
])

REMAP = T.StructType([
    T.StructField("old_node", T.LongType()),
    T.StructField("new_node", T.LongType()),
])

NODE_STATE = T.StructType([
    T.StructField("node", T.LongType()),
    T.StructField("last_accepted_at", T.TimestampType()),
])

TABLES = {
    "requests": REQUESTS,
    "readings": READINGS,
    "samples": SAMPLES,
    "nodes": NODES,
    "remap": REMAP,
    "node_state": NODE_STATE,
}

# Column order of the stored readings table.
READING_COLUMNS = [f.name for f in READINGS.fields]
STORED_COLUMNS = READING_COLUMNS + ["local_date"]
MEASURES = ["hpa", "hum", "temp", "iaq", "eco2", "voc"]
# The order in which both chart kinds list the measures.
CHART_MEASURES = ["iaq", "eco2", "voc", "hpa", "temp", "hum"]
